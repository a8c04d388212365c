"""starloom: a dimensional warehouse for retail sales and rentals, built on Spark.

The package turns raw operational extracts (receipts, sold lines, rentals, the
product master and its change log) into a star schema with stable surrogate
keys, rolls the core fact up into category facts and daily store snapshots,
loads new data in batches or streams that are safe to rerun, keeps Type 2
history for products, and checks keys and row counts between layers.

Layout:

* ``sources``   - declared source schemas, typed reads, layered Parquet storage
* ``functions`` - small column expressions shared by the operators
* ``operators`` - DataFrame-to-DataFrame building blocks (dimensions, facts,
                  snapshots, history, incremental steps, checks, estimates)
* ``plans``     - pipelines that compose operators and write tables, and the
                  named jobs that run them over a folder of source tables
* ``streaming`` - Structured Streaming loads of lines, headers and change logs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
