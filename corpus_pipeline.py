"""From raw documents to packed training sequences.

Five stages in a row. Each takes the session, the documents its predecessor
kept, and the folder of tables; its result is written and read again before the
next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import line_dedup, mixing, packing, quality, queries, simhash
from starloom.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learnt from the labelled ones."""
    model = queries.quality_model(spark, docs, folder)
    return docs.where(quality.quality_score(model, F.col("text")) >= queries.LEAST_QUALITY)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines their source repeats; `n_chars` follows."""
    cleaned = line_dedup.drop_site_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs, mixing.cycle_weights(queries.MIX_WEIGHTS), queries.MIX_SHARE, queries.MIX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of one length."""
    return packing.pack_documents(docs, queries.word_tokenizer_path(), queries.PACKING_END_ID, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` of a folder; returns the packed pieces."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
