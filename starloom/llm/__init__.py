"""Preparing text corpora for language-model training: filtering, deduplication,
scoring, tokenising, mixing and packing of documents, as Spark jobs."""
