"""Corpus jobs over a folder of tables, with the settings used in production.

Each function takes the session and a folder that holds `documents`, `labels`,
`pages` or `embeddings` as Parquet, works on the whole table and returns one row
per document, page, vector or match.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    line_dedup, mixing, packing, quality, simhash, token_alignment, token_counts, token_files, toxicity,
    url_filter, vector_dedup, vector_search,
)
from starloom.session import fresh_path, materialize

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
# Documents that score lower are taken for bad ones.
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.5
MIX_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
MIX_EPOCHS = 2
SEQUENCE_TOKENS = 2048
FILE_END_ID = 2
PACKING_END_ID = 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer_path() -> str:
    """The tokenizer file used throughout, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl on: `allow` or `block`, by rules and by links between hosts."""
    pages = table(spark, folder, "pages")
    return url_filter.judge_pages(pages, url_filter.rule_table(spark, URL_RULES), url_filter.host_links(pages))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages, and its length before and after."""
    docs = table(spark, folder, "documents")
    rows = docs.select("doc_id", "source", "text", F.length("text").alias("n_chars_before"))
    cleaned = line_dedup.drop_site_lines(rows)
    return cleaned.withColumn("n_chars", F.length("text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the component of near-duplicates it belongs to."""
    marked = materialize(simhash.fingerprints(table(spark, folder, "documents")), "document-fingerprints")
    return simhash.near_components(marked).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    found = vector_search.top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near-duplicates, its component, and whether to keep it."""
    found = vector_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))
    return found.withColumnsRenamed({"id": "vec_id", "component": "component_id"})


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QuadraticDiscriminant:
    """Learnt from the labelled documents that are not held out."""
    return quality.fit(docs.where(~quality.held_out(F.col("doc_id"))), table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and the decision it leads to."""
    docs = table(spark, folder, "documents")
    score = quality.quality_score(quality_model(spark, docs, folder), F.col("text"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files and reports, from these, where each document's ids lie and their checksum."""
    target = fresh_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), target, word_tokenizer_path(), FILE_END_ID)
    return token_files.read_token_files(spark, target).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, repeats counted."""
    sized = mixing.size_documents(table(spark, folder, "documents"))
    plan = mixing.plan_mix(sized, mixing.cycle_weights(MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS)
    return mixing.with_repeats(sized, plan).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(table(spark, folder, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    packed = packing.pack_documents(docs, word_tokenizer_path(), PACKING_END_ID, SEQUENCE_TOKENS)
    return packed.select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens under greedy longest-match word pieces."""
    return token_counts.count_tokens(table(spark, folder, "documents"), word_tokenizer_path())


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document: tokens, groups and
    links, how usual its links are in the corpus, and a checksum of its groups."""
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string")
    def digest(a_ids: pd.Series, b_ids: pd.Series, a_counts: pd.Series, b_counts: pd.Series, links: pd.Series) -> pd.DataFrame:
        rows = []
        for *fields, row_links in zip(a_ids, b_ids, a_counts, b_counts, links):
            text = token_alignment.groups_text(*(np.frombuffer(field, "<u4") for field in fields))
            sizes = [len(field) // 4 for field in fields[:3]]
            rows.append((*sizes, len(row_links) // 8, hashlib.sha256(text.encode()).hexdigest() if text else ""))
        return pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256"])

    aligned = token_alignment.align_tokenizers(table(spark, folder, "documents"), a_path, b_path)
    digested = aligned.select("id", "links", digest("a_ids", "b_ids", "a_counts", "b_counts", "links").alias("digest"))
    # Written once, without the token ids: the corpus-wide counts need a second pass over the
    # links. Small row groups keep little of them in an executor's memory.
    linked = digested.select(F.col("id").alias("doc_id"), "digest.*", "links")
    linked = materialize(linked, "token-links", **{"compression": "zstd", "parquet.block.size": str(16 << 20)})
    b_size = sentencepiece.SentencePieceProcessor(model_file=b_path).get_piece_size()
    totals = token_alignment.link_totals(linked, token_alignment.count_links(linked, b_size))
    return totals.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity and whether it counts as toxic, learnt from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs.where(~quality.held_out(F.col("doc_id"))), table(spark, folder, "labels"))
    scored = toxicity.score_documents(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= LEAST_TOXICITY).cast("int").alias("predicted"),
    )
