"""Token ids of a corpus in compact files.

Ids are replaced by their rank in the corpus, most frequent first, and each rank
takes one to four bytes, as few as it needs. The byte counts stand apart in
control bytes, two bits a rank, so that a table lookup finds where every rank
lies and whole documents decode without a loop.

A token folder holds two Parquet tables: `ranks` (`rank`, `token_id`) and
`documents` in ascending id order (`shard`, `id`, `shard_start`, `n_tokens`,
`control`, `data`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches, slices_by_bytes
from starloom.llm.word_tokens import word_tokenizer
from starloom.session import fresh_path

SLICE_BYTES = 1 << 19
# For each control byte, which bytes of its four little-endian ranks are stored.
STORED = np.arange(4) <= ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3)[:, :, None]


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of some ranks below 2^32."""
    ranks = ranks.astype("<u4")
    sizes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    fours[: len(ranks)] = sizes
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= sizes[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` ranks that encode_ranks turned into these bytes."""
    ranks = np.zeros((n, 4), np.uint8)
    ranks[STORED[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:n]] = np.frombuffer(data, np.uint8)
    return ranks.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append `end_id` to each, and write a new token `folder`.

    Texts are tokenised once. Their ids, two bytes each for vocabularies of up to
    65,536 tokens, go to a work table, from which ids are counted and documents
    put in order. A null text counts as empty; null ids come first; rows that
    share an id are all kept. The tokenizer must be fit for WordTokenizer.
    """
    spark = docs.sparkSession
    coded_path = fresh_path(spark, "token-ids")
    _coded(docs, tokenizer_path, end_id, id_col, text_col).write.option("compression", "zstd").parquet(coded_path)
    coded = spark.read.parquet(coded_path)
    rank_table(coded).write.parquet(f"{folder}/ranks")
    ranks = spark.read.parquet(f"{folder}/ranks").toPandas()  # one row per token of the vocabulary at most
    rank_of = np.zeros(ranks["token_id"].max() + 1 if len(ranks) else 1, np.uint32)
    rank_of[ranks["token_id"]] = ranks["rank"]
    shared = spark.sparkContext.broadcast(rank_of)

    def encode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_tokenizer.cache_clear()
        start, shard = 0, TaskContext.get().partitionId()
        for frame in frames:
            rows = [np.frombuffer(ids, f"<u{width}") for ids, width in zip(frame["ids"], frame["width"])]
            lengths = np.fromiter(map(len, rows), np.int64, len(rows))
            ends = np.cumsum(lengths)
            pairs = [encode_ranks(shared.value[ids]) for ids in rows]
            yield pd.DataFrame(
                {
                    "shard": shard, "id": frame["id"], "shard_start": start + ends - lengths, "n_tokens": lengths,
                    "control": [control for control, _ in pairs], "data": [data for _, data in pairs],
                }
            )
            start += int(lengths.sum())

    kind = dict(coded.dtypes)["id"]
    coded.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(
        encode, f"shard int, id {kind}, shard_start long, n_tokens long, control binary, data binary"
    ).write.option("compression", "zstd").parquet(f"{folder}/documents")


def _coded(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """`id`, token `ids` as little-endian integers of `width` bytes, for every row."""

    def code(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        for frame in frames:
            texts = [text or b"" for text in frame["text"]]
            for part in slices_by_bytes(texts, SLICE_BYTES):
                ids, lengths = tokenizer.encode(texts[part])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                ends = np.cumsum(lengths + 1)
                cut = [ids[start:end].tobytes() for start, end in zip(ends - lengths - 1, ends)]
                yield pd.DataFrame({"id": frame["id"].iloc[part], "width": ids.itemsize, "ids": cut})

    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInPandas(code, f"id {dict(texts.dtypes)['id']}, width int, ids binary")


def count_tokens(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many `times` each `token_id` stands in coded documents.

    Spark gives these documents to the Python processes that tokenised them. The
    words these remember would take memory until the job ends, so they are forgotten.
    """
    word_tokenizer.cache_clear()
    totals = np.zeros(0, np.int64)
    for frame in frames:
        for width, same in frame.groupby("width"):
            found = np.bincount(np.frombuffer(b"".join(same["ids"]), f"<u{width}"), minlength=len(totals))
            found[: len(totals)] += totals
            totals = found
    seen = np.flatnonzero(totals)
    yield pd.DataFrame({"token_id": seen, "times": totals[seen]})


def rank_table(coded: DataFrame) -> DataFrame:
    """`rank` of every `token_id` in the coded corpus, from 0, most frequent first."""
    counts = coded.select("width", "ids").mapInPandas(count_tokens, "token_id int, times long")
    counts = counts.groupBy("token_id").agg(F.sum("times").alias("times"))
    # The window sees no more rows than the vocabulary has tokens.
    order = Window.orderBy(F.desc("times"), "token_id")
    return counts.select((F.row_number().over(order) - 1).alias("rank"), "token_id")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a token folder: `id`, `start` (ids of all documents before
    it), `n_tokens` and `ids` (little-endian unsigned 32-bit integers)."""
    ranks = spark.read.parquet(f"{folder}/ranks").toPandas()  # one row per token of the vocabulary at most
    token_of = np.zeros(len(ranks), "<u4")
    token_of[ranks["rank"]] = ranks["token_id"]
    shared = spark.sparkContext.broadcast(token_of)

    @F.pandas_udf("binary")
    def decode(control: pd.Series, data: pd.Series, n_tokens: pd.Series) -> pd.Series:
        return pd.Series([shared.value[decode_ranks(*row)].tobytes() for row in zip(control, data, n_tokens)], dtype=object)

    docs = spark.read.parquet(f"{folder}/documents")
    shards = docs.groupBy("shard").agg(F.sum("n_tokens").alias("tokens")).toPandas().sort_values("shard")
    starts = shards["tokens"].cumsum() - shards["tokens"]
    # One row per file: far fewer than the session's tasks.
    before = spark.createDataFrame(pd.DataFrame({"shard": shards["shard"], "before": starts}), "shard int, before long")
    return docs.join(F.broadcast(before), "shard").select(
        "id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens",
        decode("control", "data", "n_tokens").alias("ids"),
    )
