"""Packing tokenised documents into sequences of one length.

Each piece of a document goes where the sum of squares over open sequences,
counted by the room they have left, becomes smallest. That keeps all kinds of
gaps in stock, so that later pieces find a place that fits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.batches import in_small_batches, slices_by_bytes
from starloom.llm.word_tokens import word_tokenizer

SLICE_BYTES = 1 << 19


class SumOfSquaresPacker:
    """Places pieces one by one into sequences of `capacity` tokens."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        # How many open sequences have each amount of room, and which ones.
        self.open = np.zeros(capacity + 1, np.int64)
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of `length` tokens."""
        # Moving a sequence from room r to r - length changes the sum of squares by
        # 2 (open[r - length] - open[r]) + 2. Full sequences no longer count, and a
        # new one only adds to its gap.
        change = 2 * (self.open[: self.capacity - length + 1] - self.open[length:]) + 2
        change[0] = 1 - 2 * self.open[length]
        change[self.open[length:] == 0] = np.iinfo(np.int64).max
        if length < self.capacity:
            change[-1] = 2 * self.open[self.capacity - length] + 1
        else:
            change[-1] = 0
        room = int(change.argmin()) + length
        if room == self.capacity:
            sequence, self.sequences = self.sequences, self.sequences + 1
        else:
            sequence = self.with_room[room].pop()
            self.open[room] -= 1
        if room > length:
            self.with_room[room - length].append(sequence)
            self.open[room - length] += 1
        return sequence, self.capacity - room


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every whole text with `end_id` after it, cut only where a document
    exceeds `capacity`: `id`, `piece` from 0, `start` (ids of the document before
    it), `length` and `ids` (little-endian unsigned 32-bit integers)."""

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        for frame in frames:
            texts = [text or b"" for text in frame["text"]]
            for part in slices_by_bytes(texts, SLICE_BYTES):
                ids, lengths = tokenizer.encode(texts[part])
                ids = np.insert(ids.astype("<u4"), np.cumsum(lengths), end_id)
                ends = np.cumsum(lengths + 1)
                pieces = -(-(lengths + 1) // capacity)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(ends - lengths - 1, pieces) + piece * capacity
                stops = np.minimum(starts + capacity, np.repeat(ends, pieces))
                yield pd.DataFrame(
                    {
                        "id": frame["id"].iloc[part].repeat(pieces), "piece": piece, "start": piece * capacity,
                        "length": stops - starts, "ids": [ids[i:j].tobytes() for i, j in zip(starts, stops)],
                    }
                )

    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = dict(texts.dtypes)["id"]
    return texts.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents (see tokenised_pieces) with their place:
    `sequence_id`, and `offset` in the sequence, without gaps from 0.

    Pieces are dealt evenly to the tasks, and each task fills sequences of its
    own, longest pieces first; at its end only the last few are not full. A
    null text counts as empty, and rows that share an id are all packed.
    """

    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, first = SumOfSquaresPacker(capacity), TaskContext.get().partitionId() << 40
        for frame in frames:
            places = np.array([packer.place(length) for length in frame["length"].tolist()], np.int64).reshape(-1, 2)
            yield frame.assign(sequence_id=first + places[:, 0], offset=places[:, 1])

    pieces = tokenised_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col)
    schema = T.StructType([*pieces.schema, *(T.StructField(name, T.LongType()) for name in ("sequence_id", "offset"))])
    dealt = pieces.repartition("id", "piece").sortWithinPartitions(F.desc("length"), "id", "piece")
    return dealt.mapInPandas(pack, schema)
