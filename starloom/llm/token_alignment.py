"""Alignment of two tokenizers over the bytes of the same texts.

Incidence matrices say which bytes each token covers. The product of one
tokenizer's matrix with the transpose of the other's links tokens that overlap,
and the product of their incidences with groups links tokens that share a group:
the stretch between two places where tokens of both end. Matrices are kept as
compressed sparse rows and multiplied row by row.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.batches import in_small_batches, slices_by_bytes
from starloom.llm.token_counts import byte_symbols

# Neither tokenizer has tokens that reach over a single space between other characters.
WORD_BORDER = re.compile(r"(?<=\S) (?=\S)")
# Distinct words remembered in one Python worker before it starts anew.
MOST_WORDS = 300_000
SLICE_BYTES = 1 << 19
MARKS = frozenset(".,;:!?")
ENDS, OVERLAPS, GROUPS = "ends", "overlaps", "groups"
FIELDS = ("a_ids", "b_ids", "a_counts", "b_counts", "links")


@dataclass
class Incidence:
    """A sparse matrix of ones: row i has its columns in `columns[starts[i]:starts[i + 1]]`."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_rows(cls, owners: np.ndarray, columns: np.ndarray, n_rows: int) -> Incidence:
        """From ones at (owner, column), with owners ascending."""
        return cls(np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=n_rows))]), columns)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product: row i is the sum of the rows of `other` that row i names."""
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        taken = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - ends + sizes, sizes)
        width = int(other.columns.max(initial=0)) + 1
        places, values = np.unique(np.repeat(rows, sizes) * width + other.columns[taken], return_counts=True)
        return places // width, places % width, values


@dataclass
class Tokens:
    """Tokens of one tokenizer in a row over some bytes: where each ends and its group."""

    ends: np.ndarray
    groups: np.ndarray

    def by_byte(self) -> np.ndarray:
        """The token that each byte belongs to."""
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))


def group_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[Tokens, Tokens]:
    """Both sides' tokens with the groups that their common ends cut."""
    common = np.intersect1d(a_ends, b_ends)
    return Tokens(a_ends, np.searchsorted(common, a_ends)), Tokens(b_ends, np.searchsorted(common, b_ends))


def linked_tokens(a: Tokens, b: Tokens, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (token of a, token of b) that share a group, overlap, or overlap and end together."""
    if kind == GROUPS:
        n = int(max(a.groups.max(initial=-1), b.groups.max(initial=-1))) + 1
        own = Incidence(np.arange(len(a.groups) + 1), a.groups)
        rows, columns, _ = own.times(Incidence.of_rows(b.groups, np.arange(len(b.groups)), n))
        return rows, columns
    owners_a, owners_b = a.by_byte(), b.by_byte()
    covered = Incidence.of_rows(owners_a, np.arange(len(owners_a)), len(a.ends))
    rows, columns, _ = covered.times(Incidence(np.arange(len(owners_b) + 1), owners_b))
    if kind == ENDS:
        together = a.ends[rows] == b.ends[columns]
        rows, columns = rows[together], columns[together]
    return rows, columns


class WordAligner:
    """Aligns whole texts word by word, each distinct word once.

    Side A is a byte-level tokenizers file that sees a space before the text,
    side B a sentencepiece model that adds this space itself. Special tokens'
    strings inside texts are plain text.
    """

    def __init__(self, a_path: str, b_path: str, kind: str):
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.kind = kind
        self.a_model = self.a.model
        symbols = byte_symbols()
        self.space = next(symbol for symbol, byte in symbols.items() if byte == 32)
        with open(a_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.a_bytes = {i: bytes(symbols[c] for c in token if c in symbols) for token, i in vocabulary.items()}
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.whole = np.zeros(0, bool)
        self.values = {name: np.zeros(0, np.uint64 if name == "links" else np.uint32) for name in FIELDS}
        self.ends = {name: np.zeros(1, np.int64) for name in FIELDS}

    def encode_a(self, word: str) -> list[int]:
        """Ids of a space and the word. Most words are ASCII letters with at most one mark
        behind them; there the places to cut are clear, and the model alone decides."""
        letters, mark = (word[:-1], word[-1:]) if word[-1:] in MARKS else (word, "")
        if not (letters.isascii() and letters.isalpha()):
            return self.a.encode(f" {word}", add_special_tokens=False).ids
        tokens = self.a_model.tokenize(self.space + letters)
        return [token.id for token in (tokens + self.a_model.tokenize(mark) if mark else tokens)]

    def learn(self, words: list[str]) -> None:
        """Align new words, all of them in one row of bytes."""
        a_ids, b_ids, whole = [], [], []
        for word, b in zip(words, self.b.encode(words, num_threads=1)):
            a = self.encode_a(word)
            raw = f" {word}".encode()
            same = b"".join(map(self.a_bytes.__getitem__, a)) == raw == b"".join(map(self.b_bytes.__getitem__, b))
            whole.append(same)
            a_ids.append(a if same else [])
            b_ids.append(b if same else [])
        lengths = {"a_ids": list(map(len, a_ids)), "b_ids": list(map(len, b_ids))}
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        a_ends = np.cumsum(self.a_sizes[a_ids])
        b_ends = np.cumsum(self.b_sizes[b_ids])
        a, b = group_tokens(a_ends, b_ends)
        rows, columns = linked_tokens(a, b, self.kind)
        found = {
            "a_ids": a_ids, "b_ids": b_ids, "a_counts": np.bincount(a.groups), "b_counts": np.bincount(b.groups),
            "links": a_ids[rows] * len(self.b_bytes) + b_ids[columns],
        }
        # Every word ends a group, so groups and links up to a word's last token are those of the words so far.
        last = np.cumsum(lengths["a_ids"])
        n_groups = np.concatenate([[0], a.groups + 1])[last]
        ends = {
            "a_ids": last, "b_ids": np.cumsum(lengths["b_ids"]), "a_counts": n_groups, "b_counts": n_groups,
            "links": np.searchsorted(rows, last),
        }
        for name in FIELDS:
            self.ends[name] = np.concatenate([self.ends[name], ends[name] + self.ends[name][-1]])
            self.values[name] = np.concatenate([self.values[name], found[name].astype(self.values[name].dtype)])
        self.whole = np.concatenate([self.whole, whole])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))

    def align(self, texts: list[bytes]) -> dict[str, list[bytes]]:
        """For each text, every field's numbers as bytes. Texts that are empty or that a
        tokenizer doesn't give back unchanged have no tokens."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        words = [WORD_BORDER.split(text.decode()) if text else [] for text in texts]
        if new := set(chain.from_iterable(words)) - self.known.keys():
            self.learn(list(new))
        n_words = np.fromiter(map(len, words), np.int64, len(words))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, n_words.sum())
        borders = np.concatenate([[0], np.cumsum(n_words)])
        broken = np.concatenate([[0], np.cumsum(~self.whole[numbers])])[borders]
        whole = np.diff(broken) == 0
        numbers = numbers[np.repeat(whole, n_words)]
        borders = np.concatenate([[0], np.cumsum(n_words * whole)])
        out = {}
        for name in FIELDS:
            starts, sizes = self.ends[name][numbers], np.diff(self.ends[name])[numbers]
            ends = np.cumsum(sizes)
            taken = self.values[name][np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)]
            cuts = np.concatenate([[0], ends])[borders]
            out[name] = [taken[start:end].tobytes() for start, end in zip(cuts, cuts[1:])]
        return out


@lru_cache(maxsize=1)
def word_aligner(a_path: str, b_path: str, kind: str) -> WordAligner:
    """The aligner of this Python process for two tokenizer files."""
    return WordAligner(a_path, b_path, kind)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, kind: str = ENDS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The aligned tokens of every whole text, as little-endian unsigned integers.

    Columns: `id`; `a_ids` and `b_ids` (32 bits each); `a_counts` and `b_counts`,
    how many tokens of each side every group holds (32 bits); and `links`, the
    linked pairs of occurrences, each as a id times the size of vocabulary B plus
    b id (64 bits). `kind` says which pairs are linked: those that end together
    (`ends`), overlap (`overlaps`) or share a group (`groups`).

    Null and empty texts, and texts that either tokenizer changes, have no
    tokens. Rows that share an id are all kept.
    """

    def align(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = word_aligner(a_path, b_path, kind)
        for frame in frames:
            texts = [text or b"" for text in frame["text"]]
            for part in slices_by_bytes(texts, SLICE_BYTES):
                yield pd.DataFrame({"id": frame["id"].iloc[part].array, **aligner.align(texts[part])})

    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    fields = ", ".join(f"{name} binary" for name in FIELDS)
    return texts.mapInPandas(align, f"id {dict(texts.dtypes)['id']}, {fields}")


def count_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """How often each pair of ids is linked in the corpus: `pair`, `times`, and `best`, whether
    no other pair with the same b id is linked more often. `b_size` is the size of vocabulary B."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs, times = np.unique(np.frombuffer(b"".join(frame["links"]), "<u8"), return_counts=True)
            yield pd.DataFrame({"pair": pairs.astype(np.int64), "times": times})

    counts = aligned.select("links").mapInPandas(count, "pair long, times long")
    counts = counts.groupBy("pair").agg(F.sum("times").alias("times")).withColumn("b_id", F.col("pair") % b_size)
    most = counts.groupBy("b_id").agg(F.max("times").alias("most"))
    return counts.join(most, "b_id").select("pair", "times", (F.col("times") == F.col("most")).alias("best"))


def link_totals(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """`aligned` with `n_best`, the number of links that are the best of their b id, and
    `count_sum`, the corpus-wide counts of all links added up.

    For links that end together. Of two such tokens one is the end of the other,
    so there are at most as many pairs as the vocabularies have bytes, twice over,
    and `counts` is small enough to go to every task.
    """
    table = counts.toPandas().sort_values("pair")
    pairs, times, best = (table[name].to_numpy() for name in ("pair", "times", "best"))
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, times.astype(np.int64), best.astype(bool)))

    @F.pandas_udf("n_best long, count_sum long")
    def totals(links: pd.Series) -> pd.DataFrame:
        known, times, best = shared.value
        rows = [np.searchsorted(known, np.frombuffer(row, "<i8")) for row in links]
        return pd.DataFrame({"n_best": [int(best[r].sum()) for r in rows], "count_sum": [int(times[r].sum()) for r in rows]},
                            dtype="int64")

    return aligned.withColumn("totals", totals("links")).select("*", "totals.*").drop("totals")


def groups_text(a_ids: np.ndarray, b_ids: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray) -> str:
    """All groups in order as text: `a1,a2|b1;a3|b2,b3`."""
    if not len(a_counts):
        return ""
    # Each group's a ids come first, then its b ids; each id is followed by a comma, or by | or ; where its side ends.
    a_counts, b_counts = a_counts.astype(np.int64), b_counts.astype(np.int64)
    a_last, b_last = np.cumsum(a_counts), np.cumsum(b_counts)
    ids = np.empty(len(a_ids) + len(b_ids), np.int64)
    ids[np.arange(len(a_ids)) + np.repeat(b_last - b_counts, a_counts)] = a_ids
    ids[np.arange(len(b_ids)) + np.repeat(a_last, b_counts)] = b_ids
    marks = np.zeros(len(ids), np.int64)
    marks[a_last + (b_last - b_counts) - 1] = 1
    marks[a_last + b_last - 1] = 2
    size = int(ids.max()) + 1
    return "".join(marked_numbers(1 << (size - 1).bit_length())[ids * 3 + marks])[:-1]


@lru_cache(maxsize=8)
def marked_numbers(size: int) -> np.ndarray:
    """The numbers below `size` as text, each followed by each of the three marks."""
    return np.array([f"{number}{mark}" for number in range(size) for mark in ",|;"], dtype=object)
