"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are linked when they differ in a few bits. Candidates come from an
embedding of each fingerprint as the bit counts of 32 two-bit segments: the
Manhattan distance of two such vectors never exceeds the number of differing
bits. A grid over groups of segments brings vectors within that distance
together, and the bits themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches, whole_groups
from starloom.llm.cells import SMALL_GROUP, group_bounds, pairs_in_groups, spanning_links, split_cells
from starloom.llm.components import connected_components
from starloom.session import materialize

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
# Fingerprints compared in one block of a grid cell.
MOST_IN_BLOCK = 40_000


def simhash(text: bytes | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed long.

    Letters A-Z count as lower case and words end at ASCII white space. Each
    run of `shingle` words, joined by single spaces, votes with its XXH64; a
    bit is set where more than half of the votes have it. A text of fewer
    words votes as a whole, and one without words gets 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(first), 1 << 16):
        spans = zip(first[at : at + (1 << 16)], last[at : at + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(first), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """`id` and SimHash `fingerprint` (long) of every row; a null text counts as empty."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle) for text in texts], dtype="int64")

    return in_small_batches(docs).select(F.col(id_col).alias("id"), of_texts(F.col(text_col).cast("binary")).alias("fingerprint"))


def near_components(marked: DataFrame, most_bits: int = 4) -> DataFrame:
    """Each row of `marked` (`id`, `fingerprint`) with `component`: the smallest
    id among all rows reached over fingerprints that differ in `most_bits` bits
    or fewer.

    Equal fingerprints are one node, so copies cost nothing beyond a count.
    Rows with a null id belong to a component but never name it; a component
    of such rows only has a null name.
    """
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "fingerprints")
    roots = connected_components(fingerprint_links(classes, most_bits))
    linked = classes.join(
        roots.unionByName(roots.select(F.col("root").alias("node"), "root")).distinct()
        .withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    names = linked.groupBy("root").agg(F.min("least_id").alias("name"))
    named = linked.join(names, "root").select("fingerprint", "name", F.lit(True).alias("is_linked"))
    components = classes.join(named, "fingerprint", "left").select(
        "fingerprint", F.when(F.col("is_linked"), F.col("name")).otherwise(F.col("least_id")).alias("component")
    )
    return marked.join(materialize(components, "fingerprint-components"), "fingerprint")


def fingerprint_links(classes: DataFrame, most_bits: int) -> DataFrame:
    """Links (`a`, `b`) that connect distinct fingerprints as all pairs within
    `most_bits` differing bits would."""
    cells = classes.select("fingerprint", F.explode(_grid_cells(F.col("fingerprint"), most_bits)).alias("cell"))
    cells = cells.select("fingerprint", F.col("cell.grid").alias("grid"), F.col("cell.counts").alias("counts"))
    cells = cells.select("fingerprint", F.xxhash64("grid", "counts").alias("cell"))
    blocks = split_cells(cells, "cell", MOST_IN_BLOCK).select("cell", "block", "fingerprint")

    def link(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["cell", "block"]):
            yield _links_in_cells(frame, most_bits)

    sorted_blocks = blocks.repartition("cell", "block").sortWithinPartitions("cell", "block")
    return sorted_blocks.mapInPandas(link, "a long, b long")


def _segment_counts(bits: Column) -> Column:
    """The bit count of every two-bit segment, in unary: 00, 01 or 11. The
    differing bits of two such words are the Manhattan distance of the counts."""
    upper = F.shiftrightunsigned(bits, 1)
    either = bits.bitwiseOR(upper).bitwiseAND(F.lit(LOW_BITS))
    both = bits.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _grid_cells(bits: Column, most_bits: int) -> Column:
    """The grid cells of a fingerprint, one for every two groups of segments.

    The segments form `most_bits` + 2 groups. Counts at a Manhattan distance of
    at most `most_bits` differ in that many groups or fewer, so they agree in
    two groups at least and share that cell.
    """
    groups = np.array_split(np.arange(SEGMENTS), most_bits + 2)
    masks = [sum(3 << int(2 * segment) for segment in group) for group in groups]
    counts = _segment_counts(bits)
    return F.array(
        *[
            F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(_signed(a | b))).alias("counts"))
            for i, (a, b) in enumerate(combinations(masks, 2))
        ]
    )


def _signed(word: int) -> int:
    return word - (1 << 64) if word >> 63 else word


def _links_in_cells(frame: pd.DataFrame, most_bits: int) -> pd.DataFrame:
    """Links within each (cell, block) of a frame sorted by both."""
    bits = frame["fingerprint"].to_numpy().view(np.uint64)
    upper = bits >> np.uint64(1)
    low = np.uint64(LOW_BITS)
    counts = ((bits | upper) & low) | ((bits & upper & low) << np.uint64(1))

    def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        close = np.bitwise_count(counts[i] ^ counts[j]) <= most_bits
        return close & (np.bitwise_count(bits[i] ^ bits[j]) <= most_bits)

    starts, sizes = group_bounds(frame, ["cell", "block"])
    small = sizes <= SMALL_GROUP
    tails, heads = [], []
    for i, j in pairs_in_groups(starts[small], sizes[small]):
        linked = near(i, j)
        tails.append(i[linked])
        heads.append(j[linked])
    for start, size in zip(starts[~small], sizes[~small]):
        a, b = spanning_links(int(size), lambda i, j: near(start + i[:, None], start + j[None, :]))
        tails.append(start + a)
        heads.append(start + b)
    a, b = (bits[np.concatenate([*x, np.empty(0, int)])].view(np.int64) for x in (tails, heads))
    return pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """The rows of `docs`, unchanged, without those whose near-duplicate
    component has a smaller id. Rows with a null id stay only where no
    near-duplicate has an id; of rows that share an id, all or none stay."""
    marked = materialize(fingerprints(docs, id_col, text_col, shingle), "document-fingerprints")
    extra = near_components(marked, most_bits).where(~F.col("id").eqNullSafe(F.col("component"))).select("id")
    extra = materialize(extra.distinct(), "near-duplicates")
    rows = docs.alias("kept").join(extra.alias("extra"), F.col(f"kept.{id_col}").eqNullSafe(F.col("extra.id")), "left_anti")
    return rows.select("kept.*")
