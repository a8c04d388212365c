"""Helpers for Python tasks that receive their rows in batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(texts: DataFrame) -> DataFrame:
    """`texts`, whose session from now on hands rows to Python in batches of about
    8 MB. By default a batch is counted in rows, and long texts make it large.
    A limit that the session has already is kept."""
    if texts.sparkSession.conf.get(BATCH_BYTES, None) is None:
        texts.sparkSession.conf.set(BATCH_BYTES, str(8 << 20))
    return texts


def slices_by_bytes(texts: Sequence[bytes], limit: int) -> Iterator[slice]:
    """Slices of `texts` of about `limit` bytes each (one text at least), so that
    the arrays made for a slice stay small whatever the batch holds."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by `keys` so that no frame ends inside a group.

    At most one group is carried from frame to frame."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame[keys].iloc[-1]
        inside = (frame[keys] == last).all(axis=1).to_numpy()
        start = len(frame) - int(inside[::-1].argmin() if not inside.all() else len(frame))
        if start == 0 and (not held or (held[-1][keys].iloc[-1] == last).all()):
            held.append(frame)
            continue
        if held or start:
            yield pd.concat([*held, frame.iloc[:start]], ignore_index=True)
        held = [frame.iloc[start:]]
    if held:
        yield pd.concat(held, ignore_index=True)
