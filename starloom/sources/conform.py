"""Fitting incoming rows to a declared table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, by: str = "name") -> DataFrame:
    """Return `df` with exactly the columns of `schema`, in its order and types.

    `by="name"` matches columns by name (case-insensitive, any order);
    `by="position"` takes them in order. Values are cast explicitly, so quoted
    numbers, dates given as text and 0/1 flags become the declared types; a
    declared column missing from `df` is an error.
    """
    if by == "position":
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
        sources = list(df.columns)
    elif by == "name":
        lower = {c.lower(): c for c in df.columns}
        missing = [f.name for f in schema.fields if f.name.lower() not in lower]
        if missing:
            raise ValueError(f"missing columns {missing}")
        sources = [lower[f.name.lower()] for f in schema.fields]
    else:
        raise ValueError("by must be 'name' or 'position'")
    return df.select(
        *[_cast(F.col(f"`{src}`"), field.dataType).alias(field.name)
          for src, field in zip(sources, schema.fields)]
    )


def _cast(column, data_type: T.DataType):
    if isinstance(data_type, T.BooleanType):
        # 0/1 flags and true/false text both become booleans.
        text = F.lower(F.trim(column.cast("string")))
        return (F.when(text.isin("1", "true"), F.lit(True))
                .when(text.isin("0", "false"), F.lit(False)))
    return column.cast(data_type)
