"""Casting named columns in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_timestamps(df: DataFrame, columns: list[str], strict: bool = False) -> DataFrame:
    """Replace each named column by its timestamp value, in place.

    A text that does not convert becomes null, or fails the query in strict
    mode.  A column that does not exist fails at analysis, before any data
    is read.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        # Resolving the name raises Spark's own error for an unknown column.
        df.select(*missing)
    return df.withColumns({
        c: (F.col(c).cast("timestamp") if strict else F.col(c).try_cast("timestamp"))
        for c in columns})
