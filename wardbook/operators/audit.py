"""Audit operators: schema checks, null counts, referential integrity."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_columns(actual: Iterable[str], required: Sequence[str]) -> list[str]:
    """Required column names absent from ``actual`` (exact, case-sensitive), sorted."""
    have = set(actual)
    return sorted(c for c in required if c not in have)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long table (column_name, null_count) from a single aggregate over the frame."""
    cols = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "null_count")


def fk_orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """One row: fact rows whose ``key`` has no match in ``dim``, and the distinct keys among them.

    A null key makes its row an orphan but isn't counted as a distinct key.
    """
    keys = dim.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = fact.select(key).join(keys, fact[key] == keys["_k"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows"), F.countDistinct(key).alias("orphan_ids"))
