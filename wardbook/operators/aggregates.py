"""Aggregation operators: shares, breakdowns, histograms, pivots, weighted means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.buckets import floor_bin
from wardbook.functions.numeric import percent_of, round2


def share_of_total(
    df: DataFrame,
    value_col: str,
    out_col: str,
    partition_by: Sequence[str] = (),
    rounded: bool = True,
) -> DataFrame:
    """Add ``value * 100 / total``, the total taken over all rows (or per group); 0.0 for a zero total.

    Without groups the total is a scalar subquery, planned once; with groups it
    is a per-group aggregate joined back on the group keys. Neither gathers
    the rows in one task.
    """
    if not partition_by:
        total = df.select(F.sum(value_col)).scalar()
        return df.withColumn(out_col, percent_of(F.col(value_col), total, rounded))
    totals = df.groupBy(*partition_by).agg(F.sum(value_col).alias("_total"))
    return (
        df.join(totals, list(partition_by))
        .withColumn(out_col, percent_of(F.col(value_col), F.col("_total"), rounded))
        .drop("_total")
    )


def breakdowns(
    df: DataFrame,
    dims: Sequence[str],
    count_col: str = "encounter_count",
    dimension_col: str = "dimension",
    value_col: str = "value",
) -> DataFrame:
    """Single-attribute counts for several attributes at once, in long form.

    The rows are first counted at the combined grain of all attributes (one
    shuffle, combined map-side); the small cross-tab is then rolled up to each
    single attribute with grouping sets, one pass over it.
    """
    crosstab = df.groupBy(*dims).agg(F.count(F.lit(1)).alias("_n"))
    rolled = crosstab.groupingSets([[d] for d in dims], *dims).agg(
        F.sum("_n").alias(count_col), F.grouping_id().alias("_gid")
    )
    # grouping_id has bit (len-1-i) set when dims[i] is rolled up.
    width = len(dims)
    dim_name = None
    dim_value = None
    for i, d in enumerate(dims):
        gid = ((1 << width) - 1) ^ (1 << (width - 1 - i))
        cond = F.col("_gid") == gid
        dim_name = F.when(cond, F.lit(d)) if dim_name is None else dim_name.when(cond, F.lit(d))
        value = F.col(d).cast("string")
        dim_value = F.when(cond, value) if dim_value is None else dim_value.when(cond, value)
    return rolled.select(
        dim_name.alias(dimension_col), dim_value.alias(value_col), F.col(count_col).cast("bigint")
    )


def histogram(
    df: DataFrame,
    value_col: str,
    width: int,
    start_col: str = "bin_start",
    end_col: str = "bin_end",
    count_col: str = "encounter_count",
    bin_type: str = "bigint",
) -> DataFrame:
    """Counts per fixed-width bin ``[width*floor(v/width), +width)``; empty bins absent."""
    start = floor_bin(F.col(value_col), width).cast(bin_type)
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(start.alias(start_col))
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(start_col, (F.col(start_col) + F.lit(width)).cast(bin_type).alias(end_col), count_col)
    )


def pivot_counts(
    df: DataFrame,
    row_col: str,
    col_col: str,
    values: Mapping[str, str],
    total_col: str,
) -> DataFrame:
    """A row per ``row_col`` value with a count column per listed ``col_col`` value and a row total.

    ``values`` maps output column name -> value. Counts are 0, never null; the
    total also counts values not listed. One aggregate, one shuffle.
    """
    aggs = [F.count_if(F.col(col_col) == F.lit(v)).cast("bigint").alias(name) for name, v in values.items()]
    return df.groupBy(row_col).agg(*aggs, F.count(F.lit(1)).alias(total_col))


def weighted_mean(
    df: DataFrame,
    value_col: str,
    weight_col: str,
    out_col: str,
    spread_col: str | None = None,
) -> DataFrame:
    """One row: ``sum(value*weight)/sum(weight)`` rounded to 2 (null without rows), and max-min spread."""
    aggs = [round2(F.sum(F.col(value_col) * F.col(weight_col)) / F.sum(weight_col)).alias(out_col)]
    if spread_col:
        aggs.append(round2(F.max(value_col) - F.min(value_col)).alias(spread_col))
    return df.agg(*aggs)


def conform(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` in its order and types; columns the frame lacks are added as nulls."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def category_rank(c: str, order: Sequence[str]) -> Column:
    """Position of the value in a fixed category order (1-based); unlisted values sort last."""
    position = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(c)).cast("int")
    return F.when(position > 0, position).otherwise(F.lit(len(order) + 1))
