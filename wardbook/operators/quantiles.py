"""Quantiles: exact (linear interpolation) and approximate, globally or per group.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task's buffer, which a group holding a third of 100 TB cannot afford.
``exact_quantiles`` instead counts equal values first, so that a very common value
is one row, adds the counts up in ascending order over all tasks, and picks the
values at the two ranks around each requested position. ``approx_quantiles`` uses the
bounded-size sketch of ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.running import running_totals
from wardbook.session import written


def value_ranks(df: DataFrame, value_col: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Each distinct non-null value once per group, with ``copies`` and ``upto``, the rank of its last copy.

    The result is stored, so quantiles and counts of the same values read it again
    instead of computing the input again.
    """
    groups = list(partition_by)
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*groups, value_col).agg(F.count("*").alias("copies"))
    return written(running_totals(counts, groups, [value_col], "copies", "upto"), "value-ranks")


def quantiles_of_ranks(
    ranks: DataFrame, value_col: str, probs: Mapping[str, float], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Quantiles from :func:`value_ranks`: one row per group, columns ``n`` and each name."""
    groups = list(partition_by)
    if groups:
        sizes = ranks.groupBy(*groups).agg(F.max("upto").alias("n"))
        sized = ranks.join(sizes, groups)
    else:
        sized = ranks.withColumn("n", ranks.agg(F.max("upto")).scalar())

    def value_at(rank: Column) -> Column:
        holds = (F.col("upto") - F.col("copies") < rank) & (rank <= F.col("upto"))
        return F.max(F.when(holds, F.col(value_col)))

    places = {name: F.lit(float(p)) * (F.col("n") - 1) for name, p in probs.items()}
    # n is constant within a group; grouping by it also yields no row for an empty input.
    found = sized.groupBy(*groups, "n").agg(
        *[value_at(F.floor(h) + 1).alias(f"_{name}_low") for name, h in places.items()],
        *[value_at(F.ceil(h) + 1).alias(f"_{name}_high") for name, h in places.items()],
    )
    between = lambda name, h: F.col(f"_{name}_low") + (h - F.floor(h)) * (F.col(f"_{name}_high") - F.col(f"_{name}_low"))
    return found.select(*groups, "n", *[between(name, h).alias(name) for name, h in places.items()])


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Mapping[str, float],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """One row per group with column ``name`` = quantile ``p`` for each (name, p), and ``n``.

    Quantile p of the sorted non-null values x0..x(n-1): with h = p(n-1),
    ``x[floor h] + (h - floor h) * (x[ceil h] - x[floor h])``. Groups without
    values are absent (no rows at all for an empty global input).
    """
    groups = list(partition_by)
    return quantiles_of_ranks(value_ranks(df, value_col, groups), value_col, probs, groups)


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Mapping[str, float],
    partition_by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles from ``percentile_approx``: each is one of the values, rank error <= n/accuracy."""
    names = list(probs)
    arr = F.percentile_approx(F.col(value_col), [float(probs[k]) for k in names], accuracy)
    agg = df.groupBy(*partition_by).agg(arr.alias("_qs"))
    return agg.select(*partition_by, *[F.col("_qs")[i].alias(k) for i, k in enumerate(names)])


def iqr_fences(q1: Column, q3: Column, whisker: float = 1.5) -> dict[str, Column]:
    """IQR, lower and upper fences from the first and third quartile."""
    iqr = q3 - q1
    return {
        "iqr": iqr,
        "lower_bound": q1 - F.lit(whisker) * iqr,
        "upper_bound": q3 + F.lit(whisker) * iqr,
    }
