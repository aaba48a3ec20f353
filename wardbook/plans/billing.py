"""Billing questions over valid bills of the clean encounters.

A bill is valid when its amount is not negative (``billing_is_valid = 1``);
invalid bills stay in the table but are excluded from every money figure, and
their count is reported so the exclusion is visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.numeric import percent_of, round2
from wardbook.operators.quantiles import approx_quantiles, iqr_fences, quantiles_of_ranks, value_ranks
from wardbook.schema import ENCOUNTER_DETAIL_COLUMNS, SOURCE_ORDER
from wardbook.session import written


def valid_bills(enc: DataFrame) -> DataFrame:
    return enc.where(F.col("billing_is_valid") == 1)


def billing_by(enc: DataFrame, key: str, with_total: bool = True) -> DataFrame:
    """Per ``key``: valid bill count, mean, and (optionally) total and percent of all valid money.

    Percentages divide unrounded totals by the sum over the returned rows
    (0.0 when that sum is 0); the window sees one row per key value.
    """
    agg = valid_bills(enc).groupBy(key).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("billing_amount").alias("_total"),
        F.avg("billing_amount").alias("_avg"),
    )
    if not with_total:
        return agg.select(key, "encounter_count", round2(F.col("_avg")).alias("avg_billing"))
    grand = F.sum("_total").over(Window.partitionBy())
    return agg.select(
        key,
        "encounter_count",
        round2(F.col("_total")).alias("total_billing"),
        round2(F.col("_avg")).alias("avg_billing"),
        percent_of(F.col("_total"), grand).alias("pct_of_total_billing"),
    )


def data_quality(enc: DataFrame) -> DataFrame:
    """Total encounters, valid and invalid bills, and the invalid percentage."""
    agg = enc.agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_if(F.col("billing_is_valid") == 1).cast("bigint").alias("valid_billing_rows"),
        F.count_if(F.col("billing_is_valid") == 0).cast("bigint").alias("invalid_billing_rows"),
    )
    return agg.withColumn(
        "invalid_billing_percentage", percent_of(F.col("invalid_billing_rows"), F.col("total_encounters"))
    )


def above_average_summary(enc: DataFrame) -> DataFrame:
    """Mean valid bill, number of valid bills, and how many (and what percent) lie strictly above it.

    The mean is a scalar subquery over the same valid bills, planned once.
    """
    valid = valid_bills(enc).select("billing_amount")
    mean = valid.select(F.avg("billing_amount")).scalar()
    agg = valid.agg(
        F.avg("billing_amount").alias("_mean"),
        F.count(F.lit(1)).alias("valid_billing_count"),
        F.count_if(F.col("billing_amount") > mean).cast("bigint").alias("above_average_count"),
    )
    return agg.select(
        round2(F.col("_mean")).alias("overall_avg_billing"),
        "valid_billing_count",
        "above_average_count",
        percent_of(F.col("above_average_count"), F.col("valid_billing_count")).alias("above_average_pct"),
    )


def _detail(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in ENCOUNTER_DETAIL_COLUMNS if c != "billing_amount"],
        round2(F.col("billing_amount")).alias("billing_amount"),
    )


def above_average_rows(enc: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` highest valid bills strictly above the mean valid bill, with encounter details.

    Ordered by amount descending, then source order. Bills above the mean are a
    prefix of that order, so the top ``limit`` of all valid bills, filtered to
    those above the mean, is the answer: a bounded top-k per task, then a
    merge of ``limit`` rows per task.
    """
    valid = valid_bills(enc)
    mean = valid.select(F.avg("billing_amount")).scalar()
    order = [F.desc("billing_amount"), *[F.asc(c) for c in SOURCE_ORDER]]
    top = valid.orderBy(*order).limit(limit)
    return _detail(top.where(F.col("billing_amount") > mean).orderBy(*order))


def above_average_with_summary(enc: DataFrame, limit: int = 100) -> DataFrame:
    """:func:`above_average_rows` with :func:`above_average_summary` on every row.

    If no bill exceeds the mean, one row holds the summary alone.
    """
    rows, summary = above_average_rows(enc, limit), above_average_summary(enc)
    # One row meets at most ``limit`` rows.
    return summary.join(rows, F.lit(True), "left").select(*rows.columns, *summary.columns)


QUARTILES = {"q1": 0.25, "q3": 0.75}
FENCE_COLUMNS = ("q1", "q3", "iqr", "lower_bound", "upper_bound")


def _fences(ranks: DataFrame, groups: list[str]) -> DataFrame:
    q = quantiles_of_ranks(ranks, "billing_amount", QUARTILES, groups)
    fences = iqr_fences(F.col("q1"), F.col("q3"))
    return q.select(*groups, "n", "q1", "q3", *[v.alias(k) for k, v in fences.items()])


def iqr_fences_of(enc: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Exact quartiles, IQR, fences and outlier counts of valid bills (globally or per group).

    Equal amounts are counted together first; quartiles and outlier counts both come
    from those counts, so neither a common amount nor a large group fills a task.
    Outliers lie strictly outside the unrounded fences. Without groups the result is
    one row, with null quartiles and zero counts when there are no valid bills.
    """
    groups = list(partition_by)
    ranks = value_ranks(valid_bills(enc), "billing_amount", groups)
    fences = written(_fences(ranks, groups), "iqr-fences")
    amount = F.col("billing_amount")
    outside = F.coalesce(F.sum(F.when((amount < F.col("lower_bound")) | (amount > F.col("upper_bound")), F.col("copies"))), F.lit(0))
    if groups:
        stats = ranks.join(fences, groups).groupBy(*groups, *FENCE_COLUMNS, "n").agg(outside.alias("outlier_count"))
    else:
        # One small row, whose values join the counts as scalars.
        bounds = {k: fences.select(k).scalar() for k in (*FENCE_COLUMNS, "n")}
        stats = ranks.withColumns({k: bounds[k] for k in ("lower_bound", "upper_bound")}).agg(outside.alias("outlier_count"))
        stats = stats.withColumns(bounds)
    return stats.select(
        *groups,
        *[round2(F.col(k)).alias(k) for k in FENCE_COLUMNS],
        F.coalesce("n", F.lit(0)).cast("bigint").alias("valid_billing_count"),
        F.col("outlier_count").cast("bigint"),
        percent_of(F.col("outlier_count"), F.col("n")).alias("outlier_percentage"),
    )


def iqr_outlier_rows(enc: DataFrame) -> DataFrame:
    """Every valid bill strictly outside the IQR fences, with encounter details, highest first.

    The fences come from the amounts alone; only outliers are sorted with their details.
    """
    fences = written(_fences(value_ranks(valid_bills(enc), "billing_amount"), []), "iqr-fences")
    lower, upper = (fences.select(k).scalar() for k in ("lower_bound", "upper_bound"))
    amount = F.col("billing_amount")
    out = valid_bills(enc).where((amount < lower) | (amount > upper))
    return _detail(out.orderBy(F.desc("billing_amount"), *[F.asc(c) for c in SOURCE_ORDER]))


def approximate_quartiles(enc: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median, q3 of valid bills (rank error at most n / accuracy)."""
    return approx_quantiles(
        valid_bills(enc), "billing_amount", {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy=accuracy
    )
