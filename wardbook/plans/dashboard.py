"""Dashboard questions over enriched clean encounters.

Every function takes the clean encounters (with ``condition_name`` and
``condition_category``), already restricted by a filter set if wanted, and
returns a small aggregated DataFrame. Each is one shuffle on its group keys
with map-side pre-aggregation; windows only ever see the aggregated rows (a
calendar of months, a handful of conditions), never the encounters.

Rounding is to 2 decimals, halves away from zero, after computing from
unrounded values. Means over no rows are null, counts are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.buckets import bucket_label
from wardbook.functions.numeric import percent_of, round2
from wardbook.operators.aggregates import breakdowns, histogram, pivot_counts, share_of_total, weighted_mean
from wardbook.operators.ranking import top_k
from wardbook.operators.trend import period_trend
from wardbook.schema import AGE_GROUPS_3, AGE_GROUPS_5, TEST_RESULTS

DAYS_PER_YEAR = 365.25


# --- headline figures ---------------------------------------------------------


def kpi_columns() -> list[Column]:
    """Aggregates of the headline row: count, mean stay, mean valid bill, date span, invalid count."""
    valid = F.col("billing_is_valid") == 1
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_encounters"),
        round2(F.avg("length_of_stay_days")).alias("avg_los_days"),
        round2(F.avg(F.when(valid, F.col("billing_amount")))).alias("avg_billing_amount"),
        F.min("admission_date").alias("min_admission_date"),
        F.max("admission_date").alias("max_admission_date"),
        F.count_if(F.col("billing_is_valid") == 0).cast("bigint").alias("invalid_billing_count"),
    ]


def kpi_summary(enc: DataFrame) -> DataFrame:
    """One row of headline figures; always one row, even over no encounters."""
    return enc.agg(*kpi_columns())


def kpi_by(enc: DataFrame, key: str) -> DataFrame:
    """Headline figures per value of ``key``, as a filter on that key would give each."""
    return enc.groupBy(key).agg(*kpi_columns())


def coverage_years(enc: DataFrame) -> DataFrame:
    """First and last admission date and the span between them in years (days / 365.25)."""
    lo, hi = F.min("admission_date"), F.max("admission_date")
    return enc.agg(lo.alias("min_admission_date"), hi.alias("max_admission_date")).withColumn(
        "span_years", F.datediff("max_admission_date", "min_admission_date") / F.lit(DAYS_PER_YEAR)
    )


# --- monthly trend ------------------------------------------------------------


def admission_month(c: str = "admission_date") -> Column:
    return F.date_format(F.col(c), "yyyy-MM")


def monthly_counts(enc: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Encounters per admission month (YYYY-MM); months without encounters are absent."""
    return enc.groupBy(*partition_by, admission_month().alias("month")).agg(
        F.count(F.lit(1)).alias("encounter_count")
    )


def monthly_trend(enc: DataFrame, min_rows: int = 1, partition_by: Sequence[str] = ()) -> DataFrame:
    """Monthly counts with previous month's count, percent change and 3-month rolling mean.

    ``min_rows=3`` leaves the rolling mean null until three months of history
    exist. ``partition_by`` computes one independent series per group.
    """
    return period_trend(monthly_counts(enc, partition_by), "month", "encounter_count", partition_by, 3, min_rows)


# --- facilities ---------------------------------------------------------------


def hospital_counts(enc: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    return enc.groupBy(*partition_by, "hospital_name").agg(F.count(F.lit(1)).alias("encounter_count"))


def top_hospitals(
    enc: DataFrame, k: int = 10, keep_ties: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Facilities with the most encounters and their competition rank.

    Exactly ``k`` rows by (count desc, name asc), or with ``keep_ties`` every
    facility ranked ``k`` or better. ``partition_by`` ranks within each group.
    """
    ranked = top_k(
        hospital_counts(enc, partition_by),
        "encounter_count",
        "hospital_name",
        k,
        "hospital_rank",
        partition_by,
        keep_ties,
    )
    return ranked.select(*partition_by, "hospital_name", "encounter_count", F.col("hospital_rank").cast("int"))


# --- conditions ---------------------------------------------------------------


def _shares_of(agg: DataFrame, count_col: str, out_col: str) -> DataFrame:
    # The aggregate has one row per condition (a curated handful): a window
    # over it is a single small task.
    total = F.sum(count_col).over(Window.partitionBy())
    return agg.withColumn(out_col, percent_of(F.col(count_col), total))


def condition_distribution(enc: DataFrame, min_count: int | None = None) -> DataFrame:
    """Encounters per condition with category and percentage share of the returned rows."""
    agg = enc.groupBy("condition_name", "condition_category").agg(F.count(F.lit(1)).alias("encounter_count"))
    if min_count is not None:
        agg = agg.where(F.col("encounter_count") >= min_count)
    return _shares_of(agg, "encounter_count", "percentage_share")


def los_by_condition(enc: DataFrame) -> DataFrame:
    """Mean length of stay per condition, with encounter counts."""
    return enc.groupBy("condition_name", "condition_category").agg(
        round2(F.avg("length_of_stay_days")).alias("avg_length_of_stay"),
        F.count(F.lit(1)).alias("encounter_count"),
    )


def los_by_condition_ranked(enc: DataFrame) -> DataFrame:
    """Conditions by mean stay, longest first (ties by name), with rank; conditions without stays left out."""
    per_condition = los_by_condition(enc).where(F.col("avg_length_of_stay").isNotNull())
    return per_condition.withColumn(
        "stay_rank", F.rank().over(Window.orderBy(F.desc("avg_length_of_stay"))).cast("int")
    ).orderBy(F.desc("avg_length_of_stay"), "condition_name")


def condition_profile(enc: DataFrame) -> DataFrame:
    """Count, share and mean stay per condition from one aggregate (no join, no fan-out)."""
    agg = enc.groupBy("condition_name", "condition_category").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        round2(F.avg("length_of_stay_days")).alias("avg_length_of_stay"),
    )
    return _shares_of(agg, "encounter_count", "percentage_share").select(
        "condition_name", "condition_category", "encounter_count", "percentage_share", "avg_length_of_stay"
    )


def los_weighted_mean_spread(los: DataFrame) -> DataFrame:
    """Encounter-weighted mean of the (rounded) per-condition means, and max - min of them."""
    return weighted_mean(los, "avg_length_of_stay", "encounter_count", "weighted_avg_los", "spread_days")


# --- demographics -------------------------------------------------------------


def age_group(bands=AGE_GROUPS_5) -> Column:
    return bucket_label(F.col("age"), bands)


def demographic_crosstab(enc: DataFrame) -> DataFrame:
    """Encounters by age group, gender and blood type (blood type as stored)."""
    return enc.groupBy(age_group().alias("age_group"), "gender", "blood_type").agg(
        F.count(F.lit(1)).alias("encounter_count")
    )


def demographic_breakdowns(enc: DataFrame) -> DataFrame:
    """Long table (dimension, value, count, share) for age group, gender and blood type.

    Shares divide by the total of the dimension's rows, which is the number
    of encounters for every dimension.
    """
    long = breakdowns(
        enc.select(age_group().alias("age_group"), "gender", "blood_type"),
        ["age_group", "gender", "blood_type"],
    )
    total = F.sum("encounter_count").over(Window.partitionBy("dimension"))
    return long.withColumn("percentage_share", percent_of(F.col("encounter_count"), total))


def age_bands_3(enc: DataFrame) -> DataFrame:
    """Age breakdown into pediatric / adult / senior bands with shares of all encounters."""
    agg = enc.groupBy(bucket_label(F.col("age"), AGE_GROUPS_3).alias("age_group")).agg(
        F.count(F.lit(1)).alias("encounter_count")
    )
    return _shares_of(agg, "encounter_count", "percentage_share")


# --- test results -------------------------------------------------------------


def normalised_result() -> Column:
    r = F.col("test_result")
    return F.when(r.isin(*TEST_RESULTS), r).otherwise(F.lit("Other"))


def test_result_counts(enc: DataFrame) -> DataFrame:
    """Encounters per (admission type, test result); unexpected results count as 'Other'."""
    return enc.groupBy("admission_type", normalised_result().alias("test_result")).agg(
        F.count(F.lit(1)).alias("encounter_count")
    )


def test_result_pivot(enc: DataFrame) -> DataFrame:
    """Admission type x test result matrix with a row total (which includes 'Other')."""
    return pivot_counts(
        enc,
        "admission_type",
        "test_result",
        {"normal_count": "Normal", "abnormal_count": "Abnormal", "inconclusive_count": "Inconclusive"},
        "total_count",
    )


def test_result_row_share(enc: DataFrame) -> DataFrame:
    """Percent of each test result within its admission type (not rounded)."""
    counts = test_result_counts(enc)
    shared = share_of_total(counts, "encounter_count", "pct_of_type", ["admission_type"], rounded=False)
    return shared.select("admission_type", "test_result", "pct_of_type")


# --- distributions -------------------------------------------------------------


def los_histogram(enc: DataFrame, width: int = 5) -> DataFrame:
    """Encounters per length-of-stay bin of ``width`` days."""
    return histogram(enc, "length_of_stay_days", width, bin_type="int")


def billing_histogram(enc: DataFrame, width: int = 10000) -> DataFrame:
    """Valid bills per money bin of ``width``."""
    return histogram(enc.where(F.col("billing_is_valid") == 1), "billing_amount", width, bin_type="bigint")


# --- known values -------------------------------------------------------------


def known_insurers(enc: DataFrame) -> DataFrame:
    """Distinct insurers of the clean encounters, ascending by code points."""
    return enc.select("insurance_provider").distinct().orderBy("insurance_provider")


def known_conditions(dimension: DataFrame) -> DataFrame:
    """Condition names of the dimension, ascending by code points."""
    return dimension.select("condition_name").orderBy("condition_name")


# --- pre-aggregated cube ------------------------------------------------------

CUBE_KEYS = ("admission_date", "condition_name", "admission_type", "insurance_provider", "gender")


def filter_cube(enc: DataFrame) -> DataFrame:
    """Additive measures at the grain of every dashboard filter.

    Summing matching rows answers any filter set: counts and invalid counts
    directly, mean stay as ``los_sum / encounter_count`` and mean valid bill
    as ``valid_billing_sum / valid_billing_count``. The cube's size is bounded
    by days x categories, not by the number of encounters.
    """
    valid = F.col("billing_is_valid") == 1
    return enc.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("length_of_stay_days").cast("bigint").alias("los_sum"),
        F.count_if(valid).cast("bigint").alias("valid_billing_count"),
        F.coalesce(F.sum(F.when(valid, F.col("billing_amount"))), F.lit(0.0)).alias("valid_billing_sum"),
        F.count_if(F.col("billing_is_valid") == 0).cast("bigint").alias("invalid_billing_count"),
    )


def result_metadata(named_counts: dict[str, Column], source: DataFrame) -> DataFrame:
    """Rows (result_name, row_count, is_empty) from scalar counts, evaluated on one row of ``source``."""
    names = list(named_counts)
    one_row = source.agg(F.count(F.lit(1)).alias("_rows"))
    wide = one_row.select(*[named_counts[n].cast("bigint").alias(n) for n in names])
    return wide.unpivot([], names, "result_name", "row_count").withColumn("is_empty", F.col("row_count") == 0)
