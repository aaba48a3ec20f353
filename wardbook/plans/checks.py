"""Integrity and reconciliation checks of a load and of the dashboard results.

Each check is a row (check_name, expected, actual, ok). Dashboard sums are
read from the written encounter table, so the checks test what users query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.plans import billing, dashboard
from wardbook.plans.ingest import Gate
from wardbook.plans.load import DIMENSION, ENCOUNTERS, QUARANTINE, enrich, load_encounters, read_table
from wardbook.schema import DROPPED_RAW_COLUMNS, ENCOUNTER_COLUMNS, EXPECTED_CONDITIONS


def fanout(gate: Gate) -> DataFrame:
    """One row: fact rows, rows after the dimension join, duplicate dimension keys, dimension rows, ok."""
    fact = gate.clean.select("condition_id")
    dim = gate.dimension.select("condition_id")
    enriched = fact.join(dim, "condition_id").agg(F.count(F.lit(1))).scalar()
    dup_keys = dim.groupBy("condition_id").count().where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar()
    dim_rows = dim.agg(F.count(F.lit(1))).scalar()
    row = fact.agg(F.count(F.lit(1)).alias("fact_rows")).select(
        "fact_rows",
        enriched.cast("bigint").alias("enriched_rows"),
        dup_keys.cast("bigint").alias("duplicate_dimension_keys"),
        dim_rows.cast("bigint").alias("dimension_rows"),
    )
    ok = (
        (F.col("fact_rows") == F.col("enriched_rows"))
        & (F.col("duplicate_dimension_keys") == 0)
        & (F.col("dimension_rows") == EXPECTED_CONDITIONS)
    )
    return row.withColumn("ok", ok)


def privacy_audit(spark: SparkSession, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per dropped intake field: is it a column (case-insensitive) of the clean or quarantine output?

    Reads schemas only.
    """
    clean_cols = {c.lower() for c in clean.columns}
    quarantine_cols = {c.lower() for c in quarantine.columns}
    rows = [(c, c in clean_cols, c in quarantine_cols) for c in DROPPED_RAW_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, in_clean boolean, in_quarantine boolean")


def table_counts(spark: SparkSession, out_dir: str, tables: Sequence[str]) -> DataFrame:
    """Row count per written table, read back from storage; a missing table raises."""
    parts = [
        read_table(spark, out_dir, t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconciliation(admissions: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Run the load twice and check the dashboard results against each other and the load report.

    Checks: monthly_sum, condition_sum, age_group_sum, gender_sum,
    blood_type_sum, insurer_sum, result_sum (against the clean total or the
    valid total), above_average (0 < count < valid count), not_null,
    positive_stay, flag_log (invalid bills in the table vs the report),
    reload_rows (second load vs first) and dropped_columns.
    """
    spark = admissions.sparkSession
    first = load_encounters(admissions, catalog, out_dir)
    second = load_encounters(admissions, catalog, out_dir)
    enc_table = read_table(spark, out_dir, ENCOUNTERS)
    enc = enrich(enc_table, read_table(spark, out_dir, DIMENSION))
    quarantine = read_table(spark, out_dir, QUARANTINE)

    total = enc.agg(F.count(F.lit(1))).scalar()
    invalid = enc.agg(F.count_if(F.col("billing_is_valid") == 0)).scalar()
    valid = enc.agg(F.count_if(F.col("billing_is_valid") == 1)).scalar()

    def summed(df: DataFrame, col: str = "encounter_count"):
        return df.agg(F.coalesce(F.sum(col), F.lit(0))).scalar()

    breakdowns = dashboard.demographic_breakdowns(enc)
    above = billing.above_average_summary(enc)
    nulls = enc_table.agg(
        sum(F.count_if(F.col(c).isNull()) for c in ENCOUNTER_COLUMNS)
    ).scalar()
    dropped_present = sum(
        1 for c in DROPPED_RAW_COLUMNS for cols in (enc_table.columns, quarantine.columns) if c in {x.lower() for x in cols}
    )
    rows = [
        ("monthly_sum", total, summed(dashboard.monthly_counts(enc)), None),
        ("condition_sum", total, summed(dashboard.condition_distribution(enc)), None),
        *[
            (f"{d}_sum", total, summed(breakdowns.where(F.col("dimension") == d)), None)
            for d in ("age_group", "gender", "blood_type")
        ],
        ("insurer_sum", total - invalid, summed(billing.billing_by(enc, "insurance_provider")), None),
        ("result_sum", total, summed(dashboard.test_result_counts(enc)), None),
        ("above_average", valid, above.select("above_average_count").scalar(), "between"),
        ("not_null", F.lit(0), nulls, None),
        ("positive_stay", F.lit(0), enc.agg(F.count_if(F.col("length_of_stay_days") <= 0)).scalar(), None),
        ("flag_log", F.lit(first.report["invalid_billing"]), invalid, None),
        ("reload_rows", F.lit(first.report["kept_rows"]), F.lit(second.report["kept_rows"]), None),
        ("dropped_columns", F.lit(0), F.lit(dropped_present), None),
    ]
    base = enc_table.agg(F.count(F.lit(1)).alias("_n"))
    out = None
    for name, expected, actual, rule in rows:
        e, a = F.lit(expected) if isinstance(expected, int) else expected, actual
        ok = ((a > 0) & (a < e)) if rule == "between" else (a == e)
        part = base.select(
            F.lit(name).alias("check_name"), e.cast("bigint").alias("expected"), a.cast("bigint").alias("actual"),
            F.coalesce(ok, F.lit(False)).alias("ok"),
        )
        out = part if out is None else out.unionByName(part)
    return out
