"""Bundles: every dashboard (or billing) result for one filter set, plus export and metadata.

A bundle is a ``dict[str, DataFrame]`` over one filtered base. The blocks are
independent aggregates; callers that run them all on a large base can
persist the base once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.numeric import tidy_numbers
from wardbook.plans import billing, dashboard


def billing_bundle(enc: DataFrame, all_encounters: DataFrame | None = None) -> dict[str, DataFrame]:
    """Billing blocks. IQR and data quality use ``all_encounters`` (default: the same base).

    Pass the unfiltered encounters as ``all_encounters`` to compute the IQR
    block and the data-quality summary over all bills whatever the filters.
    """
    scope = enc if all_encounters is None else all_encounters
    return {
        "by_insurance_provider": billing.billing_by(enc, "insurance_provider"),
        "by_admission_type": billing.billing_by(enc, "admission_type", with_total=False),
        "above_average": billing.above_average_summary(enc),
        "statistical_outliers": billing.iqr_fences_of(scope),
        "data_quality": billing.data_quality(scope),
    }


def dashboard_bundle(enc: DataFrame, all_encounters: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every dashboard block for one filter set."""
    blocks = {
        "kpis": dashboard.kpi_summary(enc),
        "admissions_trend": dashboard.monthly_trend(enc),
        "top_hospitals": dashboard.top_hospitals(enc),
        "conditions": dashboard.condition_profile(enc),
        "demographics": dashboard.demographic_breakdowns(enc),
        "test_results": dashboard.test_result_counts(enc),
    }
    blocks.update({f"billing_{k}": v for k, v in billing_bundle(enc, all_encounters).items()})
    return blocks


def as_rows(blocks: dict[str, DataFrame]) -> DataFrame:
    """All blocks as one table (block, row): each row of a block as a JSON object."""
    out = None
    for name, df in blocks.items():
        part = df.select(F.lit(name).alias("block"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def export_csv(blocks: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each block as header CSV under ``out_dir/<block>`` (replacing it); list what was written.

    Blocks are written by their own tasks (no gathering into one file), with
    floating-point values rounded to 2 decimals and NaN or infinities left
    empty; the listing counts the rows read back from the files.
    """
    listing = None
    for name, df in blocks.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        tidy_numbers(df).write.mode("overwrite").option("header", True).csv(path)
        back = df.sparkSession.read.option("header", True).csv(path)
        part = back.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("result_name"), F.lit(path).alias("path"), "row_count"
        )
        listing = part if listing is None else listing.unionByName(part)
    return listing


def result_metadata(enc: DataFrame) -> DataFrame:
    """Per dashboard result (no filters): its row count and whether it is empty.

    kpi and demographics report the encounter total, billing the number of
    valid bills; the others report the rows of the result itself.
    """
    counts = {
        "kpi": enc.agg(F.count(F.lit(1))).scalar(),
        "trend": dashboard.monthly_counts(enc).agg(F.count(F.lit(1))).scalar(),
        "top_hospitals": dashboard.top_hospitals(enc).agg(F.count(F.lit(1))).scalar(),
        "conditions": dashboard.condition_profile(enc).agg(F.count(F.lit(1))).scalar(),
        "demographics": enc.agg(F.count(F.lit(1))).scalar(),
        "billing": enc.agg(F.count_if(F.col("billing_is_valid") == 1)).scalar(),
        "test_results": dashboard.test_result_counts(enc).agg(F.count(F.lit(1))).scalar(),
    }
    return dashboard.result_metadata(counts, enc)
