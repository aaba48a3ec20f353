"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the intake tables as Parquet
(``admission_records``, ``condition_catalog``, ``dashboard_requests``). Each
job builds its answer from those tables with Spark; jobs that write tables
put them under the session's shared folder (``spark.checkpoint.dir``), in one
store per job, where they take the place of the tables of earlier runs.

The ``*_filtered`` jobs show the dashboard filters at work with fixed example
filter sets; the underlying functions take any :class:`DashboardFilters`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.audit import fk_orphans, missing_columns, null_counts
from wardbook.plans import billing, bundles, census, checks, dashboard, facilities, requests
from wardbook.plans.filters import NO_FILTERS, DashboardFilters
from wardbook.plans.ingest import Gate, encounter_table, run_gate, with_encounter_ids
from wardbook.plans.ingest import condition_dimension as dimension_of
from wardbook.plans.load import (
    DIMENSION,
    ENCOUNTERS,
    QUARANTINE,
    RETAINED_COLUMNS,
    load_encounters,
    read_table,
    reload_attempts,
    replace_table,
)
from wardbook.plans.request_charts import charts_per_request
from wardbook.schema import ENCOUNTER_COLUMNS, REQUIRED_RAW_COLUMNS
from wardbook.session import ensure_checkpoint_dir, new_work_dir, work_dir, written
from wardbook.sources.tables import (
    read_admission_records,
    read_condition_catalog,
    read_dashboard_requests,
    require_columns,
)

# Example filter sets of the filtered jobs.
KPI_EXAMPLE_FILTERS = DashboardFilters(
    dt.date(2021, 1, 1), dt.date(2022, 12, 31), "Diabetes", "Emergency", "Vantora Mutual", "Female"
)
TREND_EXAMPLE_FILTERS = DashboardFilters(dt.date(2021, 1, 1), dt.date(2022, 12, 31), "Diabetes", gender="Female")
TOP_EXAMPLE_FILTERS = DashboardFilters(
    dt.date(2020, 1, 1), dt.date(2023, 6, 30), admission_type="Urgent", gender="Male"
)
PROFILE_EXAMPLE_FILTERS = DashboardFilters(
    dt.date(2020, 1, 1), dt.date(2023, 6, 30), insurance_provider="Brisleaf Care"
)
CROSSTAB_EXAMPLE_FILTERS = DashboardFilters(condition="Cancer", admission_type="Elective")
BILLING_EXAMPLE_FILTERS = DashboardFilters(
    dt.date(2020, 1, 1), dt.date(2023, 6, 30), "Hypertension", gender="Female"
)
ABOVE_AVERAGE_EXAMPLE_FILTERS = DashboardFilters(admission_type="Emergency", insurance_provider="Orrin Shield")
RESULTS_EXAMPLE_FILTERS = DashboardFilters(dt.date(2022, 1, 1), dt.date(2022, 12, 31), gender="Female")
IQR_EXAMPLE_FILTERS = DashboardFilters(dt.date(2021, 1, 1), dt.date(2022, 12, 31), admission_type="Emergency")
MIN_EMERGENCY_CONDITION_COUNT = 1000


def gate_of(spark: SparkSession, data_dir: str, normalise_case: bool = False) -> Gate:
    """The (lazy) ingest gate over the intake tables of ``data_dir``, after the required-column check."""
    admissions = require_columns(read_admission_records(spark, data_dir))
    return run_gate(admissions, read_condition_catalog(spark, data_dir), normalise_case)


def clean_encounters(
    spark: SparkSession, data_dir: str, filters: DashboardFilters = NO_FILTERS
) -> DataFrame:
    """Enriched clean encounters (condition name and category), restricted by ``filters``."""
    return filters.apply(gate_of(spark, data_dir).clean)


def checkpointed_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean encounters computed once and checkpointed to the shared folder.

    Jobs that derive many results from the same encounters (bundles, exports,
    metadata) read this copy instead of re-parsing the intake for each result.
    """
    ensure_checkpoint_dir(spark)
    return clean_encounters(spark, data_dir).checkpoint(eager=True)


# --- headline figures ---------------------------------------------------------


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all clean encounters."""
    return dashboard.kpi_summary(clean_encounters(spark, data_dir))


def kpi_summary_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures under all six filters at once."""
    return dashboard.kpi_summary(clean_encounters(spark, data_dir, KPI_EXAMPLE_FILTERS))


def kpi_coverage_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of the admission dates in years."""
    return dashboard.coverage_years(clean_encounters(spark, data_dir))


def kpi_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per admission type."""
    return dashboard.kpi_by(clean_encounters(spark, data_dir), "admission_type")


# --- trends -------------------------------------------------------------------


def monthly_admissions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts, previous count, percent change, 3-month rolling mean."""
    return dashboard.monthly_trend(clean_encounters(spark, data_dir))


def monthly_trend_min3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend whose rolling mean needs three months of history."""
    return dashboard.monthly_trend(clean_encounters(spark, data_dir), min_rows=3)


def monthly_trend_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend under a date range, a condition and a gender."""
    return dashboard.monthly_trend(clean_encounters(spark, data_dir, TREND_EXAMPLE_FILTERS))


def monthly_trend_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly trend per condition."""
    return dashboard.monthly_trend(clean_encounters(spark, data_dir), partition_by=["condition_name"])


# --- facilities ---------------------------------------------------------------


def top_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten facilities with the most encounters."""
    return dashboard.top_hospitals(clean_encounters(spark, data_dir))


def top_hospitals_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every facility ranked ten or better, ties kept."""
    return dashboard.top_hospitals(clean_encounters(spark, data_dir), keep_ties=True)


def top_hospitals_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten facilities within each insurer."""
    return dashboard.top_hospitals(clean_encounters(spark, data_dir), partition_by=["insurance_provider"])


def top_hospitals_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten facilities under a date range, admission type and gender."""
    return dashboard.top_hospitals(clean_encounters(spark, data_dir, TOP_EXAMPLE_FILTERS))


# --- conditions ---------------------------------------------------------------


def condition_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per condition with category and share."""
    return dashboard.condition_distribution(clean_encounters(spark, data_dir))


def condition_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition distribution of Emergency admissions, conditions with at least 1000 only."""
    enc = clean_encounters(spark, data_dir, DashboardFilters(admission_type="Emergency"))
    return dashboard.condition_distribution(enc, min_count=MIN_EMERGENCY_CONDITION_COUNT)


def los_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean length of stay per condition."""
    return dashboard.los_by_condition(clean_encounters(spark, data_dir))


def los_by_condition_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions ordered by mean stay, longest first, with their rank."""
    return dashboard.los_by_condition_ranked(clean_encounters(spark, data_dir))


def condition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and mean stay per condition."""
    return dashboard.condition_profile(clean_encounters(spark, data_dir))


def condition_profile_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition profile under an insurer and a date range."""
    return dashboard.condition_profile(clean_encounters(spark, data_dir, PROFILE_EXAMPLE_FILTERS))


def los_weighted_mean_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter-weighted mean of condition stay means and their spread."""
    return dashboard.los_weighted_mean_spread(dashboard.los_by_condition(clean_encounters(spark, data_dir)))


# --- demographics -------------------------------------------------------------


def demographic_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters by age group, gender and blood type."""
    return dashboard.demographic_crosstab(clean_encounters(spark, data_dir))


def demographic_crosstab_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic cross-tab for one condition and admission type."""
    return dashboard.demographic_crosstab(clean_encounters(spark, data_dir, CROSSTAB_EXAMPLE_FILTERS))


def demographic_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age group, gender and blood type breakdowns with shares."""
    return dashboard.demographic_breakdowns(clean_encounters(spark, data_dir))


def demographic_breakdowns_3bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pediatric / adult / senior breakdown with shares."""
    return dashboard.age_bands_3(clean_encounters(spark, data_dir))


# --- test results -------------------------------------------------------------


def test_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per admission type and test result."""
    return dashboard.test_result_counts(clean_encounters(spark, data_dir))


def test_result_counts_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test result counts under a date range and gender."""
    return dashboard.test_result_counts(clean_encounters(spark, data_dir, RESULTS_EXAMPLE_FILTERS))


def test_result_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission type x test result matrix with row totals."""
    return dashboard.test_result_pivot(clean_encounters(spark, data_dir))


def test_result_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each result within its admission type."""
    return dashboard.test_result_row_share(clean_encounters(spark, data_dir))


# --- distributions ------------------------------------------------------------


def los_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay in five-day bins."""
    return dashboard.los_histogram(clean_encounters(spark, data_dir))


def billing_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bills in bins of 10,000."""
    return dashboard.billing_histogram(clean_encounters(spark, data_dir))


# --- billing ------------------------------------------------------------------


def billing_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid billing per insurer with share of all valid money."""
    return billing.billing_by(clean_encounters(spark, data_dir), "insurance_provider")


def billing_by_insurer_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid billing per insurer under a condition, gender and date filter."""
    return billing.billing_by(clean_encounters(spark, data_dir, BILLING_EXAMPLE_FILTERS), "insurance_provider")


def billing_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bill count and mean per admission type."""
    return billing.billing_by(clean_encounters(spark, data_dir), "admission_type", with_total=False)


def above_average_billing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 valid bills above the mean valid bill."""
    return billing.above_average_rows(clean_encounters(spark, data_dir))


def above_average_billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of valid bills above the mean."""
    return billing.above_average_summary(clean_encounters(spark, data_dir))


def above_average_billing_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 above-average bills with their summary, the mean taken over the filtered population."""
    return billing.above_average_with_summary(clean_encounters(spark, data_dir, ABOVE_AVERAGE_EXAMPLE_FILTERS))


def billing_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, fences and outlier counts of all valid bills (filters never apply)."""
    return billing.iqr_fences_of(clean_encounters(spark, data_dir))


def billing_iqr_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR block over a filtered population."""
    return billing.iqr_fences_of(clean_encounters(spark, data_dir, IQR_EXAMPLE_FILTERS))


def billing_iqr_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR block per insurer."""
    return billing.iqr_fences_of(clean_encounters(spark, data_dir), ["insurance_provider"])


def billing_iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid bill outside the IQR fences, highest first."""
    return billing.iqr_outlier_rows(clean_encounters(spark, data_dir))


def approximate_billing_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of valid bills."""
    return billing.approximate_quartiles(clean_encounters(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean encounters with an invalid (negative) bill."""
    return billing.data_quality(clean_encounters(spark, data_dir))


# --- known values -------------------------------------------------------------


def known_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurers present in the clean data, sorted."""
    return dashboard.known_insurers(clean_encounters(spark, data_dir))


def known_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition names of the dimension, sorted."""
    return dashboard.known_conditions(dimension_of(read_condition_catalog(spark, data_dir)))


def filter_cube_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive measures at the grain of every dashboard filter."""
    return dashboard.filter_cube(clean_encounters(spark, data_dir))


# --- ingest -------------------------------------------------------------------


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required intake columns missing from admission_records (schema only)."""
    admissions = read_admission_records(spark, data_dir)
    missing = missing_columns(admissions.columns, REQUIRED_RAW_COLUMNS)
    return spark.createDataFrame([(m,) for m in missing], "missing_column string")


def encounter_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load (write, verify) and return the written encounter table."""
    store = work_dir(spark, "encounter_ingest")
    loaded = load_encounters(read_admission_records(spark, data_dir), read_condition_catalog(spark, data_dir), store)
    return read_table(spark, loaded.out_dir, ENCOUNTERS)


def safe_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store, then try a catalog that lacks a condition: what the store holds after each attempt."""
    catalog = read_condition_catalog(spark, data_dir)
    short = catalog.where(F.col("condition_name") > catalog.agg(F.min("condition_name")).scalar())
    return reload_attempts(read_admission_records(spark, data_dir), [catalog, short], work_dir(spark, "safe_reload"))


def ingest_title_case_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load with category text in Title Case before validation."""
    store = work_dir(spark, "ingest_title_case_variant")
    loaded = load_encounters(
        read_admission_records(spark, data_dir), read_condition_catalog(spark, data_dir), store, normalise_case=True
    )
    return read_table(spark, loaded.out_dir, ENCOUNTERS)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source lines, rejects per reason, kept rows and invalid billing."""
    return gate_of(spark, data_dir).report()


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table and return it read back."""
    return replace_table(gate_of(spark, data_dir).quarantine, work_dir(spark, "quarantine_rows"), QUARANTINE)


def condition_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the condition dimension and return it read back."""
    dimension = dimension_of(read_condition_catalog(spark, data_dir))
    return replace_table(dimension, work_dir(spark, "condition_dimension"), DIMENSION)


def encounter_id_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free encounter ids in source order."""
    ids = with_encounter_ids(gate_of(spark, data_dir).clean)
    return ids.select(F.col("encounter_id").cast("bigint"), "source_file", "line_no")


def enriched_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean encounters with condition name and category."""
    cols = [c for c in ENCOUNTER_COLUMNS if c not in ("encounter_id", "condition_id")]
    at = cols.index("hospital_name")
    return clean_encounters(spark, data_dir).select(*cols[:at], "condition_name", "condition_category", *cols[at:])


def unknown_condition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition names of otherwise valid lines that the catalog lacks."""
    return gate_of(spark, data_dir).unknown_conditions()


def exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean encounters (all retained columns) with their number of copies."""
    return clean_encounters(spark, data_dir).groupBy(*RETAINED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def reject_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts and reject percentage per intake file."""
    return gate_of(spark, data_dir).by_source_file()


# --- checks -------------------------------------------------------------------


def fk_orphans_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean encounters whose condition id is missing from the dimension."""
    gate = gate_of(spark, data_dir)
    return fk_orphans(gate.clean, gate.dimension, "condition_id")


def fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after the dimension join, duplicate keys and dimension size."""
    return checks.fanout(gate_of(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the clean encounter table."""
    enc = encounter_table(with_encounter_ids(gate_of(spark, data_dir).clean))
    return null_counts(enc, list(ENCOUNTER_COLUMNS))


def privacy_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether identity-like intake fields reach the clean or quarantine outputs (schemas only)."""
    gate = gate_of(spark, data_dir)
    return checks.privacy_audit(spark, gate.clean, gate.quarantine)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the written encounter, dimension and quarantine tables after a load."""
    store = work_dir(spark, "table_counts")
    loaded = load_encounters(read_admission_records(spark, data_dir), read_condition_catalog(spark, data_dir), store)
    return checks.table_counts(spark, loaded.out_dir, [ENCOUNTERS, DIMENSION, QUARANTINE])


def reconciliation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic agreement of the dashboard results with each other and with the load report."""
    return checks.reconciliation(
        read_admission_records(spark, data_dir),
        read_condition_catalog(spark, data_dir),
        work_dir(spark, "reconciliation_checks"),
    )


def result_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and emptiness of every dashboard result under no filters."""
    return bundles.result_metadata(checkpointed_encounters(spark, data_dir))


# --- census, facilities, arrivals -----------------------------------------------


def daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters in hospital on each day, with the day's admissions and discharges."""
    return census.daily_census(clean_encounters(spark, data_dir))


def hospital_peak_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most encounters each facility held on one day, and when."""
    return census.peak_census(clean_encounters(spark, data_dir))


def hospital_search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten facilities to suggest for every text typed into a search box."""
    return facilities.search_suggestions(clean_encounters(spark, data_dir))


def hospital_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities that appear under several spellings of one name."""
    return facilities.name_variants(clean_encounters(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the month of admission its lines arrive."""
    return gate_of(spark, data_dir).late_arrivals()


# --- requests and bundles -----------------------------------------------------


def filter_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalise every stored dashboard request."""
    gate = gate_of(spark, data_dir)
    insurers = gate.clean.select("insurance_provider").distinct()
    return requests.validate_requests(read_dashboard_requests(spark, data_dir), gate.dimension, insurers)


def filter_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to tell the sender of every rejected request."""
    gate = gate_of(spark, data_dir)
    insurers = written(gate.clean.select("insurance_provider").distinct(), "known_insurers")
    validated = requests.validate_requests(read_dashboard_requests(spark, data_dir), gate.dimension, insurers)
    return requests.error_messages(validated, gate.dimension, insurers)


def kpi_per_filter_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for every valid request under its own filters."""
    gate = gate_of(spark, data_dir)
    daily = requests.daily_measures(gate.clean)
    insurers = daily.select("insurance_provider").distinct()
    valid = requests.validate_requests(read_dashboard_requests(spark, data_dir), gate.dimension, insurers)
    return requests.kpi_per_request(valid, daily)


def dashboard_per_filter_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number of every dashboard chart for every valid request."""
    gate = gate_of(spark, data_dir)
    encounters = written(gate.clean, "dashboard_per_filter_request")
    insurers = encounters.select("insurance_provider").distinct()
    valid = requests.validate_requests(read_dashboard_requests(spark, data_dir), gate.dimension, insurers)
    return charts_per_request(valid, encounters)


def billing_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All billing blocks for one filter set, as (block, row) JSON rows."""
    return bundles.as_rows(bundles.billing_bundle(checkpointed_encounters(spark, data_dir)))


def dashboard_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard result for one filter set, as (block, row) JSON rows."""
    return bundles.as_rows(bundles.dashboard_bundle(checkpointed_encounters(spark, data_dir)))


def dashboard_bundle_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard block under one filter set; IQR and data quality over all valid bills."""
    everything = checkpointed_encounters(spark, data_dir)
    filtered = KPI_EXAMPLE_FILTERS.apply(everything)
    return bundles.as_rows(bundles.dashboard_bundle(filtered, all_encounters=everything))


def dashboard_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard result as header CSV and list what was written."""
    out = new_work_dir(spark, "dashboard_csv_export")
    return bundles.export_csv(bundles.dashboard_bundle(checkpointed_encounters(spark, data_dir)), out)
