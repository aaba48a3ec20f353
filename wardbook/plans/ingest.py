"""Encounter ingest: raw admission lines -> clean encounters, quarantine, dimension, report.

One pass tags every line with the first rule it fails:

1. ``structural`` - a required value is missing or unreadable (age, gender,
   blood type, condition, hospital, insurer, admission type, test result,
   billing amount, either date);
2. ``constraint`` - gender, admission type or test result outside its allowed
   values (case-sensitive), or age outside 0..120;
3. ``date_order`` - discharge before admission;
4. ``los`` - fewer than one whole day between admission and discharge.

Surviving lines become encounters: age truncated to whole years, dates reduced
to their day, ``billing_is_valid`` = amount >= 0 (negative amounts are kept but
flagged, so money figures can exclude them without deleting anything), and the
condition name replaced by the dimension id. A surviving condition name the
catalog does not know fails the job. Identity-like intake fields (name,
doctor, room number, medication) are never carried into any output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.memo import reuse
from wardbook.functions.numeric import percent_of
from wardbook.functions.parse import day_of, parse_datetime_text, parse_decimal_text
from wardbook.functions.text import title_case, trim_ws
from wardbook.operators.gate import Rule, first_failure
from wardbook.operators.ranking import sequential_ids
from wardbook.schema import (
    ADMISSION_TYPES,
    AGE_MAX,
    AGE_MIN,
    CONDITION_CATEGORIES,
    ENCOUNTER_COLUMNS,
    GENDERS,
    KEPT_RAW_COLUMNS,
    LINEAGE_COLUMNS,
    REJECT_REASONS,
    SOURCE_ORDER,
    TEST_RESULTS,
)

SECONDS_PER_DAY = 86400

# Category text fields put in Title Case by the case-normalising variant.
TITLE_CASE_FIELDS = (
    "gender",
    "blood_type",
    "medical_condition",
    "admission_type",
    "test_results",
    "insurance_provider",
)

# Parsed fields, named as in the clean table, with the intake field they come from.
TEXT_FIELDS = {
    "gender": "gender",
    "blood_type": "blood_type",
    "condition_name": "medical_condition",
    "hospital_name": "hospital",
    "insurance_provider": "insurance_provider",
    "admission_type": "admission_type",
    "test_result": "test_results",
}

# Columns of a clean encounter before the dimension id is attached.
CLEAN_COLUMNS = (
    "source_file",
    "line_no",
    "received_at",
    "age",
    "gender",
    "blood_type",
    "condition_name",
    "hospital_name",
    "insurance_provider",
    "admission_date",
    "discharge_date",
    "length_of_stay_days",
    "admission_type",
    "billing_amount",
    "billing_is_valid",
    "test_result",
)

QUARANTINE_COLUMNS = ("source_file", "line_no", "reason", "received_at", *KEPT_RAW_COLUMNS)


def condition_dimension(catalog: DataFrame) -> DataFrame:
    """The condition dimension: ids 1..n by ascending (code-point) name, category copied.

    Fails when a name appears twice or a category is not Chronic/Acute. One
    window sorts the curated catalog itself (a handful of rows, not data): it
    numbers the names and compares each with its predecessor to find repeats.
    """
    numbered, checked = reuse(catalog.sparkSession, ("dimension",), _dimension_columns)
    return catalog.select(*numbered).select(*checked)


def _dimension_columns() -> tuple[list[Column], list[Column]]:
    name, cat = F.col("condition_name"), F.col("condition_category")
    by_name = Window.orderBy("condition_name")
    numbered = [
        F.row_number().over(by_name).alias("_position"),
        name,
        cat,
        F.lag(name).over(by_name).alias("_previous"),
    ]
    # The checks sit in the projection of the values they guard, not in a
    # filter: a filter would be merged with callers' filters (for example
    # condition_name = 'X') and constant-folded into a false alarm.
    repeated = F.col("_previous") == name
    bad_category = cat.isNull() | ~cat.isin(*CONDITION_CATEGORIES)
    checked = [
        F.when(repeated, F.raise_error(F.concat(F.lit("duplicate condition name: "), name)))
        .otherwise(F.col("_position"))
        .cast("int")
        .alias("condition_id"),
        name,
        F.when(bad_category, F.raise_error(F.concat(F.lit("bad condition category: "), F.coalesce(cat, F.lit("NULL")))))
        .otherwise(cat)
        .alias("condition_category"),
    ]
    return numbered, checked


PARSED_FIELDS = (*[f"_{k}" for k in TEXT_FIELDS], "_age", "_billing", "_adm_ts", "_dis_ts")


def _parse_columns(normalise_case: bool) -> tuple[list[Column], Column]:
    text = {f: trim_ws(F.col(f)) for f in TEXT_FIELDS.values()}
    if normalise_case:
        for f in TITLE_CASE_FIELDS:
            text[f] = title_case(text[f])
    values = [
        *[F.col(c) for c in (*LINEAGE_COLUMNS, *KEPT_RAW_COLUMNS)],
        *[text[src].alias(f"_{out}") for out, src in TEXT_FIELDS.items()],
        parse_decimal_text(trim_ws(F.col("age"))).alias("_age"),
        parse_decimal_text(trim_ws(F.col("billing_amount"))).alias("_billing"),
        parse_datetime_text(trim_ws(F.col("date_of_admission"))).alias("_adm_ts"),
        parse_datetime_text(trim_ws(F.col("discharge_date"))).alias("_dis_ts"),
    ]
    packed = F.inline(F.array(F.struct(*[F.col(f) for f in PARSED_FIELDS])))
    return values, packed


def _parsed(raw: DataFrame, normalise_case: bool) -> DataFrame:
    values, packed = reuse(raw.sparkSession, ("parse", normalise_case), lambda: _parse_columns(normalise_case))
    # Parse once per line. The parsed values pass through a one-row generator,
    # so filters on them (kept vs rejected, dashboard filters) stay above this
    # point instead of having the parse expressions copied into them by
    # predicate pushdown.
    return raw.select(*values).select(*LINEAGE_COLUMNS, *KEPT_RAW_COLUMNS, packed)


def gate_rules() -> list[Rule]:
    """The ordered rules, over the parsed columns of :func:`tag_lines`."""
    c = F.col
    elapsed = c("_elapsed")
    required = ["_age", *[f"_{k}" for k in TEXT_FIELDS], "_billing", "_adm_ts", "_dis_ts"]
    structural = None
    for r in required:
        structural = c(r).isNull() if structural is None else structural | c(r).isNull()
    constraint = (
        ~c("_gender").isin(*GENDERS)
        | ~c("_admission_type").isin(*ADMISSION_TYPES)
        | ~c("_test_result").isin(*TEST_RESULTS)
        | ~c("_age").between(AGE_MIN, AGE_MAX)
    )
    return [
        Rule("structural", structural),
        Rule("constraint", constraint),
        Rule("date_order", elapsed < 0),
        Rule("los", elapsed < SECONDS_PER_DAY),
    ]


def tag_lines(raw: DataFrame, normalise_case: bool = False) -> DataFrame:
    """Every intake line with its parsed values and ``reason`` (null for a kept line)."""
    parsed = _parsed(raw, normalise_case)
    elapsed, reason = reuse(
        raw.sparkSession,
        ("tag",),
        lambda: ((F.col("_dis_ts") - F.col("_adm_ts")).alias("_elapsed"), first_failure(gate_rules()).alias("reason")),
    )
    return parsed.select("*", elapsed).select("*", reason)


def _unknown_condition_guard(known: Column, name: Column) -> Column:
    return F.when(
        known.isNull(),
        F.raise_error(F.concat(F.lit("unknown condition name: "), F.coalesce(name, F.lit("NULL")))),
    ).otherwise(F.lit(True))


def check_conditions(tagged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Tagged lines with the condition id of kept lines; a kept unknown name fails the job.

    The dimension is joined by name; it is a curated table of a few rows, so
    the planner's size check broadcasts it and the join adds no shuffle.
    """
    def build():
        renamed = [
            F.col("condition_name").alias("_dim_name"),
            F.col("condition_id").alias("_condition_id"),
            F.col("condition_category").alias("_condition_category"),
        ]
        kept_or_known = F.col("reason").isNotNull() | _unknown_condition_guard(
            F.col("_condition_id"), F.col("_condition_name")
        )
        return renamed, kept_or_known

    renamed, guard = reuse(tagged.sparkSession, ("check",), build)
    dim = dimension.select(*renamed)
    joined = tagged.join(dim, tagged["_condition_name"] == dim["_dim_name"], "left")
    return joined.where(guard).drop("_dim_name")


def _clean_columns() -> list[Column]:
    c = F.col
    return [
        c("source_file"),
        c("line_no"),
        c("received_at"),
        c("_age").cast("int").alias("age"),
        c("_gender").alias("gender"),
        c("_blood_type").alias("blood_type"),
        c("_condition_id").alias("condition_id"),
        c("_condition_name").alias("condition_name"),
        c("_condition_category").alias("condition_category"),
        c("_hospital_name").alias("hospital_name"),
        c("_insurance_provider").alias("insurance_provider"),
        day_of(c("_adm_ts")).alias("admission_date"),
        day_of(c("_dis_ts")).alias("discharge_date"),
        F.floor(c("_elapsed") / SECONDS_PER_DAY).cast("int").alias("length_of_stay_days"),
        c("_admission_type").alias("admission_type"),
        c("_billing").alias("billing_amount"),
        (c("_billing") >= 0).cast("int").alias("billing_is_valid"),
        c("_test_result").alias("test_result"),
    ]


@dataclass(frozen=True)
class Gate:
    """Lazy outputs of one ingest run; nothing is computed until an action.

    ``checked`` is the one frame every output derives from, so persisting it
    (:meth:`persisted`) lets the clean table, the quarantine and the report be
    produced from a single parse of the intake.
    """

    tagged: DataFrame
    dimension: DataFrame
    checked: DataFrame
    stored: DataFrame | None = None

    def persisted(self) -> Gate:
        """The same gate over stored lines, of which only rejected ones keep their text as read."""
        others = [c for c in self.checked.columns if c not in KEPT_RAW_COLUMNS]
        as_read = F.when(F.col("reason").isNotNull(), F.struct(*KEPT_RAW_COLUMNS)).alias("_as_read")
        stored = self.checked.select(*others, as_read).persist(StorageLevel.MEMORY_AND_DISK)
        return Gate(self.tagged, self.dimension, stored.select(*others, "_as_read.*"), stored)

    def release(self) -> None:
        if self.stored is not None:
            self.stored.unpersist()

    @property
    def clean(self) -> DataFrame:
        """Clean encounters with condition id, name and category, lineage and arrival time."""
        columns = reuse(self.checked.sparkSession, ("clean",), _clean_columns)
        return self.checked.where(F.col("reason").isNull()).select(*columns)

    @property
    def quarantine(self) -> DataFrame:
        """Rejected lines exactly as read (minus identity-like fields), with their reason."""
        return self.checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)

    def unknown_conditions(self) -> DataFrame:
        """Distinct trimmed condition names of otherwise valid lines missing from the catalog."""
        kept = self.tagged.where(F.col("reason").isNull()).select(F.col("_condition_name").alias("condition_name"))
        names = self.dimension.select("condition_name")
        return kept.join(names, "condition_name", "left_anti").distinct()

    def report(self) -> DataFrame:
        """Seven rows (measure, row_count): source rows, each reason, kept rows, invalid billing.

        One aggregate over the tagged lines; every line is counted once, under
        its first failing rule.
        """
        r = F.col("reason")
        kept = r.isNull()
        wide = self.checked.agg(
            F.count(F.lit(1)).alias("source_rows"),
            *[F.count_if(r == F.lit(name)).alias(name) for name in REJECT_REASONS],
            F.count_if(kept).alias("kept_rows"),
            F.count_if(kept & (F.col("_billing") < 0)).alias("invalid_billing"),
        )
        measures = ["source_rows", *REJECT_REASONS, "kept_rows", "invalid_billing"]
        return wide.select(*[F.col(m).cast("bigint") for m in measures]).unpivot(
            [], measures, "measure", "row_count"
        )

    def by_source_file(self) -> DataFrame:
        """Per intake file: lines, outcome counts, invalid billing and the reject percentage."""
        r = F.col("reason")
        kept = r.isNull()
        counts = self.checked.groupBy("source_file").agg(
            F.min("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(kept).alias("kept"),
            *[F.count_if(r == F.lit(name)).alias(name) for name in REJECT_REASONS],
            F.count_if(kept & (F.col("_billing") < 0)).alias("invalid_billing"),
        )
        return counts.select(
            "source_file",
            "received_at",
            *[F.col(c).cast("bigint") for c in ("lines", "kept", *REJECT_REASONS, "invalid_billing")],
            percent_of(F.col("lines") - F.col("kept"), F.col("lines")).alias("reject_pct"),
        )

    def late_arrivals(self) -> DataFrame:
        """Lines and clean encounters per admission month and months until they arrived, and how far the month is settled.

        Rejected lines count as long as their admission date is readable. Arrival
        months are those of UTC. ``settled_pct`` is the share of the month's clean
        encounters that had arrived by then; 0 for a month without any.
        """
        admitted, arrived = day_of(F.col("_adm_ts")), day_of(F.unix_seconds("received_at"))
        months = lambda day: F.year(day) * 12 + F.month(day)
        counts = self.checked.where(F.col("_adm_ts").isNotNull()).groupBy(
            F.date_format(admitted, "yyyy-MM").alias("admission_month"), (months(arrived) - months(admitted)).alias("months_late")
        ).agg(F.count("*").alias("line_count"), F.count_if(F.col("reason").isNull()).alias("encounter_count"))
        # The windows see one row per pair of months.
        month = Window.partitionBy("admission_month")
        settled = F.sum("encounter_count").over(month.orderBy("months_late"))
        return counts.withColumn("settled_pct", percent_of(settled, F.sum("encounter_count").over(month), rounded=False))


def run_gate(
    admissions: DataFrame,
    catalog: DataFrame | None = None,
    normalise_case: bool = False,
    dimension: DataFrame | None = None,
) -> Gate:
    """Build the (lazy) gate over intake lines and the condition catalog (or a built dimension)."""
    dim = dimension if dimension is not None else condition_dimension(catalog)
    tagged = tag_lines(admissions, normalise_case)
    return Gate(tagged=tagged, dimension=dim, checked=check_conditions(tagged, dim))


def with_encounter_ids(clean: DataFrame, cache_input: bool = True) -> DataFrame:
    """Clean encounters numbered 1..N without gaps in source order (arrival, file, line).

    Both copies of a line delivered twice get consecutive ids. See
    :func:`wardbook.operators.ranking.sequential_ids` for how this avoids a
    single-task global sort.
    """
    return sequential_ids(clean, list(SOURCE_ORDER), "encounter_id", cache_input=cache_input)


def encounter_table(clean_with_ids: DataFrame) -> DataFrame:
    """The stored encounter table: ids, lineage and typed values (no names, no arrival time)."""
    return clean_with_ids.select(
        F.col("encounter_id").cast("bigint"), *[c for c in ENCOUNTER_COLUMNS if c != "encounter_id"]
    )
