"""Stored dashboard filter requests: validation, and headline figures for every valid one.

Validation applies the dashboard's filter rules to a whole table of raw
requests with Column expressions (the first failing check is reported).

Answering every request by scanning the encounters once per request, or by
joining requests to encounters under range predicates, would grow as
requests x encounters. Instead the encounters are pre-aggregated once into
additive measures per (admission day, condition, admission type, insurer,
gender), rolled up over every subset of the four categorical filters, and
turned into running totals along a day calendar per filter combination. A
request then needs two equi-join lookups - the running totals just before its
first day and at its last day - and their difference is its answer. The
calendar holds one row per day per filter combination that some request
uses, so its size is bounded by the domain, not by the data.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.numeric import round2
from wardbook.functions.parse import parse_loose_date
from wardbook.functions.text import blank_to_null
from wardbook.operators.gate import Rule, first_failure
from wardbook.schema import ADMISSION_TYPES, GENDERS, MAX_FILTER_LENGTH
from wardbook.session import ensure_checkpoint_dir

FILTER_TEXT = ("start_date", "end_date", "condition", "admission_type", "insurance_provider", "gender")
# Categorical request filters and the encounter column each one restricts.
CATEGORICAL = (
    ("condition", "condition_name"),
    ("admission_type", "admission_type"),
    ("insurance_provider", "insurance_provider"),
    ("gender", "gender"),
)
# Running-total measures and the money scale used for exact differences.
MONEY = "decimal(38,10)"
#: Bills from this amount on are summed as doubles; exact sums of smaller ones can't overflow ``MONEY``.
LARGE_BILL = 1e15
# Stand-ins for an absent start or end date: before and after every admission.
EARLIEST = "0001-01-01"
LATEST = "9999-12-31"


def validate_requests(requests: DataFrame, known_conditions: DataFrame, known_insurers: DataFrame) -> DataFrame:
    """One row per request: is_valid, first error, and the normalised filters (null when invalid).

    Checks, in order: start_date_format, end_date_format, condition_too_long,
    admission_type_unknown, insurance_provider_too_long, gender_unknown,
    date_order, condition_unknown (not in ``known_conditions.condition_name``),
    insurance_provider_unknown (not in ``known_insurers.insurance_provider``).
    Text is trimmed; blank means absent. The known-value lists are small
    distinct sets joined by value.
    """
    c = F.col
    text = {k: blank_to_null(c(k)) for k in FILTER_TEXT}
    base = requests.select(
        "request_id",
        *[v.alias(f"_{k}") for k, v in text.items()],
        parse_loose_date(text["start_date"]).alias("_start"),
        parse_loose_date(text["end_date"]).alias("_end"),
    )
    conditions = known_conditions.select(F.col("condition_name").alias("_known_condition")).distinct()
    insurers = known_insurers.select(F.col("insurance_provider").alias("_known_insurer")).distinct()
    joined = base.join(conditions, base["_condition"] == conditions["_known_condition"], "left").join(
        insurers, base["_insurance_provider"] == insurers["_known_insurer"], "left"
    )
    rules = [
        Rule("start_date_format", c("_start_date").isNotNull() & c("_start").isNull()),
        Rule("end_date_format", c("_end_date").isNotNull() & c("_end").isNull()),
        Rule("condition_too_long", F.length("_condition") > MAX_FILTER_LENGTH),
        Rule("admission_type_unknown", c("_admission_type").isNotNull() & ~c("_admission_type").isin(*ADMISSION_TYPES)),
        Rule("insurance_provider_too_long", F.length("_insurance_provider") > MAX_FILTER_LENGTH),
        Rule("gender_unknown", c("_gender").isNotNull() & ~c("_gender").isin(*GENDERS)),
        Rule("date_order", c("_end") < c("_start")),
        Rule("condition_unknown", c("_condition").isNotNull() & c("_known_condition").isNull()),
        Rule("insurance_provider_unknown", c("_insurance_provider").isNotNull() & c("_known_insurer").isNull()),
    ]
    checked = joined.withColumn("error", first_failure(rules))
    ok = c("error").isNull()
    return checked.select(
        "request_id",
        ok.alias("is_valid"),
        "error",
        F.when(ok, c("_start")).alias("start_date"),
        F.when(ok, c("_end")).alias("end_date"),
        *[F.when(ok, c(f"_{k}")).alias(k) for k in ("condition", "admission_type", "insurance_provider", "gender")],
    )


def error_messages(validated: DataFrame, known_conditions: DataFrame, known_insurers: DataFrame) -> DataFrame:
    """What to tell the sender of each rejected request, with the values that are allowed.

    ``validated`` comes from :func:`validate_requests`. The lists of known values are
    put together once, in order, and reach the requests as two scalars.
    """
    def listed(known: DataFrame, column: str) -> Column:
        return known.agg(F.array_join(F.array_sort(F.collect_set(column)), ", ")).scalar()

    one_of = " must be one of "
    messages = {
        "start_date_format": F.lit("start_date must be in YYYY-MM-DD format"),
        "end_date_format": F.lit("end_date must be in YYYY-MM-DD format"),
        "condition_too_long": F.lit("filter value is too long"),
        "admission_type_unknown": F.lit("admission_type" + one_of + ", ".join(ADMISSION_TYPES)),
        "insurance_provider_too_long": F.lit("filter value is too long"),
        "gender_unknown": F.lit("gender" + one_of + ", ".join(GENDERS)),
        "date_order": F.lit("end_date must be greater than or equal to start_date"),
        "condition_unknown": F.concat(F.lit("condition" + one_of), listed(known_conditions, "condition_name")),
        "insurance_provider_unknown": F.concat(F.lit("insurance_provider" + one_of), listed(known_insurers, "insurance_provider")),
    }
    message = F.coalesce(*[F.when(F.col("error") == error, text) for error, text in messages.items()])
    return validated.where(~F.col("is_valid")).select("request_id", "error", message.alias("message"))


def _pattern(absent: list[Column]) -> Column:
    """Bit j set when categorical filter j is absent (rolled up)."""
    expr = F.lit(0)
    for j, a in enumerate(absent):
        expr = expr + F.when(a, F.lit(1 << j)).otherwise(F.lit(0))
    return expr


def daily_measures(clean: DataFrame) -> DataFrame:
    """Additive measures per (admission day, condition, admission type, insurer, gender).

    Money is summed as an exact decimal so that differences of running totals
    are exact. Bills of ``LARGE_BILL`` or more are summed apart, as doubles, to
    about 16 digits of the largest. The result is checkpointed: every later step
    (known insurers, the date span, the roll-ups) reads this small table, not the
    encounters.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    c = F.col
    valid = c("billing_is_valid") == 1
    large = c("billing_amount") >= LARGE_BILL
    return (
        clean.groupBy("admission_date", *[col for _, col in CATEGORICAL])
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("length_of_stay_days").cast("bigint").alias("los"),
            F.count_if(valid).cast("bigint").alias("vn"),
            F.sum(F.when(valid & ~large, F.when(~large, c("billing_amount")).cast(MONEY))).alias("vsum"),
            F.sum(F.when(valid & large, c("billing_amount")).otherwise(0.0)).alias("vlarge"),
            F.count_if(c("billing_is_valid") == 0).cast("bigint").alias("inv"),
        )
        .checkpoint(eager=True)
    )


def kpi_per_request(valid_requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Headline figures of the clean encounters matching each valid request's filters.

    ``daily`` is :func:`daily_measures` of the clean encounters. Columns and
    rounding as the headline summary; 0 counts and null means and dates when
    nothing matches. Invalid requests are absent.
    """
    c = F.col
    cats = [col for _, col in CATEGORICAL]
    measures = ["n", "los", "vn", "vsum", "vlarge", "inv"]
    # Every day-cube row stands for itself under each of the 16 patterns of
    # present/absent categorical filters (absent fields blanked).
    every_pattern = F.explode(F.array(*[F.lit(p) for p in range(1 << len(cats))])).alias("_pattern")
    expanded = daily.select("admission_date", *cats, *measures, every_pattern)
    keyed = expanded.select(
        "_pattern",
        *[
            F.when((c("_pattern").bitwiseAND(F.lit(1 << j))) != 0, F.lit(None).cast("string"))
            .otherwise(c(col))
            .alias(col)
            for j, col in enumerate(cats)
        ],
        "admission_date",
        *measures,
    )

    reqs = valid_requests.where(c("is_valid")).select(
        "request_id",
        "start_date",
        "end_date",
        *[c(k).alias(col) for k, col in CATEGORICAL],
        _pattern([c(k).isNull() for k, _ in CATEGORICAL]).alias("_pattern"),
    )
    keys = ["_pattern", *cats]

    # Absent dates are open ends: days before and after any admission.
    first = F.coalesce(c("start_date"), F.lit(EARLIEST).cast("date"))
    last = F.coalesce(c("end_date"), F.lit(LATEST).cast("date"))
    bounded = reqs.select("request_id", *keys, first.alias("_first"), last.alias("_last"))
    # Requests that ask the same are looked up once.
    question = F.struct(*keys, "_first", "_last")
    bounded = bounded.withColumn("_question", F.to_json(question))
    asked = bounded.select("_question", *keys, "_first", "_last").distinct()

    # Points per filter combination some request uses: the days with data plus
    # the requests' first and last days. Their number is bounded by the days
    # of the calendar per combination, however many requests share one.
    # Only cube rows of a requested combination are kept, before any summing.
    combos = asked.select(*keys).distinct()
    data = keyed.join(combos, [keyed[k].eqNullSafe(combos[k]) for k in keys], "left_semi")
    types = {"vsum": MONEY, "vlarge": "double"}
    zeros = [F.lit(0).cast(types.get(m, "bigint")).alias(m) for m in measures]
    ends = asked.select(*keys, F.col("_first").alias("admission_date")).unionByName(
        asked.select(*keys, F.col("_last").alias("admission_date"))
    ).distinct().select(*keys, "admission_date", *zeros)
    points = (
        data.select(*keys, "admission_date", *measures)
        .unionByName(ends)
        .groupBy(*keys, "admission_date")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )

    w = Window.partitionBy(*keys).orderBy("admission_date")
    upto, before = (w.rowsBetween(Window.unboundedPreceding, i) for i in (0, -1))
    # "first day with data from here on" as a running frame in reverse order:
    # a frame reaching unbounded following would be recomputed for every row.
    after = Window.partitionBy(*keys).orderBy(F.desc("admission_date")).rowsBetween(Window.unboundedPreceding, 0)
    present = F.when(c("n") > 0, c("admission_date"))
    totals = points.select(
        *keys,
        "admission_date",
        *[F.sum(m).over(upto).alias(f"through_{m}") for m in measures],
        *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"before_{m}") for m in measures],
        F.min(present).over(after).alias("next_day"),
        F.max(present).over(upto).alias("prev_day"),
    )

    # One lookup per end of a question: the running totals just before its first day
    # and at its last day, found by one equi-join and folded back per question.
    ends_of_questions = asked.select(
        "_question",
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("_first").alias("day")),
                F.struct(F.lit(1).alias("side"), F.col("_last").alias("day")),
            )
        ).alias("_end"),
    ).select("_question", *keys, F.col("_end.side").alias("_side"), F.col("_end.day").alias("_day"))
    hits = ends_of_questions.join(
        totals,
        [ends_of_questions[k].eqNullSafe(totals[k]) for k in keys]
        + [ends_of_questions["_day"] == totals["admission_date"]],
        "left",
    )
    at_first, at_last = c("_side") == 0, c("_side") == 1
    looked = hits.groupBy("_question").agg(
        F.max(F.when(at_first, c("_day"))).alias("_first"),
        F.max(F.when(at_last, c("_day"))).alias("_last"),
        *[F.max(F.when(at_first, c(f"before_{m}"))).alias(f"b_{m}") for m in measures],
        *[F.max(F.when(at_last, c(f"through_{m}"))).alias(f"t_{m}") for m in measures],
        F.max(F.when(at_first, c("next_day"))).alias("next_day"),
        F.max(F.when(at_last, c("prev_day"))).alias("prev_day"),
    )
    empty = c("_first") > c("_last")

    def diff(m: str) -> Column:
        return F.when(empty, F.lit(0)).otherwise(F.coalesce(c(f"t_{m}") - c(f"b_{m}"), F.lit(0)))

    n, los, vn, vsum, vlarge, inv = (diff(m) for m in measures)
    answers = looked.select(
        "_question",
        n.cast("bigint").alias("total_encounters"),
        round2(F.when(n > 0, los / n)).alias("avg_los_days"),
        round2(F.when(vn > 0, (vsum / vn).cast("double") + vlarge / vn)).alias("avg_billing_amount"),
        F.when(~empty & (c("next_day") <= c("_last")), c("next_day")).alias("min_admission_date"),
        F.when(~empty & (c("prev_day") >= c("_first")), c("prev_day")).alias("max_admission_date"),
        inv.cast("bigint").alias("invalid_billing_count"),
    )
    return bounded.select("request_id", "_question").join(answers, "_question").drop("_question")
