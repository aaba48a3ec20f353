"""Every dashboard chart for every stored filter request, without a scan per request.

Scanning the encounters once per request, or joining requests to encounters, grows
as requests x encounters. Here a request becomes a *question*: a *selection* (which
values of the four categorical filters, each possibly absent) and a range of days.
Encounters and questions are dealt out by what they select, and each group answers its
questions from arrays in order of the day, where a range of days is a slice:

* Sums per chart item come from a cube with a row for each selection, day and item.
* *Top facilities* and *bills above the mean* need single facilities and bills. A cube
  of them would be many times as large as the encounters, so they are dealt out by
  condition and insurer only, in several blocks; admission type and gender are picked
  within a block. Each facility lies in one block, so the best of all questions are
  among the best of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.numeric import percent_of, round2
from wardbook.operators.trend import period_trend
from wardbook.plans.dashboard import age_group
from wardbook.plans.requests import CATEGORICAL, EARLIEST, LATEST
from wardbook.schema import ADMISSION_TYPES, GENDERS
from wardbook.session import written

SELECTED = [column for _, column in CATEGORICAL]
#: Encounters are dealt out by these filters; a group picks the others itself.
DEALT = ["condition_name", "insurance_provider"]
PICKED = {"admission_type": ADMISSION_TYPES, "gender": GENDERS}
SUMS = ("n", "los", "vn", "billed", "normal", "abnormal", "inconclusive")
TOP_FACILITIES = 10
#: Questions that one group answers from the cube.
QUESTIONS_AT_ONCE = 5000


def questions_of(valid_requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the valid requests ask, each question once.

    Returns requests ``(request_id, question)``, questions ``(question, selection,
    first, last)`` with days counted from 1970, and selections ``(selection, <filter
    columns>)``, in which null means any value.
    """
    asked = valid_requests.where("is_valid").select(
        "request_id",
        *[F.col(name).alias(column) for name, column in CATEGORICAL],
        F.unix_date(F.coalesce("start_date", F.lit(EARLIEST).cast("date"))).alias("first"),
        F.unix_date(F.coalesce("end_date", F.lit(LATEST).cast("date"))).alias("last"),
    )
    # Selections and questions go by a number from here on.
    selections = written(asked.select(*SELECTED).distinct().withColumn("selection", F.monotonically_increasing_id()), "selections")
    asked = asked.join(selections, _same(asked, selections, SELECTED)).select("request_id", "selection", "first", "last")
    questions = asked.select("selection", "first", "last").distinct().withColumn("question", F.monotonically_increasing_id())
    questions = written(questions, "questions")
    asked = written(asked.join(questions, ["selection", "first", "last"]).select("request_id", "question"), "asked")
    return asked, questions, selections


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def _selected(rows: DataFrame, wanted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row once for every row of ``wanted`` that it belongs to, with the number found there instead of ``columns``."""
    kinds = F.array(*[F.array(*[F.lit(bool(kind >> i & 1)) for i in range(len(columns))]) for kind in range(1 << len(columns))])
    every = rows.withColumn("_kept", F.explode(kinds))
    for i, column in enumerate(columns):
        every = every.withColumn(column, F.when(F.col("_kept")[i], F.col(column)))
    return every.drop("_kept").join(F.broadcast(wanted), _same(every, wanted, columns)).drop(*columns)


def _slices(days: np.ndarray, questions: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Where the days of each question begin and end in ascending ``days``."""
    return np.searchsorted(days, questions["first"]), np.searchsorted(days, questions["last"], "right")


def _sums_of_questions(questions: pd.DataFrame, cube: pd.DataFrame) -> pd.DataFrame:
    days, day = np.unique(cube["day"], return_inverse=True)
    items = cube.groupby(["kind", "item"], sort=False, dropna=False)
    labels = cube[["kind", "item"]].drop_duplicates()
    sums = np.zeros((len(days), len(labels), len(SUMS)))
    sums[day, items.ngroup()] = cube[list(SUMS)]
    daily = sums[:, (labels["kind"] == "gender").to_numpy(), 0].sum(axis=1)
    months, month = np.unique(days.astype("datetime64[D]").astype("datetime64[M]"), return_index=True)
    kinds, names, months = labels["kind"].to_numpy(), labels["item"].to_numpy(), months.astype(str).astype(object)
    found = []
    for question, start, end in zip(questions["question"], *_slices(days, questions), strict=True):
        if start >= end:
            continue
        total = sums[start:end].sum(axis=0)
        some = total[:, 0] > 0
        # The first month may begin before the range.
        m = np.searchsorted(month, start, "right") - 1, np.searchsorted(month, end)
        by_month = np.zeros((m[1] - m[0], len(SUMS)))
        by_month[:, 0] = np.add.reduceat(daily[start:end], np.maximum(month[slice(*m)] - start, 0))
        by_month, held = by_month[by_month[:, 0] > 0], by_month[:, 0] > 0
        found.append((
            np.full(some.sum() + len(by_month), question),
            np.concatenate([kinds[some], np.full(len(by_month), "month", object)]),
            np.concatenate([names[some], months[slice(*m)][held]]),
            np.concatenate([total[some], by_month]),
        ))
    if not found:
        return pd.DataFrame(columns=["question", "kind", "item", *SUMS])
    question, kind, item, values = map(np.concatenate, zip(*found, strict=True))
    return pd.DataFrame({"question": question, "kind": kind, "item": item, **dict(zip(SUMS, values.T, strict=True))})


def _item_sums(encounters: DataFrame, selections: DataFrame, questions: DataFrame) -> DataFrame:
    """Sums for every question, chart dimension (``kind``) and ``item``."""
    valid = F.col("billing_is_valid") == 1
    items = {
        "condition_name": F.col("condition_name"),
        "age_group": age_group(),
        "gender": F.col("gender"),
        "blood_type": F.col("blood_type"),
        "insurance_provider": F.col("insurance_provider"),
        "admission_type": F.col("admission_type"),
    }
    counted = encounters.withColumn("_item", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("item")) for k, v in items.items()])))
    # Summed by day first, then by selection: each step has fewer rows than the encounters.
    daily = counted.groupBy("admission_date", *SELECTED, F.col("_item.kind").alias("kind"), F.col("_item.item").alias("item")).agg(
        F.count("*").alias("n"),
        F.sum("length_of_stay_days").alias("los"),
        F.count_if(valid).alias("vn"),
        F.sum(F.when(valid, F.col("billing_amount")).otherwise(0.0)).alias("billed"),
        *[F.count_if(F.col("test_result") == r.capitalize()).alias(r) for r in ("normal", "abnormal", "inconclusive")],
    )
    # With each day in one place, its rows are summed by selection where they are.
    by_selection = _selected(daily.repartition("admission_date"), selections, SELECTED).groupBy("admission_date", "selection", "kind", "item")
    cube = by_selection.agg(*[F.sum(c).cast("double").alias(c) for c in SUMS]).withColumn("day", F.unix_date("admission_date")).drop("admission_date")

    # A selection with many questions is answered in several parts.
    parts = questions.groupBy("selection").agg(F.ceil(F.count("*") / QUESTIONS_AT_ONCE).alias("parts"))
    part = F.pmod(F.xxhash64("question"), F.col("parts"))
    left = questions.join(parts, "selection").withColumn("part", part).drop("parts").groupBy(F.col("selection").alias("of_selection"), "part")
    right = cube.join(F.broadcast(parts), "selection").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    schema = "question long, kind string, item string, " + ", ".join(f"{c} double" for c in SUMS)
    sums = left.cogroup(right.groupBy("selection", "part")).applyInPandas(_sums_of_questions, schema)
    return written(sums.withColumns({c: F.col(c).cast("long") for c in SUMS if c != "billed"}), "item-sums")


def _picks(questions: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """Questions that pick the same admission type and gender, with the rows of these in order of the day."""
    rows = rows.sort_values("day", kind="stable")
    for picked, asked in questions.groupby(list(PICKED)):
        fits = np.ones(len(rows), bool)
        for column, value in zip(PICKED, picked, strict=True):
            if value:
                fits &= (rows[column] == value).to_numpy()
        if fits.any():
            yield asked, rows[fits]


def _answered(rows: DataFrame, block: Column, blocks: int, selections: DataFrame, questions: DataFrame, answer, schema: str) -> DataFrame:
    """What ``answer(questions, rows)`` returns for each block of rows and the questions on it."""
    dealt = written(selections.select(*DEALT).distinct().withColumn("group", F.monotonically_increasing_id()), "groups")
    # A picked value goes by its place in the list of values; 0 is any.
    codes = {c: F.coalesce(F.array_position(F.array(*map(F.lit, values)), F.col(c)), F.lit(0)).cast("int") for c, values in PICKED.items()}
    rows = _selected(rows.withColumns({**codes, "block": block.cast("int"), "day": F.unix_date("admission_date")}).drop("admission_date"), dealt, DEALT)
    groups = selections.join(dealt, _same(selections, dealt, DEALT)).select("selection", F.col("group").alias("of_group"), *[code.alias(c) for c, code in codes.items()])
    asked = questions.join(groups, "selection").drop("selection").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return asked.groupBy("of_group", "block").cogroup(rows.groupBy("group", "block")).applyInPandas(answer, schema)


def _blocks(encounters: DataFrame) -> int:
    """Blocks to deal encounters out in. With the root of their number, both the blocks and the answers of all blocks stay small."""
    return 1 + isqrt(encounters.count()) // 400


def _best_of_block(k: int):
    def best(questions: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64),) * 3]
        for asked, fits in _picks(questions, rows):
            names, name = np.unique(fits["hospital"], return_inverse=True)
            n = fits["n"].to_numpy()
            # Counts are kept for some places in the order; those in between add the few rows since the last one.
            step = 1 + len(n) // (1 + min(63, 4_000_000 // len(names)))
            kept = [np.zeros(len(names))]
            for at in range(0, len(n), step):
                kept.append(kept[-1] + np.bincount(name[at : at + step], n[at : at + step], len(names)))

            def upto(end: int) -> np.ndarray:
                at = end // step
                return kept[at] + np.bincount(name[at * step : end], n[at * step : end], len(names))

            for question, start, end in zip(asked["question"], *_slices(fits["day"].to_numpy(), asked), strict=True):
                if start >= end:
                    continue
                counts = upto(end) - upto(start)
                least = max(np.partition(counts, -k)[-k], 1) if len(counts) > k else 1
                top = np.flatnonzero(counts > least)
                # Numbers of facilities ascend with their names, so the first of equals are the right ones.
                top = np.concatenate([top, np.flatnonzero(counts == least)[: k - len(top)]])
                found.append((np.full(len(top), question), names[top], counts[top].astype(np.int64)))
        return pd.DataFrame(dict(zip(("question", "hospital", "n"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return best


def top_facilities(encounters: DataFrame, selections: DataFrame, questions: DataFrame, k: int = TOP_FACILITIES) -> DataFrame:
    """The ``k`` facilities with the most encounters for every question: ``question``, ``hospital_name``, ``n``."""
    # Numbered in order of their names.
    tasks = int(encounters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = encounters.select("hospital_name").distinct().repartitionByRange(tasks, "hospital_name").sortWithinPartitions("hospital_name")
    names = written(names.withColumn("hospital", F.monotonically_increasing_id()), "facilities")
    counts = encounters.join(names, "hospital_name").groupBy("admission_date", *SELECTED, "hospital").agg(F.count("*").alias("n"))
    blocks = _blocks(encounters)
    block = F.pmod(F.xxhash64("hospital"), F.lit(blocks))
    best = _answered(counts, block, blocks, selections, questions, _best_of_block(k), "question long, hospital long, n long")
    place = Window.partitionBy("question").orderBy(F.desc("n"), "hospital")
    best = best.withColumn("_place", F.row_number().over(place)).where(F.col("_place") <= k)
    return best.join(names, "hospital").select("question", "hospital_name", "n")


def _above_in_block(questions: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    found = [questions[["question"]].head(0).assign(above=np.empty(0, np.int64))]
    for asked, fits in _picks(questions, rows):
        bills, means = fits["billing_amount"].to_numpy(), asked["mean"].to_numpy()
        (starts, ends), above = _slices(fits["day"].to_numpy(), asked), np.zeros(len(asked), np.int64)
        step = 1 + len(bills) // 64
        for at in range(0, len(bills), step):
            part = bills[at : at + step]
            whole = (starts <= at) & (ends >= at + len(part))
            above[whole] += len(part) - np.searchsorted(np.sort(part), means[whole], "right")
            for i in np.flatnonzero(~whole & (starts < at + len(part)) & (ends > at) & (starts < ends)):
                above[i] += np.count_nonzero(part[max(starts[i] - at, 0) : ends[i] - at] > means[i])
        found.append(pd.DataFrame({"question": asked["question"].to_numpy(), "above": above}))
    return pd.concat(found)


def bills_above(encounters: DataFrame, selections: DataFrame, questions: DataFrame, means: DataFrame) -> DataFrame:
    """For every question in ``means`` (``question``, ``mean``), how many valid bills exceed its mean: ``question``, ``above``."""
    blocks = _blocks(encounters)
    bills = encounters.where("billing_is_valid = 1").select("admission_date", *SELECTED, "billing_amount")
    block = F.pmod(F.monotonically_increasing_id(), F.lit(blocks))
    above = _answered(bills, block, blocks, selections, questions.join(means, "question"), _above_in_block, "question long, above long")
    return above.groupBy("question").agg(F.sum("above").alias("above"))


def _measures(rows: DataFrame, block: Column | str, item: Column, **measures: Column) -> DataFrame:
    """One row for each measure of each row: ``question``, ``block``, ``item``, ``measure``, ``value``."""
    block = F.lit(block) if isinstance(block, str) else block
    wide = rows.select("question", block.alias("block"), item.alias("item"), *[v.cast("double").alias(m) for m, v in measures.items()])
    return wide.unpivot(["question", "block", "item"], list(measures), "measure", "value")


def charts_per_request(valid_requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every number of every dashboard chart for each valid request, over the encounters that match its filters.

    ``encounters`` should be a stored table, since it is read several times. Returns
    ``request_id``, ``block`` (the chart), ``item`` (its row), ``measure`` (its
    column) and ``value``. A request that matches nothing only has the bills above
    average, with counts of 0.
    """
    asked, questions, selections = questions_of(valid_requests)
    sums = _item_sums(encounters, selections, questions)
    c, item, per_question = F.col, F.col("item"), Window.partitionBy("question")
    of = lambda kind: sums.where(c("kind") == kind)
    share = percent_of(c("n"), F.sum("n").over(per_question))

    months = period_trend(of("month").select("question", "item", c("n").alias("encounter_count")), "item", "encounter_count", ["question"])
    trend = ("encounter_count", "prev_month_count", "pct_change", "rolling_avg_3mo")
    facilities = top_facilities(encounters, selections, questions)
    rank = F.rank().over(per_question.orderBy(F.desc("n")))
    broken_down = sums.where(c("kind").isin("age_group", "gender", "blood_type"))
    within = percent_of(c("n"), F.sum("n").over(Window.partitionBy("question", "kind")))
    insurers, types = (of(kind).where("vn > 0") for kind in ("insurance_provider", "admission_type"))
    mean_bill = c("billed") / c("vn")

    bills = of("admission_type").groupBy("question").agg(F.sum("vn").alias("vn"), F.sum("billed").alias("billed"))
    means = written(bills.where("vn > 0").withColumn("mean", mean_bill), "mean-bills")
    above = bills_above(encounters, selections, questions, means.select("question", "mean"))
    above = asked.select("question").distinct().join(means, "question", "left").join(above, "question", "left")
    n_valid, n_above = (F.coalesce(c(name), F.lit(0)) for name in ("vn", "above"))

    charts = [
        _measures(months, "monthly_admissions_trend", item, **{name: c(name) for name in trend}),
        _measures(facilities, "top_hospitals", c("hospital_name"), encounter_count=c("n"), hospital_rank=rank),
        _measures(of("condition_name"), "condition_profile", item, encounter_count=c("n"), percentage_share=share, avg_length_of_stay=round2(c("los") / c("n"))),
        _measures(broken_down, c("kind"), item, encounter_count=c("n"), percentage_share=within),
        _measures(
            insurers, "billing_by_insurer", item,
            encounter_count=c("vn"), total_billing=round2(c("billed")), avg_billing=round2(mean_bill),
            pct_of_total_billing=percent_of(c("billed"), F.sum("billed").over(per_question)),
        ),
        _measures(types, "billing_by_admission_type", item, encounter_count=c("vn"), avg_billing=round2(mean_bill)),
        _measures(
            above, "above_average_billing_summary", F.lit(""),
            overall_avg_billing=round2(c("mean")), valid_billing_count=n_valid, above_average_count=n_above, above_average_pct=percent_of(n_above, n_valid),
        ),
        _measures(of("admission_type"), "test_result_pivot", item, **{f"{r}_count": c(r) for r in ("normal", "abnormal", "inconclusive")}, total_count=c("n")),
    ]
    return asked.join(reduce(DataFrame.union, charts), "question").drop("question")
