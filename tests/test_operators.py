"""Generic operators against brute-force answers on small frames built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardbook.functions.text import title_case
from wardbook.operators import (
    breakdowns,
    exact_quantiles,
    histogram,
    period_trend,
    pivot_counts,
    sequential_ids,
    share_of_total,
    top_k,
)
from wardbook.operators.audit import fk_orphans


def test_sequential_ids_are_gap_free_in_order_with_ties_and_groups(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.randint(0, 50), i) for i in range(500)]
    rows += [("a", 5, -1)] * 3  # exact repeats share an order key
    df = spark.createDataFrame(rows, "g string, k int, tag int").repartition(5)
    plain = sequential_ids(df, ["k", "tag"], "rid", num_partitions=4).collect()
    assert sorted(r["rid"] for r in plain) == list(range(1, len(rows) + 1))
    by_id = sorted(plain, key=lambda r: r["rid"])
    assert [(r["k"], r["tag"]) for r in by_id] == sorted((k, t) for _, k, t in rows)

    grouped = sequential_ids(df, ["k", "tag"], "rid", partition_by=["g"], num_partitions=3).collect()
    for g in "abc":
        mine = sorted((r for r in grouped if r["g"] == g), key=lambda r: r["rid"])
        assert [r["rid"] for r in mine] == list(range(1, len(mine) + 1))
        assert [(r["k"], r["tag"]) for r in mine] == sorted((k, t) for gg, k, t in rows if gg == g)


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", "hot"]), rng.uniform(-100, 100)) for _ in range(400)]
    rows += [("hot", 1.0)] * 200 + [("single", 42.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, ["g"]).collect()}
    for g in {g for g, _ in rows}:
        vals = np.array([v for gg, v in rows if gg == g])
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-9)
        assert got[g]["n"] == len(vals)
    assert exact_quantiles(df.where("v > 1000"), "v", {"q1": 0.25}).count() == 0


def _brute_rank(counts):
    return {name: 1 + sum(1 for c in counts.values() if c > n) for name, n in counts.items()}


@pytest.mark.parametrize("keep_ties", [False, True])
def test_top_k_matches_brute_force_with_ties(spark, keep_ties):
    counts = {f"h{i:02d}": c for i, c in enumerate([9, 9, 8, 7, 7, 7, 5, 5, 5, 5, 5, 4, 3, 3, 1])}
    df = spark.createDataFrame(list(counts.items()), "name string, n long")
    got = {r["name"]: r["rk"] for r in top_k(df, "n", "name", 7, "rk", keep_ties=keep_ties).collect()}
    ranks = _brute_rank(counts)
    if keep_ties:
        assert got == {k: v for k, v in ranks.items() if v <= 7}
    else:
        first7 = sorted(counts, key=lambda k: (-counts[k], k))[:7]
        assert got == {k: ranks[k] for k in first7}


def test_top_k_per_group(spark):
    rows = [("p", f"h{i}", c) for i, c in enumerate([5, 5, 4, 4, 4, 1])] + [("q", "h0", 2), ("q", "h9", 2)]
    df = spark.createDataFrame(rows, "grp string, name string, n long")
    got = sorted(tuple(r) for r in top_k(df, "n", "name", 3, "rk", ["grp"]).select("grp", "name", "n", "rk").collect())
    assert got == [("p", "h0", 5, 1), ("p", "h1", 5, 1), ("p", "h2", 4, 3), ("q", "h0", 2, 1), ("q", "h9", 2, 1)]
    ties = top_k(df, "n", "name", 3, "rk", ["grp"], keep_ties=True)
    assert sorted(r["name"] for r in ties.where("grp = 'p'").collect()) == ["h0", "h1", "h2", "h3", "h4"]


def test_period_trend_hand_case_and_gaps(spark):
    series = spark.createDataFrame(
        [("2020-01", 692), ("2020-02", 911), ("2020-03", 889), ("2020-05", 0), ("2020-06", 10)],
        "month string, n long",
    )
    rows = period_trend(series, "month", "n").orderBy("month").collect()
    assert rows[1]["pct_change"] == 31.65 and rows[2]["pct_change"] == -2.41
    assert rows[2]["rolling_avg_3mo"] == 830.67
    assert rows[3]["prev_month_count"] == 889  # previous row, not the calendar month
    assert rows[4]["pct_change"] is None  # previous count 0
    min3 = period_trend(series, "month", "n", min_rows=3).orderBy("month").collect()
    assert [r["rolling_avg_3mo"] for r in min3[:3]] == [None, None, 830.67]


def test_breakdowns_share_and_histogram_and_pivot(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 7), ("b", "y", 12), ("b", "y", 15), ("c", "z", 10)], "d1 string, d2 string, v int"
    )
    long = {(r["dimension"], r["value"]): r["encounter_count"] for r in breakdowns(df, ["d1", "d2"]).collect()}
    assert long == {("d1", "a"): 2, ("d1", "b"): 2, ("d1", "c"): 1, ("d2", "x"): 1, ("d2", "y"): 3, ("d2", "z"): 1}
    hist = {r["bin_start"]: (r["bin_end"], r["encounter_count"]) for r in histogram(df, "v", 5).collect()}
    assert hist == {0: (5, 1), 5: (10, 1), 10: (15, 2), 15: (20, 1)}
    piv = {r["d1"]: tuple(r)[1:] for r in pivot_counts(df, "d1", "d2", {"xs": "x", "ys": "y"}, "total").collect()}
    assert piv == {"a": (1, 1, 2), "b": (0, 2, 2), "c": (0, 0, 1)}
    shares = {r["d1"]: r["pct"] for r in share_of_total(df.groupBy("d1").count(), "count", "pct").collect()}
    assert shares == {"a": 40.0, "b": 40.0, "c": 20.0}
    empty = share_of_total(df.groupBy("d1").count().where("count > 10"), "count", "pct")
    assert empty.count() == 0


def test_title_case(spark):
    df = spark.createDataFrame([("FEMALE",), ("emergency room",), ("AB+",), ("Quellmark Health",), ("a\tb",), ("",)], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == ["Female", "Emergency Room", "Ab+", "Quellmark Health", "A\tB", ""]


def test_approximate_quartiles_are_values_within_rank_tolerance(spark, data_root):
    from wardbook import jobs

    path = f"{data_root}/sf0.01"
    row = jobs.approximate_billing_quartiles(spark, path).first()
    amounts = sorted(
        r[0] for r in jobs.clean_encounters(spark, path).where("billing_is_valid = 1").select("billing_amount").collect()
    )
    n = len(amounts)
    assert row["q1"] <= row["median"] <= row["q3"]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        value = row[name]
        assert value in amounts
        at_or_below = sum(1 for a in amounts if a <= value)
        assert (p - 0.01) * n <= at_or_below <= (p + 0.01) * n


def test_tidy_numbers_rounds_and_blanks_non_finite(spark):
    from wardbook.functions.numeric import tidy_numbers

    df = spark.createDataFrame([(1.005, 1), (float("nan"), 2), (float("inf"), 3), (-2.675, 4)], "x double, k int")
    assert [tuple(r) for r in tidy_numbers(df).collect()] == [(1.01, 1), (None, 2), (None, 3), (-2.68, 4)]


def test_conform_and_category_rank(spark):
    from pyspark.sql import types as T

    from wardbook.operators import category_rank, conform

    df = spark.createDataFrame([("Normal", 3), ("Other", 1), ("Abnormal", 2)], "r string, n int")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("r", T.StringType()), T.StructField("x", T.DoubleType())])
    out = conform(df, schema)
    assert out.schema == schema and out.where("x is not null").count() == 0
    ordered = [r["r"] for r in df.orderBy(category_rank("r", ["Normal", "Abnormal", "Inconclusive"])).collect()]
    assert ordered == ["Normal", "Abnormal", "Other"]


def test_fk_orphans_counts_null_keys_as_rows_only(spark):
    dim = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    for keys, expected in (([1, 2, 2], (0, 0)), ([1, 7, 7, 8, None, None], (5, 2)), ([None], (1, 0)), ([], (0, 0))):
        fact = spark.createDataFrame([(k,) for k in keys], "k long")
        assert tuple(fk_orphans(fact, dim, "k").first()) == expected
