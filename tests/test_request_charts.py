"""Charts per request equal the charts of the encounters that match each request."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from glob import glob

import pytest
from pyspark.sql import functions as F

from helpers import normalised
from wardbook import jobs, session
from wardbook.operators.running import running_totals
from wardbook.plans import billing, dashboard, request_charts
from wardbook.plans.filters import DashboardFilters
from wardbook.plans.request_charts import charts_per_request

REQUEST = "request_id long, is_valid boolean, start_date date, end_date date, condition string, admission_type string, insurance_provider string, gender string"


def charts(enc):
    """The charts of one filter set, by the functions that answer each alone."""
    demographics = dashboard.demographic_breakdowns(enc)
    blocks = {
        "monthly_admissions_trend": (dashboard.monthly_trend(enc), "month"),
        "top_hospitals": (dashboard.top_hospitals(enc), "hospital_name"),
        "condition_profile": (dashboard.condition_profile(enc).drop("condition_category"), "condition_name"),
        "billing_by_insurer": (billing.billing_by(enc, "insurance_provider"), "insurance_provider"),
        "billing_by_admission_type": (billing.billing_by(enc, "admission_type", with_total=False), "admission_type"),
        "above_average_billing_summary": (billing.above_average_summary(enc).withColumn("item", F.lit("")), "item"),
        "test_result_pivot": (dashboard.test_result_pivot(enc), "admission_type"),
        **{d: (demographics.where(F.col("dimension") == d).drop("dimension"), "value") for d in ("age_group", "gender", "blood_type")},
    }
    rows = []
    for block, (df, item) in blocks.items():
        for row in df.collect():
            values = row.asDict()
            name = values.pop(item)
            rows += [(block, name, measure, None if v is None else float(v)) for measure, v in values.items()]
    return normalised(rows)


@pytest.fixture(scope="module")
def encounters(spark, data_root):
    return jobs.clean_encounters(spark, f"{data_root}/sf0.001").cache()


def test_charts_equal_those_of_each_request_alone(spark, encounters):
    day = dt.date
    asked = [
        (1, True, None, None, None, None, None, None),
        (2, True, None, None, None, None, None, None),
        (3, True, day(2020, 2, 10), day(2022, 11, 3), None, "Urgent", None, None),
        (4, True, day(2021, 5, 4), day(2021, 5, 20), None, None, None, "Female"),
        (5, True, day(2021, 5, 1), day(2021, 5, 31), "Cancer", None, None, None),
        (6, True, day(1990, 1, 1), day(1990, 2, 1), None, None, None, None),
        (7, True, day(2050, 1, 1), None, "Cancer", None, None, "Male"),
        (8, True, None, day(2019, 9, 1), "Asthma", "Elective", "Orrin Shield", "Male"),
        (9, False, None, None, None, None, None, None),
    ]
    found = {}
    for row in charts_per_request(spark.createDataFrame(asked, REQUEST), encounters).collect():
        found.setdefault(row["request_id"], []).append(tuple(row)[1:])
    assert sorted(found) == [r[0] for r in asked if r[1]]
    for request_id, _, start, end, *categorical in asked[:-1]:
        wanted = charts(DashboardFilters(start, end, *categorical).apply(encounters))
        assert normalised(found[request_id]) == wanted, request_id


def test_stored_tables_stay_smaller_than_the_encounters(spark, encounters, scratch, monkeypatch):
    # One request for each way to leave filters out, so every encounter counts for many of them.
    values = ("Cancer", "Urgent", "Orrin Shield", "Male")
    asked = [(kind, True, None, dt.date(2023, 2, 3), *[v if kind >> i & 1 else None for i, v in enumerate(values)]) for kind in range(16)]
    monkeypatch.setattr(session, "shared_root", lambda spark: scratch)
    charts_per_request(spark.createDataFrame(asked, REQUEST), encounters).collect()
    stored = {path: spark.read.parquet(path).count() for path in glob(f"{scratch}/wardbook/*/run-*")}
    assert stored and max(stored.values()) < encounters.count(), stored


def test_facilities_and_bills_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(request_charts, "_blocks", lambda encounters: 3)
    # Made-up encounters with many ties between facilities and equal bills.
    day = lambda i: dt.date(2021, 1, 1) + dt.timedelta(days=i * 37 % 200)
    rows = [(day(i), "Asthma", ("Urgent", "Elective")[i % 2], "A", "Male", f"h{i * i % 23:02}", float(i * 7 % 50), 1) for i in range(600)]
    columns = "admission_date date, condition_name string, admission_type string, insurance_provider string, gender string, hospital_name string, billing_amount double, billing_is_valid int"
    encounters = spark.createDataFrame(rows, columns)
    asked = [(i, True, day(i), day(i) + dt.timedelta(days=i * 5), None, (None, "Urgent")[i % 2], None, None) for i in range(20)]
    requests, questions, selections = request_charts.questions_of(spark.createDataFrame(asked, REQUEST))
    request = dict(requests.select("question", "request_id").collect())
    best, above = {}, {}
    for question, name, n in request_charts.top_facilities(encounters, selections, questions, k=4).collect():
        best.setdefault(request[question], set()).add((name, n))
    means = questions.select("question", F.lit(21.0).alias("mean"))
    for question, n in request_charts.bills_above(encounters, selections, questions, means).collect():
        above[request[question]] = n
    for i, _, first, last, _, kind, *_ in asked:
        fits = [r for r in rows if first <= r[0] <= last and kind in (None, r[2])]
        counts = Counter(r[5] for r in fits)
        assert best.get(i, set()) == set(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:4])
        assert above.get(i, 0) == sum(r[6] > 21 for r in fits)


def test_months_of_a_request_sum_to_its_headline_count(spark, data_root):
    path = f"{data_root}/sf0.001"
    found = jobs.dashboard_per_filter_request(spark, path).where("block = 'monthly_admissions_trend' and measure = 'encounter_count'")
    months = {r[0]: int(r[1]) for r in found.groupBy("request_id").agg(F.sum("value")).collect()}
    totals = {r["request_id"]: r["total_encounters"] for r in jobs.kpi_per_filter_request(spark, path).collect()}
    assert months == {request: n for request, n in totals.items() if n}


def test_running_totals_of_large_and_small_groups(spark):
    rows = [("a" if i % 3 else None, i * 7919 % 1000, i % 11) for i in range(1000)] + [("b", 1, 5)]
    found = running_totals(spark.createDataFrame(rows, "g string, at long, v long").repartition(5), ["g"], ["at"], "v", "upto")
    wanted, sums = [], {}
    for g, at, v in sorted(rows, key=lambda r: r[1]):
        sums[g] = sums.get(g, 0) + v
        wanted.append((g, at, v, sums[g]))
    assert normalised(found.collect()) == normalised(wanted)
