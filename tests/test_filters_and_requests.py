"""Dashboard filters, request validation, and per-request headline figures against brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import normalised
from wardbook import jobs
from wardbook.plans import dashboard
from wardbook.plans.filters import DashboardFilters, FilterError
from wardbook.plans.requests import daily_measures, kpi_per_request, validate_requests


def test_parse_trims_ignores_blank_and_unknown_keys():
    f = DashboardFilters.parse({"start_date": " 2021-1-5 ", "gender": "  ", "colour": "red", "condition": "Asthma"})
    assert f == DashboardFilters(start_date=dt.date(2021, 1, 5), condition="Asthma")
    assert f.active() == {"start_date": dt.date(2021, 1, 5), "condition": "Asthma"}


@pytest.mark.parametrize(
    "values, code",
    [
        ({"start_date": "2021-13-01"}, "start_date_format"),
        ({"start_date": "yesterday"}, "start_date_format"),
        ({"end_date": "2022-02-29"}, "end_date_format"),
        ({"end_date": "05/03/2022"}, "end_date_format"),
        ({"condition": "x" * 121}, "condition_too_long"),
        ({"admission_type": "emergency"}, "admission_type_unknown"),
        ({"insurance_provider": "y" * 121}, "insurance_provider_too_long"),
        ({"gender": "F"}, "gender_unknown"),
        ({"start_date": "2022-01-02", "end_date": "2022-01-01"}, "date_order"),
        ({"condition": "Migraine"}, "condition_unknown"),
        ({"insurance_provider": "Nobody Mutual"}, "insurance_provider_unknown"),
        ({"start_date": "bad", "gender": "F"}, "start_date_format"),
    ],
)
def test_parse_reports_first_problem(values, code):
    with pytest.raises(FilterError) as err:
        DashboardFilters.parse(values, known_conditions={"Asthma"}, known_insurers={"Test Insurer"})
    assert err.value.code == code


def test_validate_requests_table_matches_python_rules(spark):
    # made-up requests for the test
    rows = [
        (1, " 2021-1-5 ", "", "Asthma", None, "Test Insurer", "Male"),
        (2, "2021-02-30", None, None, None, None, None),
        (3, None, "2020-01-01", None, "Urgent", None, "F"),
        (4, "2021-01-02", "2021-01-01", None, None, None, None),
        (5, None, None, "Migraine", None, None, None),
        (6, None, None, None, None, "Nobody Mutual", None),
        (7, None, None, None, None, None, None),
    ]
    reqs = spark.createDataFrame(
        rows, "request_id long, start_date string, end_date string, condition string, admission_type string, "
        "insurance_provider string, gender string"
    )
    dim = spark.createDataFrame([(1, "Asthma", "Chronic")], "condition_id int, condition_name string, condition_category string")
    clean = spark.createDataFrame([("Test Insurer",)], "insurance_provider string")
    got = {r["request_id"]: r for r in validate_requests(reqs, dim, clean).collect()}
    assert got[1]["is_valid"] and got[1]["start_date"] == dt.date(2021, 1, 5) and got[1]["end_date"] is None
    assert [got[i]["error"] for i in range(2, 8)] == [
        "start_date_format", "gender_unknown", "date_order", "condition_unknown", "insurance_provider_unknown", None,
    ]
    assert got[3]["admission_type"] is None  # invalid requests carry no filters


def test_kpi_per_request_matches_filtering_each_request(spark, data_root):
    path = f"{data_root}/sf0.001"
    gate = jobs.gate_of(spark, path)
    valid = validate_requests(jobs.read_dashboard_requests(spark, path), gate.dimension, gate.clean)
    got = {r["request_id"]: tuple(r)[1:] for r in kpi_per_request(valid, daily_measures(gate.clean)).collect()}
    wanted = valid.where("is_valid").collect()
    assert set(got) == {r["request_id"] for r in wanted}
    for r in wanted:
        f = DashboardFilters(r["start_date"], r["end_date"], r["condition"], r["admission_type"],
                             r["insurance_provider"], r["gender"])
        brute = dashboard.kpi_summary(f.apply(gate.clean)).first()
        assert normalised([got[r["request_id"]]]) == normalised([tuple(brute)]), r


def test_kpi_per_request_outside_the_data_span(spark, data_root):
    path = f"{data_root}/sf0.001"
    gate = jobs.gate_of(spark, path)
    reqs = spark.createDataFrame(
        [(1, dt.date(1990, 1, 1), dt.date(1990, 12, 31)), (2, dt.date(2030, 1, 1), None), (3, None, None)],
        "request_id long, start_date date, end_date date",
    ).select(
        "request_id", F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("error"), "start_date",
        "end_date", *[F.lit(None).cast("string").alias(c) for c in ("condition", "admission_type", "insurance_provider", "gender")],
    )
    got = {r["request_id"]: r for r in kpi_per_request(reqs, daily_measures(gate.clean)).collect()}
    assert got[1]["total_encounters"] == 0 and got[1]["avg_los_days"] is None and got[1]["min_admission_date"] is None
    assert got[2]["total_encounters"] == 0
    assert got[3]["total_encounters"] == gate.clean.count()


def test_kpi_per_request_takes_huge_bills_and_repeated_requests(spark, data_root):
    clean = jobs.gate_of(spark, f"{data_root}/sf0.001").clean
    # a bill made up for the test, too large for an exact decimal
    huge = clean.limit(1).withColumns({"billing_amount": F.lit(1e30), "billing_is_valid": F.lit(1)})
    clean = clean.unionByName(huge)
    absent = ["error", "condition", "admission_type", "insurance_provider", "gender"]
    reqs = spark.range(200).select(
        F.col("id").alias("request_id"), F.lit(True).alias("is_valid"),
        *[F.lit(None).cast("date").alias(c) for c in ("start_date", "end_date")],
        *[F.lit(None).cast("string").alias(c) for c in absent],
    )
    got = [tuple(r) for r in kpi_per_request(reqs, daily_measures(clean)).collect()]
    assert sorted(r[0] for r in got) == list(range(200))
    wanted = tuple(dashboard.kpi_summary(clean).first())
    (answer,) = {r[1:] for r in got}
    assert answer[2] == pytest.approx(wanted[2], rel=1e-12)
    assert normalised([answer[:2] + answer[3:]]) == normalised([wanted[:2] + wanted[3:]])
