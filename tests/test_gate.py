"""The ingest gate on hand-made intake lines, one per rule and edge case.

All names, facilities and insurers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardbook.plans.ingest import run_gate
from wardbook.schema import RAW_ADMISSION_SCHEMA

ARRIVED = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
GOOD = dict(
    name="Test Person", age="40", gender="Female", blood_type="A+", medical_condition="Asthma",
    date_of_admission="2023-01-01", doctor="Test Doctor", hospital="Test Hospital",
    insurance_provider="Test Insurer", billing_amount="1000.5", room_number="101",
    admission_type="Urgent", discharge_date="2023-01-05", medication="Testamol", test_results="Normal",
)
CATALOG = [("Arthritis", "Chronic"), ("Asthma", "Chronic"), ("Cancer", "Acute"), ("Diabetes", "Chronic"),
           ("Hypertension", "Chronic"), ("Obesity", "Chronic")]


def lines(spark, rows):
    data = []
    for i, changes in enumerate(rows):
        r = {**GOOD, **changes}
        data.append(("test.csv", i + 2, ARRIVED, *[r[c] for c in RAW_ADMISSION_SCHEMA.names[3:]]))
    return spark.createDataFrame(data, RAW_ADMISSION_SCHEMA)


def catalog(spark, rows=CATALOG):
    return spark.createDataFrame(rows, "condition_name string, condition_category string")


CASES = [
    ({}, None),
    ({"age": " 45.7\t"}, None),
    ({"age": "abc"}, "structural"),
    ({"age": "NaN"}, "structural"),
    ({"age": "121"}, "constraint"),
    ({"age": "-1"}, "constraint"),
    ({"age": "120.5"}, "constraint"),
    ({"age": "0"}, None),
    ({"age": "120"}, None),
    ({"age": "1.2e1"}, None),
    ({"gender": None}, "structural"),
    ({"gender": "   "}, "constraint"),
    ({"gender": "female"}, "constraint"),
    ({"gender": " Male "}, None),
    ({"blood_type": ""}, None),
    ({"hospital": None}, "structural"),
    ({"billing_amount": "n/a"}, "structural"),
    ({"billing_amount": "12,450.10"}, "structural"),
    ({"billing_amount": "$3100.00"}, "structural"),
    ({"billing_amount": "-0.0"}, None),
    ({"billing_amount": "-25.5"}, None),
    ({"date_of_admission": "2021-4-7"}, "structural"),
    ({"date_of_admission": "2022-02-30"}, "structural"),
    ({"date_of_admission": "01/02/2023"}, "structural"),
    ({"date_of_admission": "2023-01-01 24:00"}, "structural"),
    ({"discharge_date": "2022-12-31"}, "date_order"),
    ({"discharge_date": "2023-01-01"}, "los"),
    ({"date_of_admission": "2023-01-01 20:00", "discharge_date": "2023-01-02 08:00:00"}, "los"),
    ({"date_of_admission": "2023-01-01 08:00", "discharge_date": "2023-01-02 08:00"}, None),
    ({"admission_type": "ER"}, "constraint"),
    ({"test_results": "Pending"}, "constraint"),
    # fails structural and constraint: counted once, under the first rule
    ({"age": None, "gender": "X"}, "structural"),
    # fails constraint and date order: counted under constraint
    ({"gender": "X", "discharge_date": "2022-01-01"}, "constraint"),
]


def test_each_line_gets_its_first_failing_rule(spark):
    gate = run_gate(lines(spark, [c for c, _ in CASES]), catalog(spark))
    got = {r["line_no"]: r["reason"] for r in gate.tagged.select("line_no", "reason").collect()}
    assert [got[i + 2] for i in range(len(CASES))] == [reason for _, reason in CASES]


def test_clean_values_are_typed_and_derived(spark):
    gate = run_gate(
        lines(spark, [
            {"age": " 45.7\t", "billing_amount": "-25.5"},
            {"date_of_admission": "2023-01-01 08:00", "discharge_date": "2023-01-03 07:59:59"},
        ]),
        catalog(spark),
    )
    rows = {r["line_no"]: r for r in gate.clean.collect()}
    first, second = rows[2], rows[3]
    assert first["age"] == 45 and first["billing_is_valid"] == 0 and first["billing_amount"] == -25.5
    assert first["condition_id"] == 2 and first["condition_category"] == "Chronic"
    assert first["length_of_stay_days"] == 4
    assert second["admission_date"] == dt.date(2023, 1, 1) and second["discharge_date"] == dt.date(2023, 1, 3)
    assert second["length_of_stay_days"] == 1


def test_quarantine_keeps_raw_text_and_no_identity_fields(spark):
    gate = run_gate(lines(spark, [{"age": " abc "}, {}]), catalog(spark))
    q = gate.quarantine.collect()
    assert len(q) == 1 and q[0]["age"] == " abc " and q[0]["reason"] == "structural"
    for dropped in ("name", "doctor", "room_number", "medication"):
        assert dropped not in gate.quarantine.columns and dropped not in gate.clean.columns


def test_report_counts_each_line_once(spark):
    gate = run_gate(lines(spark, [c for c, _ in CASES]), catalog(spark))
    report = {r["measure"]: r["row_count"] for r in gate.report().collect()}
    expected_reasons = [r for _, r in CASES]
    assert report["source_rows"] == len(CASES)
    for reason in ("structural", "constraint", "date_order", "los"):
        assert report[reason] == expected_reasons.count(reason)
    assert report["kept_rows"] == expected_reasons.count(None)
    assert report["invalid_billing"] == 1
    assert sum(report[k] for k in ("structural", "constraint", "date_order", "los", "kept_rows")) == len(CASES)


def test_repeated_lines_are_kept_as_separate_encounters(spark):
    gate = run_gate(lines(spark, [{}, {}]).union(lines(spark, [{}])), catalog(spark))
    assert gate.clean.count() == 3


def test_unknown_condition_on_a_kept_line_fails_the_job(spark):
    gate = run_gate(lines(spark, [{"medical_condition": "asthma"}]), catalog(spark))
    assert [r["condition_name"] for r in gate.unknown_conditions().collect()] == ["asthma"]
    with pytest.raises(Exception, match="unknown condition name"):
        gate.clean.count()


def test_unknown_condition_on_a_rejected_line_is_ignored(spark):
    gate = run_gate(lines(spark, [{"medical_condition": "Migraine", "gender": "U"}, {}]), catalog(spark))
    assert gate.unknown_conditions().count() == 0
    assert gate.clean.count() == 1


def test_dimension_ids_follow_sorted_names_and_duplicates_fail(spark):
    gate = run_gate(lines(spark, [{}]), catalog(spark, list(reversed(CATALOG))))
    dim = [tuple(r) for r in gate.dimension.orderBy("condition_id").collect()]
    assert dim == [(i + 1, n, c) for i, (n, c) in enumerate(CATALOG)]
    bad = run_gate(lines(spark, [{}]), catalog(spark, CATALOG + [("Asthma", "Chronic")]))
    with pytest.raises(Exception, match="duplicate condition name"):
        bad.dimension.collect()
    wrong = run_gate(lines(spark, [{}]), catalog(spark, CATALOG[:5] + [("Obesity", "Lifestyle")]))
    with pytest.raises(Exception, match="bad condition category"):
        wrong.dimension.collect()


def test_title_case_variant_keeps_case_variants(spark):
    rows = [{"gender": "FEMALE", "admission_type": "emergency", "blood_type": "ab+", "medical_condition": "asthma"}]
    plain = run_gate(lines(spark, rows), catalog(spark))
    assert plain.tagged.first()["reason"] == "constraint"
    variant = run_gate(lines(spark, rows), catalog(spark), normalise_case=True)
    row = variant.clean.first()
    assert (row["gender"], row["admission_type"], row["blood_type"], row["condition_name"]) == (
        "Female", "Emergency", "Ab+", "Asthma"
    )


def test_whitespace_only_text_is_not_null(spark):
    gate = run_gate(lines(spark, [{"hospital": " \t "}]), catalog(spark))
    row = gate.clean.select("hospital_name").first()
    assert row["hospital_name"] == ""
    assert gate.clean.where(F.col("hospital_name").isNull()).count() == 0


def test_column_expressions_are_built_once_per_application(spark):
    from wardbook.functions.memo import reuse

    built = []
    first = reuse(spark, ("test-key",), lambda: built.append(1) or F.col("x"))
    second = reuse(spark, ("test-key",), lambda: built.append(1) or F.col("y"))
    assert first is second and built == [1]


def test_stored_lines_keep_their_text_only_if_rejected(spark):
    gate = run_gate(lines(spark, [{}, {"age": " x "}, {"gender": None}]), catalog(spark))
    stored = gate.persisted()
    try:
        assert stored.clean.collect() == gate.clean.collect()
        assert stored.quarantine.collect() == gate.quarantine.collect()
        assert {(r.reason, r.age) for r in stored.checked.collect() if r.reason is None} == {(None, None)}
    finally:
        stored.release()
