"""The load writes, verifies and replaces its tables; a bad intake fails before or during the load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardbook import jobs
from wardbook.plans.load import (
    DIMENSION,
    ENCOUNTERS,
    QUARANTINE,
    LoadCheckError,
    current_load,
    encounters_between,
    enrich,
    load_encounters,
    read_table,
    try_load,
)
from wardbook.session import work_dir
from wardbook.sources.tables import MissingColumnsError, read_admission_records, read_condition_catalog


def test_load_writes_checks_and_rerun_replaces(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw, cat = read_admission_records(spark, path), read_condition_catalog(spark, path)
    first = load_encounters(raw, cat, scratch)
    assert all(ok for *_, ok in first.checks)
    second = load_encounters(raw, cat, scratch)
    assert second.report == first.report
    enc = read_table(spark, scratch, ENCOUNTERS)
    assert enc.count() == first.report["kept_rows"]
    assert read_table(spark, scratch, QUARANTINE).count() == first.report["source_rows"] - first.report["kept_rows"]
    assert read_table(spark, scratch, DIMENSION).count() == 6
    ids = sorted(r[0] for r in enc.select("encounter_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_missing_columns_fail_before_reading_rows(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw = read_admission_records(spark, path).drop("doctor", "age")
    with pytest.raises(MissingColumnsError, match="age, doctor"):
        load_encounters(raw, read_condition_catalog(spark, path), scratch)


def test_short_catalog_fails_the_checks(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw = read_admission_records(spark, path)
    cat = read_condition_catalog(spark, path)
    with pytest.raises(Exception, match="unknown condition name"):
        load_encounters(raw, cat.where("condition_name <> 'Obesity'"), scratch)
    with pytest.raises(LoadCheckError, match="dimension_rows"):
        load_encounters(raw.where("medical_condition not like '%Obesity%'"), cat.where("condition_name <> 'Obesity'"), scratch)


def test_a_refused_load_leaves_the_earlier_tables(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw, cat = read_admission_records(spark, path), read_condition_catalog(spark, path)
    load_encounters(raw, cat, scratch)
    names = lambda: enrich(read_table(spark, scratch, ENCOUNTERS), read_table(spark, scratch, DIMENSION)).groupBy("condition_name").count()
    before, expected = names(), sorted(names().collect())
    with pytest.raises(Exception, match="unknown condition name"):
        load_encounters(raw, cat.where("condition_name <> 'Arthritis'"), scratch)
    assert sorted(names().collect()) == expected
    load_encounters(raw.limit(50), cat, scratch)
    assert sorted(before.collect()) == expected


def test_load_can_drop_exact_duplicates(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw, cat = read_admission_records(spark, path), read_condition_catalog(spark, path)
    doubled = raw.unionByName(raw)
    result = load_encounters(doubled, cat, scratch, drop_exact_duplicates=True)
    single = load_encounters(raw, cat, f"{scratch}/single", drop_exact_duplicates=True)
    loaded = read_table(spark, scratch, ENCOUNTERS).count()
    assert loaded == read_table(spark, f"{scratch}/single", ENCOUNTERS).count()
    assert result.report["exact_duplicates_dropped"] == result.report["kept_rows"] - loaded
    assert loaded <= single.report["kept_rows"]


def test_a_date_range_reads_only_its_months(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    load_encounters(read_admission_records(spark, path), read_condition_catalog(spark, path), scratch)
    first, last = dt.date(2021, 3, 10), dt.date(2021, 4, 5)
    found = encounters_between(spark, scratch, first, last)
    wanted = read_table(spark, scratch, ENCOUNTERS).where(F.col("admission_date").between(first, last))
    assert found.columns == wanted.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect())) != []
    files = {f.rpartition("admission_month=")[2][:7] for f in found.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert files == {"2021-03", "2021-04"}
    assert "PartitionFilters: [isnotnull(admission_month" in found._jdf.queryExecution().toString()


def test_a_second_run_of_a_job_replaces_its_tables(spark, data_root):
    path = f"{data_root}/sf0.001"
    store = work_dir(spark, "encounter_ingest")
    first = jobs.encounter_ingest(spark, path)
    before, folder = first.count(), current_load(spark, store)
    jobs.encounter_ingest(spark, path)
    assert current_load(spark, store) != folder
    assert read_table(spark, store, ENCOUNTERS).count() == before == first.count()


def test_only_refusals_are_taken_for_refusals(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw, cat = read_admission_records(spark, path), read_condition_catalog(spark, path)
    assert try_load(raw.where("medical_condition not like '%Obesity%'"), cat.where("condition_name <> 'Obesity'"), scratch) is None
    with pytest.raises(MissingColumnsError):
        try_load(raw.drop("age"), cat, scratch)
