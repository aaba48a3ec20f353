"""Streaming ingest: batches, restarts and the final tables equal the batch load."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import normalised
from wardbook import jobs
from wardbook.plans import dashboard
from wardbook.sources.tables import read_admission_records, read_condition_catalog
from wardbook.streaming import (
    intake_stream,
    read_stream_table,
    start_ingest_stream,
    start_monthly_counts_stream,
    start_reject_counts_stream,
)


def _land(raw, landing, part, parts):
    """Write one arrival slice of the intake as a landed file."""
    # a small test table: one ordered window is fine here
    ranked = raw.withColumn("_slice", F.ntile(parts).over(Window.orderBy("received_at", "source_file", "line_no")))
    ranked.where(F.col("_slice") == part).drop("_slice").coalesce(1).write.mode("append").parquet(landing)


def _run(start, stream, *args):
    q = start(stream, *args)
    q.awaitTermination()
    assert q.exception() is None


def test_stream_restart_loads_every_line_once(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw, cat = read_admission_records(spark, path), read_condition_catalog(spark, path)
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    for part in (1, 2):
        _land(raw, landing, part, 4)
    _run(start_ingest_stream, intake_stream(spark, landing, 1), cat, out, cp)
    first = read_stream_table(spark, out).count()
    # the job stops; more files arrive; the job restarts from its checkpoint
    for part in (3, 4):
        _land(raw, landing, part, 4)
    _run(start_ingest_stream, intake_stream(spark, landing, 1), cat, out, cp)
    got = read_stream_table(spark, out)
    batch = jobs.encounter_ingest(spark, path)
    assert 0 < first < got.count() == batch.count()
    cols = [c for c in batch.columns if c != "encounter_id"]
    assert normalised(got.select(cols).collect()) == normalised(batch.select(cols).collect())
    ids = sorted(r[0] for r in got.select("encounter_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    quarantined = read_stream_table(spark, out, "quarantine").count()
    assert quarantined + got.count() == raw.count()


def test_running_counts_equal_batch_counts(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw, cat = read_admission_records(spark, path), read_condition_catalog(spark, path)
    landing = f"{scratch}/landing"
    for part in (1, 2, 3):
        _land(raw, landing, part, 3)
    _run(start_monthly_counts_stream, intake_stream(spark, landing, 1), cat, f"{scratch}/months", f"{scratch}/cp1")
    months = spark.read.parquet(f"{scratch}/months")
    expected = dashboard.monthly_counts(jobs.clean_encounters(spark, path))
    assert normalised(months.collect()) == normalised(expected.collect())
    _run(start_reject_counts_stream, intake_stream(spark, landing, 2), cat, f"{scratch}/outcomes", f"{scratch}/cp2")
    outcomes = spark.read.parquet(f"{scratch}/outcomes")
    assert outcomes.agg(F.sum("line_count")).first()[0] == raw.count()
    kept = outcomes.where("outcome = 'kept'").agg(F.sum("line_count")).first()[0]
    assert kept == expected.agg(F.sum("encounter_count")).first()[0]


def test_unknown_condition_fails_the_batch_and_loads_nothing(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    raw, cat = read_admission_records(spark, path), read_condition_catalog(spark, path)
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    raw.coalesce(1).write.mode("append").parquet(landing)
    q = start_ingest_stream(intake_stream(spark, landing, 1), cat.where("condition_name <> 'Asthma'"), out, cp)
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None and "unknown condition name" in str(q.exception())
    loaded = spark.read.parquet(f"{out}/_batches").where("batch_id >= 0").count()
    assert loaded == 0
