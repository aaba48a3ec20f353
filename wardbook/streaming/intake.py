"""Streaming jobs over intake files landing in a folder.

* :func:`start_ingest_stream` runs the gate on every micro-batch and appends
  the batch's clean encounters and quarantined lines, each batch into its own
  ``batch_id=N`` partition written with overwrite: a batch replayed after a
  failure replaces its own earlier output, so every line is loaded exactly
  once. Encounter ids continue gap-free from the previous batches, whose row
  counts are kept in a small batch log. A kept line with an unknown condition
  fails the batch (and the query), as in the batch load.
* :func:`start_reject_counts_stream` keeps line counts per (arrival day,
  outcome) and :func:`start_monthly_counts_stream` clean encounters per
  admission month. Both are stateful aggregations without a watermark -
  nothing is dropped for arriving late, and the state holds one row per day or
  month, not per line. Each micro-batch rewrites the whole (small) result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.operators.ranking import sequential_ids
from wardbook.plans.dashboard import admission_month
from wardbook.plans.ingest import condition_dimension, encounter_table, run_gate
from wardbook.plans.load import DIMENSION, ENCOUNTERS, QUARANTINE, write_dimension
from wardbook.schema import RAW_ADMISSION_SCHEMA, SOURCE_ORDER

BATCH_LOG = "_batches"
OUTCOME_KEPT = "kept"


def intake_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Intake lines (admission_records schema) from Parquet files landing in ``landing_dir``.

    Files are taken oldest first, at most ``max_files_per_trigger`` per batch.
    """
    return (
        spark.readStream.schema(RAW_ADMISSION_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _rows_before(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    """Clean rows loaded by earlier batches, from the batch log."""
    log = spark.read.parquet(f"{out_dir}/{BATCH_LOG}")
    total = log.where(F.col("batch_id") < batch_id).agg(F.sum("rows")).first()[0]
    return int(total or 0)


def _log_batch(spark: SparkSession, out_dir: str, batch_id: int, rows: int) -> None:
    log = spark.createDataFrame([(batch_id, rows)], "batch_id long, rows long")
    log.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_LOG}/batch_id={batch_id}")


def _first_dimension(dimension: DataFrame, out_dir: str) -> DataFrame:
    try:
        stored = dimension.sparkSession.read.parquet(f"{out_dir}/{DIMENSION}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return write_dimension(dimension, out_dir)
    if not dimension.exceptAll(stored).isEmpty() or not stored.exceptAll(dimension).isEmpty():
        raise ValueError(f"the condition catalog differs from the one that {out_dir} was loaded with")
    return stored


def start_ingest_stream(
    stream: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the gate continuously; append clean rows and quarantine rows per batch, exactly once.

    The dimension is built from the catalog at the first start and written to
    ``out_dir/ref_medical_condition``; every batch joins against that table. A restart
    keeps it, as stored encounters refer to its ids, and refuses a catalog that differs.
    """
    spark = stream.sparkSession
    dim = _first_dimension(condition_dimension(catalog), out_dir)
    _log_batch(spark, out_dir, -1, 0)  # the log exists before the first batch

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        gate = run_gate(batch, dimension=dim).persisted()
        try:
            start = _rows_before(spark, out_dir, batch_id) + 1
            ids = sequential_ids(gate.clean, list(SOURCE_ORDER), "encounter_id", start=start, cache_input=False)
            clean = encounter_table(ids)
            clean.write.mode("overwrite").parquet(f"{out_dir}/{ENCOUNTERS}/batch_id={batch_id}")
            gate.quarantine.write.mode("overwrite").parquet(f"{out_dir}/{QUARANTINE}/batch_id={batch_id}")
            kept = spark.read.parquet(f"{out_dir}/{ENCOUNTERS}/batch_id={batch_id}").count()
            _log_batch(spark, out_dir, batch_id, kept)
        finally:
            gate.release()

    return _start(stream.writeStream.foreachBatch(load_batch), checkpoint_dir, available_now)


def _overwrite_with(path: str):
    def write(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(path)

    return write


def arrival_day(c: str = "received_at"):
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / F.lit(86400)).cast("int"))


def start_reject_counts_stream(
    stream: DataFrame, catalog: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of lines per (arrival_date, outcome); outcome is 'kept' or the reject reason."""
    gate = run_gate(stream, catalog)
    counts = gate.checked.groupBy(
        arrival_day().alias("arrival_date"),
        F.coalesce(F.col("reason"), F.lit(OUTCOME_KEPT)).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("line_count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_with(out_path))
    return _start(writer, checkpoint_dir, available_now)


def start_monthly_counts_stream(
    stream: DataFrame, catalog: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of clean encounters per admission month, late lines included."""
    clean = run_gate(stream, catalog).clean
    counts = clean.groupBy(admission_month().alias("month")).agg(F.count(F.lit(1)).alias("encounter_count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_with(out_path))
    return _start(writer, checkpoint_dir, available_now)


def read_stream_table(spark: SparkSession, out_dir: str, table: str = ENCOUNTERS) -> DataFrame:
    """A table appended by :func:`start_ingest_stream`, without its batch partition column."""
    return spark.read.parquet(f"{out_dir}/{table}").drop("batch_id")


__all__ = [
    "arrival_day",
    "intake_stream",
    "read_stream_table",
    "start_ingest_stream",
    "start_monthly_counts_stream",
    "start_reject_counts_stream",
]
