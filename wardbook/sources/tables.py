"""Intake tables.

``admission_records`` holds raw intake lines as text plus lineage (file, line,
arrival time). ``condition_catalog`` is the curated list of conditions and
their category; ``dashboard_requests`` holds filter sets asked for by
dashboard users. Intake CSV files can also be read directly: every column is
read as text, and lineage is derived from the file path and arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.operators.audit import missing_columns
from wardbook.schema import REQUIRED_RAW_COLUMNS


class MissingColumnsError(ValueError):
    """Raised before any row is read when required intake columns are absent."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged if it has every required column; raise naming the missing ones, sorted.

    Reads the schema only; extra columns are allowed.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_admission_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_table(data_dir, "admission_records"))


def read_condition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_table(data_dir, "condition_catalog"))


def read_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_table(data_dir, "dashboard_requests"))


def read_intake_csv(
    spark: SparkSession,
    path: str,
    received_at: str | None = None,
    columns: Sequence[str] = REQUIRED_RAW_COLUMNS,
    null_value: str = "",
) -> DataFrame:
    """Read header CSV intake files (all files under ``path``) as all-text columns with lineage.

    The header is checked against the required columns before any row is read
    (extra columns are allowed). Each file is read whole by one task (intake
    files are small, and quoted line breaks stay inside their record), so
    ``line_no`` numbers the records of a file in file order, the header being
    line 1. ``received_at`` defaults to the file's modification time.
    ``null_value`` is the token read as a missing value; by default an empty
    field is missing (as most CSV producers write it), and a file that marks
    missing values with a token (say ``\\N``) keeps empty text as ''.
    """
    reader = spark.read.option("header", True).option("recursiveFileLookup", True)
    header = reader.csv(path).columns
    missing = missing_columns(header, columns)
    if missing:
        raise MissingColumnsError(missing)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    df = (
        reader.option("multiLine", True)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
        .withColumn("_file_mtime", F.col("_metadata.file_modification_time"))
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # A file is one task's input, so read order is file order.
    w = Window.partitionBy("source_file").orderBy("_pos")
    arrival = F.lit(received_at).cast("timestamp") if received_at else F.col("_file_mtime")
    return df.select(
        "source_file",
        (F.row_number().over(w) + 1).cast("bigint").alias("line_no"),
        arrival.alias("received_at"),
        *[F.col(c) for c in header],
    )
