"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardbook.session import shared_root


#: Whether shuffle files go as soon as the query that wrote them ends.
_EARLY_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The most rows that a Python worker gets at once.
_ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole texts are long, and an executor holds several copies of every batch.
_TEXTS_AT_ONCE = 1000


@contextmanager
def _sparing(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile free their shuffle files early and hand texts to Python in small batches."""
    rows = int(spark.conf.get(_ROWS_AT_ONCE))
    settings = {_EARLY_CLEANUP: "true", _ROWS_AT_ONCE: str(min(rows, _TEXTS_AT_ONCE) if rows > 0 else _TEXTS_AT_ONCE)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def staged(df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared folder and read it back.

    This cuts the lineage, so the loss of an executor never repeats earlier
    steps, and gives the planner the true size of the table: it broadcasts small
    tables by its own size check and splits hot keys in joins with large ones.
    Every call takes a new folder; nothing is overwritten. The shuffle files behind the
    table go at once, so many steps in a row need the disk space of one, and Python workers get
    texts in small batches. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{label}-{uuid4().hex}"
    with _sparing(spark):
        df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(work: Work) -> Work:
    """The same work, before and after which freed memory goes back to the system.

    Executors keep their Python workers for later steps, which would add what they need
    to what earlier ones have left behind.
    """

    def trim() -> None:
        pa.default_memory_pool().release_unused()
        if release := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not in every C library
            release(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trim()
        yield from work(batches)
        trim()

    return run
