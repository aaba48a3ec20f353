"""Reuse of column expressions within one Spark application.

Each Column built from Python costs round trips to the JVM; the gate's
expressions take a few thousand of them, which would be paid again for every
job. A Column is an unresolved expression over column names, not data, so
one set can serve every DataFrame of the same application. Entries live as
long as the SparkContext they were built for.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

_BY_CONTEXT: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def reuse(spark: SparkSession, key: Hashable, build: Callable[[], T]) -> T:
    """``build()`` once per SparkContext and ``key``; later calls return the same value."""
    per_context = _BY_CONTEXT.setdefault(spark.sparkContext, {})
    if key not in per_context:
        per_context[key] = build()
    return per_context[key]
