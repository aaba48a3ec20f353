"""Numeric expressions with the rounding and zero rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Round to 2 decimals, halves away from zero, on the value's shortest decimal form.

    Spark's ``round`` on DOUBLE rounds the decimal representation half-up, so
    ``1.005`` gives ``1.01`` (a binary-exact rounding would give ``1.0``).
    """
    return F.round(c, 2)


def percent_of(part: Column, total: Column, rounded: bool = True) -> Column:
    """``part * 100 / total``; 0.0 when the total is 0 or null."""
    pct = part * F.lit(100.0) / total
    if rounded:
        pct = round2(pct)
    return F.when(total.isNull() | (total == 0), F.lit(0.0)).otherwise(pct)


def finite_or_null(c: Column) -> Column:
    """NaN and +/-Infinity become null; other values pass unchanged."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def tidy_numbers(df):
    """Every floating-point column rounded to 2 decimals, with NaN and infinities as null."""
    from pyspark.sql import types as T

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(round2(finite_or_null(F.col(field.name))).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
