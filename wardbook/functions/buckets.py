"""Bucketing expressions: labelled bands and fixed-width bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_label(
    c: Column, bands: Sequence[tuple[str, int | None, int | None]], otherwise: str | None = None
) -> Column:
    """Label of the first band (label, low, high) holding the value; bounds inclusive, None open."""
    expr = None
    for label, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (c >= low)
        if high is not None:
            cond = cond & (c <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def floor_bin(c: Column, width: int | float) -> Column:
    """Start of the fixed-width bin holding the value: ``width * floor(c / width)``."""
    return F.floor(c / F.lit(width)) * F.lit(width)
