"""Ordered validation rules: tag each row with the first rule it fails.

All rules are evaluated in one projection (a ``CASE WHEN`` chain), so a gate
over any number of rules is one pass over the data with no shuffle, and each
row is counted once, under its first failure, even when it fails later rules
too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named rule; ``fails`` is true for rows that break it.

    A rule sees only rows that passed the rules before it. An unknown (null)
    test result counts as passing, as in SQL ``CASE WHEN``; write rules so that
    the values they test were already checked for null by an earlier rule.
    """

    name: str
    fails: Column


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule the row fails, or null when it passes them all."""
    if not rules:
        return F.lit(None).cast("string")
    expr = None
    for rule in rules:
        cond = F.coalesce(rule.fails, F.lit(False))
        expr = F.when(cond, F.lit(rule.name)) if expr is None else expr.when(cond, F.lit(rule.name))
    return expr
