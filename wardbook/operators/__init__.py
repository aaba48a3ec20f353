"""Generic DataFrame operators, parameterised by column names.

Each operator is written for data far larger than one machine: it shuffles
only on its keys, pre-aggregates map-side, never gathers an unbounded group in
one task, and broadcasts only frames whose size is bounded by construction
(a partition count, ``k`` of a top-k) or left to the planner's size check.
"""

from wardbook.operators.aggregates import (
    breakdowns,
    category_rank,
    conform,
    histogram,
    pivot_counts,
    share_of_total,
    weighted_mean,
)
from wardbook.operators.audit import fk_orphans, missing_columns, null_counts
from wardbook.operators.gate import Rule, first_failure
from wardbook.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    iqr_fences,
    quantiles_of_ranks,
    value_ranks,
)
from wardbook.operators.ranking import sequential_ids, top_k
from wardbook.operators.trend import period_trend

__all__ = [
    "Rule",
    "approx_quantiles",
    "breakdowns",
    "category_rank",
    "conform",
    "exact_quantiles",
    "first_failure",
    "fk_orphans",
    "histogram",
    "iqr_fences",
    "missing_columns",
    "null_counts",
    "period_trend",
    "pivot_counts",
    "quantiles_of_ranks",
    "value_ranks",
    "sequential_ids",
    "share_of_total",
    "top_k",
    "weighted_mean",
]
