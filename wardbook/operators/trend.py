"""Period-over-period trends on an already aggregated series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.numeric import round2


def period_trend(
    series: DataFrame,
    period_col: str,
    count_col: str,
    partition_by: Sequence[str] = (),
    window_rows: int = 3,
    min_rows: int = 1,
    prev_col: str = "prev_month_count",
    pct_col: str = "pct_change",
    rolling_col: str = "rolling_avg_3mo",
) -> DataFrame:
    """Add previous row's count, percent change and a rolling mean over ``window_rows`` rows.

    Rows, not calendar periods: the previous value is the nearest earlier
    period present, gaps are not filled. The percent change is null when the
    previous count is null or 0. The rolling mean is null until ``min_rows``
    rows are in the frame. The input must already be aggregated to one row
    per period (per group), so the window sorts a calendar-sized series, not
    the data.
    """
    base = Window.partitionBy(*partition_by) if partition_by else Window
    w = base.orderBy(period_col)
    frame = w.rowsBetween(-(window_rows - 1), 0)
    prev = F.lag(F.col(count_col)).over(w)
    rolling = round2(F.avg(F.col(count_col)).over(frame))
    if min_rows > 1:
        rolling = F.when(F.count(F.lit(1)).over(frame) >= min_rows, rolling)
    pct = F.when(
        prev.isNotNull() & (prev != 0),
        round2((F.col(count_col) - prev) * F.lit(100.0) / prev),
    )
    return series.select(
        "*",
        prev.cast("bigint").alias(prev_col),
        pct.alias(pct_col),
        rolling.alias(rolling_col),
    )
