"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.session import written


def running_totals(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Add the sum of ``value_col`` over a row and all rows before it in its group.

    A plain window would sort each group in one task. Here rows are dealt out in
    ranges of (group, order), so a large group spans many tasks; each range sums its
    own rows, and a small table with one row per range and group holds what came
    before. Rows that are equal in all keys must not matter to the caller: sum them up
    first, which also keeps a frequent key from filling a task.
    """
    keys = [*partition_by, *order_by]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("_range", *partition_by)
    summed = ranged.groupBy("_range", *partition_by).agg(F.sum(value_col).alias("_sum"))
    earlier = (Window.partitionBy(*partition_by) if partition_by else Window).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = summed.select(
        F.col("_range").alias("_r"),
        *[F.col(c).alias(f"_r_{c}") for c in partition_by],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
    )
    same = ranged["_range"] == before["_r"]
    for c in partition_by:
        same = same & ranged[c].eqNullSafe(before[f"_r_{c}"])
    upto = F.sum(value_col).over(within.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn("_upto", upto).join(before, same).withColumn(out_col, F.col("_upto") + F.col("_before")).drop("_range", "_upto", "_before", "_r", *[f"_r_{c}" for c in partition_by])
