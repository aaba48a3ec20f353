"""Ordering operators: gap-free sequence numbers and top-k with competition rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.session import ensure_checkpoint_dir


def _window(partition_by: Sequence[str]):
    """A window spec over the groups, or over the whole (already small) frame."""
    return Window.partitionBy(*partition_by) if partition_by else Window


def sequential_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    partition_by: Sequence[str] = (),
    start: int = 1,
    num_partitions: int | None = None,
    cache_input: bool = True,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order_by`` order (per group).

    A global ``row_number()`` would pull every row into one task. Instead the
    rows are range-partitioned and sorted on (groups, order keys), each row
    takes its position inside its partition, and a small table with one row per
    (partition, group) turns partition counts into starting offsets. That table
    has at most ``groups + partitions`` rows; without groups it has one row per
    partition and is broadcast. A hot group simply spans several range
    partitions. The sorted frame is checkpointed to the shared folder first, so
    the positions stay fixed if executors are lost and tasks rerun.

    Rows equal in all ordering keys get consecutive numbers in arbitrary order.

    Range partitioning first samples its input, which would compute the input
    twice; with ``cache_input`` the input is persisted for the two passes and
    released as soon as the sorted copy is checkpointed. Pass ``False`` when
    the input already reads from a cache or a table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [*partition_by, *order_by]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if cache_input else df
    ordered = (
        source.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    if cache_input:
        source.unpersist()
    stats = ordered.groupBy("_part", *partition_by).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = _window(partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    stats = stats.select(
        F.col("_part").alias("_s_part"),
        *[F.col(c).alias(f"_s_{c}") for c in partition_by],
        "_first",
        "_offset",
    )
    if not partition_by:
        stats = F.broadcast(stats)  # one row per partition
    cond = ordered["_part"] == stats["_s_part"]
    for c in partition_by:
        cond = cond & ordered[c].eqNullSafe(stats[f"_s_{c}"])
    out = ordered.join(stats, cond, "inner").withColumn(
        id_col, F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(start)
    )
    return out.drop("_part", "_pos", "_s_part", "_first", "_offset", *[f"_s_{c}" for c in partition_by])


def top_k(
    df: DataFrame,
    measure: str,
    tie_break: str,
    k: int,
    rank_col: str,
    partition_by: Sequence[str] = (),
    keep_ties: bool = False,
) -> DataFrame:
    """Top ``k`` rows by ``measure`` descending, with competition rank (ties share, gaps follow).

    ``keep_ties=False`` returns exactly the first ``k`` rows in (measure desc,
    tie_break asc) order; a tie across position ``k`` is cut by ``tie_break``.
    ``keep_ties=True`` returns every row whose rank is ``k`` or better.

    The rank of a kept row is right although only a prefix is ranked: every
    row with a larger measure lies inside the prefix. Work stays bounded: the
    cut uses ``TakeOrderedAndProject`` or a window group limit applied before
    the shuffle, and the tie variant ranks at most ``k`` distinct measure
    levels per group.
    """
    order = [F.desc(measure), F.asc(tie_break)]
    if not keep_ties:
        if not partition_by:
            head = df.orderBy(*order).limit(k)
            return head.withColumn(rank_col, F.rank().over(Window.orderBy(F.desc(measure))))
        w = Window.partitionBy(*partition_by).orderBy(*order)
        head = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
        by_measure = Window.partitionBy(*partition_by).orderBy(F.desc(measure))
        return head.withColumn(rank_col, F.rank().over(by_measure))

    # Measure of the k-th row (per group): rows at or above it have rank <= k.
    if not partition_by:
        kth = df.orderBy(*order).limit(k).select(F.min(measure)).scalar()
        kept = df.where(F.col(measure) >= kth)
    else:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        kth = (
            df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= k)
            .groupBy(*partition_by)
            .agg(F.min(measure).alias("_kth"))
        )
        kept = df.join(kth, list(partition_by)).where(F.col(measure) >= F.col("_kth")).drop("_kth")
    # At most k distinct measure levels per group survive; rank them.
    levels = kept.groupBy(*partition_by, measure).agg(F.count(F.lit(1)).alias("_at"))
    lw = _window(partition_by).orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn(
        rank_col, (F.coalesce(F.sum("_at").over(lw), F.lit(0)) + 1).cast("int")
    ).drop("_at")
    if not partition_by:
        levels = F.broadcast(levels)  # at most k rows
    return kept.join(levels, [*partition_by, measure])
