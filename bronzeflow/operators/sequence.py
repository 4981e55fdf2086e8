"""Order-dependent computations that stay parallel when one group is huge.

A window ``partitionBy(group).orderBy(...)`` sends a whole group to one task, and a
shard of a busy subscription can hold a large share of all rows. Instead, rows are
sorted globally with range partitioning (which splits a big group over many tasks),
numbered with ``monotonically_increasing_id`` (increasing in sort order, with the
partition index in its upper bits), and materialised in the reliable checkpoint folder.
Per-group offsets then come from a small table with one row per (partition, group).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bronzeflow.session import cut_lineage

POS = "_pos"
PART = "_part"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def sort_globally(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``group_cols`` then ``order_cols``; add ``_pos`` and ``_part``.

    ``order_cols`` must make the order total (end with a unique column) so that a
    recomputed partition gets the same numbering.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    s = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    s = cut_lineage(s.withColumn(POS, F.monotonically_increasing_id()))
    return s.withColumn(PART, F.shiftright(F.col(POS), 33))


def _partition_stats(s: DataFrame, group_cols: list[str], *aggs: Column) -> DataFrame:
    return s.groupBy(PART, *group_cols).agg(*aggs)


def _join_stats(s: DataFrame, stats: DataFrame, group_cols: list[str]) -> DataFrame:
    stats = stats
    cond = (s[PART] == stats[PART]) & _null_safe_on(s, stats, group_cols)
    keep = [c for c in stats.columns if c not in (PART, *group_cols)]
    return s.join(stats, cond, "inner").select(s["*"], *[stats[c] for c in keep])


def rank_in_groups(s: DataFrame, group_cols: list[str], rank_col: str = "rank") -> DataFrame:
    """1-based position of each row within its group, in the order of :func:`sort_globally`."""
    stats = _partition_stats(s, group_cols, F.min(POS).alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long")).drop("_n")
    out = _join_stats(s, stats, group_cols)
    return out.withColumn(rank_col, F.col("_before") + F.col(POS) - F.col("_first") + 1).drop("_before", "_first")


def max_before(s: DataFrame, group_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Greatest ``value_col`` over the earlier rows of the same group (null for the first)."""
    local = Window.partitionBy(PART, *group_cols).orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_local_max", F.max(value_col).over(local))
    stats = _partition_stats(s, group_cols, F.max(value_col).alias("_part_max"))
    before = Window.partitionBy(*group_cols).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_earlier_max", F.max("_part_max").over(before)).drop("_part_max")
    out = _join_stats(s, stats, group_cols)
    return out.withColumn(out_col, F.greatest("_local_max", "_earlier_max")).drop("_local_max", "_earlier_max")
