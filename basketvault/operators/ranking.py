"""Global ranks without gathering all rows into one task.

``rank()`` over an unpartitioned window sorts every row in a single task. ``global_rank``
gives the same numbers (ties share the lowest rank, with gaps) with distributed work:

1. range-partition the rows by the ranking order and sort within each partition; equal keys
   always land in the same partition;
2. a row's position inside its partition comes from ``monotonically_increasing_id``, whose
   low bits count rows in partition order;
3. one count per partition (a few numbers) gives each partition's offset;
4. tied rows take the smallest position of their tie group, an aggregate joined back on the
   ranking keys.

The input should be stable when read twice (a stored table or a checkpoint): positions come
from the order in which each partition is scanned.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], keys: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the rank of each row by ``order``.

    ``keys`` are the columns (or aliases of computed columns in ``df``) whose values decide
    ties; rows equal on all of them share a rank.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    placed = placed.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS))
    placed = placed.checkpoint(eager=True)
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    positioned = placed.join(F.broadcast(offsets), "_pid").withColumn("_pos", F.col("_off") + F.col("_local") + 1)
    firsts = positioned.groupBy(*keys).agg(F.min("_pos").alias(name))
    cond = None
    for k in keys:
        part = positioned[k].eqNullSafe(firsts[k])
        cond = part if cond is None else cond & part
    out = positioned.join(firsts, cond).select(positioned["*"], firsts[name])
    return out.drop("_pid", "_mid", "_local", "_off", "_pos")
