"""1-based positions of rows within groups, without sorting a group in one task.

``row_number()`` over ``Window.partitionBy(keys)`` puts every row of a group
into one task, so a group holding a large share of the rows is sorted by a
single core.  :func:`positions_within` gets the same numbers from one global
range sort instead, which splits large groups over many tasks:

1. sort all rows by (keys, order) with range partitioning; each task then
   holds a contiguous slice of the global order, and the rows of one group
   inside a task are contiguous too;
2. tag each row with its task and ``monotonically_increasing_id`` (which is
   consecutive within a task) and checkpoint, so the tags are fixed;
3. count rows per (group, task); a running sum over the tasks of a group
   gives the number of the group's rows in earlier tasks;
4. position = rows in earlier tasks + (id - first id of the group in the task) + 1.

The per-(group, task) table has at most ``groups + tasks`` rows, because each
task holds a contiguous range of the order.  It is written to the shared
folder, so that Spark broadcasts it or not by the size of its files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.session import materialize, stored


def positions_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` plus column ``name``: 1-based position of each row within its ``keys`` group by ``order``.

    ``order`` must be a total order within each group (ties make positions
    depend on the run, as with ``row_number``).  Null keys form their own
    group, as in a window partition.
    """
    ordered = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys], *order)
    tagged = materialize(ordered.select("*", F.spark_partition_id().alias("_task"),
                                        F.monotonically_increasing_id().alias("_rid")))
    per_task = tagged.groupBy(*keys, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(per_task.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col("_task").alias("_otask"), "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")), "offsets")
    cond = reduce(lambda a, b: a & b,
                  [tagged[k].eqNullSafe(offsets[f"_key_{i}"]) for i, k in enumerate(keys)],
                  tagged["_task"] == offsets["_otask"])
    pos = (F.col("_before") + F.col("_rid") - F.col("_first") + 1)
    return (tagged.join(offsets, cond, "inner")
            .select(*[tagged[c] for c in df.columns], pos.alias(name)))
