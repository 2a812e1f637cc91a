"""Connected components of a link table, found by Spark joins without gathering the links anywhere.

Rounds of two steps pull every node towards the smallest id it can see.  The
large step links all larger neighbours of a node to the node's smallest
neighbour, the small step does the same for the smaller ones.  Both keep
components as they are and do not add links, so the table never grows.  It
ends as one star per component.  Star-like inputs take two or three rounds,
long chains a logarithmic number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.session import materialize


def _large(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct())


def _small(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the smallest id of its component.

    Links may repeat, point either way or join a node to itself; links with a
    null end are left out.  Nodes linked only to themselves do not appear.
    """
    links = materialize(_small(links.where("a is not null and b is not null").select("a", "b")))
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        links = materialize(_small(_large(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
