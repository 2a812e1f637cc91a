"""Mixing sources to target weights, with a cap on how often a source repeats.

Targets come from capped water-filling: every source gets its weight's share of
all words, but at most ``EPOCHS`` times its own size.  What the cap takes away
is shared out again by weight among the others, until no source is above its
cap.  Each round is one aggregate over the table of sources.

A source's documents are then repeated ``target / size`` times: all of them as
often as the whole part says, and a sample of them once more for the fraction.
The sample walks through small random groups of the source's documents, large
ones first, and takes a document when the words owed so far exceed a random
part of it.  So each group ends within about one short document of its share.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.llm.columns import unused_name
from mobiflow.llm.words import SPACE
from mobiflow.session import materialize

EPOCHS = 3
GROUP = 2_000  # documents that a group of the sample holds on average


def n_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` plus ``weight``: the given weights in turn, over the sources by code point, null last.

    The window holds one row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").cast("binary").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, epochs: int = EPOCHS) -> DataFrame:
    """``sources(size, weight, ...)`` plus ``target``; targets add up to the sum of all sizes where the caps allow it."""
    cap = F.col("size") * epochs
    total = sources.agg(F.sum("size")).first()[0] or 0
    level, full = 0.0, F.lit(False)
    while True:
        full = cap <= F.col("weight") * level
        free, taken = sources.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, cap))).first()
        if not free:
            break
        higher = (total - (taken or 0)) / free
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(float(level))).cast("double"))


def _repetitions(rows: pd.DataFrame) -> pd.DataFrame:
    """How often each document of one group is taken."""
    rows = rows.sort_values(["size", "order"], ascending=[False, True], kind="stable")
    whole = np.floor(rows["times"].to_numpy())
    size, chance = rows["size"].to_numpy() * rows["rows"].to_numpy(), rows["order"].to_numpy()
    owed, extra = 0.0, np.zeros(len(rows))
    for i, due in enumerate((rows["times"].to_numpy() - whole) * size):
        owed += due
        if size[i] and owed > chance[i] * size[i]:
            extra[i] = 1
            owed -= size[i]
    return rows.assign(copies=(whole + extra).astype("int64"))[["doc_id", "key", "source", "size", "rows", "source_size", "target", "copies"]]


def plan_mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """How often each document enters the mix: ``doc_id, key, source, size, rows, source_size, target, copies``.

    ``key`` is a hash of the text.  Repeated rows are one row here, with their
    number in ``rows``, and are repeated alike.  Documents without words are
    taken as often as the whole part of their source's repetition says.
    """
    sized = materialize(documents.select("doc_id", "source", F.xxhash64("text").alias("key"), n_words(F.col("text")).alias("size"))
                        .groupBy("doc_id", "source", "key", "size").agg(F.count(F.lit(1)).alias("rows")))
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("size"), F.count(F.lit(1)).alias("n"))
    sources = water_fill(materialize(cyclic_weights(sources)))
    sources = sources.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target",
                             F.ceil(F.col("n") / GROUP).alias("groups"),
                             F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0).alias("times"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "key"), F.lit(1 << 52)) / float(1 << 52)
    group = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "key"), F.col("groups"))
    fields = "doc_id long, key long, source string, size long, rows long, source_size long, target double, copies long"
    return (sized.join(sources, sized["source"].eqNullSafe(sources["of"]))
            .select("doc_id", "key", "source", "size", "rows", "source_size", "target", "times", draw.alias("order"), group.alias("group"))
            .groupBy("source", "group").applyInPandas(_repetitions, fields))


def mix_report(documents: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words of it that the mix takes."""
    plan = plan_mix(documents, seed).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as planned."""
    key, copies = unused_name(documents, "key"), unused_name(documents, "copies")
    plan = plan_mix(documents, seed).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("key").alias("_key"), F.col("copies").alias("_copies"))
    rows = documents.withColumn(key, F.xxhash64("text"))
    return (rows.join(plan, rows["doc_id"].eqNullSafe(plan["_id"]) & (rows[key] == plan["_key"])
                      & rows["source"].eqNullSafe(plan["_source"]))
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[rows[c] for c in documents.columns]))
