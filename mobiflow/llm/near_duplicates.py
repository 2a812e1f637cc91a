"""Near-duplicate documents: SuperMinHash candidates, exact confirmation, union of linked documents.

Documents are compared as sets of five-word shingles and linked when the sets
share at least 75 % of their union.  The job runs in these steps:

1. One pass over the texts gives every document a digest of its set and band
   keys from a SuperMinHash signature.  Documents with equal sets are one class
   from here on, stood for by their smallest id.
2. Classes that share a band key are candidates.  Each is first compared with
   the smallest id of its bucket only, on the full sets.  This joins large
   groups of copies with a number of comparisons in line with their size.
3. Some buckets still hold different components.  Pages built from one template
   fill such buckets without being similar enough.  So the shingles of these
   documents are ordered from rarest to most common: linked documents have one
   in common among their first, and only pairs that do are compared.  A document
   near a large component is compared with all its members, block by block
   inside tasks, so no pair list is written.
4. Components of all confirmed links give the result.

Two documents linked at exactly 75 % share none of the 31 bands with a chance
below 1 in 100,000; above that the chance falls steeply.  Sets of up to seven
shingles also get keys that meet whenever one set has one shingle more than the
other, so that none of their links is left to chance.  No bucket, partner or
candidate count is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm import superminhash
from mobiflow.llm.components import connected_components
from mobiflow.llm.skew import join_by_key
from mobiflow.llm.words import SPACED_FOLDED, Words, chunks, mix, utf8, words_of
from mobiflow.session import materialize

SHINGLE = 5
SIMILARITY = 75  # percent of the union
BANDS, BAND_SIZE = 31, 4
SMALLEST, SMALL = 3, 7  # set sizes between which one shingle more or less can keep a link and bands may miss it
LARGE_COMPONENT = 16  # classes; beyond it, members are compared in blocks
BLOCK = 1_000_000  # shingles of a large component held by a task at once (8 MB)


def _shingle_sets(words: Words) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every row; a row of fewer words than a shingle is one shingle."""
    hashes, at = words.windows(SHINGLE)
    bounds = np.searchsorted(words.row[at], np.arange(len(words.counts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    for size in range(1, SHINGLE):
        rows = np.flatnonzero(words.counts == size)
        if len(rows):
            hashes, at = words.windows(size)
            for row, i in zip(rows, np.searchsorted(words.row[at], rows), strict=True):
                sets[row] = hashes[i:i + 1]
    return sets


def _small_set_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a small set itself and of what is left of it without one of its shingles."""
    if not SMALLEST <= len(shingles) <= SMALL:
        return np.empty(0, np.int64)
    whole = shingles.sum(dtype=np.uint64)
    left = whole - shingles if len(shingles) > SMALLEST else shingles[:0]
    return mix(np.append(left, whole) ^ np.uint64(0x5E7)).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest and bucket keys of every document."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for lo, hi in chunks(offsets):
            sets = _shingle_sets(words_of(data, offsets[lo:hi + 1], SPACED_FOLDED))
            sizes = np.array([len(s) for s in sets])
            signature = superminhash.signatures(np.concatenate(sets), np.repeat(np.arange(hi - lo), sizes), hi - lo)
            bands = superminhash.band_keys(signature, BANDS, BAND_SIZE)
            keys = [np.append(band, _small_set_keys(s)) for band, s in zip(bands, sets, strict=True)]
            digest = np.array([[s.sum(dtype=np.uint64), mix(s ^ np.uint64(77)).sum(dtype=np.uint64)] for s in sets])
            digest = digest.astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[lo:hi].cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]).astype(np.int32)),
                                          pa.array(np.concatenate(keys)))],
                ["doc_id", "n_shingles", "d1", "d2", "keys"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full shingle set of every document as an array of hashes."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for lo, hi in chunks(offsets):
            sets = _shingle_sets(words_of(data, offsets[lo:hi + 1], SPACED_FOLDED))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[lo:hi],
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                ["id", "shingles"])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", both.alias("both"), (F.size("left") + F.size("right")).alias("sizes"))
            .where(F.col("both") * 100 >= (F.col("sizes") - F.col("both")) * SIMILARITY).select("a", "b"))


def _rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``nodes`` with one row for each of their first shingles, from rarest to most common: ``shingle`` and its place ``at``.

    Sets of m and n shingles that are similar enough share at least k = 3 (m + n) / 7
    of them, which is at least three quarters of either set.  The first shingle that
    they share can have only m - k and n - k others before it.  Shingles of a single
    node take their places but are left out, as they cannot be shared.
    """
    each = sets.join(nodes.select("set"), "set", "left_semi").select("set", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ordered = (each.join(shared, "shingle").groupBy("set")
               .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared")))
    own = F.col("n") - F.size("shared")
    first = F.floor(F.col("n") * (100 - SIMILARITY) / 100).cast("int") + 1 - own
    return (nodes.join(ordered, "set").where(first > 0)
            .select(*nodes.columns, own.alias("own"), F.posexplode(F.slice("shared", F.lit(1), first)).alias("place", "found"))
            .select(*nodes.columns, (F.col("own") + F.col("place")).alias("at"), "found.shingle"))


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between outside documents and one block of a component's members; one link per outsider is enough."""
    inside = rows[rows["inside"]]
    found = []
    if len(inside):
        sizes = np.array([len(s) for s in inside["shingles"]])
        elements = np.concatenate(inside["shingles"].to_list())
        starts = np.cumsum(sizes) - sizes
        ids = inside["id"].to_numpy()
        for outsider, shingles in zip(rows.loc[~rows["inside"], "id"], rows.loc[~rows["inside"], "shingles"], strict=True):
            shingles = np.sort(shingles)
            at = np.minimum(np.searchsorted(shingles, elements), len(shingles) - 1)
            both = np.add.reduceat((shingles[at] == elements).astype(np.int64), starts)
            hit = np.flatnonzero(both * 100 >= (sizes + len(shingles) - both) * SIMILARITY)
            if len(hit):
                found.append((outsider, ids[hit[0]]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _remaining_links(crowded: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Links between candidates that the first comparisons left in different components."""
    nodes = materialize(sets.join(labels, sets["id"] == labels["node"], "left")
                        .select("set", "id", F.coalesce("root", "id").alias("part"), F.size("shingles").alias("n")))
    parts = materialize(nodes.groupBy("part").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("total")))
    nodes = materialize(join_by_key(nodes, parts, ["part"], "members"))
    placed = crowded.join(nodes.select("id", "part"), "id")
    mixed = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    near = nodes.join(crowded.join(mixed, "key", "left_semi").select("id").distinct(), "id", "left_semi")
    rare = materialize(_rare_shingles(near, sets))

    small = rare.where(F.col("members") <= LARGE_COMPONENT)
    left = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))  # the most that both can share
    close = small.alias("x").join(small.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id"))
                                  & (F.col("x.part") != F.col("y.part"))
                                  & (left * (100 + SIMILARITY) >= (F.col("x.n") + F.col("y.n")) * SIMILARITY))
    pairs = close.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()

    large = rare.where(F.col("members") > LARGE_COMPONENT).select(
        "shingle", F.col("part").alias("into"), F.col("members").alias("of"), F.col("total").alias("size")).distinct()
    smaller = (F.col("members") < F.col("of")) | ((F.col("members") == F.col("of")) & (F.col("part") < F.col("into")))
    visits = materialize(rare.join(large, "shingle").where((F.col("part") != F.col("into")) & smaller)
                         .select("id", "into", F.col("size").alias("total")).distinct())
    blocks = F.ceil(F.col("total") / BLOCK).cast("int")
    outside = visits.select("id", "into", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(False).alias("inside"))
    # Outsiders of one component are dealt over groups as well, and the members are sent to each of these.
    shares = visits.groupBy("into").agg(F.ceil(F.count(F.lit(1)) / 256).cast("int").alias("shares"))
    outside = outside.join(shares, "into").select("id", "into", "block", "inside", F.pmod(F.xxhash64("id"), "shares").cast("int").alias("share"))
    members = (nodes.join(shares, nodes["part"] == shares["into"])
               .select("id", "into", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), F.lit(True).alias("inside"),
                       F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")))
    met = (outside.union(members.select(outside.columns)).join(sets.select("id", "shingles"), "id")
           .groupBy("into", "block", "share").applyInPandas(_compare_block, "a long, b long"))
    return _linked(pairs, sets).union(met)


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own if it has none; ``kept`` marks that document.  Null or empty
    texts have no shingles and no links.  Repeated rows are exact copies.  Rows
    that share a ``doc_id`` but not a text each get a row with their own size.
    A null ``doc_id`` counts as a document of its own: it is kept, with a null
    component, and never stands for others.  Other columns are not read.
    """
    signed = materialize(documents.select("doc_id", "text").mapInArrow(
        _signed, "doc_id long, n_shingles long, d1 long, d2 long, keys array<long>"))
    linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    classes = materialize(signed.where(linkable).groupBy("d1", "d2")
                          .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n")))
    members = (join_by_key(signed.where(linkable).drop("keys"), classes, ["d1", "d2"]).select("doc_id", "n_shingles", "id")
               .union(signed.where(~linkable).select("doc_id", "n_shingles", F.lit(None).cast("long"))))
    keyed = (signed.join(classes.select("d1", "d2", F.col("id").alias("doc_id")), ["d1", "d2", "doc_id"])
             .select(F.col("doc_id").alias("id"), F.explode("keys").alias("key")))
    buckets = (keyed.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last"))
               .where("head < last").select("key", "head"))
    crowded = materialize(keyed.join(buckets, "key"))
    candidates = crowded.select("id").distinct()
    sets = materialize(documents.select(F.col("doc_id").alias("id"), "text").join(candidates, "id", "left_semi")
                       .mapInArrow(_with_sets, "id long, shingles array<long>")
                       .withColumn("set", F.monotonically_increasing_id()))
    first = materialize(_linked(crowded.where("id > head").select(F.col("id").alias("a"), F.col("head").alias("b"))
                                .distinct(), sets))
    labels = materialize(connected_components(first))
    rest = materialize(_remaining_links(crowded, sets, labels))
    labels = connected_components(labels.select(F.col("node").alias("a"), F.col("root").alias("b")).union(rest))
    found = members.join(labels, members["id"] == labels["node"], "left")
    component = F.coalesce("root", "id", "doc_id")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of every near-duplicate component, and all documents without a ``doc_id``.

    Of repeated rows with a kept ``doc_id`` one stays.
    """
    kept = near_duplicate_components(documents).where("kept and doc_id is not null").select("doc_id").distinct()
    named = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi")
    return named.select(documents.columns).union(documents.where("doc_id is null"))
