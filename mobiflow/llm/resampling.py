"""Drawing documents that resemble a target text collection (importance resampling).

Features are single words and pairs of neighbouring words, hashed to buckets.
A bucket's gain says how much more common it is in the target than in the
documents; a document's weight is the mean gain of its features.  Adding
seeded Gumbel noise to the weights and taking the highest sums draws without
replacement, with chances in proportion to the exponentials of the weights.

Texts repeat many lines, so features are found by line.  Line feeds cut the
texts, each distinct line is broken into features once, and what it adds is
multiplied by how often it occurs.  Pairs of words on two sides of a line feed
belong to no line and are added for each text apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.checksums import crc32, joined
from mobiflow.llm.skew import join_by_key
from mobiflow.llm.words import LETTERS_FOLDED, Words, chunks, utf8, words_of
from mobiflow.operators.positions import positions_within
from mobiflow.session import materialize, stored

BUCKETS = 10_000
SCALE = 1000  # gains and noise are counted in thousandths
SPACE = np.array([32], np.uint8)

_KEYS = ["k1", "k2"]
_LOWER = np.arange(256, dtype=np.uint8)  # A-Z to a-z
_LOWER[65:91] += 32


def _line_keys(line: Column) -> list[Column]:
    """Two independent hashes of a line, which together tell lines apart at any corpus size."""
    return [F.xxhash64(line).alias("k1"), F.xxhash64(F.lit(1), line).alias("k2")]


class _Features:
    """Buckets of the words of some texts, with A-Z as a-z, and of their pairs of neighbours."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.words: Words = words_of(data, bounds, LETTERS_FOLDED)
        w, self.data = self.words, _LOWER[data[bounds[0]:bounds[-1]]]
        _, one, which = np.unique(w.hashes, return_index=True, return_inverse=True)
        self.crc = crc32(self.data, w.start[one], w.end[one])[which]
        self.after_space = joined(crc32(SPACE, np.array([0]), np.array([1]))[np.zeros(len(one), int)], self.crc[one],
                                  w.end[one] - w.start[one])[which]
        self.follows = w.row[1:] == w.row[:-1]

    def pairs(self, at: np.ndarray) -> np.ndarray:
        """Buckets of the word pairs that begin with the words ``at``."""
        w = self.words
        return joined(self.crc[at], self.after_space[at + 1], w.end[at + 1] - w.start[at + 1] + 1) % BUCKETS

    def crossing(self) -> np.ndarray:
        """First words of the pairs with a line feed between them."""
        feeds = np.concatenate([[0], np.cumsum(self.data == 10)])
        return np.flatnonzero(self.follows & (feeds[self.words.start[1:]] > feeds[self.words.end[:-1]]))


def _lists(buckets: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """Buckets of each row as lists, from columns in any order."""
    order = np.argsort(row, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets[order].astype(np.int16)))


def _with_buckets(table: DataFrame, text: str, crossing: bool) -> DataFrame:
    """``table`` with the buckets of its texts in place of column ``text``: of all features, or of pairs across lines."""
    fields = [f for f in table.schema.fields if f.name != text]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(text))
            for lo, hi in chunks(offsets):
                found = _Features(data, offsets[lo:hi + 1])
                row = found.words.row
                at = found.crossing() if crossing else np.flatnonzero(found.follows)
                buckets, rows = found.pairs(at), row[at]
                if not crossing:
                    buckets, rows = np.concatenate([found.crc % BUCKETS, buckets]), np.concatenate([row, rows])
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(f.name)[lo:hi] for f in fields], _lists(buckets, rows, hi - lo)],
                    [*[f.name for f in fields], "buckets"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return table.mapInArrow(find, f"{kept}, buckets array<short>")


def _totals(tables: list[DataFrame]) -> np.ndarray:
    """How often every bucket occurs in tables of ``buckets`` and ``times``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            lists = batch.column("buckets")
            times = np.repeat(batch.column("times").to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False))
            np.add.at(total, lists.flatten().to_numpy(), times)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for table in tables:
        found = table.select("buckets", "times").mapInArrow(count, "bucket long, n long")
        for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS rows
            out[bucket] += n
    return out


class SegmentedTexts:
    """The distinct lines of a table of texts with their features, and every text's pairs across lines.

    ``texts`` are rows ``row, doc_id, lines, crossing``: the number of the text,
    hashes of its lines, and buckets.  ``lines`` are rows ``k1, k2, times,
    buckets``.  Both are written to the shared folder.
    """

    def __init__(self, table: DataFrame, text: str = "text"):
        cut = F.split(F.col(text), "\n")
        lines = table.select(F.explode(cut).alias("line")).where("line <> ''")
        counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("times"))
        self.lines = stored(_with_buckets(counted.select(*_line_keys(F.col("line")), "times", "line"), "line", crossing=False),
                            "distinct-lines")
        keys = F.transform(F.filter(F.coalesce(cut, F.array()), lambda x: x != ""), lambda x: F.struct(*_line_keys(x)))
        crossing = _with_buckets(table.select("doc_id", F.col(text).alias("text"), keys.alias("lines")), "text", crossing=True)
        self.texts = stored(crossing.select(F.monotonically_increasing_id().alias("row"), "*"), "segmented-texts")

    def bucket_counts(self) -> np.ndarray:
        return _totals([self.lines, self.texts.withColumn("times", F.lit(1).cast("long"))])


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to that in the source, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _gained(table: DataFrame, gains: np.ndarray) -> DataFrame:
    """``table`` with ``gain`` and ``features``, sum and number of its buckets' gains, in place of ``buckets``."""
    fields = [f for f in table.schema.fields if f.name != "buckets"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            end = np.cumsum(size)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in fields], pa.array(sums[end] - sums[end - size]), pa.array(size)],
                [*[f.name for f in fields], "gain", "features"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return table.mapInArrow(add, f"{kept}, gain long, features long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Every document's features and weight, and its rank among those drawn: ``doc_id, n_features, weight, score, rank``.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those with the highest scores; ties go to the smaller ``doc_id``.  ``rank`` is
    null for the others.  Null or empty texts have no features and weight 0.
    Rows that repeat a ``doc_id`` are documents of their own with equal noise;
    equal rows among them are ranked in any order.  A null ``doc_id`` is scored
    like an empty one and comes after all others of its score.  ``target`` needs
    a column ``text`` only; other columns are not read.
    """
    source = SegmentedTexts(documents)
    wanted = SegmentedTexts(target.select("text", F.lit(None).cast("long").alias("doc_id")))
    gains = bucket_gains(source.bucket_counts(), wanted.bucket_counts())

    by_line = materialize(_gained(source.lines, gains))
    held = source.texts.select("row", F.inline("lines"))
    added = join_by_key(held, by_line, _KEYS, "times").select("row", "gain", "features")
    crossing = _gained(source.texts.select("row", "doc_id", "buckets"), gains)
    total = (added.withColumn("doc_id", F.lit(None).cast("long")).unionByName(crossing).groupBy("row")
             .agg(F.max("doc_id").alias("doc_id"), F.sum("gain").alias("gain"), F.sum("features").alias("n_features")))

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("double")
    gumbel = F.floor(-SCALE * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    weight = F.when(F.col("n_features") > 0, F.expr("gain div n_features - if(gain % n_features < 0, 1, 0)")).otherwise(0)
    scored = total.select("doc_id", "n_features", weight.cast("long").alias("weight"))
    scored = materialize(scored.withColumn("score", F.col("weight") + gumbel))
    long = F.col("n_features") >= 2 * least_words - 1  # n words have n - 1 pairs
    drawn = scored.where(long).count() * percent // 100
    ranked = positions_within(scored.where(long).withColumn("_all", F.lit(1)), ["_all"],
                              [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~long).select(*columns, F.lit(None).cast("long").alias("rank")))
