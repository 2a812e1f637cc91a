"""Benchmark passages in training documents: broadcast test n-grams, scanned over every token window.

A benchmark item is cut into windows of ten consecutive words; a shorter item
is one window.  The hashes of all windows go to every task, documents are
scanned window by window, and the words behind each hit are compared.

Benchmarks of more than ``MOST_SENT`` windows do not fit every task.  Of these, only
a bit map of hashes with a fixed size is broadcast.  Windows of documents that
it lets through are joined to the benchmark's windows by shuffle, and compared
with the text in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mobiflow.llm.columns import unused_name, with_text_columns
from mobiflow.llm.words import LETTERS_FOLDED, Words, chunks, utf8, words_of
from mobiflow.session import stored

WINDOW = 10
MOST_SENT = 1_000_000  # windows that are broadcast with their words: about 150 MB in a task
FOUND = "n_words long, places array<long>, items array<long>"

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # words of lower-case UTF-8 text


def _text(data: np.ndarray, words: Words, at: int, size: int) -> bytes:
    """The folded words of one window, joined by spaces."""
    return b" ".join(_WORD.findall(data[words.start[at]:words.end[at + size - 1]].tobytes().lower()))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for lo, hi in chunks(offsets):
            part = data[offsets[lo]:offsets[hi]]
            words = words_of(part, offsets[lo:hi + 1] - offsets[lo], LETTERS_FOLDED)
            out: dict[str, list] = {"hash": [], "size": [], "words": [], "item": []}
            for size in range(1, WINDOW + 1):
                hashes, at = words.windows(size)
                use = np.ones(len(at), bool) if size == WINDOW else words.counts[words.row[at]] == size
                for h, i in zip(hashes[use].view(np.int64), at[use], strict=True):
                    for key, value in zip(out, (h, size, _text(part, words, i, size), lo + words.row[i]), strict=True):
                        out[key].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["hash"], pa.int64()), pa.array(out["size"], pa.int32()), pa.array(out["words"], pa.binary()),
                 batch.column("item_id").take(pa.array(out["item"], pa.int64())).cast(pa.int64())],
                ["hash", "size", "words", "item_id"])


def _report(words: Words, hits: list[tuple[int, int]], items: list[set[int]]) -> list[pa.Array]:
    """The fields of ``FOUND`` for every row; ``hits`` are first words and sizes of windows."""
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    for first, size in hits:
        edges[first] += 1
        edges[first + size] -= 1
    covered = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    row = words.row[covered]
    place = covered - (np.cumsum(words.counts) - words.counts)[row]
    ends = np.searchsorted(row, np.arange(len(words.counts) + 1)).astype(np.int32)
    item_ends = np.cumsum([0, *map(len, items)]).astype(np.int32)
    return [pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(place, pa.int64())),
            pa.ListArray.from_arrays(pa.array(item_ends), pa.array([i for found in items for i in found], pa.int64()))]


class _Scan:
    """Finds the broadcast windows in texts."""

    def __init__(self, table: Broadcast) -> None:
        self.table = table

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        words = words_of(data, bounds, LETTERS_FOLDED)
        hits: list[tuple[int, int]] = []
        items: list[set[int]] = [set() for _ in words.counts]
        for size, (keys, texts, owners) in self.table.value.items():
            hashes, at = words.windows(size)
            place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            for i in np.flatnonzero(keys[place] == hashes):
                k, first = place[i], at[i]
                if texts[k] == _text(data, words, first, size):
                    hits.append((first, size))
                    items[words.row[first]].update(owners[k])
        return _report(words, hits, items)


def _by_size(rows: pd.DataFrame) -> dict[int, tuple[np.ndarray, list[bytes], list[tuple[int, ...]]]]:
    """For each window size: sorted hashes, and the words and items of each."""
    out = {}
    for size, same in rows.groupby("size"):
        grouped = same.assign(hash=same["hash"].to_numpy().view(np.uint64)).groupby("hash")
        owners = [tuple(int(i) for i in ids.dropna().unique()) for _, ids in grouped["item_id"]]
        first = grouped["words"].first()
        out[int(size)] = (first.index.to_numpy(np.uint64), [bytes(w) for w in first], owners)
    return out


def _bit_map(windows: DataFrame) -> np.ndarray:
    """2**27 bits (16 MB), of which the first 27 bits of each window's hash set one."""
    word, bit = F.shiftrightunsigned("hash", 43), F.shiftrightunsigned("hash", 37).bitwiseAND(63).cast("int")
    rows = windows.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    found, out = rows.toPandas(), np.zeros(1 << 21, np.uint64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _candidates(bits: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of texts whose hashes the bit map has: digest of the text, first word, size and hash."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for lo, hi in chunks(offsets):
                words = words_of(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], LETTERS_FOLDED)
                before = np.cumsum(words.counts) - words.counts
                for size in range(1, WINDOW + 1):
                    hashes, at = words.windows(size)
                    use = (bits.value[hashes >> np.uint64(43)] >> (hashes >> np.uint64(37) & np.uint64(63)) & np.uint64(1)) > 0
                    row = words.row[at[use]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("digest").take(pa.array(lo + row)), pa.array(at[use] - before[row], pa.int64()),
                         pa.array(np.full(len(row), size), pa.int32()), pa.array(hashes[use].view(np.int64))],
                        ["digest", "place", "size", "hash"])
    return find


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last two columns, digest and candidate windows, by what the text confirms."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for lo, hi in chunks(offsets):
            part, rows = data[offsets[lo]:offsets[hi]], batch.slice(lo, hi - lo)
            words = words_of(part, offsets[lo:hi + 1] - offsets[lo], LETTERS_FOLDED)
            before = np.cumsum(words.counts) - words.counts
            hits, items = [], [set() for _ in words.counts]
            for row, windows in enumerate(rows.columns[-1].to_pylist()):
                for w in windows or ():
                    first = before[row] + w["place"]
                    if w["words"] == _text(part, words, first, w["size"]):
                        hits.append((first, w["size"]))
                        items[row].update(w["owners"])
            found = pa.StructArray.from_arrays(_report(words, hits, items), ["n_words", "places", "items"])
            yield pa.RecordBatch.from_arrays([*rows.columns[:-2], found], [*rows.schema.names[:-2], "found"])


def _with_joined_hits(documents: DataFrame, windows: DataFrame, name: str) -> DataFrame:
    """Hits of a large benchmark.  Equal texts are looked up once, by their digest."""
    digest, listed = unused_name(documents, "digest"), unused_name(documents, "windows")
    documents = documents.withColumn(digest, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    bits = documents.sparkSession.sparkContext.broadcast(_bit_map(windows))
    places = documents.select("text", F.col(digest).alias("digest")).mapInArrow(
        _candidates(bits), "digest binary, place long, size int, hash long").distinct()
    owned = windows.groupBy("hash", "size", "words").agg(F.collect_set("item_id").alias("owners"))
    hits = (places.join(owned, ["hash", "size"]).groupBy(F.col("digest").alias(digest))
            .agg(F.collect_list(F.struct("place", "size", "words", "owners")).alias(listed)))
    kept = [f for f in documents.schema.fields if f.name != digest]
    names = [f.name for f in kept]
    joined = documents.join(hits, digest, "left").select(*names, digest, listed)
    return joined.mapInArrow(_compared, StructType([*kept]).add("found", StructType.fromDDL(FOUND))).toDF(*names, name)


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """``documents`` plus a struct ``name``: ``n_words``, positions of hit words (``places``) and ``items`` found.

    Null texts have no words.  Items without words match nothing; an item
    without an id makes hits but is not listed.
    """
    windows = benchmark.select("item_id", "text").mapInArrow(_item_windows, "hash long, size int, words binary, item_id long")
    if windows.count() > MOST_SENT:
        return _with_joined_hits(documents, stored(windows, "benchmark-windows"), name)
    sent = documents.sparkSession.sparkContext.broadcast(_by_size(windows.toPandas()))
    return with_text_columns(documents, name, FOUND, _Scan(sent))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside benchmark windows, items found and their digest, ``contaminated``."""
    found = with_benchmark_hits(documents.select("doc_id", "text"), benchmark, "hits")
    items = F.array_join(F.array_sort(F.transform("hits.items", lambda i: i.cast("string"))), ",")
    n_hit = F.size("hits.places").cast("long")
    return found.select("doc_id", "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` without any benchmark window, with all their columns."""
    name = unused_name(documents, "hits")
    return with_benchmark_hits(documents, benchmark, name).where(F.size(f"{name}.places") == 0).drop(name)
