"""Web archives, whitening and resampling against plain versions, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobiflow.llm import checksums, jobs, resampling, web_archives, whitening
from mobiflow.llm.eigen_updates import Spectrum
from mobiflow.session import fresh_dir

PAGES = "page_id long, url string, html string, key string, digest string, refers_to int"
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def pages(spark):
    text, other = "<p>Über alles</p>" * 20, "<p>other</p>\r\n\r\nWARC/1.1\r\n" * 10
    rows = [(5, "https://www.Example.com/a b?x=1#t", text), (3, "http://example.com/a", text), (9, "http://example.com/a", other),
            (4, "no address", text), (1, None, "short"), (2, "http://example.com/\r\nWARC-Type: fake", "short"), (7, "http://x.org", None),
            (8, "http://x.org/", ""), (6, "http://example.com/ab", "x" * 3_000_000), (6, "http://example.com/ab", "x" * 3_000_000),
            (None, "http://example.com/a", text), (-11, "urn:page:1", other)]
    return spark.createDataFrame([(*r, "k", "d", 1) for r in rows], PAGES).repartition(3)


@pytest.fixture(scope="module")
def archives(spark, pages):
    folder = fresh_dir(spark, "test-archives")
    web_archives.write_archives(pages, folder)
    return folder


def test_every_page_is_found_again(spark, pages, archives):
    rows = [(r.page_id, r.url, (r.html or "").encode()) for r in pages.collect()]
    first: dict = {}
    for page, _, html in rows:
        if page is not None:
            first[html] = min(first.get(html, page), page)

    def want(page, url, html):
        again = page is not None and len(html) >= 100 and first[html] < page
        url = url and re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
        return (page, url, "revisit" if again else "response", first[html] if again else None, hashlib.sha256(html).hexdigest(),
                len(html), None if again else html)
    keys = pages.select(web_archives.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    found = web_archives.read_captures(spark, archives, keys.union(keys).union(spark.sql("select null union all select 'zz)/ 1'")))
    assert sorted((tuple(None if x is None else bytes(x) if isinstance(x, bytearray) else x for x in r) for r in found.collect()),
                  key=repr) == sorted((want(*r) for r in rows), key=repr)


def test_captures_of_one_url(spark, archives):
    wanted = spark.createDataFrame([("http://example.com/a",), ("http://never.seen/",)], "url string")
    found = web_archives.read_captures(spark, archives, wanted.select(web_archives.url_key(F.col("url")).alias("key")))
    assert sorted(r.page_id or 0 for r in found.collect()) == [0, 3, 9]


def test_archives_are_plain_gzip(spark, archives):
    folder = archives.removeprefix("file://")
    names = [r.file for r in spark.read.parquet(f"{archives}/files").collect()]
    records = b"".join(gzip.open(f"{folder}/{name}.warc.gz").read() for name in names)
    assert len(re.findall(rb"WARC/1\.1\r\nWARC-Type: (?:response|revisit)\r\n", records)) == 12


def test_small_index_blocks(spark, monkeypatch):
    """Keys at the edges of blocks and files, and a URL with captures in several of them."""
    monkeypatch.setattr(web_archives, "BLOCK", 3)
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 2_000)
    rows = [(i, f"http://h{i % 3}.org/", str(i)) for i in range(100)]
    folder = fresh_dir(spark, "test-archives")
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    assert spark.read.parquet(f"{folder}/files").count() > 3
    key = spark.createDataFrame([("org,h1)/",)], "key string")
    assert sorted(r.page_id for r in web_archives.read_captures(spark, folder, key).collect()) == list(range(1, 100, 3))
    keys = [f"org,h{i % 3})/ {i + 2**63:020d}" for i in range(100)]
    found = web_archives.read_captures(spark, folder, spark.createDataFrame([(k,) for k in keys], "key string"))
    assert sorted(r.page_id for r in found.collect()) == list(range(100))


def test_no_pages(spark):
    folder = fresh_dir(spark, "test-archives")
    web_archives.write_archives(spark.createDataFrame([], PAGES), folder)
    assert web_archives.read_captures(spark, folder, spark.createDataFrame([("a",)], "key string")).count() == 0


@pytest.mark.parametrize("shape", [(300, 12), (4, 6), (1, 3)])
def test_spectra_equal_the_scatter(shape):
    rng = np.random.default_rng(shape[0])
    x = rng.integers(99_000, 101_000, shape)
    x[: shape[0] // 3] = x[0]  # equal vectors
    x[:, -1] = x[:, 0]  # and equal columns
    parts = [Spectrum.empty(shape[1]) for _ in range(3)]
    for i, row in enumerate(x):
        parts[i % 3 if shape[0] > 3 else 0].add(row)
    for other in parts[1:]:
        parts[0].merge(other)
    centred = x - x.mean(axis=0)
    found = parts[0]
    assert found.n == len(x) and (found.sums == x.sum(axis=0)).all()
    scale = max(1.0, found.values[-1])
    assert np.abs(found.vectors @ np.diag(found.values) @ found.vectors.T - centred.T @ centred).max() < 1e-12 * scale
    assert np.abs(found.vectors.T @ found.vectors - np.eye(shape[1])).max() < 1e-12


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 10)) * np.linspace(0.1, 1, 10)).astype(np.float32).tolist()
    rows = [(i, v, "x", 0) for i, v in enumerate(vectors)]
    odd = [(1000, None, "x", 0), (1001, [None] + [1.0] * 9, "x", 0), (1002, [float("nan")] * 10, "x", 0),
           (1003, [float("-inf")] * 10, "x", 0), (1004, [1.0, 2.0], "x", 0), (1005, [], "x", 0), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label string, n int").repartition(5)
    found = whitening.whiten(table).toPandas().sort_values("vec_id", kind="stable")
    usable = sorted([*range(400), 7])
    x = np.array([np.floor(1024 * np.array(vectors[i], np.float32).astype(float)) + 100_000 for i in usable]).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    value, vector = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vector[:, ::-1][:, :8] / np.sqrt(value[::-1][:8])
    assert found["vec_id"].tolist() == np.repeat(usable, 8).tolist()
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 8)), np.abs(want), atol=1e-9)
    assert found["deviation"].tolist() == np.repeat(((n * x - sums)**2).sum(axis=1), 8).tolist()
    assert np.allclose(found["explained"][:8], value[::-1][:8] / value.sum(), rtol=1e-9)
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).collect()
    assert [(r.vec_id, r.component, r.deviation, r.whitened) for r in same] == [(i, c, 0, None) for i in (1, 2) for c in (1, 2)]


def test_checksums():
    strings = [b"a", b"hello", b"x" * 500, "Über".encode(), b" "]
    data = np.frombuffer(b"".join(strings), np.uint8)
    end = np.cumsum([len(s) for s in strings])
    found = checksums.crc32(data, end - [len(s) for s in strings], end)
    assert found.tolist() == [zlib.crc32(s) for s in strings]
    pairs = [(a, b) for a in range(5) for b in range(5)]
    both = checksums.joined(found[[a for a, _ in pairs]], found[[b for _, b in pairs]], np.array([len(strings[b]) for _, b in pairs]))
    assert both.tolist() == [zlib.crc32(strings[a] + strings[b]) for a, b in pairs]


def buckets(text):
    words = LETTERS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:], strict=False))]], len(words)


def drawn(documents, target):
    found = [buckets(t) for _, t in documents]
    source, wanted = Counter(b for f, _ in found for b in f), Counter(b for t in target for b in buckets(t)[0])
    s, t = source.total() + 10_000, wanted.total() + 10_000
    rows = []
    for (doc, _), (features, words) in zip(documents, found, strict=True):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        rows.append([words, doc, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    long = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], r[1]))
    rank = {r[1]: i for i, r in enumerate(long[:len(long) * 25 // 100], 1)}
    return sorted((*r[1:], rank.get(r[1])) for r in rows)


def test_resampling_equals_plain_counts(spark):
    line = "The same Menu line, on every page of this made-up site"
    texts = [f"{line}\n{'word%d Other ' % i * (i % 30)}\n\n  \n{line}\nend {i}" for i in range(120)]
    texts += [None, "", "\n", "one", "ß" * 90_000 + " x\ny", f"{line} " * 3_000, texts[5], "A\nB\r\nC", line.upper()]
    rows = list(enumerate(texts))
    target = ["word3 other word3 other", line, None, "end"]
    documents = spark.createDataFrame([(i, t, 0, 0, 0) for i, t in rows], "doc_id long, text string, row int, times int, k1 int")
    found = resampling.resample(documents.repartition(4), spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == drawn(rows, target)


def test_resampling_odd_tables(spark):
    documents = spark.createDataFrame([(None, "x y"), (1, "x y"), (1, "x y"), (1, "z")], "doc_id long, text string")
    empty = spark.createDataFrame([], "doc_id long, text string")
    found = resampling.resample(documents, empty).collect()
    assert sorted((r.doc_id or 0, r.n_features) for r in found) == [(0, 3), (1, 1), (1, 3), (1, 3)]
    assert resampling.resample(empty, documents).count() == 0


def test_registered_jobs_on_odd_tables(spark, data_root):
    """The jobs give one row for each page and document, and eight for each whole vector."""
    folder = f"{data_root}/sf0.001"
    assert jobs.archived_pages(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert jobs.target_sample(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert jobs.whitened_embeddings(spark, folder).count() % 8 == 0
