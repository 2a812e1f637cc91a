"""Whitening of embeddings: decorrelated components of unit variance.

Entries are first put on an integer grid, so that counts and sums are exact.
The components come in three steps, none of which gathers vectors anywhere:

1. Every task keeps the eigendecomposition of its own vectors current, one
   centred rank-one update a vector (:mod:`mobiflow.llm.eigen_updates`).
2. The spectra of the tasks, one small matrix each, are merged by further
   rank-one updates, a few at a time until one is left.
3. A Rayleigh-Ritz step over all vectors takes out the rounding that so many
   updates leave: the covariance is computed in the basis found, where it is
   nearly diagonal, and its own small eigenproblem turns the basis into place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.eigen_updates import Spectrum
from mobiflow.session import materialize

GRID, SHIFT = 1024, 100_000  # an entry c becomes floor(GRID * c) + SHIFT
LARGEST = 2.0**31  # entries beyond this count as this
MERGED = 8  # spectra merged by one task
COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

_SPECTRUM = "part long, n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be whitened.

    A null vector, one with a null or non-finite entry, and one of another
    length than most (of several such lengths, the longest) are left out.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = vectors.where("embedding is not null and size(embedding) > 0").where(
        ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    length = finite.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size("embedding") == (length["length"] if length else 0))


def _grid(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows of integers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(GRID * np.clip(entries, -LARGEST, LARGEST)).astype(np.int64) + SHIFT


def _row(part: int, s: Spectrum) -> dict:
    return {"part": part, "n": s.n, "sums": s.sums, "eigenvalues": s.values, "eigenvectors": s.vectors.ravel()}


def _spectrum(row) -> Spectrum:
    values = np.array(row.eigenvalues, float)
    return Spectrum(int(row.n), np.array(row.sums, np.int64), values, np.array(row.eigenvectors, float).reshape(len(values), -1))


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")
    total = _spectrum(rows.iloc[0])
    for i in range(1, len(rows)):
        total.merge(_spectrum(rows.iloc[i]))
    return pd.DataFrame([_row(int(rows["part"].iloc[0]) // MERGED, total)])


def spectrum_of(vectors: DataFrame) -> Spectrum | None:
    """Count, exact sums and scatter spectrum of all ``vectors``; none for an empty table."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for x in _grid(batch.column("embedding")):
                found = found or Spectrum.empty(len(x))
                found.add(x)
        if found:
            yield pa.RecordBatch.from_pandas(pd.DataFrame([_row(0, found)]), preserve_index=False)

    parts = vectors.select("embedding").mapInArrow(collect, _SPECTRUM)
    parts = materialize(parts.withColumn("part", F.spark_partition_id().cast("long")))
    size = (parts.agg(F.max("part")).first()[0] or 0) + 1
    while size > 1:
        parts = parts.groupBy(F.floor(F.col("part") / MERGED).alias("_group")).applyInPandas(_merged, _SPECTRUM)
        size = -(-size // MERGED)
    row = parts.first()
    return _spectrum(row) if row else None


def _moments(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``y y'`` over all vectors, with a 1 put after the end of every ``y`` for the sum of ``y`` itself."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            y = centred(_grid(batch.column("embedding")))
            y = np.column_stack([y, np.ones(len(y))])
            total = total + y.T @ y
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    cells = vectors.select("embedding").mapInArrow(collect, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = cells.toPandas().sort_values("at")["value"].to_numpy()  # (size + 1) squared numbers
    return found.reshape(int(np.sqrt(len(found))), -1)


def _covariance(moments: np.ndarray) -> np.ndarray:
    n = moments[-1, -1]
    mean = moments[:-1, -1] / n
    return moments[:-1, :-1] / n - np.outer(mean, mean)


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Whitened values of every usable vector, one row for each of the leading ``components``; columns as in ``COLUMNS``.

    * ``n``: vectors that the components are fitted on, which are all usable ones.
    * ``deviation``: squared distance to the mean times ``n`` squared, exact; null where it does not fit a long.
    * ``whitened``: the centred vector on the component, over its standard deviation.
    * ``explained``: the component's share of the total variance.
    * ``identity_error``: largest entry by which the covariance of all whitened values departs from the identity.

    Components without variance, as when all vectors are equal, have null
    ``whitened`` and do not enter ``identity_error``, which is null if there are
    no others.  Repeated rows count and appear as often as they occur.  Rows left
    out by :func:`usable_vectors` have no result.  Other columns are not read.
    """
    vectors = usable_vectors(embeddings)
    spectrum = spectrum_of(vectors)
    if spectrum is None:
        return embeddings.sparkSession.createDataFrame([], COLUMNS)
    n, sums = spectrum.n, spectrum.sums
    basis = np.linalg.qr(spectrum.vectors)[0]

    def deviations(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # an exact difference, rounded once

    small, turn = np.linalg.eigh(_covariance(_moments(vectors, lambda x: deviations(x) @ basis)))
    order = np.argsort(-small, kind="stable")[:components]
    variance, trace = np.maximum(small[order], 0), small.sum()
    axes = basis @ turn[:, order]
    varied = variance > 1e-12 * max(trace, 1e-300)
    scaled = axes[:, varied] / np.sqrt(variance[varied])
    error = None
    if varied.any():
        error = float(np.abs(_covariance(_moments(vectors, lambda x: deviations(x) @ scaled)) - np.eye(int(varied.sum()))).max())
    explained = variance / trace if trace > 0 else np.zeros(len(order))
    count = len(order)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _grid(batch.column("embedding"))
            whitened = np.full((len(x), count), np.nan)
            whitened[:, varied] = deviations(x) @ scaled
            whole = n * x - sums
            fits = (whole.astype(float)**2).sum(axis=1) < 2.0**62
            deviation = pa.array(np.where(fits, (whole * whole).sum(axis=1), 0), mask=~fits)
            rows = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)), deviation.take(pa.array(rows)),
                pa.array(whitened.ravel(), from_pandas=True), pa.array(np.tile(explained, len(x))),
                pa.array([error] * len(rows), pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, COLUMNS)
