"""Quality rules with cutoffs that labelled documents prove safe.

Fixed rules first fail documents that are too short or mostly repeat
themselves.  On the others, each statistic in ``CUTOFFS`` may reject documents
from some cutoff on.  Which cutoff, is decided for every length class on
documents with a quality label that the rules were not fitted to:

* Cutoffs are safe when the share of good documents that they reject together is
  shown to lie below ``risk``.  The proof is the exact binomial tail: so few
  rejections among so many good documents would be too unlikely otherwise.
* Two ways lead to a proof.  All statistics are tested together against the whole
  risk, which about 100 good documents can prove.  And each statistic is tested
  alone against its part of the risk, so that with many labels one useless
  statistic does not hold up the others.
* Cutoffs are tested from the loosest on, and testing stops at the first that
  fails.  This keeps the chance of any wrong proof in a sequence at the level of
  one test.  Each way has half of ``confidence``, divided by the number of its
  sequences (Bonferroni).
* Looser cutoffs than safe ones are safe too.  Of all these, those are used that
  reject most bad documents beyond the good ones they cost; none, if nothing is gained.

With few labels nothing can be proved, so nothing beyond the fixed rules is
rejected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.columns import only, unused_name, with_text_columns
from mobiflow.llm.words import LINES, SPACED, mix, words_of

RISK = 0.05  # share of the good documents of a length class that may be rejected
CONFIDENCE = 0.05  # chance that any class exceeds it
LENGTH_CLASSES = [200, 1000]  # words at which the second and third class begin

#: Candidate cutoffs of each statistic, loosest first.  A document at or beyond the cutoff is rejected.
CUTOFFS = {
    "symbols_per_word": [3.0, 2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1],
    "repeated_share": [0.45, 0.4, 0.3, 0.2, 0.15],
    "duplicate_lines_share": [0.9, 0.7, 0.5, 0.4, 0.3],
    "word_length": [20.0, 15.0, 12.0, 10.0, 9.0],
}
_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags in every row."""
    out = np.zeros(len(bounds) - 1, np.int64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(flags, bounds[full], dtype=np.int64)
    return out


def _statistics(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    rows = len(bounds) - 1
    words, lines = words_of(data, bounds, SPACED), words_of(data, bounds, LINES)
    characters = _per_row(((data & 0xC0) != 0x80) & (SPACED != 0)[data], bounds)

    written = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_row = lines.row[written]
    _, new = np.unique(mix(lines.hashes[written] + mix(line_row.astype(np.uint64))), return_index=True)
    n_lines = np.bincount(line_row, minlength=rows)

    hashes, at = words.windows(3)
    _, which, times = np.unique(mix(hashes + mix(words.row[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    repeated = np.zeros(len(words.hashes), bool)
    for i in range(3):
        repeated[again + i] = True
    found = [words.counts, characters, _per_row(_SYMBOL[data], bounds), n_lines - np.bincount(line_row[new], minlength=rows),
             np.bincount(words.row[repeated], minlength=rows), n_lines]
    return [pa.array(x, pa.int64()) for x in found]


def with_statistics(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` plus a struct ``name`` of word, symbol and repetition counts of the whole text (null text: zeros)."""
    return with_text_columns(documents, name, _FIELDS, _statistics)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """The fixed rules: under 50 words, or more than half of the words in repeated three-word windows."""
    return (n_words < 50) | (n_repeat_words * 100 > n_words * 50)


def _values(name: str) -> dict[str, Column]:
    f = lambda field: F.col(f"{name}.{field}")
    words = F.greatest(f("n_words"), F.lit(1))
    return {"symbols_per_word": f("n_symbols") / words, "repeated_share": f("n_repeat_words") / words,
            "duplicate_lines_share": f("n_dup_lines") / F.greatest(f("n_lines"), F.lit(1)),
            "word_length": f("word_chars") / words}


def _length_class(name: str) -> Column:
    return sum(((F.col(f"{name}.n_words") >= n).cast("int") for n in LENGTH_CLASSES), F.lit(0))


def binomial_tail(k: int, n: int, p: float) -> float:
    """Exact chance of at most ``k`` successes in ``n`` trials of chance ``p``."""
    i = np.arange(k, dtype=float)
    terms = np.concatenate([[0.0], np.cumsum(np.log((n - i) / (i + 1)) + np.log(p / (1 - p)))]) + n * np.log1p(-p)
    return float(min(1.0, np.exp(terms - terms.max()).sum() * np.exp(terms.max())))


def safe_cutoffs(documents: DataFrame, labels: DataFrame, risk: float = RISK,
                 confidence: float = CONFIDENCE) -> dict[tuple[int, str], float]:
    """Cutoff for each (length class, statistic) where labelled documents prove one safe and useful.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    left out).  Only counts for the fixed list of classes and cutoffs reach
    the driver.
    """
    measured = with_statistics(documents.select("doc_id", "text"), "s").select("doc_id", "s")
    rows = (measured.join(labels.select("doc_id", "quality").where("quality in (0, 1)"), "doc_id")
            .where(~base_failed(F.col("s.n_words"), F.col("s.n_repeat_words"))))
    values = _values("s")
    reached = [sum(((values[name] >= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)).alias(name) for name, cutoffs in CUTOFFS.items()]
    counts = rows.groupBy(_length_class("s").alias("class"), "quality", *reached).count().collect()
    shape = [len(cutoffs) + 1 for cutoffs in CUTOFFS.values()]
    seen = np.zeros((len(LENGTH_CLASSES) + 1, 2, *shape), np.int64)
    for r in counts:
        seen[(r["class"], r["quality"], *[r[name] for name in CUTOFFS])] = r["count"]
    chosen: dict[tuple[int, str], float] = {}
    for size, (bad, good) in enumerate(seen):
        used = _best_cutoffs(_rejections(good), _rejections(bad), int(good.sum()), risk, confidence / len(seen))
        chosen |= {(size, name): cutoffs[k - 1] for k, (name, cutoffs) in zip(used, CUTOFFS.items(), strict=True) if k}
    return chosen


def _rejections(reached: np.ndarray) -> np.ndarray:
    """Documents rejected by every choice of cutoffs: the k-th of each statistic, or none for 0.

    ``reached`` counts documents by the number of cutoffs that each statistic reaches.
    """
    kept = reached
    for axis in range(reached.ndim):
        kept = kept.cumsum(axis)
    return reached.sum() - np.flip(kept)


def _best_cutoffs(good: np.ndarray, bad: np.ndarray, n: int, risk: float, confidence: float) -> tuple[int, ...]:
    """The most useful safe choice of cutoffs, from the good and bad documents that each choice rejects."""
    last = [length - 1 for length in good.shape]

    def proven(choices: list[tuple[int, ...]], share: float, level: float) -> tuple[int, ...]:
        safe = (0,) * len(last)
        for choice in choices:
            wrong = int(good[choice])
            if wrong >= share * n or binomial_tail(wrong, n, share) > level:
                break
            safe = choice
        return safe
    steps = max(last)
    together = proven([tuple(step * k // steps for k in last) for step in range(1, steps + 1)], risk, confidence / 2)
    alone = tuple(
        proven([tuple(k if j == i else 0 for j in range(len(last))) for k in range(1, last[i] + 1)],
               risk / len(last), confidence / 2 / len(last))[i] for i in range(len(last)))
    best, most = (0,) * len(last), 0
    for safe in (together, alone):
        gain = (bad - good)[tuple(slice(k + 1) for k in safe)]
        if gain.max() > most:
            best, most = tuple(int(k) for k in np.unravel_index(gain.argmax(), gain.shape)), gain.max()
    return best


def rejected(name: str, cutoffs: dict[tuple[int, str], float]) -> Column:
    """Whether a document's statistics reach a cutoff of its length class."""
    values, size = _values(name), _length_class(name)
    return reduce(lambda a, b: a | b, [(size == F.lit(k)) & (values[rule] >= cutoff) for (k, rule), cutoff in cutoffs.items()],
                  F.lit(False))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail.  Repeated rows are judged
    alike; columns other than ``doc_id`` and ``text`` are not read.
    """
    cutoffs = safe_cutoffs(documents, labels)
    measured = with_statistics(documents.select("doc_id", "text"), "s")
    failed = base_failed(F.col("s.n_words"), F.col("s.n_repeat_words"))
    verdict = measured.withColumn("base_failed", failed).withColumn("kept", ~(F.col("base_failed") | rejected("s", cutoffs)))
    return only(verdict, ["doc_id", "base_failed", "kept"], "s").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns."""
    cutoffs = safe_cutoffs(documents, labels)
    name = unused_name(documents, "statistics")
    measured = with_statistics(documents, name)
    failed = base_failed(F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words"))
    return measured.where(~(failed | rejected(name, cutoffs))).drop(name)
