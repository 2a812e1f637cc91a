"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first, so that disguised words match: look-alike letters of
other scripts and digits inside words become the letters they stand for.  The
lexicon is learned from labelled documents.  A word's weight is the logarithm
of how much more often it occurs in toxic than in other documents.  Occurrences
after the same preceding word count once; so copies of a document add nothing,
and a word must turn up in several contexts to enter the lexicon.

The score combines the summed weights of all matches with the same sum per
hundred words, through a logistic curve fitted to the labelled documents.
Matches inside an exception phrase do not count.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.columns import unused_name, with_text_columns
from mobiflow.llm.words import texts_of

SAMPLE = 20_000  # labelled documents used to learn the lexicon and the curve
THRESHOLD = 0.3  # score from which a document counts as toxic

#: Harmless phrases that contain words which are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "sore loser rule", "stupid simple")

# Letters of other scripts that look like Latin ones, then the Latin letters.
_LOOKALIKES = str.maketrans("аеорсухіјѕԁһкмтвαορνικτυ", "aeopcyxijsdhkmtbaopviktu")
_OTHER_SCRIPT = re.compile("[\u0370-\u052F]")
_DIGITS = str.maketrans("0134578@$", "oieastbas")
_WORD = re.compile(r"(?<![\w@$])[@$][^\W\d_][^\W_]*(?:[@$][^\W_]+)*|[^\W_]+(?:[@$][^\W_]+)*")


def _undisguised(word: str) -> str:
    if word[0] in "@$":  # a letter in disguise, or the mark of a name or price
        return f"{word.translate(_DIGITS)} {_undisguised(word[1:])}"
    return word.translate(_DIGITS) if any(map(str.isalpha, word)) else word


def fold(text: str) -> str:
    """Lower-case words of a text in one canonical spelling, each between single spaces.

    Small L and I look alike, as the digit 1 does to both; all become an I.  A
    word that begins with ``@`` or ``$`` is given twice, with the sign as a
    letter and without it.
    """
    text = text.lower().replace("l", "i")
    if _OTHER_SCRIPT.search(text):
        text = text.translate(_LOOKALIKES)
    return f" {' '.join([w if w.isalpha() else _undisguised(w) for w in _WORD.findall(text)])} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded words, exception phrases, and the curve from matches to a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = field(default=(-3.0, 1.0, 0.0))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        weights = {f" {word} ": weight for word, weight in self.weights.items()}
        for phrase in map(fold, self.exceptions):  # takes back what its words add
            inner = sum(self.weights.get(word, 0.0) for word in phrase.split())
            if inner and phrase not in weights:
                weights[phrase] = -inner
        if not weights:
            return None
        automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            automaton.add_word(term, weight)
        automaton.make_automaton()
        return automaton

    def evidence(self, text: str) -> tuple[float, float]:
        """Logarithms of 1 plus the weight of all matches, in total and per hundred words."""
        folded = fold(text)
        total = max(0.0, sum(weight for _, weight in self.automaton.iter(folded))) if self.automaton else 0.0
        return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}


def _with_evidence(documents: DataFrame, lexicon: Lexicon, name: str) -> DataFrame:
    def measure(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        found = np.array([lexicon.evidence(text) for text in texts_of(data, bounds)]).reshape(-1, 2)
        return [pa.array(found[:, 0]), pa.array(found[:, 1])]
    return with_text_columns(documents, name, "total double, density double", measure)


def _contexts(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    pairs = []
    for text in texts_of(data, bounds):
        words = fold(text).split()
        pairs.append([f"{b} {a}" for a, b in set(zip(["", *words], words, strict=False))])
    return [pa.array(pairs, pa.list_(pa.string()))]


def _fitted_curve(total: np.ndarray, density: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a small ridge so that separable labels have a solution."""
    x = np.column_stack([np.ones(len(toxic)), total, density])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.array([1e-6, 0.05, 0.05])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (toxic - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(v) for v in w)


def learn_lexicon(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Lexicon from at most ``sample`` labelled documents, picked by a hash of their id, which bounds its size.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null rows are left out).
    Without toxic labels the lexicon is empty and all scores are low.
    """
    chosen = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    pairs = (with_text_columns(known, "c", "pairs array<string>", _contexts)
             .select("toxic", F.explode("c.pairs").alias("pair")).groupBy("pair").agg(F.max("toxic").alias("toxic")))
    counts = pairs.groupBy(F.substring_index("pair", " ", 1).alias("word")).agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    bad, n, words = counts.agg(F.sum("bad"), F.sum("n"), F.count(F.lit(1))).first()
    if not bad or bad == n:
        return Lexicon({})
    share = bad / n
    weight = F.log((F.col("bad") + 0.5) / (F.col("n") - F.col("bad") + 0.5) * ((1 - share) / share))
    # Chernoff's bound on the chance to see so many toxic contexts if the word were as common everywhere
    seen = F.col("bad") / F.col("n")
    other = F.when(seen < 1, (1 - seen) * F.log((1 - seen) / (1 - share))).otherwise(0.0)
    surprise = F.col("n") * (seen * F.log(seen / share) + other)
    terms = (counts.where("bad >= 4").select("word", weight.alias("weight"), surprise.alias("surprise"))
             .where((F.col("weight") > 2) & (F.col("surprise") > math.log(words * 20)))
             .orderBy("word").collect())
    lexicon = Lexicon({r["word"]: r["weight"] for r in terms})
    points = _with_evidence(known, lexicon, "e").select("toxic", "e.total", "e.density").toPandas()
    return Lexicon(lexicon.weights, curve=_fitted_curve(*(points[c].to_numpy(float) for c in ("total", "density", "toxic"))))


def with_toxicity(documents: DataFrame, lexicon: Lexicon, name: str) -> DataFrame:
    """``documents`` plus a column ``name``: the score from 0 to 1.  Null and empty texts have the score of no match."""
    evidence = unused_name(documents, "evidence")
    bias, total, density = lexicon.curve
    linear = F.lit(bias) + total * F.col(f"{evidence}.total") + density * F.col(f"{evidence}.density")
    return _with_evidence(documents, lexicon, evidence).withColumn(name, 1 / (1 + F.exp(-linear))).drop(evidence)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``held_out``, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on)."""
    lexicon = learn_lexicon(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = with_toxicity(documents.select("doc_id", "text"), lexicon, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def harmless_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that score below ``THRESHOLD``, with all their columns."""
    lexicon = learn_lexicon(documents, labels.where(~held_out(F.col("doc_id"))))
    name = unused_name(documents, "toxicity")
    return with_toxicity(documents, lexicon, name).where(F.col(name) < THRESHOLD).drop(name)
