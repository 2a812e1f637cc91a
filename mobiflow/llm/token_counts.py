"""Token counts of documents under a byte-level BPE tokenizer, without tokenizing the documents.

The tokenizer splits a text into pre-tokens first and never merges across them.
So a document's count is the sum of the pieces of its pre-tokens, and the
pieces of a pre-token need counting only once:

1. Spark counts all pre-tokens of the corpus.  Those that make up at least
   ``1 / COMMON`` of all occurrences are tokenized once and sent to every task
   with their number of pieces.  By that definition there are at most
   ``COMMON`` of them.
2. Each task joins this table to the pre-tokens of its documents.  The rare
   ones that it lacks are tokenized once for many documents and then
   remembered, ``REMEMBERED`` at most.  Sending them through a shuffle instead
   would move more data than the corpus has.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mobiflow.llm.columns import only, with_text_columns
from mobiflow.llm.words import texts_of
from mobiflow.session import materialize

COMMON = 1_000_000
LONGEST_COMMON = 64  # characters; longer pre-tokens are never sent to all tasks
REMEMBERED = 500_000  # rare pre-tokens that a task keeps, about 50 MB
ENCODE = 10_000  # pre-tokens tokenized together

#: How byte-level BPE splits text: contractions, letters, digits and other characters with at most one space, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _special_tokens(definition: str) -> list[str]:
    """Strings that the tokenizer takes out of a text before it splits the rest."""
    config = json.loads(definition)
    split = config["pre_tokenizer"] or {}
    if split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space") or config["normalizer"]:
        raise ValueError("only byte-level BPE tokenizers without normalizer and prefix space are supported")
    return [t["content"] for t in config["added_tokens"]]


# PRE_TOKEN for ASCII texts, in the standard library's faster pattern language.
_PLAIN = re.compile(PRE_TOKEN.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9").replace(" ?a-zA-Z+", " ?[a-zA-Z]+")
                    .replace(" ?0-9+", " ?[0-9]+"), re.ASCII)
_EXACT = regex.compile(PRE_TOKEN)


class _Splitter:
    """Pre-tokens of a text, and the number of special tokens in it."""

    def __init__(self, special: list[str]) -> None:
        self.special = special

    def __call__(self, text: str) -> tuple[list[str], int]:
        pattern = _PLAIN if text.isascii() else _EXACT
        if not any(s in text for s in self.special):
            return pattern.findall(text), 0
        parts = re.split("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))), text)
        return [p for part in parts for p in pattern.findall(part)], len(parts) - 1


def _pre_token_counts(documents: DataFrame, split: _Splitter) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column("text"):
                seen.update(split(text.as_py() or "")[0])
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                             ["piece", "n"])
    return documents.select("text").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def _pieces(definition: str, pre_tokens: list[str]) -> list[int]:
    """Number of tokens of each pre-token."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = _tokenizer(definition)
    return [len(e) for at in range(0, len(pre_tokens), ENCODE)
            for e in tokenizer.encode_batch(pre_tokens[at:at + ENCODE], add_special_tokens=False)]


@lru_cache(1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _with_pieces(counts: DataFrame, definition: str) -> DataFrame:
    """Adds the number of tokens of each distinct pre-token."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _pieces(definition, batch.column("piece").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("piece"), pa.array(found, pa.int64())], ["piece", "tokens"])
    return counts.select("piece").mapInArrow(encode, "piece string, tokens long")


class _PieceSums:
    """Bytes and tokens of texts, from the table of common pre-tokens and those met on the way."""

    def __init__(self, definition: str, split: _Splitter, common: Broadcast) -> None:
        self.definition, self.split, self.common = definition, split, common
        self.met: dict[str, int] = {}

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        found = [self.split(text) for text in texts_of(data, bounds)]
        distinct = set().union(*(pieces for pieces, _ in found))
        if not self.met or len(self.met) > len(self.common.value) + REMEMBERED:
            self.met = dict(self.common.value)
        new = list(distinct.difference(self.met))
        self.met.update(zip(new, _pieces(self.definition, new), strict=True))
        tokens = [special + sum(map(self.met.__getitem__, pieces)) for pieces, special in found]
        return [pa.array(np.diff(bounds), pa.int64()), pa.array(tokens, pa.int64())]


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the driver can read.
    Null texts are empty: no bytes, no tokens.  Repeated rows get a row each.
    Special tokens written out in a text count as one token, as the tokenizer
    has it.  Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    split = _Splitter(_special_tokens(definition))
    counts = materialize(_pre_token_counts(documents, split))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = _with_pieces(counts.where((F.col("n") * COMMON >= total) & (F.length("piece") <= LONGEST_COMMON)), definition)
    table = documents.sparkSession.sparkContext.broadcast(
        dict(common.select("piece", "tokens").toPandas().itertuples(index=False, name=None)))
    counted = with_text_columns(documents.select("doc_id", "text"), "count", "n_bytes long, n_tokens long",
                                _PieceSums(definition, split, table))
    return only(counted, ["doc_id"], "count").withColumn("over_limit", F.col("n_tokens") > limit)
