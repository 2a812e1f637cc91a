"""Joining rows to a table of their keys when one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is broadcast when it holds more than one in this many rows, so at most this many keys are.
HOT = 1000


def join_by_key(rows: DataFrame, found: DataFrame, keys: list[str], count: str = "n") -> DataFrame:
    """Inner join of ``rows`` to ``found``, which has one row for each key and in ``count`` how many rows hold it.

    Keys with more than a thousandth of all rows, of which there are fewer than
    a thousand, are broadcast, so that their rows stay where they are.  The
    others are joined by shuffle.  Both tables are read twice: pass stored ones.
    """
    total = found.agg(F.sum(count)).first()[0] or 0
    hot = F.broadcast(found.where(F.col(count) > total / HOT))
    rest = rows.join(hot.select(keys), keys, "left_anti").join(found.where(F.col(count) <= total / HOT), keys)
    return rows.join(hot, keys).unionByName(rest)
