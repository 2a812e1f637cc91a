"""Adding columns to a table inside Arrow tasks, with all its own columns passed through."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mobiflow.llm.words import chunks, utf8


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_text_columns(df: DataFrame, name: str, fields: str,
                      measure: Callable[[np.ndarray, np.ndarray], list[pa.Array]], text: str = "text") -> DataFrame:
    """``df`` plus a struct column ``name`` with ``fields``, which ``measure`` finds from whole texts.

    ``measure`` gets the UTF-8 bytes of some rows and their offsets, and
    returns one array for each field.
    """
    kind = StructType.fromDDL(fields)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(text))
            for lo, hi in chunks(offsets):
                found = pa.StructArray.from_arrays(measure(data, offsets[lo:hi + 1]), kind.names)
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, found],
                                                 [*batch.schema.names, name])

    return df.mapInArrow(add, StructType([*df.schema.fields]).add(name, kind))


def only(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``columns`` of ``df`` and the fields of its struct column ``name``."""
    return df.select(*columns, F.col(f"{name}.*"))
