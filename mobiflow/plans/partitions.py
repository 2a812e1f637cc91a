"""Partitioned tables of a study folder and the log of what has been committed to them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "stage string, part string"


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``; an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def gathered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of one folder in few tasks, so that it gets few files; large folders are split by their measured size."""
    return df.hint("rebalance", *[F.col(c) for c in columns])


def in_place(df: DataFrame, _columns: list[str]) -> DataFrame:
    """In place of :func:`gathered`, for rows of which each folder's lie in few tasks already."""
    return df


def replace_partitions(df: DataFrame, path: str, columns: list[str], values: Iterable[tuple],
                       arranged: Callable[[DataFrame, list[str]], DataFrame] = gathered) -> None:
    """Replace the partitions ``values`` of a table by ``df``, also those that have no rows any more.

    ``values`` are days, months or windows, so their number is bounded.  ``df``
    is computed once, as it is written, so it must not read the table itself.
    ``arranged`` orders the rows for writing.
    """
    before = _files_by_folder(df, path, columns)
    (arranged(df, columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))
    after = _files_by_folder(df, path, columns) if before else {}
    for value in sorted(set(values)):
        folder = "/".join(f"{c}={v}" for c, v in zip(columns, value, strict=True))
        if folder in before and before[folder] == after.get(folder):  # nothing was written there
            df.limit(0).drop(*columns).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def _files_by_folder(df: DataFrame, path: str, columns: list[str]) -> dict[str, set[str]]:
    """The files of each partition of a table; every write gives its files new names."""
    found: dict[str, set[str]] = {}
    for file in read_or_empty(df.sparkSession, path, df.schema).inputFiles():
        found.setdefault("/".join(file.split("/")[-1 - len(columns):-1]), set()).add(file)
    return found


def read_commits(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed (stage, part) pairs of an output folder (empty if there are none)."""
    return read_or_empty(spark, f"{out_dir}/_commits", COMMIT_SCHEMA)


class CommitLog:
    """What is committed to a study folder: parts of stages, and the latest value kept under a name.

    The log holds a row for each stage partition (months, days, windows) and
    each rewrite, a bounded list that is read once.  One run writes to a folder
    at a time.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out = spark, out_dir
        self.rows = {(r["stage"], r["part"]) for r in read_commits(spark, out_dir).distinct().collect()}

    def parts(self, stage: str) -> set[str]:
        return {part for name, part in self.rows if name == stage}

    def add(self, stage: str, parts: Iterable[str]) -> None:
        rows = [(stage, p) for p in parts]
        if rows:
            listed = F.explode(F.split(F.lit("\n".join(part for _, part in rows)), "\n"))
            (self.spark.range(1, numPartitions=1).select(F.lit(stage).alias("stage"), listed.alias("part"))
             .write.mode("append").parquet(f"{self.out}/_commits"))
            self.rows.update(rows)

    def _entries(self, stage: str) -> dict[str, tuple[int, str]]:
        last: dict[str, tuple[int, str]] = {}
        for part in self.parts(stage):
            name, number, value = part.split(":", 2)
            last[name] = max(last.get(name, (0, "")), (int(number), value))
        return last

    def values(self, stage: str) -> dict[str, str]:
        """The latest value of every name."""
        return {name: value for name, (_, value) in self._entries(stage).items()}

    def set(self, stage: str, values: dict[str, str]) -> None:
        """Give names new values; an empty value marks work that has begun and not ended."""
        last = self._entries(stage)
        self.add(stage, [f"{name}:{last.get(name, (0, ''))[0] + 1}:{value}" for name, value in values.items()])
