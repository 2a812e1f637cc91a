"""From raw documents to a training mix, in five stages that each hand a table to the next.

``STAGES`` lists them in order.  A stage is a function of ``(spark, docs,
folder)`` and returns a DataFrame; ``folder`` holds the tables ``labels`` and
``benchmark``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobiflow.llm import decontamination, mixing, near_duplicates, quality, toxicity
from mobiflow.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents."""
    return toxicity.harmless_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a passage of a benchmark item."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or samples documents so that every source nears its target weight."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
