"""Typed readers of the study's input tables.

Each reader takes the folder that holds the tables and applies the declared
schema, so column types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow import schemas

TABLE_SCHEMAS = {
    "xdr_events": schemas.XDR_EVENTS,
    "device_ids": schemas.DEVICE_IDS,
    "residences": schemas.RESIDENCES,
    "antenna_scores": schemas.ANTENNA_SCORES,
    "study_calendar": schemas.STUDY_CALENDAR,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` (a Parquet table) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def xdr_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "xdr_events")


def device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_ids")


def residences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "residences")


def antenna_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "antenna_scores")


def study_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_calendar")


def load_id_map(device_ids_df: DataFrame) -> DataFrame:
    """Device key to integer id; keys are kept exactly as issued, repeats included."""
    return device_ids_df.select("device_id", F.col("old_device_id_str").alias("device_key"))


def load_residences(residences_df: DataFrame, unknown_home: int = -1) -> DataFrame:
    """Monthly home antenna per device, dropping unknown (sentinel or null) homes."""
    return (residences_df
            .filter(F.col("home").isNotNull() & (F.col("home") != unknown_home))
            .select("month", F.col("ID").alias("device_id"), F.col("home").alias("home_antenna_id")))


def load_antenna_scores(scores_df: DataFrame) -> DataFrame:
    """Antenna id and its socio-economic index (null kept)."""
    return scores_df.select(F.col("id").alias("antenna_id"), F.col("valor").alias("score"))


# Independent statements in DuckDB SQL over tables registered under their own names (tests).
ID_MAP_SQL = "SELECT device_id, old_device_id_str AS device_key FROM device_ids"
KNOWN_HOMES_SQL = ("SELECT month, ID AS device_id, home AS home_antenna_id FROM residences "
                   "WHERE home IS NOT NULL AND home <> -1")
ANTENNA_SCORE_SQL = "SELECT id AS antenna_id, valor AS score FROM antenna_scores"
