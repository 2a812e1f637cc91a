"""Session settings the jobs are tuned for, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution re-plans joins from measured
# sizes (broadcast only below the threshold, otherwise sort-merge), splits
# skewed shuffle partitions and coalesces small ones.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",  # checkpoints go when nothing refers to them
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "mobiflow", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs never fall back to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, one per run."""
    return f"{shared_dir(spark)}/mobiflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one result feeds several branches of a plan (so it is not
    recomputed per branch) and before long chains of stages, so a lost
    executor never forces recomputation from the raw events.  The data goes to
    the shared checkpoint folder of the cluster.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` to the shared folder and read it back.

    For small tables that are joined to large ones: the planner sees the size
    of the files, and so broadcasts the table only below the session's
    threshold.  A checkpoint keeps the estimate made for the plan before it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
