"""Positions within groups from a global sort equal row_number over a window."""
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mobiflow.operators.positions import positions_within


def _rows():
    rows = []
    # one hot group with most of the rows, so it spans several sort tasks
    rows += [(1, 9, float(i % 37), f"z{i:04d}") for i in range(1500)]
    rows += [(2, 9, 1.0, "a"), (2, 9, None, "b"), (2, 9, 1.0, None), (2, 9, 0.5, "c")]
    rows += [(None, 9, 3.0, "x"), (None, 9, 2.0, "y"), (None, None, 1.0, "n")]
    rows += [(k, 1, 0.0, "only") for k in range(3, 40)]
    return rows


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_positions_match_row_number(spark, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        _check_positions(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _check_positions(spark):
    df = spark.createDataFrame(_rows(), "a int, b int, dist double, zone string").repartition(5)
    order = [F.col("dist").asc_nulls_last(), F.col("zone").asc_nulls_last()]
    got = positions_within(df, ["a", "b"], order)
    w = Window.partitionBy("a", "b").orderBy(*order)
    want = df.withColumn("pos", F.row_number().over(w))
    assert got.columns == want.columns
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_positions_hot_group_is_complete(spark):
    df = spark.createDataFrame(_rows(), "a int, b int, dist double, zone string")
    ranked = positions_within(df, ["a", "b"], [F.col("dist"), F.col("zone")])
    hot = ranked.filter(F.col("a") == 1).agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first()
    assert tuple(hot) == (1, 1500, 1500)
