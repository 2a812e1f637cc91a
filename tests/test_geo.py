"""The staged geodesic distance agrees with the single-expression formula."""
from pyspark.sql import functions as F

from mobiflow.functions.geo import geodesic_km, with_geodesic_km


def test_staged_distance_equals_expression(spark):
    rows = [
        (-33.45, -70.66, -33.45, -70.66),   # same point
        (-33.45, -70.66, -33.46, -70.65),   # neighbouring cells
        (-33.95, -70.99, -33.21, -70.31),   # across the study area
        (-33.45, -70.66, -33.45, -70.6600001),
        (None, -70.66, -33.45, -70.66),     # missing latitude
        (-33.45, None, None, None),
        (0.0, 0.0, 0.0, 1.0),               # along the equator
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    staged = with_geodesic_km(df, "km", "a", "b", "c", "d")
    assert staged.columns == ["a", "b", "c", "d", "km"]
    got = staged.withColumn("ref", geodesic_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["ref"] is None:
            assert r["km"] is None
        else:
            assert abs(r["km"] - r["ref"]) < 1e-9
    by_row = {tuple(r[:4]): r["km"] for r in got}
    assert by_row[(-33.45, -70.66, -33.45, -70.66)] == 0.0
    assert abs(by_row[(0.0, 0.0, 0.0, 1.0)] - 111.319491) < 1e-3
