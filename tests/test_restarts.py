"""Restart and incremental behaviour: study reruns, streaming resumes, file round trips."""
import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from mobiflow.plans import jobs

from .conftest import rows


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs}


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_zone_flow_files_round_trip(spark, small):
    from mobiflow.operators import zones as zn
    out = os.path.join(tempfile.mkdtemp(prefix="zone-files-"), "flows")
    back = jobs.export_zone_flow_files(spark, small, out)
    zf = jobs.build_zone_flows(spark, small)
    keys = ["start_hour", "end_hour", "res", "zone_o", "zone_d", "grp"]
    ranked = zn.sorted_zone_flows(zf).alias("r")
    shares = zf.select(*keys, "norm_total", "norm_group").alias("s")
    on = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    want = ranked.join(shares, on).select(*[F.col(f"r.{c}") for c in back.columns[:9]], "norm_total", "norm_group")
    assert back.count() > 0
    assert rows(back.collect()) == rows(want.collect())


def test_approx_groups_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = jobs.build_device_groups(spark, d).select("month", "device_id", "score", "quartile")
    approx = jobs.approx_device_groups(spark, d)
    assert approx.count() == exact.count()
    diff = (approx.groupBy("month", "quartile").count().join(
        exact.groupBy("month", "quartile").count().withColumnRenamed("count", "exact"), ["month", "quartile"]))
    for r in diff.collect():
        assert abs(r["count"] - r["exact"]) <= 0.01 * r["exact"] + 5


def test_approx_distinct_movers(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = jobs.approx_distinct_movers_by_zone(spark, d)
    x = jobs.Inputs(spark, d)
    movers = x.movers()
    from mobiflow.operators import zones as zn
    table = zn.hex_zone_table(zn.endpoint_points(movers), [7]).select("lat", "lon", "zone")
    zo = table.toDF("lat_o", "lon_o", "zone_o")
    zd = table.toDF("lat_d", "lon_d", "zone_d")
    exact = (movers.join(zo, ["lat_o", "lon_o"]).join(zd, ["lat_d", "lon_d"])
             .groupBy("start_hour", "end_hour", "zone_o", "zone_d").agg(F.count_distinct("device_id").alias("n")))
    both = exact.join(approx, ["start_hour", "end_hour", "zone_o", "zone_d"], "full")
    assert both.filter(F.col("n").isNull() | F.col("approx_devices").isNull()).count() == 0
    total = both.count()
    close = both.filter(F.abs(F.col("approx_devices") - F.col("n")) <= 0.05 * F.col("n")).count()
    assert close >= 0.95 * total
    assert both.filter(F.col("approx_devices") < 1).count() == 0
