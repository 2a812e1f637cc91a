"""Tables that single jobs write: their folders, their rows and the quarantine."""
import os
from collections import Counter

import pytest

from mobiflow.plans import jobs
from mobiflow.session import fresh_dir

from .conftest import rows

TABLES = [
    (jobs.build_pings, "pings", ["day"]),
    (jobs.build_device_groups, "", ["month"]),
    (jobs.build_trajectories, "", ["day"]),
    (jobs.study_od_flows, "", ["start_hour", "end_hour"]),
    (jobs.daily_od_flows, "", ["day"]),
    (jobs.build_zone_flows, "", ["res", "start_hour", "end_hour"]),
]


def folders(path):
    """The partition of every data file below ``path``, as the values in its folder names."""
    return {tuple(part.split("=")[1] for part in os.path.relpath(at, path).split("/"))
            for at, _, names in os.walk(path) if any(n.endswith(".parquet") for n in names)}


@pytest.mark.parametrize("job,table,by", TABLES, ids=[job.__name__ for job, *_ in TABLES])
def test_partitioned_tables_hold_the_result(spark, data_root, job, table, by):
    out = fresh_dir(spark, "test-written")
    result = job(spark, f"{data_root}/sf0.001", out_dir=out)
    path = f"{out}/{table}".rstrip("/")
    assert folders(path) == {tuple(map(str, r)) for r in result.select(by).distinct().collect()}
    assert rows(spark.read.parquet(path).select(result.columns).collect()) == rows(result.collect())


def test_quarantine_lists_and_counts_bad_lines(spark, data_root):
    out = fresh_dir(spark, "test-quarantine")
    bad = jobs.quarantine_bad_events(spark, f"{data_root}/odd", out).collect()
    counted = {r.reason: r.lines for r in spark.read.parquet(f"{out}/quarantine_counts").collect()}
    assert bad and counted == Counter(r.reason for r in bad)


def test_zone_flow_files_are_in_distance_order(spark, data_root):
    out = fresh_dir(spark, "test-zone-files")
    jobs.build_zone_flows(spark, f"{data_root}/sf0.001", out_dir=out)
    folder = f"{out}/res=7/start_hour=6/end_hour=14"
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            found = [r.distance_km for r in spark.read.parquet(f"{folder}/{name}").coalesce(1).collect()]
            assert found == sorted(found)
