"""Nine hand-worked devices on one day: slots, groups and flows.

The points, times and scores are made up for the test.  A, B and C lie inside
the study area, X outside, E exactly on its edge, and N has no coordinates.
"""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobiflow import schemas
from mobiflow.operators import flows as fl
from mobiflow.operators import groups as gr
from mobiflow.operators import trajectories as tr

A, B, C = (-33.45, -70.65), (-33.40, -70.60), (-33.50, -70.70)
X, E, N = (-33.00, -71.50), (-33.20, -70.60), (None, None)
DAY = dt.date(2015, 3, 9)

PINGS = {  # device: [(HH:MM, point), ...] in file order
    1: [("00:10", A), ("00:50", B), ("03:00", C)],
    2: [("05:05", A), ("05:40", B), ("08:00", C)],
    3: [("12:00", A)],
    4: [("01:00", A), ("23:30", B)],
    5: [("02:00", A), ("07:00", X), ("10:00", C)],
    6: [("02:00", A), ("07:00", E)],
    7: [("02:00", A), ("07:00", N), ("10:00", C)],
    8: [("04:00", A), ("08:00", B), ("08:00", C)],
    9: [("06:00", B), ("08:00", A)],
}
SCORES = {1: 10.0, 2: 20.0, 3: 20.0, 4: 30.0, 5: 40.0, 6: 50.0, 7: 60.0, 8: 20.0, 9: 70.0}
SLOTS = {  # device: [(first slot, last slot, point)]
    1: [(0, 2, B), (3, 24, C)],
    2: [(0, 4, A), (5, 7, B), (8, 24, C)],
    3: [(0, 24, A)],
    4: [(0, 22, A), (23, 24, B)],
    5: [(0, 6, A), (7, 9, X), (10, 24, C)],
    6: [(0, 6, A), (7, 24, E)],
    7: [(0, 6, A), (7, 9, N), (10, 24, C)],
    8: [(0, 7, A), (8, 24, C)],
    9: [(0, 7, B), (8, 24, A)],
}
QUARTILE = {1: 1, 2: 1, 3: 1, 4: 2, 5: 3, 6: 3, 7: 4, 8: 1, 9: 4}
QUINTILE = {1: 1, 2: 1, 3: 1, 4: 3, 5: 4, 6: 4, 7: 5, 8: 1, 9: 5}
FLOWS = {  # window: {(origin, destination, quartile): count}
    (0, 9): {(A, C, 1): 2, (B, C, 1): 1, (A, C, 3): 1, (A, C, 4): 1, (B, A, 4): 1},
    (4, 4): {(A, B, 1): 1},
    (4, 7): {(A, C, 1): 2, (B, A, 4): 1},
    (5, 5): {},
    (7, 9): {(A, C, 1): 1, (B, C, 1): 1, (B, A, 4): 1},
    (22, 22): {(A, B, 2): 1},
    (22, 23): {(A, B, 2): 1},
    (23, 23): {},
}


@pytest.fixture(scope="module")
def pings(spark):
    rows = []
    line = 0
    for dev, seq in PINGS.items():
        for hhmm, (lat, lon) in seq:
            h, m = map(int, hhmm.split(":"))
            rows.append((3, DAY, dev, dt.datetime(2015, 3, 9, h, m), "new_geo_data_0309_00.csv", line, h, lat, lon))
            line += 1
    return spark.createDataFrame(rows, schemas.PINGS)


@pytest.fixture(scope="module")
def groups(spark):
    residences = spark.createDataFrame([(d, 3, 100 + d, 20, 0.9) for d in SCORES], schemas.RESIDENCES)
    scores = spark.createDataFrame([(100 + d, s, 0.0, 0.0, f"t{d}", "x") for d, s in SCORES.items()],
                                   schemas.ANTENNA_SCORES)
    return gr.build_device_groups(residences, scores)


def test_slots(pings):
    got = {r["device_id"]: [(p["lat"], p["lon"]) for p in r["slots"]]
           for r in tr.build_trajectories(pings).collect()}
    for dev, runs in SLOTS.items():
        want = [None] * 25
        for a, b, pt in runs:
            for h in range(a, b + 1):
                want[h] = pt
        assert got[dev] == want, dev


def test_slots_are_filled_in_the_order_of_the_hours(pings):
    plan = tr.build_trajectories(pings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1  # the hourly entries are sorted once
    assert "lambdafunction" not in plan  # and no function walks through them hour by hour


def test_groups_cut_by_value(groups):
    got = {r["device_id"]: (r["quartile"], r["quintile"]) for r in groups.collect()}
    assert got == {d: (QUARTILE[d], QUINTILE[d]) for d in SCORES}


@pytest.mark.parametrize("window", sorted(FLOWS))
def test_window_flows(pings, groups, window):
    s, e = window
    got = {((r["lat_o"], r["lon_o"]), (r["lat_d"], r["lon_d"]), r["grp"]): r["flow_count"]
           for r in fl.build_od_flows(tr.build_trajectories(pings), groups, s, e).collect()}
    assert got == FLOWS[window]


def test_all_windows_match_single_windows(pings, groups):
    traj = tr.build_trajectories(pings)
    study = fl.study_od_flows(traj, groups)
    for (s, e), want in FLOWS.items():
        got = {((r["lat_o"], r["lon_o"]), (r["lat_d"], r["lon_d"]), r["grp"]): r["flow_count"]
               for r in study.filter((F.col("start_hour") == s) & (F.col("end_hour") == e)).collect()}
        assert got == want, (s, e)


def test_equal_breaks_fail(spark):
    residences = spark.createDataFrame([(d, 3, 100 + d, 1, 1.0) for d in range(8)], schemas.RESIDENCES)
    scores = spark.createDataFrame([(100 + d, 5.0, 0.0, 0.0, "t", "x") for d in range(8)], schemas.ANTENNA_SCORES)
    with pytest.raises(Exception, match="equal quartile breaks"):
        gr.build_device_groups(residences, scores).collect()


def test_null_score_has_no_group(spark):
    residences = spark.createDataFrame([(1, 3, 101, 1, 1.0), (2, 3, 102, 1, 1.0), (3, 3, 103, 1, 1.0),
                                        (4, 3, -1, 1, 1.0), (5, 3, None, 1, 1.0)], schemas.RESIDENCES)
    scores = spark.createDataFrame([(101, 1.0, 0.0, 0.0, "t", "x"), (102, 2.0, 0.0, 0.0, "t", "x"),
                                    (103, None, 0.0, 0.0, "t", "x")], schemas.ANTENNA_SCORES)
    got = {r["device_id"]: r["quartile"] for r in gr.build_device_groups(residences, scores).collect()}
    assert got == {1: 1, 2: 4, 3: None}
