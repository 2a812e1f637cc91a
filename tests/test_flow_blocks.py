"""Flows of all hour windows are made from blocks of windows, so that windows are never sent between machines."""
from datetime import date

import pytest
from pyspark.sql import functions as F

from mobiflow.operators import flows as fl
from mobiflow.operators import zones as zn

A, B, OUTSIDE = (-33.5, -70.6), (-33.4, -70.7), (0.0, 0.0)


def inputs(spark):
    """Made-up devices: 1 and 2 go from A to B, 1 on two days; 1 comes back by a place outside the area."""
    there = [A] * 8 + [B] * 17
    back = [A] * 8 + [B] * 4 + [OUTSIDE] * 3 + [A] * 10
    traj = spark.createDataFrame(
        [(3, date(2015, 3, 2), 1, there), (3, date(2015, 3, 3), 1, back), (5, date(2015, 5, 4), 2, there)],
        "month int, day date, device_id long, slots array<struct<lat:double,lon:double>>")
    return traj, spark.createDataFrame([(3, 1, 4), (5, 2, 4)], "month int, device_id long, quartile int")


def shuffles_of_windows(df):
    """Shuffles above the first step that lists windows."""
    above = df._jdf.queryExecution().executedPlan().toString().split("Generate explode(sequence(first_")[0]
    return above.count("Exchange hashpartitioning")


JOBS = {
    "distinct": lambda t, g: fl.distinct_device_flows(fl.movement_blocks(t, g)),
    "daily": fl.daily_od_flows,
    "monthly": lambda t, g: fl.monthly_from_daily(fl.daily_od_flows(t, g)),
    "study": fl.study_od_flows,
    "rollup": lambda t, g: fl.rollup_flows(fl.daily_od_flows(t, g)),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_windows_are_summed_where_they_are_listed(spark, job):
    found = job(*inputs(spark))
    assert "Generate explode(sequence(first_" in found._jdf.queryExecution().executedPlan().toString()
    assert shuffles_of_windows(found) == 0


def test_blocks_hold_every_window(spark):
    traj, groups = inputs(spark)
    days = {}
    for r in traj.collect():
        for s in range(24):
            for e in range(s, 24):
                o, d = tuple(r.slots[s]), tuple(r.slots[e + 1])
                if o != d and OUTSIDE not in (o, d):
                    days.setdefault((s, e, *o, *d), []).append(r.device_id)
    distinct = {tuple(r[:6]): (r.devices, r.device_days) for r in fl.distinct_device_flows(fl.movement_blocks(traj, groups)).collect()}
    assert distinct == {k: (len(set(v)), len(v)) for k, v in days.items()}
    assert {tuple(r[:6]): r.flow_count for r in fl.study_od_flows(traj, groups).collect()} == {k: len(v) for k, v in days.items()}
    rolled = fl.rollup_flows(fl.daily_od_flows(traj, groups)).groupBy("level").agg(F.sum("flow_count").alias("n")).collect()
    assert {r.level: r.n for r in rolled} == dict.fromkeys(("month", "study"), sum(map(len, days.values())))


def test_zone_flows_of_blocks_equal_those_of_windows(spark):
    traj, groups = inputs(spark)
    one = zn.hex_grid_zone_flows(fl.movement_blocks(traj, groups), [5, 7], spark.createDataFrame([A, B], "lat double, lon double"))
    other = zn.hex_grid_zone_flows(fl.study_od_flows(traj, groups), [5, 7])
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))
    assert shuffles_of_windows(one.drop("norm_total", "norm_group")) == 0


def test_totals_of_daily_blocks_equal_those_of_daily_flows(spark):
    traj, groups = inputs(spark)
    blocks, daily = fl.daily_blocks(traj, groups), fl.daily_od_flows(traj, groups)
    for total in (fl.monthly_from_daily, fl.study_from_daily):
        assert sorted(map(tuple, total(blocks).collect())) == sorted(map(tuple, total(daily).collect()))


def test_totals_of_days_list_windows_once_the_days_are_added_up(spark):
    traj, groups = inputs(spark)
    blocks, daily = fl.daily_od_flows(traj, groups, by_block=True), fl.daily_od_flows(traj, groups)
    for total in (fl.monthly_from_daily, fl.rollup_flows):
        found = total(blocks)
        assert sorted(map(str, found.collect())) == sorted(map(str, total(daily).collect()))
        assert shuffles_of_windows(found) == 0


def test_distances_of_blocks_equal_those_of_windows(spark):
    traj, groups = inputs(spark)
    one, other = [zn.group_distance_profile(fl.study_od_flows(traj, groups, by_block=by_block)).collect() for by_block in (True, False)]
    assert one and sorted(map(tuple, one)) == sorted(map(tuple, other))


def test_daily_windows_are_shuffled_once_for_a_table_by_window(spark):
    traj, groups = inputs(spark)
    rows = fl.daily_od_flows(traj, groups)
    total = fl.study_from_daily(spark.createDataFrame(rows.collect(), rows.schema), in_folders=True)
    assert sorted(map(tuple, total.collect())) == sorted(map(tuple, fl.study_od_flows(traj, groups).collect()))
    assert total._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange ") == 1


def test_tables_by_window_are_placed_before_start_hours_are_listed(spark):
    traj, groups = inputs(spark)
    points = zn.hex_zone_table(spark.createDataFrame([A, B], "lat double, lon double"), [5, 7])
    study = fl.study_od_flows(traj, groups, in_folders=True)
    zones = zn.zone_flows(fl.movement_blocks(traj, groups), points, in_folders=True)
    for placed, plain in ((study, fl.study_od_flows(traj, groups)), (zones, zn.zone_flows(fl.movement_blocks(traj, groups), points))):
        above = placed._jdf.queryExecution().executedPlan().toString().split("Generate explode(sequence(first_start")[0]
        assert "Exchange hashpartitioning" not in above
        assert "Exchange rangepartitioning" not in above
        assert sorted(map(tuple, placed.collect())) == sorted(map(tuple, plain.collect()))


def test_summed_windows_keep_flows_without_a_group(spark):
    blocks = spark.createDataFrame([(0, 5, 5, 9, "a", 2), (3, 9, 9, 23, "a", 1), (4, 4, 7, 7, "b", 0)],
                                   "first_start int, last_start int, first_end int, last_end int, pair string, flow_count long")
    each = fl.each_window(blocks).groupBy("pair", "start_hour", "end_hour").agg(F.sum("flow_count").alias("flow_count"))
    for pieces in (blocks, fl.each_band(blocks).drop("band")):
        found = fl.summed_windows(fl.each_start(pieces), ["pair"])
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, each.collect()))
