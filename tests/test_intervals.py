"""Intervals of flow shares against drawing devices one by one, on made-up movements."""
from collections import Counter

import numpy as np
import pytest

from mobiflow.operators import intervals
from mobiflow.operators.flows import each_window

COLUMNS = ("start_hour int, end_hour int, day string, device_id long, grp int, lat_o double, lon_o double, "
           "lat_d double, lon_d double")


@pytest.fixture(scope="module")
def movers():
    rng = np.random.default_rng(5)
    rows = []
    for device in range(400):
        group = int(rng.integers(1, 5)) if device % 50 else None
        for _ in range(int(rng.integers(1, 9)) if device else 500):
            o, d = (float(min(4, x)) for x in rng.geometric(0.5, 2))
            rows.append((int(rng.integers(2)), 9, "x", device - 200, group, o, 0.0, d, 0.0))
    return [*rows, (5, 9, "x", 1, 2, 1.0, 0.0, 2.0, 0.0)]  # a pair that one device makes alone


def test_intervals_hold_under_exact_resampling(spark, movers):
    table = spark.createDataFrame([(float(i), 0.0, 7, f"z{i // 2}", 0.0, 0.0) for i in range(1, 5)],
                                  "lat double, lon double, res int, zone string, centre_lat double, centre_lon double")
    frame = spark.createDataFrame(movers, COLUMNS)
    # 2,000 replicates leave little chance in the limits themselves.
    found = sorted(map(tuple, intervals.flow_share_intervals(frame, table, replicates=2000).collect()))
    again = intervals.flow_share_intervals(frame.repartition(13), table, replicates=2000).collect()
    assert sorted(map(tuple, again)) == found

    counts = Counter()
    for s, e, _, device, group, o, _, d, _ in movers:
        if group is not None:
            counts[(s, e, f"z{int(o) // 2}", f"z{int(d) // 2}"), group, device] += 1
    devices = sorted({device for *_, device in counts})
    drawn = np.random.default_rng(1).multinomial(len(devices), np.full(len(devices), 1 / len(devices)), 20_000)
    flows, totals, seen = Counter(), Counter(), Counter()
    for (pair, group, device), n in counts.items():
        flows[pair, group] += n * drawn[:, devices.index(device)]
        totals[pair] += n * drawn[:, devices.index(device)]
        seen[pair, group] += n
    assert {(r[:4], r[4]): r[5] for r in found} == seen
    for *pair, group, n, share, low, high in found:
        pair = tuple(pair)
        use = totals[pair] > 0
        exact = flows[pair, group][use] / totals[pair][use]
        assert share == n / sum(m for (p, _), m in seen.items() if p == pair)
        assert 0 <= low <= high <= 1
        assert (exact < low - 1e-9).mean() <= 0.065 and (exact <= low + 1e-9).mean() >= 0.005
        assert (exact > high + 1e-9).mean() <= 0.065 and (exact >= high - 1e-9).mean() >= 0.005
    assert found[-1][4:] == (2, 1, 1.0, 1.0, 1.0)


def test_batch_borders_change_nothing(movers):
    """A pair's rows may come in any number of batches."""
    import pandas as pd
    rows = pd.DataFrame([(s, e, int(o), int(d), g, v) for s, e, _, v, g, o, _, d, _ in movers if g is not None],
                        columns=["start_hour", "end_hour", "o", "d", "grp", "device_id"])
    rows = rows.sort_values(["start_hour", "end_hour", "o", "d", "grp"]).assign(n=1)
    run = intervals._resampled(20, 3)
    whole = pd.concat(run(iter([rows])), ignore_index=True)
    parts = pd.concat(run(rows.iloc[i:i + 7] for i in range(0, len(rows), 7)), ignore_index=True)
    pd.testing.assert_frame_equal(whole, parts)


def test_blocks_of_windows_equal_single_windows(spark):
    """A device is drawn once for all end hours of a movement, whose intervals are those of its single windows."""
    made_up = [(s, s + s % 3, e, e + e % 4, "x", v, 1 + v % 3, 1.0 + v % 2, 0.0, 3.0, 0.0) for v in range(40) for s, e in ((v % 5, 9), (v % 4, 9 + v % 7))]
    blocks = spark.createDataFrame(made_up, "first_start int, last_start int, first_end int, last_end int, " + COLUMNS.split(", ", 2)[2])
    table = spark.createDataFrame([(float(i), 0.0, 7, f"z{i}", 0.0, 0.0) for i in (1, 2, 3)],
                                  "lat double, lon double, res int, zone string, centre_lat double, centre_lon double")
    found, single = (intervals.flow_share_intervals(x, table, replicates=50) for x in (blocks, each_window(blocks)))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, single.collect()))
