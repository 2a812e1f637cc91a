"""Trips on hand-made device-days, and released flows against a plain version."""
from collections import defaultdict
from datetime import datetime

from mobiflow.operators import trips
from mobiflow.operators.flows import each_window
from mobiflow.operators.release import release_anonymous_flows

A, B, C = (-33.4, -70.6), (-33.5, -70.5), (-33.45, -70.55)
LINES = "day string, device_id long, ts timestamp_ntz, src_file string, line_no long, lat double, lon double"


def trips_of(spark, *days):
    rows = [("d", device, datetime(2015, 3, 9, h, m), "f", i, *place)
            for device, lines in enumerate(days) for i, (h, m, place) in enumerate(lines)]
    found = trips.build_trips(spark.createDataFrame(rows, LINES)).collect()
    return sorted((r.device_id, r.depart.strftime("%H:%M"), r.arrive.strftime("%H:%M")) for r in found)


def test_trips_between_stays(spark):
    out_and_back = [(8, 0, A), (9, 30, A), (10, 0, B), (10, 20, B), (11, 0, A), (12, 0, A)]
    passed_through = [(8, 0, A), (8, 30, A), (8, 40, C), (8, 50, C), (9, 10, B), (9, 40, B)]
    # The stop at C parts the two runs at A within one hour, so only the second, longer one is a stay.
    broken = [(8, 0, A), (8, 15, A), (8, 20, C), (8, 25, A), (9, 10, A), (9, 20, B), (10, 0, B)]
    same_again = [(7, 0, A), (7, 30, A), (7, 40, C), (8, 0, A), (8, 40, A)]
    outside = [(7, 0, A), (7, 30, A), (8, 0, (-33.0, -70.5)), (9, 0, (-33.0, -70.5))]
    nowhere = [(7, 0, A), (7, 10, (None, None)), (7, 30, A), (8, 0, B), (8, 19, B)]
    assert trips_of(spark, out_and_back, passed_through, broken, same_again, outside, nowhere) == [
        (0, "09:30", "10:00"), (0, "10:20", "11:00"), (1, "08:30", "09:10"), (2, "09:10", "09:20")]


def test_release_tops_up_from_fine_to_coarse_zones(spark):
    points = [(float(i), 0.0) for i in range(8)]
    zones = [(*p, res, f"{res}-{int(p[0]) // size}") for p in points for res, size in ((9, 1), (8, 3), (7, 8))]
    movers = [(s, 9, f"d{n % 3}", n % 7, n % 2 + 1 if n % 11 else None, *points[n * n % 8], *points[(n // 3 + s) % 8])
              for s in (1, 2) for n in range(90)]
    columns = ("start_hour int, end_hour int, day string, device_id long, grp int, lat_o double, lon_o double, "
               "lat_d double, lon_d double")
    table = spark.createDataFrame(movers, columns)
    zone_table = spark.createDataFrame(zones, "lat double, lon double, res int, zone string")
    name = {z[:3]: z[3] for z in zones}
    for k in (1, 3, 6, 8):
        left, want = [m for m in movers if m[4] is not None], []
        for res in (9, 8, 7):
            groups = defaultdict(list)
            for m in left:
                groups[m[0], m[1], res, name[*m[5:7], res], name[*m[7:9], res], m[4]].append(m)
            enough = {key: rows for key, rows in groups.items() if len({m[3] for m in rows}) >= k}
            want += [(*key, len(rows), len({m[3] for m in rows})) for key, rows in enough.items()]
            left = [m for key, rows in groups.items() if key not in enough for m in rows]
        released, withheld = release_anonymous_flows(table, zone_table, k)
        assert sorted(map(tuple, released.collect())) == sorted(want)
        assert sum(r.withheld for r in withheld.collect()) == len(left)


def test_movements_in_many_windows_are_released_as_single_windows_are(spark):
    """Blocks of hour windows of which some are released at a finer resolution than others."""
    blocks = [(n % 7, n % 2, a := n % 5, a + n % 3, b := 8 + n % 4, b + n % 6, float(n % 4), 0.0, float(n % 3 + 4), 0.0) for n in range(60)]
    table = spark.createDataFrame(blocks, "device_id long, grp int, first_start int, last_start int, first_end int, last_end int, "
                                          "lat_o double, lon_o double, lat_d double, lon_d double")
    zones = spark.createDataFrame([(float(p), 0.0, res, f"{res}-{p // size}") for p in range(8) for res, size in ((9, 1), (8, 4))],
                                  "lat double, lon double, res int, zone string")
    one, other = [release_anonymous_flows(movers, zones, 3) for movers in (table, each_window(table))]
    for by_block, by_window in zip(one, other, strict=True):
        assert sorted(map(tuple, by_block.collect())) == sorted(map(tuple, by_window.collect())) != []
