"""Zone pairs of a handful of made-up flows between two zones."""
import datetime as dt

from mobiflow.operators import zones

A, B, C = (-33.45, -70.65), (-33.40, -70.60), (-33.41, -70.61)  # B and C share a zone
ZONES = "lat double, lon double, res int, zone string, centre_lat double, centre_lon double"


def _table(spark):
    return spark.createDataFrame([(*A, 7, "west", *A), (*B, 7, "east", *B), (*C, 7, "east", *B)], ZONES)


def test_flows_of_one_zone_pair_add_up(spark):
    flows = spark.createDataFrame(
        [(1, 2, *A, *B, 1, 3), (1, 2, *A, *C, 1, 4), (1, 2, *B, *C, 2, 5), (1, 2, *A, 0.0, 0.0, 1, 9)],
        "start_hour int, end_hour int, lat_o double, lon_o double, lat_d double, lon_d double, grp int, flow_count long")
    found = {(r["zone_o"], r["zone_d"], r["grp"]): r for r in zones.zone_flows(flows, _table(spark)).collect()}
    assert {k: r["flow_count"] for k, r in found.items()} == {("west", "east", 1): 7, ("east", "east", 2): 5}
    assert found["east", "east", 2]["distance_km"] == 0
    assert 7 < found["west", "east", 1]["distance_km"] < 7.5
    assert found["west", "east", 1]["norm_total"] == 7 / 12


def test_distinct_movers_count_devices_once(spark):
    movers = spark.createDataFrame(
        [(1, 2, dt.date(2015, 3, day), device, *A, *(B if day == 9 else C)) for day in (9, 10) for device in range(20)],
        "start_hour int, end_hour int, day date, device_id long, lat_o double, lon_o double, lat_d double, lon_d double")
    (row,) = zones.approx_distinct_movers_by_zone(movers, _table(spark)).collect()
    assert tuple(row) == (1, 2, "west", "east", 20)
