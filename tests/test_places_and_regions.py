"""Homes, commuters, shared zones, regions and gravity fits against plain versions, on small made-up tables."""
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mobiflow.operators import places, regions
from mobiflow.plans import jobs
from mobiflow.sources import tables

PLACES = [(-33.40, -70.60), (-33.50, -70.55), (-33.45, -70.70), (-30.0, -70.6), (None, None)]
SLOTS = "month int, day string, device_id long, slots array<struct<lat: double, lon: double>>"


def test_homes_from_night_events(spark):
    def line(key, when, tower):
        return ("new_geo_data_0309_1.csv", 1, when[:6], when[6:], key, -33.4, -70.6, tower)
    events = spark.createDataFrame([
        # Two nights at A, one at B with more lines; 05:59 belongs to the evening before, 06:00 and 21:59 to no night.
        line("a", "150310220000", "A"), line("a", "150312055959", "A"), line("a", "150312230000", "B"), line("a", "150312230001", "B"),
        line("a", "150312230002", "B"), line("a", "150313060000", "B"), line("a", "150313215959", "B"), line("a", "150315010000", None),
        line("b", "150401010000", "B"),  # the evening of 31 March
        line("b", "150401230000", "B"), line("b", "150402230000", "A"), line("b", "150402230100", "A"),
        line("c", "150401230000", "unknown"), line("c", "150401120000", "A"),
        line("d", "150401230000", "A"), line("d", "150402230000", "B"), line("nobody", "150402230000", "B")],
        "src_file string, line_no long, fecha string, hora string, device_id_str string, lat double, lon double, custom_tower string")
    ids = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "device_id long, old_device_id_str string")
    scores = spark.createDataFrame([(20, "A"), (21, "A"), (10, "B"), (5, None)], "id long, tower_code string")
    assert sorted(map(tuple, places.estimate_homes(events, ids, scores).collect())) == [
        (1, 3, 20, 4, 0.5), (2, 3, 10, 1, 1.0), (2, 4, 20, 2, 0.5), (3, 4, -1, 1, 0.0), (4, 4, 10, 2, 0.5)]


@pytest.fixture(scope="module")
def people():
    """Group rows, with a repeat and a missing group, and the days of twelve devices."""
    rng = random.Random(4)
    groups = [(3, d, d % 3 + 1 if d != 5 else None) for d in range(12)]
    days = [(3, day, d, [PLACES[rng.randrange(5)] for _ in range(25)]) for day in ("x", "y") for d in range(12)]
    return [*groups, groups[0]], days


def test_population_and_exposure(spark, people):
    groups, days = people
    zone = {p: f"z{i // 2}" for i, p in enumerate(PLACES[:3])}
    table = spark.createDataFrame([(*p, 7, z) for p, z in zone.items()], "lat double, lon double, res int, zone string")
    found = places.hourly_zone_population(spark.createDataFrame(days, SLOTS),
                                          spark.createDataFrame(groups, "month int, device_id long, quartile int"), table)
    group = {d: g for _, d, g in groups}
    want = Counter((day, h, 7, zone[slots[h]], group[d]) for _, day, d, slots in days for h in range(24)
                   if slots[h] in zone and group[d])
    assert {tuple(r)[:5]: r.devices for r in found.collect()} == want
    moments = defaultdict(lambda: defaultdict(dict))
    for (day, h, _, z, g), n in want.items():
        moments[day, h][z][g] = n
    exposure = {}
    for moment, zones in moments.items():
        total = sum((Counter(z) for z in zones.values()), Counter())
        for a in total:
            for b in total:
                met = sum(z.get(a, 0) / total[a] * z.get(b, 0) / sum(z.values()) for z in zones.values())
                exposure[*moment, a, b] = (met, total[b] / sum(total.values()))
    got = {(r.day, r.hour, r.grp_a, r.grp_b): (r.exposure, r.population_share) for r in places.group_exposure(found).collect()}
    assert got.keys() == exposure.keys() and all(got[k] == pytest.approx(v) for k, v in exposure.items())


def test_commuters(spark, people):
    groups, days = people
    homes = [(3, d, d % 4 if d else -1) for d in range(12)] + [(3, 1, 1), (3, 2, 3)]  # device 1 repeats, device 2 has two homes
    scores = spark.createDataFrame([(i, *p) for i, p in enumerate(PLACES)], "id long, lat double, lon double")
    found = places.commuter_flows(spark.createDataFrame(days, SLOTS), spark.createDataFrame(groups, "month int, device_id long, quartile int"),
                                  spark.createDataFrame(homes, "month int, ID long, home long"), scores).collect()
    held = defaultdict(Counter)
    for _, _, d, slots in days:
        held[d].update(p for p in slots[9:17] if p[0] is not None)
    want = Counter()
    for d, group in {d: g for _, d, g in groups}.items():
        home, work = PLACES[d % 4], min(held[d], key=lambda p: (-held[d][p], p))
        if d not in (0, 2) and PLACES[3] not in (home, work):
            want[home == work, group] += 1
    got = Counter()
    for r in found:
        got[r.zone_home == r.zone_work, r.grp] += r.commuters
        assert (r.distance_km == 0) == (r.zone_home == r.zone_work)
    assert got == want and want


def test_regions_follow_dominant_flows(spark):
    rng = random.Random(1)
    flows = [(1, 2, f"z{rng.randrange(40)}", f"z{rng.randrange(40)}", rng.randrange(4)) for _ in range(150)]
    flows += [(3, 4, f"c{i:02}", f"c{i + 1:02}", i + 1) for i in range(50)]  # one long chain
    found = regions.functional_regions(spark.createDataFrame(
        flows, "start_hour int, end_hour int, zone_o string, zone_d string, flow_count long")).collect()
    want = []
    for window in ((1, 2), (3, 4)):
        pairs, inflow = Counter(), Counter()
        for s, e, o, d, n in flows:
            if (s, e) == window and o != d and n:
                pairs[o, d] += n
                inflow[d] += n
                inflow[o] += 0
        main = {z: min(((-n, d) for (o, d), n in pairs.items() if o == z), default=(0, None))[1] for z in inflow}
        for zone in inflow:
            at, depth = zone, 0
            while main[at] and (inflow[main[at]], main[at]) > (inflow[at], at):
                at, depth = main[at], depth + 1
            want.append((*window, zone, inflow[zone], main[zone], at, depth))
    assert sorted(map(tuple, found)) == sorted(want)
    assert max(r.depth for r in found) == 50


def test_gravity_fits_match_least_squares(spark):
    rng = random.Random(2)
    flows = [(1, 2, g, f"{o}", f"{d}", rng.randrange(1, 90), rng.uniform(1, 30)) for g in (1, 2) for o in range(8) for d in range(8)]
    flows += [(1, 2, 3, f"{o}", f"{d}", 1 + o % 2, 5.0) for o in range(8) for d in range(8)]  # one distance: no unique fit
    flows += [(1, 2, 4, f"{o}", f"{d}", 7, 1.0 + o) for o in range(8) for d in range(8)]  # equal flows
    flows += [(1, 2, 5, "a", "b", 7, 1.0), (1, 2, None, "a", "b", 7, 1.0)]
    found = {r.grp: r for r in regions.fit_gravity_models(spark.createDataFrame(
        flows, "start_hour int, end_hour int, grp int, zone_o string, zone_d string, flow_count long, distance_km double")).collect()}
    assert found.keys() == {1, 2, 3} and tuple(found[3])[3:] == (56, None, None, None, None, None)
    for g in (1, 2):
        rows = [f for f in flows if f[2] == g and f[3] != f[4]]
        out, into = Counter(), Counter()
        for _, _, _, o, d, n, _ in rows:
            out[o] += n
            into[d] += n
        x = np.array([[1, np.log(out[o]), np.log(into[d]), np.log(km)] for _, _, _, o, d, _, km in rows])
        y = np.log([f[5] for f in rows])
        fit, rest, *_ = np.linalg.lstsq(x, y)
        assert tuple(found[g])[3:] == pytest.approx((len(rows), *fit, 1 - rest[0] / ((y - y.mean()) ** 2).sum()))


def test_estimated_homes_replace_residences(spark, data_root):
    """The written table can be read where delivered residences are."""
    out = jobs.fresh_dir(spark, "test-homes")
    homes = jobs.estimate_homes(spark, f"{data_root}/sf0.001", out)
    read = tables.residences(spark, out)
    assert sorted(map(tuple, read.select(homes.columns).collect())) == sorted(map(tuple, homes.collect()))
