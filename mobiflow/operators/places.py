"""Where people live, work and meet: estimated homes, commuters, and who shares a zone hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.config import DEFAULT_BOUNDS, Bounds
from mobiflow.functions import hexgrid
from mobiflow.functions.geo import inside, with_geodesic_km
from mobiflow.operators.pings import non_header, remap_device_ids, with_event_time
from mobiflow.session import stored

EVENING, NIGHT_HOURS = 22, 8
WORK_SLOTS = (9, 16)


def estimate_homes(events: DataFrame, id_map: DataFrame, scores: DataFrame) -> DataFrame:
    """Home antenna of every device and month from its events between 22:00 and 06:00.

    Columns: ``ID, month, home, n_nights, confidence``.  A night belongs to the
    month of its evening.  The home is the antenna seen on most nights, then the
    one with most lines, then the smallest id; -1 where no event has a known
    antenna.  Lines are counted per device key, night and tower before the id
    map is joined, so a busy device reaches the join with few rows.
    """
    evening = F.col("ts") - F.expr(f"INTERVAL {EVENING} HOURS")
    lines = with_event_time(non_header(events)).select("device_id_str", "custom_tower", evening.alias("evening"))
    seen = (lines.where(F.hour("evening") < NIGHT_HOURS)
            .groupBy("device_id_str", F.to_date("evening").alias("night"), "custom_tower").agg(F.count(F.lit(1)).alias("lines")))
    antennas = (scores.where(F.col("tower_code").isNotNull())
                .groupBy(F.col("tower_code").alias("custom_tower")).agg(F.min("id").alias("home")))
    nightly = (remap_device_ids(seen, id_map).join(antennas, "custom_tower", "left")
               .groupBy("device_id", F.month("night").alias("month"), "night", "home").agg(F.sum("lines").alias("lines")))
    places = nightly.groupBy("device_id", "month", "home").agg(
        F.count(F.lit(1)).alias("nights"), F.sum("lines").alias("lines"), F.collect_list("night").alias("dates"))
    best = F.max(F.when(F.col("home").isNotNull(), F.struct("nights", "lines", (-F.col("home")).alias("rank"))))
    n_nights = F.size(F.array_distinct(F.flatten(F.collect_list("dates"))))
    return (places.groupBy("device_id", "month").agg(best.alias("best"), n_nights.alias("n_nights"))
            .select(F.col("device_id").alias("ID"), "month", F.coalesce(-F.col("best.rank"), F.lit(-1)).cast("long").alias("home"),
                    "n_nights", F.coalesce(F.col("best.nights") / F.col("n_nights"), F.lit(0.0)).alias("confidence")))


def _one_group(groups: DataFrame) -> DataFrame:
    return groups.select("month", "device_id", F.col("quartile").cast("int").alias("grp")).distinct()


def hourly_zone_population(traj: DataFrame, groups: DataFrame, zone_table: DataFrame,
                           bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Devices of each group in each zone at the end of every hour: ``day, hour, res, zone, grp, devices``.

    Devices are counted per position first, of which there are as many as
    antennas, and only the counts are zoned, by ``zone_table`` with ``lat, lon, res, zone``.
    """
    grouped = traj.join(_one_group(groups).where("grp is not null"), ["month", "device_id"])
    at = grouped.select("day", "grp", F.posexplode(F.slice("slots", 1, 24)).alias("hour", "slot"))
    counts = (at.select("day", "grp", "hour", "slot.lat", "slot.lon").where(inside(F.col("lat"), F.col("lon"), bounds))
              .groupBy("day", "hour", "lat", "lon", "grp").agg(F.count(F.lit(1)).alias("devices")))
    return (counts.join(stored(zone_table.select("lat", "lon", "res", "zone"), "zone-points"), ["lat", "lon"]).groupBy("day", "hour", "res", "zone", "grp")
            .agg(F.sum("devices").alias("devices")))


def group_exposure(population: DataFrame) -> DataFrame:
    """How likely members of each group meet each group in their own zone, per day, hour and resolution.

    ``exposure`` is the chance that someone picked from the zone of a random
    member of ``grp_a`` belongs to ``grp_b``; ``population_share`` is what it
    would be if groups were evenly mixed.  ``population`` is read twice.
    """
    moment = ["day", "hour", "res"]

    def pairs(counts: DataFrame, keys: list[str]) -> DataFrame:
        """All ordered pairs of the few groups under each key."""
        present = counts.groupBy(*keys).agg(F.collect_list(F.struct("grp", "devices")).alias("all"), F.sum("devices").alias("total"))
        return (present.select(*keys, "total", "all", F.explode("all").alias("a"))
                .select(*keys, "total", "a", F.explode("all").alias("b"))
                .select(*keys, "total", F.col("a.grp").alias("grp_a"), F.col("b.grp").alias("grp_b"),
                        F.col("a.devices").alias("n_a"), F.col("b.devices").alias("n_b")))

    met = (pairs(population, [*moment, "zone"]).groupBy(*moment, "grp_a", "grp_b")
           .agg(F.sum(F.col("n_a") * F.col("n_b") / F.col("total")).alias("met")))
    everyone = pairs(population.groupBy(*moment, "grp").agg(F.sum("devices").alias("devices")), moment)
    return (everyone.join(met, [*moment, "grp_a", "grp_b"], "left")
            .select(*moment, "grp_a", "grp_b", F.coalesce(F.col("met") / F.col("n_a"), F.lit(0.0)).alias("exposure"),
                    (F.col("n_b") / F.col("total")).alias("population_share")))


def commuter_flows(traj: DataFrame, groups: DataFrame, residences: DataFrame, scores: DataFrame, res: int = 7,
                   bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Devices per month, home zone, workplace zone and group, with the distance between the zones' centres.

    The home is the device's known residence; devices with two in a month drop.
    The workplace is the position held in most slots from 9 to 16 of the month,
    on ties the one with the smallest latitude, then longitude.
    """
    places = scores.groupBy(F.col("id").alias("home")).agg(F.min(F.struct("lat", "lon")).alias("h"))
    homes = (residences.where("home is not null and home <> -1").groupBy("month", F.col("ID").alias("device_id"))
             .agg(F.min("home").alias("home"), F.max("home").alias("other")).where("home = other").join(places, "home"))
    first, last = WORK_SLOTS
    held = (traj.select("month", "device_id", F.explode(F.slice("slots", first + 1, last - first + 1)).alias("w"))
            .where("w.lat is not null and w.lon is not null")
            .groupBy("month", "device_id", "w.lat", "w.lon").agg(F.count(F.lit(1)).alias("n")))
    work = held.groupBy("month", "device_id").agg(F.min(F.struct((-F.col("n")).alias("rank"), "lat", "lon")).alias("w"))
    grouped = _one_group(groups).groupBy("month", "device_id").agg(F.min("grp").alias("grp"))
    people = homes.join(work, ["month", "device_id"]).join(grouped, ["month", "device_id"], "left")
    people = people.where(inside(F.col("h.lat"), F.col("h.lon"), bounds) & inside(F.col("w.lat"), F.col("w.lon"), bounds))
    level = F.lit(res)
    cells = people.select("month", "grp", hexgrid.hex_cell(F.col("h.lat"), F.col("h.lon"), level).alias("home"),
                          hexgrid.hex_cell(F.col("w.lat"), F.col("w.lon"), level).alias("work"))
    flows = cells.groupBy("month", "home", "work", "grp").agg(F.count(F.lit(1)).alias("commuters"))
    for end in ("home", "work"):
        lat, lon = hexgrid.cell_centre(level, F.col(end))
        flows = flows.withColumns({f"zone_{end}": hexgrid.cell_id(level, F.col(end)), f"lat_{end}": lat, f"lon_{end}": lon})
    return (with_geodesic_km(flows, "distance_km", "lat_home", "lon_home", "lat_work", "lon_work")
            .select("month", "zone_home", "zone_work", "grp", "commuters", "distance_km"))
