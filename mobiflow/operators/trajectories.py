"""Pings to hourly device trajectories.

Slot ``h`` (0..24) of a device-day is the position of the last ping, in
``(ts, src_file, line_no)`` order, whose hour is at most ``h``; slots before
the first active hour take the day's first ping.  A slot therefore reflects
the end of hour ``h``, slot 24 equals slot 23, and a ping without
coordinates is a position of its own that is carried forward as a whole.

The work has two steps.  The first reduces pings to one row per
device-day-hour with map-side combining, which also spreads heavy devices
(network probes) over their hours before the shuffle.  The second fills the
25 slots of a device-day from its 24 rows at most with window functions, so
no group ever holds more than a day's hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.config import SLOTS
from mobiflow.operators import pings as pg


def _hourly(pings: DataFrame, key: str = "device_id") -> DataFrame:
    """Last and first position per key, file day, event day and hour.

    Every column has a fixed width, so raw lines are reduced by a hash
    aggregation.  Late lines bring a second event day into a few file days.
    """
    at = pg.order_within_hour(F.col("ts"), F.col("src_file"), F.col("line_no"))
    lines = pings.select("month", "day", key, F.col("ts").cast("date").alias("event_day"), "hour", "lat", "lon", at.alias("at"))
    ends = lines.groupBy("month", "day", key, "event_day", "hour").agg(
        F.max("at").alias("last_at"), F.max_by("lat", "at").alias("last_lat"), F.max_by("lon", "at").alias("last_lon"),
        F.min("at").alias("first_at"), F.min_by("lat", "at").alias("first_lat"), F.min_by("lon", "at").alias("first_lon"))

    def entry(end: str):
        order = F.struct("event_day", "hour", F.col(f"{end}_at").alias("at"))
        place = F.struct(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lon").alias("lon"))
        return F.struct(order.alias("o"), place.alias("p")).alias(end)
    return ends.select("month", "day", key, "hour", entry("last"), entry("first"))


def _per_device_hour(entries: DataFrame) -> DataFrame:
    """One entry per device-day-hour, from the few that event days and device keys leave."""
    return (entries.repartition("month", "device_id").groupBy("month", "day", "device_id", "hour")
            .agg(F.max("last").alias("last"), F.min("first").alias("first")))


def build_trajectories(pings: DataFrame) -> DataFrame:
    """month, day, device_id, slots (25 structs of lat, lon; index = hour).

    The day's hourly entries are sorted by hour and walked once: at slot h the
    running latest entry (by ping order) absorbs hour h's entry, if any.
    """
    # Hash the hourly rows by (month, device_id) once: that layout serves the
    # day-level aggregation and the later join to monthly groups alike, so
    # the trajectories themselves are never shuffled again.  A hot device
    # brings at most 24 rows per day here, after the map-side hourly reduce.
    return _trajectories_of(_per_device_hour(_hourly(pings)))


def hourly_entries(lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """First and last position of each device-day-hour, from lines still keyed by device key (see ``pings.study_lines``).

    Lines are reduced to one row per key, day and hour before the id map is
    joined, so even a key carrying a large share of all events (a network
    probe) reaches the join with at most 24 rows per day.  The entries of all
    keys of one device are then reduced again per hour; max and min are
    associative, so nothing is lost.
    """
    return _per_device_hour(pg.remap_device_ids(_hourly(lines, "device_id_str"), id_map))


def trajectories_from_lines(lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """Equals :func:`build_trajectories` on the pings of these lines."""
    return _trajectories_of(hourly_entries(lines, id_map))


def last_ping_per_hour(hourly: DataFrame) -> DataFrame:
    """Position of the last ping of every device-day-hour seen, from :func:`hourly_entries`."""
    return hourly.select("day", "device_id", "hour", "last.p.lat", "last.p.lon")


def _trajectories_of(hourly: DataFrame) -> DataFrame:
    """Fill the 25 slots of each device-day from its hourly entries.

    The latest ping so far holds from its entry's hour to the next entry's.
    These runs are joined in the order of hours by window functions, which use
    the order that the entries already have.
    """
    keys = ["month", "day", "device_id"]
    hours = Window.partitionBy(*keys).orderBy("hour")
    so_far = hours.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = hours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = hourly.select(*keys, "hour", "first", F.max("last").over(so_far)["p"].alias("place"),
                         (F.lead("hour", 1, SLOTS).over(hours) - F.col("hour")).alias("length"))
    per_day = runs.select(*keys, "hour", F.lag("hour").over(hours).alias("before"), F.min("first").over(whole).alias("first"),
                          F.collect_list(F.array_repeat("place", F.col("length"))).over(whole).alias("runs")).where("before is null")
    slots = F.concat(F.array_repeat(F.col("first.p"), F.col("hour")), F.flatten("runs"))
    return per_day.select(*keys, slots.alias("slots"))


def trajectories_wide(traj: DataFrame) -> DataFrame:
    """The exchange layout: day, device_id, then lat_h, lon_h for h = 0..24."""
    cols = []
    for h in range(SLOTS):
        cols += [F.col("slots")[h]["lat"].alias(f"lat_{h}"), F.col("slots")[h]["lon"].alias(f"lon_{h}")]
    return traj.select("day", "device_id", *cols)


def trajectories_from_wide(wide: DataFrame) -> DataFrame:
    """Inverse of :func:`trajectories_wide`; month is restored from the day."""
    slots = F.array(*[F.struct(F.col(f"lat_{h}").alias("lat"), F.col(f"lon_{h}").alias("lon"))
                      for h in range(SLOTS)])
    return wide.select(F.month("day").cast("int").alias("month"), "day", "device_id", slots.alias("slots"))


def _differs(a, b):
    return ~(a["lat"].eqNullSafe(b["lat"]) & a["lon"].eqNullSafe(b["lon"]))


def device_day_mobility(traj: DataFrame) -> DataFrame:
    """Per device-day: number of slot changes, distinct positions, first hour that differs."""
    hours = F.sequence(F.lit(0), F.lit(SLOTS - 2))
    moved = F.filter(hours, lambda h: _differs(F.col("slots")[h], F.col("slots")[h + 1]))
    valued = F.filter("slots", lambda p: p["lat"].isNotNull() & p["lon"].isNotNull())
    return traj.select(
        "day", "device_id",
        F.size(moved).cast("int").alias("changes"),
        F.size(F.array_distinct(valued)).cast("int").alias("positions"),
        (F.array_min(moved) + 1).cast("int").alias("first_move_hour"))


def trajectory_coverage(hourly: DataFrame) -> DataFrame:
    """How many device-days of each study day were observed in 1..24 distinct hours, from :func:`hourly_entries`."""
    per_day = hourly.groupBy("day", "device_id").agg(F.count(F.lit(1)).cast("int").alias("observed"))
    return per_day.groupBy("day", "observed").agg(F.count(F.lit(1)).alias("device_days"))


# Independent statements in DuckDB SQL (tests); they extend the ping CTEs of the pings module.

# Common table expression: slots from an hour grid, last ping with hour <= h, else the first ping.
TRAJECTORIES_CTES = """,
hour_grid AS (SELECT CAST(h AS INTEGER) AS h FROM range(25) t(h)),
slot_rows AS (
  SELECT p.month, p.day, p.device_id, g.h,
         arg_max({'lat': p.lat, 'lon': p.lon}, {'ts': p.ts, 'f': p.src_file, 'l': p.line_no})
           FILTER (WHERE p.hour <= g.h) AS last_pos,
         arg_min({'lat': p.lat, 'lon': p.lon}, {'ts': p.ts, 'f': p.src_file, 'l': p.line_no}) AS first_pos
  FROM pings p JOIN hour_grid g ON TRUE
  GROUP BY p.month, p.day, p.device_id, g.h),
trajectories AS (
  SELECT month, day, device_id, list(coalesce(last_pos, first_pos) ORDER BY h) AS slots
  FROM slot_rows GROUP BY month, day, device_id)
"""

# Per device-day: distinct hours with a ping, counted per day and value.
TRAJECTORY_COVERAGE_SQL_TAIL = """,
obs AS (SELECT day, device_id, CAST(count(DISTINCT hour) AS INTEGER) AS observed FROM pings GROUP BY ALL)
SELECT day, observed, count(*) AS device_days FROM obs GROUP BY ALL"""

# Per device-day: slot changes, distinct valued slots, first changing hour.
DEVICE_DAY_MOBILITY_SQL_TAIL = """,
steps AS (
  SELECT t.day, t.device_id, g.h,
         t.slots[g.h + 1].lat IS DISTINCT FROM t.slots[g.h + 2].lat
           OR t.slots[g.h + 1].lon IS DISTINCT FROM t.slots[g.h + 2].lon AS moved
  FROM trajectories t JOIN (SELECT CAST(h AS INTEGER) AS h FROM range(24) r(h)) g ON TRUE),
pos AS (
  SELECT day, device_id, count(DISTINCT {'a': s.lat, 'b': s.lon}) AS positions
  FROM (SELECT day, device_id, unnest(slots) AS s FROM trajectories)
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL GROUP BY ALL)
SELECT s.day, s.device_id, CAST(count(*) FILTER (WHERE moved) AS INTEGER) AS changes,
       CAST(coalesce(max(p.positions), 0) AS INTEGER) AS positions,
       CAST(min(h) FILTER (WHERE moved) + 1 AS INTEGER) AS first_move_hour
FROM steps s LEFT JOIN pos p USING (day, device_id) GROUP BY s.day, s.device_id"""


def _study_sql(tail: str) -> str:
    from mobiflow.operators.pings import PINGS_CTES
    return "WITH " + PINGS_CTES + TRAJECTORIES_CTES + tail


# Weekday trajectories.
TRAJECTORIES_SQL = _study_sql("SELECT * FROM trajectories")
TRAJECTORY_COVERAGE_SQL = _study_sql(TRAJECTORY_COVERAGE_SQL_TAIL)
DEVICE_DAY_MOBILITY_SQL = _study_sql(DEVICE_DAY_MOBILITY_SQL_TAIL)
WIDE_TRAJECTORIES_SQL = _study_sql("SELECT day, device_id, " + ", ".join(
    f"slots[{h + 1}].lat AS lat_{h}, slots[{h + 1}].lon AS lon_{h}" for h in range(25)) + " FROM trajectories")
