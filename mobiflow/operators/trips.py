"""Single trips between places where a device stayed, with departure and arrival times.

A stay is an unbroken run of lines at one position that lasts long enough.  Runs
are first found within each hour of a device-day.  Of these, only the first and
last of an hour can go on in another one, and shorter runs between them can be
no stay.  So at most a few runs an hour are left to be put together for the
day, and a network probe with a large share of all lines is no burden to any
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.config import DEFAULT_BOUNDS, Bounds
from mobiflow.functions.geo import inside, with_geodesic_km
from mobiflow.operators.pings import PINGS_CTES
from mobiflow.operators.zones import _lambert_sql

TRIP_COLUMNS = ["day", "device_id", "depart", "arrive", "lat_o", "lon_o", "lat_d", "lon_d", "distance_km"]


def _seconds(start: str, end: str):
    return F.unix_seconds(F.col(end).cast("timestamp")) - F.unix_seconds(F.col(start).cast("timestamp"))


def device_stays(lines: DataFrame, least_minutes: int = 20) -> DataFrame:
    """Stays of every device-day: ``day, device_id, lat, lon, since, until``.

    ``lines`` are ``day, device_id, ts, src_file, line_no, lat, lon``, taken in the
    order of time, file name and line.  Lines without coordinates are ignored.
    """
    hour = ["day", "device_id", "hour"]
    placed = lines.where("lat is not null and lon is not null").withColumn("hour", F.hour("ts"))
    in_order = Window.partitionBy(*hour).orderBy("ts", "src_file", "line_no")
    moved = ~(F.col("lat").eqNullSafe(F.lag("lat").over(in_order)) & F.col("lon").eqNullSafe(F.lag("lon").over(in_order)))
    runs = (placed.withColumn("moved", moved.cast("int"))
            .withColumn("run", F.sum("moved").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*hour, "run", "lat", "lon").agg(F.min("ts").alias("since"), F.max("ts").alias("until")))
    ends = Window.partitionBy(*hour)
    kept = runs.withColumn("last", F.max("run").over(ends)).where(
        (F.col("run") == 1) | (F.col("run") == F.col("last")) | (_seconds("since", "until") >= least_minutes * 60))

    by_day = Window.partitionBy("day", "device_id").orderBy("hour", "run")
    goes_on = (F.col("run") == 1) & (F.col("lat") == F.lag("lat").over(by_day)) & (F.col("lon") == F.lag("lon").over(by_day))
    stays = (kept.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
             .withColumn("stay", F.sum("new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("day", "device_id", "stay", "lat", "lon").agg(F.min("since").alias("since"), F.max("until").alias("until")))
    return stays.where(_seconds("since", "until") >= least_minutes * 60).drop("stay")


def build_trips(lines: DataFrame, least_minutes: int = 20, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Trips between successive stays at different positions, both inside the study area."""
    stays = device_stays(lines, least_minutes)
    following = Window.partitionBy("day", "device_id").orderBy("since", "until")
    ends = stays.select("day", "device_id", F.col("until").alias("depart"), F.lead("since").over(following).alias("arrive"),
                        F.col("lat").alias("lat_o"), F.col("lon").alias("lon_o"),
                        F.lead("lat").over(following).alias("lat_d"), F.lead("lon").over(following).alias("lon_d"))
    trips = ends.where((F.col("lat_o") != F.col("lat_d")) | (F.col("lon_o") != F.col("lon_d"))).where(
        inside(F.col("lat_o"), F.col("lon_o"), bounds) & inside(F.col("lat_d"), F.col("lon_d"), bounds))
    return with_geodesic_km(trips, "distance_km", "lat_o", "lon_o", "lat_d", "lon_d").select(TRIP_COLUMNS)


# Independent statement in DuckDB SQL (tests): runs over whole device-days, then stays of 20 minutes, then trips.
TRIPS_SQL = "WITH " + PINGS_CTES + """,
lines AS (
  SELECT CAST(t.ts AS DATE) AS day, m.device_id, t.ts, t.src_file, t.line_no, t.lat, t.lon
  FROM timed t JOIN device_ids m ON m.old_device_id_str = t.device_id_str
  WHERE t.ts IS NOT NULL AND t.lat IS NOT NULL AND t.lon IS NOT NULL
    AND CAST(t.ts AS DATE) IN (SELECT study_date FROM study_calendar)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY day, device_id ORDER BY ts, src_file, line_no)
          - row_number() OVER (PARTITION BY day, device_id, lat, lon ORDER BY ts, src_file, line_no) AS run FROM lines),
stays AS (
  SELECT day, device_id, lat, lon, min(ts) AS since, max(ts) AS until FROM numbered
  GROUP BY day, device_id, lat, lon, run HAVING max(ts) - min(ts) >= INTERVAL 20 MINUTE),
ends AS (
  SELECT day, device_id, until AS depart, lead(since) OVER w AS arrive, lat AS lat_o, lon AS lon_o,
         lead(lat) OVER w AS lat_d, lead(lon) OVER w AS lon_d
  FROM stays WINDOW w AS (PARTITION BY day, device_id ORDER BY since, until))
SELECT *, """ + _lambert_sql("lat_o", "lon_o", "lat_d", "lon_d") + """ AS distance_km FROM ends
WHERE (lat_o <> lat_d OR lon_o <> lon_d) AND lat_o > -33.96 AND lat_o < -33.2 AND lon_o > -71.0 AND lon_o < -70.3
  AND lat_d > -33.96 AND lat_d < -33.2 AND lon_d > -71.0 AND lon_d < -70.3"""
