"""Data-quality and descriptive reports over events, ids, residences, groups and pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.config import DEFAULT_BOUNDS, Bounds
from mobiflow.functions import event_time as et
from mobiflow.functions.geo import inside
from mobiflow.operators.pings import non_header, quarantine_bad_events
from mobiflow.operators.groups import SCHEMES

# Every column of a raw event record (what a re-delivered copy repeats).
RECORD_COLUMNS = ["fecha", "hora", "duracion", "device_id_str", "rinhead", "rintail", "custom_tower",
                  "lat", "lon", "minvu"]


def late_event_report(parsed: DataFrame) -> DataFrame:
    """Lines whose own date differs from the day of the file that delivered them."""
    x = parsed.withColumn("event_day", F.to_date("ts")).filter(F.col("event_day") != F.col("file_day"))
    return x.groupBy("file_day", "event_day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("device_key").alias("devices"))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Records delivered on two or more lines, with the first line that carried them.

    A 64-bit hash of the record finds candidate copies with a narrow shuffle;
    only candidates are then grouped on the full record, which decides exactly
    (nulls equal, text compared as is).
    """
    lines = non_header(events).withColumn("_h", F.xxhash64(*[F.col(c) for c in RECORD_COLUMNS]))
    candidates = lines.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("_h")
    cand_lines = lines.join(candidates, "_h", "left_semi")
    grouped = cand_lines.groupBy(*RECORD_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("src_file", "line_no")).alias("first"))
    return grouped.filter(F.col("copies") >= 2).select(
        "device_id_str", "fecha", "hora", "copies",
        F.col("first.src_file").alias("first_file"), F.col("first.line_no").alias("first_line"))


def unmapped_device_report(events: DataFrame, id_map: DataFrame) -> DataFrame:
    """Device keys with events but no id, with their lines and distinct file days."""
    keys = id_map.select(F.col("old_device_id_str").alias("device_id_str"))
    lost = non_header(events).join(keys, "device_id_str", "left_anti")
    return lost.groupBy("device_id_str").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(et.file_day_code(F.col("src_file"))).alias("days"))


def duplicate_device_keys(id_map: DataFrame) -> DataFrame:
    """Keys issued more than one integer id."""
    return (id_map.groupBy(F.col("old_device_id_str").alias("device_key"))
            .agg(F.count(F.lit(1)).alias("n_ids"), F.min("device_id").alias("min_id"),
                 F.max("device_id").alias("max_id"))
            .filter(F.col("n_ids") >= 2))


def residence_conflicts(residences: DataFrame) -> DataFrame:
    """(ID, month) pairs estimated more than once, with how many distinct homes (null is a value)."""
    out = residences.groupBy("ID", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("home") + F.max(F.col("home").isNull().cast("int"))).cast("long").alias("homes"),
        F.min("home").alias("min_home"), F.max("home").alias("max_home"))
    return out.filter(F.col("rows") >= 2)


def homes_without_score(residences: DataFrame, scores: DataFrame) -> DataFrame:
    """Known homes that cannot place a device in a group: no score row, or a null score."""
    homes = residences.filter(F.col("home").isNotNull() & (F.col("home") != -1))
    s = scores.select(F.col("id").alias("home"), "valor", F.lit(True).alias("_has_row"))
    x = homes.join(s, "home", "left")
    reason = F.when(F.col("_has_row").isNull(), F.lit("no_row")).when(F.col("valor").isNull(), F.lit("null_score"))
    return (x.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy("month", "home", "reason").agg(F.count_distinct("ID").alias("devices")))


def heavy_devices(events: DataFrame, limit: int = 1000) -> DataFrame:
    """Device keys with more than ``limit`` lines in one file day, and their same-second lines.

    Lines are first counted per (day, device, second) with map-side
    combining, so a probe device never sends its raw lines through a single
    task.
    """
    x = non_header(events).withColumn("day_code", et.file_day_code(F.col("src_file")))
    per_second = x.groupBy("day_code", "device_id_str", "fecha", "hora").agg(F.count(F.lit(1)).alias("c"))
    per_day = per_second.groupBy("day_code", "device_id_str").agg(
        F.sum("c").cast("long").alias("lines"), F.sum(F.col("c") - 1).cast("long").alias("same_second"))
    return per_day.filter(F.col("lines") > limit)


def schema_validation_report(events: DataFrame, id_map: DataFrame, residences: DataFrame,
                             scores: DataFrame) -> DataFrame:
    """Violations of the declared value rules, one row per (table, rule), zeros included."""
    header = et.is_header(F.col("fecha"))
    ev = events.agg(
        F.sum(header.cast("long")).alias("header_line"),
        F.sum((F.col("lat").isNull() | F.col("lon").isNull()).cast("long")).alias("null_position"))
    bad = quarantine_bad_events(events).agg(F.count(F.lit(1)).alias("bad_time"))
    ids = id_map.agg((F.count(F.lit(1)) - F.count_distinct("old_device_id_str")).alias("duplicate_key"))
    res = residences.agg(
        F.sum((F.col("home") == -1).cast("long")).alias("unknown_home"),
        F.sum(F.col("home").isNull().cast("long")).alias("null_home"),
        (F.count(F.lit(1)) - F.count_distinct("ID", "month")).alias("repeated_pair"))
    sc = scores.agg(F.sum(F.col("valor").isNull().cast("long")).alias("null_score"))

    def stack(df, table, rules):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                     F.coalesce(F.col(r).cast("long"), F.lit(0).cast("long")).alias("violations"))
            for r in rules])))

    parts = [stack(ev, "xdr_events", ["header_line", "null_position"]),
             stack(bad, "xdr_events", ["bad_time"]),
             stack(ids, "device_ids", ["duplicate_key"]),
             stack(res, "residences", ["unknown_home", "null_home", "repeated_pair"]),
             stack(sc, "antenna_scores", ["null_score"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_sizes(groups: DataFrame) -> DataFrame:
    """Rows and score range of each group per month and scheme (null group for null scores)."""
    stacked = groups.select("month", "score", F.inline(F.array(*[
        F.struct(F.lit(name).alias("scheme"), F.col(name).alias("grp")) for name in SCHEMES])))
    return stacked.groupBy("month", "scheme", "grp").agg(
        F.count(F.lit(1)).alias("rows"), F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def group_churn(groups: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quartile moves of devices between consecutive study months (diagonal included).

    Only devices with exactly one group row and a quartile in both months
    count.  The month sequence comes from the calendar (a handful of rows).
    """
    months = calendar.select("month").distinct()
    nxt = months.withColumn("month_to", F.lead("month").over(Window.orderBy("month"))).filter(
        F.col("month_to").isNotNull()).withColumnRenamed("month", "month_from")
    single = (groups.groupBy("month", "device_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.first("quartile").alias("quartile"))
              .filter((F.col("_n") == 1) & F.col("quartile").isNotNull()))
    a = single.select(F.col("month").alias("month_from"), "device_id", F.col("quartile").alias("quartile_from"))
    b = single.select(F.col("month").alias("month_to"), "device_id", F.col("quartile").alias("quartile_to"))
    pairs = a.join(F.broadcast(nxt), "month_from").join(b, ["month_to", "device_id"])
    return pairs.groupBy("month_from", "month_to", "quartile_from", "quartile_to").agg(
        F.count(F.lit(1)).alias("devices"))


def hourly_active_devices(week_pings: DataFrame, weekend_pings: DataFrame) -> DataFrame:
    """Distinct devices and pings per study day and hour, weekdays and weekend days."""
    x = (week_pings.select("day", "hour", "device_id", F.lit("week").alias("day_type"))
         .unionByName(weekend_pings.select("day", "hour", "device_id", F.lit("weekend").alias("day_type"))))
    return x.groupBy("day", "hour", "day_type").agg(
        F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("pings"))


def antenna_hourly_load(pings: DataFrame) -> DataFrame:
    """Pings and distinct devices per antenna position, day and hour."""
    x = pings.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return x.groupBy("day", "hour", "lat", "lon").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("device_id").alias("devices"))


def out_of_bounds_share(pings: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Per day: pings, pings without a position, and pings outside the study area."""
    no_pos = F.col("lat").isNull() | F.col("lon").isNull()
    outside = ~no_pos & ~inside(F.col("lat"), F.col("lon"), bounds)
    out = pings.groupBy("day").agg(
        F.count(F.lit(1)).alias("pings"), F.sum(no_pos.cast("long")).alias("no_position"),
        F.sum(outside.cast("long")).alias("outside"))
    return out.withColumn("share_outside", F.try_divide(F.col("outside"), F.col("pings")))


# Independent statements in DuckDB SQL over tables registered under their own names (tests).

DUPLICATE_EVENTS_SQL = """
SELECT device_id_str, fecha, hora, count(*) AS copies,
       min({'f': src_file, 'l': line_no}).f AS first_file, min({'f': src_file, 'l': line_no}).l AS first_line
FROM xdr_events WHERE fecha IS DISTINCT FROM 'fecha'
GROUP BY fecha, hora, duracion, device_id_str, rinhead, rintail, custom_tower, lat, lon, minvu
HAVING count(*) >= 2"""

UNMAPPED_DEVICES_SQL = r"""
SELECT e.device_id_str, count(*) AS lines,
       count(DISTINCT regexp_extract(e.src_file, 'new_geo_data_([0-9]{4})', 1)) AS days
FROM xdr_events e
WHERE e.fecha IS DISTINCT FROM 'fecha'
  AND NOT EXISTS (SELECT 1 FROM device_ids m WHERE m.old_device_id_str = e.device_id_str)
GROUP BY e.device_id_str"""

DUPLICATE_DEVICE_KEYS_SQL = """
SELECT old_device_id_str AS device_key, count(*) AS n_ids, min(device_id) AS min_id, max(device_id) AS max_id
FROM device_ids GROUP BY 1 HAVING count(*) >= 2"""

RESIDENCE_CONFLICTS_SQL = """
SELECT ID, month, count(*) AS rows, count(DISTINCT coalesce(CAST(home AS VARCHAR), 'null')) AS homes,
       min(home) AS min_home, max(home) AS max_home
FROM residences GROUP BY ID, month HAVING count(*) >= 2"""

HOMES_WITHOUT_SCORE_SQL = """
SELECT r.month, r.home, CASE WHEN a.id IS NULL THEN 'no_row' ELSE 'null_score' END AS reason,
       count(DISTINCT r.ID) AS devices
FROM residences r LEFT JOIN antenna_scores a ON a.id = r.home
WHERE r.home IS NOT NULL AND r.home <> -1 AND (a.id IS NULL OR a.valor IS NULL)
GROUP BY ALL"""

HEAVY_DEVICES_SQL = r"""
SELECT regexp_extract(src_file, 'new_geo_data_([0-9]{4})', 1) AS day_code, device_id_str, count(*) AS lines,
       count(*) - count(DISTINCT {'f': fecha, 'h': hora}) AS same_second
FROM xdr_events WHERE fecha IS DISTINCT FROM 'fecha'
GROUP BY ALL HAVING count(*) > 1000"""

GROUP_SIZES_TAIL = """
SELECT month, 'quartile' AS scheme, quartile AS grp, count(*) AS rows, min(score) AS min_score,
       max(score) AS max_score FROM groups GROUP BY ALL
UNION ALL
SELECT month, 'quintile' AS scheme, quintile AS grp, count(*) AS rows, min(score) AS min_score,
       max(score) AS max_score FROM groups GROUP BY ALL"""

GROUP_CHURN_TAIL = """,
single AS (SELECT month, device_id, min(quartile) AS q FROM groups GROUP BY ALL
           HAVING count(*) = 1 AND min(quartile) IS NOT NULL),
months AS (SELECT DISTINCT month FROM study_calendar),
steps AS (SELECT a.month AS month_from, min(b.month) AS month_to FROM months a JOIN months b ON b.month > a.month
          GROUP BY a.month)
SELECT s.month_from, s.month_to, x.q AS quartile_from, y.q AS quartile_to, count(*) AS devices
FROM steps s JOIN single x ON x.month = s.month_from JOIN single y ON y.month = s.month_to AND y.device_id = x.device_id
GROUP BY ALL"""

LATE_EVENTS_TAIL = """,
parsed AS (
  SELECT make_date(2015, CAST(substr(day_code, 1, 2) AS INTEGER), CAST(substr(day_code, 3, 2) AS INTEGER)) AS file_day,
         CAST(ts AS DATE) AS event_day, device_id_str FROM timed WHERE ts IS NOT NULL)
SELECT file_day, event_day, count(*) AS lines, count(DISTINCT device_id_str) AS devices
FROM parsed WHERE event_day <> file_day GROUP BY ALL"""

OUT_OF_BOUNDS_TAIL = """,
flags AS (
  SELECT day, lat IS NULL OR lon IS NULL AS no_pos,
         lat IS NOT NULL AND lon IS NOT NULL
           AND NOT (lat > -33.96 AND lat < -33.2 AND lon > -71.0 AND lon < -70.3) AS outside
  FROM pings)
SELECT day, count(*) AS pings, count(*) FILTER (WHERE no_pos) AS no_position,
       count(*) FILTER (WHERE outside) AS outside,
       count(*) FILTER (WHERE outside) / count(*) AS share_outside
FROM flags GROUP BY day"""

ANTENNA_HOURLY_LOAD_TAIL = """
SELECT day, hour, lat, lon, count(*) AS pings, count(DISTINCT device_id) AS devices
FROM pings WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL"""

SCHEMA_VALIDATION_TAIL = """,
bad AS (SELECT count(*) AS n FROM timed WHERE ts IS NULL)
SELECT 'xdr_events' AS table_name, 'header_line' AS rule,
       (SELECT count(*) FROM xdr_events WHERE fecha = 'fecha') AS violations
UNION ALL SELECT 'xdr_events', 'bad_time', (SELECT n FROM bad)
UNION ALL SELECT 'xdr_events', 'null_position',
       (SELECT count(*) FROM xdr_events WHERE (lat IS NULL OR lon IS NULL))
UNION ALL SELECT 'device_ids', 'duplicate_key',
       (SELECT count(*) - count(DISTINCT old_device_id_str) FROM device_ids)
UNION ALL SELECT 'residences', 'unknown_home', (SELECT count(*) FROM residences WHERE home = -1)
UNION ALL SELECT 'residences', 'null_home', (SELECT count(*) FROM residences WHERE home IS NULL)
UNION ALL SELECT 'residences', 'repeated_pair',
       (SELECT count(*) - count(DISTINCT {'i': ID, 'm': month}) FROM residences)
UNION ALL SELECT 'antenna_scores', 'null_score', (SELECT count(*) FROM antenna_scores WHERE valor IS NULL)"""


def _with(ctes: str, tail: str) -> str:
    return "WITH " + ctes + tail


def _pings_ctes(all_days: bool = False) -> str:
    from mobiflow.operators.pings import PINGS_CTES
    return PINGS_CTES.replace("AND c.day_type = 'week'", "") if all_days else PINGS_CTES


def _groups_ctes() -> str:
    from mobiflow.operators.groups import GROUPS_CTES
    return GROUPS_CTES


GROUP_SIZES_SQL = _with(_groups_ctes(), GROUP_SIZES_TAIL)
GROUP_CHURN_SQL = _with(_groups_ctes(), GROUP_CHURN_TAIL)
LATE_EVENTS_SQL = _with(_pings_ctes(), LATE_EVENTS_TAIL)
OUT_OF_BOUNDS_SQL = _with(_pings_ctes(), OUT_OF_BOUNDS_TAIL)
ANTENNA_HOURLY_LOAD_SQL = _with(_pings_ctes(), ANTENNA_HOURLY_LOAD_TAIL)
SCHEMA_VALIDATION_SQL = _with(_pings_ctes(), SCHEMA_VALIDATION_TAIL)
HOURLY_ACTIVE_DEVICES_SQL = _with(_pings_ctes(all_days=True), """
SELECT p.day, p.hour, c.day_type, count(DISTINCT p.device_id) AS devices, count(*) AS pings
FROM pings p JOIN cal c ON c.study_date = p.day GROUP BY ALL""")
