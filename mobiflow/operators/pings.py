"""Raw event lines to typed, device-mapped pings.

A ping keeps the file day that delivered it (late lines stay with their
file's day), the event time, its hour, and the antenna position as read.
``(src_file, line_no)`` identify a line and break ties between events of the
same second, in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.functions import event_time as et


def non_header(events: DataFrame) -> DataFrame:
    """Event lines without the header lines some files begin with (a filter the scan can push down)."""
    return events.filter(F.col("fecha").isNull() | (F.col("fecha") != et.HEADER_MARK))


def select_study_days(events: DataFrame, calendar: DataFrame, day_type: str = "week") -> DataFrame:
    """Lines of files whose day is a study day of ``day_type``, tagged with month and date.

    The calendar is a dimension of at most a few hundred days, so it is
    broadcast; the event side is never shuffled for this join.
    """
    days = (calendar.filter(F.col("day_type") == day_type)
            .select(F.col("day_code").alias("_day_code"), "month", "study_date"))
    return (events.withColumn("_day_code", et.file_day_code(F.col("src_file")))
            .join(F.broadcast(days), "_day_code")
            .drop("_day_code"))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``ts`` (no zone) and ``hour``; lines without a valid date-time are dropped.

    Use :func:`quarantine_bad_events` to keep the dropped lines with a reason.
    """
    return (events.withColumn("ts", et.event_ts(F.col("fecha"), F.col("hora")))
            .filter(F.col("ts").isNotNull())
            .withColumn("hour", F.hour("ts")))


def quarantine_bad_events(events: DataFrame) -> DataFrame:
    """Non-header lines whose date-time cannot be parsed, with the first failing reason."""
    return (non_header(events)
            .withColumn("reason", et.invalid_reason(F.col("fecha"), F.col("hora")))
            .filter(F.col("reason").isNotNull())
            .select("src_file", "line_no", "fecha", "hora", "reason"))


def remap_device_ids(events: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace the device key by its integer id (exact match; a key with two ids gives two rows).

    The id map grows with devices, so the join is left to the planner: a
    shuffle join with adaptive skew splitting for hot keys such as network
    probes, or a broadcast when the measured map is small.
    """
    ids = id_map.select(F.col("old_device_id_str").alias("device_id_str"), "device_id")
    return events.join(ids, "device_id_str")


def parse_raw_events(events: DataFrame) -> DataFrame:
    """Every valid non-header line, all days kept: file day, event time and order."""
    return (with_event_time(non_header(events))
            .select("src_file", "line_no",
                    et.file_day(F.col("src_file")).alias("file_day"),
                    "ts", F.col("device_id_str").alias("device_key"), "lat", "lon"))


def study_lines(events: DataFrame, calendar: DataFrame, day_type: str = "week") -> DataFrame:
    """Valid lines of study days, still keyed by device key: month, day, device_id_str, ts, src_file,
    line_no, hour, lat, lon."""
    lines = select_study_days(non_header(events.select(
        "src_file", "line_no", "fecha", "hora", "device_id_str", "lat", "lon")), calendar, day_type)
    return (with_event_time(lines)
            .select("month", F.col("study_date").alias("day"), "device_id_str", "ts",
                    "src_file", "line_no", "hour", "lat", "lon"))


def build_pings(events: DataFrame, id_map: DataFrame, calendar: DataFrame, day_type: str = "week") -> DataFrame:
    """Pings of study days: month, day, device_id, ts, src_file, line_no, hour, lat, lon."""
    return (remap_device_ids(study_lines(events, calendar, day_type), id_map)
            .select("month", "day", "device_id", "ts", "src_file", "line_no", "hour", "lat", "lon"))


def order_within_hour(ts: Column, src_file: Column, line_no: Column) -> Column:
    """One number that orders the pings of a file day and event hour by second, file name and line.

    A fixed-width key lets Spark reduce raw lines in hash tables; a struct of
    the three columns would make it sort them all.  Files of a day follow one
    another by name as text, so ``_10`` comes before ``_2``: the digits are read
    in base 11, where a missing digit comes before 0.  The number has room for six
    digits and a billion lines a file.  A file without a number comes first, and
    a missing line number before line 0.
    """
    second = (F.minute(ts) * 60 + F.second(ts)).cast("long")
    digits = F.rpad(F.regexp_extract(src_file, r"new_geo_data_[0-9]{4}_([0-9]{1,6})", 1), 6, " ")
    file = F.coalesce(F.conv(F.translate(digits, " 0123456789", "0123456789a"), 11, 10).cast("long"), F.lit(0))
    return second * 2**51 + file * 2**30 + F.coalesce(line_no + 1, F.lit(0))


# Independent statements in DuckDB SQL over tables registered under their own names.
# They restate what the operators above return, by other means, and serve as tests.

# Common table expressions: weekday study-day pings ('week' may be replaced by 'weekend').
PINGS_CTES = r"""
cal AS (SELECT day_code, month, study_date, day_type FROM study_calendar),
raw_lines AS (
  SELECT e.*, regexp_extract(e.src_file, 'new_geo_data_([0-9]{4})', 1) AS day_code
  FROM xdr_events e WHERE e.fecha IS DISTINCT FROM 'fecha'),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(hora, '[0-9]{1,6}') AND regexp_full_match(fecha, '[0-9]{6}')
                      AND substr(lpad(hora, 6, '0'), 5, 2) < '60'
                 THEN try_strptime(fecha || lpad(hora, 6, '0'), '%y%m%d%H%M%S') END AS ts
  FROM raw_lines),
pings AS (
  SELECT c.month, c.study_date AS day, m.device_id, t.ts, t.src_file, t.line_no,
         CAST(hour(t.ts) AS INTEGER) AS hour, t.lat, t.lon
  FROM timed t
  JOIN cal c ON c.day_code = t.day_code AND c.day_type = 'week'
  JOIN device_ids m ON m.old_device_id_str = t.device_id_str
  WHERE t.ts IS NOT NULL)
"""

# Weekday pings.
STUDY_PINGS_SQL = "WITH " + PINGS_CTES + "SELECT * FROM pings"

# Every valid non-header line with its file day.
PARSED_EVENTS_SQL = "WITH " + PINGS_CTES + r"""
SELECT src_file, line_no,
       make_date(2015, CAST(substr(day_code, 1, 2) AS INTEGER), CAST(substr(day_code, 3, 2) AS INTEGER)) AS file_day,
       ts, device_id_str AS device_key, lat, lon
FROM timed WHERE ts IS NOT NULL"""

# Lines whose date-time cannot be parsed, with the first failing reason.
BAD_EVENTS_SQL = r"""
WITH l AS (SELECT src_file, line_no, fecha, hora FROM xdr_events WHERE fecha IS DISTINCT FROM 'fecha'),
r AS (
  SELECT *, CASE
    WHEN hora IS NULL OR hora = '' THEN 'missing_time'
    WHEN NOT regexp_full_match(hora, '[0-9]{1,6}') THEN 'bad_time'
    WHEN fecha IS NULL OR NOT regexp_full_match(fecha, '[0-9]{6}')
         OR try_strptime(fecha, '%y%m%d') IS NULL THEN 'bad_date'
    WHEN substr(lpad(hora, 6, '0'), 5, 2) >= '60'
         OR try_strptime(fecha || lpad(hora, 6, '0'), '%y%m%d%H%M%S') IS NULL THEN 'invalid_time'
  END AS reason FROM l)
SELECT * FROM r WHERE reason IS NOT NULL"""

# Event time and hour of every valid non-header line.
EVENT_TIME_SQL = "WITH " + PINGS_CTES + """
SELECT src_file, line_no, ts, CAST(hour(ts) AS INTEGER) AS hour FROM timed WHERE ts IS NOT NULL"""

# Lines (headers included) of weekday study files, with month and date.
STUDY_DAY_LINES_SQL = r"""
SELECT e.src_file, e.line_no, c.month, c.study_date
FROM xdr_events e JOIN study_calendar c
  ON c.day_code = regexp_extract(e.src_file, 'new_geo_data_([0-9]{4})', 1) AND c.day_type = 'week'"""

# Non-header lines with their integer device ids.
REMAPPED_LINES_SQL = """
SELECT e.src_file, e.line_no, m.device_id
FROM xdr_events e JOIN device_ids m ON m.old_device_id_str = e.device_id_str
WHERE e.fecha IS DISTINCT FROM 'fecha'"""

# Last ping of each device-day-hour.
LAST_PING_PER_HOUR_SQL = "WITH " + PINGS_CTES + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, device_id, hour
                                        ORDER BY ts DESC, src_file DESC, line_no DESC) AS rn FROM pings)
SELECT day, device_id, hour, lat, lon FROM ranked WHERE rn = 1"""
