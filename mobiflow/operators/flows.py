"""Trajectories and groups to origin-destination flows.

Window ``(s, e)`` compares slot ``s`` with slot ``e + 1`` and nothing in
between.  A device-day moves in a window when the two positions differ
(exact comparison) and both lie strictly inside the study area.  Counts are
device-days; windows overlap and are never summed together.

For all 300 windows at once, a grouped trajectory is a few movements between
stays, each with the block of windows in which it shows
(:func:`movement_blocks`).  Blocks are shuffled, and their windows are listed
and summed where they arrive.  Trajectories with fewer than two distinct
in-bounds positions are dropped before the group join, so they are never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.config import DEFAULT_BOUNDS, HOURS, Bounds
from mobiflow.functions.geo import inside
from mobiflow.schemas import OD_KEYS, WINDOW_KEYS

BLOCK = ["first_start", "last_start", "first_end", "last_end"]  # limits of a block of hour windows
ENDS = OD_KEYS[:4]

def _grouped(traj: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    """Join trajectories to the groups of their month; repeated group rows multiply."""
    g = groups.select("month", "device_id", F.col(group_col).cast("int").alias("grp"))
    return traj.join(g, ["month", "device_id"])


def od_endpoints(traj: DataFrame, groups: DataFrame, start_hour: int = 6, end_hour: int = 14,
                 group_col: str = "quartile") -> DataFrame:
    """day, device_id, grp, origin = slot start_hour, destination = slot end_hour + 1."""
    _check_window(start_hour, end_hour)
    o = F.col("slots")[start_hour]
    d = F.col("slots")[end_hour + 1]
    return _grouped(traj, groups, group_col).select(
        "day", "device_id", "grp",
        o["lat"].alias("lat_o"), o["lon"].alias("lon_o"), d["lat"].alias("lat_d"), d["lon"].alias("lon_d"))


def mover_condition(bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    moved = (F.col("lat_o") != F.col("lat_d")) | (F.col("lon_o") != F.col("lon_d"))
    return (F.coalesce(moved, F.lit(False))
            & inside(F.col("lat_o"), F.col("lon_o"), bounds)
            & inside(F.col("lat_d"), F.col("lon_d"), bounds))


def keep_movers_within_bounds(endpoints: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Endpoints that moved and lie strictly inside the study area at both ends."""
    return endpoints.filter(mover_condition(bounds))


def count_flows(movers: DataFrame, keys: list[str]) -> DataFrame:
    """Device-days per key; a null group forms its own row with count 0."""
    return movers.groupBy(*keys).agg(F.count("grp").alias("flow_count"))


def build_od_flows(traj: DataFrame, groups: DataFrame, start_hour: int = 6, end_hour: int = 14,
                   group_col: str = "quartile", bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Flows of one window summed over all trajectories given (the study days)."""
    movers = keep_movers_within_bounds(od_endpoints(traj, groups, start_hour, end_hour, group_col), bounds)
    return (count_flows(movers, OD_KEYS)
            .select(F.lit(start_hour).alias("start_hour"), F.lit(end_hour).alias("end_hour"),
                    *OD_KEYS, "flow_count"))


def _in(p: Column, bounds: Bounds) -> Column:
    return inside(p["lat"], p["lon"], bounds)


def movement_blocks(traj: DataFrame, groups: DataFrame, group_col: str = "quartile",
                    bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Movements of every grouped trajectory, each with the block of hour windows in which it shows.

    A device that stays at one position for some hours and at another later on
    moves between them in every window from an hour of the first stay to one of
    the second: all ``start_hour`` from ``first_start`` to ``last_start`` with all
    ``end_hour`` from ``first_end`` to ``last_end``.  :func:`each_window` lists them.
    """
    slots = F.col("slots")
    movable = traj.filter(F.size(F.array_distinct(F.filter(slots, lambda p: _in(p, bounds)))) >= 2)
    begins = F.filter(F.sequence(F.lit(0), F.lit(HOURS)), lambda h: ~F.get(slots, h - 1).eqNullSafe(F.get(slots, h)))
    stays = F.transform("begins", lambda h, i: F.struct(
        h.alias("first"), (F.coalesce(F.get("begins", i + 1), F.lit(HOURS + 1)) - 1).alias("last"),
        F.get(slots, h)["lat"].alias("lat"), F.get(slots, h)["lon"].alias("lon")))
    kept = ["month", "day", "device_id", "grp"]
    stayed = (_grouped(movable, groups, group_col).select(*kept, "slots", begins.alias("begins"))
              .select(*kept, F.filter(stays, lambda p: _in(p, bounds)).alias("stays")))
    o, d = F.col("o"), F.col("d")
    later = F.filter("stays", lambda p: (p["first"] > o["first"]) & ((p["lat"] != o["lat"]) | (p["lon"] != o["lon"])))
    # Outer, because explode() alone has the stays worked out twice: once more to skip empty lists.
    origins = stayed.select(*kept, "stays", F.explode_outer("stays").alias("o"))
    ends = origins.select(*kept, "o", F.explode_outer(later).alias("d")).where("d is not null")
    return ends.select(
        *kept, o["first"].alias("first_start"), o["last"].alias("last_start"),
        (d["first"] - 1).alias("first_end"), (d["last"] - 1).alias("last_end"),
        o["lat"].alias("lat_o"), o["lon"].alias("lon_o"), d["lat"].alias("lat_d"), d["lon"].alias("lon_d"))


def each_start(blocks: DataFrame) -> DataFrame:
    """A row for every ``start_hour`` of each block."""
    return blocks.select("*", F.explode(F.sequence("first_start", "last_start")).alias("start_hour")).drop("first_start", "last_start")


def each_band(blocks: DataFrame, hours: int = 4) -> DataFrame:
    """Blocks cut at every ``hours`` start hours, with the number of their ``band``.

    A few of these pieces hold the start hours of a block, so they take less
    room between machines than the rows of :func:`each_start`.
    """
    band, first = F.col("band"), F.col("band") * hours
    pieces = blocks.select("*", F.explode(F.sequence(F.floor(F.col("first_start") / hours).cast("int"),
                                                     F.floor(F.col("last_start") / hours).cast("int"))).alias("band"))
    limits = {"first_start": F.greatest("first_start", first), "last_start": F.least("last_start", first + (hours - 1))}
    return pieces.select(band, *[limits.get(c, F.col(c)).alias(c) for c in blocks.columns])


def each_end(starts: DataFrame) -> DataFrame:
    """A row for every ``end_hour`` of the rows of :func:`each_start`."""
    return starts.select("*", F.explode(F.sequence("first_end", "last_end")).alias("end_hour")).drop("first_end", "last_end")


def each_window(blocks: DataFrame) -> DataFrame:
    """A row for every hour window of each block, with ``start_hour`` and ``end_hour`` in place of the block's limits."""
    return each_end(each_start(blocks))


def summed_windows(starts: DataFrame, keys: list[str]) -> DataFrame:
    """``flow_count`` of the rows of :func:`each_start`, summed by ``keys``, ``start_hour`` and ``end_hour``.

    Each start hour keeps a sum for every end hour, so a row is looked up once
    and not once for each of its windows.  End hours that no row covers stay null.
    """
    count, by = F.col("flow_count"), [*keys, "start_hour"]
    sums = [F.sum(F.when((F.col("first_end") <= h) & (F.col("last_end") >= h), count)).alias(f"end_{h}") for h in range(HOURS)]
    found = starts.groupBy(*by).agg(*sums)
    # Outer, as explode() alone would have the list made a second time, to skip empty ones.
    ends = F.posexplode_outer(F.array(*[F.col(f"end_{h}") for h in range(HOURS)])).alias("end_hour", "flow_count")
    return found.select(*by, ends).where("flow_count is not null")


def as_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` as they are if they have blocks, else each hour window as a block of its own."""
    if "first_start" in rows.columns:
        return rows
    limits = [F.col(hour).alias(limit) for limit, hour in zip(BLOCK, ("start_hour", "start_hour", "end_hour", "end_hour"), strict=True)]
    return rows.select("*", *limits).drop(*WINDOW_KEYS)


def together(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """All blocks with equal ``keys`` in one task, so that their windows can be listed and summed there.

    A block has dozens of windows, so it is blocks that are sent between
    machines.  As their windows take far more room than they do, there are
    several times as many tasks as usual.
    """
    return blocks.repartition(8 * _usual_tasks(blocks), *keys)


def together_in_folders(blocks: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """As :func:`together`, and each value of ``folder`` in few tasks, so that a table partitioned by it gets few files.

    Sums must be made by ``part``, ``folder`` and ``keys``; ``part`` follows from ``keys``.
    """
    parts = F.lit(1 + _usual_tasks(blocks) // 12)
    return together(blocks.withColumn("part", F.pmod(F.hash(*keys), parts)), [folder, "part"])


def _usual_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def window_endpoints_all(traj: DataFrame, groups: DataFrame, group_col: str = "quartile",
                         bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Every (trajectory, group row, window) in which the device-day moved inside the area."""
    return movers_of(movement_blocks(traj, groups, group_col, bounds))


def movers_of(blocks: DataFrame) -> DataFrame:
    return each_window(blocks).select(*WINDOW_KEYS, "day", "device_id", "grp", *ENDS)


def daily_od_flows(traj: DataFrame, groups: DataFrame, group_col: str = "quartile",
                   bounds: Bounds = DEFAULT_BOUNDS, in_folders: bool = False, by_block: bool = False) -> DataFrame:
    """All-window flows per study day, each day with its own month's groups.

    ``in_folders`` places the rows for a table partitioned by day, else for sums over days.
    With ``by_block`` flows are left as blocks of hour windows, which take a few
    percent of the rows, for sums that list the windows once the days are added up.
    """
    blocks, keys = movement_blocks(traj, groups, group_col, bounds).drop("device_id"), ["month", "day", *WINDOW_KEYS, *OD_KEYS]
    if in_folders:
        return count_flows(each_window(together_in_folders(blocks, "day", OD_KEYS)), ["part", *keys]).drop("part")
    if by_block:
        return count_flows(together(blocks, OD_KEYS), ["month", "day", *BLOCK, *OD_KEYS])
    return count_flows(each_window(together(blocks, OD_KEYS)), keys)


def study_od_flows(traj: DataFrame, groups: DataFrame, group_col: str = "quartile",
                   bounds: Bounds = DEFAULT_BOUNDS, in_folders: bool = False, by_block: bool = False) -> DataFrame:
    """All-window flows summed over every trajectory given (device-days).

    ``in_folders`` places the rows for a table partitioned by window.  With
    ``by_block`` flows are left as blocks of hour windows.
    """
    blocks = movement_blocks(traj, groups, group_col, bounds).select(*BLOCK, *OD_KEYS)
    if by_block:
        return count_flows(blocks, [*BLOCK, *OD_KEYS])
    counted = blocks.withColumn("flow_count", F.col("grp").isNotNull().cast("long"))
    if in_folders:
        return _placed_by_window(counted)
    return summed_windows(each_start(together(counted, OD_KEYS)), OD_KEYS).select(*WINDOW_KEYS, *OD_KEYS, "flow_count")


def daily_blocks(traj: DataFrame, groups: DataFrame, group_col: str = "quartile",
                 bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Daily flows by blocks of hour windows: a few percent of the rows of :func:`daily_od_flows`, which hold the same.

    ``moves`` counts device-days with and without a group.
    """
    return (movement_blocks(traj, groups, group_col, bounds).groupBy("month", "day", *BLOCK, *OD_KEYS)
            .agg(F.count("grp").alias("flow_count"), F.count(F.lit(1)).alias("moves")))


def monthly_from_daily(daily: DataFrame, in_folders: bool = False) -> DataFrame:
    """Flows per month from daily flows of single windows or of blocks.

    ``in_folders`` places the rows for a table partitioned by month.
    """
    return _summed(daily, ["month", *WINDOW_KEYS, *OD_KEYS], "month", in_folders)


def study_from_daily(daily: DataFrame, in_folders: bool = False) -> DataFrame:
    """Flows over all days from daily flows of single windows or of blocks.

    Those of blocks are placed for a table partitioned by window, those of single
    windows only with ``in_folders``.
    """
    return _summed(daily, [*WINDOW_KEYS, *OD_KEYS], "start_hour", in_folders)


def _summed(daily: DataFrame, keys: list[str], folder: str, in_folders: bool = False) -> DataFrame:
    total = F.sum("flow_count").cast("long").alias("flow_count")
    if "first_start" not in daily.columns:
        if not in_folders:
            return daily.groupBy(*keys).agg(total)
        placed = together_in_folders(daily.select(*keys, "flow_count"), folder, OD_KEYS)
        return placed.groupBy("part", *keys).agg(total).drop("part")
    kept = [k for k in keys if k not in WINDOW_KEYS]
    blocks = daily.groupBy(*BLOCK, *kept).agg(total)
    if folder == "start_hour":
        return _placed_by_window(blocks)
    if in_folders:
        blocks, kept = together_in_folders(blocks, folder, OD_KEYS), ["part", *kept]
    return summed_windows(each_start(blocks), kept).select(*keys, "flow_count")


def _placed_by_window(blocks: DataFrame) -> DataFrame:
    """Flows of every hour window from blocks with ``flow_count``, placed for a table partitioned by window."""
    bands = together_in_folders(each_band(blocks), "band", OD_KEYS)
    return summed_windows(each_start(bands), ["part", "band", *OD_KEYS]).select(*WINDOW_KEYS, *OD_KEYS, "flow_count")


def rollup_flows(daily: DataFrame) -> DataFrame:
    """Month and study totals of daily flows, of single windows or of blocks, in one aggregation.

    Each row counts for its month and, with a null month, for the study.  Daily
    flows that lie together by position pair and group stay where they are.
    Windows of blocks are listed after the days are added up.
    """
    hours = BLOCK if "first_start" in daily.columns else WINDOW_KEYS
    counted = daily.select(F.explode(F.array(F.lit("month"), F.lit("study"))).alias("level"), F.col("month").alias("of"),
                           *hours, *OD_KEYS, "flow_count")
    totals = (counted.withColumn("month", F.when(F.col("level") == "month", F.col("of")))
              .groupBy("level", "month", *hours, *OD_KEYS).agg(F.sum("flow_count").cast("long").alias("flow_count")))
    if hours == WINDOW_KEYS:
        return totals
    return summed_windows(each_start(totals), ["level", "month", *OD_KEYS]).select("level", "month", *WINDOW_KEYS, *OD_KEYS, "flow_count")


def distinct_device_flows(movers: DataFrame) -> DataFrame:
    """Distinct devices and device-days per window and point pair, any group, from movers by block or window."""
    keys = [*WINDOW_KEYS, *ENDS]
    days = (each_window(together(as_blocks(movers).select(*BLOCK, *ENDS, "day", "device_id"), ENDS))
            .groupBy(*keys, "device_id").agg(F.count_distinct("day").alias("days")))
    return days.groupBy(*keys).agg(F.count("device_id").alias("devices"), F.sum("days").alias("device_days"))


def group_mobility_rate(traj: DataFrame, groups: DataFrame, group_col: str = "quartile",
                        bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Share of grouped device-days of each group that moved, for every window.

    The denominator does not depend on the window, so it is counted once per
    group and joined to the per-window mover counts (a table bounded by
    300 windows times the groups).
    """
    grouped = _grouped(traj, groups, group_col).filter(F.col("grp").isNotNull())
    days = grouped.groupBy("grp").agg(F.count(F.lit(1)).alias("device_days"))
    blocks = movement_blocks(traj, groups, group_col, bounds).filter(F.col("grp").isNotNull())
    movers = (each_window(blocks.groupBy(*BLOCK, "grp").agg(F.count(F.lit(1)).alias("n")))
              .groupBy(*WINDOW_KEYS, "grp").agg(F.sum("n").alias("movers")))
    frame = (days.select("grp", "device_days",
                         F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("start_hour"))
             .select("grp", "device_days", "start_hour",
                     F.explode(F.sequence("start_hour", F.lit(HOURS - 1))).alias("end_hour")))
    out = frame.join(movers, [*WINDOW_KEYS, "grp"], "left")
    return out.select(*WINDOW_KEYS, "grp", "device_days",
                      F.coalesce(F.col("movers"), F.lit(0)).cast("long").alias("movers"),
                      F.try_divide(F.coalesce(F.col("movers"), F.lit(0)), F.col("device_days")).alias("rate"))


def _check_window(start_hour: int, end_hour: int) -> None:
    if not 0 <= start_hour <= end_hour <= HOURS - 1:
        raise ValueError(f"need 0 <= start_hour <= end_hour <= 23, got ({start_hour}, {end_hour})")


# Independent statements in DuckDB SQL (tests).  FLOWS_CTES extends the ping, group and
# trajectory CTEs with every window's endpoints (a full window grid) and the movers.
FLOWS_CTES = """,
grouped AS (
  SELECT t.month, t.day, t.device_id, t.slots, g.quartile AS grp
  FROM trajectories t JOIN groups g USING (month, device_id)),
window_grid AS (
  SELECT CAST(s AS INTEGER) AS start_hour, CAST(e AS INTEGER) AS end_hour
  FROM range(24) a(s) JOIN range(24) b(e) ON e >= s),
ends AS (
  SELECT w.start_hour, w.end_hour, g.month, g.day, g.device_id, g.grp,
         g.slots[w.start_hour + 1].lat AS lat_o, g.slots[w.start_hour + 1].lon AS lon_o,
         g.slots[w.end_hour + 2].lat AS lat_d, g.slots[w.end_hour + 2].lon AS lon_d
  FROM grouped g JOIN window_grid w ON TRUE),
movers AS (
  SELECT * FROM ends
  WHERE (lat_o <> lat_d OR lon_o <> lon_d)
    AND lat_o > -33.96 AND lat_o < -33.2 AND lon_o > -71.0 AND lon_o < -70.3
    AND lat_d > -33.96 AND lat_d < -33.2 AND lon_d > -71.0 AND lon_d < -70.3)
"""

# Tails completing a WITH clause that ends with FLOWS_CTES.
ONE_WINDOW_FLOWS_TAIL = """
SELECT start_hour, end_hour, lat_o, lon_o, lat_d, lon_d, grp, count(grp) AS flow_count
FROM movers WHERE start_hour = 6 AND end_hour = 14 GROUP BY ALL"""

ONE_WINDOW_ENDPOINTS_TAIL = """
SELECT day, device_id, grp, lat_o, lon_o, lat_d, lon_d FROM ends WHERE start_hour = 6 AND end_hour = 14"""

ONE_WINDOW_MOVERS_TAIL = """
SELECT day, device_id, grp, lat_o, lon_o, lat_d, lon_d FROM movers WHERE start_hour = 6 AND end_hour = 14"""

ALL_WINDOW_MOVERS_TAIL = """
SELECT start_hour, end_hour, day, device_id, grp, lat_o, lon_o, lat_d, lon_d FROM movers"""

STUDY_FLOWS_TAIL = """
SELECT start_hour, end_hour, lat_o, lon_o, lat_d, lon_d, grp, count(grp) AS flow_count FROM movers GROUP BY ALL"""

DAILY_FLOWS_TAIL = """
SELECT month, day, start_hour, end_hour, lat_o, lon_o, lat_d, lon_d, grp, count(grp) AS flow_count
FROM movers GROUP BY ALL"""

MONTHLY_FLOWS_TAIL = """
SELECT month, start_hour, end_hour, lat_o, lon_o, lat_d, lon_d, grp, count(grp) AS flow_count
FROM movers GROUP BY ALL"""

ROLLUP_FLOWS_TAIL = """
SELECT 'month' AS level, month, start_hour, end_hour, lat_o, lon_o, lat_d, lon_d, grp, count(grp) AS flow_count
FROM movers GROUP BY ALL
UNION ALL
SELECT 'study' AS level, CAST(NULL AS INTEGER) AS month, start_hour, end_hour, lat_o, lon_o, lat_d, lon_d, grp,
       count(grp) AS flow_count
FROM movers GROUP BY ALL"""

DISTINCT_DEVICE_FLOWS_TAIL = """
SELECT start_hour, end_hour, lat_o, lon_o, lat_d, lon_d, count(DISTINCT device_id) AS devices,
       count(DISTINCT {'d': day, 'i': device_id}) AS device_days
FROM movers GROUP BY ALL"""

GROUP_MOBILITY_RATE_TAIL = """,
days AS (SELECT grp, count(*) AS device_days FROM grouped WHERE grp IS NOT NULL GROUP BY grp),
moved AS (SELECT start_hour, end_hour, grp, count(*) AS movers FROM movers WHERE grp IS NOT NULL GROUP BY ALL)
SELECT w.start_hour, w.end_hour, d.grp, d.device_days, coalesce(m.movers, 0) AS movers,
       coalesce(m.movers, 0) / d.device_days AS rate
FROM window_grid w JOIN days d ON TRUE
LEFT JOIN moved m ON m.start_hour = w.start_hour AND m.end_hour = w.end_hour AND m.grp = d.grp"""


def _flows_sql(tail: str, day_type: str = "week") -> str:
    from mobiflow.operators.groups import GROUPS_CTES
    from mobiflow.operators.pings import PINGS_CTES
    from mobiflow.operators.trajectories import TRAJECTORIES_CTES
    pings = PINGS_CTES.replace("c.day_type = 'week'", f"c.day_type = '{day_type}'")
    return "WITH " + pings + "," + GROUPS_CTES + TRAJECTORIES_CTES + FLOWS_CTES + tail


ONE_WINDOW_FLOWS_SQL = _flows_sql(ONE_WINDOW_FLOWS_TAIL)
ONE_WINDOW_ENDPOINTS_SQL = _flows_sql(ONE_WINDOW_ENDPOINTS_TAIL)
ONE_WINDOW_MOVERS_SQL = _flows_sql(ONE_WINDOW_MOVERS_TAIL)
ALL_WINDOW_MOVERS_SQL = _flows_sql(ALL_WINDOW_MOVERS_TAIL)
STUDY_FLOWS_SQL = _flows_sql(STUDY_FLOWS_TAIL)
WEEKEND_STUDY_FLOWS_SQL = _flows_sql(STUDY_FLOWS_TAIL, "weekend")
DAILY_FLOWS_SQL = _flows_sql(DAILY_FLOWS_TAIL)
MONTHLY_FLOWS_SQL = _flows_sql(MONTHLY_FLOWS_TAIL)
ROLLUP_FLOWS_SQL = _flows_sql(ROLLUP_FLOWS_TAIL)
DISTINCT_DEVICE_FLOWS_SQL = _flows_sql(DISTINCT_DEVICE_FLOWS_TAIL)
GROUP_MOBILITY_RATE_SQL = _flows_sql(GROUP_MOBILITY_RATE_TAIL)
