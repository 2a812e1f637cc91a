"""Point flows to zone flows: zoning, distances between zone centres and shares.

Zoning goes through a point-to-zone table ``(lat, lon, res, zone,
centre_lat, centre_lon)`` built for the distinct end points only, so the
costly cell arithmetic never runs per flow row.  Any provider can build the
table: the global hexagon cells of :mod:`mobiflow.functions.h3cells`, the
planar grid of :mod:`mobiflow.functions.hexgrid`, or a user's own lookup.
Flows are joined to it twice (origin, destination) as blocks of hour windows,
and summed per zone pair, group, window and resolution.  Totals per window and resolution are small tables (bounded by 300
windows x resolutions x groups), aggregated once and broadcast back.

The jobs build the point-to-zone table from the distinct in-bounds positions
of the event lines (:func:`event_points`), which include every flow end
point.  That is a two-column scan with the bounds pushed down, so the flows
are consumed once and need not be materialised to be read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.config import DEFAULT_BOUNDS, DEFAULT_RESOLUTIONS, Bounds
from mobiflow.functions import h3cells, hexgrid
from mobiflow.functions.geo import inside, with_geodesic_km
from mobiflow.operators.flows import BLOCK, as_blocks, each_band, each_start, each_window, summed_windows, together
from mobiflow.operators.positions import positions_within
from mobiflow.schemas import OD_KEYS, WINDOW_KEYS
from mobiflow.session import materialize, stored

ZONE_FLOW_COLUMNS = [*WINDOW_KEYS, "res", "zone_o", "zone_d", "grp", "flow_count",
                     "distance_km", "norm_total", "norm_group"]

BLOCKS_PER_TASK = 32_768  # blocks of zone flows; each has a dozen rows or so once its hour windows are listed


def endpoint_points(flows: DataFrame) -> DataFrame:
    """Distinct (lat, lon) used as origin or destination."""
    o = flows.select(F.col("lat_o").alias("lat"), F.col("lon_o").alias("lon"))
    d = flows.select(F.col("lat_d").alias("lat"), F.col("lon_d").alias("lon"))
    return o.unionByName(d).distinct()


def event_points(events: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Distinct positions of event lines strictly inside the study area.

    Pings keep the position of their event line, and flows keep only ends
    inside the area, so every flow end point is one of these.  Positions are
    antenna sites: their number follows the antenna network, not the events.
    """
    return events.select("lat", "lon").filter(inside(F.col("lat"), F.col("lon"), bounds)).distinct()


def hex_zone_table(points: DataFrame, resolutions=DEFAULT_RESOLUTIONS) -> DataFrame:
    """Planar hexagon cell and centre of each point at each resolution."""
    res = F.col("res")
    cell = hexgrid.hex_cell(F.col("lat"), F.col("lon"), res)
    with_res = points.select("lat", "lon", F.explode(F.array(*[F.lit(r) for r in resolutions])).alias("res"))
    located = with_res.select("lat", "lon", "res", cell.alias("cell"))
    c_lat, c_lon = hexgrid.cell_centre(res, F.col("cell"))
    return located.select("lat", "lon", F.col("res").cast("int").alias("res"),
                          hexgrid.cell_id(res, F.col("cell")).alias("zone"),
                          c_lat.alias("centre_lat"), c_lon.alias("centre_lon"))


def antenna_points(scores: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Distinct antenna positions strictly inside the study area."""
    return (scores.select("lat", "lon").filter(inside(F.col("lat"), F.col("lon"), bounds)).distinct())


def assign_hex_zones(scores: DataFrame, bounds: Bounds = DEFAULT_BOUNDS,
                     resolutions=DEFAULT_RESOLUTIONS) -> DataFrame:
    """Planar hexagon cell of every in-bounds antenna position at each resolution."""
    return hex_zone_table(antenna_points(scores, bounds), resolutions)


def numbered_zones(zone_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The zones of a point-to-zone table with a number each, and the points with their zone's number.

    Columns: ``id, res, zone, centre_lat, centre_lon`` and ``lat, lon, res, id``.
    A zone given with several centres has the smallest one.  Numbers rise with
    the zones' names within a resolution, so that rows can be sorted by them.
    """
    zone_table = materialize(zone_table)
    zones = zone_table.groupBy("res", "zone").agg(F.min(F.struct("centre_lat", "centre_lon")).alias("centre"))
    zones = stored(zones.orderBy("res", "zone").select(F.monotonically_increasing_id().alias("id"), "res", "zone", "centre.*"), "zones")
    points = zone_table.select("lat", "lon", "res", "zone").join(zones.select("id", "res", "zone"), ["res", "zone"])
    return zones, stored(points.select("lat", "lon", "res", "id"), "zone-points")


def flow_blocks(flows: DataFrame) -> DataFrame:
    """Flows by blocks of hour windows, from the blocks of ``flows.movement_blocks`` or from flows of single windows."""
    if "flow_count" not in flows.columns:
        flows = flows.withColumn("flow_count", F.col("grp").isNotNull().cast("long"))
    return as_blocks(flows).select(*BLOCK, *OD_KEYS, "flow_count")


def zone_blocks(blocks: DataFrame, points: DataFrame) -> DataFrame:
    """:func:`flow_blocks` with both ends zoned at every resolution of ``points``, summed per pair of zone numbers.

    Columns: block, res, o, d, grp, flow_count.  Ends without a zone drop.
    Only numbers are grouped and shuffled; names are added later.
    """
    o = points.select(F.col("lat").alias("lat_o"), F.col("lon").alias("lon_o"), "res", F.col("id").alias("o"))
    d = points.select(F.col("lat").alias("lat_d"), F.col("lon").alias("lon_d"), "res", F.col("id").alias("d"))
    joined = blocks.join(o, ["lat_o", "lon_o"]).join(d, ["lat_d", "lon_d", "res"])
    return joined.groupBy(*BLOCK, "res", "o", "d", "grp").agg(F.sum("flow_count").alias("flow_count"))


def with_zone_names(pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone pairs with ``zone_o``, ``zone_d`` and both centres in place of the numbers."""
    for end in ("o", "d"):
        pairs = pairs.join(zones.select(
            F.col("id").alias(end), F.col("zone").alias(f"zone_{end}"), F.col("centre_lat").alias(f"clat_{end}"),
            F.col("centre_lon").alias(f"clon_{end}")), end).drop(end)
    return pairs


def with_shares(zoned: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add norm_total (share of the window-resolution total) and norm_group (of its group total).

    Both totals come from one aggregate of the zone blocks by window,
    resolution and group.  Its size does not grow with the data: at most 300
    windows x resolutions x (groups + null) rows.  It is broadcast back, so
    the zone pairs are not shuffled or sorted again, and no task has to hold
    a whole window.  Rows with a null group keep null shares.
    """
    part_keys = [*WINDOW_KEYS, "res"]
    by_block = blocks.groupBy(*BLOCK, "res", "grp").agg(F.sum("flow_count").alias("flow_count"))
    group_totals = each_window(by_block).groupBy(*part_keys, "grp").agg(F.sum("flow_count").alias("_group_total"))
    totals = group_totals.select(
        *[F.col(k).alias(f"_t_{k}") for k in part_keys], F.col("grp").alias("_t_grp"), "_group_total",
        F.sum("_group_total").over(Window.partitionBy(*part_keys)).alias("_total"))
    match = [F.col(k) == F.col(f"_t_{k}") for k in part_keys] + [F.col("grp").eqNullSafe(F.col("_t_grp"))]
    has_grp = F.col("grp").isNotNull()
    return (zoned.join(F.broadcast(totals), match)
            .select(*zoned.columns,
                    F.when(has_grp, F.try_divide(F.col("flow_count"), F.col("_total"))).alias("norm_total"),
                    F.when(has_grp, F.try_divide(F.col("flow_count"), F.col("_group_total"))).alias("norm_group")))


def zone_flows(flows: DataFrame, zone_table: DataFrame, in_folders: bool = False) -> DataFrame:
    """Zone flows with distance between cell centres and both shares.

    ``flows`` are flows of single windows or, which takes far less room, the
    blocks of ``flows.movement_blocks``.  The zoned blocks are stored once, as
    they are read twice: for the totals and for the rows themselves.  Distances
    are computed for blocks, before their windows are listed and summed.

    ``in_folders`` places and sorts the rows for files by resolution and window,
    in the order of distance: tasks hold ranges of (res, band of start hours, distance).
    """
    zones, points = numbered_zones(zone_table)
    # Blocks of one zone pair lie together, so that they compress well here and in the shuffle after.
    blocks = stored(zone_blocks(flow_blocks(flows), points).sortWithinPartitions("res", "o", "d", "grp"), "zone-blocks")
    centres = blocks
    for end in ("o", "d"):
        centres = centres.join(F.broadcast(zones.select(
            F.col("id").alias(end), F.col("centre_lat").alias(f"clat_{end}"), F.col("centre_lon").alias(f"clon_{end}"))), end)
    far = with_geodesic_km(centres, "_centre_km", "clat_o", "clon_o", "clat_d", "clon_d")
    dist = F.when(F.col("o") == F.col("d"), F.lit(0.0)).otherwise(F.col("_centre_km"))
    placed = far.select(*blocks.columns, dist.alias("distance_km"))
    keys = ["res", "o", "d", "grp", "distance_km"]
    if in_folders:
        tasks = 1 + blocks.count() // BLOCKS_PER_TASK
        bands = each_band(placed).repartitionByRange(tasks, "res", "band", "distance_km")
        pairs = summed_windows(each_start(bands), ["band", *keys])
    else:
        pairs = summed_windows(each_start(together(placed, ["res", "o", "d"])), keys)
    for end in ("o", "d"):
        pairs = pairs.join(F.broadcast(zones.select(F.col("id").alias(end), F.col("zone").alias(f"zone_{end}"))), end)
    found = with_shares(pairs, blocks)
    if in_folders:
        found = found.sortWithinPartitions("res", *WINDOW_KEYS, "distance_km", "o", "d", F.col("grp").asc_nulls_last())
    return found.select(*ZONE_FLOW_COLUMNS)


def _zoned_points(flows: DataFrame, points: DataFrame | None):
    """The points to zone and the flows to join: given points, else the flows' own end points.

    Without points the flows are read twice, so they are materialised first.
    """
    if points is not None:
        return flows, points
    flows = materialize(flows)
    return flows, endpoint_points(flows)


def hex_grid_zone_flows(flows: DataFrame, resolutions=DEFAULT_RESOLUTIONS,
                        points: DataFrame | None = None) -> DataFrame:
    """Zone flows on the planar hexagon grid; ``points`` must cover every end point if given."""
    flows, points = _zoned_points(flows, points)
    return zone_flows(flows, hex_zone_table(points, resolutions))


def h3_zone_flows(flows: DataFrame, resolutions=DEFAULT_RESOLUTIONS, points: DataFrame | None = None,
                  in_folders: bool = False) -> DataFrame:
    """Zone flows on global H3 cells; the codec runs once per distinct point and resolution."""
    flows, points = _zoned_points(flows, points)
    return zone_flows(flows, h3cells.h3_zone_table(points, resolutions), in_folders)


def lookup_zone_flows(flows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Zone flows for a user's point-to-zone table (lat, lon, zone, centre_lat, centre_lon[, res])."""
    table = lookup if "res" in lookup.columns else lookup.withColumn("res", F.lit(0))
    table = table.select("lat", "lon", F.col("res").cast("int").alias("res"), "zone", "centre_lat",
                         "centre_lon").distinct()
    return zone_flows(flows, table)


def comuna_lookup(scores: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """A point-to-zone table from the district of each in-bounds antenna.

    District names are trimmed and lower-cased; a district's centre is the
    mean position of its antennas.
    """
    named = (scores.filter(inside(F.col("lat"), F.col("lon"), bounds) & F.col("comuna").isNotNull())
             .select("lat", "lon", F.lower(F.trim(F.col("comuna"))).alias("zone")))
    centres = named.groupBy("zone").agg(F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"))
    return named.distinct().join(centres, "zone").select("lat", "lon", F.lit(0).alias("res"), "zone",
                                                         "centre_lat", "centre_lon")


def zone_flow_totals(zf: DataFrame) -> DataFrame:
    return zf.groupBy(*WINDOW_KEYS, "res").agg(F.sum("flow_count").cast("long").alias("total"))


def zone_group_totals(zf: DataFrame) -> DataFrame:
    """Total per group in each window and resolution, with the group's rank (nulls last)."""
    totals = zf.groupBy(*WINDOW_KEYS, "res", "grp").agg(F.sum("flow_count").cast("long").alias("group_total"))
    w = Window.partitionBy(*WINDOW_KEYS, "res").orderBy(F.col("grp").asc_nulls_last())
    return totals.withColumn("pos", F.row_number().over(w).cast("int"))


def zone_flow_shares(zf: DataFrame) -> DataFrame:
    return zf.select(*WINDOW_KEYS, "res", "zone_o", "zone_d", "grp", "norm_total", "norm_group")


def sorted_zone_flows(zf: DataFrame) -> DataFrame:
    """Zone flows with their 1-based position by distance (ties by zones, then group).

    Positions come from one global range sort (:func:`positions_within`), so a
    window and resolution with many zone pairs is sorted by many tasks.
    """
    order = [F.col("distance_km").asc_nulls_last(), F.col("zone_o").asc_nulls_last(),
             F.col("zone_d").asc_nulls_last(), F.col("grp").asc_nulls_last()]
    cols = ["zone_o", "zone_d", "grp", "flow_count", "distance_km"]
    ranked = positions_within(zf.select(*WINDOW_KEYS, "res", *cols), [*WINDOW_KEYS, "res"], order)
    return ranked.select(*WINDOW_KEYS, "res", F.col("pos").cast("int").alias("pos"), *cols)


def zone_net_flows(zf: DataFrame) -> DataFrame:
    """Net movement per unordered zone pair (zone_a < zone_b), window, resolution and group."""
    a = F.least("zone_o", "zone_d")
    b = F.greatest("zone_o", "zone_d")
    x = zf.filter(F.col("zone_o") != F.col("zone_d")).select(
        *WINDOW_KEYS, "res", "grp", a.alias("zone_a"), b.alias("zone_b"),
        F.when(F.col("zone_o") == a, F.col("flow_count")).otherwise(F.lit(0)).alias("fwd"),
        F.when(F.col("zone_o") == b, F.col("flow_count")).otherwise(F.lit(0)).alias("bwd"))
    out = x.groupBy(*WINDOW_KEYS, "res", "grp", "zone_a", "zone_b").agg(
        F.sum("fwd").cast("long").alias("forward"), F.sum("bwd").cast("long").alias("backward"))
    return out.withColumn("net", F.col("forward") - F.col("backward"))


def zone_in_out_flows(zf: DataFrame) -> DataFrame:
    """Outgoing, incoming and internal flow of each zone per window, resolution and group."""
    same = F.col("zone_o") == F.col("zone_d")
    sides = F.array(
        F.struct(F.col("zone_o").alias("zone"), F.when(~same, F.col("flow_count")).otherwise(0).alias("out_"),
                 F.lit(0).cast("long").alias("in_"), F.when(same, F.col("flow_count")).otherwise(0).alias("int_")),
        F.struct(F.col("zone_d").alias("zone"), F.lit(0).cast("long").alias("out_"),
                 F.when(~same, F.col("flow_count")).otherwise(0).alias("in_"), F.lit(0).cast("long").alias("int_")))
    x = zf.select(*WINDOW_KEYS, "res", "grp", F.inline(sides))
    return x.groupBy(*WINDOW_KEYS, "res", "grp", "zone").agg(
        F.sum("out_").cast("long").alias("outflow"), F.sum("in_").cast("long").alias("inflow"),
        F.sum("int_").cast("long").alias("internal"))


def top_corridors_by_group(zf: DataFrame, res: int = 7, k: int = 10) -> DataFrame:
    """The k busiest zone pairs of each group and window at one resolution.

    The rank filter lets Spark keep only the top rows of each group within
    every task before the shuffle.
    """
    x = zf.filter((F.col("res") == res) & (F.col("zone_o") != F.col("zone_d")) & F.col("grp").isNotNull())
    w = Window.partitionBy(*WINDOW_KEYS, "grp").orderBy(F.col("flow_count").desc(), "zone_o", "zone_d")
    ranked = x.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(*WINDOW_KEYS, "grp", "rank", "zone_o", "zone_d", "flow_count", "distance_km")


def group_distance_profile(flows: DataFrame) -> DataFrame:
    """Flow-weighted mean and largest point-to-point distance of each group per window.

    ``flows`` are flows of single windows or of blocks.  Distances are summed by
    block first; there are few different blocks, so few windows are listed.
    """
    x = with_geodesic_km(as_blocks(flows.filter(F.col("grp").isNotNull())), "_d", "lat_o", "lon_o", "lat_d", "lon_d")
    by_block = x.groupBy(*BLOCK, "grp").agg(F.sum("flow_count").alias("n"), F.sum(F.col("_d") * F.col("flow_count")).alias("km"),
                                            F.max("_d").alias("max_km"))
    return each_window(by_block).groupBy(*WINDOW_KEYS, "grp").agg(
        F.sum("n").cast("long").alias("movers"), F.try_divide(F.sum("km"), F.sum("n")).alias("mean_km"),
        F.max("max_km").alias("max_km"))


def approx_distinct_movers_by_zone(movers: DataFrame, zone_table: DataFrame, res: int = 7) -> DataFrame:
    """Approximate distinct devices per window and zone pair at one resolution, from movers by block or window.

    Most pairs have few devices, so the sketch is one that stays small until a
    group needs its full 4,096 registers (a standard error of 1.6 %).
    """
    table = zone_table.filter(F.col("res") == res).select("lat", "lon", "zone")
    zo = table.select(F.col("lat").alias("lat_o"), F.col("lon").alias("lon_o"), F.col("zone").alias("zone_o"))
    zd = table.select(F.col("lat").alias("lat_d"), F.col("lon").alias("lon_d"), F.col("zone").alias("zone_d"))
    x = as_blocks(movers).join(zo, ["lat_o", "lon_o"]).join(zd, ["lat_d", "lon_d"]).select(*BLOCK, "zone_o", "zone_d", "device_id").distinct()
    return each_window(together(x, ["zone_o", "zone_d"])).groupBy(*WINDOW_KEYS, "zone_o", "zone_d").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("device_id", 12)), F.lit(1)).cast("long").alias("approx_devices"))


def weekday_weekend_comparison(week_flows: DataFrame, weekend_flows: DataFrame, n_week_days,
                               n_weekend_days, res: int = 7, points: DataFrame | None = None) -> DataFrame:
    """Average daily zone flow on weekdays and weekend days per window and zone pair.

    Both flow tables are tagged and aggregated in one pass; no outer join.
    ``points`` must cover every end point if given.
    """
    tagged = (flow_blocks(week_flows).withColumn("_wk", F.lit(1))
              .unionByName(flow_blocks(weekend_flows).withColumn("_wk", F.lit(0))))
    tagged = tagged.filter(F.col("grp").isNotNull()).withColumn("grp", F.col("_wk")).drop("_wk")
    tagged, points = _zoned_points(tagged, points)
    table = hex_zone_table(points, [res])
    zones, numbered = numbered_zones(table)
    zoned = each_window(together(zone_blocks(tagged, numbered), ["o", "d"]))
    agg = zoned.groupBy(*WINDOW_KEYS, "o", "d").agg(
        F.sum(F.when(F.col("grp") == 1, F.col("flow_count")).otherwise(0)).alias("wk"),
        F.sum(F.when(F.col("grp") == 0, F.col("flow_count")).otherwise(0)).alias("we"))
    week_daily = F.col("wk") / F.lit(n_week_days).cast("double")
    weekend_daily = F.col("we") / F.lit(n_weekend_days).cast("double")
    return with_zone_names(agg, zones).select(*WINDOW_KEYS, "zone_o", "zone_d", week_daily.alias("week_daily"),
                      weekend_daily.alias("weekend_daily"), (weekend_daily - week_daily).alias("diff"))


# Independent statements in DuckDB SQL (tests).  They extend a WITH clause that ends with
# the study flows of the flows module and rebuild the planar zones and shares from scratch.

# Planar hexagon cell of each antenna position inside the bounds.
HEX_ZONES_SQL = """
WITH pts AS (
  SELECT DISTINCT lat, lon FROM antenna_scores
  WHERE lat > -33.96 AND lat < -33.2 AND lon > -71.0 AND lon < -70.3),
edges AS (SELECT * FROM (VALUES (5, 9.866228), (6, 3.729085), (7, 1.409462), (8, 0.532727), (9, 0.201352)) e(res, a)),
frac AS (
  SELECT lat, lon, res, a,
         (((lon + 71.0) * 92.639) / sqrt(3.0) - ((lat + 33.96) * 111.195) / 3.0) / a AS qf,
         2.0 * ((lat + 33.96) * 111.195) / (3.0 * a) AS rf
  FROM pts JOIN edges ON TRUE),
rnd AS (SELECT *, floor(qf + 0.5) AS qr, floor(rf + 0.5) AS rr, floor(-qf - rf + 0.5) AS sr FROM frac),
cell AS (
  SELECT *,
    CASE WHEN abs(qr - qf) > abs(rr - rf) AND abs(qr - qf) > abs(sr + qf + rf) THEN -rr - sr ELSE qr END AS q,
    CASE WHEN abs(qr - qf) > abs(rr - rf) AND abs(qr - qf) > abs(sr + qf + rf) THEN rr
         WHEN abs(rr - rf) > abs(sr + qf + rf) THEN -qr - sr ELSE rr END AS r
  FROM rnd)
SELECT lat, lon, CAST(res AS INTEGER) AS res,
       CAST(res AS VARCHAR) || ':' || CAST(CAST(q AS BIGINT) AS VARCHAR) || ':' || CAST(CAST(r AS BIGINT) AS VARCHAR)
         AS zone,
       (1.5 * a * r) / 111.195 - 33.96 AS centre_lat, (a * sqrt(3.0) * (q + r / 2.0)) / 92.639 - 71.0 AS centre_lon
FROM cell"""

# Zone flows on the planar grid: zoning, sums, Lambert distance between centres and shares.
HEX_ZONE_FLOWS_TAIL = """,
study AS (SELECT start_hour, end_hour, lat_o, lon_o, lat_d, lon_d, grp, count(grp) AS flow_count
          FROM movers GROUP BY ALL),
zt AS (""" + HEX_ZONES_SQL.replace("SELECT DISTINCT lat, lon FROM antenna_scores\n  WHERE", """SELECT DISTINCT lat, lon FROM (
    SELECT lat_o AS lat, lon_o AS lon FROM study UNION SELECT lat_d, lon_d FROM study)
  WHERE""").replace("WITH pts AS", "WITH pts2 AS").replace("FROM pts JOIN", "FROM pts2 JOIN") + """),
pairs AS (
  SELECT s.start_hour, s.end_hour, o.res, o.zone AS zone_o, d.zone AS zone_d, s.grp,
         sum(s.flow_count) AS flow_count, any_value(o.centre_lat) AS la1, any_value(o.centre_lon) AS lo1,
         any_value(d.centre_lat) AS la2, any_value(d.centre_lon) AS lo2
  FROM study s JOIN zt o ON o.lat = s.lat_o AND o.lon = s.lon_o
  JOIN zt d ON d.lat = s.lat_d AND d.lon = s.lon_d AND d.res = o.res
  GROUP BY s.start_hour, s.end_hour, o.res, o.zone, d.zone, s.grp),
red AS (
  SELECT *, atan((1 - 1 / 298.257223563) * tan(radians(la1))) AS b1,
            atan((1 - 1 / 298.257223563) * tan(radians(la2))) AS b2, radians(lo2 - lo1) AS dl FROM pairs),
ang AS (
  SELECT *, 2 * asin(sqrt(least(1.0, greatest(0.0,
            pow(sin((b2 - b1) / 2), 2) + cos(b1) * cos(b2) * pow(sin(dl / 2), 2)))))
            AS sg FROM red),
dist AS (
  SELECT *, CASE WHEN zone_o = zone_d OR sg = 0 THEN 0.0 ELSE
    6378.137 * (sg - (1 / 298.257223563) / 2 * (
      (sg - sin(sg)) * pow(sin((b1 + b2) / 2) * cos((b2 - b1) / 2) / cos(sg / 2), 2)
      + (sg + sin(sg)) * pow(cos((b1 + b2) / 2) * sin((b2 - b1) / 2) / sin(sg / 2), 2))) END AS distance_km
  FROM ang)
SELECT start_hour, end_hour, res, zone_o, zone_d, grp, flow_count, distance_km,
       CASE WHEN grp IS NOT NULL THEN flow_count / sum(flow_count) OVER (PARTITION BY start_hour, end_hour, res) END
         AS norm_total,
       CASE WHEN grp IS NOT NULL THEN flow_count / sum(flow_count) OVER (PARTITION BY start_hour, end_hour, res, grp)
       END AS norm_group
FROM dist"""


def _zone_sql(tail: str) -> str:
    from mobiflow.operators.flows import _flows_sql
    return _flows_sql(HEX_ZONE_FLOWS_TAIL.replace("\nSELECT start_hour, end_hour, res, zone_o", ",\nhzf AS (\nSELECT start_hour, end_hour, res, zone_o", 1) + ")\n" + tail)


HEX_GRID_ZONE_FLOWS_SQL = _zone_sql("SELECT * FROM hzf")
ZONE_NET_FLOWS_SQL = _zone_sql("""
SELECT start_hour, end_hour, res, grp, least(zone_o, zone_d) AS zone_a, greatest(zone_o, zone_d) AS zone_b,
       sum(CASE WHEN zone_o < zone_d THEN flow_count ELSE 0 END) AS forward,
       sum(CASE WHEN zone_o > zone_d THEN flow_count ELSE 0 END) AS backward,
       sum(CASE WHEN zone_o < zone_d THEN flow_count ELSE -flow_count END) AS net
FROM hzf WHERE zone_o <> zone_d GROUP BY ALL""")
ZONE_IN_OUT_FLOWS_SQL = _zone_sql("""
SELECT start_hour, end_hour, res, grp, zone, sum(o) AS outflow, sum(i) AS inflow, sum(n) AS internal FROM (
  SELECT start_hour, end_hour, res, grp, zone_o AS zone,
         CASE WHEN zone_o <> zone_d THEN flow_count ELSE 0 END AS o, 0 AS i,
         CASE WHEN zone_o = zone_d THEN flow_count ELSE 0 END AS n FROM hzf
  UNION ALL
  SELECT start_hour, end_hour, res, grp, zone_d, 0, CASE WHEN zone_o <> zone_d THEN flow_count ELSE 0 END, 0 FROM hzf)
GROUP BY ALL""")
TOP_CORRIDORS_SQL = _zone_sql("""
SELECT * FROM (
  SELECT start_hour, end_hour, grp,
         CAST(row_number() OVER (PARTITION BY start_hour, end_hour, grp ORDER BY flow_count DESC, zone_o, zone_d)
              AS INTEGER) AS rank,
         zone_o, zone_d, flow_count, distance_km
  FROM hzf WHERE res = 7 AND zone_o <> zone_d AND grp IS NOT NULL) WHERE rank <= 10""")


def _lambert_sql(la1: str, lo1: str, la2: str, lo2: str) -> str:
    """DuckDB expression of Lambert's WGS-84 distance in km between two points (0 when equal)."""
    f = "(1 / 298.257223563)"
    b1 = f"atan((1 - {f}) * tan(radians({la1})))"
    b2 = f"atan((1 - {f}) * tan(radians({la2})))"
    sg = (f"(2 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(({b2} - {b1}) / 2), 2) "
          f"+ cos({b1}) * cos({b2}) * pow(sin(radians({lo2} - {lo1}) / 2), 2))))))")
    p, q = f"(({b1} + {b2}) / 2)", f"(({b2} - {b1}) / 2)"
    return (f"CASE WHEN ({la1} = {la2} AND {lo1} = {lo2}) OR {sg} = 0 THEN 0.0 ELSE 6378.137 * ({sg} - {f} / 2 * ("
            f"({sg} - sin({sg})) * pow(sin({p}) * cos({q}) / cos({sg} / 2), 2) + "
            f"({sg} + sin({sg})) * pow(cos({p}) * sin({q}) / sin({sg} / 2), 2))) END")


def _study_sql(tail: str, day_type: str = "week") -> str:
    from mobiflow.operators.flows import _flows_sql
    return _flows_sql(""",
study AS (SELECT start_hour, end_hour, lat_o, lon_o, lat_d, lon_d, grp, count(grp) AS flow_count
          FROM movers GROUP BY ALL)
""" + tail, day_type)


GROUP_DISTANCE_PROFILE_SQL = _study_sql(""",
d AS (SELECT *, """ + _lambert_sql("lat_o", "lon_o", "lat_d", "lon_d") + """ AS km FROM study WHERE grp IS NOT NULL)
SELECT start_hour, end_hour, grp, sum(flow_count) AS movers, sum(km * flow_count) / sum(flow_count) AS mean_km,
       max(km) AS max_km
FROM d GROUP BY ALL""")

ZONE_FLOW_TOTALS_SQL = _study_sql("""
SELECT start_hour, end_hour, CAST(r.res AS INTEGER) AS res, sum(flow_count) AS total
FROM study JOIN (VALUES (5), (6), (7), (8), (9)) r(res) ON TRUE GROUP BY ALL""")

ZONE_GROUP_TOTALS_SQL = _study_sql(""",
t AS (SELECT start_hour, end_hour, CAST(r.res AS INTEGER) AS res, grp, sum(flow_count) AS group_total
      FROM study JOIN (VALUES (5), (6), (7), (8), (9)) r(res) ON TRUE GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY start_hour, end_hour, res ORDER BY grp NULLS LAST) AS INTEGER) AS pos
FROM t""")

LOOKUP_ZONE_FLOWS_SQL = _study_sql(""",
w AS (SELECT * FROM study WHERE start_hour = 0 AND end_hour = 9),
named AS (SELECT DISTINCT lat, lon, lower(trim(comuna)) AS zone FROM antenna_scores
          WHERE lat > -33.96 AND lat < -33.2 AND lon > -71.0 AND lon < -70.3 AND comuna IS NOT NULL),
centres AS (SELECT lower(trim(comuna)) AS zone, avg(lat) AS clat, avg(lon) AS clon FROM antenna_scores
            WHERE lat > -33.96 AND lat < -33.2 AND lon > -71.0 AND lon < -70.3 AND comuna IS NOT NULL GROUP BY 1),
lk AS (SELECT n.lat, n.lon, n.zone, c.clat, c.clon FROM named n JOIN centres c USING (zone)),
pairs AS (SELECT o.zone AS zone_o, d.zone AS zone_d, w.grp, sum(w.flow_count) AS flow_count,
                 any_value(o.clat) AS la1, any_value(o.clon) AS lo1, any_value(d.clat) AS la2, any_value(d.clon) AS lo2
          FROM w JOIN lk o ON o.lat = w.lat_o AND o.lon = w.lon_o JOIN lk d ON d.lat = w.lat_d AND d.lon = w.lon_d
          GROUP BY o.zone, d.zone, w.grp)
SELECT zone_o, zone_d, grp, flow_count,
       CASE WHEN zone_o = zone_d THEN 0.0 ELSE """ + _lambert_sql("la1", "lo1", "la2", "lo2") + """ END AS distance_km,
       CASE WHEN grp IS NOT NULL THEN flow_count / sum(flow_count) OVER () END AS norm_total,
       CASE WHEN grp IS NOT NULL THEN flow_count / sum(flow_count) OVER (PARTITION BY grp) END AS norm_group
FROM pairs""")
