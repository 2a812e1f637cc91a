"""Flows for publication, in which every number stands for at least k devices.

Movers are released at the finest resolution at which enough devices share
their zones, hour window and group.  Those that are left go on to the next
coarser resolution, and what is still left at the coarsest one is withheld.

A movement shows in dozens of hour windows, which may be released at different
resolutions.  So each movement stays one row, with a bit for every window in
which it is not released yet; windows are listed only where they are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.config import HOURS
from mobiflow.operators.flows import BLOCK, ENDS, as_blocks, together
from mobiflow.operators.zones import numbered_zones
from mobiflow.schemas import WINDOW_KEYS
from mobiflow.session import stored

RELEASE_COLUMNS = [*WINDOW_KEYS, "res", "zone_o", "zone_d", "grp", "flow_count", "devices"]

_PAIR = ["o", "d", "grp"]
_LEFT = ["device_id", "grp", *ENDS, "first_start", "left"]


def _bit(hour: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), hour)


def _as_bits(blocks: DataFrame) -> DataFrame:
    """Blocks with ``left``: for each of their start hours, a bit for every end hour."""
    ends = _bit(F.col("last_end") + 1) - _bit(F.col("first_end"))
    return blocks.withColumn("left", F.array_repeat(ends, F.col("last_start") - F.col("first_start") + 1)).select(_LEFT)


def _windows(movers: DataFrame, kept: list[str]) -> DataFrame:
    """A row for each hour window in which a mover is left."""
    starts = movers.select("first_start", *kept, F.posexplode("left").alias("later", "ends"))
    hours = F.filter(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: F.col("ends").bitwiseAND(_bit(h)) != 0)
    return starts.select(*kept, (F.col("first_start") + F.col("later")).alias("start_hour"), F.explode(hours).alias("end_hour"))


def _without(movers: DataFrame, released: DataFrame) -> DataFrame:
    """Movers with the windows that are still left after ``released``; those without any drop."""
    ends = released.groupBy(*_PAIR, "start_hour").agg(F.sum(_bit(F.col("end_hour"))).cast("int").alias("ends"))
    by_pair = ends.groupBy(*_PAIR).agg(F.map_from_entries(F.collect_list(F.struct("start_hour", "ends"))).alias("gone"))

    def still(open_ends: Column, later: Column) -> Column:
        gone = F.coalesce(F.try_element_at("gone", F.col("first_start") + later), F.lit(0))
        return open_ends.bitwiseAND(F.bitwise_not(gone))
    return (movers.join(by_pair, _PAIR, "left").withColumn("left", F.transform("left", still))
            .where(F.exists("left", lambda ends: ends != 0)).select(_LEFT))


def release_anonymous_flows(movers: DataFrame, zone_table: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """The released flows, and the flow withheld per hour window.

    ``movers`` are blocks of ``flows.movement_blocks`` or, which takes far more
    room, rows of ``flows.window_endpoints_all``; those without a group are left
    out.  ``zone_table`` (``lat, lon, res, zone``) gives the zones of every end
    point; its resolutions are tried from the finest on.  Neither result has
    device ids or positions.
    """
    centre = [F.lit(0.0).alias(c) for c in ("centre_lat", "centre_lon")]
    zones, points = numbered_zones(zone_table.select("lat", "lon", "res", "zone", *centre))
    resolutions = sorted((r["res"] for r in zones.select("res").distinct().collect()), reverse=True)
    left = stored(_as_bits(as_blocks(movers.where(F.col("grp").isNotNull()))), "movers")
    out = None
    for res in resolutions:
        zoned, here = left, points.where(F.col("res") == res)
        for end in ("o", "d"):
            at = here.select(F.col("lat").alias(f"lat_{end}"), F.col("lon").alias(f"lon_{end}"), F.col("id").alias(end))
            zoned = zoned.join(at, [f"lat_{end}", f"lon_{end}"])
        keys = [*WINDOW_KEYS, *_PAIR]
        lying = together(zoned.select(*_PAIR, "device_id", "first_start", "left"), _PAIR)
        groups = (_windows(lying, [*_PAIR, "device_id"]).groupBy(*keys, "device_id").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy(*keys).agg(F.sum("n").cast("long").alias("flow_count"), F.count(F.lit(1)).alias("devices")))
        enough = stored(groups.where(F.col("devices") >= k), "released")
        left = stored(_without(zoned, enough), "movers")
        named = enough.withColumn("res", F.lit(res).cast("int"))
        for end in ("o", "d"):
            named = named.join(zones.select(F.col("id").alias(end), F.col("zone").alias(f"zone_{end}")), end)
        named = named.select(RELEASE_COLUMNS)
        out = named if out is None else out.unionByName(named)
    return out, _windows(left, []).groupBy(*WINDOW_KEYS).agg(F.count(F.lit(1)).cast("long").alias("withheld"))
