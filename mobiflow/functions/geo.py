"""Study-area predicates and ellipsoidal distance as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.config import DEFAULT_BOUNDS, Bounds

# WGS-84 ellipsoid: equatorial radius in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563


def inside(lat: Column, lon: Column, bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    """Strictly inside the open box; null coordinates are outside."""
    return F.coalesce(
        (lat > bounds.lat_lower) & (lat < bounds.lat_upper)
        & (lon > bounds.lon_lower) & (lon < bounds.lon_upper),
        F.lit(False))


def geodesic_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """WGS-84 geodesic distance in km by Lambert's closed-form formula.

    Lambert (1942) corrects the great-circle angle between reduced latitudes
    for the flattening; over a metropolitan area it stays within a fraction
    of a metre of the iterative geodesic.  Coinciding points give exactly 0.
    """
    f = WGS84_F
    rad = math.pi / 180.0
    b1 = F.atan((1 - f) * F.tan(lat1 * rad))
    b2 = F.atan((1 - f) * F.tan(lat2 * rad))
    dlon = (lon2 - lon1) * rad
    hav = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dlon / 2), 2)
    sigma = 2 * F.asin(F.sqrt(F.least(F.greatest(hav, F.lit(0.0)), F.lit(1.0))))
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p) * F.cos(q) / F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p) * F.sin(q) / F.sin(sigma / 2), 2)
    dist = WGS84_A_KM * (sigma - f / 2 * (x + y))
    same = (lat1 == lat2) & (lon1 == lon2)
    return F.when(same | (sigma == 0), F.lit(0.0)).otherwise(dist)


def with_geodesic_km(df: DataFrame, name: str, lat1: str, lon1: str, lat2: str, lon2: str) -> DataFrame:
    """Add column ``name``: :func:`geodesic_km` between two points given by column names.

    The same formula, computed in steps: reduced latitudes, then the central
    angle, then the corrected length, each in its own projection.  The
    optimizer keeps those projections apart because merging them would repeat
    costly terms, so every term is evaluated once per row.  The single nested
    expression repeats them and compiles to code too large for whole-stage
    code generation, which slows the whole stage it runs in.
    """
    f = WGS84_F
    rad = math.pi / 180.0
    tmp = ["_g_b1", "_g_b2", "_g_dl", "_g_s", "_g_p", "_g_q"]
    staged = (df.withColumn("_g_b1", F.atan((1 - f) * F.tan(F.col(lat1) * rad)))
              .withColumn("_g_b2", F.atan((1 - f) * F.tan(F.col(lat2) * rad)))
              .withColumn("_g_dl", (F.col(lon2) - F.col(lon1)) * rad))
    b1, b2, dl = F.col("_g_b1"), F.col("_g_b2"), F.col("_g_dl")
    hav = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dl / 2), 2)
    staged = staged.select("*", (2 * F.asin(F.sqrt(F.least(F.greatest(hav, F.lit(0.0)), F.lit(1.0))))).alias("_g_s"),
                           ((b1 + b2) / 2).alias("_g_p"), ((b2 - b1) / 2).alias("_g_q"))
    sigma, p, q = F.col("_g_s"), F.col("_g_p"), F.col("_g_q")
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p) * F.cos(q) / F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p) * F.sin(q) / F.sin(sigma / 2), 2)
    dist = WGS84_A_KM * (sigma - f / 2 * (x + y))
    same = (F.col(lat1) == F.col(lat2)) & (F.col(lon1) == F.col(lon2))
    return staged.withColumn(name, F.when(same | (sigma == 0), F.lit(0.0)).otherwise(dist)).drop(*tmp)
