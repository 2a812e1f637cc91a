"""Structure of zone flows: regions around centres, and how flows fall with distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.schemas import WINDOW_KEYS
from mobiflow.session import materialize

LEAST_PAIRS = 30
SINGULAR = 1e-10  # determinant of the correlations below which a fit has no unique solution


def functional_regions(flows: DataFrame) -> DataFrame:
    """Zones by the centre they depend on, for each hour window.

    ``flows`` has the window, ``zone_o, zone_d`` and ``flow_count``.  A zone
    depends on the zone that gets its largest flow (``main_destination``), if
    that one has more inflow, or as much and the greater name.  Dependence is
    followed to its end by doubling: every round, each zone takes over what
    its present target points to.  A chain of n steps takes log2(n) rounds.
    """
    pairs = materialize(flows.where("zone_o <> zone_d and flow_count > 0")
                        .groupBy(*WINDOW_KEYS, "zone_o", "zone_d").agg(F.sum("flow_count").alias("flow")))
    # One row per pair for each of its ends.
    ends = pairs.select(*WINDOW_KEYS, F.col("zone_d").alias("zone"), F.col("flow").alias("inflow"),
                        F.lit(None).cast("struct<rank: bigint, zone: string>").alias("out")).union(
        pairs.select(*WINDOW_KEYS, "zone_o", F.lit(0).cast("long"), F.struct((-F.col("flow")).alias("rank"), F.col("zone_d").alias("zone"))))
    zones = materialize(ends.groupBy(*WINDOW_KEYS, "zone").agg(F.sum("inflow").alias("inflow"), F.min("out").alias("out"))
                        .select(*WINDOW_KEYS, "zone", "inflow", F.col("out.zone").alias("main_destination")))
    target = zones.select(*WINDOW_KEYS, F.col("zone").alias("main_destination"), F.col("inflow").alias("other"))
    depends = (F.col("other") > F.col("inflow")) | ((F.col("other") == F.col("inflow")) & (F.col("main_destination") > F.col("zone")))
    state = materialize(zones.join(target, [*WINDOW_KEYS, "main_destination"], "left")
                        .withColumn("depends", F.coalesce(depends, F.lit(False)))
                        .select(*WINDOW_KEYS, "zone", "inflow", "main_destination",
                                F.when(F.col("depends"), F.col("main_destination")).otherwise(F.col("zone")).alias("centre"),
                                F.col("depends").cast("int").alias("depth")))
    while True:
        ahead = state.select(*WINDOW_KEYS, F.col("zone").alias("centre"), F.col("centre").alias("next"), F.col("depth").alias("more"))
        moved = materialize(state.join(ahead, [*WINDOW_KEYS, "centre"]))
        state = moved.select(*WINDOW_KEYS, "zone", "inflow", "main_destination", F.col("next").alias("centre"),
                             (F.col("depth") + F.col("more")).alias("depth"))
        if moved.where("more > 0").isEmpty():
            return state


def _determinant(m: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_gravity_models(flows: DataFrame) -> DataFrame:
    """Least-squares fit of log flows to log outflow, inflow and distance, per hour window and group.

    ``flows`` has one row for each window, group, ``zone_o`` and ``zone_d``,
    with ``flow_count`` and ``distance_km``.  Tasks combine variances and
    covariances, from which each fit follows as a system of three equations.
    Groups with fewer than 30 zone pairs or equal flows only are left out.
    Without a unique solution the coefficients and ``r2`` are null.
    """
    keys = [*WINDOW_KEYS, "grp"]
    flows = materialize(flows.where("zone_o <> zone_d and grp is not null and flow_count > 0")
                        .select(*keys, "zone_o", "zone_d", "flow_count", "distance_km"))
    out = flows.groupBy(*keys, "zone_o").agg(F.sum("flow_count").alias("outflow"))
    into = flows.groupBy(*keys, "zone_d").agg(F.sum("flow_count").alias("inflow"))
    terms = {"y": "flow_count", "x0": "outflow", "x1": "inflow", "x2": "distance_km"}
    logs = (flows.join(out, [*keys, "zone_o"]).join(into, [*keys, "zone_d"])
            .select(*keys, "flow_count", *[F.log(c).alias(name) for name, c in terms.items()]))
    names = list(terms)
    sums = [F.avg(a).alias(f"m_{a}") for a in names]
    sums += [F.covar_pop(a, b).alias(f"{a}_{b}") for i, a in enumerate(names) for b in names[i:]]
    fits = (logs.groupBy(*keys).agg(F.count(F.lit(1)).alias("pairs"), F.min("flow_count").alias("low"),
                                    F.max("flow_count").alias("high"), *sums)
            .where((F.col("pairs") >= LEAST_PAIRS) & (F.col("low") < F.col("high"))))
    x = names[1:]
    scale = {a: F.sqrt(f"{a}_{a}") for a in x}
    # Correlations in place of covariances, so that one limit tells singular systems at any scale.
    matrix = [[F.try_divide(F.col(f"{min(a, b)}_{max(a, b)}"), scale[a] * scale[b]) for b in x] for a in x]
    right = [F.try_divide(F.col(f"y_{a}"), scale[a]) for a in x]
    fits = fits.withColumn("det", _determinant(matrix))
    fits = fits.withColumn("det", F.when(F.col("det") > SINGULAR, F.col("det")))
    for i, a in enumerate(x):
        swapped = [[right[r] if c == i else matrix[r][c] for c in range(3)] for r in range(3)]
        fits = fits.withColumn(f"b{i}", _determinant(swapped) / F.col("det") / scale[a])
    total = lambda parts: reduce(Column.__add__, parts)
    return fits.select(
        *keys, "pairs", (F.col("m_y") - total([F.col(f"b{i}") * F.col(f"m_{a}") for i, a in enumerate(x)])).alias("intercept"),
        F.col("b0").alias("b_origin"), F.col("b1").alias("b_destination"), F.col("b2").alias("b_distance"),
        (total([F.col(f"b{i}") * F.col(f"y_{a}") for i, a in enumerate(x)]) / F.col("y_y")).alias("r2"))
