"""How certain a group's share of the flow between two zones is, by resampling devices.

The study sees a sample of all people.  A replicate draws devices with
replacement, each with all its movements, so the movements of one device stay
together.  How often a device is drawn in a replicate follows from a hash of
device, replicate and seed.  So results do not depend on how the rows are split,
and no task needs to know the other devices.  The counts are Poisson with mean 1,
the limit of drawing as many devices as there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.operators.flows import as_blocks, each_start
from mobiflow.operators.zones import numbered_zones
from mobiflow.schemas import WINDOW_KEYS

INTERVAL_COLUMNS = [*WINDOW_KEYS, "zone_o", "zone_d", "grp", "flow_count", "share", "low", "high"]

_PAIR = [*WINDOW_KEYS, "o", "d"]
_SERIES = ["start_hour", "o", "d", "grp"]
_LEVELS = np.cumsum([exp(-1) / factorial(k) for k in range(16)])  # chance of being drawn at most k times
_CELLS = 2**21  # counts drawn at a time: 16 MB


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def times_drawn(devices: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """How often each device is drawn in each replicate (devices x replicates)."""
    streams = _mixed(np.arange(1, replicates + 1, dtype=np.uint64) + _mixed(np.array([seed], np.int64).view(np.uint64)))
    numbers = _mixed(_mixed(devices.astype(np.int64).view(np.uint64))[:, None] + streams)
    return np.searchsorted(_LEVELS, (numbers >> np.uint64(11)) * 2.0**-53, side="right")


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    return np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])


def _limits(shares: np.ndarray, level: float) -> np.ndarray:
    """A quantile of every row, interpolated, without the NaN that end each sorted row."""
    n = (~np.isnan(shares)).sum(axis=1)
    place = np.clip(level * (n + 1) - 1, 0, np.maximum(n - 1, 0))  # the expected share of cases below is just the level
    below, row = place.astype(int), np.arange(len(shares))
    above = np.ceil(place).astype(int)
    return shares[row, below] + (place - below) * (shares[row, above] - shares[row, below])


def _intervals(keys: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
    """Shares and limits of whole pairs; column 0 of ``sums`` is the observed flow."""
    first = _starts(keys[:, :-1])
    groups = np.diff(np.r_[first, len(keys)])
    out = pd.DataFrame(keys, columns=[*_PAIR, "grp"]).assign(flow_count=sums[:, 0], share=1.0, low=1.0, high=1.0)
    several = np.repeat(groups > 1, groups)  # a group that is alone has all of the flow in every replicate
    if several.any():
        sums, groups = sums[several], groups[groups > 1]
        totals = np.repeat(np.add.reduceat(sums, np.cumsum(groups) - groups), groups, axis=0)
        shares = np.divide(sums, totals, out=np.full(sums.shape, np.nan), where=totals > 0)
        drawn = np.sort(shares[:, 1:], axis=1)
        never = np.isnan(drawn[:, 0])  # in no replicate: nothing but the observed share is known
        out.loc[several, "share"] = shares[:, 0]
        for name, level in (("low", 0.025), ("high", 0.975)):
            out.loc[several, name] = np.where(never, shares[:, 0], _limits(drawn, level))
    return out


def _windows(keys: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums for each hour window from the end hours at which they change.

    Every amount that comes in goes out again later on, so one running sum over
    all rows is right for each pair and group.
    """
    sums, ends = np.cumsum(changes, axis=0), keys[:, -1]
    same = np.r_[(keys[1:, :-1] == keys[:-1, :-1]).all(axis=1), False] & (sums[:, 0] > 0)
    last = np.where(same, np.r_[ends[1:], 0], ends)  # the sums hold up to the next change
    at = np.repeat(np.arange(len(keys)), last - ends)
    hours = ends[at] + np.arange(len(at)) - np.searchsorted(at, at)
    start, o, d, group = keys[at, :-1].T
    order = np.lexsort((group, hours, d, o, start))
    return np.c_[start, hours, o, d, group][order], sums[at[order]]


def _resampled(replicates: int, seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turns rows sorted by start hour and pair into intervals; only the sums of one unfinished pair wait for the next rows.

    A row counts from ``end_hour`` to ``last_end``, or for one end hour if it has no ``last_end``.
    """
    size = max(1, _CELLS // (4 * replicates))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, changes = np.empty((0, len(_SERIES) + 1), np.int64), np.empty((0, replicates + 1), np.int64)
        for batch in batches:
            for at in range(0, len(batch), size):
                rows = batch.iloc[at:at + size]
                drawn = np.c_[np.ones(len(rows), np.int64), times_drawn(rows["device_id"].to_numpy(), replicates, seed)]
                drawn *= rows["n"].to_numpy()[:, None]
                series, comes = rows[_SERIES].to_numpy(np.int64), rows["end_hour"].to_numpy(np.int64)
                goes = rows.get("last_end", rows["end_hour"]).to_numpy(np.int64) + 1
                keys = np.r_[keys, np.c_[series, comes], np.c_[series, goes]]
                order = np.lexsort(keys.T[::-1])
                keys, changes = keys[order], np.r_[changes, drawn, -drawn][order]
                runs = _starts(keys)
                keys, changes = keys[runs], np.add.reduceat(changes, runs)
                last = _starts(keys[:, :3])[-1]
                if last:
                    yield _intervals(*_windows(keys[:last], changes[:last]))
                keys, changes = keys[last:], changes[last:]
        if len(keys):
            yield _intervals(*_windows(keys, changes))
    return run


def flow_share_intervals(movers: DataFrame, zone_table: DataFrame, replicates: int = 200, seed: int = 1) -> DataFrame:
    """Each group's share of the flow of a window and zone pair, with the limits of its 95 % interval.

    ``movers`` are blocks of ``flows.movement_blocks`` or, which takes far more
    time, rows of ``flows.window_endpoints_all``; those without a group are left
    out.  ``zone_table`` gives the zone of every end point at one resolution.
    Replicates in which nobody moves between the two zones do not count.

    A movement shows in several end hours of one start hour.  They stay one row,
    for which its device is drawn once.  All rows of a pair and start hour go to
    one task, which adds them up as they come; the start hours of a busy pair go
    to many tasks.
    """
    zones, points = numbered_zones(zone_table)
    blocks = as_blocks(movers.where(F.col("grp").isNotNull()))
    for end in ("o", "d"):
        ends = points.select(F.col("lat").alias(f"lat_{end}"), F.col("lon").alias(f"lon_{end}"), F.col("id").alias(end))
        blocks = blocks.join(ends, [f"lat_{end}", f"lon_{end}"])
    alike = blocks.groupBy("first_start", "last_start", "o", "d", "grp", "device_id", "first_end", "last_end").agg(F.count(F.lit(1)).alias("n"))
    placed = (each_start(alike).withColumnRenamed("first_end", "end_hour")
              .repartition("start_hour", "o", "d").sortWithinPartitions("start_hour", "o", "d"))
    found = placed.mapInPandas(_resampled(replicates, seed), "start_hour int, end_hour int, o long, d long, grp int, "
                                                             "flow_count long, share double, low double, high double")
    for end in ("o", "d"):
        found = found.join(zones.select(F.col("id").alias(end), F.col("zone").alias(f"zone_{end}")), end)
    return found.select(INTERVAL_COLUMNS)
