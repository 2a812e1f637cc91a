"""Study jobs over a folder of input tables.

Every function takes ``(spark, data_dir)``: it reads the Parquet tables
``xdr_events``, ``device_ids``, ``residences``, ``antenna_scores`` and
``study_calendar`` from ``data_dir`` with their declared schemas and returns
the job's result as a DataFrame.  Nothing is collected to the driver.

Jobs that write a table take ``out_dir``, by default a new folder below the
cluster's shared folder, and return the table as read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.config import DEFAULT_BOUNDS, DEFAULT_RESOLUTIONS, StudyConfig
from mobiflow.operators import flows as fl
from mobiflow.operators import groups as gr
from mobiflow.operators import intervals as iv
from mobiflow.operators import pings as pg
from mobiflow.operators import places as pl
from mobiflow.operators import regions as rg
from mobiflow.operators import release as rl
from mobiflow.operators import reports as rp
from mobiflow.operators import trajectories as tr
from mobiflow.operators import trips as tp
from mobiflow.operators import zones as zn
from mobiflow.plans.partitions import gathered, in_place, read_or_empty
from mobiflow.schemas import WINDOW_KEYS
from mobiflow.session import fresh_dir
from mobiflow.sources import files
from mobiflow.sources import tables as tb


def written(df: DataFrame, path: str, by: list[str], arranged=gathered) -> DataFrame:
    """Write ``df`` to a new table partitioned by the columns ``by``, and read it back."""
    arranged(df, by).write.partitionBy(*by).parquet(path)
    return read_or_empty(df.sparkSession, path, df.schema).select(df.columns)


class Inputs:
    """The study's input tables read from one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.events = tb.xdr_events(spark, data_dir)
        self.id_map = tb.device_ids(spark, data_dir)
        self.residences = tb.residences(spark, data_dir)
        self.scores = tb.antenna_scores(spark, data_dir)
        self.calendar = tb.study_calendar(spark, data_dir)

    def pings(self, day_type: str = "week") -> DataFrame:
        return pg.build_pings(self.events, self.id_map, self.calendar, day_type)

    def groups(self) -> DataFrame:
        return gr.build_device_groups(self.residences, self.scores)

    def hourly_entries(self, day_type: str = "week") -> DataFrame:
        return tr.hourly_entries(pg.study_lines(self.events, self.calendar, day_type), self.id_map)

    def trajectories(self, day_type: str = "week") -> DataFrame:
        return tr.trajectories_from_lines(pg.study_lines(self.events, self.calendar, day_type), self.id_map)

    def study_flows(self, day_type: str = "week", group_col: str = "quartile", in_folders: bool = False,
                    by_block: bool = False) -> DataFrame:
        return fl.study_od_flows(self.trajectories(day_type), self.groups(), group_col, DEFAULT_BOUNDS, in_folders, by_block)

    def daily_flows(self, day_type: str = "week", in_folders: bool = False, by_block: bool = False) -> DataFrame:
        return fl.daily_od_flows(self.trajectories(day_type), self.groups(), "quartile", DEFAULT_BOUNDS, in_folders, by_block)

    def blocks(self, day_type: str = "week", group_col: str = "quartile") -> DataFrame:
        return fl.movement_blocks(self.trajectories(day_type), self.groups(), group_col, DEFAULT_BOUNDS)

    def movers(self, day_type: str = "week") -> DataFrame:
        return fl.window_endpoints_all(self.trajectories(day_type), self.groups(), "quartile", DEFAULT_BOUNDS)

    def h3_flows(self, group_col: str = "quartile", in_folders: bool = False) -> DataFrame:
        return zn.h3_zone_flows(self.blocks(group_col=group_col), DEFAULT_RESOLUTIONS, self.points(), in_folders)

    def points(self) -> DataFrame:
        """In-bounds event positions: every flow end point is one of them."""
        return zn.event_points(self.events, DEFAULT_BOUNDS)


# Ingest and validation -------------------------------------------------------------------------

def _quarantined(events: DataFrame, out: str) -> DataFrame:
    """Write lines without a valid time to ``quarantine`` below ``out``, and their number by reason to ``quarantine_counts``."""
    bad = written(pg.quarantine_bad_events(events), f"{out}/quarantine", ["reason"])
    bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{out}/quarantine_counts")
    return bad


def build_pings(spark, data_dir, day_type: str = "week", out_dir: str | None = None):
    """Pings of the study days, written by day to ``pings``, with the quarantine of these days beside them."""
    x, out = Inputs(spark, data_dir), out_dir or fresh_dir(spark, "pings")
    _quarantined(pg.select_study_days(x.events, x.calendar, day_type), out)
    return written(x.pings(day_type), f"{out}/pings", ["day"])


def parse_raw_events(spark, data_dir, out_dir: str | None = None):
    """Typed events of all days; lines without a valid time are written to a quarantine."""
    events = tb.xdr_events(spark, data_dir)
    _quarantined(events, out_dir or fresh_dir(spark, "parsed-events"))
    return pg.parse_raw_events(events)


def quarantine_bad_events(spark, data_dir, out_dir: str | None = None):
    """Lines of all days without a valid time, written with the reason and counted."""
    return _quarantined(tb.xdr_events(spark, data_dir), out_dir or fresh_dir(spark, "bad-events"))


def with_event_time(spark, data_dir):
    ev = pg.with_event_time(pg.non_header(tb.xdr_events(spark, data_dir)))
    return ev.select("src_file", "line_no", "ts", "hour")


def select_study_days(spark, data_dir, day_type: str = "week"):
    x = Inputs(spark, data_dir)
    return pg.select_study_days(x.events, x.calendar, day_type).select(
        "src_file", "line_no", "month", "study_date")


def remap_device_ids(spark, data_dir):
    x = Inputs(spark, data_dir)
    return pg.remap_device_ids(pg.non_header(x.events), x.id_map).select("src_file", "line_no", "device_id")


def load_id_map(spark, data_dir):
    return tb.load_id_map(tb.device_ids(spark, data_dir))


def load_residences(spark, data_dir):
    return tb.load_residences(tb.residences(spark, data_dir))


def load_antenna_scores(spark, data_dir):
    return tb.load_antenna_scores(tb.antenna_scores(spark, data_dir))


def late_event_report(spark, data_dir):
    return rp.late_event_report(pg.parse_raw_events(tb.xdr_events(spark, data_dir)))


def duplicate_event_report(spark, data_dir):
    return rp.duplicate_event_report(tb.xdr_events(spark, data_dir))


def unmapped_device_report(spark, data_dir):
    x = Inputs(spark, data_dir)
    return rp.unmapped_device_report(x.events, x.id_map)


def duplicate_device_keys(spark, data_dir):
    return rp.duplicate_device_keys(tb.device_ids(spark, data_dir))


def residence_conflicts(spark, data_dir):
    return rp.residence_conflicts(tb.residences(spark, data_dir))


def homes_without_score(spark, data_dir):
    x = Inputs(spark, data_dir)
    return rp.homes_without_score(x.residences, x.scores)


def heavy_devices(spark, data_dir, limit: int = 1000):
    return rp.heavy_devices(tb.xdr_events(spark, data_dir), limit)


def schema_validation_report(spark, data_dir):
    x = Inputs(spark, data_dir)
    return rp.schema_validation_report(x.events, x.id_map, x.residences, x.scores)


# Groups -----------------------------------------------------------------------------------------

def build_device_groups(spark, data_dir, out_dir: str | None = None):
    """Quartile and quintile of every device, written by month."""
    return written(Inputs(spark, data_dir).groups(), out_dir or fresh_dir(spark, "device-groups"), ["month"])


def attach_home_score(spark, data_dir):
    x = Inputs(spark, data_dir)
    return gr.attach_home_score(x.residences, x.scores)


def quantile_breaks(spark, data_dir):
    x = Inputs(spark, data_dir)
    return gr.quantile_breaks(x.residences, x.scores)


def approx_device_groups(spark, data_dir):
    x = Inputs(spark, data_dir)
    return gr.approx_device_groups(x.residences, x.scores)


def group_sizes(spark, data_dir):
    return rp.group_sizes(Inputs(spark, data_dir).groups())


def group_churn(spark, data_dir):
    x = Inputs(spark, data_dir)
    return rp.group_churn(x.groups(), x.calendar)


# Trajectories -----------------------------------------------------------------------------------

def build_trajectories(spark, data_dir, out_dir: str | None = None):
    """Hourly positions of every device and weekday, written by day."""
    return written(Inputs(spark, data_dir).trajectories(), out_dir or fresh_dir(spark, "trajectories"), ["day"])


def last_ping_per_hour(spark, data_dir):
    return tr.last_ping_per_hour(Inputs(spark, data_dir).hourly_entries())


def export_trajectories_wide_rows(spark, data_dir):
    return tr.trajectories_wide(Inputs(spark, data_dir).trajectories())


def device_day_mobility(spark, data_dir):
    return tr.device_day_mobility(Inputs(spark, data_dir).trajectories())


def trajectory_coverage(spark, data_dir):
    return tr.trajectory_coverage(Inputs(spark, data_dir).hourly_entries())


def hourly_active_devices(spark, data_dir):
    x = Inputs(spark, data_dir)
    return rp.hourly_active_devices(x.pings("week"), x.pings("weekend"))


def antenna_hourly_load(spark, data_dir):
    return rp.antenna_hourly_load(Inputs(spark, data_dir).pings())


def out_of_bounds_share(spark, data_dir):
    return rp.out_of_bounds_share(Inputs(spark, data_dir).pings(), DEFAULT_BOUNDS)


# Flows ------------------------------------------------------------------------------------------

def build_od_flows(spark, data_dir, start_hour: int = 6, end_hour: int = 14, group_col: str = "quartile"):
    x = Inputs(spark, data_dir)
    return fl.build_od_flows(x.trajectories(), x.groups(), start_hour, end_hour, group_col, DEFAULT_BOUNDS)


def od_endpoints(spark, data_dir, start_hour: int = 6, end_hour: int = 14, group_col: str = "quartile"):
    x = Inputs(spark, data_dir)
    return fl.od_endpoints(x.trajectories(), x.groups(), start_hour, end_hour, group_col)


def keep_movers_within_bounds(spark, data_dir, start_hour: int = 6, end_hour: int = 14,
                              group_col: str = "quartile"):
    x = Inputs(spark, data_dir)
    return fl.keep_movers_within_bounds(
        fl.od_endpoints(x.trajectories(), x.groups(), start_hour, end_hour, group_col), DEFAULT_BOUNDS)


def window_endpoints_all(spark, data_dir):
    return Inputs(spark, data_dir).movers()


def study_od_flows(spark, data_dir, out_dir: str | None = None):
    """Flows of every hour window over all weekdays, written by window."""
    return written(Inputs(spark, data_dir).study_flows(in_folders=True), out_dir or fresh_dir(spark, "study-flows"), WINDOW_KEYS, in_place)


def weekend_od_flows(spark, data_dir):
    return Inputs(spark, data_dir).study_flows(day_type="weekend")


def daily_od_flows(spark, data_dir, out_dir: str | None = None):
    """Flows of every hour window and weekday, written by day."""
    return written(Inputs(spark, data_dir).daily_flows(in_folders=True), out_dir or fresh_dir(spark, "daily-flows"), ["day"], in_place)


def monthly_od_flows(spark, data_dir):
    return fl.monthly_from_daily(Inputs(spark, data_dir).daily_flows(by_block=True))


def rollup_flows(spark, data_dir):
    return fl.rollup_flows(Inputs(spark, data_dir).daily_flows(by_block=True))


def distinct_device_flows(spark, data_dir):
    return fl.distinct_device_flows(Inputs(spark, data_dir).blocks())


def group_mobility_rate(spark, data_dir):
    x = Inputs(spark, data_dir)
    return fl.group_mobility_rate(x.trajectories(), x.groups(), "quartile", DEFAULT_BOUNDS)


def group_distance_profile(spark, data_dir):
    return zn.group_distance_profile(Inputs(spark, data_dir).study_flows(by_block=True))


# Zones ------------------------------------------------------------------------------------------

def assign_hex_zones(spark, data_dir):
    return zn.assign_hex_zones(tb.antenna_scores(spark, data_dir), DEFAULT_BOUNDS, DEFAULT_RESOLUTIONS)


def hex_grid_zone_flows(spark, data_dir):
    x = Inputs(spark, data_dir)
    return zn.hex_grid_zone_flows(x.blocks(), DEFAULT_RESOLUTIONS, x.points())


def lookup_zone_flows(spark, data_dir, start_hour: int = 0, end_hour: int = 9):
    x = Inputs(spark, data_dir)
    flows = fl.build_od_flows(x.trajectories(), x.groups(), start_hour, end_hour, "quartile", DEFAULT_BOUNDS)
    zf = zn.lookup_zone_flows(flows, zn.comuna_lookup(x.scores, DEFAULT_BOUNDS))
    return zf.select("zone_o", "zone_d", "grp", "flow_count", "distance_km", "norm_total", "norm_group")


def zone_net_flows(spark, data_dir):
    return zn.zone_net_flows(hex_grid_zone_flows(spark, data_dir))


def zone_in_out_flows(spark, data_dir):
    return zn.zone_in_out_flows(hex_grid_zone_flows(spark, data_dir))


def top_corridors_by_group(spark, data_dir, res: int = 7):
    x = Inputs(spark, data_dir)
    return zn.top_corridors_by_group(zn.hex_grid_zone_flows(x.blocks(), [res], x.points()), res)


def approx_distinct_movers_by_zone(spark, data_dir, res: int = 7):
    x = Inputs(spark, data_dir)
    return zn.approx_distinct_movers_by_zone(x.blocks(), zn.hex_zone_table(x.points(), [res]), res)


def weekday_weekend_comparison(spark, data_dir, res: int = 7):
    x = Inputs(spark, data_dir)
    n_week = x.calendar.filter(F.col("day_type") == "week").count()
    n_weekend = x.calendar.filter(F.col("day_type") == "weekend").count()
    return zn.weekday_weekend_comparison(x.blocks("week"), x.blocks("weekend"),
                                         n_week, n_weekend, res, x.points())


def build_zone_flows(spark, data_dir, group_col: str = "quartile", out_dir: str | None = None):
    """Flows between zones, written by resolution and hour window in the order of distance."""
    flows = Inputs(spark, data_dir).h3_flows(group_col, in_folders=True)
    return written(flows, out_dir or fresh_dir(spark, "zone-flows"), ["res", *WINDOW_KEYS], in_place)


def quintile_zone_flows(spark, data_dir):
    return Inputs(spark, data_dir).h3_flows("quintile")


def sorted_zone_flows(spark, data_dir):
    return zn.sorted_zone_flows(Inputs(spark, data_dir).h3_flows())


def zone_flow_totals(spark, data_dir):
    return zn.zone_flow_totals(Inputs(spark, data_dir).h3_flows())


def zone_group_totals(spark, data_dir):
    return zn.zone_group_totals(Inputs(spark, data_dir).h3_flows())


def zone_flow_shares(spark, data_dir):
    return zn.zone_flow_shares(Inputs(spark, data_dir).h3_flows())


def release_anonymous_flows(spark, data_dir, k: int = 10, out_dir: str | None = None):
    """Flows in which every number stands for at least ``k`` devices, written to ``released`` below a new folder.

    The flow withheld per hour window is written beside them, to ``withheld``.
    """
    x, out = Inputs(spark, data_dir), out_dir or fresh_dir(spark, "anonymous-flows")
    released, withheld = rl.release_anonymous_flows(x.blocks(), zn.hex_zone_table(x.points(), DEFAULT_RESOLUTIONS), k)
    released.write.parquet(f"{out}/released")
    withheld.write.parquet(f"{out}/withheld")
    return spark.read.parquet(f"{out}/released")


def od_flow_bootstrap_intervals(spark, data_dir, res: int = 7, replicates: int = 200, seed: int = 1):
    """Each group's share of the flow between two zones per hour window, with a 95 % interval from resampled devices."""
    x = Inputs(spark, data_dir)
    return iv.flow_share_intervals(x.blocks(), zn.hex_zone_table(x.points(), [res]), replicates, seed)


# Trips ------------------------------------------------------------------------------------------

def build_trips(spark, data_dir, least_minutes: int = 20, out_dir: str | None = None):
    """Trips between stays of at least ``least_minutes`` on all days of the calendar, written by day to a new folder."""
    x, out = Inputs(spark, data_dir), out_dir or fresh_dir(spark, "trips")
    days = F.broadcast(x.calendar.select(F.col("study_date").alias("day")).distinct())
    lines = pg.with_event_time(pg.non_header(x.events)).withColumn("day", F.to_date("ts")).join(days, "day")
    trips = tp.build_trips(pg.remap_device_ids(lines, x.id_map), least_minutes)
    return written(trips.select(tp.TRIP_COLUMNS), out, ["day"])


# Places and regions -----------------------------------------------------------------------------

def estimate_homes(spark, data_dir, out_dir: str | None = None):
    """Monthly home antennas from night events, written by month in place of a delivered ``residences`` table."""
    x, out = Inputs(spark, data_dir), out_dir or fresh_dir(spark, "homes")
    homes = pl.estimate_homes(x.events, x.id_map, x.scores)
    return written(homes, f"{out}/residences.parquet", ["month"])


def hourly_zone_population(spark, data_dir, out_dir: str | None = None):
    """Devices of each group in each zone by study weekday and hour, written by day to a new folder."""
    x, out = Inputs(spark, data_dir), out_dir or fresh_dir(spark, "zone-population")
    zones = zn.hex_zone_table(x.points(), DEFAULT_RESOLUTIONS)
    found = pl.hourly_zone_population(x.trajectories(), x.groups(), zones, DEFAULT_BOUNDS)
    return written(found, out, ["day"])


def group_exposure_by_hour(spark, data_dir):
    """How much groups share zones in each hour of the study weekdays."""
    return pl.group_exposure(hourly_zone_population(spark, data_dir))


def commuter_flows(spark, data_dir, res: int = 7):
    """Commuters between home and workplace zones by group and month."""
    x = Inputs(spark, data_dir)
    return pl.commuter_flows(x.trajectories(), x.groups(), x.residences, x.scores, res, DEFAULT_BOUNDS)


def functional_regions(spark, data_dir, res: int = 7):
    """The centre that each zone depends on in each hour window."""
    x = Inputs(spark, data_dir)
    return rg.functional_regions(zn.hex_grid_zone_flows(x.blocks(), [res], x.points()))


def fit_gravity_models(spark, data_dir, res: int = 7):
    """How zone flows of each group and hour window depend on zone sizes and distance."""
    x = Inputs(spark, data_dir)
    return rg.fit_gravity_models(zn.hex_grid_zone_flows(x.blocks(), [res], x.points()))


# Files, restartable study and incremental maintenance -------------------------------------------

def export_trajectories_wide(spark, data_dir, out_dir: str | None = None):
    """Write weekday trajectories in the wide CSV layout; returns the rows as written (read back)."""
    out = out_dir or fresh_dir(spark, "trajectories-wide")
    files.export_trajectories_wide(Inputs(spark, data_dir).trajectories(), out)
    wide = spark.read.schema(files.WIDE_SCHEMA).option("header", "true").csv(out)
    return wide.select(*tr.trajectories_wide(spark.createDataFrame([], "month int, day date, device_id bigint, "
                                                                       "slots array<struct<lat:double,lon:double>>"))
                       .columns)


def trajectory_round_trip(spark, data_dir, out_dir: str | None = None):
    """Write trajectories to CSV files and read them back into the slots form."""
    out = out_dir or fresh_dir(spark, "trajectories-round-trip")
    files.export_trajectories_wide(Inputs(spark, data_dir).trajectories(), out)
    return files.read_trajectories_wide(spark, out)


def export_zone_flow_files(spark, data_dir, out_dir: str | None = None):
    """Write zone flows as sorted CSV file sets per resolution and window; returns them with positions."""
    out = out_dir or fresh_dir(spark, "zone-flow-files")
    files.export_zone_flow_files(Inputs(spark, data_dir).h3_flows(in_folders=True), out, in_folders=True)
    return files.read_zone_flow_files(spark, out)


def mobility_study(spark, data_dir, out_dir: str | None = None):
    """Whole study from raw events to zone flows, every stage written under ``out_dir``."""
    from mobiflow.plans.study import run_study
    x = Inputs(spark, data_dir)
    out = out_dir or fresh_dir(spark, "mobility-study")
    return run_study(spark, x.events, x.id_map, x.residences, x.scores, x.calendar, out)


def study_from_files(spark, folder, calendar, out_dir: str, config: StudyConfig = StudyConfig()):
    """Whole study from a folder of delivered CSV files (see ``mobiflow.sources.deliveries``)."""
    from mobiflow.plans.study import run_study
    from mobiflow.sources import deliveries
    return run_study(spark, deliveries.events(spark, folder), deliveries.id_map(spark, folder),
                     deliveries.residences(spark, folder), deliveries.antenna_scores(spark, folder), calendar, out_dir, config,
                     deliveries.event_versions(spark, folder))


def incremental_study_refresh(spark, data_dir, out_dir: str | None = None):
    """Resume or refresh a study folder: only partitions not committed are computed and written."""
    return mobility_study(spark, data_dir, out_dir)


def pending_partitions(spark, data_dir, out_dir: str | None = None):
    """Study partitions not yet committed in ``out_dir`` (all of them for a new folder)."""
    from mobiflow.plans.study import pending_partitions as pending, read_commits
    committed = (read_commits(spark, out_dir) if out_dir
                 else spark.createDataFrame([], "stage string, part string"))
    return pending(tb.study_calendar(spark, data_dir), committed)


# Streaming ----------------------------------------------------------------------------------------

def _stream_setup(spark, data_dir, name):
    from mobiflow.streaming.jobs import event_stream
    return Inputs(spark, data_dir), event_stream(spark, data_dir, "xdr_events.parquet"), fresh_dir(spark, name)


def stream_pings(spark, data_dir):
    from mobiflow.streaming import jobs as sj
    x, ev, out = _stream_setup(spark, data_dir, "stream-pings")
    return sj.stream_pings(spark, ev, x.id_map, x.calendar, out)


def stream_trajectories(spark, data_dir):
    from mobiflow.streaming import jobs as sj
    x, ev, out = _stream_setup(spark, data_dir, "stream-trajectories")
    return sj.stream_trajectories(spark, ev, x.id_map, x.calendar, out)


def stream_daily_od_flows(spark, data_dir):
    from mobiflow.streaming import jobs as sj
    x, ev, out = _stream_setup(spark, data_dir, "stream-daily-flows")
    return sj.stream_daily_od_flows(spark, ev, x.id_map, x.calendar, x.groups(), out)


def stream_zone_flows(spark, data_dir):
    from mobiflow.streaming import jobs as sj
    x, ev, out = _stream_setup(spark, data_dir, "stream-zone-flows")
    return sj.stream_zone_flows(spark, ev, x.id_map, x.calendar, x.groups(), out)


def stream_hourly_active_devices(spark, data_dir):
    from mobiflow.streaming import jobs as sj
    x, ev, out = _stream_setup(spark, data_dir, "stream-hourly-devices")
    return sj.stream_hourly_active_devices(spark, ev, x.id_map, x.calendar, out)


def stream_late_event_monitor(spark, data_dir):
    from mobiflow.streaming import jobs as sj
    _, ev, out = _stream_setup(spark, data_dir, "stream-late-events")
    return sj.stream_late_event_monitor(spark, ev, out)


def stream_heavy_device_alerts(spark, data_dir, limit: int = 1000):
    from mobiflow.streaming import jobs as sj
    _, ev, out = _stream_setup(spark, data_dir, "stream-heavy-devices")
    return sj.stream_heavy_device_alerts(spark, ev, out, limit)
