"""Declared schemas of the input tables and the stage tables.  Nothing is inferred."""

from pyspark.sql import types as T

XDR_EVENTS = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("fecha", T.StringType()),
    T.StructField("hora", T.StringType()),
    T.StructField("duracion", T.StringType()),
    T.StructField("device_id_str", T.StringType()),
    T.StructField("rinhead", T.StringType()),
    T.StructField("rintail", T.StringType()),
    T.StructField("custom_tower", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("minvu", T.StringType()),
])

# The ten positional columns of a raw daily event file (no file name or line number).
RAW_EVENT_COLUMNS = T.StructType([f for f in XDR_EVENTS.fields if f.name not in ("src_file", "line_no")])

DEVICE_IDS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("old_device_id_str", T.StringType()),
])

RESIDENCES = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("home", T.LongType()),
    T.StructField("n_nights", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
])

ANTENNA_SCORES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("valor", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("tower_code", T.StringType()),
    T.StructField("comuna", T.StringType()),
])

STUDY_CALENDAR = T.StructType([
    T.StructField("day_code", T.StringType()),
    T.StructField("study_date", T.DateType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_type", T.StringType()),
])

POSITION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

PINGS = T.StructType([
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.DateType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

TRAJECTORIES = T.StructType([
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.DateType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("slots", T.ArrayType(POSITION)),
])

OD_KEYS = ["lat_o", "lon_o", "lat_d", "lon_d", "grp"]
WINDOW_KEYS = ["start_hour", "end_hour"]

STUDY_FLOWS = T.StructType([
    *[T.StructField(c, T.IntegerType()) for c in WINDOW_KEYS],
    *[T.StructField(c, T.DoubleType()) for c in OD_KEYS[:4]],
    T.StructField("grp", T.IntegerType()),
    T.StructField("flow_count", T.LongType()),
])

ZONE_FLOWS = T.StructType([
    *[T.StructField(c, T.IntegerType()) for c in [*WINDOW_KEYS, "res"]],
    T.StructField("zone_o", T.StringType()),
    T.StructField("zone_d", T.StringType()),
    T.StructField("grp", T.IntegerType()),
    T.StructField("flow_count", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ["distance_km", "norm_total", "norm_group"]],
])
