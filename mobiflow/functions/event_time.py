"""Event date and time parsing as JVM-side column expressions.

Raw events carry the date as ``yyMMdd`` (century 2000) and the time as
``HHmmss`` without leading zeros, so ``1000`` is 00:10:00 and ``0`` is
midnight.  A line is valid only if both parse to a real date-time; the
reason of a failure is classified for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_MARK = "fecha"


def is_header(fecha: Column) -> Column:
    """A header line of a raw file read as data."""
    return F.coalesce(fecha == F.lit(HEADER_MARK), F.lit(False))


def file_day_code(src_file: Column) -> Column:
    """The ``MMDD`` day of a raw file, taken from its name ``new_geo_data_MMDD[_NN].csv``."""
    return F.regexp_extract(src_file, r"new_geo_data_([0-9]{4})", 1)


def file_day(src_file: Column, year: int = 2015) -> Column:
    """The file's day as a date of the study year; null for files with another kind of name."""
    code = file_day_code(src_file)
    return F.try_make_timestamp_ntz(
        F.lit(year), F.substring(code, 1, 2).try_cast("int"), F.substring(code, 3, 2).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0)).cast("date")


def _time_text_ok(hora: Column) -> Column:
    return F.coalesce(hora.rlike(r"^[0-9]{1,6}$"), F.lit(False))


def _date_text_ok(fecha: Column) -> Column:
    return F.coalesce(fecha.rlike(r"^[0-9]{6}$"), F.lit(False))


def _date_parts(fecha: Column):
    return (F.lit(2000) + F.substring(fecha, 1, 2).cast("int"),
            F.substring(fecha, 3, 2).cast("int"),
            F.substring(fecha, 5, 2).cast("int"))


def event_ts(fecha: Column, hora: Column) -> Column:
    """Timestamp (no zone) of an event, or null when the date or time is invalid."""
    padded = F.lpad(hora, 6, "0")
    year, month, day = _date_parts(fecha)
    hh = F.substring(padded, 1, 2).cast("int")
    mi = F.substring(padded, 3, 2).cast("int")
    ss = F.substring(padded, 5, 2).cast("int")
    # make_timestamp accepts second 60 as the next minute, so bound it here.
    return F.when(_time_text_ok(hora) & _date_text_ok(fecha) & (ss < 60),
                  F.try_make_timestamp_ntz(year, month, day, hh, mi, ss))


def invalid_reason(fecha: Column, hora: Column) -> Column:
    """Why a line has no valid date-time, checked in order; null for a valid line."""
    year, month, day = _date_parts(fecha)
    date_ok = _date_text_ok(fecha) & F.try_make_timestamp_ntz(
        year, month, day, F.lit(0), F.lit(0), F.lit(0)).isNotNull()
    return (F.when(hora.isNull() | (hora == ""), F.lit("missing_time"))
            .when(~_time_text_ok(hora), F.lit("bad_time"))
            .when(~F.coalesce(date_ok, F.lit(False)), F.lit("bad_date"))
            .when(event_ts(fecha, hora).isNull(), F.lit("invalid_time")))
