"""Timestamp text: parsing the layouts found in landed data, and rendering.

All functions return Column expressions built from Spark's own functions,
so they stay inside whole-stage code generation.  Each parser first checks
the exact shape with a regular expression and then converts with a
``try_`` function, so empty, junk and impossible dates become null instead
of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip files: 'yyyy-MM-dd HH:mm:ss' or the same with 'T', optional fraction
# of up to six digits, no zone suffix.
TRIP_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Uploaded records: ISO 'yyyy-MM-ddTHH:mm:ss', optional fraction, optional 'Z'.
ISO_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"
# Uploaded records: month-first 'MM/dd/yyyy, HH:mm:ss'.
MONTH_FIRST_SHAPE = r"^\d{2}/\d{2}/\d{4}, \d{2}:\d{2}:\d{2}\z"
MONTH_FIRST_FORMAT = "MM/dd/yyyy, HH:mm:ss"
# Text layouts of audit and metric records: year-day-month with six fraction
# digits, and month-first.
YDM_FORMAT = "yyyy-dd-MM HH:mm:ss.SSSSSS"
MDY_FORMAT = "MM/dd/yyyy, HH:mm:ss"


def _try_timestamp(text: Column) -> Column:
    # The shape is already checked, so a cast that fails means an
    # impossible date or time; try_cast turns it into null.
    return text.try_cast("timestamp")


def parse_trip_time(text: Column) -> Column:
    """Timestamp of a trip pickup or dropoff text; null unless it fits."""
    spaced = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(TRIP_TIME_SHAPE), _try_timestamp(spaced))


def parse_iso_time(text: Column) -> Column:
    """Timestamp of an ISO text with optional fraction and 'Z'; else null."""
    bare = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    return F.when(text.rlike(ISO_TIME_SHAPE), _try_timestamp(bare))


def parse_month_first_time(text: Column) -> Column:
    """Timestamp of a 'MM/dd/yyyy, HH:mm:ss' text; else null."""
    return F.when(text.rlike(MONTH_FIRST_SHAPE),
                  F.try_to_timestamp(text, F.lit(MONTH_FIRST_FORMAT)))


def parse_record_time(text: Column) -> Column:
    """The time rule of uploaded records: trimmed ISO first, then month-first."""
    trimmed = F.trim(text)
    return F.coalesce(parse_iso_time(trimmed), parse_month_first_time(trimmed))


def format_ydm(ts: Column) -> Column:
    """'yyyy-dd-MM HH:mm:ss.SSSSSS' (year, day, month), as audit text uses."""
    return F.date_format(ts, YDM_FORMAT)


def format_mdy(ts: Column) -> Column:
    """'MM/dd/yyyy, HH:mm:ss', as flat metric records use."""
    return F.date_format(ts, MDY_FORMAT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def hour_start(ts: Column) -> Column:
    """Start of the one-hour window [start, start + 1 h) holding ``ts`` (UTC)."""
    return F.date_trunc("hour", ts)
