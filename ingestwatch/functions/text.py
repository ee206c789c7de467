"""Text helpers: safe identifiers and severity labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Suffix that turns a sanitised user or query name into a table name.
TABLE_SUFFIX = "_nytaxi"

# Standard logging severities by number, as the level names Python's
# logging module writes.
LEVEL_NAMES = {10: "DEBUG", 20: "INFO", 30: "WARNING", 40: "ERROR", 50: "CRITICAL"}


def sanitize_identifier(name: Column, suffix: str = "") -> Column:
    """Replace each code point outside A-Z, a-z and 0-9 by '_' and add ``suffix``.

    The regex works on code points, so 'é' becomes one '_', and white space
    and punctuation are replaced too: 'a.b@é-1' gives 'a_b___1'.
    """
    cleaned = F.regexp_replace(name, "[^A-Za-z0-9]", "_")
    return F.concat(cleaned, F.lit(suffix)) if suffix else cleaned


def current_user_table_name(suffix: str = TABLE_SUFFIX) -> Column:
    """The table name derived from the session user, as the trip target uses."""
    return sanitize_identifier(F.current_user(), suffix)


def level_label(level_no: Column) -> Column:
    """'DEBUG' … 'CRITICAL' for the standard numbers, else 'LEVEL_<n>'."""
    expr = F.concat(F.lit("LEVEL_"), level_no.cast("string"))
    for number, label in sorted(LEVEL_NAMES.items(), reverse=True):
        expr = F.when(level_no == number, F.lit(label)).otherwise(expr)
    return expr


def level_name_agrees(level_name: Column, level_no: Column) -> Column:
    """Whether a written level name matches its number.

    The name is trimmed of white space and upper-cased; 'WARN' also stands for WARNING and
    'LEVEL <n>' for numbers without a standard name.
    """
    written = F.upper(F.regexp_replace(level_name, r"^\s+|\s+$", ""))
    label = level_label(level_no)
    standard = level_no.isin(list(LEVEL_NAMES))
    other = F.concat(F.lit("LEVEL "), level_no.cast("string"))
    return (
        (written == label)
        | ((label == "WARNING") & (written == "WARN"))
        | (~standard & (written == other))
    )
