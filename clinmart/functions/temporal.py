"""Date and timestamp parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinmart.functions._util import as_col

# ISO date, optionally followed by a time of day.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$"
# Batch-day folder inside a delivered file's path.
BATCH_DAY_IN_PATH = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def parse_utc_timestamp(col: str | Column) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional time as a UTC instant.

    Other layouts (``13/01/2024``, ``2024``, ``n/a``) and impossible dates
    (``2024-02-30``) give NULL.
    """
    text = as_col(col).cast("string")
    local = F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp_ntz"))
    return utc_wall_time_to_instant(local)


def utc_wall_time_to_instant(ntz: Column) -> Column:
    """Read a TIMESTAMP_NTZ as UTC wall time and return the TIMESTAMP instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def utc_wall_time(ts: str | Column) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of a TIMESTAMP instant."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), as_col(ts).cast("timestamp_ntz"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a TIMESTAMP instant."""
    return F.to_date(utc_wall_time(ts))


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """``year``, ``month``, ``day`` and ``quarter`` of a timestamp in UTC."""
    wall = utc_wall_time(ts)
    return {
        "year": F.year(wall),
        "month": F.month(wall),
        "day": F.dayofmonth(wall),
        "quarter": F.quarter(wall),
    }


def text_day(col: str | Column) -> Column:
    """DATE of text that starts ``YYYY-MM-DD`` (optionally with a time), else NULL."""
    text = as_col(col).cast("string")
    return F.when(text.rlike(ISO_DATE_TIME), F.substring(text, 1, 10).try_cast("date"))


def batch_day(source_file: str | Column) -> Column:
    """Batch day from the ``dt=YYYY-MM-DD`` part of a delivered file's path."""
    found = F.regexp_extract(as_col(source_file), BATCH_DAY_IN_PATH, 1)
    return F.when(found != "", found.try_cast("date"))
