"""Calendar keys and hourly archive names.

All days are UTC calendar days; the session time zone is pinned to UTC by
:func:`repopulse.session.configure`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of trend fits: elapsed days are counted from here.
EPOCH_DAY = dt.date(2019, 1, 1)
# Mark used when an incremental target exists but holds no rows.
EMPTY_MARK = dt.date(1900, 1, 1)

# An hourly archive name: date, a dash and the hour 0-23 without padding.
ARCHIVE_NAME_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(0|[1-9]|1[0-9]|2[0-3])\.json\.gz$"
# Looser form used to read the date and hour of a loaded event's file.
SOURCE_FILE_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day(ts: str | Column = "created_at") -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(ts)


def week_start(ts: str | Column = "created_at") -> Column:
    """Monday of the ISO week holding the timestamp."""
    return F.date_trunc("week", ts).cast("date")


def month_start(ts: str | Column = "created_at") -> Column:
    """First day of the calendar month holding the timestamp."""
    return F.trunc(F.to_date(ts), "month")


def days_since_epoch(d: str | Column) -> Column:
    return F.datediff(d, F.lit(EPOCH_DAY))


def source_date(file_name: str | Column, strict: bool = False) -> Column:
    """Date in an hourly archive name, NULL when the name does not parse."""
    pattern = ARCHIVE_NAME_PATTERN if strict else SOURCE_FILE_PATTERN
    text = F.regexp_extract(file_name, pattern, 1)
    return F.when(text != "", F.to_date(text))


def source_hour(file_name: str | Column, strict: bool = False) -> Column:
    """Hour in an hourly archive name, NULL when the name does not parse."""
    pattern = ARCHIVE_NAME_PATTERN if strict else SOURCE_FILE_PATTERN
    text = F.regexp_extract(file_name, pattern, 2)
    return F.when(text != "", text.cast("int"))


def file_hour_start(file_name: str | Column) -> Column:
    """Start of the hour an archive file covers, as a UTC timestamp."""
    return F.timestamp_add("HOUR", source_hour(file_name), source_date(file_name).cast("timestamp"))


def archive_name(date_col: str | Column, hour_col: str | Column) -> Column:
    """``YYYY-MM-DD-H.json.gz`` for a date and an unpadded hour."""
    return F.format_string("%s-%d.json.gz", F.date_format(date_col, "yyyy-MM-dd"), hour_col)


def slice_suffix(date_col: str | Column, hour_col: str | Column | None = None) -> Column:
    """``YYYYMMDD`` or ``YYYYMMDDHH`` (hour zero-padded) for lake object names."""
    text = F.date_format(date_col, "yyyyMMdd")
    if hour_col is None:
        return text
    return F.concat(text, F.lpad(F.col(hour_col).cast("string") if isinstance(hour_col, str) else hour_col.cast("string"), 2, "0"))
