"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsframe.functions.text import trim_whitespace

_ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
_SLASH_DAY = r"^\d{4}/\d{1,2}/\d{1,2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    """Hour 0 to 23 of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def parse_pub_day(c) -> Column:
    """Publication date from free-form text, null when it is not a real date.

    Accepted, after trimming: ``yyyy-MM-dd``, ``yyyy/M/d`` with one- or two-digit month
    and day, and ``yyyy-MM-dd HH:mm:ss`` whose time is ignored.
    """
    t = trim_whitespace(_col(c))
    return (
        F.when(t.rlike(_ISO_DAY), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_SLASH_DAY), F.try_to_date(t, "yyyy/M/d"))
        .when(t.rlike(_ISO_DATETIME), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    )


def month_label(day) -> Column:
    """``yyyy-MM`` of a date; null for null."""
    return F.substring(_col(day).cast("string"), 1, 7)
