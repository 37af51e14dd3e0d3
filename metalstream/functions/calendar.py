"""Calendar expressions that do not depend on the session time zone.

Timestamps are instants; days and hours here are always UTC, computed from epoch
microseconds so the answer is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def utc_month(ts: Column | str) -> Column:
    """UTC month of a timestamp written yyyy-MM."""
    return F.substring(utc_date(ts).cast("string"), 1, 7)


def date_text(d: Column | str) -> Column:
    """A DATE written yyyy-MM-dd."""
    c = F.col(d) if isinstance(d, str) else d
    return c.cast("string")


def year_prefix(d: Column | str) -> Column:
    """First four characters of a date written yyyy-MM-dd (null for a null date)."""
    return F.substring(date_text(d), 1, 4)


def month_text(d: Column | str) -> Column:
    """A DATE written yyyy-MM."""
    return F.substring(date_text(d), 1, 7)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)


def utc_stamp(ts: Column | str) -> Column:
    """A timestamp in UTC written yyyyMMdd'T'HHmmss'Z', which is safe in any path."""
    c = F.col(ts) if isinstance(ts, str) else ts
    second = F.pmod(F.floor(F.unix_micros(c) / F.lit(1_000_000)), F.lit(86_400))
    clock = F.format_string("%02d%02d%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.concat(F.date_format(utc_date(c), "yyyyMMdd"), F.lit("T"), clock, F.lit("Z"))
