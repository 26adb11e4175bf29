"""Date and time expressions that give the same answer in any session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipnotes.config import as_utc

# Three-letter English month abbreviations, January first, as git prints them.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
# Three-letter English weekday abbreviations, Monday first.
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# git's default date layout: 'Www Mmm d HH:MM:SS YYYY +hhmm'.
GIT_DATE_PATTERN = (
    r"^(?i)(" + "|".join(WEEKDAYS) + r") (" + "|".join(MONTHS) + r") +(\d{1,2}) "
    r"(\d{1,2}):(\d{2}):(\d{2}) (\d{4}) ([+-])(\d{2})(\d{2})$"
)


def _month_number() -> Column:
    return F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_ntz(ts: Column | str) -> Column:
    """A TIMESTAMP instant as a TIMESTAMP_NTZ holding its UTC wall clock."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def instant(ts: datetime) -> Column:
    """A literal TIMESTAMP for an instant; a naive value is taken to be UTC."""
    return F.lit(as_utc(ts))


def parse_git_date(text: Column | str) -> tuple[Column, Column]:
    """Parse a git ``Date:`` value into (local wall clock, UTC), both TIMESTAMP_NTZ.

    Anything that does not follow the layout, or names an impossible date or
    time, gives nulls for both.
    """
    c = F.col(text) if isinstance(text, str) else text

    def part(i: int) -> Column:
        return F.regexp_extract(c, GIT_DATE_PATTERN, i)

    ok = c.rlike(GIT_DATE_PATTERN)
    month = F.try_element_at(_month_number(), F.lower(part(2)))
    local = F.try_make_timestamp_ntz(
        part(7).try_cast("int"),
        month,
        part(3).try_cast("int"),
        part(4).try_cast("int"),
        part(5).try_cast("int"),
        part(6).try_cast("decimal(16,6)"),
    )
    sign = F.when(part(8) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = sign * (part(9).try_cast("int") * 60 + part(10).try_cast("int"))
    local = F.when(ok, local)
    utc = local - F.make_dt_interval(mins=offset_min)
    return local, utc


def _epoch_ntz() -> Column:
    # A string literal: casting a datetime literal would shift with the session time zone.
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ that holds a UTC wall clock."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), c)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)
