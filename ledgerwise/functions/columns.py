"""Column builders shared by the reports.

All of them return Spark ``Column`` expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PACIFIC = "America/Los_Angeles"
NEW_YORK = "America/New_York"
UTC = "UTC"

# Zone of each consumer country for local account times; other countries have none.
COUNTRY_ZONES = {
    "US": "America/Los_Angeles",
    "CA": "America/Los_Angeles",
    "AU": "Australia/Sydney",
    "NZ": "Pacific/Auckland",
    "GB": "Europe/London",
}

EPOCH = "1970-01-01 00:00:00"


def ntz(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.to_timestamp_ntz(F.lit(text))


def day(value: str | dt.date) -> Column:
    """A DATE literal."""
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def convert_zone(ts: Column, source_zone: str | Column, target_zone: str | Column) -> Column:
    """Move a zone-less wall-clock time from one zone to another."""
    src = F.lit(source_zone) if isinstance(source_zone, str) else source_zone
    dst = F.lit(target_zone) if isinstance(target_zone, str) else target_zone
    return F.convert_timezone(src, dst, ts)


def utc_to_pacific(ts: Column) -> Column:
    return convert_zone(ts, UTC, PACIFIC)


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """UTC wall time of an epoch-seconds value, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", seconds, ntz(EPOCH))


def epoch_millis_to_ts(millis: Column) -> Column:
    """UTC wall time of an epoch-milliseconds value, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", millis, ntz(EPOCH))


def country_zone(country: Column) -> Column:
    """Time zone name of a country code, or NULL for countries without one."""
    pairs = []
    for code, zone in COUNTRY_ZONES.items():
        pairs += [F.lit(code), F.lit(zone)]
    return F.try_element_at(F.create_map(*pairs), country)


def utc_to_country_time(ts: Column, country: Column) -> Column:
    """UTC time converted to the local time of a country; NULL without a zone."""
    return F.convert_timezone(F.lit(UTC), country_zone(country), ts)


def ref_to_order_id(ref: Column) -> Column:
    """Order id held as text on loan records: trimmed, read as a long, NULL if unparsable."""
    return F.trim(ref).try_cast("bigint")


def order_id_text(order_id: Column) -> Column:
    """Order id as decimal text, for matching text references."""
    return order_id.cast("string")


def pacific_midnight_epoch(day_value: dt.date) -> int:
    """Epoch seconds of 00:00 America/Los_Angeles on a date."""
    from zoneinfo import ZoneInfo

    local = dt.datetime(day_value.year, day_value.month, day_value.day, tzinfo=ZoneInfo(PACIFIC))
    return int(local.timestamp())


def month_ends(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Every calendar month end from the month of ``first`` to that of ``last``."""
    start, stop = as_date(first), as_date(last)
    out = []
    year, month = start.year, start.month
    while (year, month) <= (stop.year, stop.month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out


def remap_values(column: Column, equal: dict[str, str] | None = None, like: dict[str, str] | None = None) -> Column:
    """Replace known bad values: exact matches first, then SQL LIKE patterns; others unchanged."""
    out = None
    for old, new in (equal or {}).items():
        out = (F.when(column == old, F.lit(new)) if out is None else out.when(column == old, F.lit(new)))
    for pattern, new in (like or {}).items():
        out = (F.when(column.like(pattern), F.lit(new)) if out is None else out.when(column.like(pattern), F.lit(new)))
    return column if out is None else out.otherwise(column)
