"""Time helpers that give the same answer whatever the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _as_datetime(value: str | datetime | date) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    text = value.strip().replace("T", " ")
    for suffix in (" UTC", "Z", "+00:00"):
        if text.endswith(suffix):
            text = text[: -len(suffix)]
    return datetime.fromisoformat(text)


def utc_instant(value: str | datetime | date) -> Column:
    """A TIMESTAMP literal for ``value``; naive values are read as UTC."""
    moment = _as_datetime(value)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def wall_clock(value: str | datetime | date) -> Column:
    """A TIMESTAMP_NTZ literal (no time zone) for ``value``."""
    moment = _as_datetime(value).replace(tzinfo=None)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: str | date) -> Column:
    """A DATE literal."""
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a TIMESTAMP in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_midnight(day: Column | str) -> Column:
    """TIMESTAMP of 00:00:00 UTC at the start of a DATE."""
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86_400))



def ntz_epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ read as UTC.

    Built from the wall-clock fields, so no session time zone (and no
    daylight-saving gap) takes part.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = (F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400)
               + F.hour(ts) * F.lit(3_600) + F.minute(ts) * F.lit(60))
    fraction = (F.date_part(F.lit("SECOND"), ts) * F.lit(MICROS_PER_SECOND)).cast("bigint")
    return seconds * F.lit(MICROS_PER_SECOND) + fraction
