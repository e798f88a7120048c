"""Instants, day arithmetic and display labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's local zone, used only for display labels.
SHOP_TIME_ZONE = "America/Sao_Paulo"

MICROS_PER_DAY = 86_400_000_000


def utc(value) -> dt.datetime:
    """Parse ``'2026-11-30 06:00:00'`` (or a datetime) as a UTC instant."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = str(value).strip().replace("T", " ")
    for suffix in (" UTC", "Z", "+00:00"):
        if text.endswith(suffix):
            text = text[: -len(suffix)]
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for a UTC instant; Catalyst folds it into scans."""
    return F.lit(utc(value))


def days_before(value, days: int) -> dt.datetime:
    """``value`` minus ``days`` 24-hour days."""
    return utc(value) - dt.timedelta(days=days)


def day_label(ts: Column, tz: str = SHOP_TIME_ZONE) -> Column:
    """``dd/MM`` of the instant in the shop's zone."""
    return F.date_format(F.from_utc_timestamp(ts, tz), "dd/MM")


def day_time_label(ts: Column, tz: str = SHOP_TIME_ZONE) -> Column:
    """``dd/MM, HH:mm`` of the instant in the shop's zone."""
    return F.date_format(F.from_utc_timestamp(ts, tz), "dd/MM, HH:mm")


def epoch_day_ceil(ts: Column) -> Column:
    """Index of the first UTC midnight at or after ``ts`` (days since 1970)."""
    micros = F.unix_micros(ts)
    return (F.floor((micros - F.lit(1)) / F.lit(MICROS_PER_DAY)) + 1).cast("int")


def is_midnight(ts: Column) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) == 0


def epoch_day(value) -> int:
    """Day index of a UTC midnight given as text or datetime."""
    d = utc(value)
    return (d - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).days


ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def parse_legacy_timestamp(text: Column) -> Column:
    """Parse the old store's timestamp text as a UTC instant; null if no layout fits.

    The layouts are ISO 8601, with a blank or ``T`` and optional seconds,
    fraction (cut to microseconds) and offset, and ``dd/MM/yyyy HH:mm``.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    iso = F.regexp_replace(F.translate(trimmed, ",", "."), r"(\.\d{6})\d+", "$1")
    iso = F.regexp_replace(iso, r"(:\d{2}(?:\.\d+)?[+-]\d{2}):?(\d{2})$", "$1:$2")
    return F.when(trimmed.rlike(ISO_TIMESTAMP), iso.try_cast("timestamp")).otherwise(
        F.try_to_timestamp(trimmed, F.lit("dd/MM/yyyy HH:mm"))
    )
