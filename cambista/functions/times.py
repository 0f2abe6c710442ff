"""Date and time column expressions. The session time zone is UTC (see ``session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_FIRST = "dd/MM/yyyy"
_DAY_FIRST_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_day_first(text: Column) -> Column:
    """``dd/MM/yyyy`` text to a date, strictly: two-digit day and month, four-digit
    year, a real calendar date (31/02 is null), nothing else (ISO text is null)."""
    return F.when(text.rlike(_DAY_FIRST_TEXT), F.try_to_date(text, DAY_FIRST))


def day_first(date: Column) -> Column:
    """A date as ``dd/MM/yyyy`` text."""
    return F.date_format(date, DAY_FIRST)


def iso_instant(ts: Column, zone: str = "UTC") -> Column:
    """An instant as ISO text in ``zone`` with its offset, e.g. ``2026-03-29T18:59:59-05:00``.

    The fraction appears only when non-zero, as six digits. The offset is derived
    from the zone's wall clock, so it is right for any zone and date.
    """
    local = ts if zone == "UTC" else F.from_utc_timestamp(ts, zone)
    offset_min = ((F.unix_micros(local) - F.unix_micros(ts)) / F.lit(60_000_000)).cast(T.LongType())
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    hours = F.lpad((F.abs(offset_min) / 60).cast(T.LongType()).cast(T.StringType()), 2, "0")
    minutes = F.lpad((F.abs(offset_min) % 60).cast(T.StringType()), 2, "0")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast(T.StringType()), 6, "0"))) \
        .otherwise(F.lit(""))
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), fraction, sign, hours,
                    F.lit(":"), minutes)
