"""Time helpers: write stamps and day folder names."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"
DAY_MS = 86_400_000
#: First and last epoch milliseconds of the years 1 to 9999 in UTC.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"


def format_stamp(clock: dt.datetime | None = None, time_zone: str = "UTC") -> str:
    """The write time as ``yyyy-MM-dd HH:mm:ss`` text, fraction dropped.

    One value per run: the stamp is a scalar, computed once and attached to rows
    as a literal so every row of a write carries the same time. A naive clock is
    read as UTC.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc)
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return clock.astimezone(ZoneInfo(time_zone)).strftime(STAMP_FORMAT)


def format_day(clock: dt.datetime | None = None, time_zone: str = "UTC") -> str:
    """The day of ``clock`` as ``yyyyMMdd`` in ``time_zone``."""
    return format_stamp(clock, time_zone)[:10].replace("-", "")


def update_stamp(clock: dt.datetime | None = None, time_zone: str = "UTC") -> Column:
    return F.lit(format_stamp(clock, time_zone))


def epoch_millis(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp; finer digits are dropped."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def day_bucket(ms: Column | str, time_zone: str | None = None) -> Column:
    """``yyyyMMdd`` day of epoch milliseconds.

    With ``time_zone=None`` the session zone decides; a named zone gives the same
    day in every session. Midnight belongs to the new day.
    """
    c = F.col(ms) if isinstance(ms, str) else ms
    if time_zone is None:
        return F.date_format(F.timestamp_millis(c), "yyyyMMdd")
    local = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(c), time_zone))
    return F.date_format(F.date_from_unix_date(F.floor(local / F.lit(DAY_MS)).cast("int")), "yyyyMMdd")


def bounded_time(ms: Column | str) -> Column:
    """The timestamp of epoch milliseconds, or the nearest one in the years 1 to 9999."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(F.greatest(F.least(c, F.lit(LAST_MS)), F.lit(FIRST_MS)))
