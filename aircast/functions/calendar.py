"""Epoch-second time helpers that never depend on the session time zone.

Readings carry epoch seconds. Calendar parts are derived with integer
arithmetic and NTZ timestamps, so a job gives the same answer whatever
``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_instant(epoch) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(epoch))


def utc_date(epoch) -> Column:
    """UTC calendar DATE of an epoch second."""
    return F.date_from_unix_date(F.floor(_col(epoch) / 86400).cast("int"))


def _wall_clock(epoch, tz: str) -> Column:
    """Wall-clock time of an epoch second in zone ``tz`` as TIMESTAMP_NTZ."""
    e = _col(epoch)
    utc_ntz = F.timestamp_add("SECOND", F.pmod(e, F.lit(86400)), utc_date(e).cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def calendar_parts(epoch, tz: str = "UTC") -> dict[str, Column]:
    """Hour (0-23), day of month, month (1-12) and weekday (Monday 0) in ``tz``."""
    local = _wall_clock(epoch, tz)
    return {
        "hour": F.hour(local).cast("int"),
        "day": F.dayofmonth(local).cast("int"),
        "month": F.month(local).cast("int"),
        "day_of_week": F.weekday(local).cast("int"),
    }


def cyclical(value, period: int) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*value/period."""
    angle = F.lit(2 * math.pi) * _col(value).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
