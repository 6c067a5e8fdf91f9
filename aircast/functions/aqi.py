"""PM2.5 to US AQI and AQI to health category, as native expressions.

The band search compiles to one CASE expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aircast.config import (
    AQI_BANDS_CONTIGUOUS,
    AQI_BANDS_GAPPED,
    AQI_CATEGORIES,
    AQI_CATEGORY_TOP,
    AQI_OUT_OF_BAND,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value passes through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def aqi_from_pm25(pm25, bands=AQI_BANDS_CONTIGUOUS) -> Column:
    """US AQI of a PM2.5 concentration by linear interpolation in its band.

    The first band holding the value (both ends inclusive) wins. The slope is
    computed in double precision in the order
    ((aqi_high - aqi_low) / (c_high - c_low)) * (pm25 - c_low) + aqi_low and the
    result is rounded half to even. Values in no band (negative, NaN, above
    range or in a gap between bands) give 500; NULL gives NULL.
    """
    pm = _col(pm25).cast("double")
    expr = F.when(pm.isNull(), F.lit(None).cast("int"))
    for c_low, c_high, a_low, a_high in bands:
        slope = (a_high - a_low) / (c_high - c_low)
        value = F.lit(slope) * (pm - F.lit(c_low)) + F.lit(float(a_low))
        expr = expr.when((pm >= F.lit(c_low)) & (pm <= F.lit(c_high)), F.bround(value, 0).cast("int"))
    return expr.otherwise(F.lit(AQI_OUT_OF_BAND))


def aqi_contiguous(pm25) -> Column:
    """AQI with the contiguous breakpoint table used by training and serving."""
    return aqi_from_pm25(pm25, AQI_BANDS_CONTIGUOUS)


def aqi_gapped(pm25) -> Column:
    """AQI with the gapped breakpoint table used by the ingest writers."""
    return aqi_from_pm25(pm25, AQI_BANDS_GAPPED)


def aqi_category(aqi) -> Column:
    """Health category name of an AQI value; NULL stays NULL."""
    a = _col(aqi)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for upper, name in AQI_CATEGORIES:
        expr = expr.when(a <= upper, F.lit(name))
    return expr.otherwise(F.lit(AQI_CATEGORY_TOP))
