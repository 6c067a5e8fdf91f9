"""Column -> Column scalar functions. All are native Spark expressions."""

from aircast.functions.aqi import aqi_category, aqi_contiguous, aqi_from_pm25, aqi_gapped, nan_to_null
from aircast.functions.calendar import calendar_parts, cyclical, epoch_to_instant, utc_date

__all__ = [
    "aqi_category", "aqi_contiguous", "aqi_from_pm25", "aqi_gapped", "nan_to_null",
    "calendar_parts", "cyclical", "epoch_to_instant", "utc_date",
    
]
