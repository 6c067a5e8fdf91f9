"""aircast: air-quality feature engineering and forecasting on Spark.

The package turns landed pollution and weather payloads into keyed hourly
tables, converts PM2.5 into the US Air Quality Index, builds lag, rolling and
calendar features per monitoring site, trains one forest per forecast day and
produces forecast and health-alert tables. Every operator is a DataFrame to
DataFrame transformation, so the same code runs on a laptop or a cluster.
"""

__all__ = ["config"]
