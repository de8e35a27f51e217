"""Weather forecast reports: one whole-body record per place, arrays per minute, hour and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.shred import records, shred_table
from . import common as C


def forecast_table(spark: SparkSession, folder: str, table: str, keep=("run_id",)) -> DataFrame:
    spec = C.specs(spark, folder)[table]
    recs = records(C.good(spark, folder, "onecall"), spec.entrypoint)
    return shred_table(recs, spec, keep=keep, with_errors=False)


def current_weather_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Current conditions with the first element of the weather array (NULL when empty)."""
    t = forecast_table(spark, folder, "weather_current")
    return t.select(
        "latitude", "longitude", "current_dt", "current_temp", "current_weather_id",
        "current_weather_main", "current_weather_description", "current_weather_icon",
    )


def daily_forecast_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per daily element; an element lacking a nested object still yields its row."""
    t = forecast_table(spark, folder, "weather_daily")
    return t.select("latitude", "longitude", "daily_dt", "temp_min", "temp_max", "feels_like_day",
                    "weather_main", "rain", "snow")


def minute_precipitation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per minutely element of each forecast response."""
    t = forecast_table(spark, folder, "weather_minute")
    return t.select("latitude", "longitude", "minute_dt", "precipitation")


def weather_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Warmest maximum, coldest minimum and rainy days per place."""
    t = forecast_table(spark, folder, "weather_daily")
    return t.groupBy("latitude", "longitude").agg(
        F.max("temp_max").alias("max_temp"),
        F.min("temp_min").alias("min_temp"),
        F.count(F.when(F.col("rain") > 0, 1)).alias("rainy_days"),
        F.count(F.lit(1)).alias("days"),
    )


def hourly_temperature_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature over each hour and the two before it, per place."""
    t = forecast_table(spark, folder, "weather_hourly")
    w = Window.partitionBy("latitude", "longitude").orderBy("hourly_dt").rowsBetween(-2, 0)
    return t.select("latitude", "longitude", "hourly_dt", "temp", F.avg("temp").over(w).alias("temp_avg3"))


def minute_precip_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Minute precipitation rolled up to hourly totals per place."""
    t = forecast_table(spark, folder, "weather_minute")
    hour = (F.floor(F.col("minute_dt") / 3600) * 3600).cast("bigint")
    return t.groupBy("latitude", "longitude", hour.alias("hour_dt")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum("precipitation").alias("precipitation"),
    )
