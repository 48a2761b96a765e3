"""Weather impact reports over trips joined to their start hour's weather.

Counts are raw rides; rainy hours are rarer than dry ones, so ``rides_per_condition_hour``
gives the per-hour view as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestats.config import DayTypeLabels, WeatherSettings
from cyclestats.functions.labels import day_type
from cyclestats.functions.measures import half_up_ratio, mean_hundredths
from cyclestats.functions.time import hour_floor
from cyclestats.operators.usage import minutes_h

RIDER = "member_casual"


def _ride_measures():
    return [
        F.count("ride_id").alias("total_rides"),
        F.sum(minutes_h()).alias("_sum_h"),
        F.count("duration_minutes").alias("_n_min"),
    ]


def _avg(name: str = "avg_duration_min"):
    return mean_hundredths(F.col("_sum_h"), F.col("_n_min")).alias(name)


def condition_impact(joined: DataFrame, condition: str = "rain_condition",
                     labels: DayTypeLabels = DayTypeLabels()) -> DataFrame:
    """Rides and mean duration by day type, rider type and a weather condition column.

    Sorted by day type label, rider type and condition.
    """
    dt = day_type(F.col("is_weekend"), labels).alias("day_type")
    agg = joined.groupBy(dt, RIDER, condition).agg(*_ride_measures())
    return agg.orderBy("day_type", RIDER, condition).select(
        "day_type", RIDER, condition, "total_rides", _avg()
    )


def temperature_impact(joined: DataFrame) -> DataFrame:
    """Rides and mean duration by temperature band and rider type, sorted by band label."""
    agg = joined.groupBy("temp_category", RIDER).agg(*_ride_measures())
    return agg.orderBy("temp_category", RIDER).select(
        "temp_category", RIDER, "total_rides", _avg()
    )


def hours_and_rides(prepared: DataFrame, joined: DataFrame, keys: list[str]) -> DataFrame:
    """Weather hours per condition combination with the rides and mean duration in them.

    Rides are aggregated per combination before the join, so the join is between two
    small aggregates.
    """
    hours = prepared.groupBy(*keys).agg(F.count(F.lit(1)).alias("weather_hours"))
    rides = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.sum(minutes_h()).alias("_sum_h"),
        F.count("duration_minutes").alias("_n_min"),
    )
    return hours.join(rides, keys, "left").select(
        *keys,
        "weather_hours",
        F.coalesce(F.col("total_rides"), F.lit(0)).alias("total_rides"),
        F.col("_sum_h"),
        F.col("_n_min"),
    )


def condition_matrix(prepared: DataFrame, joined: DataFrame) -> DataFrame:
    """Hours, rides and mean duration for every temperature/rain/wind combination present."""
    keys = ["temp_category", "rain_condition", "wind_condition"]
    return hours_and_rides(prepared, joined, keys).select(
        *keys, "weather_hours", "total_rides", _avg()
    ).orderBy(*keys)


def rides_per_condition_hour(prepared: DataFrame, joined: DataFrame,
                             condition: str = "rain_condition") -> DataFrame:
    """Rides per hour of each condition: raw rides divided by the hours it occurred."""
    return hours_and_rides(prepared, joined, [condition]).select(
        condition,
        "weather_hours",
        "total_rides",
        half_up_ratio(F.col("total_rides"), F.col("weather_hours"), 2).alias("rides_per_hour"),
    ).orderBy(condition)


def rain_spells(clean: DataFrame, prepared: DataFrame, settings: WeatherSettings = WeatherSettings()) -> DataFrame:
    """Rides in each run of consecutive rainy hours against those usual in dry hours at the same
    hours of day, on weekends or other days.

    Trips are counted per hour first. All that is numbered in one window is one row per rainy
    hour, a few thousand a year.
    """
    rides = clean.groupBy(hour_floor("started_at").alias("ts_join_key")).agg(F.count(F.lit(1)).alias("rides"))
    hours = prepared.select("ts_join_key", "prcp", "rain_condition").join(rides, "ts_join_key", "left").withColumns({
        "rides": F.coalesce("rides", F.lit(0).cast("long")),
        "hour": F.hour("ts_join_key"),
        "weekend": F.weekday("ts_join_key") >= 5,
    })
    usual = hours.where(F.col("rain_condition") == settings.dry_label).groupBy("hour", "weekend").agg(
        F.avg("rides").alias("usual")
    )
    hour_number = F.unix_timestamp("ts_join_key") / 3600
    rainy = hours.where(F.col("rain_condition") == settings.rainy_label).withColumn(
        "spell", hour_number.cast("long") - F.row_number().over(Window.orderBy("ts_join_key"))
    )
    return (
        rainy.join(usual, ["hour", "weekend"], "left")
        .groupBy("spell")
        .agg(
            F.min("ts_join_key").alias("spell_start"),
            F.count(F.lit(1)).alias("hours"),
            F.sum("prcp").alias("prcp_mm"),
            F.sum("rides").alias("rides"),
            F.when(F.count("usual") == F.count(F.lit(1)), F.sum("usual")).alias("expected_rides"),
        )
        .drop("spell")
        .withColumn("ride_ratio", F.col("rides") / F.nullif(F.col("expected_rides"), F.lit(0.0)))
    )
