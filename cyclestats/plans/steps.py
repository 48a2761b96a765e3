"""Single pipeline steps applied on their own to the full tables, for inspecting one rule,
feature or label at a time. Each returns the input rows with the step's columns, or the
rows a rule keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestats.config import DayTypeLabels, WeatherSettings
from cyclestats.functions.geo import haversine_km
from cyclestats.functions import labels as label_fns
from cyclestats.functions.labels import day_type, is_weekend
from cyclestats.functions.measures import hundredths_to_minutes, minute_hundredths
from cyclestats.functions.time import hour_floor, utc_hour, utc_to_local, whole_seconds_between
from cyclestats.operators import cleaning
from cyclestats.operators.weather import select_weather_columns
from cyclestats.plans.inputs import load_trips, load_weather
from cyclestats.schemas import TRIP_COLUMNS

_SETTINGS = WeatherSettings()


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its whole-second duration."""
    return cleaning.trip_duration(load_trips(spark, data_dir))


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose ride id, both times and both station ids are present."""
    return load_trips(spark, data_dir).filter(cleaning.has_required())


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips lasting strictly between 60 and 86,400 whole seconds."""
    return load_trips(spark, data_dir).filter(cleaning.valid_duration())


def filter_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips starting inside the inclusive service-area box."""
    return load_trips(spark, data_dir).filter(cleaning.in_service_area())


def duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with both times, with duration in seconds and in minutes (2 decimals)."""
    trips = load_trips(spark, data_dir).filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    seconds = whole_seconds_between("started_at", "ended_at")
    return trips.select(*TRIP_COLUMNS, seconds.alias("duration_seconds"),
                        hundredths_to_minutes(minute_hundredths(seconds)).alias("duration_minutes"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a start time, with start hour and day of week (1 Sunday .. 7 Saturday)."""
    trips = load_trips(spark, data_dir).filter(F.col("started_at").isNotNull())
    return trips.select(*TRIP_COLUMNS, F.hour("started_at").alias("start_hour"),
                        F.dayofweek("started_at").alias("day_of_week"))


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its weekend flag (False when the start is missing)."""
    return load_trips(spark, data_dir).withColumn("is_weekend", is_weekend(F.dayofweek("started_at")))


def day_type_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the report label of its weekend flag."""
    labels = DayTypeLabels()
    return load_trips(spark, data_dir).withColumn(
        "day_type", day_type(is_weekend(F.dayofweek("started_at"), labels), labels)
    )


def round_trip_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with whether it ends at its start station id (exact text)."""
    return load_trips(spark, data_dir).withColumn(
        "is_round_trip", F.col("start_station_id") == F.col("end_station_id")
    )


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its straight-line distance in km (NULL without both points)."""
    return load_trips(spark, data_dir).withColumn(
        "distance_km", haversine_km(F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng"))
    )


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a start time, with the start truncated to the hour (the join key)."""
    trips = load_trips(spark, data_dir).filter(F.col("started_at").isNotNull())
    return trips.withColumn("ts_join_key", hour_floor("started_at"))


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_weather_columns(load_weather(spark, data_dir))


def weather_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather row with the timestamp of its UTC parts (NULL for impossible parts)."""
    return _weather(spark, data_dir).withColumn("weather_ts_utc", utc_hour("year", "month", "day", "hour"))


def weather_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows of the default period, read from the UTC parts."""
    year, month = _SETTINGS.period
    return _weather(spark, data_dir).filter((F.col("year") == year) & (F.col("month") == month))


def temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather row with its temperature band label."""
    return _weather(spark, data_dir).withColumn("temp_category", label_fns.temperature_band(F.col("temp"), _SETTINGS))


def rain_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather row with its rain label."""
    return _weather(spark, data_dir).withColumn("rain_condition", label_fns.rain_condition(F.col("prcp"), _SETTINGS))


def wind_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather row with its wind label."""
    return _weather(spark, data_dir).withColumn("wind_condition", label_fns.wind_condition(F.col("wspd"), _SETTINGS))


def weather_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather row with its New York wall-clock hour."""
    utc = utc_hour("year", "month", "day", "hour")
    return _weather(spark, data_dir).withColumn("weather_ts", utc_to_local(utc, _SETTINGS.zone))


_TRIPS = (
    "ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, "
    "end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual"
)
_SECONDS = "date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at))"
_WEATHER = "year, month, day, hour, CAST(temp AS DOUBLE) AS temp, CAST(prcp AS DOUBLE) AS prcp, CAST(wspd AS DOUBLE) AS wspd"
_VALID_PARTS = ("month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23 AND day >= 1 "
                "AND day <= day(last_day(make_date(year, month, 1)))")

TRIP_DURATION_SQL = f"SELECT {_TRIPS}, {_SECONDS} AS trip_duration_seconds FROM trips"

FILTER_REQUIRED_SQL = f"""SELECT {_TRIPS} FROM trips
WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
  AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL"""

FILTER_DURATION_SQL = f"SELECT {_TRIPS} FROM trips WHERE {_SECONDS} > 60 AND {_SECONDS} < 86400"

FILTER_SERVICE_AREA_SQL = f"""SELECT {_TRIPS} FROM trips
WHERE start_lat BETWEEN 40.4 AND 41.0 AND start_lng BETWEEN -74.5 AND -73.5"""

DURATION_FEATURES_SQL = f"""SELECT {_TRIPS}, {_SECONDS} AS duration_seconds,
  CASE WHEN {_SECONDS} >= 0 THEN (10 * {_SECONDS} + 3) // 6 ELSE -((-10 * {_SECONDS} + 3) // 6) END / 100.0
    AS duration_minutes
FROM trips WHERE started_at IS NOT NULL AND ended_at IS NOT NULL"""

CALENDAR_FEATURES_SQL = f"""SELECT {_TRIPS}, hour(started_at) AS start_hour, dayofweek(started_at) + 1 AS day_of_week
FROM trips WHERE started_at IS NOT NULL"""

WEEKEND_FLAG_SQL = f"SELECT {_TRIPS}, coalesce(dayofweek(started_at) IN (0, 6), FALSE) AS is_weekend FROM trips"

DAY_TYPE_LABEL_SQL = f"""SELECT {_TRIPS},
  CASE WHEN coalesce(dayofweek(started_at) IN (0, 6), FALSE) THEN 'Vikend' ELSE 'Radni dan' END AS day_type FROM trips"""

ROUND_TRIP_FLAG_SQL = f"SELECT {_TRIPS}, start_station_id = end_station_id AS is_round_trip FROM trips"

HAVERSINE_DISTANCE_SQL = f"""SELECT {_TRIPS}, round(2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)), 3) AS distance_km
FROM (SELECT *, pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
                + cos(radians(start_lat)) * cos(radians(end_lat))
                  * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2) AS a FROM trips)"""

HOUR_BUCKET_SQL = f"SELECT {_TRIPS}, date_trunc('hour', started_at) AS ts_join_key FROM trips WHERE started_at IS NOT NULL"

WEATHER_TIMESTAMP_SQL = f"""SELECT {_WEATHER},
  CASE WHEN {_VALID_PARTS} THEN make_timestamp(year, month, day, hour, 0, 0) END AS weather_ts_utc FROM weather_hourly"""

WEATHER_LOCAL_TIME_SQL = f"""SELECT {_WEATHER},
  timezone('America/New_York', timezone('UTC', CASE WHEN {_VALID_PARTS} THEN make_timestamp(year, month, day, hour, 0, 0) END))
    AS weather_ts FROM weather_hourly"""

WEATHER_PERIOD_SQL = f"SELECT {_WEATHER} FROM weather_hourly WHERE year = 2024 AND month = 10"

TEMPERATURE_BAND_SQL = f"""SELECT {_WEATHER},
  CASE WHEN temp < 5 THEN 'Vrlo hladno (<5°C)' WHEN temp < 10 THEN 'Hladno (5-10°C)'
       WHEN temp < 15 THEN 'Umjereno (10-15°C)' WHEN temp < 20 THEN 'Toplo (15-20°C)'
       ELSE ' Vrlo toplo (>=20°C)' END AS temp_category FROM weather_hourly"""

RAIN_CONDITION_SQL = f"""SELECT {_WEATHER}, CASE WHEN prcp IS NULL OR prcp = 0 THEN 'Dry' ELSE 'Rainy' END AS rain_condition
FROM weather_hourly"""

WIND_CONDITION_SQL = f"SELECT {_WEATHER}, CASE WHEN wspd > 20 THEN 'Windy' ELSE 'Calm' END AS wind_condition FROM weather_hourly"
