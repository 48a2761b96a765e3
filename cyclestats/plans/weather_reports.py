"""Weather preparation, the trip-weather join and the weather impact reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cyclestats.config import WeatherSettings
from cyclestats.operators import impact, weather
from cyclestats.plans.inputs import FEATURED_TRIPS_SQL, load_featured, load_weather, table_path

DEFAULT = WeatherSettings()
LOCAL_PERIOD = replace(DEFAULT, period_basis="local")
ALL_HOURS = replace(DEFAULT, period=None)
UNKNOWN_TEMPERATURE = replace(DEFAULT, unknown_temp_label="unknown")


def prepared_weather(spark: SparkSession, data_dir: str, settings: WeatherSettings = DEFAULT) -> DataFrame:
    return weather.prepare_weather(load_weather(spark, data_dir), settings)


def joined_trips(spark: SparkSession, data_dir: str, settings: WeatherSettings = DEFAULT,
                 how: str = "inner") -> DataFrame:
    return weather.attach_weather(
        load_featured(spark, data_dir), prepared_weather(spark, data_dir, settings), how=how,
        settings=settings,
    )


def weather_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared weather of October 2024 (UTC month), one row per New York hour key."""
    return prepared_weather(spark, data_dir)


def weather_prepared_local_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared weather of October 2024 as a New York month."""
    return prepared_weather(spark, data_dir, LOCAL_PERIOD)


def weather_prepared_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared weather of every valid hour of the file."""
    return prepared_weather(spark, data_dir, ALL_HOURS)


def weather_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather row with its UTC and New York timestamps."""
    return weather.local_times(load_weather(spark, data_dir))


def weather_dst_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """New York hours that receive more than one weather observation."""
    return weather.dst_duplicates(load_weather(spark, data_dir))


def weather_gaps_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city's weather for every hour, completed from surrounding stations and hours."""
    nearby = spark.read.parquet(table_path(data_dir, "weather_observations"))
    return weather.fill_gaps(
        prepared_weather(spark, data_dir, ALL_HOURS),
        weather.prepare_weather(nearby, ALL_HOURS, "weather_station_id"),
        ALL_HOURS,
    )


def weather_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of October 2024 (UTC) without a weather row."""
    year, month = DEFAULT.period
    return weather.missing_hours(spark, load_weather(spark, data_dir), year, month)


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured clean trips with the weather of their start hour; unmatched trips dropped."""
    return joined_trips(spark, data_dir)


def trips_with_weather_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every featured clean trip with the weather of its start hour, or NULL weather."""
    return joined_trips(spark, data_dir, how="left")


def unmatched_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start hours of clean trips without a weather row, with their trip counts."""
    return weather.unmatched_hours(load_featured(spark, data_dir), prepared_weather(spark, data_dir))


def rain_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean duration in dry and rainy hours by day type and rider type."""
    return impact.condition_impact(joined_trips(spark, data_dir), "rain_condition")


def rain_impact_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain impact keeping trips without weather under a NULL condition."""
    return impact.condition_impact(joined_trips(spark, data_dir, how="left"), "rain_condition")


def rain_impact_local_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain impact over October 2024 as a New York month."""
    return impact.condition_impact(joined_trips(spark, data_dir, LOCAL_PERIOD), "rain_condition")


def wind_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean duration in calm and windy hours by day type and rider type."""
    return impact.condition_impact(joined_trips(spark, data_dir), "wind_condition")


def temperature_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean duration by temperature band and rider type."""
    return impact.temperature_impact(joined_trips(spark, data_dir))


def temperature_impact_unknown_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature impact with missing temperatures in an ``unknown`` band."""
    return impact.temperature_impact(joined_trips(spark, data_dir, UNKNOWN_TEMPERATURE))


def weather_condition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours, rides and mean duration per temperature/rain/wind combination."""
    return impact.condition_matrix(prepared_weather(spark, data_dir), joined_trips(spark, data_dir))


def rides_per_weather_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per hour of dry and of rainy weather."""
    return impact.rides_per_condition_hour(
        prepared_weather(spark, data_dir), joined_trips(spark, data_dir)
    )


# DuckDB statement of prepared weather; `{period}` filters the keyed rows.
_PREPARED_TEMPLATE = """
, wx AS (
  SELECT *, make_timestamp(year, month, day, hour, 0, 0) AS utc_ts FROM weather_hourly
  WHERE month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23 AND day >= 1
    AND day <= day(last_day(make_date(year, month, 1)))
),
keyed AS (
  SELECT *, date_trunc('hour', timezone('America/New_York', timezone('UTC', utc_ts))) AS ts_join_key FROM wx
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ts_join_key
            ORDER BY utc_ts, temp NULLS FIRST, prcp NULLS FIRST, wspd NULLS FIRST) AS rn
  FROM keyed WHERE {period}
),
prepared AS (
  SELECT ts_join_key, temp,
         CASE WHEN temp < 5 THEN 'Vrlo hladno (<5°C)' WHEN temp < 10 THEN 'Hladno (5-10°C)'
              WHEN temp < 15 THEN 'Umjereno (10-15°C)' WHEN temp < 20 THEN 'Toplo (15-20°C)'
              {unknown} ELSE ' Vrlo toplo (>=20°C)' END AS temp_category,
         prcp, CASE WHEN prcp IS NULL OR prcp = 0 THEN 'Dry' ELSE 'Rainy' END AS rain_condition,
         wspd, CASE WHEN wspd > 20 THEN 'Windy' ELSE 'Calm' END AS wind_condition
  FROM ranked WHERE rn = 1
)
"""

_UTC_OCTOBER = "year = 2024 AND month = 10"
_PREPARED = _PREPARED_TEMPLATE.format(period=_UTC_OCTOBER, unknown="")

WEATHER_PREPARED_SQL = "WITH base AS (SELECT 1)" + _PREPARED + " SELECT * FROM prepared"

WEATHER_PREPARED_LOCAL_PERIOD_SQL = (
    "WITH base AS (SELECT 1)"
    + _PREPARED_TEMPLATE.format(
        period="ts_join_key BETWEEN TIMESTAMP '2024-10-01 00:00:00' AND TIMESTAMP '2024-10-31 23:00:00'",
        unknown="",
    )
    + " SELECT * FROM prepared"
)

# Follows a WITH clause.
PREPARED_ALL_HOURS_CTE = _PREPARED_TEMPLATE.format(period="TRUE", unknown="")

WEATHER_PREPARED_ALL_HOURS_SQL = "WITH base AS (SELECT 1)" + PREPARED_ALL_HOURS_CTE + " SELECT * FROM prepared"

_JOINED = FEATURED_TRIPS_SQL + _PREPARED + """
, joined AS (
  SELECT f.*, p.* EXCLUDE (ts_join_key)
  FROM featured f JOIN prepared p ON date_trunc('hour', f.started_at) = p.ts_join_key
)
"""

_MEAN = "CAST((2 * sum(h) + count(*)) // (2 * count(*)) AS DOUBLE) / 100"

RAIN_IMPACT_SQL = _JOINED + f"""
SELECT CASE WHEN is_weekend THEN 'Vikend' ELSE 'Radni dan' END AS day_type, member_casual,
       rain_condition, count(ride_id) AS total_rides, {_MEAN} AS avg_duration_min
FROM joined GROUP BY 1, 2, 3
"""

WIND_IMPACT_SQL = _JOINED + f"""
SELECT CASE WHEN is_weekend THEN 'Vikend' ELSE 'Radni dan' END AS day_type, member_casual,
       wind_condition, count(ride_id) AS total_rides, {_MEAN} AS avg_duration_min
FROM joined GROUP BY 1, 2, 3
"""

TEMPERATURE_IMPACT_SQL = _JOINED + f"""
SELECT temp_category, member_casual, count(ride_id) AS total_rides, {_MEAN} AS avg_duration_min
FROM joined GROUP BY 1, 2
"""

TEMPERATURE_IMPACT_UNKNOWN_LABEL_SQL = (
    FEATURED_TRIPS_SQL
    + _PREPARED_TEMPLATE.format(period=_UTC_OCTOBER, unknown="WHEN temp IS NULL THEN 'unknown'")
    + f"""
, joined AS (
  SELECT f.*, p.* EXCLUDE (ts_join_key)
  FROM featured f JOIN prepared p ON date_trunc('hour', f.started_at) = p.ts_join_key
)
SELECT temp_category, member_casual, count(ride_id) AS total_rides, {_MEAN} AS avg_duration_min
FROM joined GROUP BY 1, 2
"""
)

RAIN_IMPACT_ALL_TRIPS_SQL = FEATURED_TRIPS_SQL + _PREPARED + f"""
SELECT CASE WHEN is_weekend THEN 'Vikend' ELSE 'Radni dan' END AS day_type, member_casual,
       p.rain_condition, count(ride_id) AS total_rides, {_MEAN} AS avg_duration_min
FROM featured f LEFT JOIN prepared p ON date_trunc('hour', f.started_at) = p.ts_join_key
GROUP BY 1, 2, 3
"""

RAIN_IMPACT_LOCAL_PERIOD_SQL = (
    FEATURED_TRIPS_SQL
    + _PREPARED_TEMPLATE.format(
        period="ts_join_key BETWEEN TIMESTAMP '2024-10-01 00:00:00' AND TIMESTAMP '2024-10-31 23:00:00'",
        unknown="",
    )
    + f"""
SELECT CASE WHEN is_weekend THEN 'Vikend' ELSE 'Radni dan' END AS day_type, member_casual,
       p.rain_condition, count(ride_id) AS total_rides, {_MEAN} AS avg_duration_min
FROM featured f JOIN prepared p ON date_trunc('hour', f.started_at) = p.ts_join_key
GROUP BY 1, 2, 3
"""
)

UNMATCHED_TRIP_HOURS_SQL = FEATURED_TRIPS_SQL + _PREPARED + """
SELECT date_trunc('hour', started_at) AS trip_hour, count(*) AS rides
FROM featured WHERE date_trunc('hour', started_at) NOT IN (SELECT ts_join_key FROM prepared)
GROUP BY 1
"""

WEATHER_CONDITION_MATRIX_SQL = _JOINED + """
, hours AS (SELECT temp_category, rain_condition, wind_condition, count(*) AS weather_hours FROM prepared GROUP BY 1, 2, 3),
rides AS (SELECT temp_category, rain_condition, wind_condition, count(*) AS total_rides, sum(h) AS sh FROM joined GROUP BY 1, 2, 3)
SELECT temp_category, rain_condition, wind_condition, weather_hours, coalesce(total_rides, 0) AS total_rides,
       CASE WHEN total_rides > 0 THEN CAST((2 * sh + total_rides) // (2 * total_rides) AS DOUBLE) / 100 END AS avg_duration_min
FROM hours LEFT JOIN rides USING (temp_category, rain_condition, wind_condition)
"""

RIDES_PER_WEATHER_HOUR_SQL = _JOINED + """
, hours AS (SELECT rain_condition, count(*) AS weather_hours FROM prepared GROUP BY 1),
rides AS (SELECT rain_condition, count(*) AS total_rides FROM joined GROUP BY 1)
SELECT rain_condition, weather_hours, coalesce(total_rides, 0) AS total_rides,
       CAST((2 * 100 * coalesce(total_rides, 0) + weather_hours) // (2 * weather_hours) AS DOUBLE) / 100 AS rides_per_hour
FROM hours LEFT JOIN rides USING (rain_condition)
"""

WEATHER_LOCAL_TIMES_SQL = """
WITH v AS (
  SELECT year, month, day, hour,
         CASE WHEN month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23 AND day >= 1
                   AND day <= day(last_day(make_date(year, month, 1)))
              THEN make_timestamp(year, month, day, hour, 0, 0) END AS weather_ts_utc
  FROM weather_hourly
)
SELECT *, timezone('America/New_York', timezone('UTC', weather_ts_utc)) AS weather_ts FROM v
"""

WEATHER_DST_DUPLICATES_SQL = """
WITH v AS (
  SELECT *, make_timestamp(year, month, day, hour, 0, 0) AS utc_ts FROM weather_hourly
  WHERE month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23 AND day >= 1
    AND day <= day(last_day(make_date(year, month, 1)))
),
k AS (SELECT *, timezone('America/New_York', timezone('UTC', utc_ts)) AS ts_join_key FROM v)
SELECT ts_join_key, count(*) AS observations, count(DISTINCT utc_ts) AS utc_hours,
       count(DISTINCT (year, month, day, hour, temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, tsun, coco)) AS distinct_rows
FROM k GROUP BY 1 HAVING count(*) > 1
"""

WEATHER_MISSING_HOURS_SQL = """
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-10-01 00:00:00', TIMESTAMP '2024-10-31 23:00:00', INTERVAL 1 HOUR)) AS utc_hour
)
SELECT utc_hour, timezone('America/New_York', timezone('UTC', utc_hour)) AS local_hour
FROM hours
WHERE NOT EXISTS (
  SELECT 1 FROM weather_hourly w
  WHERE w.year = year(utc_hour) AND w.month = month(utc_hour) AND w.day = day(utc_hour) AND w.hour = hour(utc_hour)
)
"""
