"""Loading the input tables and the shared clean and featured trip views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestats.config import CleaningRules
from cyclestats.operators.cleaning import clean_trips
from cyclestats.operators.features import with_features
from cyclestats.schemas import TRIP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema=TRIP_SCHEMA) -> DataFrame:
    """Select the schema's columns by name, casting only those whose type differs."""
    types = dict(df.dtypes)
    return df.select(*[
        F.col(f.name) if types.get(f.name) == f.dataType.simpleString()
        else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema
    ])


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table with the fixed 13-column schema (columns taken by name)."""
    return conform(spark.read.parquet(table_path(data_dir, "trips")))


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly weather table as delivered."""
    return spark.read.parquet(table_path(data_dir, "weather_hourly"))


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator's station list."""
    return spark.read.parquet(table_path(data_dir, "stations"))


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of landed trip export files."""
    return spark.read.parquet(table_path(data_dir, "trip_files"))


def load_clean(spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()) -> DataFrame:
    return clean_trips(load_trips(spark, data_dir), rules)


def load_featured(spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()) -> DataFrame:
    return with_features(load_clean(spark, data_dir, rules))


# DuckDB statement of clean trips with their features; `h` is the duration in hundredths of
# a minute, rounded half-up.
FEATURED_TRIPS_SQL = """
WITH timed AS (
  SELECT *, date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at)) AS d
  FROM trips
),
clean AS (
  SELECT * FROM timed
  WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
    AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    AND d > 60 AND d < 86400
    AND start_lat BETWEEN 40.4 AND 41.0 AND start_lng BETWEEN -74.5 AND -73.5
),
featured AS (
  SELECT *, (10 * d + 3) // 6 AS h, CAST((10 * d + 3) // 6 AS DOUBLE) / 100 AS duration_minutes,
         CAST(hour(started_at) AS INTEGER) AS start_hour,
         CAST(dayofweek(started_at) + 1 AS INTEGER) AS day_of_week,
         dayofweek(started_at) IN (0, 6) AS is_weekend,
         start_station_id = end_station_id AS is_round_trip
  FROM clean
)
"""
