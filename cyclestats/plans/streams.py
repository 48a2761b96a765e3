"""Streaming jobs run over the trip table of a data folder until it is consumed.

Each run starts a query with an available-now trigger on the folder's ``trips.parquet``,
waits for it, and returns the sink's content as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestats.plans.inputs import FEATURED_TRIPS_SQL, table_path
from cyclestats.plans.weather_reports import prepared_weather
from cyclestats.sources.files import is_folder
from cyclestats.storage import run_dir
from cyclestats.streaming import trips as st


def _target(spark: SparkSession, name: str) -> st.StreamTarget:
    base = run_dir(spark, name)
    return st.StreamTarget(sink=f"{base}/sink", checkpoint=f"{base}/checkpoint")


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table as a stream, whether it is a folder of part files or a single file."""
    table = table_path(data_dir, "trips")
    if is_folder(spark, table):
        return st.trip_stream(spark, table)
    return st.trip_stream(spark, data_dir, file_glob="trips.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_trips_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream-clean")
    _run(st.start_clean_sink(_source(spark, data_dir), target))
    return spark.read.parquet(target.sink)


def stream_dedup_by_ride_id(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream-dedup")
    _run(st.start_dedup_sink(_source(spark, data_dir), target))
    return spark.read.parquet(target.sink)


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream-hourly")
    _run(st.start_hourly_usage(_source(spark, data_dir), target))
    return st.hourly_usage_view(spark, target.sink)


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream-windows")
    _run(st.start_hourly_windows(_source(spark, data_dir), target))
    return st.hourly_windows_view(spark, target.sink)


def stream_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream-stations")
    _run(st.start_station_departures(_source(spark, data_dir), target))
    return st.station_departures_view(spark, target.sink)


def stream_rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _target(spark, "stream-rain")
    _run(st.start_rain_impact(_source(spark, data_dir), prepared_weather(spark, data_dir), target))
    return st.rain_impact_view(spark, target.sink)


# DuckDB statements of the final results after the whole trip table has streamed in.

STREAM_HOURLY_USAGE_SQL = FEATURED_TRIPS_SQL + """
SELECT CASE WHEN is_weekend THEN 'Vikend' ELSE 'Radni dan' END AS day_type, member_casual,
       start_hour, count(ride_id) AS total_rides,
       CAST((2 * sum(h) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_duration_minutes
FROM featured GROUP BY is_weekend, member_casual, start_hour
"""

STREAM_HOURLY_WINDOWS_SQL = FEATURED_TRIPS_SQL + """
SELECT date_trunc('hour', started_at) AS window_start,
       date_trunc('hour', started_at) + INTERVAL 1 HOUR AS window_end,
       member_casual, count(*) AS rides
FROM clean GROUP BY 1, 2, 3
"""

STREAM_STATION_DEPARTURES_SQL = FEATURED_TRIPS_SQL + """
SELECT start_station_id, count(*) AS departures,
       count(*) FILTER (WHERE member_casual = 'member') AS member_departures,
       max(started_at) AS last_departure
FROM clean GROUP BY 1
"""
