"""Cleaning, validation and data-quality views of the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestats.operators import cleaning, integrity
from cyclestats.plans.inputs import FEATURED_TRIPS_SQL, load_clean, load_trips


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows passing the required-field, duration and service-area rules."""
    return load_clean(spark, data_dir)


def cleaning_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows fail each cleaning rule, alone and overall."""
    return cleaning.rule_breakdown(load_trips(spark, data_dir))


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing cleaning, with the failed rules in order."""
    return cleaning.quarantine(load_trips(spark, data_dir))


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trip row once."""
    return integrity.dedup_rows(load_trips(spark, data_dir))


def duplicate_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ids on several rows, with the number of distinct rows among them."""
    return integrity.duplicate_ride_ids(load_trips(spark, data_dir))


def undocked_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips ending without a station, per bike type."""
    return integrity.undocked_share(load_trips(spark, data_dir))


def trip_duration_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock and real-instant durations of trips with both times."""
    return integrity.duration_on_instants(load_trips(spark, data_dir))


def distinct_stations_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rides and estimated distinct start stations and routes per day.

    HyperLogLog++ sketches (relative standard deviation 1%) merge map-side, so the cost does
    not grow with the number of distinct stations.
    """
    clean = load_clean(spark, data_dir)
    return clean.groupBy(F.to_date("started_at").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.approx_count_distinct("start_station_id", 0.01).alias("active_stations"),
        F.approx_count_distinct(
            F.struct("start_station_id", "end_station_id"), 0.01
        ).alias("active_routes"),
    )


_CLEAN_COLUMNS = (
    "ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, "
    "end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual"
)

CLEAN_TRIPS_SQL = FEATURED_TRIPS_SQL + f"SELECT {_CLEAN_COLUMNS} FROM clean"

DEDUP_TRIPS_SQL = f"SELECT DISTINCT {_CLEAN_COLUMNS} FROM trips"

DUPLICATE_RIDE_IDS_SQL = f"""
WITH d AS (SELECT {_CLEAN_COLUMNS}, count(*) AS n FROM trips WHERE ride_id IS NOT NULL GROUP BY ALL)
SELECT ride_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows FROM d GROUP BY 1 HAVING sum(n) > 1
"""

UNDOCKED_TRIP_SHARE_SQL = """
SELECT rideable_type, count(*) AS rides, count(*) FILTER (WHERE end_station_id IS NULL) AS undocked_rides,
       CAST((2 * 10000 * count(*) FILTER (WHERE end_station_id IS NULL) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
         AS undocked_share
FROM trips GROUP BY 1
"""

_RULES = """
WITH r AS (
  SELECT *,
    (ride_id IS NULL OR started_at IS NULL OR ended_at IS NULL OR start_station_id IS NULL OR end_station_id IS NULL) AS f_required,
    coalesce(NOT (date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at)) > 60
             AND date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at)) < 86400), TRUE) AS f_duration,
    coalesce(NOT (start_lat BETWEEN 40.4 AND 41.0 AND start_lng BETWEEN -74.5 AND -73.5), TRUE) AS f_area
  FROM trips
)
"""

CLEANING_RULE_BREAKDOWN_SQL = _RULES + """
, n AS (SELECT *, f_required::INT + f_duration::INT + f_area::INT AS k FROM r)
SELECT 'required' AS rule, count(*) FILTER (WHERE f_required) AS failed_rows, count(*) FILTER (WHERE f_required AND k = 1) AS sole_rows FROM n
UNION ALL SELECT 'duration', count(*) FILTER (WHERE f_duration), count(*) FILTER (WHERE f_duration AND k = 1) FROM n
UNION ALL SELECT 'service_area', count(*) FILTER (WHERE f_area), count(*) FILTER (WHERE f_area AND k = 1) FROM n
UNION ALL SELECT 'any', count(*) FILTER (WHERE k > 0), count(*) FILTER (WHERE k > 0) FROM n
"""

QUARANTINE_BAD_TRIPS_SQL = _RULES + f"""
SELECT {_CLEAN_COLUMNS},
       list_filter([CASE WHEN f_required THEN 'required' END, CASE WHEN f_duration THEN 'duration' END,
                    CASE WHEN f_area THEN 'service_area' END], lambda x: x IS NOT NULL) AS reasons
FROM r WHERE f_required OR f_duration OR f_area
"""

TRIP_DURATION_UTC_SQL = """
SELECT ride_id, started_at, ended_at,
       date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at)) AS wall_seconds,
       CAST(epoch(timezone('America/New_York', date_trunc('second', ended_at)))
            - epoch(timezone('America/New_York', date_trunc('second', started_at))) AS BIGINT) AS utc_seconds
FROM trips WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
"""
