"""Usage and round-trip reports over featured clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestats.operators import usage
from cyclestats.plans.inputs import FEATURED_TRIPS_SQL, load_clean, load_featured


def hourly_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and duration by day type, rider type and start hour (approximate median)."""
    return usage.hourly_usage(load_featured(spark, data_dir))


def hourly_usage_exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly usage with the exact lower median."""
    return usage.hourly_usage(load_featured(spark, data_dir), exact_median=True)


def weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and duration by day of week and rider type."""
    return usage.weekly_usage(load_featured(spark, data_dir))


def daily_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean duration per calendar day and rider type."""
    return usage.daily_usage(load_featured(spark, data_dir))


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, mean duration and round trips per month, rider type and bike type."""
    return usage.monthly_usage(load_featured(spark, data_dir))


def hour_of_week_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and member rides for each hour of the week."""
    return usage.hour_of_week_usage(load_featured(spark, data_dir))


def round_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip counts, share and median duration by rider type and bike type."""
    return usage.round_trip_summary(load_featured(spark, data_dir))


def round_trip_summary_exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip summary with the exact lower median duration of round trips."""
    return usage.round_trip_summary(load_featured(spark, data_dir), exact_median=True)


def ride_speed_by_bike_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line riding speed by bike type and rider type."""
    return usage.riding_speed(load_featured(spark, data_dir))


def trip_duration_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride duration per straight-line distance band and bike type."""
    return usage.duration_by_distance_band(load_featured(spark, data_dir))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly usage with all its subtotals, ready for a dashboard."""
    return usage.usage_cube(load_featured(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes are on the road from each start or end of a trip on."""
    return usage.trips_under_way(load_clean(spark, data_dir))


def distance_by_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line distance by rider type and bike type."""
    return usage.distance_by_rider_type(load_featured(spark, data_dir))


_MEAN_MINUTES = "CAST((2 * sum(h) + count(*)) // (2 * count(*)) AS DOUBLE) / 100"

HOURLY_USAGE_SQL = FEATURED_TRIPS_SQL + f"""
SELECT CASE WHEN is_weekend THEN 'Vikend' ELSE 'Radni dan' END AS day_type, member_casual,
       start_hour, count(ride_id) AS total_rides, {_MEAN_MINUTES} AS avg_duration_minutes,
       round(CAST(quantile_disc(h, 0.5) AS DOUBLE) / 100, 2) AS median_duration_min
FROM featured GROUP BY is_weekend, member_casual, start_hour
ORDER BY is_weekend, member_casual NULLS FIRST, start_hour
"""

WEEKLY_USAGE_SQL = FEATURED_TRIPS_SQL + f"""
SELECT day_of_week, member_casual, count(ride_id) AS total_rides,
       {_MEAN_MINUTES} AS avg_duration_minutes,
       round(CAST(quantile_disc(h, 0.5) AS DOUBLE) / 100, 2) AS median_duration_min
FROM featured GROUP BY day_of_week, member_casual
"""

DAILY_RIDE_COUNTS_SQL = FEATURED_TRIPS_SQL + f"""
SELECT CAST(started_at AS DATE) AS ride_date, member_casual, count(ride_id) AS total_rides,
       {_MEAN_MINUTES} AS avg_duration_minutes
FROM featured GROUP BY 1, 2
"""

MONTHLY_USAGE_SQL = FEATURED_TRIPS_SQL + f"""
SELECT CAST(date_trunc('month', started_at) AS DATE) AS ride_month, member_casual, rideable_type,
       count(ride_id) AS total_rides, {_MEAN_MINUTES} AS avg_duration_minutes,
       count(*) FILTER (WHERE is_round_trip) AS round_trips
FROM featured GROUP BY 1, 2, 3
"""

HOUR_OF_WEEK_USAGE_SQL = FEATURED_TRIPS_SQL + """
SELECT day_of_week, start_hour, count(*) AS total_rides,
       count(*) FILTER (WHERE member_casual = 'member') AS member_rides
FROM featured GROUP BY 1, 2
"""

ROUND_TRIP_SUMMARY_SQL = FEATURED_TRIPS_SQL + """
SELECT member_casual, rideable_type, count(ride_id) AS total_rides,
       count(*) FILTER (WHERE is_round_trip) AS rt_count,
       CAST((2 * 10000 * count(*) FILTER (WHERE is_round_trip) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS rt_percentage,
       round(CAST(quantile_disc(h, 0.5) FILTER (WHERE is_round_trip) AS DOUBLE) / 100, 2)
         AS rt_median_duration_min
FROM featured GROUP BY 1, 2
ORDER BY member_casual NULLS FIRST, rideable_type NULLS FIRST
"""

# Haversine distance of featured trips, as a `dist` CTE to follow FEATURED_TRIPS_SQL.
_DISTANCE_CTE = """
, dist AS (
  SELECT *, round(2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)), 3) AS distance_km
  FROM (SELECT *, pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
                  + cos(radians(start_lat)) * cos(radians(end_lat))
                    * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2) AS a
        FROM featured)
)
"""

DISTANCE_BY_RIDER_TYPE_SQL = FEATURED_TRIPS_SQL + _DISTANCE_CTE + """
SELECT member_casual, rideable_type, count(*) AS rides, count(distance_km) AS rides_with_distance,
       CAST((2 * sum(round(distance_km * 1000)::BIGINT) + count(distance_km)) // (2 * count(distance_km)) AS DOUBLE) / 1000
         AS avg_distance_km,
       max(distance_km) AS max_distance_km
FROM dist GROUP BY 1, 2
"""

# Rides and mean speed of ride_speed_by_bike_type (its median is a sketch estimate).
RIDE_SPEED_MEANS_SQL = FEATURED_TRIPS_SQL + _DISTANCE_CTE + """
SELECT rideable_type, member_casual, count(*) AS rides,
       round(avg(distance_km * 3600.0 / d), 2) AS avg_speed_kmh
FROM dist WHERE distance_km > 0 GROUP BY 1, 2
"""

TRIP_DURATION_BY_DISTANCE_BAND_SQL = FEATURED_TRIPS_SQL + _DISTANCE_CTE + """
, banded AS (
  SELECT *, CASE WHEN distance_km < 1 THEN '0-1 km' WHEN distance_km < 2 THEN '1-2 km'
                 WHEN distance_km < 3 THEN '2-3 km' WHEN distance_km < 5 THEN '3-5 km' ELSE '5+ km' END AS distance_band
  FROM dist WHERE distance_km IS NOT NULL
)
SELECT distance_band, rideable_type, count(ride_id) AS total_rides,
       CAST((2 * sum(h) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_duration_minutes,
       round(CAST(quantile_disc(h, 0.5) AS DOUBLE) / 100, 2) AS median_duration_min
FROM banded GROUP BY 1, 2
"""

USAGE_CUBE_SQL = FEATURED_TRIPS_SQL + """
SELECT concat_ws(',', CASE WHEN grouping(day_type) = 1 THEN 'day_type' END,
                 CASE WHEN grouping(member_casual) = 1 THEN 'member_casual' END,
                 CASE WHEN grouping(start_hour) = 1 THEN 'start_hour' END) AS summed_over,
       day_type, member_casual, start_hour, count(*) AS total_rides,
       CAST((2 * sum(h) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_duration_minutes,
       round(CAST(quantile_disc(h, 0.5) AS DOUBLE) / 100, 2) AS median_duration_min
FROM (SELECT *, CASE WHEN is_weekend THEN 'Vikend' ELSE 'Radni dan' END AS day_type FROM featured)
GROUP BY CUBE (day_type, member_casual, start_hour)
"""

TRIPS_UNDER_WAY_SQL = FEATURED_TRIPS_SQL + """
SELECT changed_at, sum(s)::BIGINT AS started, sum(e)::BIGINT AS ended,
       (sum(sum(s) - sum(e)) OVER (ORDER BY changed_at))::BIGINT AS under_way
FROM (SELECT started_at AS changed_at, 1 AS s, 0 AS e FROM clean UNION ALL SELECT ended_at, 0, 1 FROM clean)
GROUP BY changed_at
"""
