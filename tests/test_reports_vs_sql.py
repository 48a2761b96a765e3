"""Every report equals its DuckDB statement on the sf0.01 tables."""

import pytest

from cyclestats.plans import fleet_reports, jobs, quality, station_reports, steps, trip_reports, weather_reports
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (trip_reports.hourly_usage_report, trip_reports.HOURLY_USAGE_SQL),
    (trip_reports.hourly_usage_exact_median, trip_reports.HOURLY_USAGE_SQL),
    (trip_reports.weekly_usage, trip_reports.WEEKLY_USAGE_SQL),
    (trip_reports.daily_ride_counts, trip_reports.DAILY_RIDE_COUNTS_SQL),
    (trip_reports.monthly_usage, trip_reports.MONTHLY_USAGE_SQL),
    (trip_reports.hour_of_week_usage, trip_reports.HOUR_OF_WEEK_USAGE_SQL),
    (trip_reports.round_trip_report, trip_reports.ROUND_TRIP_SUMMARY_SQL),
    (trip_reports.round_trip_summary_exact_median, trip_reports.ROUND_TRIP_SUMMARY_SQL),
    (trip_reports.distance_by_rider_type, trip_reports.DISTANCE_BY_RIDER_TYPE_SQL),
    (trip_reports.trip_duration_by_distance_band, trip_reports.TRIP_DURATION_BY_DISTANCE_BAND_SQL),
    (trip_reports.usage_cube, trip_reports.USAGE_CUBE_SQL),
    (trip_reports.trips_under_way, trip_reports.TRIPS_UNDER_WAY_SQL),
    (fleet_reports.undocked_trip_station, fleet_reports.UNDOCKED_TRIP_STATION_SQL),
    (station_reports.station_profile_report, station_reports.STATION_PROFILE_SQL),
    (station_reports.station_profile_by_id, station_reports.STATION_PROFILE_BY_ID_SQL),
    (station_reports.busiest_stations, station_reports.BUSIEST_STATIONS_SQL),
    (station_reports.top_round_trip_stations, station_reports.TOP_ROUND_TRIP_STATIONS_SQL),
    (station_reports.station_hourly_departures, station_reports.STATION_HOURLY_DEPARTURES_SQL),
    (station_reports.station_peak_hour, station_reports.STATION_PEAK_HOUR_SQL),
    (station_reports.top_destinations_per_station, station_reports.TOP_DESTINATIONS_SQL),
    (station_reports.station_daily_net_flow, station_reports.STATION_DAILY_NET_FLOW_SQL),
    (station_reports.station_rebalancing_need, station_reports.STATION_REBALANCING_NEED_SQL),
    (station_reports.casual_share_trend, station_reports.CASUAL_SHARE_TREND_SQL),
    (station_reports.station_dimension_build, station_reports.STATION_DIMENSION_SQL),
    (station_reports.station_id_name_conflicts, station_reports.STATION_ID_NAME_CONFLICTS_SQL),
    (station_reports.route_stats, station_reports.ROUTE_STATS_SQL),
    (station_reports.route_stats_exact_median, station_reports.ROUTE_STATS_EXACT_MEDIAN_SQL),
    (station_reports.route_report, station_reports.ROUTE_REPORT_SQL),
    (station_reports.top_ten_routes, station_reports.TOP_TEN_ROUTES_SQL),
    (station_reports.route_stats_by_id, station_reports.ROUTE_STATS_BY_ID_SQL),
    (weather_reports.weather_prepared, weather_reports.WEATHER_PREPARED_SQL),
    (weather_reports.weather_prepared_local_period, weather_reports.WEATHER_PREPARED_LOCAL_PERIOD_SQL),
    (weather_reports.weather_prepared_all_hours, weather_reports.WEATHER_PREPARED_ALL_HOURS_SQL),
    (weather_reports.weather_local_times, weather_reports.WEATHER_LOCAL_TIMES_SQL),
    (weather_reports.weather_dst_duplicates, weather_reports.WEATHER_DST_DUPLICATES_SQL),
    (weather_reports.weather_missing_hours, weather_reports.WEATHER_MISSING_HOURS_SQL),
    (weather_reports.rain_impact_report, weather_reports.RAIN_IMPACT_SQL),
    (weather_reports.rain_impact_all_trips, weather_reports.RAIN_IMPACT_ALL_TRIPS_SQL),
    (weather_reports.rain_impact_local_period, weather_reports.RAIN_IMPACT_LOCAL_PERIOD_SQL),
    (weather_reports.wind_impact, weather_reports.WIND_IMPACT_SQL),
    (weather_reports.temperature_impact_report, weather_reports.TEMPERATURE_IMPACT_SQL),
    (weather_reports.temperature_impact_unknown_label, weather_reports.TEMPERATURE_IMPACT_UNKNOWN_LABEL_SQL),
    (weather_reports.unmatched_trip_hours, weather_reports.UNMATCHED_TRIP_HOURS_SQL),
    (weather_reports.weather_condition_matrix, weather_reports.WEATHER_CONDITION_MATRIX_SQL),
    (weather_reports.rides_per_weather_hour, weather_reports.RIDES_PER_WEATHER_HOUR_SQL),
    (quality.clean_trips, quality.CLEAN_TRIPS_SQL),
    (quality.dedup_trips, quality.DEDUP_TRIPS_SQL),
    (quality.duplicate_ride_ids, quality.DUPLICATE_RIDE_IDS_SQL),
    (quality.undocked_trip_share, quality.UNDOCKED_TRIP_SHARE_SQL),
    (quality.cleaning_rule_breakdown, quality.CLEANING_RULE_BREAKDOWN_SQL),
    (quality.quarantine_bad_trips, quality.QUARANTINE_BAD_TRIPS_SQL),
    (quality.trip_duration_utc, quality.TRIP_DURATION_UTC_SQL),
    (steps.trip_duration, steps.TRIP_DURATION_SQL),
    (steps.filter_required, steps.FILTER_REQUIRED_SQL),
    (steps.filter_duration, steps.FILTER_DURATION_SQL),
    (steps.filter_service_area, steps.FILTER_SERVICE_AREA_SQL),
    (steps.duration_features, steps.DURATION_FEATURES_SQL),
    (steps.calendar_features, steps.CALENDAR_FEATURES_SQL),
    (steps.weekend_flag, steps.WEEKEND_FLAG_SQL),
    (steps.round_trip_flag, steps.ROUND_TRIP_FLAG_SQL),
    (steps.haversine_distance, steps.HAVERSINE_DISTANCE_SQL),
    (steps.day_type_label, steps.DAY_TYPE_LABEL_SQL),
    (steps.hour_bucket, steps.HOUR_BUCKET_SQL),
    (steps.weather_timestamp, steps.WEATHER_TIMESTAMP_SQL),
    (steps.weather_local_time, steps.WEATHER_LOCAL_TIME_SQL),
    (steps.weather_period, steps.WEATHER_PERIOD_SQL),
    (steps.temperature_band, steps.TEMPERATURE_BAND_SQL),
    (steps.rain_condition, steps.RAIN_CONDITION_SQL),
    (steps.wind_condition, steps.WIND_CONDITION_SQL),
    (fleet_reports.station_fill_levels, fleet_reports.STATION_FILL_LEVELS_SQL),
    (fleet_reports.station_outage_time, fleet_reports.STATION_OUTAGE_TIME_SQL),
    (fleet_reports.station_name_history, fleet_reports.STATION_NAME_HISTORY_SQL),
    (fleet_reports.trips_station_conform, fleet_reports.TRIPS_STATION_CONFORM_SQL),
    (fleet_reports.rain_spell_rides, fleet_reports.RAIN_SPELL_RIDES_SQL),
    (jobs.report_csv_export, trip_reports.HOURLY_USAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, scale):
    folder = f"{data_root}/{scale}"
    actual = rows_of_spark(query(spark, folder))
    expected = rows_of_sql(duck(folder), sql)
    assert_same_rows(actual, expected)
