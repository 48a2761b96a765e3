"""Edge cases of cleaning, features, weather preparation, the join and the measures."""

import datetime as dt

import pytest

from cyclestats.config import WeatherSettings
from cyclestats.operators import cleaning, impact, routes, stations, usage, weather
from cyclestats.operators.features import with_features
from tests.rows import seconds_later, trip, trips_df, weather_df


def featured(spark, rows):
    return with_features(cleaning.clean_trips(trips_df(spark, rows)))


def test_base_row_features(spark):
    r = featured(spark, [trip()]).first()
    assert (r.trip_duration_seconds, r.duration_seconds, r.duration_minutes) == (600, 600, 10.0)
    assert (r.start_hour, r.day_of_week, r.is_weekend, r.is_round_trip) == (8, 2, False, False)
    assert r.distance_km == 1.112


@pytest.mark.parametrize("seconds,kept", [(-5, False), (0, False), (60, False), (61, True),
                                          (86399, True), (86400, False)])
def test_duration_bounds_are_exclusive(spark, seconds, kept):
    rows = featured(spark, [trip(ended_at=seconds_later(seconds))]).collect()
    assert bool(rows) == kept


def test_duration_minutes_rounding(spark):
    rows = featured(spark, [trip(ended_at=seconds_later(61)), trip(ended_at=seconds_later(86399))]).collect()
    assert sorted(r.duration_minutes for r in rows) == [1.02, 1439.98]


def test_duration_truncates_each_end_to_the_second(spark):
    start = dt.datetime(2024, 10, 7, 8, 0, 0, 900000)
    end = dt.datetime(2024, 10, 7, 8, 1, 1, 100000)
    r = featured(spark, [trip(started_at=start, ended_at=end)]).first()
    assert r.duration_seconds == 61


@pytest.mark.parametrize("column", ["ride_id", "started_at", "ended_at", "start_station_id", "end_station_id"])
def test_required_columns(spark, column):
    assert featured(spark, [trip(**{column: None})]).count() == 0


@pytest.mark.parametrize("lat,lng,kept", [(40.4, -74.5, True), (41.0, -73.5, True), (40.399, -74.0, False),
                                          (41.001, -74.0, False), (None, -74.0, False), (40.7, None, False)])
def test_service_area_is_inclusive_and_null_fails(spark, lat, lng, kept):
    assert (featured(spark, [trip(start_lat=lat, start_lng=lng)]).count() == 1) == kept


def test_null_end_point_keeps_trip_with_null_distance(spark):
    r = featured(spark, [trip(end_lat=None)]).first()
    assert r.distance_km is None


@pytest.mark.parametrize("day,dow,weekend", [(5, 7, True), (6, 1, True), (7, 2, False)])
def test_weekend_days(spark, day, dow, weekend):
    start = dt.datetime(2024, 10, day, 12, 0)
    r = featured(spark, [trip(started_at=start, ended_at=start + dt.timedelta(minutes=5))]).first()
    assert (r.day_of_week, r.is_weekend) == (dow, weekend)


def test_weekend_flag_depends_on_start_only(spark):
    start = dt.datetime(2024, 10, 11, 23, 55)  # Friday
    r = featured(spark, [trip(started_at=start, ended_at=start + dt.timedelta(minutes=10))]).first()
    assert (r.is_weekend, r.start_hour) == (False, 23)


def test_round_trip_compares_ids_as_text(spark):
    rows = featured(spark, [trip(ride_id="a", end_station_id="1.10", end_station_name="Other"),
                            trip(ride_id="b", end_station_id="1.1")]).collect()
    flags = {r.ride_id: r.is_round_trip for r in rows}
    assert flags == {"a": True, "b": False}


def test_repeated_rows_count_twice(spark):
    assert featured(spark, [trip(), trip()]).count() == 2


def test_cleaning_summary_and_breakdown(spark):
    rows = [trip(), trip(ride_id=None), trip(ended_at=seconds_later(5)),
            trip(ride_id=None, start_lat=0.0), trip(start_lat=None)]
    df = trips_df(spark, rows)
    s = cleaning.cleaning_summary(df).first()
    assert (s.initial_count, s.cleaned_count, s.removed_count, s.percent_removed) == (5, 1, 4, 80.0)
    b = {r.rule: (r.failed_rows, r.sole_rows) for r in cleaning.rule_breakdown(df).collect()}
    assert b == {"required": (2, 1), "duration": (1, 1), "service_area": (2, 1), "any": (4, 4)}
    q = {r.ride_id if r.ride_id else f"none-{r.start_lat}": r.reasons for r in cleaning.quarantine(df).collect()}
    assert q["none-0.0"] == ["required", "service_area"]


def test_empty_input_raises(spark):
    with pytest.raises(cleaning.EmptyInputError):
        cleaning.require_rows(trips_df(spark, []))
    s = cleaning.cleaning_summary(trips_df(spark, [])).first()
    assert (s.initial_count, s.percent_removed) == (0, 0.0)


def test_mean_median_stddev(spark):
    rows = [trip(ride_id=f"m{i}", ended_at=seconds_later(m * 60)) for i, m in enumerate([2, 3, 4, 11])]
    df = featured(spark, rows)
    h = usage.hourly_usage(df).first()
    assert (h.total_rides, h.avg_duration_minutes, h.median_duration_min) == (4, 5.0, 3.0)
    hx = usage.hourly_usage(df, exact_median=True).first()
    assert hx.median_duration_min == 3.0
    r = routes.route_stats(df, min_rides=1).first()
    assert r.stddev_duration_min == 4.08
    assert r.route_name == "Alder St -> Birch Ave"


def test_single_ride_has_null_stddev(spark):
    assert routes.route_stats(featured(spark, [trip()]), min_rides=1).first().stddev_duration_min is None


def test_round_trip_summary_without_round_trips(spark):
    r = usage.round_trip_summary(featured(spark, [trip()])).first()
    assert (r.rt_count, r.rt_percentage, r.rt_median_duration_min) == (0, 0.0, None)
    rx = usage.round_trip_summary(featured(spark, [trip()]), exact_median=True).first()
    assert rx.rt_median_duration_min is None


def test_member_ratio_rounds_half_up(spark):
    rows = [trip(ride_id=f"x{i}", member_casual="member" if i < 57 else "casual") for i in range(200)]
    r = stations.station_profile(featured(spark, rows), min_rides=1).first()
    assert r.member_ratio == 0.29


def test_null_rider_and_name_groups(spark):
    df = featured(spark, [trip(member_casual=None), trip(start_station_name=None)])
    assert {r.member_casual for r in usage.hourly_usage(df).collect()} == {None, "member"}
    prof = {r.start_station_name: r.member_ratio for r in stations.station_profile(df, min_rides=1).collect()}
    assert prof == {None: 1.0, "Alder St": 0.0}
    assert routes.route_stats(df, min_rides=1).count() == 1


def test_support_thresholds(spark):
    rows = [trip(ride_id=f"a{i}", start_station_name="A") for i in range(499)]
    rows += [trip(ride_id=f"b{i}", start_station_name="B", end_station_name="C") for i in range(500)]
    df = featured(spark, rows)
    assert [r.start_station_name for r in stations.station_profile(df).collect()] == ["B"]
    route_rows = [trip(ride_id=f"c{i}", end_station_name="D") for i in range(99)]
    route_rows += [trip(ride_id=f"d{i}", end_station_name="E") for i in range(100)]
    assert [r.route_name for r in routes.route_stats(featured(spark, route_rows)).collect()] == ["Alder St -> E"]


def test_top_k_ties_break_by_name(spark):
    rows = [trip(ride_id=f"s{i}", start_station_name=f"S{i:02d}") for i in range(11)]
    prof = stations.station_profile(featured(spark, rows), min_rides=1)
    top = [r.start_station_name for r in stations.top_k(prof, "total_rides", "start_station_name").collect()]
    assert top == [f"S{i:02d}" for i in range(10)]


@pytest.mark.parametrize("temp,band", [(4.9, "Vrlo hladno (<5°C)"), (5.0, "Hladno (5-10°C)"),
                                       (10.0, "Umjereno (10-15°C)"), (15.0, "Toplo (15-20°C)"),
                                       (20.0, " Vrlo toplo (>=20°C)"), (None, " Vrlo toplo (>=20°C)")])
def test_temperature_bands(spark, temp, band):
    w = weather_df(spark, [(2024, 10, 7, 12, temp, 0.0, 5.0)])
    assert weather.prepare_weather(w).first().temp_category == band


def test_unknown_temperature_label(spark):
    w = weather_df(spark, [(2024, 10, 7, 12, None, 0.0, 5.0)])
    settings = WeatherSettings(unknown_temp_label="unknown")
    assert weather.prepare_weather(w, settings).first().temp_category == "unknown"


@pytest.mark.parametrize("prcp,label", [(None, "Dry"), (0.0, "Dry"), (0.1, "Rainy"), (-1.0, "Rainy")])
def test_rain_condition(spark, prcp, label):
    w = weather_df(spark, [(2024, 10, 7, 12, 10.0, prcp, 5.0)])
    assert weather.prepare_weather(w).first().rain_condition == label


@pytest.mark.parametrize("wspd,label", [(None, "Calm"), (20.0, "Calm"), (20.1, "Windy")])
def test_wind_condition(spark, wspd, label):
    w = weather_df(spark, [(2024, 10, 7, 12, 10.0, 0.0, wspd)])
    assert weather.prepare_weather(w).first().wind_condition == label


def test_utc_weather_key_matches_local_trip_hour(spark):
    w = weather_df(spark, [(2024, 10, 7, 12, 10.0, 0.0, 5.0), (2024, 10, 1, 0, 10.0, 0.0, 5.0)])
    keys = sorted(r.ts_join_key for r in weather.prepare_weather(w).collect())
    assert keys == [dt.datetime(2024, 9, 30, 20), dt.datetime(2024, 10, 7, 8)]
    joined = weather.attach_weather(featured(spark, [trip()]), weather.prepare_weather(w))
    assert joined.count() == 1


def test_month_edge_depends_on_period_basis(spark):
    start = dt.datetime(2024, 10, 31, 20, 30)
    trips = featured(spark, [trip(started_at=start, ended_at=start + dt.timedelta(minutes=5))])
    w = weather_df(spark, [(2024, 11, 1, 0, 10.0, 0.0, 5.0)])
    assert weather.attach_weather(trips, weather.prepare_weather(w)).count() == 0
    local = WeatherSettings(period_basis="local")
    assert weather.attach_weather(trips, weather.prepare_weather(w, local)).count() == 1


def test_autumn_clock_change_keeps_earliest_observation(spark):
    w = weather_df(spark, [(2024, 11, 3, 5, 1.0, 0.0, 5.0), (2024, 11, 3, 6, 2.0, 0.0, 5.0)])
    prepared = weather.prepare_weather(w, WeatherSettings(period=None)).collect()
    assert [(r.ts_join_key, r.temp) for r in prepared] == [(dt.datetime(2024, 11, 3, 1), 1.0)]
    dups = weather.dst_duplicates(w).first()
    assert (dups.observations, dups.utc_hours, dups.distinct_rows) == (2, 2, 2)


def test_impossible_weather_dates_are_dropped(spark):
    w = weather_df(spark, [(2024, 13, 1, 0, 1.0, 0.0, 1.0), (2024, 11, 31, 0, 1.0, 0.0, 1.0),
                           (2024, 10, 1, 24, 1.0, 0.0, 1.0)])
    assert weather.prepare_weather(w, WeatherSettings(period=None)).count() == 0
    assert all(r.weather_ts_utc is None for r in weather.local_times(w).collect())


def test_left_join_keeps_unmatched_trips(spark):
    w = weather_df(spark, [(2024, 10, 7, 20, 10.0, 0.0, 5.0)])
    joined = weather.attach_weather(featured(spark, [trip()]), weather.prepare_weather(w), how="left").first()
    assert joined.rain_condition is None and joined.ts_join_key == dt.datetime(2024, 10, 7, 8)
    unmatched = weather.unmatched_hours(featured(spark, [trip()]), weather.prepare_weather(w)).first()
    assert (unmatched.trip_hour, unmatched.rides) == (dt.datetime(2024, 10, 7, 8), 1)


def test_rides_per_condition_hour(spark):
    w = weather_df(spark, [(2024, 10, 7, 12, 10.0, 0.0, 5.0), (2024, 10, 7, 13, 10.0, 0.0, 5.0),
                           (2024, 10, 7, 14, 10.0, 1.0, 5.0)])
    prepared = weather.prepare_weather(w)
    joined = weather.attach_weather(featured(spark, [trip(), trip()]), prepared)
    rows = {r.rain_condition: (r.weather_hours, r.total_rides, r.rides_per_hour)
            for r in impact.rides_per_condition_hour(prepared, joined).collect()}
    assert rows == {"Dry": (2, 2, 1.0), "Rainy": (1, 0, 0.0)}


def test_results_do_not_depend_on_session_zone(spark):
    rows = [trip(), trip(ride_id="dst", started_at=dt.datetime(2024, 11, 3, 1, 30),
                         ended_at=dt.datetime(2024, 11, 3, 1, 50))]
    w = weather_df(spark, [(2024, 11, 3, 5, 1.0, 0.0, 5.0), (2024, 11, 3, 6, 2.0, 0.0, 5.0),
                           (2024, 10, 7, 12, 3.0, 0.0, 5.0)])
    results = []
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "America/New_York", "Europe/Berlin"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            prepared = weather.prepare_weather(w, WeatherSettings(period=None))
            joined = weather.attach_weather(featured(spark, rows), prepared)
            results.append(sorted((r.ride_id, r.ts_join_key, r.temp, r.duration_seconds) for r in joined.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1] == results[2]
    assert ("dst", dt.datetime(2024, 11, 3, 1), 1.0, 1200) in results[0]


def test_daily_flow_sums_to_zero(spark):
    start = dt.datetime(2024, 10, 7, 23, 50)
    rows = [trip(), trip(ride_id="late", started_at=start, ended_at=start + dt.timedelta(minutes=20))]
    flows = stations.daily_net_flow(cleaning.clean_trips(trips_df(spark, rows))).collect()
    assert sum(r.net_flow for r in flows) == 0
    assert len(flows) == 3
