"""Approximate queries against exact brute-force computations."""

import math
from collections import defaultdict

from cyclestats.plans import quality, station_reports, trip_reports
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from cyclestats.plans.inputs import load_clean, load_featured


def test_distinct_counts_within_five_percent(spark, sf001):
    exact_st, exact_rt, rides = defaultdict(set), defaultdict(set), defaultdict(int)
    for r in load_clean(spark, sf001).select("started_at", "start_station_id", "end_station_id").collect():
        day = r.started_at.date()
        exact_st[day].add(r.start_station_id)
        exact_rt[day].add((r.start_station_id, r.end_station_id))
        rides[day] += 1
    got = {r.ride_date: r for r in quality.distinct_stations_per_day_approx(spark, sf001).collect()}
    assert set(got) == set(rides)
    for day, r in got.items():
        assert r.rides == rides[day]
        assert abs(r.active_stations - len(exact_st[day])) <= 0.05 * len(exact_st[day])
        assert abs(r.active_routes - len(exact_rt[day])) <= 0.05 * len(exact_rt[day])


def test_route_quartiles_are_values_near_their_ranks(spark, sf001):
    durations = defaultdict(list)
    for r in load_featured(spark, sf001).select("start_station_name", "end_station_name", "duration_minutes").collect():
        if r.start_station_name is not None and r.end_station_name is not None:
            durations[f"{r.start_station_name} -> {r.end_station_name}"].append(r.duration_minutes)
    got = station_reports.route_duration_quantiles_approx(spark, sf001).collect()
    assert {r.route_name for r in got} == {k for k, v in durations.items() if len(v) >= 100}
    for r in got:
        values = sorted(durations[r.route_name])
        n = len(values)
        assert r.total_rides == n
        assert r.p25_minutes <= r.p50_minutes <= r.p75_minutes
        for q, v in [(0.25, r.p25_minutes), (0.5, r.p50_minutes), (0.75, r.p75_minutes)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_riding_speed(spark, sf001):
    result = trip_reports.ride_speed_by_bike_type(spark, sf001)
    assert_same_rows(rows_of_spark(result.drop("median_speed_kmh")),
                     rows_of_sql(duck(sf001), trip_reports.RIDE_SPEED_MEANS_SQL))
    speeds = defaultdict(list)
    for r in load_featured(spark, sf001).filter("distance_km > 0").select(
            "rideable_type", "member_casual", "distance_km", "duration_seconds").collect():
        speeds[(r.rideable_type, r.member_casual)].append(r.distance_km * 3600.0 / r.duration_seconds)
    for r in result.collect():
        values = sorted(speeds[(r.rideable_type, r.member_casual)])
        n = len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if round(v, 2) == r.median_speed_kmh]
        assert ranks and min(abs(k - target) for k in ranks) <= n / 10000 + 1
