"""Truck moves, demand forecasts, nearest weather and monthly reports against plain Python."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from cyclestats.operators import stations
from cyclestats.plans import fleet_reports, jobs
from cyclestats.plans.inputs import load_clean, load_featured
from cyclestats.sources.tables import write_featured_table


def km(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return math.floor(2 * 6371 * math.asin(math.sqrt(min(1, h))) * 1000 + 0.5) / 1000


def test_moves_take_the_nearest_pairs_first(spark, sf0001):
    points = {r.station_id: (r.lat, r.lng) for r in spark.read.parquet(f"{sf0001}/stations.parquet").collect()}
    by_date = defaultdict(dict)
    for r in stations.daily_net_flow(load_clean(spark, sf0001)).collect():
        if r.station_id in points and r.net_flow:
            by_date[r.flow_date][r.station_id] = r.net_flow
    want = set()
    for date, left in by_date.items():
        pairs = sorted((km(points[a], points[b]), a, b) for a in left if left[a] > 0 for b in left if left[b] < 0)
        rank = 0
        for distance, a, b in pairs:
            if bikes := min(left[a], -left[b]):
                rank += 1
                left[a], left[b] = left[a] - bikes, left[b] + bikes
                want.add((date, rank, a, b, distance, bikes))
    assert {tuple(r) for r in fleet_reports.rebalancing_moves(spark, sf0001).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_week_and_the_mean(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = fleet_reports.station_demand_forecast(spark, folder).collect()
    starts = [(r.start_station_id, r.started_at) for r in load_clean(spark, folder).collect()]
    week = max(t for _, t in starts).date() - dt.timedelta(days=6)
    first = min(t for _, t in starts).date()
    hourly, total = defaultdict(int), defaultdict(int)
    for station, t in starts:
        hourly[station, t.replace(minute=0, second=0, microsecond=0)] += 1
        total[station] += t.date() < week
    known = [s for s, n in total.items() if n]
    assert len(rows) == 168 * len(known) == len({(r.station_id, r.hour_start) for r in rows})
    assert all(r.departures == hourly.get((r.station_id, r.hour_start), 0) and r.forecast >= 0 for r in rows)
    hours = 24 * (week - first).days

    def error(forecast):
        return sum((forecast(r) - r.departures) ** 2 for r in rows)

    found = error(lambda r: r.forecast)
    assert found < error(lambda r: hourly.get((r.station_id, r.hour_start - dt.timedelta(days=7)), 0))
    assert found <= 1.01 * error(lambda r: total[r.station_id] / hours)


def test_each_trip_takes_the_nearest_report(spark, sf0001):
    points = {r[0]: (r.lat, r.lng) for r in spark.read.parquet(f"{sf0001}/weather_stations.parquet").collect()}
    rows = fleet_reports.trips_nearest_weather(spark, sf0001).collect()
    assert len(rows) == load_clean(spark, sf0001).count()
    reported = defaultdict(set)  # by local hour
    for r in spark.sql(f"""
        SELECT DISTINCT weather_station_id AS id, convert_timezone('UTC', 'America/New_York',
               try_make_timestamp_ntz(year, month, day, hour, 0, 0)) AS at
        FROM parquet.`{sf0001}/weather_observations.parquet`""").collect():
        reported[r.at].add(r.id)
    for r in rows:
        near = [(km((r.start_lat, r.start_lng), points[s]), s)
                for s in reported[r.started_at.replace(minute=0, second=0, microsecond=0)] if s in points]
        assert (r.weather_distance_km, r.weather_station_id) == min(near, default=(None, None))


def test_a_month_is_replaced_alone(spark, sf0001, tmp_path):
    table, out = str(tmp_path / "table"), tmp_path / "reports"
    featured = load_featured(spark, sf0001)
    write_featured_table(featured, table)
    rows = jobs.write_monthly_reports(spark, table, str(out)).collect()
    clean = {r.m: r["count"] for r in featured.selectExpr("trunc(started_at, 'month') m").groupBy("m").count().collect()}
    assert len(rows) == 4 * len(clean)
    for r in rows:
        if r.dataset in ("hourly_usage_analysis", "round_trip_analysis"):
            assert r.total_rides == clean[r.month]
    files = {p: p.stat().st_mtime_ns for p in out.rglob("*.csv")}
    again = jobs.write_monthly_reports(spark, table, str(out), [dt.date(2024, 10, 1)]).collect()
    assert again == [r for r in rows if r.month == dt.date(2024, 10, 1)]
    left = {p for p in out.rglob("*.csv") if files.get(p) == p.stat().st_mtime_ns}
    assert left == {p for p in files if "2024-10" not in str(p)}
