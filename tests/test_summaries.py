"""Nearest stations of far points, and rolling usage from saved summaries, on invented trips."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from cyclestats.operators import summaries
from cyclestats.operators.nearest import nearest_stations, undocked_ends
from cyclestats.plans.inputs import load_clean
from tests.rows import trip, trips_df


def km(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return math.floor(2 * 6371 * math.asin(math.sqrt(min(1, h))) * 1000 + 0.5) / 1000


def test_points_anywhere_find_their_nearest_station(spark):
    stations = [(f"s{i:03}", 40.6 + (i * 37 % 100) / 400, -74.1 + (i * 61 % 97) / 350) for i in range(150)]
    stations += [("twin", *stations[5][1:]), ("dateline", 10.0, 179.99), ("pole", 89.9, 10.0), ("none", None, -74.0)]
    points = [(40.6 + i / 97, -74.2 + (i * 13 % 50) / 83) for i in range(50)]
    points += [stations[5][1:], (0.0, 0.0), (10.0, -179.999), (-90.0, 0.0), (89.95, -170.0), (40.61, -73.2), (39.9, -74.0)]
    listed = spark.createDataFrame(stations, "station_id string, lat double, lng double")
    got = nearest_stations(spark.createDataFrame(points, "lat double, lng double"), listed).collect()
    want = {p: min((km(p, s[1:]), s[0]) for s in stations if s[1] is not None) for p in points}
    assert {(r.lat, r.lng): (r.distance_km, r.station_id) for r in got} == want
    empty = nearest_stations(spark.createDataFrame(points[:2], "lat double, lng double"), listed.limit(0)).collect()
    assert [r.station_id for r in empty] == [None, None]


def test_sides_without_a_station(spark):
    rows = [trip(), trip(start_station_id=None), trip(end_station_id=None, end_lat=None),
            trip(ride_id=None, start_station_id=None, end_station_id=None)]
    got = [(r.ride_id, r.side) for r in undocked_ends(trips_df(spark, rows)).collect()]
    assert sorted(got, key=str) == [("r01", "start"), (None, "end"), (None, "start")]


def test_windows_from_summaries(spark, sf001, tmp_path):
    path = str(tmp_path / "summaries")
    clean = load_clean(spark, sf001)
    summaries.save_summaries(clean, path)
    by_day = defaultdict(list)
    for r in clean.collect():
        seconds = (r.ended_at.replace(microsecond=0) - r.started_at.replace(microsecond=0)).total_seconds()
        by_day[r.started_at.date()].append((r.start_station_id, r.end_station_id, seconds))
    rows = summaries.rolling_usage(spark, path).collect()
    assert len(rows) == 2 * ((max(by_day) - min(by_day)).days + 1)
    for r in rows:
        trips = [t for i in range(r.window_days) for t in by_day.get(r.end_date - dt.timedelta(days=i), [])]
        assert r.rides == len(trips)
        assert abs(r.active_stations / len({t[0] for t in trips}) - 1) < 0.05
        assert abs(r.active_routes / len({t[:2] for t in trips}) - 1) < 0.05
        lower, upper = (sum(t[2] < r.median_seconds for t in trips) + 1, sum(t[2] <= r.median_seconds for t in trips))
        middle = math.ceil(len(trips) / 2)
        assert lower - 0.01 * len(trips) <= middle <= upper + 0.01 * len(trips)


def test_a_new_date_leaves_the_others(spark, tmp_path):
    path = tmp_path / "summaries"
    days = [trip(started_at=dt.datetime(2024, 10, d, 8), ended_at=dt.datetime(2024, 10, d, 8, 10)) for d in (1, 2, 4)]
    summaries.save_summaries(trips_df(spark, days[:2]), str(path))
    files = {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")}
    summaries.save_summaries(trips_df(spark, [days[2], days[2]]), str(path))
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    rows = summaries.rolling_usage(spark, str(path), (1, 3)).orderBy("window_days", "end_date").collect()
    assert [r.rides for r in rows] == [1, 1, 0, 2, 1, 2, 2, 3]
    assert [r.active_stations for r in rows] == [1, 1, 0, 1, 1, 1, 1, 1]
    assert [r.median_seconds for r in rows] == [600, 600, None, 600, 600, 600, 600, 600]
    assert summaries.summarise_days(trips_df(spark, days).where(F.lit(False))).count() == 0
