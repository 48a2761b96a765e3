"""Streaming jobs stop and resume without loss or repeats, and end at the batch result."""

import os
import shutil

import pytest

from tests.compare import same_rows
from pyspark.sql import functions as F

from cyclestats.operators import usage
from cyclestats.plans.inputs import load_clean, load_featured, load_trips
from cyclestats.plans.weather_reports import prepared_weather, rain_impact_report
from cyclestats.streaming import trips as st
from cyclestats.streaming.sinks import read_upserts, upsert_writer


@pytest.fixture(scope="module")
def landing(spark, sf001, tmp_path_factory):
    """The trip table cut into four consecutive ranges of its row order (its delivery
    order, late rows included), landed in two deliveries."""
    root = tmp_path_factory.mktemp("stream")
    ordered = load_trips(spark, sf001).withColumn("_pos", F.monotonically_increasing_id())
    cuts = ordered.approxQuantile("_pos", [0.25, 0.5, 0.75], 0.0)
    bounds = [float("-inf"), *cuts, float("inf")]
    files = []
    for i in range(4):
        path = str(root / f"staged/part{i}")
        chunk = ordered.filter((F.col("_pos") > bounds[i]) & (F.col("_pos") <= bounds[i + 1]))
        chunk.orderBy("_pos").drop("_pos").coalesce(1).write.parquet(path)
        files.append(path)
    return root, files


def run_in_two_deliveries(spark, landing, start, name):
    """Land half the files, run until caught up, stop; land the rest and resume."""
    root, files = landing
    folder = root / f"in-{name}"
    target = st.StreamTarget(str(root / f"{name}/sink"), str(root / f"{name}/checkpoint"))
    for batch in (files[:2], files[2:]):
        for f in batch:
            spark.read.parquet(f).write.mode("append").parquet(str(folder))
        q = start(st.trip_stream(spark, str(folder), max_files_per_trigger=1), target)
        q.awaitTermination()
        assert q.exception() is None
    return target


def test_clean_sink_exactly_once(spark, sf001, landing):
    target = run_in_two_deliveries(spark, landing, st.start_clean_sink, "clean")
    q = st.start_clean_sink(st.trip_stream(spark, str(landing[0] / "in-clean")), target)
    q.awaitTermination()
    assert same_rows(spark.read.parquet(target.sink), load_clean(spark, sf001))


def test_hourly_usage_matches_batch(spark, sf001, landing):
    target = run_in_two_deliveries(spark, landing, st.start_hourly_usage, "hourly")
    want = usage.hourly_usage(load_featured(spark, sf001)).drop("median_duration_min")
    assert same_rows(st.hourly_usage_view(spark, target.sink), want)


def test_station_departures_match_batch(spark, sf001, landing):
    target = run_in_two_deliveries(spark, landing, st.start_station_departures, "stations")
    want = load_clean(spark, sf001).groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col("member_casual") == "member").alias("member_departures"),
        F.max("started_at").alias("last_departure"),
    )
    assert same_rows(st.station_departures_view(spark, target.sink), want)


def test_hourly_windows_keep_late_rows(spark, sf001, landing):
    target = run_in_two_deliveries(spark, landing, st.start_hourly_windows, "windows")
    got = {(r.window_start, r.member_casual): r.rides for r in st.hourly_windows_view(spark, target.sink).collect()}
    clean = load_clean(spark, sf001)
    assert sum(got.values()) == clean.count()
    r = st.hourly_windows_view(spark, target.sink).first()
    assert (r.window_end - r.window_start).total_seconds() == 3600


def test_rain_impact_matches_batch(spark, sf001, landing):
    start = lambda stream, target: st.start_rain_impact(stream, prepared_weather(spark, sf001), target)
    target = run_in_two_deliveries(spark, landing, start, "rain")
    assert same_rows(st.rain_impact_view(spark, target.sink), rain_impact_report(spark, sf001))


def test_dedup_emits_each_ride_once(spark, sf001, landing):
    target = run_in_two_deliveries(spark, landing, st.start_dedup_sink, "dedup")
    out = spark.read.parquet(target.sink)
    trips = load_trips(spark, sf001).filter(F.col("ride_id").isNotNull())
    assert out.count() == trips.select("ride_id").distinct().count()
    assert out.select("ride_id").distinct().count() == out.count()
    assert out.subtract(trips).count() == 0


def test_dedup_keeps_rides_without_times(spark, tmp_path):
    # Invented rows: one ride delivered twice without any time, one corrected later.
    from tests.rows import seconds_later, trip, trips_df
    rows = [trip(ride_id="a", started_at=None, ended_at=None), trip(ride_id="a", started_at=None, ended_at=None),
            trip(ride_id="b"), trip(ride_id="b", ended_at=seconds_later(900)), trip(ride_id=None)]
    folder = str(tmp_path / "in")
    target = st.StreamTarget(str(tmp_path / "sink"), str(tmp_path / "ck"))
    for batch in (rows[:3], rows[3:]):
        trips_df(spark, batch).write.mode("append").parquet(folder)
        q = st.start_dedup_sink(st.trip_stream(spark, folder), target)
        q.awaitTermination()
    out = spark.read.parquet(target.sink).collect()
    assert sorted(r.ride_id for r in out) == ["a", "b"]


def test_csv_exports_stream_into_the_clean_sink(spark, sf0001, tmp_path):
    from cyclestats.operators.cleaning import clean_trips
    from cyclestats.sources.trip_csv import read_trip_csv, write_trip_csv
    trips = load_trips(spark, sf0001)
    staged = str(tmp_path / "staged")
    write_trip_csv(trips.repartition(3), staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".csv"))
    landing = tmp_path / "landing"
    landing.mkdir()
    target = st.StreamTarget(str(tmp_path / "sink"), str(tmp_path / "ck"))
    for chunk in (files[:1], files[1:]):
        for f in chunk:
            shutil.copy(os.path.join(staged, f), landing / f)
        q = st.start_clean_sink(st.trip_csv_stream(spark, str(landing), max_files_per_trigger=1), target)
        q.awaitTermination()
    want = clean_trips(read_trip_csv(spark, f"{staged}/*.csv"))
    assert same_rows(spark.read.parquet(target.sink), want)
    assert same_rows(want, clean_trips(trips))


def _dedup_ids(spark, folder, target):
    q = st.start_dedup_sink(st.trip_stream(spark, folder), target)
    q.awaitTermination()
    return sorted(r.ride_id for r in spark.read.parquet(target.sink).collect())


def test_dedup_ignores_file_times(spark, tmp_path):
    # Invented rows in files dated 1970, then in files older than those of the first delivery.
    from tests.rows import trip, trips_df
    folder = tmp_path / "in"
    target = st.StreamTarget(str(tmp_path / "sink"), str(tmp_path / "ck"))
    for ids, age, want in ((["a", "b"], 86_400, ["a", "b"]), (["b", "c"], 0, ["a", "b", "c"])):
        old = set(folder.glob("*.parquet")) if folder.exists() else set()
        trips_df(spark, [trip(ride_id=i) for i in ids]).write.mode("append").parquet(str(folder))
        for f in set(folder.glob("*.parquet")) - old:
            os.utime(f, (age, age))
        assert _dedup_ids(spark, str(folder), target) == want
    assert _dedup_ids(spark, str(folder), target) == ["a", "b", "c"]


def test_streams_read_a_table_folder(spark, sf0001, tmp_path):
    from cyclestats.plans import streams
    load_trips(spark, sf0001).repartition(3).write.parquet(str(tmp_path / "trips.parquet"))
    for query in (streams.stream_clean_trips_sink, streams.stream_hourly_usage, streams.stream_station_departures):
        assert same_rows(query(spark, str(tmp_path)), query(spark, sf0001))
    ids = load_trips(spark, sf0001).where("ride_id IS NOT NULL").select("ride_id").distinct().count()
    for folder in (str(tmp_path), sf0001):
        assert streams.stream_dedup_by_ride_id(spark, folder).count() == ids


def test_readers_start_from_the_latest_snapshot(spark, tmp_path):
    path = str(tmp_path / "sink")
    write = upsert_writer(path, ["k"], snapshot_every=3)
    with pytest.raises(FileNotFoundError):
        read_upserts(spark, path, ["k"])
    for n in range(8):
        write(spark.createDataFrame([(n % 4, n), (9, n)], "k int, v int"), n)
    write(spark.createDataFrame([(1, 5), (9, 5)], "k int, v int"), 5)  # a batch that is replayed
    rows = read_upserts(spark, path, ["k"])
    assert sorted(map(tuple, rows.collect())) == [(0, 4), (1, 5), (2, 6), (3, 7), (9, 7)]
    assert {f.split("/")[-2] for f in rows.inputFiles()} == {"snapshot=5", "batch=6", "batch=7"}
