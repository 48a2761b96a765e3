"""Write jobs: full run, JSON export, partitioned table, upsert, quarantine."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cyclestats.operators import cleaning, usage
from cyclestats.plans import jobs, station_reports, trip_reports, weather_reports
from cyclestats.plans.inputs import load_clean, load_featured, load_trips, load_weather
from cyclestats.schemas import FEATURED_COLUMNS, TRIP_COLUMNS
from cyclestats.sources.tables import latest_per_ride, read_featured_table, write_featured_table
from tests.compare import same_rows
from tests.rows import trips_df


def test_full_run_writes_nine_datasets_and_reruns_cleanly(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    trips, weather = load_trips(spark, sf001), load_weather(spark, sf001)
    first = {r.dataset: r.row_count for r in jobs.run_reports(spark, trips, weather, out).collect()}
    assert set(first) == set(jobs.SAMPLE_DATASETS + jobs.REPORT_DATASETS)
    clean_n = load_clean(spark, sf001).count()
    assert first["cleaned_sample"] == first["cleaned_with_features"] == min(100, clean_n)
    assert first["hourly_usage_analysis"] == trip_reports.hourly_usage_report(spark, sf001).count()
    again = {r.dataset: r.row_count
             for r in jobs.run_reports(spark, trips, weather, out, show_previews=True).collect()}
    assert again == first
    for name in first:
        parts = [p for p in os.listdir(f"{out}/{name}") if p.startswith("part-")]
        assert len(parts) == 1


def test_full_run_refuses_empty_input(spark, sf001, tmp_path):
    out = str(tmp_path / "empty")
    with pytest.raises(cleaning.EmptyInputError):
        jobs.run_reports(spark, trips_df(spark, []), load_weather(spark, sf001), out)
    assert not os.path.exists(out)


def test_json_export_reads_back(spark, sf001, tmp_path):
    out = str(tmp_path / "json")
    featured = load_featured(spark, sf001)
    counts = {r.dataset: r.row_count for r in jobs.export_json(spark, featured, load_weather(spark, sf001), out).collect()}
    hourly = usage.hourly_usage(featured)
    assert counts["hourly_usage_analysis"] == hourly.count()
    back = spark.read.schema(hourly.schema).json(f"{out}/hourly_usage_analysis")
    assert same_rows(back, hourly)


def test_featured_table_replaces_only_given_dates(spark, sf001, tmp_path):
    path = str(tmp_path / "featured")
    featured = load_featured(spark, sf001)
    write_featured_table(featured, path)
    table = read_featured_table(spark, path)
    assert table.columns == list(FEATURED_COLUMNS) + ["start_date"]
    assert table.count() == featured.count()
    day = table.select(F.min("start_date")).first()[0]
    one_day = featured.filter(F.to_date("started_at") == day)
    write_featured_table(one_day.limit(1), path)
    after = read_featured_table(spark, path)
    assert after.filter(F.col("start_date") == day).count() == 1
    assert after.filter(F.col("start_date") != day).count() == featured.count() - one_day.count()


def test_upsert_is_order_free_and_idempotent(spark, sf001, tmp_path):
    clean = load_clean(spark, sf001)
    merged = jobs.upsert_monthly_deliveries(spark, clean, str(tmp_path / "rides"))
    assert merged.count() == clean.select("ride_id").distinct().count()
    assert same_rows(merged, latest_per_ride(clean))
    twice = jobs.upsert_monthly_deliveries(spark, clean.unionByName(clean), str(tmp_path / "rides2"))
    assert same_rows(twice, merged)


def test_latest_record_wins(spark):
    from tests.rows import seconds_later, trip
    rows = [trip(ended_at=seconds_later(600)), trip(ended_at=seconds_later(900), member_casual="casual"),
            trip(ended_at=seconds_later(900), member_casual=None)]
    best = latest_per_ride(trips_df(spark, rows)).collect()
    assert len(best) == 1 and best[0].member_casual == "casual"


def test_quarantine_and_clean_partition_the_input(spark, sf001, tmp_path):
    trips = load_trips(spark, sf001)
    jobs.split_clean_and_quarantine(trips, str(tmp_path / "c"), str(tmp_path / "q"))
    c, q = spark.read.parquet(str(tmp_path / "c")), spark.read.parquet(str(tmp_path / "q"))
    assert c.count() + q.count() == trips.count()
    assert q.filter(F.size("reasons") == 0).count() == 0


def test_load_clean_job_and_feature_export(spark, sf001, tmp_path):
    summary = jobs.load_and_clean(load_trips(spark, sf001), str(tmp_path)).first()
    assert summary.removed_count == summary.initial_count - summary.cleaned_count
    sample = spark.read.option("header", True).csv(str(tmp_path / "cleaned_sample"))
    assert sample.columns == list(TRIP_COLUMNS) and sample.count() == min(100, summary.cleaned_count)
    featured = jobs.feature_export(load_clean(spark, sf001), str(tmp_path))
    assert featured.columns == list(FEATURED_COLUMNS)
    fsample = spark.read.option("header", True).csv(str(tmp_path / "cleaned_with_features"))
    assert fsample.columns == list(FEATURED_COLUMNS)


def test_timestamp_round_trip_equals_clean_trips(spark, sf001):
    back = jobs.timestamp_roundtrip_export(spark, sf001)
    assert same_rows(back, load_clean(spark, sf001))


def test_report_jobs_write_what_they_return(spark, sf001):
    written = jobs.temperature_impact_job(spark, sf001)
    assert same_rows(written, weather_reports.temperature_impact_report(spark, sf001))
    assert " Vrlo toplo (>=20°C)" in {r.temp_category for r in written.collect()}
    assert same_rows(jobs.route_job(spark, sf001), station_reports.route_report(spark, sf001))


def test_upsert_rewrites_only_touched_months(spark, tmp_path):
    import datetime as dt
    from cyclestats.sources.tables import upsert_rides
    from tests.rows import trip
    sep = dt.datetime(2024, 9, 10, 8, 0)
    oct_ = dt.datetime(2024, 10, 10, 8, 0)
    table = str(tmp_path / "t")
    first = [trip(ride_id="a", started_at=sep, ended_at=sep + dt.timedelta(minutes=5)),
             trip(ride_id="b", started_at=sep, ended_at=sep + dt.timedelta(minutes=5))]
    upsert_rides(spark, trips_df(spark, first), table, dt.date(2024, 9, 1))
    # A correction of "a" (later end, start moved to October) and a new ride "c".
    second = [trip(ride_id="a", started_at=oct_, ended_at=oct_ + dt.timedelta(minutes=9)),
              trip(ride_id="c", started_at=oct_, ended_at=oct_ + dt.timedelta(minutes=5))]
    upsert_rides(spark, trips_df(spark, second), table, dt.date(2024, 10, 1))
    upsert_rides(spark, trips_df(spark, second), table, dt.date(2024, 10, 1))
    rows = {r.ride_id: (r.started_at, str(r.home_month)) for r in spark.read.parquet(table).collect()}
    assert rows == {"a": (oct_, "2024-09-01"), "b": (sep, "2024-09-01"), "c": (oct_, "2024-10-01")}


def test_rerun_replaces_the_whole_run(spark, sf0001, tmp_path):
    trips, weather = load_trips(spark, sf0001), load_weather(spark, sf0001)
    month = lambda m: trips.where(F.month("started_at") == m)
    run = lambda rows, name: {r.dataset: r.row_count
                              for r in jobs.run_reports(spark, rows, weather, str(tmp_path / name)).collect()}
    run(month(9), "both")
    run(month(10), "both")
    run(month(10), "alone")
    rides = lambda name: spark.read.option("header", "true").csv(str(tmp_path / name / "hourly_usage_analysis"))
    assert sorted(rides("both").collect()) == sorted(rides("alone").collect())
    counts = run(trips.where("ride_id IS NULL"), "none")
    assert len(counts) == 9 and counts["hourly_usage_analysis"] == 0


def test_json_objects_name_every_column(spark, tmp_path):
    from cyclestats.sources.reports import write_report
    write_report(spark.sql("SELECT 1 AS a, CAST(NULL AS STRING) AS b"), str(tmp_path / "j"), "json")
    assert [r.value for r in spark.read.text(str(tmp_path / "j")).collect()] == ['{"a":1,"b":null}']


def test_run_from_files_skips_bad_headers(spark, sf0001, tmp_path):
    from cyclestats.sources.trip_csv import write_trip_csv
    trips, weather = load_trips(spark, sf0001), load_weather(spark, sf0001)
    folder, out = tmp_path / "in", str(tmp_path / "out")
    write_trip_csv(trips.coalesce(1), str(folder))
    (folder / "bad.csv").write_text("a,b\n1,2\n")
    weather.coalesce(1).write.option("header", "true").csv(str(tmp_path / "weather"))
    with pytest.warns(UserWarning, match="bad.csv"):
        got = {r.dataset: r for r in jobs.run_reports_from_files(
            spark, str(folder), str(tmp_path / "weather"), out).collect()}
    assert len(got) == 9 and got["weather_prepared"].total_rides is None
    assert got["hourly_usage_analysis"].total_rides == got["round_trip_analysis"].total_rides > 0


@pytest.mark.parametrize("text, want", [
    # Invented times: zones that don't exist, and a 60th second.
    ("2024-10-07T08:00:00+19:00", None), ("2024-10-07T08:00:00+05:75", None), ("2024-10-07 08:00:60", None),
    ("2024-10-07T08:00:00+18:00", dt.datetime(2024, 10, 6, 10)), ("2024-10-07 08:00:59", dt.datetime(2024, 10, 7, 8, 0, 59)),
])
def test_zoned_times(spark, text, want):
    from cyclestats.sources.trip_csv import parse_export_time
    assert spark.createDataFrame([(text,)], "t string").select(parse_export_time(F.col("t"))).first()[0] == want
