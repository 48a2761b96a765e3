"""End-to-end jobs that write datasets.

Each job takes its inputs as DataFrames and an output folder; the ``(spark, data_dir)``
wrappers below read the tables and pick a fresh folder under the session's checkpoint
directory. Writes replace the dataset at their path, so a rerun never appends.
"""

from __future__ import annotations

import datetime as dt
import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestats.config import CleaningRules, ReportSettings, WeatherSettings
from cyclestats.operators import cleaning, impact, routes, stations, summaries, usage, weather
from cyclestats.operators.features import with_features
from cyclestats.plans.inputs import load_clean, load_featured, load_trips, load_weather
from cyclestats.schemas import FEATURED_COLUMNS, TRIP_COLUMNS
from cyclestats.sources import reports as sink
from cyclestats.sources.tables import read_featured_table, upsert_rides, write_featured_table
from cyclestats.sources.trip_csv import check_trip_csv_headers, read_trip_csv, write_trip_csv
from cyclestats.sources.weather_csv import read_weather_csv
from cyclestats.storage import run_dir

REPORT_DATASETS = (
    "hourly_usage_analysis",
    "station_profile_analysis",
    "route_analysis",
    "round_trip_analysis",
    "weather_prepared",
    "rain_impact_analysis",
    "temperature_analysis",
)
SAMPLE_DATASETS = ("cleaned_sample", "cleaned_with_features")


def load_and_clean(trips: DataFrame, out_dir: str, rules: CleaningRules = CleaningRules(),
                   sample_rows: int = 100) -> DataFrame:
    """Stop on empty input, save a sample of clean rows and return the cleaning counts."""
    cleaning.require_rows(trips)
    sink.write_sample(cleaning.clean_trips(trips, rules).select(*TRIP_COLUMNS),
                      f"{out_dir}/cleaned_sample", sample_rows)
    return cleaning.cleaning_summary(trips, rules)


def feature_export(clean: DataFrame, out_dir: str, sample_rows: int = 100) -> DataFrame:
    """Save a sample of featured rows and return all featured clean trips."""
    featured = with_features(clean)
    sink.write_sample(featured, f"{out_dir}/cleaned_with_features", sample_rows)
    return featured


def report_frames(featured: DataFrame, weather_raw: DataFrame,
                  settings: ReportSettings = ReportSettings(),
                  weather_settings: WeatherSettings = WeatherSettings()) -> dict[str, DataFrame]:
    """The seven report datasets, computed from one featured trip table."""
    prepared = weather.prepare_weather(weather_raw, weather_settings)
    joined = weather.attach_weather(featured, prepared)
    return trip_report_frames(featured, settings) | {
        "weather_prepared": prepared.orderBy("ts_join_key"),
        "rain_impact_analysis": impact.condition_impact(joined, "rain_condition"),
        "temperature_analysis": impact.temperature_impact(joined),
    }


def trip_report_frames(featured: DataFrame, settings: ReportSettings = ReportSettings()) -> dict[str, DataFrame]:
    """The four reports that need no weather, by dataset name."""
    route_rows = routes.route_stats(featured, settings.min_route_rides)
    return {
        "hourly_usage_analysis": usage.hourly_usage(featured),
        "station_profile_analysis": stations.station_profile(featured, settings.min_station_rides)
        .orderBy("start_station_name"),
        "route_analysis": routes.top_routes(route_rows, settings.top_routes),
        "round_trip_analysis": usage.round_trip_summary(featured),
    }


def written_rides(spark: SparkSession, path: str) -> int:
    """The sum of ``total_rides`` in a written CSV report; 0 if it has no rows."""
    report = spark.read.options(**CSV_READ_BACK).csv(path)
    return report.agg(F.coalesce(F.sum(F.col("total_rides").cast("long")), F.lit(0))).first()[0]


def write_monthly_reports(spark: SparkSession, table: str, out_dir: str, months: list[dt.date] | None = None,
                          settings: ReportSettings = ReportSettings()) -> DataFrame:
    """The four trip reports of each month, from the saved featured table at ``table``.

    ``months`` are first days of months, by default of all that the table holds. Each month has a
    folder of its own, such as ``2024-10``, under ``out_dir``; running it again replaces its
    reports and no others. A month reads only the table's partitions of its dates.
    """
    featured = read_featured_table(spark, table)
    if months is None:
        month = F.trunc("start_date", "month").alias("month")
        months = [row.month for row in featured.select(month).distinct().orderBy("month").collect()]
    rows = []
    for month in months:
        in_month = featured.where(F.trunc("start_date", "month") == F.lit(month)).select(*FEATURED_COLUMNS)
        folder = f"{out_dir.rstrip('/')}/{month:%Y-%m}"
        for name, count in write_reports(trip_report_frames(in_month, settings), folder):
            rows.append((month, name, count, written_rides(spark, f"{folder}/{name}")))
    return spark.createDataFrame(rows, "month date, dataset string, row_count bigint, total_rides bigint")


def run_reports(spark: SparkSession, trips: DataFrame, weather_raw: DataFrame, out_dir: str,
                rules: CleaningRules = CleaningRules(),
                settings: ReportSettings = ReportSettings(),
                show_previews: bool = False) -> DataFrame:
    """The whole run: clean, derive features, write the nine datasets under ``out_dir``.

    Featured trips are written once as a date-partitioned Parquet table and every report
    reads that table, so the raw export is scanned for cleaning only, and a lost executor
    costs a re-read of Parquet rather than a recomputation. A rerun replaces everything that
    an earlier one wrote to the same folder. Returns one row per written
    dataset with the number of data rows in it. With ``show_previews`` the ten busiest
    routes, the ten stations with the highest round-trip share and the ten busiest stations
    are printed from the written reports.
    """
    cleaning.require_rows(trips)
    clean = cleaning.clean_trips(trips, rules)
    counts = [("cleaned_sample", sink.write_sample(clean.select(*TRIP_COLUMNS), f"{out_dir}/cleaned_sample",
                                                   settings.sample_rows))]
    table = f"{out_dir}/_featured_trips"
    write_featured_table(with_features(clean), table, replace_all=True)
    featured = read_featured_table(spark, table).select(*FEATURED_COLUMNS)
    counts.append(("cleaned_with_features",
                   sink.write_sample(featured, f"{out_dir}/cleaned_with_features", settings.sample_rows)))
    counts += write_reports(report_frames(featured, weather_raw, settings), out_dir)
    if show_previews:
        show_report_previews(spark, out_dir, settings)
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def run_reports_from_files(spark: SparkSession, trip_folder: str, weather_csv: str, out_dir: str,
                           **settings) -> DataFrame:
    """The whole run over the ``*.csv`` trip exports directly in ``trip_folder`` and a weather
    CSV, written under ``out_dir``.

    Files whose header isn't that of a trip export are skipped with a warning that names them.
    Without a single trip row the run stops before it writes anything. Returns each dataset's
    number of rows and the sum of its ``total_rides`` (NULL where it has no such column).
    """
    checks = check_trip_csv_headers(spark, trip_folder).where(~F.contains("file_name", F.lit("/")))
    valid, skipped = [], []
    for row in checks.orderBy("file_name").toLocalIterator():
        (valid if row.header_ok else skipped).append(row.file_name)
    if skipped:
        warnings.warn(f"skipped files without a trip header: {', '.join(skipped)}", stacklevel=2)
    if not valid:
        raise cleaning.EmptyInputError(f"no trip export with a valid header in {trip_folder}")
    trips = read_trip_csv(spark, [f"{trip_folder.rstrip('/')}/{name}" for name in valid])
    counts = run_reports(spark, trips, read_weather_csv(spark, weather_csv), out_dir, **settings)
    rides = [
        (name, written_rides(spark, f"{out_dir}/{name}"))
        for name in REPORT_DATASETS if name != "weather_prepared"
    ]
    return counts.join(spark.createDataFrame(rides, "dataset string, total_rides bigint"), "dataset", "left")


def show_report_previews(spark: SparkSession, out_dir: str, settings: ReportSettings = ReportSettings()) -> None:
    """Print the previews of a written run, read back from its small report files."""
    def read(name: str) -> DataFrame:
        return spark.read.option("header", "true").option("inferSchema", "true") \
            .options(quote='"', escape='"').csv(f"{out_dir}/{name}")

    read("route_analysis").show(10, truncate=False)
    profile = read("station_profile_analysis")
    stations.top_k(profile, "round_trip_ratio", "start_station_name", settings.top_stations).show(truncate=False)
    stations.top_k(profile, "total_rides", "start_station_name", settings.top_stations).show(truncate=False)


def write_reports(frames: dict[str, DataFrame], out_dir: str, fmt: str = "csv",
                  parallel: int = 4) -> list[tuple[str, int]]:
    """Write independent reports as concurrent Spark jobs (each small report alone leaves
    most cores idle); returns (dataset, rows written) in the given order."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(sink.write_report, frame, f"{out_dir}/{name}", fmt)
                   for name, frame in frames.items()}
        return [(name, futures[name].result()) for name in frames]


def export_json(spark: SparkSession, featured: DataFrame, weather_raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the seven reports as JSON lines; one row per dataset with the objects written."""
    counts = write_reports(report_frames(featured, weather_raw), out_dir, fmt="json")
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def split_clean_and_quarantine(trips: DataFrame, clean_path: str, quarantine_path: str,
                               rules: CleaningRules = CleaningRules()) -> None:
    """Write clean rows to one Parquet table and failing rows, with their reasons, to another."""
    cleaning.clean_trips(trips, rules).write.mode("overwrite").parquet(clean_path)
    cleaning.quarantine(trips, rules).write.mode("overwrite").parquet(quarantine_path)


def upsert_monthly_deliveries(spark: SparkSession, clean: DataFrame, table_dir: str) -> DataFrame:
    """Merge clean trips into a ride-keyed table one calendar month of starts at a time.

    Each month is selected with a half-open range on ``started_at``, which reaches the
    Parquet scan, so row groups of other months are skipped by their statistics. Each merge
    rewrites only the table partitions the month touches (see :func:`upsert_rides`).
    """
    first_days = [r[0] for r in clean.select(F.trunc(F.to_date("started_at"), "month").alias("m"))
                  .distinct().orderBy("m").collect()]
    table = f"{table_dir}/rides"
    for first_day in first_days:
        start = F.make_timestamp_ntz(F.lit(first_day.year), F.lit(first_day.month), F.lit(1),
                                     F.lit(0), F.lit(0), F.lit(0))
        batch = clean.filter((F.col("started_at") >= start)
                             & (F.col("started_at") < F.timestamp_add("MONTH", F.lit(1), start)))
        upsert_rides(spark, batch, table, first_day)
    if not first_days:
        return clean.limit(0)
    return spark.read.parquet(table).select(*TRIP_COLUMNS)


# Plans over the tables of a data folder.


def trip_load_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning counts of the trip table, after saving a sample of clean rows."""
    return load_and_clean(load_trips(spark, data_dir), run_dir(spark, "load-clean"))


def trip_feature_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All featured clean trips, after saving a sample of them."""
    return feature_export(load_clean(spark, data_dir), run_dir(spark, "features"))


def full_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine datasets of a full run and their row counts."""
    return run_reports(spark, load_trips(spark, data_dir), load_weather(spark, data_dir),
                       run_dir(spark, "reports"))


def rolling_usage_from_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of the last 7 and 28 days for every date, from one saved summary per day."""
    path = run_dir(spark, "daily-summaries")
    summaries.save_summaries(load_clean(spark, data_dir), path)
    return summaries.rolling_usage(spark, path)


def report_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven reports exported as JSON lines, with their row counts."""
    return export_json(spark, load_featured(spark, data_dir), load_weather(spark, data_dir),
                       run_dir(spark, "reports-json"))


def timestamp_roundtrip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips written as CSV and read back with the fixed schema."""
    path = run_dir(spark, "clean-csv")
    write_trip_csv(load_clean(spark, data_dir).select(*TRIP_COLUMNS), path)
    return read_trip_csv(spark, path)


def featured_trips_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured clean trips persisted as a table partitioned by start date, read back."""
    path = run_dir(spark, "featured-table")
    write_featured_table(load_featured(spark, data_dir), path)
    return read_featured_table(spark, path)


def monthly_reports_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's trip reports made from the saved featured table, with their rows and rides."""
    out = run_dir(spark, "monthly-reports")
    write_featured_table(load_featured(spark, data_dir), f"{out}/featured")
    return write_monthly_reports(spark, f"{out}/featured", f"{out}/reports")


def trips_upsert_by_ride_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride-keyed table after merging each month's clean trips."""
    return upsert_monthly_deliveries(spark, load_clean(spark, data_dir), run_dir(spark, "rides"))


def quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and quarantine tables; return the quarantine table."""
    out = run_dir(spark, "quarantine")
    split_clean_and_quarantine(load_trips(spark, data_dir), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 100 clean trips written as headered CSV, read back with the trip schema."""
    path = run_dir(spark, "sample")
    sink.write_sample(load_clean(spark, data_dir).select(*TRIP_COLUMNS), path)
    return read_trip_csv(spark, path)


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly usage report written as one headered CSV file, read back."""
    path = run_dir(spark, "report-csv")
    report = usage.hourly_usage(load_featured(spark, data_dir))
    sink.write_report(report, path)
    return spark.read.schema(report.schema).option("header", "true").csv(path)


# Report jobs: compute one report, write it as a single headered CSV file under a fresh
# folder, print the previews the report promises, and return what was written.


def written_report(spark: SparkSession, frame: DataFrame, name: str, previews=(),
                   out_dir: str | None = None) -> DataFrame:
    """Write ``frame`` as the single-file CSV dataset ``name`` and read it back with the
    report's own schema (so the result is exactly what a reader of the file gets).

    It replaces the dataset of that name in ``out_dir``, by default a fresh folder."""
    path = f"{out_dir or run_dir(spark, name)}/{name}"
    sink.write_report(frame, path)
    written = spark.read.schema(frame.schema).options(**CSV_READ_BACK).csv(path)
    for preview in previews:
        preview(written).show(truncate=False)
    return written


CSV_READ_BACK = {"header": "true", "quote": '"', "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def hourly_usage_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """hourly_usage_analysis: rides and duration by day type, rider type and hour."""
    return written_report(spark, usage.hourly_usage(load_featured(spark, data_dir)), "hourly_usage_analysis",
                          out_dir=out_dir)


def station_profile_job(spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings(),
                        out_dir: str | None = None) -> DataFrame:
    """station_profile_analysis, with the top ten by round-trip share and by departures shown."""
    profile = stations.station_profile(load_featured(spark, data_dir), settings.min_station_rides)
    profile = profile.orderBy("start_station_name")
    return written_report(spark, profile, "station_profile_analysis", out_dir=out_dir, previews=(
        lambda df: stations.top_k(df, "round_trip_ratio", "start_station_name", settings.top_stations),
        lambda df: stations.top_k(df, "total_rides", "start_station_name", settings.top_stations),
    ))


def route_job(spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings(),
              out_dir: str | None = None) -> DataFrame:
    """route_analysis: the busiest routes, with the first ten shown."""
    rows = routes.top_routes(routes.route_stats(load_featured(spark, data_dir), settings.min_route_rides),
                             settings.top_routes)
    return written_report(spark, rows, "route_analysis", previews=(lambda df: df.limit(10),), out_dir=out_dir)


def round_trip_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """round_trip_analysis: round trips by rider type and bike type."""
    return written_report(spark, usage.round_trip_summary(load_featured(spark, data_dir)), "round_trip_analysis",
                          out_dir=out_dir)


def prepare_weather_job(spark: SparkSession, weather_raw: DataFrame,
                        settings: WeatherSettings = WeatherSettings(), out_dir: str | None = None) -> DataFrame:
    """weather_prepared: hourly weather keyed by New York hour, with its categories."""
    return written_report(spark, weather.prepare_weather(weather_raw, settings).orderBy("ts_join_key"),
                          "weather_prepared", out_dir=out_dir)


def rain_impact_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """rain_impact_analysis: rides in dry and rainy hours by day type and rider type."""
    prepared = weather.prepare_weather(load_weather(spark, data_dir))
    joined = weather.attach_weather(load_featured(spark, data_dir), prepared)
    return written_report(spark, impact.condition_impact(joined, "rain_condition"), "rain_impact_analysis",
                          out_dir=out_dir)


def temperature_impact_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """temperature_analysis: rides by temperature band and rider type."""
    prepared = weather.prepare_weather(load_weather(spark, data_dir))
    joined = weather.attach_weather(load_featured(spark, data_dir), prepared)
    return written_report(spark, impact.temperature_impact(joined), "temperature_analysis", out_dir=out_dir)
