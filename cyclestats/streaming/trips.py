"""Streaming trip jobs: clean sink, dedup, hourly usage, hourly windows, station
departures and rain impact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyclestats.config import CleaningRules, DayTypeLabels, WeatherSettings
from cyclestats.functions.labels import day_type
from cyclestats.functions.measures import mean_hundredths
from cyclestats.functions.time import event_time, hour_floor
from cyclestats.operators.cleaning import clean_trips
from cyclestats.operators.features import with_features
from cyclestats.operators.usage import minutes_h
from cyclestats.operators.weather import broadcast_if_small, row_bound
from cyclestats.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from cyclestats.sources.trip_csv import CSV_READ_OPTIONS
from cyclestats.streaming.sinks import read_upserts, upsert_writer

RIDER = "member_casual"


def trip_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip rows as a stream of Parquet files landing in ``folder``, with the fixed schema.

    ``file_glob`` restricts the files read (for example ``trips*.parquet``);
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*TRIP_COLUMNS)


def trip_csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip rows as a stream of headered CSV exports (``*.csv``, case-sensitive) landing in
    ``folder``, parsed exactly as the batch reader parses them: fixed schema, bad fields
    NULL, short rows padded, extra fields dropped."""
    reader = spark.readStream.schema(TRIP_SCHEMA).options(**CSV_READ_OPTIONS).option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder).select(*TRIP_COLUMNS)


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming job writes its result and keeps its checkpoint."""

    sink: str
    checkpoint: str


def _start(df_writer, target: StreamTarget, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", target.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w


def start_clean_sink(stream: DataFrame, target: StreamTarget, available_now: bool = True,
                     rules: CleaningRules = CleaningRules()) -> StreamingQuery:
    """Append every clean row to a Parquet sink, exactly once across restarts."""
    writer = clean_trips(stream, rules).writeStream.format("parquet").outputMode("append")
    return _start(writer, target, available_now).start(target.sink)


def dedup_by_ride_id(stream: DataFrame, delay: str = "30 days") -> DataFrame:
    """Pass each ride id once; rows without a ride id are dropped.

    A ride id is remembered for ``delay`` after the job first processed it, so the state
    stays bounded while re-deliveries and corrected records that arrive within it are
    dropped. Processing time never runs behind the watermark, whatever times the trips or
    their files carry, so every row takes part.
    """
    return (
        stream.filter(F.col("ride_id").isNotNull())
        .withColumn("processed_at", F.current_timestamp())
        .withWatermark("processed_at", delay)
        .dropDuplicatesWithinWatermark(["ride_id"])
        .select(*TRIP_COLUMNS)
    )


def start_dedup_sink(stream: DataFrame, target: StreamTarget, available_now: bool = True,
                     delay: str = "30 days") -> StreamingQuery:
    writer = dedup_by_ride_id(stream, delay).writeStream.format("parquet").outputMode("append")
    return _start(writer, target, available_now).start(target.sink)


def _upsert(agg: DataFrame, target: StreamTarget, available_now: bool, keys: list[str]) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(upsert_writer(target.sink, keys))
    return _start(writer, target, available_now).start()


HOURLY_KEYS = ["is_weekend", RIDER, "start_hour"]


def start_hourly_usage(stream: DataFrame, target: StreamTarget, available_now: bool = True) -> StreamingQuery:
    """Running rides and duration sums per weekend flag, rider type and start hour.

    The state holds one row per key (2 x rider types x 24), whatever the stream's length.
    """
    featured = with_features(clean_trips(stream))
    agg = featured.groupBy(*HOURLY_KEYS).agg(
        F.count("ride_id").alias("total_rides"),
        F.sum(minutes_h()).alias("sum_h"),
        F.count("duration_minutes").alias("n_min"),
    )
    return _upsert(agg, target, available_now, HOURLY_KEYS)


def hourly_usage_view(spark: SparkSession, sink: str, labels: DayTypeLabels = DayTypeLabels()) -> DataFrame:
    rows = read_upserts(spark, sink, HOURLY_KEYS)
    return rows.orderBy(*HOURLY_KEYS).select(
        day_type(F.col("is_weekend"), labels).alias("day_type"),
        RIDER,
        "start_hour",
        "total_rides",
        mean_hundredths(F.col("sum_h"), F.col("n_min")).alias("avg_duration_minutes"),
    )


WINDOW_KEYS = ["window_start", RIDER]


def start_hourly_windows(stream: DataFrame, target: StreamTarget, available_now: bool = True,
                         delay: str = "30 days") -> StreamingQuery:
    """Clean rides per one-hour event-time window of the start and rider type.

    The watermark trails the latest start by ``delay``: windows older than that are final
    and leave the state, so state stays bounded; rows later than ``delay`` are the only
    ones Spark would drop, so ``delay`` must exceed the lateness of deliveries.
    """
    clean = clean_trips(stream).withColumn("_event_time", event_time(F.col("started_at")))
    agg = (
        clean.withWatermark("_event_time", delay)
        .groupBy(F.window("_event_time", "1 hour"), hour_floor("started_at").alias("window_start"), RIDER)
        .agg(F.count(F.lit(1)).alias("rides"))
        .drop("window")
    )
    return _upsert(agg, target, available_now, WINDOW_KEYS)


def hourly_windows_view(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_upserts(spark, sink, WINDOW_KEYS)
    return rows.select(
        "window_start",
        F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        RIDER,
        "rides",
    )


def start_station_departures(stream: DataFrame, target: StreamTarget, available_now: bool = True) -> StreamingQuery:
    """Running departures, member departures and latest departure per start station."""
    agg = clean_trips(stream).groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col(RIDER) == "member").alias("member_departures"),
        F.max("started_at").alias("last_departure"),
    )
    return _upsert(agg, target, available_now, ["start_station_id"])


def station_departures_view(spark: SparkSession, sink: str) -> DataFrame:
    return read_upserts(spark, sink, ["start_station_id"])


RAIN_KEYS = ["day_type", RIDER, "rain_condition"]


def start_rain_impact(stream: DataFrame, prepared_weather: DataFrame, target: StreamTarget,
                      available_now: bool = True, labels: DayTypeLabels = DayTypeLabels(),
                      settings: WeatherSettings = WeatherSettings()) -> StreamingQuery:
    """Running rain impact: each streamed trip joins the static prepared weather of its
    start hour (broadcast after a size check); unmatched trips are left out."""
    featured = with_features(clean_trips(stream)).withColumn("ts_join_key", hour_floor("started_at"))
    joined = featured.join(broadcast_if_small(prepared_weather, known_bound=row_bound(settings)),
                           "ts_join_key", "inner")
    agg = joined.groupBy(
        day_type(F.col("is_weekend"), labels).alias("day_type"), RIDER, "rain_condition"
    ).agg(
        F.count("ride_id").alias("total_rides"),
        F.sum(minutes_h()).alias("sum_h"),
        F.count("duration_minutes").alias("n_min"),
    )
    return _upsert(agg, target, available_now, RAIN_KEYS)


def rain_impact_view(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_upserts(spark, sink, RAIN_KEYS)
    return rows.orderBy(*RAIN_KEYS).select(
        *RAIN_KEYS,
        "total_rides",
        mean_hundredths(F.col("sum_h"), F.col("n_min")).alias("avg_duration_min"),
    )

