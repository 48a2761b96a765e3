"""Small saved summaries of each day's rides, and reports over many days made from them alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestats.functions.time import whole_seconds_between

#: Each distinct-count sketch has 2**14 registers: a standard error under 1 %.
DISTINCT_BITS = 14
#: Size of the duration sketch: ranks are off by about 0.2 % of the rides.
QUANTILE_SIZE = 1600


def summarise_days(clean: DataFrame) -> DataFrame:
    """One row per start date: rides, and sketches of stations, routes and durations."""
    seconds = whole_seconds_between("started_at", "ended_at")
    return clean.groupBy(F.to_date("started_at").alias("ride_date")).agg(
        F.count("*").alias("rides"),
        F.hll_sketch_agg("start_station_id", DISTINCT_BITS).alias("stations"),
        # The length keeps ("a", "bc") and ("ab", "c") apart.
        F.hll_sketch_agg(
            F.concat(F.length("start_station_id").cast("string"), F.lit(":"), "start_station_id", "end_station_id"),
            DISTINCT_BITS,
        ).alias("routes"),
        F.kll_sketch_agg_bigint(seconds, QUANTILE_SIZE).alias("seconds"),
    )


def save_summaries(clean: DataFrame, path: str) -> None:
    """Writes the summaries of the dates in `clean`, each replacing its own; others stay as they are."""
    (
        summarise_days(clean)
        .repartition("ride_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ride_date")
        .parquet(path)
    )


def rolling_usage(spark: SparkSession, path: str, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Rides, active stations and routes and the median duration of the last days, for every date.

    Reads only the saved summaries. Dates run from the first to the last saved one, those without
    rides included; the first windows hold fewer days.
    """
    days = spark.read.parquet(path)
    span = days.agg(F.min("ride_date").alias("first"), F.max("ride_date").alias("last"))
    sizes = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    wanted = (
        span.where("first IS NOT NULL")
        .select(F.explode(F.sequence("first", "last")).alias("end_date"))
        .select("end_date", sizes)
    )
    # Each summary goes to all windows that hold its date.
    held = days.select("*", sizes).withColumn(
        "end_date", F.explode(F.expr("sequence(ride_date, date_add(ride_date, window_days - 1))"))
    )
    merged = held.groupBy("end_date", "window_days").agg(
        F.sum("rides").alias("rides"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("active_stations"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("active_routes"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("seconds"), F.lit(0.5)).alias("median_seconds"),
    )
    none = F.lit(0).cast("long")
    return wanted.join(merged, ["end_date", "window_days"], "left").select(
        "end_date",
        "window_days",
        *(F.coalesce(name, none).alias(name) for name in ("rides", "active_stations", "active_routes")),
        "median_seconds",
    )
