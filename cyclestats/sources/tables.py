"""Persisted trip tables: the featured table partitioned by start date, and a ride-keyed
table that merges deliveries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cyclestats.operators.features import with_features
from cyclestats.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from cyclestats.sources.files import delete_folder, path_exists
from cyclestats.storage import run_dir


# Bytes of input per write task for full-table rewrites.
TARGET_TASK_BYTES = 256 * 1024 * 1024


def estimated_partitions(df: DataFrame, target_bytes: int = TARGET_TASK_BYTES) -> int:
    """Partitions for ``df`` at about ``target_bytes`` each, from the optimizer's size
    estimate (file sizes and column widths; no data is read). At least the session's
    default parallelism, so small inputs still use every core."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    parts = math.ceil(int(str(size)) / target_bytes)
    return max(parts, df.sparkSession.sparkContext.defaultParallelism)


def write_featured_table(featured: DataFrame, path: str, max_records_per_file: int = 5_000_000,
                         replace_all: bool = False) -> None:
    """Write featured trips as Parquet partitioned by ``start_date``.

    Rows are range-partitioned on (start_date, started_at) before the write: every task
    writes a contiguous slice of time into few folders, and a busy day is split across
    several tasks instead of landing in one (a hash on the date alone would send a whole
    day to one task). The number of ranges follows the input size (about 256 MB each).
    Files are capped at ``max_records_per_file`` rows. Dynamic partition
    overwrite replaces only the dates present in ``featured``, so a rerun of one day's
    input rewrites that day and leaves the rest of the table alone. With ``replace_all``
    the table holds nothing but ``featured`` afterwards.
    """
    dated = featured.withColumn("start_date", F.to_date("started_at"))
    (
        dated.repartitionByRange(estimated_partitions(dated), "start_date", "started_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy("start_date")
        .parquet(path)
    )


def read_featured_table(spark: SparkSession, path: str) -> DataFrame:
    """The featured table; filters on ``start_date`` prune whole partitions. A table written
    from no trips has no rows."""
    featured = with_features(spark.createDataFrame([], TRIP_SCHEMA)).schema
    schema = StructType([*featured, StructField("start_date", DateType())])
    return spark.read.schema(schema).parquet(path)


# Order in which a newer record of a ride wins: the latest ended_at, then the greatest
# other columns in table order. Spark orders NULL lowest, so any value beats NULL.
_WINNER_ORDER = ("ended_at",) + tuple(c for c in TRIP_COLUMNS if c not in ("ride_id", "ended_at"))


def latest_per_ride(trips: DataFrame) -> DataFrame:
    """One row per ride id: the winning record under the order above.

    The choice is a ``max`` over a struct, so it combines map-side and its result does not
    depend on the order in which records arrive or on seeing a record twice.
    """
    best = trips.groupBy("ride_id").agg(F.max(F.struct(*_WINNER_ORDER)).alias("w"))
    return best.select("ride_id", *[F.col(f"w.{c}").alias(c) for c in _WINNER_ORDER]).select(
        *TRIP_COLUMNS
    )


def merge_by_ride_id(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Insert new ride ids and update existing ones from ``batch``."""
    combined = batch if current is None else current.unionByName(batch)
    return latest_per_ride(combined)


def upsert_rides(spark: SparkSession, batch: DataFrame, table_path: str, batch_month) -> None:
    """Merge ``batch`` into the ride-keyed Parquet table at ``table_path``, rewriting only
    the partitions it touches.

    The table is partitioned by ``home_month``, the month a ride was first merged in, which
    never changes afterwards, so a ride's record always lives in one partition. A batch
    touches its own month (new rides) and the home months of rides it already holds, found
    by a semi-join on the ride id column alone. Those partitions are recomputed with the
    winning record per ride, staged (a job must not overwrite the files it reads), and
    replaced by dynamic partition overwrite; all other partitions stay as they are. The
    staged copy is deleted afterwards. Applying a batch twice changes nothing.
    """
    staging_path = run_dir(spark, "rides-staging")
    best = latest_per_ride(batch)
    new_home = F.lit(batch_month).cast("date")
    if not path_exists(spark, table_path):
        staged = best.withColumn("home_month", new_home)
    else:
        table = spark.read.parquet(table_path)
        homes = table.select("ride_id", "home_month").join(best.select("ride_id"), "ride_id", "left_semi")
        months = {r[0] for r in homes.select("home_month").distinct().collect()} | {batch_month}
        affected = table.filter(F.col("home_month").isin(sorted(months)))
        incoming = best.join(homes, "ride_id", "left").withColumn(
            "home_month", F.coalesce(F.col("home_month"), new_home)
        )
        merged = affected.unionByName(incoming)
        winners = merged.groupBy("ride_id", "home_month").agg(F.max(F.struct(*_WINNER_ORDER)).alias("w"))
        staged = winners.select("ride_id", *[F.col(f"w.{c}").alias(c) for c in _WINNER_ORDER], "home_month")
    staged.select(*TRIP_COLUMNS, "home_month").write.mode("overwrite").parquet(staging_path)
    rows = spark.read.parquet(staging_path)
    # The ride id splits a month's trips over several tasks.
    (
        rows.repartition(estimated_partitions(rows), "home_month", "ride_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("home_month")
        .parquet(table_path)
    )
    delete_folder(spark, staging_path)
