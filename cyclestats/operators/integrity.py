"""Data-integrity checks on raw trip rows: repeats, ride-id reuse, undocked trips,
durations across clock changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestats.config import NEW_YORK
from cyclestats.functions.measures import half_up_ratio
from cyclestats.functions.time import local_to_utc, whole_seconds_between
from cyclestats.schemas import TRIP_COLUMNS


def dedup_rows(trips: DataFrame) -> DataFrame:
    """Each distinct row once; rows equal in every column (NULL equal to NULL) merge."""
    return trips.select(*TRIP_COLUMNS).distinct()


def duplicate_ride_ids(trips: DataFrame) -> DataFrame:
    """Ride ids on more than one row, with the row count and the number of distinct rows.

    Rows are told apart by two 64-bit hashes of all columns and of which of them are NULL, so
    only these and the ride id are shuffled. Equal rows are counted together first.
    """
    others = [F.col(c) for c in TRIP_COLUMNS if c != "ride_id"]
    absent = [c.isNull() for c in others]
    distinct_rows = (
        trips.filter(F.col("ride_id").isNotNull())
        .select("ride_id", F.xxhash64(*others, *absent).alias("a"), F.xxhash64(*absent, *others).alias("b"))
        .groupBy("ride_id", "a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        distinct_rows.groupBy("ride_id")
        .agg(F.sum("n").cast("long").alias("row_count"),
             F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def undocked_share(trips: DataFrame) -> DataFrame:
    """Share of trips ending without a station, per bike type (4 decimals)."""
    agg = trips.groupBy("rideable_type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("end_station_id").isNull()).alias("undocked_rides"),
    )
    return agg.select(
        "rideable_type",
        "rides",
        "undocked_rides",
        half_up_ratio(F.col("undocked_rides"), F.col("rides"), 4).alias("undocked_share"),
    )


def duration_on_instants(trips: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Wall-clock and real-instant durations of trips with both times.

    ``utc_seconds`` converts both wall-clock times of ``zone`` to UTC first, so a trip
    across a clock change gets its true length.
    """
    both = trips.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    return both.select(
        "ride_id",
        "started_at",
        "ended_at",
        whole_seconds_between("started_at", "ended_at").alias("wall_seconds"),
        whole_seconds_between(
            local_to_utc(F.col("started_at"), zone), local_to_utc(F.col("ended_at"), zone)
        ).alias("utc_seconds"),
    )
