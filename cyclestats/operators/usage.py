"""Usage reports over featured clean trips: by hour, day of week, day, month.

Each report is one ``groupBy`` whose measures combine map-side (counts and integer sums;
the median is a mergeable sketch), so a key holding a large share of the trips adds no
skew to the shuffle. Means are computed from integer hundredths of a minute and rounded
half-up, which makes them independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestats.config import DayTypeLabels
from cyclestats.functions.labels import day_type
from cyclestats.functions.time import hour_floor
from cyclestats.functions.measures import (
    approx_lower_median,
    exact_lower_median,
    half_up_ratio,
    mean_hundredths,
)

RIDER = "member_casual"


def minutes_h() -> Column:
    """duration_minutes as exact integer hundredths."""
    return F.round(F.col("duration_minutes") * 100).cast("long")


def duration_measures(exact_median: bool | None = False, median_name: str = "median_duration_min") -> list[Column]:
    """Aggregates behind the duration columns: ride count, hundredths sum, non-NULL count
    and optionally the lower median (approximate, or exact when ``exact_median``)."""
    aggs = [
        F.count("ride_id").alias("total_rides"),
        F.sum(minutes_h()).alias("_sum_h"),
        F.count("duration_minutes").alias("_n_min"),
    ]
    if exact_median is True:
        aggs.append(exact_lower_median("duration_minutes").alias(median_name))
    elif exact_median is False:
        aggs.append(approx_lower_median(F.col("duration_minutes")).alias(median_name))
    return aggs


def mean_minutes(name: str) -> Column:
    return mean_hundredths(F.col("_sum_h"), F.col("_n_min")).alias(name)


def hourly_usage(featured: DataFrame, labels: DayTypeLabels = DayTypeLabels(),
                 exact_median: bool = False) -> DataFrame:
    """Rides, mean and median duration by weekend flag, rider type and start hour.

    Sorted by weekend flag (weekdays first), rider type (NULL first) and hour.
    """
    agg = featured.groupBy("is_weekend", RIDER, "start_hour").agg(
        *duration_measures(exact_median)
    )
    return agg.orderBy("is_weekend", RIDER, "start_hour").select(
        day_type(F.col("is_weekend"), labels).alias("day_type"),
        RIDER,
        "start_hour",
        "total_rides",
        mean_minutes("avg_duration_minutes"),
        "median_duration_min",
    )


def weekly_usage(featured: DataFrame, exact_median: bool = False) -> DataFrame:
    """Rides, mean and median duration by day of week (1 Sunday .. 7 Saturday) and rider."""
    agg = featured.groupBy("day_of_week", RIDER).agg(*duration_measures(exact_median))
    return agg.orderBy("day_of_week", RIDER).select(
        "day_of_week", RIDER, "total_rides", mean_minutes("avg_duration_minutes"),
        "median_duration_min",
    )


def daily_usage(featured: DataFrame) -> DataFrame:
    """Rides and mean duration per calendar day of the start and rider type."""
    agg = featured.groupBy(F.to_date("started_at").alias("ride_date"), RIDER).agg(
        *duration_measures(None)
    )
    return agg.orderBy("ride_date", RIDER).select(
        "ride_date", RIDER, "total_rides", mean_minutes("avg_duration_minutes")
    )


def monthly_usage(featured: DataFrame) -> DataFrame:
    """Rides, mean duration and round trips per month, rider type and bike type."""
    month = F.trunc(F.to_date("started_at"), "month").alias("ride_month")
    agg = featured.groupBy(month, RIDER, "rideable_type").agg(
        *duration_measures(None), F.count_if(F.col("is_round_trip")).alias("round_trips")
    )
    return agg.orderBy("ride_month", RIDER, "rideable_type").select(
        "ride_month", RIDER, "rideable_type", "total_rides",
        mean_minutes("avg_duration_minutes"), "round_trips",
    )


def hour_of_week_usage(featured: DataFrame) -> DataFrame:
    """Rides and member rides for each (day of week, hour) present."""
    return (
        featured.groupBy("day_of_week", "start_hour")
        .agg(
            F.count(F.lit(1)).alias("total_rides"),
            F.count_if(F.col(RIDER) == "member").alias("member_rides"),
        )
        .orderBy("day_of_week", "start_hour")
    )


def round_trip_summary(featured: DataFrame, exact_median: bool = False) -> DataFrame:
    """Round trips by rider type and bike type: count, percentage and median duration.

    The median covers round trips only and is NULL for a group without one.
    """
    if exact_median:
        median = exact_lower_median("duration_minutes", where="is_round_trip")
    else:
        median = approx_lower_median(
            F.when(F.col("is_round_trip"), F.col("duration_minutes"))
        )
    agg = featured.groupBy(RIDER, "rideable_type").agg(
        F.count("ride_id").alias("total_rides"),
        F.count_if(F.col("is_round_trip")).alias("rt_count"),
        median.alias("rt_median_duration_min"),
    )
    return agg.orderBy(RIDER, "rideable_type").select(
        RIDER,
        "rideable_type",
        "total_rides",
        "rt_count",
        half_up_ratio(F.col("rt_count"), F.col("total_rides"), 2, percent=True).alias(
            "rt_percentage"
        ),
        "rt_median_duration_min",
    )


def distance_by_rider_type(featured: DataFrame) -> DataFrame:
    """Straight-line distance per rider type and bike type (mean to 3 decimals, max)."""
    km_thousandths = F.round(F.col("distance_km") * 1000).cast("long")
    agg = featured.groupBy(RIDER, "rideable_type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("distance_km").alias("rides_with_distance"),
        F.sum(km_thousandths).alias("_sum_m"),
        F.max("distance_km").alias("max_distance_km"),
    )
    return agg.orderBy(RIDER, "rideable_type").select(
        RIDER,
        "rideable_type",
        "rides",
        "rides_with_distance",
        F.when(
            F.col("rides_with_distance") > 0,
            half_up_ratio(F.col("_sum_m"), F.col("rides_with_distance"), 0) / F.lit(1000.0),
        ).alias("avg_distance_km"),
        "max_distance_km",
    )


def riding_speed(featured: DataFrame) -> DataFrame:
    """Straight-line speed (km/h) per bike type and rider type, over trips that moved.

    Speed is distance over duration; it understates real speed, as routes are longer than
    the straight line, but compares bike types and riders fairly. Mean and approximate
    median are rounded to 2 decimals.
    """
    speed = F.col("distance_km") * 3600.0 / F.col("duration_seconds")
    moved = featured.filter(F.col("distance_km") > 0)
    agg = moved.groupBy("rideable_type", RIDER).agg(
        F.count(F.lit(1)).alias("rides"),
        F.round(F.avg(speed), 2).alias("avg_speed_kmh"),
        F.round(F.percentile_approx(speed, 0.5, 10000), 2).alias("median_speed_kmh"),
    )
    return agg.orderBy("rideable_type", RIDER)


# Straight-line distance bands (km), closed on the left; the last is open-ended.
DISTANCE_BAND_EDGES = (1.0, 2.0, 3.0, 5.0)


def distance_band(km, edges: tuple[float, ...] = DISTANCE_BAND_EDGES):
    """Label of a distance band, such as ``1-2 km`` or ``5+ km``; NULL for a NULL distance."""
    expr = F.when(km < edges[0], F.lit(f"0-{edges[0]:g} km"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(km < hi, F.lit(f"{lo:g}-{hi:g} km"))
    return F.when(km.isNotNull(), expr.otherwise(F.lit(f"{edges[-1]:g}+ km")))


def duration_by_distance_band(featured: DataFrame, edges: tuple[float, ...] = DISTANCE_BAND_EDGES) -> DataFrame:
    """Rides, mean and approximate median duration per distance band and bike type, over
    trips with a known distance: how much longer each band takes on each bike."""
    banded = featured.filter(F.col("distance_km").isNotNull()).withColumn(
        "distance_band", distance_band(F.col("distance_km"), edges)
    )
    agg = banded.groupBy("distance_band", "rideable_type").agg(*duration_measures(False))
    return agg.orderBy("distance_band", "rideable_type").select(
        "distance_band", "rideable_type", "total_rides", mean_minutes("avg_duration_minutes"),
        "median_duration_min",
    )


def usage_cube(featured: DataFrame, labels: DayTypeLabels = DayTypeLabels(), exact_median: bool = True) -> DataFrame:
    """All subtotals of the hourly usage by day type, rider type and start hour.

    `summed_over` names the dimensions that a row sums over; a NULL rider type that it doesn't name
    stands for trips without one.
    """
    dimensions = {"is_weekend": "day_type", RIDER: RIDER, "start_hour": "start_hour"}
    summed = [F.when(F.grouping(c) == 1, name) for c, name in dimensions.items()]
    cube = featured.cube(*dimensions).agg(F.concat_ws(",", *summed).alias("summed_over"), *duration_measures(exact_median))
    return cube.select(
        "summed_over",
        F.when(F.col("is_weekend").isNotNull(), day_type(F.col("is_weekend"), labels)).alias("day_type"),
        RIDER,
        "start_hour",
        "total_rides",
        mean_minutes("avg_duration_minutes"),
        "median_duration_min",
    )


def trips_under_way(clean: DataFrame) -> DataFrame:
    """Trips that start and end at each time at which any does, and those under way from then on.

    The running sum restarts every hour, on top of what the hours before left under way, so no task
    needs all times. An hour has one row per distinct time, however many trips share it.
    """
    ends = F.array(
        F.struct(F.col("started_at").alias("changed_at"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("ended_at").alias("changed_at"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    changes = (
        clean.select(F.explode(ends).alias("e"))
        .groupBy("e.changed_at")
        .agg(F.sum("e.started").alias("started"), F.sum("e.ended").alias("ended"))
        .withColumn("hour", hour_floor("changed_at"))
    )
    change = F.col("started") - F.col("ended")
    hours = changes.groupBy("hour").agg(F.sum(change).alias("change"))  # one row per hour of the calendar
    before = F.sum("change").over(Window.orderBy("hour")) - F.col("change")
    within = F.sum(change).over(Window.partitionBy("hour").orderBy("changed_at"))
    return changes.join(hours.select("hour", before.alias("before")), "hour").select(
        "changed_at", "started", "ended", (F.col("before") + within).alias("under_way")
    )
