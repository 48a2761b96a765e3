"""Directed route statistics between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestats.functions.measures import (
    approx_lower_median,
    approx_quantile,
    exact_lower_median,
)


def _route_groups(featured: DataFrame, keys: tuple[str, str]):
    return featured.filter(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()).groupBy(*keys)


def route_name(start="start_station_name", end="end_station_name"):
    """``start -> end`` label of a directed route."""
    return F.concat(F.col(start), F.lit(" -> "), F.col(end))


def route_stats(featured: DataFrame, min_rides: int = 100, exact_median: bool = False,
                by: str = "name") -> DataFrame:
    """Rides, median and sample standard deviation of duration per directed route.

    Trips without both station names (or ids, with ``by="id"``) are left out; a trip from a
    station to itself is a route. Routes with fewer than ``min_rides`` rides are dropped.
    The label is built after grouping, so the shuffle carries the two keys only.
    """
    keys = (
        ("start_station_name", "end_station_name") if by == "name"
        else ("start_station_id", "end_station_id")
    )
    median = (
        exact_lower_median("duration_minutes") if exact_median
        else approx_lower_median(F.col("duration_minutes"))
    )
    agg = _route_groups(featured, keys).agg(
        F.count("ride_id").alias("total_rides"),
        median.alias("median_duration_min"),
        F.round(F.stddev_samp("duration_minutes"), 2).alias("stddev_duration_min"),
    ).filter(F.col("total_rides") >= min_rides)
    head = [route_name().alias("route_name")] if by == "name" else list(keys)
    return agg.select(*head, "total_rides", "median_duration_min", "stddev_duration_min")


def top_routes(routes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` routes with the most rides, ties by route name."""
    return routes.orderBy(F.col("total_rides").desc(), F.col("route_name").asc()).limit(k)


def route_quartiles(featured: DataFrame, min_rides: int = 100, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentile durations of busy named routes.

    One quantile sketch per route yields all three values, which are input values in
    ascending order.
    """
    q = approx_quantile(F.col("duration_minutes"), [0.25, 0.5, 0.75], accuracy)
    agg = _route_groups(featured, ("start_station_name", "end_station_name")).agg(
        F.count("ride_id").alias("total_rides"), q.alias("q")
    ).filter(F.col("total_rides") >= min_rides)
    return agg.select(
        route_name().alias("route_name"),
        "total_rides",
        F.col("q")[0].alias("p25_minutes"),
        F.col("q")[1].alias("p50_minutes"),
        F.col("q")[2].alias("p75_minutes"),
    )
