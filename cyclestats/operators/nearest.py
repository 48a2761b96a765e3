"""The nearest listed station of trip ends that have none."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestats.functions.geo import EARTH_RADIUS_KM, haversine_km
from cyclestats.operators.fleet import listed_stations

#: Widths in degrees of the cells that are searched one after the other: about 1, 9 and 70 km.
CELLS = (0.01, 0.08, 0.64)


def undocked_ends(trips: DataFrame) -> DataFrame:
    """One row per trip and side without a station id but with both coordinates."""
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(moment).alias("happened_at"),
            F.col(f"{side}_lat").alias("lat"),
            F.col(f"{side}_lng").alias("lng"),
            F.col(f"{side}_station_id").isNull().alias("undocked"),
        )
        for side, moment in (("start", "started_at"), ("end", "ended_at"))
    ]
    return (
        trips.where("start_station_id IS NULL OR end_station_id IS NULL")
        .select("ride_id", F.explode(F.array(*sides)).alias("e"))
        .where("e.undocked AND e.lat IS NOT NULL AND e.lng IS NOT NULL")
        .select("ride_id", "e.side", "e.happened_at", "e.lat", "e.lng")
    )


def _cell(lat, lng, width: float) -> tuple[Column, Column]:
    return F.floor(lat / width), F.floor(lng / width)


def _reach_km(width: float) -> Column:
    """No point beyond the cells next to a point's own is nearer than this; 0 if unknown."""
    angle = math.radians(width)
    across = EARTH_RADIUS_KM * F.asin(F.cos(F.radians("lat")) * math.sin(angle))
    # Near the date line, cells on the other side are near too.
    known = F.col("lat").between(-90, 90) & F.col("lng").between(width - 180, 180 - width)
    return F.when(known, F.least(across, F.lit(EARTH_RADIUS_KM * angle))).otherwise(0.0)


def nearest_stations(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds `station_id` and `distance_km` of the station nearest to each (lat, lng).

    Distances are compared as rounded to metres; ties go to the smaller id. Each cell knows the
    stations in it and around it, so a point meets one row per cell width. What the small cells
    can't settle is looked up in larger ones, and at last among all stations. Points without any
    listed station get NULLs.
    """
    listed = listed_stations(stations, "lat", "lng").where("lat IS NOT NULL AND lng IS NOT NULL")
    candidates = F.collect_list(F.struct("station_id", "lat", "lng"))

    def nearest(name: str) -> Column:
        return F.array_min(
            F.transform(
                name,
                lambda s: F.struct(
                    haversine_km(F.col("lat"), F.col("lng"), s.lat, s.lng).alias("distance_km"),
                    s.station_id.alias("station_id"),
                ),
            )
        )

    found, best = points, None
    for i, width in enumerate(CELLS):
        x, y = _cell(F.col("lat"), F.col("lng"), width)
        around = F.sequence(F.lit(-1), F.lit(1))
        cells = (
            listed.withColumn("dx", F.explode(around))
            .withColumn("dy", F.explode(around))
            .groupBy((x + F.col("dx")).alias(f"x{i}"), (y + F.col("dy")).alias(f"y{i}"))
            .agg(candidates.alias(f"near{i}"))
        )
        found = found.withColumns({f"x{i}": x, f"y{i}": y}).join(cells, [f"x{i}", f"y{i}"], "left")
        settled = nearest(f"near{i}").distance_km < _reach_km(width) - 0.001
        best = F.when(settled, nearest(f"near{i}")) if best is None else best.when(settled, nearest(f"near{i}"))
    # One row with the whole station list, which does not grow with the trips.
    found = found.crossJoin(F.broadcast(listed.agg(candidates.alias("listed"))))
    return found.withColumn("best", best.otherwise(nearest("listed"))).select(
        *points.columns, "best.station_id", "best.distance_km"
    )
