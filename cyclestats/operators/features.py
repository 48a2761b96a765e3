"""Trip features: duration, calendar, round-trip flag and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestats.config import DayTypeLabels
from cyclestats.functions.geo import haversine_km
from cyclestats.functions.labels import is_weekend
from cyclestats.functions.measures import hundredths_to_minutes, minute_hundredths
from cyclestats.functions.time import whole_seconds_between


def with_features(clean: DataFrame, labels: DayTypeLabels = DayTypeLabels()) -> DataFrame:
    """Append the eight feature columns to clean trips, in one projection.

    ``trip_duration_seconds`` and ``duration_seconds`` are the whole-second duration;
    ``duration_minutes`` is it divided by 60 and rounded half-up to 2 decimals;
    ``start_hour`` (0-23) and ``day_of_week`` (1 Sunday .. 7 Saturday) come from the start;
    ``is_round_trip`` compares station ids as exact text; ``distance_km`` is the haversine
    distance between start and end points. Columns no report reads (such as the distance)
    are pruned by Catalyst and cost nothing.
    """
    seconds = whole_seconds_between("started_at", "ended_at")
    dow = F.dayofweek("started_at")
    return clean.withColumns(
        {
            "trip_duration_seconds": seconds,
            "duration_seconds": seconds,
            "duration_minutes": hundredths_to_minutes(minute_hundredths(seconds)),
            "start_hour": F.hour("started_at"),
            "day_of_week": dow,
            "is_weekend": is_weekend(dow, labels),
            "is_round_trip": F.col("start_station_id") == F.col("end_station_id"),
            "distance_km": haversine_km(
                F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng")
            ),
        }
    )


def duration_hundredths(df: DataFrame, name: str = "duration_h") -> DataFrame:
    """Append the duration in exact hundredths of a minute, for exact means."""
    return df.withColumn(name, F.round(F.col("duration_minutes") * 100).cast("long"))
