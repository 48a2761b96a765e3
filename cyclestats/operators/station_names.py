"""Which names and ids stations go by: periods of names, and trips brought in line with a list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestats.operators.fleet import listed_stations
from cyclestats.operators.weather import broadcast_if_small
from cyclestats.schemas import TRIP_COLUMNS


def name_history(trips: DataFrame) -> DataFrame:
    """From when to when each station id carried which name.

    A day's name is the one used most that day, whatever its case; a run of days with the same
    name is a period, shown in its most frequent spelling. Only counts per station, day and
    spelling go through the windows.
    """
    def side(prefix: str) -> Column:
        return F.struct(F.col(f"{prefix}_station_id").alias("station_id"),
                        F.trim(f"{prefix}_station_name").alias("spelling"))

    uses = (
        trips.where("started_at IS NOT NULL")
        .select(F.to_date("started_at").alias("date"), F.explode(F.array(side("start"), side("end"))).alias("s"))
        .select("date", "s.*")
        .where("station_id IS NOT NULL AND spelling IS NOT NULL")
        .groupBy("station_id", "date", "spelling").agg(F.count(F.lit(1)).alias("n"))
    )
    daily = uses.groupBy("station_id", "date", F.upper("spelling").alias("key")).agg(
        (-F.sum("n")).alias("rank"), F.collect_list(F.struct("spelling", "n")).alias("spellings")
    )
    usual = daily.groupBy("station_id", "date").agg(F.min_by(F.struct("key", "spellings"), F.struct("rank", "key")).alias("d"))
    by_date = Window.partitionBy("station_id").orderBy("date")
    renamed = F.col("d.key") != F.lag("d.key").over(by_date)
    spelled = (
        usual.withColumn("renamed", F.coalesce(renamed, F.lit(False)).cast("int"))
        .withColumn("period", F.sum("renamed").over(by_date))
        .select("station_id", "period", "date", F.explode("d.spellings").alias("s"))
        .groupBy("station_id", "period", "s.spelling")
        .agg(F.min("date").alias("first"), F.sum("s.n").alias("n"))
    )
    periods = spelled.groupBy("station_id", "period").agg(
        F.min("first").alias("valid_from"),
        F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("name"),
        F.sum("n").alias("uses"),
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from"))
    return periods.select("station_id", "valid_from", F.date_sub(next_from, 1).alias("valid_to"), "name", "uses")


def _as_number(station_id: str) -> Column:
    """A numeric id without the zeros that don't change its value; NULL for other ids."""
    short = F.regexp_replace(F.regexp_replace(station_id, r"(\.\d*?)0*$", "$1"), r"^0+|\.$", "")
    return F.when(F.rlike(F.col(station_id), F.lit(r"^[0-9]+(\.[0-9]+)?\z")), short)


def conform_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips with the listed station's id and name at both ends, where it can be told.

    ``start_match`` and ``end_match`` say how: ``exact`` for a listed id, ``repaired`` for one that
    is a listed id as a number (``5126.1`` for ``5126.10``), ``unknown`` for any other.
    """
    listed = listed_stations(stations, "station_name")
    exact = listed.select(F.col("station_id").alias("id"), F.struct("station_id", "station_name").alias("exact"))
    numeric = listed.withColumn("number", _as_number("station_id")).where("number IS NOT NULL")
    repaired = numeric.groupBy("number").agg(F.min(F.struct("station_id", "station_name")).alias("repaired"))
    exact, repaired = broadcast_if_small(exact), broadcast_if_small(repaired)
    for side in ("start", "end"):
        station_id, name = f"{side}_station_id", f"{side}_station_name"
        match = (
            F.when(F.col("exact").isNotNull(), "exact")
            .when(F.col("repaired").isNotNull(), "repaired")
            .when(F.col(station_id).isNotNull(), "unknown")
        )
        found = F.coalesce("exact", "repaired")
        trips = (
            trips.withColumn("number", _as_number(station_id))
            .join(exact.withColumnRenamed("id", station_id), station_id, "left")
            .join(repaired, "number", "left")
            .withColumns({
                f"{side}_match": match,
                station_id: F.coalesce(found.station_id, station_id),
                name: F.coalesce(found.station_name, name),
            })
            .drop("number", "exact", "repaired")
        )
    return trips.select(*TRIP_COLUMNS, "start_match", "end_match")
