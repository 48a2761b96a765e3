"""Station reports: profiles, top lists, hourly patterns, flows and a station table.

All of them aggregate first (one row per station, or per station and hour, day or partner
station) and rank afterwards, so no task ever holds the trips of one station; a station
with a large share of all trips only adds rows to the map-side partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestats.functions.measures import half_up_ratio

RIDER = "member_casual"


def station_profile(featured: DataFrame, min_rides: int = 500,
                    key: str = "start_station_name") -> DataFrame:
    """Departures, member share and round-trip share per start station with enough rides.

    ``key`` is the station column to group by: the name (stations sharing a name merge and
    a NULL name is one group) or ``start_station_id``. Ratios are exact shares rounded
    half-up to 2 decimals; a NULL rider type counts as not a member.
    """
    agg = featured.filter(F.col("start_station_id").isNotNull()).groupBy(key).agg(
        F.count("ride_id").alias("total_rides"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(RIDER) == "member").alias("_members"),
        F.count_if(F.col("is_round_trip")).alias("_round_trips"),
    )
    return agg.filter(F.col("total_rides") >= min_rides).select(
        key,
        "total_rides",
        half_up_ratio(F.col("_members"), F.col("_rows"), 2).alias("member_ratio"),
        half_up_ratio(F.col("_round_trips"), F.col("_rows"), 2).alias("round_trip_ratio"),
    )


def top_k(df: DataFrame, measure: str, tie_key: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``tie_key`` ascending (NULL
    first). Runs as a per-partition top-k merged on one node (TakeOrderedAndProject)."""
    return df.orderBy(F.col(measure).desc(), F.col(tie_key).asc_nulls_first()).limit(k)


def hourly_departures(featured: DataFrame) -> DataFrame:
    """Departures and member departures per start station id, weekend flag and hour."""
    return featured.groupBy("start_station_id", "is_weekend", "start_hour").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col(RIDER) == "member").alias("member_departures"),
    )


def peak_hour(featured: DataFrame) -> DataFrame:
    """For each start station id, the hour with the most departures (earliest on ties)."""
    per_hour = featured.groupBy("start_station_id", "start_hour").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = per_hour.groupBy("start_station_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("start_hour")).alias("neg_hour"))).alias("b"),
        F.sum("n").alias("total_departures"),
    )
    return best.select(
        "start_station_id",
        (-F.col("b.neg_hour")).alias("peak_hour"),
        F.col("b.n").alias("peak_departures"),
        "total_departures",
    )


def top_destinations(featured: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent end stations per start station, with their share.

    Trips are first counted per (start, end) pair; the window then ranks at most one row
    per partner station within each start station.
    """
    pairs = featured.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("rides")
    )
    by_start = Window.partitionBy("start_station_id")
    ranked = pairs.withColumns(
        {
            "dest_rank": F.row_number().over(
                by_start.orderBy(F.col("rides").desc(), F.col("end_station_id").asc_nulls_first())
            ),
            "_from_start": F.sum("rides").over(by_start),
        }
    )
    return ranked.filter(F.col("dest_rank") <= k).select(
        "start_station_id",
        "dest_rank",
        "end_station_id",
        "rides",
        half_up_ratio(F.col("rides"), F.col("_from_start"), 4).alias("share"),
    )


def daily_net_flow(clean: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and calendar day.

    Each trip yields a departure event on its start date and an arrival event on its end
    date; both go through one aggregation.
    """
    events = clean.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.to_date("started_at").alias("flow_date"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.to_date("ended_at").alias("flow_date"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    agg = events.groupBy("station_id", "flow_date").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
    )
    return agg.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def rebalancing_need(flows: DataFrame) -> DataFrame:
    """Per station, from its daily net flows in date order: active days, days losing bikes,
    the total net flow, and the running balance's extremes.

    ``max_deficit`` is the most bikes the station would have to hold at the start to never
    run empty without rebalancing; ``max_surplus`` the most it would pile up. The running
    sum is a window per station over its days, so one window partition holds one row per
    active day, never trips.
    """
    running = Window.partitionBy("station_id").orderBy("flow_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balance = flows.withColumn("balance", F.sum("net_flow").over(running))
    return balance.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.count_if(F.col("net_flow") < 0).alias("outflow_days"),
        F.sum("net_flow").cast("long").alias("total_net_flow"),
        F.greatest(F.lit(0), -F.min("balance")).cast("long").alias("max_deficit"),
        F.greatest(F.lit(0), F.max("balance")).cast("long").alias("max_surplus"),
    )


def casual_share_trend(featured: DataFrame, min_month_rides: int = 50) -> DataFrame:
    """Per start station id: the casual share of departures in its first and in its last
    calendar month with at least ``min_month_rides`` departures, and the change (4
    decimals). A falling share hints at casual riders becoming members; stations with fewer
    than two such months are left out.

    Departures are counted per (station, month) first; the first and last months are then
    picked with ``min``/``max`` over (month, counts) structs, with no window over trips.
    """
    monthly = featured.groupBy("start_station_id", F.trunc(F.to_date("started_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("member_casual") == "casual").alias("casual"),
    ).filter(F.col("rides") >= min_month_rides)
    ends = monthly.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.min(F.struct("month", "rides", "casual")).alias("first"),
        F.max(F.struct("month", "rides", "casual")).alias("last"),
    ).filter(F.col("months") >= 2)
    first_share = half_up_ratio(F.col("first.casual"), F.col("first.rides"), 4)
    last_share = half_up_ratio(F.col("last.casual"), F.col("last.rides"), 4)
    return ends.select(
        "start_station_id",
        F.col("first.month").alias("first_month"),
        first_share.alias("first_casual_share"),
        F.col("last.month").alias("last_month"),
        last_share.alias("last_casual_share"),
        F.round(last_share - first_share, 4).alias("share_change"),
    )


def _station_sides(trips: DataFrame, with_points: bool = True) -> DataFrame:
    """Both ends of every trip as (station_id, name[, lat, lng, is_classic]) rows, without
    NULL ids. Only the fields asked for enter the struct, so the scan reads no more."""
    classic = F.col("rideable_type") == "classic_bike"

    def side(prefix: str):
        fields = [F.col(f"{prefix}_station_id").alias("station_id"),
                  F.col(f"{prefix}_station_name").alias("name")]
        if with_points:
            fields += [F.col(f"{prefix}_lat").alias("lat"), F.col(f"{prefix}_lng").alias("lng"),
                       classic.alias("is_classic")]
        return F.struct(*fields)

    return trips.select(F.explode(F.array(side("start"), side("end"))).alias("s")).select("s.*").filter(
        F.col("station_id").isNotNull()
    )


def station_dimension(trips: DataFrame) -> DataFrame:
    """One row per station id: usual name, docked position, number of names and uses.

    The name is the most frequent non-NULL name (ties: smallest text). The position is the
    most frequent (lat, lng) reported by classic bikes, which report the dock's point (ties:
    smaller lat, then lng). Trips are first reduced, map-side, to counts per (id, name, dock
    point); that small table is shuffled once by station id, and window sums and one
    aggregation make every choice without a further shuffle.
    """
    docked = F.col("is_classic") & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    compact = (
        _station_sides(trips)
        .select(
            "station_id",
            "name",
            F.when(docked, F.col("lat")).alias("lat"),
            F.when(docked, F.col("lng")).alias("lng"),
        )
        .groupBy("station_id", "name", "lat", "lng")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartition("station_id")
    )
    by_name = Window.partitionBy("station_id", "name")
    by_point = Window.partitionBy("station_id", "lat", "lng")
    scored = compact.withColumns(
        {
            "name_n": F.when(F.col("name").isNotNull(), F.sum("n").over(by_name)),
            "name_first": F.row_number().over(by_name.orderBy("lat", "lng")) == 1,
            "point_n": F.when(F.col("lat").isNotNull(), F.sum("n").over(by_point)),
        }
    )
    best = scored.groupBy("station_id").agg(
        F.sum("n").alias("uses"),
        F.min(F.when(F.col("name_n").isNotNull(),
                     F.struct((-F.col("name_n")).alias("neg_n"), F.col("name")))).alias("best"),
        F.count_if(F.col("name_first") & F.col("name").isNotNull()).alias("name_count"),
        F.min(F.when(F.col("point_n").isNotNull(),
                     F.struct((-F.col("point_n")).alias("neg_n"), "lat", "lng"))).alias("pt"),
    )
    return best.select(
        "station_id",
        F.col("best.name").alias("name"),
        F.col("pt.lat").alias("lat"),
        F.col("pt.lng").alias("lng"),
        F.col("name_count").cast("long").alias("name_count"),
        F.col("uses").cast("long").alias("uses"),
    )


def id_name_conflicts(trips: DataFrame) -> DataFrame:
    """Station ids carrying several names (kind ``id``) and names carrying several ids
    (kind ``name``), with the number of distinct partners and of uses."""
    pairs = (
        _station_sides(trips, with_points=False)
        .filter(F.col("name").isNotNull())
        .groupBy("station_id", "name")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def side(kind: str, key: str) -> DataFrame:
        return (
            pairs.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("uses"))
            .filter(F.col("distinct_values") > 1)
            .select(F.lit(kind).alias("kind"), "key_value", "distinct_values",
                    F.col("uses").cast("long").alias("uses"))
        )

    return side("id", "station_id").unionByName(side("name", "name"))
