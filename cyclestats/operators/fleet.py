"""How many bikes stations hold: fill levels, outages, truck moves and expected demand.

The station list (station_id, lat, lng, capacity, start_bikes) has one row per station; should an
id repeat, its greatest row counts. Ids match as exact text.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestats.functions.geo import EARTH_RADIUS_KM

SECONDS_PER_DAY = 86_400
MOVES = "flow_date date, move_rank bigint, from_station_id string, to_station_id string, distance_km double, bikes bigint"


def listed_stations(stations: DataFrame, *columns: str) -> DataFrame:
    """One row per station id with the wanted columns."""
    best = stations.where("station_id IS NOT NULL").groupBy("station_id").agg(F.max(F.struct(*columns)).alias("s"))
    return best.select("station_id", *(F.col(f"s.{c}").alias(c) for c in columns))


def fill_levels(flows: DataFrame, stations: DataFrame, start: dt.date) -> DataFrame:
    """Bikes at the end of every day from ``start``, when stations held ``start_bikes``, to the
    last day with a flow, and how many to bring (or take, if negative) to respect the capacity.

    Stations without a start level are left out; days without trips have a net flow of 0.
    """
    last = flows.agg(F.max("flow_date")).first()[0]
    if last is None or last < start:
        last, start = start, start + dt.timedelta(days=1)  # no day to report
    days = F.sequence(F.lit(start), F.lit(max(start, last)))
    calendar = (
        listed_stations(stations, "start_bikes", "capacity")
        .where("start_bikes IS NOT NULL")
        .withColumn("flow_date", F.explode(days))
        .where(F.col("flow_date") <= F.lit(last))
    )
    so_far = Window.partitionBy("station_id").orderBy("flow_date").rowsBetween(Window.unboundedPreceding, 0)
    level, capacity = F.col("end_bikes"), F.col("capacity")
    return (
        calendar.join(flows.select("station_id", "flow_date", "net_flow"), ["station_id", "flow_date"], "left")
        .withColumn("net_flow", F.coalesce("net_flow", F.lit(0).cast("long")))
        .withColumn("end_bikes", F.col("start_bikes") + F.sum("net_flow").over(so_far))
        .select(
            "station_id", "flow_date", "net_flow", "end_bikes", "capacity",
            F.when(level < 0, -level).when(level > capacity, capacity - level).otherwise(0).alias("bikes_to_move"),
        )
    )


def outage_time(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Seconds of each day that a station is empty or full, if every day begins with
    ``start_bikes``, and the day's lowest and highest level.

    Trips are first summed per second, so a busy station's day has at most 86,400 rows. Levels
    aren't held within 0 and the capacity.
    """
    def event(prefix: str, time: str, change: int):
        at = F.col(time)
        second = F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
        return F.struct(F.col(f"{prefix}_station_id").alias("station_id"), F.to_date(at).alias("flow_date"),
                        second.cast("long").alias("second"), F.lit(change).alias("change"))

    events = clean.select(F.explode(F.array(event("start", "started_at", -1), event("end", "ended_at", 1))).alias("e"))
    changes = events.select("e.*").groupBy("station_id", "flow_date", "second").agg(F.sum("change").alias("change"))
    known = listed_stations(stations, "start_bikes", "capacity").where("start_bikes IS NOT NULL AND capacity IS NOT NULL")
    day = Window.partitionBy("station_id", "flow_date").orderBy("second")
    levels = changes.join(known, "station_id").select(
        "station_id", "flow_date", "start_bikes", "capacity",
        (F.col("start_bikes") + F.sum("change").over(day)).alias("level"),
        (F.lead("second", 1, SECONDS_PER_DAY).over(day) - F.col("second")).alias("lasts"),
        # The day's first event ends the time at the start level.
        F.when(F.row_number().over(day) == 1, F.col("second")).otherwise(0).alias("before"),
    )
    level, start, capacity = F.col("level"), F.col("start_bikes"), F.col("capacity")
    untouched = F.when(F.col("before") > 0, start)

    def seconds(counts):
        return F.sum(F.when(counts(level), F.col("lasts")).otherwise(0)
                     + F.when(counts(start), F.col("before")).otherwise(0))

    return levels.groupBy("station_id", "flow_date").agg(
        seconds(lambda bikes: bikes <= 0).alias("empty_seconds"),
        seconds(lambda bikes: bikes >= capacity).alias("full_seconds"),
        F.min(F.least(level, untouched)).alias("min_bikes"),
        F.max(F.greatest(level, untouched)).alias("max_bikes"),
    )


def nearest_moves(day: pd.DataFrame) -> pd.DataFrame:
    """Truck moves of one date: pairs by distance, each moving what is left to give and needed."""
    day = day.sort_values("station_id", ignore_index=True)
    givers, takers = day[day.net_flow > 0], day[day.net_flow < 0]
    phi_a, phi_b = np.radians(givers.lat.to_numpy())[:, None], np.radians(takers.lat.to_numpy())
    turn = np.radians(takers.lng.to_numpy()) - np.radians(givers.lng.to_numpy())[:, None]
    a = np.sin((phi_b - phi_a) / 2) ** 2 + np.cos(phi_a) * np.cos(phi_b) * np.sin(turn / 2) ** 2
    metres = np.floor(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1))) * 1000 + 0.5).ravel()
    # Both sides are in the order of their ids, so a stable sort breaks ties by them.
    order = np.argsort(metres, kind="stable")
    give, need = givers.net_flow.to_numpy().copy(), -takers.net_flow.to_numpy()
    moves = []
    block = 1024
    while len(order) and give.any() and need.any():
        for pair in order[:block]:
            giver, taker = divmod(int(pair), len(need))
            if bikes := min(give[giver], need[taker]):
                give[giver] -= bikes
                need[taker] -= bikes
                moves.append((givers.station_id.iat[giver], takers.station_id.iat[taker], metres[pair] / 1000, bikes))
        order = order[block:]
        order = order[(give[order // len(need)] > 0) & (need[order % len(need)] > 0)]
    found = pd.DataFrame(moves, columns=["from_station_id", "to_station_id", "distance_km", "bikes"])
    found.insert(0, "flow_date", day.flow_date.iat[0])
    found.insert(1, "move_rank", np.arange(1, len(found) + 1))
    return found


def rebalancing_moves(flows: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes to carry between stations of opposite net flow, nearest pairs first, per date.

    A date's group has one row per listed station, however many trips there are.
    """
    points = listed_stations(stations, "lat", "lng").where("lat IS NOT NULL AND lng IS NOT NULL")
    active = flows.where("net_flow <> 0").select("flow_date", "station_id", "net_flow")
    return active.join(points, "station_id").groupBy("flow_date").applyInPandas(nearest_moves, MOVES)


def demand_forecast(clean: DataFrame, prior_rides: float = 20.0) -> DataFrame:
    """Expected and actual departures per station and hour of the latest seven dates.

    The forecast is the station's mean departures per hour before that week, times how busy the
    hour of day is on such days (weekends or not) across all stations. ``prior_rides`` pulls
    that factor towards 1 where few rides support it.
    """
    hourly = clean.groupBy(
        F.col("start_station_id").alias("station_id"),
        F.to_date("started_at").alias("date"),
        F.hour("started_at").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("departures"))
    first, last = clean.agg(F.min(F.to_date("started_at")), F.max(F.to_date("started_at"))).first()
    last = last or dt.date(1970, 1, 8)
    week = last - dt.timedelta(days=6)
    days = max(((week - (first or week)).days), 1)
    weekends = sum((week - dt.timedelta(days=d)).weekday() >= 5 for d in range(1, days + 1))
    before = hourly.where(F.col("date") < F.lit(week))
    weekend = F.weekday("date") >= 5
    means = before.groupBy("station_id").agg((F.sum("departures") / (24 * days)).alias("mean"))
    usual = before.agg(F.coalesce(F.sum("departures"), F.lit(0)) / (24 * days)).first()[0]
    expected = usual * F.when(F.col("weekend"), weekends).otherwise(days - weekends)
    busy = before.groupBy(weekend.alias("weekend"), "hour").agg(F.sum("departures").alias("rides")).select(
        "weekend", "hour", ((F.col("rides") + prior_rides) / (expected + prior_rides)).alias("factor")
    )
    # An hour in which nobody ever rode has no row above.
    idle = prior_rides / (expected + prior_rides)
    hours = means.withColumn("date", F.explode(F.sequence(F.lit(week), F.lit(last)))).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), weekend.alias("weekend")
    )
    return (
        hours.join(F.broadcast(busy), ["weekend", "hour"], "left")  # at most 48 rows
        .join(hourly, ["station_id", "date", "hour"], "left")
        .select(
            "station_id",
            F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp_ntz")).alias("hour_start"),
            (F.col("mean") * F.coalesce("factor", idle)).alias("forecast"),
            F.coalesce("departures", F.lit(0).cast("long")).alias("departures"),
        )
    )
