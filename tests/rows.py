"""Small hand-built trip and weather rows for edge-case tests (invented values)."""

from __future__ import annotations

import datetime as dt

from cyclestats.schemas import TRIP_SCHEMA

BASE = {
    "ride_id": "r01",
    "rideable_type": "classic_bike",
    "started_at": dt.datetime(2024, 10, 7, 8, 0, 0),  # a Monday
    "ended_at": dt.datetime(2024, 10, 7, 8, 10, 0),
    "start_station_name": "Alder St",
    "start_station_id": "1.10",
    "end_station_name": "Birch Ave",
    "end_station_id": "2.20",
    "start_lat": 40.70,
    "start_lng": -74.00,
    "end_lat": 40.71,
    "end_lng": -74.00,
    "member_casual": "member",
}


def trip(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def trips_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in TRIP_SCHEMA) for r in rows], TRIP_SCHEMA)


def seconds_later(seconds: float, start: dt.datetime = BASE["started_at"]) -> dt.datetime:
    return start + dt.timedelta(seconds=seconds)


WEATHER_COLUMNS = "year int, month int, day int, hour int, temp double, prcp double, wspd double"


def weather_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, WEATHER_COLUMNS)
