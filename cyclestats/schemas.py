"""Fixed schemas of trip exports, featured trips and hourly weather."""

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 13 columns of a monthly trip export, in file order.
TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

_TRIP_TYPES = {
    "started_at": TimestampNTZType(),
    "ended_at": TimestampNTZType(),
    "start_lat": DoubleType(),
    "start_lng": DoubleType(),
    "end_lat": DoubleType(),
    "end_lng": DoubleType(),
}

# Trip times are New York wall-clock values, so they are kept as timestamp_ntz: no session
# time zone ever shifts them.
TRIP_SCHEMA = StructType(
    [StructField(name, _TRIP_TYPES.get(name, StringType()), True) for name in TRIP_COLUMNS]
)

# Columns appended by the feature step, in order.
FEATURE_COLUMNS = (
    "trip_duration_seconds",
    "duration_seconds",
    "duration_minutes",
    "start_hour",
    "day_of_week",
    "is_weekend",
    "is_round_trip",
    "distance_km",
)

FEATURED_COLUMNS = TRIP_COLUMNS + FEATURE_COLUMNS

# The weather columns the reports use; other columns of an hourly export are ignored.
WEATHER_TIME_PARTS = ("year", "month", "day", "hour")
WEATHER_MEASURES = ("temp", "prcp", "wspd")

# Columns of a prepared weather hour, in order.
PREPARED_WEATHER_COLUMNS = (
    "ts_join_key",
    "temp",
    "temp_category",
    "prcp",
    "rain_condition",
    "wspd",
    "wind_condition",
)
