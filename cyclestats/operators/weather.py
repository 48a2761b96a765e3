"""Hourly weather preparation and the trip-weather join.

Weather arrives as UTC time parts. It is keyed by the New York wall-clock hour, the same
clock as the trip times, so a trip matches the weather row of its start hour with an exact
equi-join on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestats.config import WeatherSettings
from cyclestats.functions.geo import haversine_km
from cyclestats.functions.labels import rain_condition, temperature_band, wind_condition
from cyclestats.functions.time import hour_floor, local_to_utc, utc_hour, utc_to_local
from cyclestats.schemas import PREPARED_WEATHER_COLUMNS, WEATHER_MEASURES, WEATHER_TIME_PARTS

# Largest table, measured as text, that is joined by broadcast.
MAX_BROADCAST_BYTES = 100 << 20


def select_weather_columns(weather: DataFrame, *others: str) -> DataFrame:
    """Take the time parts and measures by name and cast them (parts int, measures double)."""
    return weather.select(
        *others,
        *[F.col(c).cast("int").alias(c) for c in WEATHER_TIME_PARTS],
        *[F.col(c).cast("double").alias(c) for c in WEATHER_MEASURES],
    )


def with_local_times(weather: DataFrame, zone: str) -> DataFrame:
    """Append ``weather_ts_utc`` (NULL for impossible parts) and the local ``weather_ts``."""
    utc = utc_hour("year", "month", "day", "hour")
    return weather.withColumn("weather_ts_utc", utc).withColumn(
        "weather_ts", utc_to_local(F.col("weather_ts_utc"), zone)
    )


def local_times(weather: DataFrame, zone: str = WeatherSettings().zone) -> DataFrame:
    """Every weather row with its UTC and local timestamps; nothing is filtered."""
    return with_local_times(weather.select(*WEATHER_TIME_PARTS), zone)


def keyed_weather(weather: DataFrame, settings: WeatherSettings = WeatherSettings(), *others: str) -> DataFrame:
    """Valid weather rows of the period with ``weather_ts_utc`` and ``ts_join_key``."""
    df = with_local_times(select_weather_columns(weather, *others), settings.zone).filter(
        F.col("weather_ts_utc").isNotNull()
    )
    if settings.period is not None and settings.period_basis == "utc":
        year, month = settings.period
        df = df.filter((F.col("year") == year) & (F.col("month") == month))
    df = df.withColumn("ts_join_key", hour_floor("weather_ts"))
    if settings.period is not None and settings.period_basis == "local":
        year, month = settings.period
        df = df.filter(
            (F.year("ts_join_key") == year) & (F.month("ts_join_key") == month)
        )
    return df


def prepare_weather(weather: DataFrame, settings: WeatherSettings = WeatherSettings(), *per: str) -> DataFrame:
    """One row per New York hour key with temperature, rain and wind categories; with ``per``,
    one for each value of those columns and hour.

    Rows whose parts form no valid date are dropped. When several rows share a key (repeats,
    re-issued hours, and the two UTC hours the autumn clock change maps to one local hour),
    the row with the earliest UTC hour, then the lowest temp, prcp and wspd (NULLs first),
    is kept. That choice is a ``min`` over a struct, a plain hash aggregate.
    """
    keyed = keyed_weather(weather, settings, *per)
    best = keyed.groupBy(*per, "ts_join_key").agg(
        F.min(F.struct("weather_ts_utc", "temp", "prcp", "wspd")).alias("w")
    )
    temp, prcp, wspd = F.col("w.temp"), F.col("w.prcp"), F.col("w.wspd")
    return best.select(
        *per,
        "ts_join_key",
        temp.alias("temp"),
        temperature_band(temp, settings).alias("temp_category"),
        prcp.alias("prcp"),
        rain_condition(prcp, settings).alias("rain_condition"),
        wspd.alias("wspd"),
        wind_condition(wspd, settings).alias("wind_condition"),
    ).select(*per, *PREPARED_WEATHER_COLUMNS)


def fill_gaps(prepared: DataFrame, nearby: DataFrame, settings: WeatherSettings = WeatherSettings()) -> DataFrame:
    """Every New York hour from the first to the last of ``prepared``, with its gaps filled.

    A missing measure is the lower median of the stations in ``nearby`` (prepared per station)
    for that hour. Without any, temperature and wind come from the nearest hour that has a
    value, the earlier one if two are as near; rain stays unknown. ``filled`` lists the filled
    measures. The windows run over one row per hour, however many trips or stations there are.
    """
    measures = ("temp", "prcp", "wspd")
    hours = prepared.agg(F.min("ts_join_key").alias("a"), F.max("ts_join_key").alias("b")).select(
        F.explode(F.expr("sequence(a, b, INTERVAL 1 HOUR)")).alias("ts_join_key")
    )
    # Hours that the spring clock change skips don't survive the way to UTC and back.
    back = utc_to_local(local_to_utc("ts_join_key", settings.zone), settings.zone)
    hours = hours.filter(back == F.col("ts_join_key"))
    medians = nearby.groupBy("ts_join_key").agg(
        *(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {m})").alias(f"near_{m}") for m in measures)
    )
    own = prepared.select("ts_join_key", *(F.col(m).alias(f"own_{m}") for m in measures))
    known = hours.join(own, "ts_join_key", "left").join(medians, "ts_join_key", "left").select(
        "ts_join_key", *(f"own_{m}" for m in measures),
        *(F.coalesce(f"own_{m}", f"near_{m}").alias(m) for m in measures),
    )
    in_order = Window.orderBy("ts_join_key")
    before = in_order.rowsBetween(Window.unboundedPreceding, 0)
    after = in_order.rowsBetween(0, Window.unboundedFollowing)

    def nearest(m: str) -> Column:
        found = F.when(F.col(m).isNotNull(), F.struct("ts_join_key", m))
        last, following = F.last(found, True).over(before), F.first(found, True).over(after)
        later = following["ts_join_key"] - F.col("ts_join_key") < F.col("ts_join_key") - last["ts_join_key"]
        return F.when(last.isNull() | later, following[m]).otherwise(last[m])

    full = known.withColumns({"temp": nearest("temp"), "wspd": nearest("wspd")})
    filled = [F.when(F.col(f"own_{m}").isNull() & F.col(m).isNotNull(), F.lit(m)) for m in measures]
    return full.select(
        "ts_join_key",
        "temp",
        temperature_band(F.col("temp"), settings).alias("temp_category"),
        "prcp",
        rain_condition(F.col("prcp"), settings).alias("rain_condition"),
        "wspd",
        wind_condition(F.col("wspd"), settings).alias("wind_condition"),
        F.array_compact(F.array(*filled)).alias("filled"),
    )


# Hour keys of one calendar month, UTC or local: at most 31 days of 24 hours.
MONTH_HOURS = 31 * 24


def row_bound(settings: WeatherSettings) -> int | None:
    """An upper bound on prepared weather rows that follows from the settings alone: one
    row per hour key, and a period of one month has at most 744 of them."""
    return MONTH_HOURS if settings.period is not None else None


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES,
                       known_bound: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small: by ``known_bound``, the rows it
    has at most, if given, else by measuring its rows as text. Otherwise leave the join strategy
    to Spark (a shuffle join, with AQE splitting skewed keys)."""
    if known_bound is not None and known_bound <= MONTH_HOURS:
        return F.broadcast(df)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def attach_weather(featured: DataFrame, prepared: DataFrame, how: str = "inner",
                   settings: WeatherSettings | None = WeatherSettings()) -> DataFrame:
    """Join each trip to the weather row of its start hour.

    ``how="inner"`` drops trips whose hour has no weather row, ``how="left"`` keeps them
    with NULL weather. The prepared side has one row per hour key, so the join never
    multiplies trips, and the trip side is not shuffled when the weather is broadcast.
    ``settings`` are those the weather was prepared with; with a period they bound its
    size without a count (pass None when unknown).
    """
    trips = featured.withColumn("ts_join_key", hour_floor("started_at"))
    bound = row_bound(settings) if settings is not None else None
    return trips.join(broadcast_if_small(prepared, known_bound=bound), on="ts_join_key", how=how)


def attach_nearest_weather(trips: DataFrame, observations: DataFrame, weather_stations: DataFrame,
                           settings: WeatherSettings = WeatherSettings(period=None)) -> DataFrame:
    """Each trip with its start hour's weather at the nearest weather station that reported then.

    The hour's stations travel as one array, so a trip meets one row and is never multiplied.
    Ties go to the smaller station id; without any report the weather is NULL.
    """
    points = weather_stations.where("weather_station_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL") \
        .groupBy("weather_station_id").agg(F.max(F.struct("lat", "lng")).alias("point"))
    measures = [c for c in PREPARED_WEATHER_COLUMNS if c != "ts_join_key"]
    hours = (
        prepare_weather(observations, settings, "weather_station_id")
        .join(points, "weather_station_id")
        .groupBy("ts_join_key")
        .agg(F.collect_list(F.struct("weather_station_id", "point", *measures)).alias("reports"))
    )

    def measured(report):
        distance = haversine_km(F.col("start_lat"), F.col("start_lng"), report.point.lat, report.point.lng)
        return F.struct(distance.alias("weather_distance_km"), report.weather_station_id.alias("weather_station_id"),
                        *(report[c].alias(c) for c in measures))

    nearest = F.array_min(F.transform("reports", measured))
    joined = trips.withColumn("ts_join_key", hour_floor("started_at")).join(broadcast_if_small(hours), "ts_join_key", "left")
    return joined.withColumn("nearest", nearest).select(
        *trips.columns, *(F.col(f"nearest.{c}").alias(c) for c in ("weather_station_id", "weather_distance_km", *measures))
    )


def unmatched_hours(featured: DataFrame, prepared: DataFrame) -> DataFrame:
    """Start hours of trips that find no weather row, with the trips dropped there.

    Trips are first counted per hour (map-side combined), so the anti-join sees one row per
    hour rather than one per trip.
    """
    per_hour = featured.groupBy(hour_floor("started_at").alias("trip_hour")).agg(
        F.count(F.lit(1)).alias("rides")
    )
    keys = broadcast_if_small(prepared.select(F.col("ts_join_key").alias("trip_hour")), known_bound=MONTH_HOURS)
    return per_hour.join(keys, "trip_hour", "left_anti")


def dst_duplicates(weather: DataFrame, zone: str = WeatherSettings().zone) -> DataFrame:
    """Local hour keys that receive more than one valid weather row."""
    cols = weather.columns
    keyed = with_local_times(weather, zone).filter(F.col("weather_ts_utc").isNotNull())
    keyed = keyed.withColumn("ts_join_key", hour_floor("weather_ts"))
    return (
        keyed.groupBy("ts_join_key")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("weather_ts_utc").alias("utc_hours"),
            # count_distinct skips rows holding a NULL, so count distinct structs instead,
            # which compare NULL fields as equal.
            F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
        )
        .filter(F.col("observations") > 1)
    )


def missing_hours(spark, weather: DataFrame, year: int = 2024, month: int = 10,
                  zone: str = WeatherSettings().zone) -> DataFrame:
    """UTC hours of a calendar month with no weather row, and their local time.

    The month's hours are generated with ``range`` (at most 744 rows) and anti-joined with
    the distinct time parts present in the data.
    """
    start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hours = spark.range(0, 31 * 24).select(
        F.timestamp_add("HOUR", F.col("id"), start).alias("utc_hour")
    ).filter(F.month("utc_hour") == month)
    present = (
        weather.select(utc_hour("year", "month", "day", "hour").alias("utc_hour"))
        .filter(F.col("utc_hour").isNotNull())
        .distinct()
    )
    return hours.join(present, "utc_hour", "left_anti").select(
        "utc_hour", utc_to_local(F.col("utc_hour"), zone).alias("local_hour")
    )
