"""Reports that need the operator's station list or several weather stations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cyclestats.operators import fleet, impact, nearest, station_names, stations, weather
from cyclestats.plans.inputs import FEATURED_TRIPS_SQL, load_clean, load_stations, load_trips, table_path
from cyclestats.plans.station_reports import STATION_FLOWS_CTE
from cyclestats.plans.weather_reports import PREPARED_ALL_HOURS_CTE, weather_prepared_all_hours

#: The day on which the station list's `start_bikes` were counted.
COUNTED_ON = dt.date(2024, 9, 1)


def station_fill_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes at every station at the end of every day, if no truck moved any."""
    flows = stations.daily_net_flow(load_clean(spark, data_dir))
    return fleet.fill_levels(flows, load_stations(spark, data_dir), COUNTED_ON)


def station_outage_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each station would be empty or full on each day, refilled every night."""
    return fleet.outage_time(load_clean(spark, data_dir), load_stations(spark, data_dir))


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to carry between stations of opposite daily net flow, nearest pairs first."""
    flows = stations.daily_net_flow(load_clean(spark, data_dir))
    return fleet.rebalancing_moves(flows, load_stations(spark, data_dir))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual departures per station and hour of the latest week."""
    return fleet.demand_forecast(load_clean(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name each station id carried from when to when."""
    return station_names.name_history(load_trips(spark, data_dir))


def trips_station_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trips with shortened station ids and old station names set right."""
    return station_names.conform_stations(load_trips(spark, data_dir), load_stations(spark, data_dir))


def trips_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with the weather of the nearest weather station that reported."""
    trips = load_clean(spark, data_dir).select("ride_id", "started_at", "start_lat", "start_lng", "member_casual")
    return weather.attach_nearest_weather(
        trips,
        spark.read.parquet(table_path(data_dir, "weather_observations")),
        spark.read.parquet(table_path(data_dir, "weather_stations")),
    ).select(*trips.columns, "weather_station_id", "weather_distance_km", "temp", "temp_category", "prcp",
             "rain_condition", "wspd", "wind_condition")


def undocked_trip_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest listed station for every start and end that has none."""
    return nearest.nearest_stations(nearest.undocked_ends(load_trips(spark, data_dir)), load_stations(spark, data_dir)).select(
        "ride_id", "side", "happened_at", "lat", "lng", "station_id", "distance_km")


def rain_spell_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides in each spell of rain against those usual in dry hours."""
    return impact.rain_spells(load_clean(spark, data_dir), weather_prepared_all_hours(spark, data_dir))


STATION_FILL_LEVELS_SQL = FEATURED_TRIPS_SQL + STATION_FLOWS_CTE + """
, days AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2024-09-01', (SELECT max(flow_date) FROM flows)::TIMESTAMP,
                                     INTERVAL 1 DAY)) AS DATE) AS flow_date
),
levels AS (
  SELECT s.station_id, d.flow_date, coalesce(f.net_flow, 0)::BIGINT AS net_flow, s.capacity,
         (s.start_bikes + sum(coalesce(f.net_flow, 0)) OVER (PARTITION BY s.station_id ORDER BY d.flow_date))::BIGINT AS end_bikes
  FROM stations s CROSS JOIN days d LEFT JOIN flows f ON f.station_id = s.station_id AND f.flow_date = d.flow_date
  WHERE s.start_bikes IS NOT NULL
)
SELECT station_id, flow_date, net_flow, end_bikes, capacity,
       CASE WHEN end_bikes < 0 THEN -end_bikes WHEN end_bikes > capacity THEN capacity - end_bikes ELSE 0 END AS bikes_to_move
FROM levels
"""

STATION_OUTAGE_TIME_SQL = FEATURED_TRIPS_SQL + """
, ev AS (
  SELECT start_station_id AS station_id, date_trunc('second', started_at) AS moment, -1 AS change FROM clean
  UNION ALL SELECT end_station_id, date_trunc('second', ended_at), 1 FROM clean
),
known AS (SELECT * FROM stations WHERE capacity IS NOT NULL AND start_bikes IS NOT NULL),
marks AS (
  SELECT station_id, moment, sum(change) AS change
  FROM (FROM ev UNION ALL SELECT DISTINCT station_id, date_trunc('day', moment), 0 FROM ev) GROUP BY ALL
),
levels AS (
  SELECT k.station_id, CAST(moment AS DATE) AS flow_date, capacity, start_bikes + sum(change) OVER day AS bikes,
         date_diff('second', moment, coalesce(lead(moment) OVER day, date_trunc('day', moment) + INTERVAL 1 DAY)) AS lasts
  FROM marks JOIN known k USING (station_id)
  WINDOW day AS (PARTITION BY k.station_id, CAST(moment AS DATE) ORDER BY moment)
)
SELECT station_id, flow_date, coalesce(sum(lasts) FILTER (WHERE bikes <= 0), 0)::BIGINT AS empty_seconds,
       coalesce(sum(lasts) FILTER (WHERE bikes >= capacity), 0)::BIGINT AS full_seconds,
       min(bikes)::BIGINT AS min_bikes, max(bikes)::BIGINT AS max_bikes
FROM levels GROUP BY 1, 2
"""

STATION_NAME_HISTORY_SQL = """
WITH uses AS (
  SELECT station_id, CAST(started_at AS DATE) AS day, trim(name, ' ') AS spelling, upper(trim(name, ' ')) AS name
  FROM (SELECT started_at, start_station_id AS station_id, start_station_name AS name FROM trips
        UNION ALL SELECT started_at, end_station_id, end_station_name FROM trips)
  WHERE started_at IS NOT NULL AND station_id IS NOT NULL AND name IS NOT NULL
),
daily AS (
  SELECT station_id, day, name FROM uses GROUP BY station_id, day, name
  QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY count(*) DESC, name) = 1
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day)
            - row_number() OVER (PARTITION BY station_id, name ORDER BY day) AS run
  FROM daily
),
spelled AS (
  SELECT station_id, r.name, run, spelling, count(*) AS n, min(day) AS first_day
  FROM runs r JOIN uses u USING (station_id, day, name) GROUP BY ALL
),
periods AS (
  SELECT station_id, min(first_day) AS valid_from, (array_agg(spelling ORDER BY n DESC, spelling))[1] AS name,
         sum(n)::BIGINT AS uses
  FROM spelled GROUP BY station_id, spelled.name, run
)
SELECT station_id, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to, name, uses
FROM periods
"""

TRIPS_STATION_CONFORM_SQL = """
WITH ids AS (SELECT DISTINCT unnest([start_station_id, end_station_id]) AS id FROM trips),
found AS (
  SELECT id, coalesce(e.station_id, min(r.station_id)) AS station_id,
         CASE WHEN e.station_id IS NOT NULL THEN 'exact' WHEN min(r.station_id) IS NOT NULL THEN 'repaired' ELSE 'unknown' END AS match
  FROM ids LEFT JOIN stations e ON e.station_id = id
  LEFT JOIN stations r ON regexp_full_match(id, '[0-9]+([.][0-9]+)?') AND regexp_full_match(r.station_id, '[0-9]+([.][0-9]+)?')
    AND TRY_CAST(r.station_id AS DECIMAL(30, 10)) = TRY_CAST(id AS DECIMAL(30, 10))
  WHERE id IS NOT NULL GROUP BY id, e.station_id
),
named AS (SELECT f.*, s.station_name FROM found f LEFT JOIN stations s USING (station_id))
SELECT ride_id, rideable_type, started_at, ended_at,
       coalesce(a.station_name, start_station_name), coalesce(a.station_id, start_station_id),
       coalesce(b.station_name, end_station_name), coalesce(b.station_id, end_station_id),
       start_lat, start_lng, end_lat, end_lng, member_casual, a.match AS start_match, b.match AS end_match
FROM trips LEFT JOIN named a ON a.id = start_station_id LEFT JOIN named b ON b.id = end_station_id
"""

RAIN_SPELL_RIDES_SQL = FEATURED_TRIPS_SQL + PREPARED_ALL_HOURS_CTE + """
, rides AS (SELECT date_trunc('hour', started_at) AS ts_join_key, count(*) AS n FROM clean GROUP BY 1),
hours AS (
  SELECT ts_join_key AS moment, prcp, rain_condition, coalesce(n, 0) AS n, hour(ts_join_key) AS h,
         dayofweek(ts_join_key) IN (0, 6) AS weekend
  FROM prepared LEFT JOIN rides USING (ts_join_key)
),
dry AS (SELECT h, weekend, avg(n) AS usual FROM hours WHERE rain_condition = 'Dry' GROUP BY 1, 2),
rainy AS (
  SELECT *, moment - INTERVAL 1 HOUR * row_number() OVER (ORDER BY moment) AS spell
  FROM hours LEFT JOIN dry USING (h, weekend) WHERE rain_condition = 'Rainy'
),
spells AS (
  SELECT min(moment) AS spell_start, count(*) AS hours, sum(prcp) AS prcp_mm, sum(n)::BIGINT AS rides,
         CASE WHEN count(usual) = count(*) THEN sum(usual) END AS expected_rides
  FROM rainy GROUP BY spell
)
SELECT *, rides / nullif(expected_rides, 0) AS ride_ratio FROM spells
"""

UNDOCKED_TRIP_STATION_SQL = """
WITH ends AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT ride_id, 'start' AS side, started_at AS happened_at, start_lat AS lat, start_lng AS lng
    FROM trips WHERE start_station_id IS NULL
    UNION ALL SELECT ride_id, 'end', ended_at, end_lat, end_lng FROM trips WHERE end_station_id IS NULL)
  WHERE lat IS NOT NULL AND lng IS NOT NULL
),
distances AS (
  SELECT e.*, s.station_id, round(2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(s.lat) - radians(e.lat)) / 2), 2)
           + cos(radians(e.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(e.lng)) / 2), 2)))), 3) AS distance_km
  FROM ends e CROSS JOIN stations s
)
SELECT ride_id, side, happened_at, lat, lng, station_id, distance_km FROM distances
QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance_km, station_id) = 1
"""
