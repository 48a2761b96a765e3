"""Station and route reports over clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestats.config import ReportSettings
from cyclestats.operators import routes, stations
from cyclestats.plans.inputs import FEATURED_TRIPS_SQL, load_clean, load_featured, load_trips

SETTINGS = ReportSettings()


def station_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start stations (by name) with at least 500 departures: rides, member and round-trip
    shares."""
    return stations.station_profile(load_featured(spark, data_dir), SETTINGS.min_station_rides)


def top_round_trip_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busy stations with the highest round-trip share."""
    profile = station_profile_report(spark, data_dir)
    return stations.top_k(profile, "round_trip_ratio", "start_station_name", SETTINGS.top_stations)


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busy stations with the most departures."""
    profile = station_profile_report(spark, data_dir)
    return stations.top_k(profile, "total_rides", "start_station_name", SETTINGS.top_stations)


def station_profile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station profile keyed by start station id."""
    return stations.station_profile(
        load_featured(spark, data_dir), SETTINGS.min_station_rides, key="start_station_id"
    )


def station_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per start station id, weekend flag and hour."""
    return stations.hourly_departures(load_featured(spark, data_dir))


def station_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour of each start station."""
    return stations.peak_hour(load_featured(spark, data_dir))


def top_destinations_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent end stations of each start station."""
    return stations.top_destinations(load_featured(spark, data_dir))


def station_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures, arrivals and net flow per station."""
    return stations.daily_net_flow(load_clean(spark, data_dir))


def station_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """A station table derived from all trip rows."""
    return stations.station_dimension(load_trips(spark, data_dir))


def station_id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids with several names and names with several ids."""
    return stations.id_name_conflicts(load_trips(spark, data_dir))


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how many bikes it would need at the start, or would pile up, over the
    period if nobody moved bikes: the extremes of its running daily net flow."""
    return stations.rebalancing_need(stations.daily_net_flow(load_clean(spark, data_dir)))


def casual_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casual share of each station's departures in its first and last busy month."""
    return stations.casual_share_trend(load_featured(spark, data_dir))


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named route with at least 100 rides (approximate median)."""
    return routes.route_stats(load_featured(spark, data_dir), SETTINGS.min_route_rides)


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 busiest named routes with at least 100 rides."""
    return routes.top_routes(route_stats(spark, data_dir), SETTINGS.top_routes)


def top_ten_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest named routes with at least 100 rides (the route report's preview)."""
    return routes.top_routes(route_stats(spark, data_dir), 10)


def route_stats_exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route statistics with the exact lower median."""
    return routes.route_stats(
        load_featured(spark, data_dir), SETTINGS.min_route_rides, exact_median=True
    )


def route_stats_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route statistics keyed by station ids."""
    return routes.route_stats(load_featured(spark, data_dir), SETTINGS.min_route_rides, by="id")


def route_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quartiles of busy named routes."""
    return routes.route_quartiles(load_featured(spark, data_dir), SETTINGS.min_route_rides)


_PROFILE_BODY = """
SELECT {key}, count(ride_id) AS total_rides,
       CAST((2 * 100 * count(*) FILTER (WHERE member_casual = 'member') + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS member_ratio,
       CAST((2 * 100 * count(*) FILTER (WHERE is_round_trip) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS round_trip_ratio
FROM featured GROUP BY {key} HAVING count(ride_id) >= 500
"""

STATION_PROFILE_SQL = FEATURED_TRIPS_SQL + _PROFILE_BODY.format(key="start_station_name")

STATION_PROFILE_BY_ID_SQL = FEATURED_TRIPS_SQL + _PROFILE_BODY.format(key="start_station_id")

BUSIEST_STATIONS_SQL = (
    FEATURED_TRIPS_SQL
    + ", profile AS (" + _PROFILE_BODY.format(key="start_station_name") + ")"
    + " SELECT * FROM profile ORDER BY total_rides DESC, start_station_name NULLS FIRST LIMIT 10"
)

TOP_ROUND_TRIP_STATIONS_SQL = (
    FEATURED_TRIPS_SQL
    + ", profile AS (" + _PROFILE_BODY.format(key="start_station_name") + ")"
    + " SELECT * FROM profile ORDER BY round_trip_ratio DESC, start_station_name NULLS FIRST LIMIT 10"
)

STATION_HOURLY_DEPARTURES_SQL = FEATURED_TRIPS_SQL + """
SELECT start_station_id, is_weekend, start_hour, count(*) AS departures,
       count(*) FILTER (WHERE member_casual = 'member') AS member_departures
FROM featured GROUP BY 1, 2, 3
"""

STATION_PEAK_HOUR_SQL = FEATURED_TRIPS_SQL + """
, per_hour AS (SELECT start_station_id, start_hour, count(*) AS n FROM featured GROUP BY 1, 2)
SELECT start_station_id, arg_max(start_hour, n * 100 - start_hour) AS peak_hour, max(n) AS peak_departures,
       sum(n)::BIGINT AS total_departures
FROM per_hour GROUP BY 1
"""

TOP_DESTINATIONS_SQL = FEATURED_TRIPS_SQL + """
, pairs AS (SELECT start_station_id, end_station_id, count(*) AS rides FROM featured GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY start_station_id ORDER BY rides DESC, end_station_id) AS INTEGER) AS dest_rank,
         sum(rides) OVER (PARTITION BY start_station_id) AS total
  FROM pairs
)
SELECT start_station_id, dest_rank, end_station_id, rides,
       CAST((2 * 10000 * rides + total) // (2 * total) AS DOUBLE) / 10000 AS share
FROM ranked WHERE dest_rank <= 3
"""

# Daily departures and arrivals per station, as a `flows` CTE to follow FEATURED_TRIPS_SQL.
STATION_FLOWS_CTE = """
, ev AS (
  SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS flow_date, 1 AS dep, 0 AS arr FROM clean
  UNION ALL
  SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM clean
),
flows AS (
  SELECT station_id, flow_date, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
         (sum(arr) - sum(dep))::BIGINT AS net_flow
  FROM ev GROUP BY 1, 2
)
"""

STATION_DAILY_NET_FLOW_SQL = FEATURED_TRIPS_SQL + STATION_FLOWS_CTE + "SELECT * FROM flows"

_SIDES = """
WITH sides AS (
  SELECT start_station_id AS station_id, start_station_name AS name, start_lat AS lat, start_lng AS lng,
         rideable_type = 'classic_bike' AS is_classic FROM trips
  UNION ALL
  SELECT end_station_id, end_station_name, end_lat, end_lng, rideable_type = 'classic_bike' FROM trips
)
"""

STATION_DIMENSION_SQL = _SIDES + """
, s AS (SELECT * FROM sides WHERE station_id IS NOT NULL),
names AS (
  SELECT station_id, name, count(*) AS n FROM s WHERE name IS NOT NULL GROUP BY 1, 2
),
best_name AS (
  SELECT station_id, count(*) AS name_count,
         (array_agg(name ORDER BY n DESC, name))[1] AS name
  FROM names GROUP BY 1
),
pts AS (
  SELECT station_id, lat, lng, count(*) AS n FROM s
  WHERE is_classic AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1, 2, 3
),
best_pt AS (
  SELECT station_id, (array_agg(lat ORDER BY n DESC, lat, lng))[1] AS lat,
         (array_agg(lng ORDER BY n DESC, lat, lng))[1] AS lng
  FROM pts GROUP BY 1
),
uses AS (SELECT station_id, count(*) AS uses FROM s GROUP BY 1)
SELECT u.station_id, b.name, p.lat, p.lng, coalesce(b.name_count, 0)::BIGINT AS name_count, u.uses::BIGINT AS uses
FROM uses u LEFT JOIN best_name b USING (station_id) LEFT JOIN best_pt p USING (station_id)
"""

STATION_ID_NAME_CONFLICTS_SQL = _SIDES + """
, pairs AS (
  SELECT station_id, name, count(*) AS n FROM sides
  WHERE station_id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2
)
SELECT 'id' AS kind, station_id AS key_value, count(*) AS distinct_values, sum(n)::BIGINT AS uses
FROM pairs GROUP BY station_id HAVING count(*) > 1
UNION ALL
SELECT 'name', name, count(*), sum(n)::BIGINT FROM pairs GROUP BY name HAVING count(*) > 1
"""

_ROUTE_BODY = """
SELECT {head}, count(ride_id) AS total_rides,
       round(CAST(quantile_disc(h, 0.5) AS DOUBLE) / 100, 2) AS median_duration_min,
       round(stddev_samp(duration_minutes), 2) AS stddev_duration_min
FROM featured WHERE {a} IS NOT NULL AND {b} IS NOT NULL
GROUP BY {a}, {b} HAVING count(ride_id) >= 100
"""

ROUTE_STATS_SQL = FEATURED_TRIPS_SQL + _ROUTE_BODY.format(
    head="start_station_name || ' -> ' || end_station_name AS route_name",
    a="start_station_name", b="end_station_name",
)

ROUTE_STATS_EXACT_MEDIAN_SQL = ROUTE_STATS_SQL

ROUTE_REPORT_SQL = ROUTE_STATS_SQL + " ORDER BY total_rides DESC, route_name LIMIT 100"

TOP_TEN_ROUTES_SQL = ROUTE_STATS_SQL + " ORDER BY total_rides DESC, route_name LIMIT 10"

ROUTE_STATS_BY_ID_SQL = FEATURED_TRIPS_SQL + _ROUTE_BODY.format(
    head="start_station_id, end_station_id", a="start_station_id", b="end_station_id",
)

STATION_REBALANCING_NEED_SQL = FEATURED_TRIPS_SQL + STATION_FLOWS_CTE + """
, running AS (
  SELECT *, sum(net_flow) OVER (PARTITION BY station_id ORDER BY flow_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM flows
)
SELECT station_id, count(*) AS active_days, count(*) FILTER (WHERE net_flow < 0) AS outflow_days,
       sum(net_flow)::BIGINT AS total_net_flow, greatest(0, -min(balance))::BIGINT AS max_deficit,
       greatest(0, max(balance))::BIGINT AS max_surplus
FROM running GROUP BY 1
"""

CASUAL_SHARE_TREND_SQL = FEATURED_TRIPS_SQL + """
, monthly AS (
  SELECT start_station_id, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS rides,
         count(*) FILTER (WHERE member_casual = 'casual') AS casual
  FROM featured GROUP BY 1, 2 HAVING count(*) >= 50
),
ends AS (
  SELECT start_station_id, count(*) AS months,
         arg_min(struct_pack(month, rides, casual), month) AS f, arg_max(struct_pack(month, rides, casual), month) AS l
  FROM monthly GROUP BY 1 HAVING count(*) >= 2
),
shares AS (
  SELECT start_station_id, f.month AS first_month,
         CAST((2 * 10000 * f.casual + f.rides) // (2 * f.rides) AS DOUBLE) / 10000 AS first_casual_share,
         l.month AS last_month,
         CAST((2 * 10000 * l.casual + l.rides) // (2 * l.rides) AS DOUBLE) / 10000 AS last_casual_share
  FROM ends
)
SELECT *, round(last_casual_share - first_casual_share, 4) AS share_change FROM shares
"""
