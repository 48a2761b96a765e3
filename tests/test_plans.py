"""Physical plans: pushdown, broadcast with a checked size, top-k, no Python in the hot path."""

from cyclestats.plans import quality, station_reports, trip_reports, weather_reports


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_filters_reach_the_scan(spark, sf001):
    text = plan(quality.clean_trips(spark, sf001))
    assert "IsNotNull(ride_id)" in text.split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(start_lat,40.4)" in text and "LessThanOrEqual(start_lng,-73.5)" in text


def test_reports_prune_columns(spark, sf001):
    text = plan(trip_reports.hourly_usage_report(spark, sf001))
    assert "end_station_name" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_weather_join_is_broadcast(spark, sf001):
    text = plan(weather_reports.rain_impact_report(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(station_reports.busiest_stations(spark, sf001))
    assert "TakeOrderedAndProject" in plan(station_reports.route_report(spark, sf001))


def test_no_python_evaluation(spark, sf001):
    for df in [trip_reports.hourly_usage_report(spark, sf001), weather_reports.rain_impact_report(spark, sf001),
               station_reports.route_stats(spark, sf001), station_reports.station_dimension_build(spark, sf001)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
