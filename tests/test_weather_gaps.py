"""Filled weather gaps against a plain search."""

from datetime import timedelta

from cyclestats.operators.weather import prepare_weather
from cyclestats.plans.inputs import table_path
from cyclestats.plans.weather_reports import ALL_HOURS, prepared_weather, weather_gaps_filled


def test_gaps_are_filled_like_a_plain_search(spark, sf0001):
    own = {r.ts_join_key: r for r in prepared_weather(spark, sf0001, ALL_HOURS).collect()}
    observations = spark.read.parquet(table_path(sf0001, "weather_observations"))
    near = {}
    for r in prepare_weather(observations, ALL_HOURS, "weather_station_id").collect():
        near.setdefault(r.ts_join_key, []).append(r)
    first, last = min(own), max(own)
    hours = [first + timedelta(hours=i) for i in range(int((last - first) / timedelta(hours=1)) + 1)]
    got = {r.ts_join_key: r for r in weather_gaps_filled(spark, sf0001).collect()}
    assert sorted(got) == hours
    filled = {hour: [] for hour in hours}
    for measure in ("temp", "prcp", "wspd"):
        known = {}
        for hour in hours:
            value = getattr(own.get(hour), measure, None)
            if value is None:
                values = sorted(v for r in near.get(hour, []) if (v := getattr(r, measure)) is not None)
                value = values[(len(values) - 1) // 2] if values else None
            if value is not None:
                known[hour] = value
        for hour in hours:
            value = known.get(hour)
            if value is None and measure != "prcp":
                value = known[min(known, key=lambda other: (abs(other - hour), other))]
            assert getattr(got[hour], measure) == value
            if value is not None and getattr(own.get(hour), measure, None) is None:
                filled[hour].append(measure)
    assert {hour: r.filled for hour, r in got.items()} == filled
    assert any(filled.values())
