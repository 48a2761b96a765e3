"""Category labels for day type and weather."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclestats.config import DayTypeLabels, WeatherSettings


def is_weekend(day_of_week, labels: DayTypeLabels = DayTypeLabels()) -> Column:
    """True for weekend days (1 = Sunday, 7 = Saturday); never NULL."""
    return F.coalesce(day_of_week.isin(*labels.weekend_days), F.lit(False))


def day_type(weekend_flag, labels: DayTypeLabels = DayTypeLabels()) -> Column:
    """Report label of the weekend flag."""
    return F.when(weekend_flag, F.lit(labels.weekend)).otherwise(F.lit(labels.weekday))


def temperature_band(temp, settings: WeatherSettings = WeatherSettings()) -> Column:
    """Band label of a temperature; bands are closed on the left.

    A NULL temperature gets ``settings.unknown_temp_label``, or the hottest band when that is
    None, as the standard reports do.
    """
    labels, edges = settings.temp_labels, settings.temp_edges
    expr = F.when(temp < edges[0], F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(temp < edge, F.lit(label))
    if settings.unknown_temp_label is not None:
        expr = expr.when(temp.isNull(), F.lit(settings.unknown_temp_label))
    return expr.otherwise(F.lit(labels[-1]))


def rain_condition(prcp, settings: WeatherSettings = WeatherSettings()) -> Column:
    """Dry when precipitation is NULL or 0, rainy otherwise (negative values included)."""
    return F.when(prcp.isNull() | (prcp == 0), F.lit(settings.dry_label)).otherwise(
        F.lit(settings.rainy_label)
    )


def wind_condition(wspd, settings: WeatherSettings = WeatherSettings()) -> Column:
    """Windy when the wind speed is strictly above the threshold; NULL is calm."""
    return F.when(wspd > settings.wind_threshold, F.lit(settings.windy_label)).otherwise(
        F.lit(settings.calm_label)
    )
