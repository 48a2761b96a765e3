"""Hourly weather CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestats.operators.weather import select_weather_columns


def read_weather_csv(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """Read an hourly weather CSV with a header, keeping the time parts and the measures
    the reports use, cast by name. Type inference costs an extra pass over the (small)
    file; columns that are empty throughout are inferred as text and never used."""
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "true" if infer_types else "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return select_weather_columns(raw)
