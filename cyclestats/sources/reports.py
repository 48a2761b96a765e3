"""Writing report datasets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cyclestats.sources.trip_csv import CSV_WRITE_OPTIONS, WRITE_TIME_FORMAT

# Every object names every column, also where the value is NULL.
JSON_WRITE_OPTIONS = {"timestampNTZFormat": WRITE_TIME_FORMAT, "ignoreNullFields": "false"}


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    seen = Observation(f"written_{uuid.uuid4().hex[:8]}")
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> int:
    """Write a small report as a single file (CSV with header, or JSON lines), replacing
    the dataset at ``path``, and return the number of rows written (observed during the
    write). Meant for aggregated reports only, never for trip-level data. Sort the report
    first: the sort's exchange keeps the aggregation before it parallel, while a bare
    aggregate would run in the single writing task."""
    counted, seen = _counted(df.coalesce(1))
    writer = counted.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "json":
        writer.options(**JSON_WRITE_OPTIONS).json(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
    return seen.get["rows"]


def write_sample(df: DataFrame, path: str, n: int = 100, order_by: list[str] | None = None) -> int:
    """Write at most ``n`` rows as headered CSV and return the number written. Without
    ``order_by`` any ``n`` rows are taken (the scan stops early); with it, the first ``n``
    in that order (a per-partition top-n merged once), so the sample is reproducible."""
    head = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    counted, seen = _counted(head.coalesce(1))
    counted.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return seen.get["rows"]
