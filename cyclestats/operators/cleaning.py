"""Trip validation and cleaning.

The three rules are plain column predicates, so Catalyst pushes the NULL and box tests into
the Parquet scan and evaluates the rest inside whole-stage code generation. Nothing here
deduplicates: a repeated row is kept as often as it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestats.config import CleaningRules
from cyclestats.functions.measures import half_up_ratio
from cyclestats.functions.time import whole_seconds_between
from cyclestats.schemas import TRIP_COLUMNS

RULE_NAMES = ("required", "duration", "service_area")


class EmptyInputError(ValueError):
    """Raised when a trip export holds no rows."""


def trip_duration(df: DataFrame, name: str = "trip_duration_seconds") -> DataFrame:
    """Append the whole-second duration ``ended_at - started_at``."""
    return df.withColumn(name, whole_seconds_between("started_at", "ended_at"))


def has_required(rules: CleaningRules = CleaningRules()) -> Column:
    """True when every required column is present."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in rules.required])


def valid_duration(rules: CleaningRules = CleaningRules()) -> Column:
    """True when the whole-second duration lies strictly between the bounds (NULL when a
    time is missing, which a filter treats as failing)."""
    d = whole_seconds_between("started_at", "ended_at")
    return (d > rules.min_seconds) & (d < rules.max_seconds)


def in_service_area(rules: CleaningRules = CleaningRules()) -> Column:
    """True when the start point lies in the inclusive box (NULL for a missing coordinate,
    which a filter treats as failing). Plain range tests reach the Parquet scan."""
    lat = F.col("start_lat").between(*rules.lat_range)
    lng = F.col("start_lng").between(*rules.lng_range)
    return lat & lng


def rule_checks(rules: CleaningRules = CleaningRules()) -> dict[str, Column]:
    """The named cleaning rules as non-NULL boolean columns (True = passes)."""
    return {
        "required": has_required(rules),
        "duration": F.coalesce(valid_duration(rules), F.lit(False)),
        "service_area": F.coalesce(in_service_area(rules), F.lit(False)),
    }


def is_clean(rules: CleaningRules = CleaningRules()) -> Column:
    """True when a row passes every cleaning rule; NULL or False otherwise, so use it as a
    filter. Written without ``coalesce`` so the NULL and range tests reach the scan."""
    return has_required(rules) & valid_duration(rules) & in_service_area(rules)


def is_clean_flag(rules: CleaningRules = CleaningRules()) -> Column:
    """Non-NULL boolean form of :func:`is_clean`, for conditional counts."""
    return reduce(lambda a, b: a & b, rule_checks(rules).values())


def clean_trips(trips: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Rows that pass all cleaning rules, columns unchanged and repeats kept."""
    return trips.filter(is_clean(rules))


def require_rows(trips: DataFrame) -> None:
    """Raise :class:`EmptyInputError` when the input has no row (reads at most one row)."""
    if trips.isEmpty():
        raise EmptyInputError("the trip input holds no rows")


def cleaning_summary(trips: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """One row: ``initial_count, cleaned_count, removed_count, percent_removed``.

    Both counts come from a single scan; ``percent_removed`` is rounded half-up to 2
    decimals and is 0.0 for an empty input.
    """
    counts = trips.agg(
        F.count(F.lit(1)).alias("initial_count"),
        F.count_if(is_clean_flag(rules)).alias("cleaned_count"),
    )
    removed = F.col("initial_count") - F.col("cleaned_count")
    return counts.select(
        "initial_count",
        "cleaned_count",
        removed.alias("removed_count"),
        F.coalesce(
            half_up_ratio(removed, F.col("initial_count"), 2, percent=True), F.lit(0.0)
        ).alias("percent_removed"),
    )


def rule_breakdown(trips: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Rows failing each rule (``failed_rows``) and failing only it (``sole_rows``).

    A final row ``any`` counts rows failing at least one rule. One scan, one global
    aggregate of conditional counts.
    """
    fails = {name: ~ok for name, ok in rule_checks(rules).items()}
    n_failed = reduce(lambda a, b: a + b, [f.cast("int") for f in fails.values()])
    aggs = []
    for name, failed in fails.items():
        aggs.append(F.count_if(failed).alias(f"{name}_failed"))
        aggs.append(F.count_if(failed & (n_failed == 1)).alias(f"{name}_sole"))
    aggs.append(F.count_if(n_failed > 0).alias("any_failed"))
    wide = trips.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("rule"), F.col(f"{name}_failed").alias("failed_rows"),
                 F.col(f"{name}_sole").alias("sole_rows"))
        for name in fails
    ]
    rows.append(
        F.struct(F.lit("any").alias("rule"), F.col("any_failed").alias("failed_rows"),
                 F.col("any_failed").alias("sole_rows"))
    )
    return wide.select(F.inline(F.array(*rows)))


def failure_reasons(rules: CleaningRules = CleaningRules()) -> Column:
    """Array of the names of failed rules, in rule order (empty when the row is clean)."""
    checks = rule_checks(rules)
    return F.filter(
        F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()]),
        lambda x: x.isNotNull(),
    )


def quarantine(trips: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Rows failing at least one rule, with the 13 trip columns and ``reasons``."""
    return trips.filter(~is_clean_flag(rules)).select(
        *TRIP_COLUMNS, failure_reasons(rules).alias("reasons")
    )
