"""Aggregate measures with exact half-up rounding.

Means and ratios are computed from integers (counts and durations in hundredths of a
minute) and rounded half-up with integer division, so they do not depend on the order in
which partitions sum floating-point values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(num, den) -> Column:
    """Integer division ``num div den`` of integral columns (truncates toward zero)."""
    return F.call_function("div", num, den)


def half_up_quotient(num, den) -> Column:
    """``num / den`` rounded half-up to an integer, for ``num >= 0`` and ``den > 0``."""
    return int_div(num * 2 + den, den * 2)


def half_up_ratio(num, den, digits: int = 2, percent: bool = False) -> Column:
    """``num / den`` (times 100 if ``percent``) rounded half-up to ``digits`` decimals.

    Both arguments are non-negative integer columns; the result is NULL when ``den`` is 0.
    """
    scale = 10 ** (digits + (2 if percent else 0))
    out_scale = 10**digits
    q = half_up_quotient(num.cast("long") * scale, den.cast("long"))
    return F.when(den > 0, q / F.lit(float(out_scale)))


def minute_hundredths(seconds) -> Column:
    """A duration in seconds as minutes in hundredths, rounded half-up (away from zero)."""
    s = seconds.cast("long")
    pos = int_div(s * 10 + 3, F.lit(6))
    neg = -int_div(-s * 10 + 3, F.lit(6))
    return F.when(s >= 0, pos).otherwise(neg)


def hundredths_to_minutes(h) -> Column:
    """Integer hundredths back to a 2-decimal double."""
    return h / F.lit(100.0)


def mean_hundredths(sum_h, n, digits: int = 2) -> Column:
    """Mean of 2-decimal values given their sum in hundredths and their count, rounded
    half-up to ``digits`` decimals (at most 2); NULL when ``n`` is 0."""
    if digits > 2:
        raise ValueError("at most 2 decimals")
    shift = 10 ** (2 - digits)
    q = half_up_quotient(sum_h.cast("long"), n.cast("long") * shift)
    return F.when(n > 0, q / F.lit(float(10**digits)))


def thousandths(x) -> Column:
    """A 3-decimal double as an exact integer count of thousandths."""
    return F.round(x * 1000).cast("long")


def approx_lower_median(c, accuracy: int = 10000) -> Column:
    """An input value whose rank is within n/accuracy of ceil(n/2), rounded to 2 decimals.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it combines
    map-side and tolerates a group that holds a large share of the rows.
    """
    return F.round(F.percentile_approx(c, 0.5, accuracy), 2)


def exact_lower_median(column_name: str, where: str | None = None) -> Column:
    """The value at ascending rank ceil(n/2) of a group (``percentile_disc``), 2 decimals.

    Spark aggregates it as value counts per group, merged map-side; the state is bounded by
    the number of distinct values (at most 144,000 for 2-decimal minutes under a day).
    ``where`` is an optional SQL predicate restricting the rows.
    """
    sql = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column_name}`)"
    if where:
        sql += f" FILTER (WHERE {where})"
    return F.round(F.expr(sql), 2)


def approx_quantile(c, p: float, accuracy: int = 10000) -> Column:
    """An input value at approximately rank ceil(p*n)."""
    return F.percentile_approx(c, p, accuracy)
