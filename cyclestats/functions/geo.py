"""Great-circle distance on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM, digits: int = 3) -> Column:
    """Haversine distance in km, rounded to ``digits`` decimals; NULL if a coordinate is NULL.

    ``2R asin(sqrt(sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2)))``. The term under the square root
    is capped at 1 with ``when`` (which keeps NULL), so rounding error never yields NaN.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.round(F.lit(radius_km) * 2 * F.asin(F.sqrt(a)), digits)
