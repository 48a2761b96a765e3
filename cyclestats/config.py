"""Thresholds, labels and time settings, as frozen parameter objects.

The defaults are the thresholds and labels of the standard reports; each can be changed
per call.
"""

from __future__ import annotations

from dataclasses import dataclass

NEW_YORK = "America/New_York"


@dataclass(frozen=True)
class CleaningRules:
    """Rules a trip row must pass to count as a clean trip."""

    # Columns that must not be NULL.
    required: tuple[str, ...] = (
        "ride_id",
        "started_at",
        "ended_at",
        "start_station_id",
        "end_station_id",
    )
    # Whole-second duration must lie strictly between these bounds (1 minute, 24 hours).
    min_seconds: int = 60
    max_seconds: int = 86400
    # Inclusive service-area box for the start point.
    lat_range: tuple[float, float] = (40.4, 41.0)
    lng_range: tuple[float, float] = (-74.5, -73.5)


@dataclass(frozen=True)
class DayTypeLabels:
    """Labels of the weekend flag in reports (the standard reports' wording)."""

    weekend: str = "Vikend"
    weekday: str = "Radni dan"
    # Day-of-week numbers (1 = Sunday .. 7 = Saturday) that make a weekend.
    weekend_days: tuple[int, ...] = (1, 7)


# Temperature band labels of the standard reports, coldest first. The hottest label starts
# with a space, which the reports keep; they sort by label text.
TEMPERATURE_LABELS = (
    "Vrlo hladno (<5°C)",
    "Hladno (5-10°C)",
    "Umjereno (10-15°C)",
    "Toplo (15-20°C)",
    " Vrlo toplo (>=20°C)",
)


@dataclass(frozen=True)
class WeatherSettings:
    """How hourly UTC weather becomes New York hour keys and categories."""

    zone: str = NEW_YORK
    # (year, month) to keep, or None for every valid hour.
    period: tuple[int, int] | None = (2024, 10)
    # "utc": the period is read from the UTC time parts (the standard reports' choice).
    # "local": the period is a calendar month of New York hour keys.
    period_basis: str = "utc"
    # Lower edges (°C) of the 2nd..5th temperature bands; each band is closed on the left.
    temp_edges: tuple[float, ...] = (5.0, 10.0, 15.0, 20.0)
    temp_labels: tuple[str, ...] = TEMPERATURE_LABELS
    # Label for a missing temperature; None puts it in the hottest band.
    unknown_temp_label: str | None = None
    dry_label: str = "Dry"
    rainy_label: str = "Rainy"
    # Wind speed strictly above this is windy; NULL is calm.
    wind_threshold: float = 20.0
    calm_label: str = "Calm"
    windy_label: str = "Windy"

    def __post_init__(self):
        if len(self.temp_labels) != len(self.temp_edges) + 1:
            raise ValueError("temp_labels needs one label more than temp_edges")
        if self.period_basis not in ("utc", "local"):
            raise ValueError("period_basis must be 'utc' or 'local'")


@dataclass(frozen=True)
class ReportSettings:
    """Support thresholds and list sizes of the station and route reports."""

    min_station_rides: int = 500
    min_route_rides: int = 100
    top_stations: int = 10
    top_routes: int = 100
    sample_rows: int = 100
