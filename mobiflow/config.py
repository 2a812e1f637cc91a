"""Parameters of a study: area bounds, zoning resolutions and hour windows."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Bounds:
    """An open latitude/longitude box; a point on an edge lies outside."""

    lat_lower: float = -33.96
    lat_upper: float = -33.2
    lon_lower: float = -71.0
    lon_upper: float = -70.3


# Study area of the metropolitan region, in WGS-84 degrees (open bounds).
DEFAULT_BOUNDS = Bounds()

# Zoning resolutions of the published study.
DEFAULT_RESOLUTIONS = (5, 6, 7, 8, 9)

# Hours of a day and the 25 end-of-hour slots of a trajectory (slot 24 closes hour 23).
HOURS = 24
SLOTS = 25


@dataclass(frozen=True)
class StudyConfig:
    """Everything that selects what a study computes."""

    day_type: str = "week"
    group_col: str = "quartile"
    bounds: Bounds = field(default_factory=Bounds)
    resolutions: tuple[int, ...] = DEFAULT_RESOLUTIONS


def all_windows() -> list[tuple[int, int]]:
    """Every hour window 0 <= start <= end <= 23 (300 of them)."""
    return [(s, e) for s in range(HOURS) for e in range(s, HOURS)]
