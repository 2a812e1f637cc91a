"""Spark-native origin-destination analytics for mobile-network event records.

The library turns raw network events into hourly device trajectories, places
each device in a socio-economic quantile from the index of its home antenna,
counts origin-destination flows for every hour window, and aggregates those
flows to hexagonal zones with distances and shares.  Every step is a
DataFrame transformation, so one Spark plan covers all days, windows and
resolutions.
"""

from mobiflow.config import StudyConfig, Bounds

__all__ = ["StudyConfig", "Bounds"]
