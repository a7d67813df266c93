"""City constants used as defaults by the operators.

All of them are plain parameters of the operators; this module only gathers
the defaults for the one city the platform serves.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """Axis-aligned lon/lat rectangle, edges inclusive."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float

    @property
    def lon_span(self) -> float:
        return self.lon_max - self.lon_min

    @property
    def lat_span(self) -> float:
        return self.lat_max - self.lat_min


CITY = "casablanca"

# Service area accepted by the ping validator.
CITY_BOX = Box(-7.8, -7.4, 33.4, 33.7)
MAX_SPEED_KMH = 150.0

# Frame the recorded trip tracks were captured in, and the city frame they are mapped into.
TRACK_FRAME = Box(-8.7, -8.5, 41.1, 41.2)
CITY_FRAME = Box(-7.73, -7.48, 33.51, 33.645)

# Box and grid size the metered trips are projected onto.
METERED_BOX = Box(-7.68, -7.58, 33.52, 33.60)
METERED_GRID = 20

# City centre used for the inbound flag.
CENTRE_LON = -7.620
CENTRE_LAT = 33.588

EARTH_RADIUS_KM = 6371.0
LOCAL_TZ = "Africa/Casablanca"

# Live-stream timing.
WINDOW_SECONDS = 30
LATENESS_SECONDS = 180
FALLBACK_SECONDS = 5
LEASE_SECONDS = 10
POSITION_TTL_SECONDS = 3600
DEMAND_TTL_SECONDS = 86400

# Dispatch: vehicle speed used for the ETA, flat fare, minimum ETA.
DISPATCH_SPEED_KMH = 25.0
DISPATCH_FARE = 10.00
MIN_ETA_SECONDS = 10

# Driving speed (km/h) for each UTC hour 0..23, used for duration estimates.
HOURLY_SPEED_KMH = (42, 45, 47, 47, 45, 40, 32, 18, 16, 25, 30, 28,
                    22, 20, 28, 30, 28, 15, 14, 14, 30, 35, 38, 42)

# Taxi tariff: base fare, per km and per minute, by day and by night (20:00-06:00).
DAY_TARIFF = (7.0, 3.5, 0.6)
NIGHT_TARIFF = (10.5, 5.25, 0.9)
MIN_FARE = 10.0
DETOUR_FACTOR = 1.42
