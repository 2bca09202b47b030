"""Great-circle distance as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.sources.schemas import DISTANCE

# Sphere radius in metres used for distances, and the metre-to-mile factor.
EARTH_RADIUS_M = 6378168.0
METERS_TO_MILES = 0.0006213712
EARTH_RADIUS_MILES = EARTH_RADIUS_M * METERS_TO_MILES


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres; NULL when any coordinate is NULL.

    The haversine term is clamped at 1 with ``when`` rather than ``least``,
    because ``least(1, NULL)`` is 1 and would give NULL points a distance.
    The first point may have any degrees: whole turns are taken off, which is
    exact, so that a huge value doesn't swallow the difference.
    """
    p1 = F.radians(lat1.cast("double") % 360)
    p2 = F.radians(lat2.cast("double"))
    dphi = p2 - p1
    dlam = F.radians(lon2.cast("double") - lon1.cast("double") % 360)
    h = (F.pow(F.sin(dphi / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2))
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def distance_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Miles rounded half-up to 2 places, as ``decimal(10,2)``."""
    meters = great_circle_m(lat1, lon1, lat2, lon2)
    return (meters * F.lit(METERS_TO_MILES)).cast(DISTANCE)
