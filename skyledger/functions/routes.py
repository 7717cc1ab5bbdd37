"""Column expressions for a flight stage's origin and destination."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import DESTINATION, ORIGIN

AIRPORT_PAIR_COLUMNS = ("airport_a", "airport_b")
EARTH_RADIUS_KM = 6371.0


def has_distinct_endpoints() -> Column:
    """Return true if origin and destination are both non-null and differ."""
    return F.col(ORIGIN) != F.col(DESTINATION)


def airport_pair() -> list[Column]:
    """Return the undirected airport pair: ``airport_a`` is the lesser code and ``airport_b`` the greater."""
    return [
        F.least(ORIGIN, DESTINATION).alias(AIRPORT_PAIR_COLUMNS[0]),
        F.greatest(ORIGIN, DESTINATION).alias(AIRPORT_PAIR_COLUMNS[1]),
    ]


def great_circle_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the haversine distance in kilometres between two points given in degrees."""
    latitude_term = F.sin(F.radians(latitude_b - latitude_a) / 2) ** 2
    longitude_term = F.sin(F.radians(longitude_b - longitude_a) / 2) ** 2
    haversine = (
        latitude_term
        + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * longitude_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.when(haversine > 1, 1.0).otherwise(F.sqrt(haversine)))
    )
