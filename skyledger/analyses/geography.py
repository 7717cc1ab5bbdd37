"""Traffic analyses enriched with the airport lookup table.

Stages are aggregated by route before joining, which reduces the join input and avoids skew from hub airports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.totals import totals_by
from skyledger.schema import (
    AIRPORT_CODE,
    COUNTRY,
    DESTINATION,
    NATURE,
    ORIGIN,
    REGION,
    ROUTE,
    TOTAL_FLIGHTS,
    TOTAL_PASSENGERS,
    YEAR,
)


def regional_flows(stages: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate yearly traffic between areas (domestic regions or foreign countries). Unknown areas are null."""
    routes = _join_airport_attribute(
        totals_by(stages, [YEAR, *ROUTE]), airports, F.coalesce(REGION, COUNTRY), "area"
    )
    return totals_by(routes, [YEAR, "origin_area", "destination_area"])


def compare_nature_with_countries(stages: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate traffic by filed nature and by the nature derived from the origin and destination countries."""
    metrics = (TOTAL_FLIGHTS, TOTAL_PASSENGERS)
    routes = _join_airport_attribute(
        totals_by(stages, [NATURE, *ROUTE], *metrics),
        airports,
        F.col(COUNTRY),
        "country",
    )
    same_country = F.col("origin_country") == F.col("destination_country")
    derived_nature = (
        F.when(same_country, "domestic")
        .when(~same_country, "international")
        .otherwise("unknown")
    )
    return totals_by(routes, [NATURE, derived_nature.alias("derived_nature")], *metrics)


def _join_airport_attribute(
    routes: DataFrame, airports: DataFrame, attribute: Column, suffix: str
) -> DataFrame:
    for join_key, prefix in ((ORIGIN, "origin"), (DESTINATION, "destination")):
        lookup = airports.select(
            F.col(AIRPORT_CODE).alias(join_key), attribute.alias(f"{prefix}_{suffix}")
        )
        routes = routes.join(lookup, join_key, "left")
    return routes
