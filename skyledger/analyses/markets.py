"""Airline competition analyses. Window functions run on airline aggregates, never on individual stages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.ratios import percent, percent_of_positive
from skyledger.functions.routes import (
    AIRPORT_PAIR_COLUMNS,
    airport_pair,
    has_distinct_endpoints,
)
from skyledger.operators.overlap import count_intersections
from skyledger.operators.series import previous_year_value
from skyledger.operators.totals import totals_by
from skyledger.schema import (
    AIRLINE,
    FIRST_YEAR,
    LAST_YEAR,
    MARKET_SHARE,
    NATURE,
    POSITION,
    ROUTE,
    TOTAL_FLIGHTS,
    TOTAL_PASSENGERS,
    YEAR,
)


def yearly_growth(stages: DataFrame) -> DataFrame:
    """Compute passengers, rank, market share and growth per airline and year. Ties share a rank."""
    passengers = F.col(TOTAL_PASSENGERS)
    previous_passengers = F.col("previous_passengers")
    year_window = Window.partitionBy(YEAR)
    return (
        totals_by(stages.filter(F.isnotnull(YEAR)), [YEAR, AIRLINE], TOTAL_PASSENGERS)
        .select(
            "*",
            F.rank().over(year_window.orderBy(passengers.desc())).alias(POSITION),
            percent(passengers, F.sum(passengers).over(year_window)).alias(
                MARKET_SHARE
            ),
            previous_year_value(passengers, [AIRLINE]).alias("previous_passengers"),
        )
        .withColumn(
            "growth_pct",
            percent_of_positive(passengers - previous_passengers, previous_passengers),
        )
    )


def decompose_passenger_change(
    stages: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Decompose each airline's year-over-year passenger change into four additive effects.

    The effects are new routes, dropped routes and, for routes flown in both years, flight count and passengers
    per flight. The last two are separated using expected passengers: this year's flights times last year's
    passengers per flight, floored using exact arithmetic. The year after an airline's last active year also
    gets a row.
    """
    period_stages = stages.filter(F.col(YEAR).between(first_year, last_year))
    totals_sql = f"{TOTAL_FLIGHTS}, {TOTAL_PASSENGERS}"
    metrics = ["flights", "passengers", "flights_before", "passengers_before"]
    stack_years_sql = f"stack(2, {YEAR}, {totals_sql}, 0L, 0L, {YEAR} + 1, 0L, 0L, {totals_sql}) AS ({YEAR}, {', '.join(metrics)})"
    numerator_sql = "CAST(flights AS decimal(18)) * passengers_before"
    expected_passengers_sql = (
        f"({numerator_sql} - pmod({numerator_sql}, flights_before)) div flights_before"
    )
    effects = {
        "previous_passengers": "passengers_before",
        TOTAL_PASSENGERS: "passengers",
        "new_routes_effect": "IF(flights_before = 0, passengers, 0)",
        "dropped_routes_effect": "IF(flights = 0, -passengers_before, 0)",
        "flights_effect": "coalesce(expected - passengers_before, 0)",
        "per_flight_effect": "coalesce(passengers - expected, 0)",
    }
    return (
        totals_by(
            period_stages, [AIRLINE, *ROUTE, YEAR], TOTAL_FLIGHTS, TOTAL_PASSENGERS
        )
        .selectExpr(AIRLINE, *ROUTE, stack_years_sql)
        .filter(F.col(YEAR).between(first_year + 1, last_year))
        .groupBy(AIRLINE, *ROUTE, YEAR)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn(
            "expected",
            F.expr(
                f"IF(flights > 0 AND flights_before > 0, {expected_passengers_sql}, NULL)"
            ),
        )
        .groupBy(AIRLINE, YEAR)
        .agg(*(F.expr(f"sum({expr})").alias(name) for name, expr in effects.items()))
    )


def concentration(stages: DataFrame) -> DataFrame:
    """Compute yearly concentration of the domestic and international markets.

    ``hhi`` is the Herfindahl-Hirschman index (10,000 for a monopoly), and ``top3_pct`` is the share of the
    three largest airlines. Only non-null airlines with a positive passenger total are included.
    """
    market_keys = [YEAR, NATURE]
    passengers = F.col(TOTAL_PASSENGERS)
    airline_totals = totals_by(
        stages.dropna(subset=[*market_keys, AIRLINE]),
        [*market_keys, AIRLINE],
        TOTAL_PASSENGERS,
    )
    rank = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy(passengers.desc())
    )
    market_total = F.sum(passengers)
    return (
        airline_totals.filter(passengers > 0)
        .withColumn("place", rank)
        .groupBy(*market_keys)
        .agg(
            F.count("*").alias("airlines"),
            market_total.alias(TOTAL_PASSENGERS),
            (F.sum((passengers * 100.0) ** 2) / market_total**2).alias("hhi"),
            percent(F.sum(F.when(F.col("place") <= 3, passengers)), market_total).alias(
                "top3_pct"
            ),
        )
    )


def route_competition(stages: DataFrame) -> DataFrame:
    """Return the airline count, market leader and leader's share per year and route. Ties go to the smallest code."""
    market_keys = [YEAR, *ROUTE]
    airline_totals = totals_by(
        stages.dropna(subset=[*market_keys, AIRLINE]),
        [*market_keys, AIRLINE],
        TOTAL_PASSENGERS,
    )
    passengers = F.col(TOTAL_PASSENGERS)
    return airline_totals.groupBy(*market_keys).agg(
        F.count("*").alias("airlines"),
        F.sum(passengers).alias(TOTAL_PASSENGERS),
        F.min(F.struct(-passengers, AIRLINE))[AIRLINE].alias("leader"),
        percent_of_positive(F.max(passengers), F.sum(passengers)).alias(
            "leader_share_pct"
        ),
    )


def network_overlap(stages: DataFrame) -> DataFrame:
    """Compute the yearly Jaccard similarity of the airport pairs served by any two airlines sharing at least one."""
    airline_routes = (
        stages.filter(has_distinct_endpoints())
        .dropna(subset=[YEAR, AIRLINE])
        .select(YEAR, AIRLINE, *airport_pair())
    )
    shared_count = F.col("shared")
    return count_intersections(
        airline_routes, AIRLINE, AIRPORT_PAIR_COLUMNS, within=YEAR
    ).select(
        YEAR,
        F.col("owner_a").alias("airline_a"),
        F.col("owner_b").alias("airline_b"),
        F.col("size_a").alias("routes_a"),
        F.col("size_b").alias("routes_b"),
        shared_count.alias("shared_routes"),
        (shared_count / (F.col("size_a") + F.col("size_b") - shared_count)).alias(
            "overlap"
        ),
    )
