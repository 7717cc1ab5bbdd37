"""Standard traffic metrics by airline, route, airport and time period.

Each uses one scan and one aggregation with map-side partial aggregation, so skew from a dominant airline
or hub adds no cost. Each also accepts input that is pre-aggregated by the columns it needs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_name
from skyledger.functions.labels import route_label
from skyledger.functions.ratios import percent
from skyledger.operators.ranking import descending_order, top_k, top_k_with_remainder
from skyledger.operators.totals import (
    ALL_TOTALS,
    build_aggregates,
    explode_route_endpoints,
    grand_total,
    totals_by,
)
from skyledger.schema import (
    AIRLINE,
    AIRPORT,
    DESTINATION,
    MARKET_SHARE,
    MONTH,
    NATURE,
    ORIGIN,
    POSITION,
    ROUTE,
    TOTAL_CARGO,
    TOTAL_FLIGHTS,
    TOTAL_PASSENGERS,
    YEAR,
)

# Report defaults: top-k size, number of airlines listed individually in the market share, the label
# for the remaining airlines, and the year range around the pandemic.
TOP_ROWS = 10
TOP_SHARE_AIRLINES = 7
OTHERS_LABEL = "Outras"
PERIOD_START = 2018
PERIOD_END = 2024


def total_passengers(stages: DataFrame) -> DataFrame:
    """Return a single row with the total number of paying passengers, or 0 for empty input."""
    return totals_by(stages, [], TOTAL_PASSENGERS).fillna(0)


def passengers_by_airline(stages: DataFrame) -> DataFrame:
    """Rank all airlines by paying passengers. Stages with a null airline are ranked as one group.

    The unpartitioned window is safe: three-letter codes have bounded cardinality regardless of input size.
    """
    position = F.row_number().over(
        Window.orderBy(*descending_order(TOTAL_PASSENGERS, [AIRLINE]))
    )
    return totals_by(stages, [AIRLINE], TOTAL_PASSENGERS).select(
        position.alias(POSITION), "*"
    )


def top_airlines(stages: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top ``k`` airlines by paying passengers."""
    return top_k(
        totals_by(stages, [AIRLINE], TOTAL_PASSENGERS), k, TOTAL_PASSENGERS, [AIRLINE]
    )


def top_cargo_airlines(stages: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top ``k`` airlines by paid cargo."""
    return top_k(totals_by(stages, [AIRLINE], TOTAL_CARGO), k, TOTAL_CARGO, [AIRLINE])


def top_routes(stages: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top ``k`` directed routes by passengers. A null endpoint is treated as a distinct value."""
    return top_k(totals_by(stages, ROUTE, TOTAL_PASSENGERS), k, TOTAL_PASSENGERS, ROUTE)


def top_routes_labeled(stages: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return :func:`top_routes` with a ``rota`` label column for charts."""
    return top_routes(stages, k).withColumn("rota", route_label())


def airport_movements(stages: DataFrame) -> DataFrame:
    """Sum departing and arriving passengers per airport. Null endpoints form a single null group."""
    return totals_by(explode_route_endpoints(stages), [AIRPORT], TOTAL_PASSENGERS)


def top_airports(stages: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top ``k`` airports by :func:`airport_movements`."""
    return top_k(airport_movements(stages), k, TOTAL_PASSENGERS, [AIRPORT])


def yearly_traffic(stages: DataFrame) -> DataFrame:
    """Return passengers and flights per year, nulls first. Stages without passengers still count as flights."""
    return totals_by(stages, [YEAR], TOTAL_PASSENGERS, TOTAL_FLIGHTS).orderBy(YEAR)


def yearly_traffic_known(stages: DataFrame) -> DataFrame:
    """Return :func:`yearly_traffic` excluding null years."""
    return yearly_traffic(stages.filter(F.isnotnull(YEAR)))


def monthly_seasonality(stages: DataFrame) -> DataFrame:
    """Sum passengers per calendar month across all years, nulls first."""
    return totals_by(stages, [MONTH], TOTAL_PASSENGERS).orderBy(MONTH)


def monthly_seasonality_named(stages: DataFrame) -> DataFrame:
    """Return :func:`monthly_seasonality` with month names, excluding null months."""
    monthly_totals = monthly_seasonality(stages.filter(F.isnotnull(MONTH)))
    return monthly_totals.withColumn("mes_nome", month_name(F.col(MONTH)))


def nature_distribution(stages: DataFrame) -> DataFrame:
    """Return passengers and flights per reported nature (domestic or international), most passengers first."""
    nature_totals = totals_by(stages, [NATURE], TOTAL_PASSENGERS, TOTAL_FLIGHTS)
    return nature_totals.orderBy(*descending_order(TOTAL_PASSENGERS, [NATURE]))


def nature_shares(stages: DataFrame) -> DataFrame:
    """Return :func:`nature_distribution` for non-null natures, with each one's percentage of the non-null total."""
    nature_totals = totals_by(
        stages.filter(F.isnotnull(NATURE)), [NATURE], TOTAL_PASSENGERS, TOTAL_FLIGHTS
    )
    # A single scalar subquery for both sums reads the same columns as the main query, so Spark reuses the shuffle.
    grand_totals = nature_totals.agg(
        F.struct(*build_aggregates(nature_totals, [TOTAL_PASSENGERS, TOTAL_FLIGHTS]))
    ).scalar()
    return nature_totals.select(
        "*",
        percent(F.col(TOTAL_PASSENGERS), grand_totals[TOTAL_PASSENGERS], 1).alias(
            "passag_pct"
        ),
        percent(F.col(TOTAL_FLIGHTS), grand_totals[TOTAL_FLIGHTS], 1).alias("voos_pct"),
    ).orderBy(*descending_order(TOTAL_PASSENGERS, [NATURE]))


def market_share(stages: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top ``k`` airlines with their passenger share. The denominator includes all airlines."""
    airline_totals = totals_by(stages, [AIRLINE], TOTAL_PASSENGERS)
    share = percent(
        F.col(TOTAL_PASSENGERS), grand_total(airline_totals, TOTAL_PASSENGERS), 2
    )
    return top_k(airline_totals, k, TOTAL_PASSENGERS, [AIRLINE]).withColumn(
        MARKET_SHARE, share
    )


def market_share_with_others(
    stages: DataFrame, k: int = TOP_SHARE_AIRLINES, label: str = OTHERS_LABEL
) -> DataFrame:
    """Return the market share of the top ``k`` airlines, plus one row grouping the rest under ``label``."""
    airline_totals = totals_by(stages, [AIRLINE], TOTAL_PASSENGERS)
    top_with_others = top_k_with_remainder(
        airline_totals, k, TOTAL_PASSENGERS, AIRLINE, label
    )
    share = percent(
        F.col(TOTAL_PASSENGERS), grand_total(airline_totals, TOTAL_PASSENGERS), 1
    )
    return top_with_others.withColumn(MARKET_SHARE, share).orderBy(POSITION)


def period_monthly_traffic(
    stages: DataFrame, first_year: int = PERIOD_START, last_year: int = PERIOD_END
) -> DataFrame:
    """Sum passengers per year and non-null month within a year range. Missing months are not filled in."""
    period_stages = stages.filter(
        F.col(YEAR).between(first_year, last_year) & F.isnotnull(MONTH)
    )
    return totals_by(period_stages, [YEAR, MONTH], TOTAL_PASSENGERS).orderBy(
        YEAR, MONTH
    )


def period_year_series(
    stages: DataFrame, first_year: int = PERIOD_START, last_year: int = PERIOD_END
) -> DataFrame:
    """Return :func:`period_monthly_traffic` as one row per year, with ``month:passengers`` items in month order."""
    points = F.sort_array(F.collect_list(F.struct(MONTH, TOTAL_PASSENGERS)))
    items = F.transform(
        points, lambda point: F.concat_ws(":", point[MONTH], point[TOTAL_PASSENGERS])
    )
    return (
        period_monthly_traffic(stages, first_year, last_year)
        .groupBy(YEAR)
        .agg(
            F.count("*").cast("int").alias("months"),
            F.array_join(items, ",").alias("series"),
        )
        .orderBy(YEAR)
    )


def dataset_summary(stages: DataFrame) -> DataFrame:
    """Return a single row with the record count, exact distinct airline and airport counts, totals and year range.

    Spark duplicates every input row for each distinct count, so the stages are first pre-aggregated
    by airline and route.
    """
    airline_routes = stages.groupBy(AIRLINE, *ROUTE).agg(
        *build_aggregates(stages, ALL_TOTALS),
        F.min(YEAR).alias("first_year"),
        F.max(YEAR).alias("last_year"),
    )
    return airline_routes.agg(
        F.coalesce(F.sum(TOTAL_FLIGHTS), F.lit(0)).alias("total_registros"),
        F.count_distinct(AIRLINE).alias("companhias_unicas"),
        F.count_distinct(ORIGIN).alias("aeroportos_origem"),
        F.count_distinct(DESTINATION).alias("aeroportos_destino"),
        *build_aggregates(airline_routes, [TOTAL_PASSENGERS, TOTAL_CARGO]),
        F.min("first_year").alias("ano_inicio"),
        F.max("last_year").alias("ano_fim"),
    )


def summary_long(stages: DataFrame) -> DataFrame:
    """Unpivot :func:`dataset_summary` into eight rows of ``metrica`` and ``valor``."""
    summary = dataset_summary(stages)
    return summary.unpivot([], summary.columns, "metrica", "valor")


def traffic_cube(stages: DataFrame) -> DataFrame:
    """Compute a cube of totals by year, airline and nature, including all subtotals.

    ``summed_over`` is the grouping ID, which distinguishes subtotal nulls from nulls in the data. It is a
    bitmask of the rolled-up dimensions: 4 for year, 2 for airline and 1 for nature. The eight grouping sets
    are computed from pre-aggregated totals rather than from the stages.
    """
    keys = [YEAR, AIRLINE, NATURE]
    base_totals = totals_by(stages, keys)
    cube = base_totals.cube(*keys).agg(
        F.grouping_id().cast("int").alias("summed_over"),
        *build_aggregates(base_totals, ALL_TOTALS),
    )
    return cube.select("summed_over", *keys, *ALL_TOTALS)
