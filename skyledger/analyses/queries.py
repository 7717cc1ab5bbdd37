"""Entry points that run the traffic analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analyses import (
    bundles,
    geography,
    markets,
    operations,
    routes,
    sketches,
    stability,
    traffic,
    trends,
)
from skyledger.preparation.cleaning import load_clean, load_commercial
from skyledger.sources import tables
from skyledger.sources.store import write_store
from skyledger.workspace import new_scratch_path


def total_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of paying passengers as a single row."""
    return traffic.total_passengers(load_clean(spark, data_dir))


def passengers_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airlines by paying passengers."""
    return traffic.passengers_by_airline(load_clean(spark, data_dir))


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten airlines by paying passengers."""
    return traffic.top_airlines(load_clean(spark, data_dir))


def cargo_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten airlines by paid cargo."""
    return traffic.top_cargo_airlines(load_clean(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest directed routes."""
    return traffic.top_routes(load_clean(spark, data_dir))


def top_routes_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest directed routes with display labels."""
    return traffic.top_routes_labeled(load_clean(spark, data_dir))


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum departing and arriving passengers per airport."""
    return traffic.airport_movements(load_clean(spark, data_dir))


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports."""
    return traffic.top_airports(load_clean(spark, data_dir))


def yearly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passengers and flights by year, including null years."""
    return traffic.yearly_traffic(load_clean(spark, data_dir))


def yearly_traffic_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passengers and flights by year, excluding null years."""
    return traffic.yearly_traffic_known(load_clean(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passengers by calendar month across all years, including null months."""
    return traffic.monthly_seasonality(load_clean(spark, data_dir))


def monthly_seasonality_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passengers by calendar month across all years, adding month names and excluding null months."""
    return traffic.monthly_seasonality_named(load_clean(spark, data_dir))


def nature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passengers and flights by filed nature, including null natures."""
    return traffic.nature_distribution(load_clean(spark, data_dir))


def nature_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage split between domestic and international traffic."""
    return traffic.nature_shares(load_clean(spark, data_dir))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest airlines and their share of all passengers."""
    return traffic.market_share(load_clean(spark, data_dir))


def market_share_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market share of the seven largest airlines, plus one row for all others."""
    return traffic.market_share_with_others(load_clean(spark, data_dir))


def period_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly passengers for the years around the pandemic."""
    return traffic.period_monthly_traffic(load_clean(spark, data_dir))


def period_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ordered monthly series for each year around the pandemic."""
    return traffic.period_year_series(load_clean(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the clean table as a single row."""
    return traffic.dataset_summary(load_clean(spark, data_dir))


def summary_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table's eight summary metrics in long format."""
    return traffic.summary_long(load_clean(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by year, airline and nature, including all subtotals."""
    return traffic.traffic_cube(load_clean(spark, data_dir))


def eda_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven exploratory analyses in a single scan and union the results."""
    return bundles.union_exploration_results(
        bundles.run_exploratory_analyses(load_clean(spark, data_dir))
    )


def airline_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passengers, rank, market share and growth per airline and year."""
    return markets.yearly_growth(load_clean(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly concentration of the domestic and international markets."""
    return markets.concentration(load_clean(spark, data_dir))


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline count and the market leader's share per route and year."""
    return markets.route_competition(load_clean(spark, data_dir))


def airline_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly route network overlap between pairs of airlines."""
    return markets.network_overlap(load_clean(spark, data_dir))


def top_routes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten busiest routes with their previous-year rank."""
    return routes.top_per_year(load_clean(spark, data_dir))


def route_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes and compute their cumulative share of passengers."""
    return routes.cumulative_share(load_clean(spark, data_dir))


def route_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of continuous service per airline and route."""
    return routes.service_spells(load_clean(spark, data_dir))


def airport_pair_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by airport pair, with separate columns for each direction."""
    return routes.pair_balance(load_clean(spark, data_dir))


def pandemic_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month from 2018 to 2024 with the same month of 2019."""
    return trends.recovery_by_month(load_clean(spark, data_dir))


def airport_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's 2020 traffic decline and the year it recovered to its 2019 level."""
    return trends.recovery_by_airport(load_clean(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's traffic relative to the average month, per nature."""
    return trends.seasonal_index(load_clean(spark, data_dir))


def airport_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's gap-filled monthly series with rolling 12-month totals."""
    return trends.rolling_12_month_totals(load_clean(spark, data_dir))


def airport_month_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which an airport's traffic was an outlier for that calendar month."""
    return trends.detect_monthly_anomalies(load_clean(spark, data_dir))


def regional_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly traffic between areas (domestic regions or foreign countries)."""
    return geography.regional_flows(
        load_clean(spark, data_dir), tables.airports(spark, data_dir)
    )


def nature_against_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the filed nature with the one derived from the origin and destination countries."""
    return geography.compare_nature_with_countries(
        load_clean(spark, data_dir), tables.airports(spark, data_dir)
    )


def load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passenger load factor per airline and year."""
    return operations.load_factor(load_commercial(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground times between consecutive stages, per airport and year."""
    return operations.turnaround_times(tables.stages(spark, data_dir))


def aircraft_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flights, days flown and block hours per aircraft and year."""
    return operations.utilisation(tables.stages(spark, data_dir))


def airport_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-airline connections between arrivals and departures, per airline and airport."""
    return operations.flight_connections(load_commercial(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per airport and year, by movements and by passengers."""
    return operations.peak_hours(load_clean(spark, data_dir))


def traffic_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each airline's yearly passenger change into route, flight count and passengers-per-flight effects."""
    return markets.decompose_passenger_change(load_clean(spark, data_dir))


def sample_ranking_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top ten airlines, routes and airports in 50 disjoint 2% samples with the full dataset."""
    return stability.ranking_stability(load_clean(spark, data_dir))


def approx_passenger_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of passengers per stage for each airline."""
    return sketches.passenger_quantiles(load_commercial(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes estimated to account for at least 0.5% of all flights."""
    return sketches.frequent_routes(load_commercial(spark, data_dir))


def approx_distinct_by_year(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate distinct route, aircraft and stage counts from yearly sketches written to ``sketch_dir``."""
    yearly_sketches = sketches.build_yearly_sketches(load_commercial(spark, data_dir))
    return sketches.estimate_distinct_counts(
        write_store(
            yearly_sketches,
            sketch_dir or new_scratch_path(spark, "sketches"),
            max_files=None,
        )
    )
