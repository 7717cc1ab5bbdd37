"""Traffic time series: seasonality, pandemic recovery and anomaly detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analyses.traffic import PERIOD_END, PERIOD_START
from skyledger.functions.calendar import (
    is_in_year_range,
    month_from_index,
    year_from_index,
)
from skyledger.functions.ratios import percent, percent_of_positive
from skyledger.operators.series import (
    MONTH_INDEX,
    fill_missing_months,
    aggregate_monthly,
)
from skyledger.operators.totals import explode_route_endpoints, totals_by
from skyledger.schema import AIRPORT, MONTH, NATURE, PASSENGERS, TOTAL_PASSENGERS, YEAR

BASELINE_YEAR = 2019


def recovery_by_month(
    stages: DataFrame,
    base_year: int = BASELINE_YEAR,
    first_year: int = PERIOD_START,
    last_year: int = PERIOD_END,
) -> DataFrame:
    """Compare each month's passengers with the same month of ``base_year``, zero-filling missing months."""
    if not first_year <= base_year <= last_year:
        raise ValueError(
            f"The base year {base_year} lies outside {first_year} to {last_year}."
        )
    index = F.col("id").cast("int")
    month_spine = stages.sparkSession.range(
        first_year * 12, (last_year + 1) * 12, numPartitions=1
    ).select(
        year_from_index(index).alias(YEAR),
        month_from_index(index).alias(MONTH),
        F.lit(0).cast("bigint").alias(PASSENGERS),
    )
    period_stages = stages.filter(is_in_year_range(first_year, last_year)).select(
        YEAR, MONTH, PASSENGERS
    )
    total = F.col(TOTAL_PASSENGERS)
    baseline = F.max(F.when(F.col(YEAR) == base_year, total)).over(
        Window.partitionBy(MONTH)
    )
    return totals_by(
        period_stages.unionByName(month_spine), [YEAR, MONTH], TOTAL_PASSENGERS
    ).select(
        "*",
        baseline.alias(f"passengers_{base_year}"),
        percent_of_positive(total, baseline).alias(f"pct_of_{base_year}"),
    )


def recovery_by_airport(
    stages: DataFrame, base_year: int = BASELINE_YEAR, last_year: int = PERIOD_END
) -> DataFrame:
    """Return each airport's passenger change in the year after ``base_year``, and its first later year back at baseline."""
    years = range(base_year, last_year + 1)
    endpoints = explode_route_endpoints(
        stages.filter(F.col(YEAR).between(base_year, last_year))
    ).filter(F.isnotnull(AIRPORT))
    yearly_totals = endpoints.groupBy(AIRPORT).agg(
        *(
            F.expr(f"sum(IF({YEAR} = {year}, {PASSENGERS}, 0)) AS passengers_{year}")
            for year in years
        )
    )
    baseline, next_year_total = (F.col(f"passengers_{year}") for year in years[:2])
    recovery_years = (
        F.when(F.col(f"passengers_{year}") >= baseline, year) for year in years[2:]
    )
    return yearly_totals.filter(baseline > 0).select(
        AIRPORT,
        baseline,
        next_year_total,
        percent(next_year_total - baseline, baseline).alias("change_pct"),
        F.coalesce(*recovery_years, F.lit(None).cast("int")).alias("recovery_year"),
    )


def seasonal_index(stages: DataFrame) -> DataFrame:
    """Return mean passengers per nature and calendar month, and their ratio to that nature's monthly average."""
    monthly_totals = aggregate_monthly(stages, [NATURE], TOTAL_PASSENGERS)
    monthly_means = monthly_totals.groupBy(
        NATURE, month_from_index(F.col(MONTH_INDEX)).alias(MONTH)
    ).agg(
        F.count("*").cast("int").alias("years"),
        (F.sum(TOTAL_PASSENGERS) / F.count("*")).alias("mean_passengers"),
    )
    nature_mean = F.avg("mean_passengers").over(Window.partitionBy(NATURE))
    return monthly_means.withColumn(
        "seasonal_index",
        F.when(nature_mean > 0, F.col("mean_passengers") / nature_mean),
    )


def airport_monthly_series(stages: DataFrame, whole_years: bool = False) -> DataFrame:
    """Sum departing and arriving passengers per airport and month, filling gaps between its first and last month."""
    monthly_totals = aggregate_monthly(
        explode_route_endpoints(stages), [AIRPORT], TOTAL_PASSENGERS
    )
    index = F.col(MONTH_INDEX)
    return fill_missing_months(
        monthly_totals, [AIRPORT], TOTAL_PASSENGERS, whole_years
    ).select(
        AIRPORT,
        year_from_index(index).alias(YEAR),
        month_from_index(index).alias(MONTH),
        TOTAL_PASSENGERS,
    )


def rolling_12_month_totals(stages: DataFrame) -> DataFrame:
    """Return :func:`airport_monthly_series` with a trailing 12-month total that includes the current month."""
    trailing_window = (
        Window.partitionBy(AIRPORT).orderBy(YEAR, MONTH).rowsBetween(-11, 0)
    )
    return airport_monthly_series(stages).withColumn(
        "trailing_12_months", F.sum(TOTAL_PASSENGERS).over(trailing_window)
    )


def detect_monthly_anomalies(stages: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Return months, including gap-filled ones, that are outliers for their airport and calendar month.

    Distance from the median is measured in median absolute deviations (MAD), which are robust to outliers.
    """
    airport_month_window = Window.partitionBy(AIRPORT, MONTH)
    abs_deviation = F.abs(F.col(TOTAL_PASSENGERS) - F.col("median_passengers"))
    mad = F.col("median_deviation")
    return (
        airport_monthly_series(stages, whole_years=True)
        .withColumn(
            "median_passengers",
            F.percentile(TOTAL_PASSENGERS, 0.5).over(airport_month_window),
        )
        .withColumn(
            "median_deviation",
            F.percentile(abs_deviation, 0.5).over(airport_month_window),
        )
        .filter((mad > 0) & (abs_deviation > mad_threshold * mad))
    )
