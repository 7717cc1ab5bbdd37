"""Run the models on the tables in a data directory. Predictive models log their metrics against a simple baseline."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    closures,
    forecast,
    imputation,
    new_routes,
    seasonality,
    unusual,
)
from skyledger.preparation.cleaning import load_clean, load_commercial
from skyledger.sources import tables
from skyledger.sources.store import write_store
from skyledger.workspace import new_scratch_path

log = logging.getLogger(__name__)


def forecast_monthly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual departing passengers for each airport and month of 2025."""
    result = forecast.forecast_year(load_clean(spark, data_dir))
    log.info(
        "Total absolute error: forecast %.0f, repeating 2024 %.0f",
        result.model_error,
        result.repeat_error,
    )
    return result.months


def impute_missing_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger estimates for stages with a missing count and for the holdout set."""
    result = imputation.impute_passengers(load_commercial(spark, data_dir))
    log.info(
        "Mean held-out error: model %s, airline mean %s",
        result.model_error,
        result.airline_mean_error,
    )
    return result.estimates


def cluster_airport_seasonality(
    spark: SparkSession, data_dir: str, profile_dir: str | None = None
) -> DataFrame:
    """Return each airport's seasonal cluster, and write each cluster's mean monthly profile to ``profile_dir``."""
    clusters = seasonality.cluster_airports(load_clean(spark, data_dir))
    write_store(
        clusters.profiles,
        profile_dir or new_scratch_path(spark, "seasonal-profiles"),
        max_files=None,
    )
    return clusters.airports


def route_closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk that each 2024 route is dropped by its airline in 2025, along with the actual outcome."""
    result = closures.predict_closure_risk(load_clean(spark, data_dir))
    log.info(
        "Area under the ROC curve: model %s, fewest flights %s",
        result.model_auc,
        result.flight_count_auc,
    )
    return result.routes


def suggest_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten unserved airport pairs that each airline is most likely to open."""
    return new_routes.suggest_routes(
        load_clean(spark, data_dir), tables.airports(spark, data_dir)
    )


def unusual_stage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every commercial stage with an anomaly score based on its passengers, cargo and flight time."""
    return unusual.score_stages(load_commercial(spark, data_dir))
