"""Validation rules for raw stages, with a quarantine for rows that fail them."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schema import (
    AIRLINE,
    ARRIVED_AT,
    CARGO,
    DEPARTED_AT,
    DESTINATION,
    FIRST_YEAR,
    LAST_YEAR,
    MONTH,
    ORIGIN,
    PASSENGERS,
    SEATS,
    YEAR,
)
from skyledger.sources.store import write_with_quarantine

FAILED_RULES = "failed_rules"
ANY_RULE = "any"


@dataclass(frozen=True)
class ValidationResult:
    """The persisted output of :func:`validate`. Every input row is in exactly one of the two tables."""

    passed: DataFrame
    quarantined: DataFrame


def rules() -> dict[str, Column]:
    """Return each rule's failure condition by name. A condition that evaluates to null is not a failure."""
    return {
        "missing_code": F.isnull(AIRLINE) | F.isnull(ORIGIN) | F.isnull(DESTINATION),
        "bad_year": F.isnull(YEAR) | ~F.col(YEAR).between(FIRST_YEAR, LAST_YEAR),
        "bad_month": F.isnull(MONTH) | ~F.col(MONTH).between(1, 12),
        "negative_measure": (F.col(PASSENGERS) < 0) | (F.col(CARGO) < 0),
        "over_capacity": F.col(PASSENGERS) > F.col(SEATS),
        "bad_times": F.col(ARRIVED_AT) <= F.col(DEPARTED_AT),
    }


def validate(stages: DataFrame, output_dir: str) -> ValidationResult:
    """Write the valid rows and quarantine the rest with their ``failed_rules``, in a single pass."""
    conditions = rules()
    failed_rule_names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    checked_df = stages.withColumn(
        FAILED_RULES,
        F.when(reduce(or_, conditions.values()), F.split(failed_rule_names, ",")),
    )
    passed_df, quarantined_df = write_with_quarantine(
        checked_df, F.isnotnull(FAILED_RULES), output_dir
    )
    return ValidationResult(passed_df.drop(FAILED_RULES), quarantined_df)


def count_failures_by_rule(quarantined_df: DataFrame) -> DataFrame:
    """Count failed rows and their passengers per rule, including zeros. ``any`` covers rows failing at least one."""
    failures_df = quarantined_df.select(
        F.explode(F.array_append(FAILED_RULES, ANY_RULE)).alias("rule"),
        F.lit(1).alias("rows"),
        PASSENGERS,
    )
    zero_counts_df = quarantined_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([*rules(), ANY_RULE])).alias("rule"),
        F.lit(0).alias("rows"),
        F.lit(0).alias(PASSENGERS),
    )
    return (
        failures_df.unionByName(zero_counts_df)
        .groupBy("rule")
        .agg(
            F.sum("rows").alias("failed_rows"),
            F.sum(PASSENGERS).alias("failed_passengers"),
        )
    )
