"""Completeness checks for the filings and the reference tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_span
from skyledger.functions.labels import normalise_code
from skyledger.operators.series import find_gaps, aggregate_monthly
from skyledger.operators.totals import totals_by
from skyledger.schema import AIRLINE, AIRPORT_CODE, ROUTE, TOTAL_FLIGHTS


def find_unknown_codes(
    stages: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the codes in each column that are missing from their reference table, with a suggested correction.

    Codes are aggregated before the joins, so each is looked up only once per column.
    """
    codes_df = stages.unpivot([], [AIRLINE, *ROUTE], "column_name", "code").filter(
        F.isnotnull("code")
    )
    code_counts_df = totals_by(
        codes_df, ["column_name", "code"], TOTAL_FLIGHTS
    ).withColumns(
        {
            "is_airline": F.col("column_name") == AIRLINE,
            "tidied": normalise_code(F.col("code")),
        }
    )
    reference_df = airlines.select(
        F.lit(True).alias("is_airline"), F.col(AIRLINE).alias("code")
    ).unionByName(
        airports.select(
            F.lit(False).alias("is_airline"), F.col(AIRPORT_CODE).alias("code")
        )
    )
    suggestions_df = reference_df.select(
        "is_airline", F.col("code").alias("tidied"), F.col("code").alias("suggestion")
    )
    return (
        code_counts_df.join(reference_df, ["is_airline", "code"], "left_anti")
        .join(suggestions_df, ["is_airline", "tidied"], "left")
        .select("column_name", "code", TOTAL_FLIGHTS, "suggestion")
    )


def find_missing_filing_months(stages: DataFrame) -> DataFrame:
    """Return the month ranges between an airline's first and last active month with no stages of any code."""
    gaps_df = find_gaps(aggregate_monthly(stages, [AIRLINE], TOTAL_FLIGHTS), [AIRLINE])
    return gaps_df.select(AIRLINE, *month_span(F.col("start"), F.col("end")))
