"""Stability of top-ten rankings under sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.ranking import rank_by_measure
from skyledger.operators.sampling import DEFAULT_SEED, assign_sample_bucket
from skyledger.operators.totals import totals_by
from skyledger.schema import (
    AIRLINE,
    DESTINATION,
    ORIGIN,
    PASSENGERS,
    POSITION,
    TOTAL_PASSENGERS,
)

_KEYS = ["key_1", "key_2"]
_SAMPLE_COLUMN = "sample"
_FULL_DATA_SAMPLE_ID = -1


def ranking_stability(
    stages: DataFrame, num_samples: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare full-dataset ranks with ranks in disjoint samples for airlines, routes and airports in any top ten.

    Stages are bucketed uniformly by id into ``num_samples`` samples; those with a null id count only towards the
    full dataset. For each key, returns its best and worst sample rank and the number of samples that contain it,
    rank it in the top ten, and match its full-dataset rank. All samples are aggregated in a single pass, and the
    full-dataset totals are rolled up from those aggregates.
    """

    def build_key(
        ranking_name: str, first_col: str, second_col: str | None = None
    ) -> Column:
        second_key = F.col(second_col) if second_col else F.lit(None).cast("string")
        return F.struct(
            F.lit(ranking_name).alias("ranking"),
            F.col(first_col).alias(_KEYS[0]),
            second_key.alias(_KEYS[1]),
        )

    airport_keys = build_key("airports", ORIGIN), build_key("airports", DESTINATION)
    ranking_keys = F.inline(
        F.array(
            build_key("airlines", AIRLINE),
            build_key("routes", ORIGIN, DESTINATION),
            *airport_keys,
        )
    )
    keyed = stages.withColumn(
        _SAMPLE_COLUMN, assign_sample_bucket(num_samples, seed)
    ).select(_SAMPLE_COLUMN, PASSENGERS, ranking_keys)
    group_keys = [_SAMPLE_COLUMN, "ranking", *_KEYS]
    sample_and_full_ids = F.explode(
        F.array_compact(F.array(_SAMPLE_COLUMN, F.lit(_FULL_DATA_SAMPLE_ID)))
    )
    sample_totals = totals_by(keyed, group_keys, TOTAL_PASSENGERS)
    all_totals = totals_by(
        sample_totals.withColumn(_SAMPLE_COLUMN, sample_and_full_ids),
        group_keys,
        TOTAL_PASSENGERS,
    )

    is_full_data = F.col(_SAMPLE_COLUMN) == _FULL_DATA_SAMPLE_ID
    sample_rank = F.when(~is_full_data, F.col(POSITION))
    ground_truth = F.max(
        F.when(is_full_data, F.struct(POSITION, TOTAL_PASSENGERS))
    ).over(Window.partitionBy("ranking", *_KEYS))
    return (
        rank_by_measure(
            all_totals, TOTAL_PASSENGERS, _KEYS, within=["ranking", _SAMPLE_COLUMN]
        )
        .select(
            "ranking", *_KEYS, sample_rank.alias("place"), ground_truth.alias("truth")
        )
        .groupBy("ranking", *_KEYS, f"truth.{POSITION}", f"truth.{TOTAL_PASSENGERS}")
        .agg(
            F.count("place").cast("int").alias("samples_present"),
            F.count_if(F.col("place") <= 10).cast("int").alias("samples_in_top_ten"),
            F.count_if(F.col("place") == F.col(f"truth.{POSITION}"))
            .cast("int")
            .alias("samples_same_place"),
            F.min("place").alias("best_place"),
            F.max("place").alias("worst_place"),
        )
        .filter(F.least(POSITION, "best_place") <= 10)
    )
