"""Sampling operators for low-cost exploratory analysis.

Random numbers are generated directly after the scan, before any shuffle, so a retried task
samples the same rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schema import AIRLINE, PASSENGERS, STAGE_ID
from skyledger.workspace import checkpoint

# By default, sample 2% of the rows with seed 42.
DEFAULT_FRACTION = 0.02
DEFAULT_SEED = 42

# The probability that pre-filtering leaves a stratum with too few candidates is below exp(-_OVERSAMPLING_MARGIN).
_OVERSAMPLING_MARGIN = 50


def validate_fraction(fraction: float) -> None:
    """Raise ``ValueError`` if the sampling fraction is outside [0, 1]."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The sampling fraction must lie between 0 and 1, not {fraction}."
        )


def random_sample(
    df: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a Bernoulli sample that is reproducible for the same files, settings and seed.

    A fraction of 1 returns the input unchanged, because sampling would prevent predicate pushdown
    to the scan.
    """
    validate_fraction(fraction)
    return df if fraction == 1 else df.sample(fraction=float(fraction), seed=seed)


def keyed_sample(
    df: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = STAGE_ID,
) -> DataFrame:
    """Sample deterministically by the MD5 hash of seed and key, independent of cluster, file layout or batch.

    Rows that share a key are sampled together, and null keys are excluded. The sample for a larger
    fraction is a superset of the sample for a smaller one.
    """
    validate_fraction(fraction)
    return df.filter(_hash_sample_key(key, seed) < math.floor(fraction * 2**32))


def assign_sample_bucket(
    num_buckets: int, seed: int = DEFAULT_SEED, key: str = STAGE_ID
) -> Column:
    """Assign each row to one of ``num_buckets`` disjoint hash buckets, or null if its key is null.

    Bucket 0 matches :func:`keyed_sample` with a fraction of ``1 / num_buckets``.
    """
    return F.shiftright(_hash_sample_key(key, seed) * num_buckets, 32)


def _hash_sample_key(key: str, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}|"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def stratified_sample(
    df: DataFrame, size: int = 100, seed: int = DEFAULT_SEED, stratum: str = AIRLINE
) -> DataFrame:
    """Sample ``size`` rows uniformly from each stratum, or all of its rows if it has fewer.

    Adds ``stratum_rows``, the stratum's row count, and ``weight``, the number of rows each sampled row represents.

    Each row gets a random sort key, and the lowest keys are selected. Rows whose key exceeds a threshold are
    filtered out before the shuffle (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013),
    so only a few hundred rows per stratum are shuffled, regardless of its size.
    """
    expected_candidates = (
        size
        + _OVERSAMPLING_MARGIN
        + math.sqrt(_OVERSAMPLING_MARGIN**2 + 2 * _OVERSAMPLING_MARGIN * size)
    )
    stratum_counts = checkpoint(
        df.groupBy(F.col(stratum).alias("sized")).agg(
            F.count("*").alias("stratum_rows")
        )
    )
    stratum_rows = F.col("stratum_rows")
    return (
        df.withColumn("ticket", F.rand(seed))
        .join(stratum_counts.as_lookup(), F.col(stratum).eqNullSafe(F.col("sized")))
        .filter(F.col("ticket") * stratum_rows < expected_candidates)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(stratum).orderBy("ticket"))
        )
        .filter(F.col("place") <= size)
        .select(
            *df.columns,
            stratum_rows,
            (stratum_rows / F.least(stratum_rows, F.lit(size))).alias("weight"),
        )
    )


def estimate_passengers(
    sample_df: DataFrame, fraction: float = DEFAULT_FRACTION, key: str = AIRLINE
) -> DataFrame:
    """Estimate each group's total passengers and standard error from a cleaned :func:`random_sample`.

    Uses the Horvitz-Thompson estimator for rows sampled independently with probability ``fraction``.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"A total cannot be estimated from a fraction of {fraction}.")
    scale = 1 / fraction
    passengers = F.col(PASSENGERS)
    return sample_df.groupBy(key).agg(
        F.count("*").alias("sampled_rows"),
        F.round(F.sum(passengers) * scale).cast("bigint").alias("estimated_passengers"),
        F.sqrt(
            F.sum(passengers.cast("double") * passengers) * (scale * (scale - 1))
        ).alias("standard_error"),
    )
