"""Resample sources to target mixture weights by entropy balancing, using only DataFrame operations.

Among all per-document sampling rates that give every source its target word count, entropy balancing picks
those closest to a uniform rate of 1 (Hainmueller, "Entropy Balancing for Causal Effects", 2012). The rates
have the form ``exp(tilt * size)`` and are also capped here. The tilts, one per source, minimise a convex dual
whose gradient is the expected word count minus the target, and are found with Newton's method. The rates
are then rounded to integer copy counts.

No dataset is collected to the driver. Fractional values are summed as decimals, so results do not depend on
task completion order.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import temp_column_name
from skyledger.operators.ranking import add_row_numbers
from skyledger.schema import POSITION
from skyledger.workspace import Stored, checkpoint, materialize_with_metrics

MAX_COPIES = 3

WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200
_PRIORITY_BINS = 4096

# A tilt magnitude large enough to push every rate to its lower or upper bound.
_SATURATION_LIMIT = 1e3


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, using ``default_weight`` for unlisted sources."""
    weight = F.lit(float(default_weight))
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    weight_array = F.lit([float(weight) for weight in weights])

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered_sources = add_row_numbers(sources, [F.asc_nulls_last("source")])
        return numbered_sources.withColumn(
            "weight", weight_array[(F.col(POSITION) - 1) % len(weights)]
        ).drop(POSITION)

    return assign_weights


@dataclass(frozen=True)
class TiltConfig:
    """Converts a source's tilt to sampling rates, and sampling rates to copy counts."""

    max_copies: int
    length_power: float

    def exposure(self, size: Column) -> Column:
        """Return the factor by which the tilt is scaled for a document of this size."""
        return F.pow(size, self.length_power)

    def rate(self, size: Column, tilt: Column) -> Column:
        """Return the sampling rate, i.e. the expected number of copies."""
        return F.when(
            size > 0, F.least(F.exp(tilt * self.exposure(size)), F.lit(self.max_copies))
        ).otherwise(0.0)

    def priority(self, rate: Column, draw: Column) -> Column:
        """Return a document's priority for an extra copy (0 to 1, lowest first), or null if its rate is an integer.

        This is Pareto sampling (Rosén, 1997): the probability that the priority is below 0.5 equals the
        fractional part of the rate.
        """
        fraction = rate % 1
        return F.when(
            fraction > 0,
            draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw)),
        )

    def copies(
        self, rate: Column, draw: Column, cutoff: Column, filler: Column
    ) -> Column:
        """Return the floor of the rate, plus one if the priority is below the source's ``cutoff`` or equals its ``filler``."""
        priority = self.priority(rate, draw)
        return (
            F.floor(rate)
            + F.when((priority < cutoff) | (priority == filler), 1).otherwise(0)
        ).cast("int")


@dataclass(frozen=True)
class MixPlan:
    """A solved mixture, with per-document statistics in ``measured`` and per-source sampling parameters in ``rules``."""

    measured: DataFrame
    rules: Stored
    tilting: TiltConfig
    seed: int

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (size times copies), source, rate and copies for each row."""
        rate = self.tilting.rate(F.col("size"), F.col("tilt"))
        copies = self.tilting.copies(
            rate, F.col("draw"), F.col("cutoff"), F.col("filler")
        )
        return self.measured.join(self.rules.as_lookup(), "key").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * copies).alias("taken"),
            "source",
            rate.alias("rate"),
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample the documents this plan was solved for, emitting each row once per copy with its original columns."""
        key_col, rule_col, size_col, draw_col, copy_col = (
            temp_column_name() for _ in range(5)
        )
        rules = self.rules.rows.select(
            F.col("key").alias(key_col),
            F.struct("tilt", "cutoff", "filler").alias(rule_col),
        )
        rate = self.tilting.rate(F.col(size_col), F.col(rule_col).tilt)
        copies = self.tilting.copies(
            rate, F.col(draw_col), F.col(rule_col).cutoff, F.col(rule_col).filler
        )
        return (
            docs.withColumns(
                {
                    key_col: _source_key(),
                    size_col: _size(),
                    draw_col: _uniform_hash(self.seed),
                }
            )
            .join(self.rules.as_lookup(rules), key_col)
            .withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), copies)))
            .drop(key_col, rule_col, size_col, draw_col, copy_col)
        )


def solve_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    length_power: float = 1.0,
    seed: int = 0,
) -> MixPlan:
    """Compute a sampling plan that splits a budget of ``share`` times the total word count across sources by weight.

    ``weight_fn`` adds a ``weight`` column to a DataFrame with one row per ``source``. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources by weight. After
    rounding, each source is within half a document of its target, and usually within a few words. With
    ``length_power=1`` the fewest documents are dropped or duplicated, because the tilt mostly affects long ones.
    With ``length_power=0`` all documents in a source have the same rate, preserving the length distribution.

    A document's size is the word count of its full text, however long, and texts are never truncated. Null and
    empty texts have size 0 and are never sampled. A null source is treated like any other source. Rows with the
    same id and text are all counted and get the same number of copies. Empty input produces an empty mix, and
    the result is deterministic for the same rows and seed.
    """
    if max_copies < 1 or share < 0 or not 0 <= length_power <= 1:
        raise ValueError(
            "max_copies must be at least 1, share at least 0 and length_power from 0 to 1."
        )
    tilt_config = TiltConfig(max_copies, length_power)
    doc_stats = materialize_with_metrics(
        docs.select(
            "doc_id",
            "source",
            _source_key().alias("key"),
            _size().alias("size"),
            _uniform_hash(seed).alias("draw"),
        )
    ).rows
    # Documents with the same source and size share a rate, so the solver only needs to scan this histogram.
    histogram = materialize_with_metrics(
        doc_stats.groupBy("key", "source", "size").agg(F.sum("size").alias("words"))
    ).rows
    sources = weight_fn(
        histogram.groupBy("key", "source").agg(F.sum("words").alias("source_size"))
    )
    tilts = _solve_tilts(
        histogram.drop("source"),
        _compute_targets(sources, share, max_copies),
        tilt_config,
    )
    return MixPlan(
        doc_stats,
        checkpoint(_with_cutoffs(doc_stats, tilts, tilt_config)),
        tilt_config,
        seed,
    )


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _size() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )


def _uniform_hash(seed: int) -> Column:
    """A uniform number strictly between 0 and 1 that depends only on the row."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52


def _exact_sum(value: Column) -> Column:
    return F.coalesce(F.sum(value.cast("decimal(38, 9)")).cast("double"), F.lit(0.0))


def _compute_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the remaining budget."""
    weight = F.col("weight")
    capacity = F.col("source_size").cast("double") * max_copies
    stored_sources = checkpoint(
        sources,
        words=F.sum("source_size"),
        invalid=F.count_if(~F.coalesce(weight.between(0, 1e18), F.lit(False))),
    )
    if stored_sources.metrics["invalid"]:
        raise ValueError("Every source needs a finite weight of at least 0.")
    budget = share * (stored_sources.metrics["words"] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        capped_words, uncapped_weight = stored_sources.rows.agg(
            _exact_sum(F.when(is_capped, capacity)),
            _exact_sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return stored_sources.rows.select(
                "key",
                "source_size",
                F.least(weight * words_per_weight, capacity).alias("target"),
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, tilt_config: TiltConfig
) -> Stored:
    """Solve for all tilts at once with Newton's method. The dual's Hessian is diagonal, so each step is one aggregation.

    Steps are taken on the log of the expected word count, which is nearly linear in the tilt. A step that
    leaves the bracketing interval falls back to bisection.
    """
    size, target, tilt, low, high = map(
        F.col, ["size", "target", "tilt", "low", "high"]
    )
    target_rate = F.try_divide(target, F.col("source_size"))
    initial_tilt = (
        F.when(target <= 0, -_SATURATION_LIMIT)
        .when(target_rate >= tilt_config.max_copies, _SATURATION_LIMIT)
        .otherwise(0.0)
    )
    bracket = {
        "low": F.least(F.log(target_rate), F.lit(0.0)) - 1,
        "high": F.lit(math.log(tilt_config.max_copies) + 1),
    }
    state = materialize_with_metrics(
        targets.withColumns({"tilt": initial_tilt, **bracket})
    )

    expected_words = F.col("words") * tilt_config.rate(size, tilt)
    is_uncapped = F.exp(tilt * tilt_config.exposure(size)) <= tilt_config.max_copies
    agg_exprs = _exact_sum(expected_words).alias("yield"), _exact_sum(
        F.when(is_uncapped, expected_words * tilt_config.exposure(size))
    ).alias("slope")
    expected_total = F.col("yield")
    is_unconverged = F.abs(expected_total - target) > _TOLERANCE * (1 + target)
    next_bracket = {
        "low": F.when(expected_total < target, tilt).otherwise(low),
        "high": F.when(expected_total > target, tilt).otherwise(high),
    }
    newton_tilt = tilt + F.try_divide(
        (F.log(target) - F.log(expected_total)) * expected_total, F.col("slope")
    )
    next_tilt = (
        F.when(~is_unconverged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    for _ in range(_MAX_NEWTON_STEPS):
        state_df = state.rows.select(
            "key", "source_size", "target", "tilt", "low", "high"
        )
        totals = (
            histogram.join(state.as_lookup(state_df), "key")
            .groupBy(state_df.columns)
            .agg(*agg_exprs)
        )
        state = materialize_with_metrics(
            totals.withColumns(next_bracket).withColumn("tilt", next_tilt),
            open=F.count_if(is_unconverged),
        )
        if not state.metrics["open"]:
            return state
    raise ArithmeticError(
        f"The tilts of {state.metrics['open']} sources did not settle."
    )


def _with_cutoffs(
    doc_stats: DataFrame, tilts: Stored, tilt_config: TiltConfig
) -> DataFrame:
    """Return each source's sampling rule with its ``cutoff``, the priority at which an extra copy would exceed the target.

    Word counts are aggregated into priority bins, so only the bin in which the target is reached needs sorting.
    The ``filler`` is the priority of the unselected document whose size is closest to the remaining gap. It is
    set only if adding that document brings the source closer to its target.
    """
    rules = tilts.rows.select("key", "source_size", "target", "tilt")
    size = F.col("size")
    shortfall = F.col("owed")
    words = F.col("words")
    rate = tilt_config.rate(size, F.col("tilt"))
    prioritized_docs = (
        doc_stats.join(tilts.as_lookup(rules), "key")
        .withColumns(
            {
                "certain": size * F.floor(rate),
                "priority": tilt_config.priority(rate, F.col("draw")),
            }
        )
        .withColumn("bin", F.floor(F.col("priority") * _PRIORITY_BINS))
    )
    source_window = Window.partitionBy("key")
    bins = prioritized_docs.groupBy("key", "target", "bin").agg(
        F.sum("certain").alias("certain"),
        F.sum(F.when(F.isnotnull("bin"), size).otherwise(0)).alias("words"),
    )
    total_shortfall = F.greatest(
        F.col("target") - F.sum("certain").over(source_window), F.lit(0.0)
    )
    cutoff_bins = checkpoint(
        bins.withColumn(
            "owed",
            total_shortfall
            - (F.sum("words").over(source_window.orderBy("bin")) - words),
        )
        .filter((shortfall >= 0) & (shortfall < words))
        .select("key", "bin", "owed")
    )
    overshoots = F.col("overshoots")
    gap = F.col("gap")
    cutoffs = checkpoint(
        prioritized_docs.join(cutoff_bins.as_lookup(), ["key", "bin"])
        .groupBy("key", "owed", "priority")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "overshoots",
            F.sum("words").over(source_window.orderBy("priority")) > shortfall,
        )
        .groupBy("key", "owed")
        .agg(
            F.min(F.when(overshoots, F.col("priority"))).alias("cutoff"),
            (shortfall - F.sum(F.when(overshoots, 0).otherwise(words))).alias("gap"),
        )
    )
    cutoffs_with_fillers = (
        prioritized_docs.join(cutoffs.as_lookup(), "key")
        .filter(F.col("priority") >= F.col("cutoff"))
        .groupBy("key", "cutoff", "gap", "priority")
        .agg(F.sum("size").alias("words"))
        .groupBy("key", "cutoff", "gap")
        .agg(
            F.min(F.struct(F.abs(words - gap).alias("miss"), "priority")).alias("best")
        )
        .select(
            "key",
            "cutoff",
            F.when(F.col("best.miss") < gap, F.col("best.priority")).alias("filler"),
        )
    )
    return rules.join(cutoffs_with_fillers, "key", "left").fillna(math.inf, "cutoff")
