"""Build the current clean table from filed stages, reissued months and stage-level revisions.

The sources are applied in that order. Cleaning runs last, because a revision may change a stage's code. Each
row is tagged once with the first and last state in which it is valid, so the totals for all states need only
one pass over each source.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.totals import totals_by
from skyledger.plans import revisions
from skyledger.plans.reissues import MONTH_KEYS
from skyledger.preparation.cleaning import fill_measures, filter_commercial
from skyledger.schema import (
    AIRLINE,
    CORE_COLUMNS,
    MONTH,
    OPERATION,
    STAGE_ID,
    VERSION,
    YEAR,
)
from skyledger.sources.store import read_attachment, write_store
from skyledger.workspace import (
    checkpoint,
    materialize_to_parquet,
    materialize_with_metrics,
)

STATE = "state"
STATES = ("filed", "reissued", "revised", "current")
IGNORED_REISSUES = "ignored_reissues"
INVALID_REVISIONS = "invalid_revisions"

_FILED, _REISSUED, _REVISED, _CURRENT = range(len(STATES))


@dataclass(frozen=True)
class CurrentTraffic:
    """The stored table, its totals by ``state``, year and airline, and the rejected input rows."""

    stages: DataFrame
    reconciliation: DataFrame
    ignored_reissues: DataFrame
    invalid_revisions: DataFrame


def build_current_traffic(
    filed_stages: DataFrame, reissues: DataFrame, revision_feed: DataFrame, output: str
) -> CurrentTraffic:
    """Overwrite the store at ``output`` with the current clean stages, using the columns common to all sources.

    The states after ``filed`` are:

    - ``reissued``: each reissued month is replaced by its highest version. Reissue rows with a null year, month
      or version are ignored.
    - ``revised``: the latest valid revision of a stage removes that stage's rows and, unless it is a delete,
      inserts one row with the revised values.
    - ``current``: identical rows are deduplicated, except those with a null stage ID.
    """
    spark = filed_stages.sparkSession
    has_reissue_keys = F.isnotnull(YEAR) & F.isnotnull(MONTH) & F.isnotnull(VERSION)
    history_df = materialize_to_parquet(
        _history(
            filed_stages,
            reissues.filter(has_reissue_keys),
            revision_feed.filter(revisions.is_valid_revision()),
        )
    )
    revised_df = history_df.filter(F.col("last") == _REVISED).select(*CORE_COLUMNS)
    current_df = (
        revised_df.filter(F.isnotnull(STAGE_ID))
        .distinct()
        .union(revised_df.filter(F.isnull(STAGE_ID)))
    )
    rejected_inputs = {
        IGNORED_REISSUES: reissues.filter(~has_reissue_keys),
        INVALID_REVISIONS: revision_feed.filter(~revisions.is_valid_revision()),
    }
    stages = write_store(
        fill_measures(current_df),
        output,
        max_files=None,
        cluster_by=MONTH_KEYS,
        attachments=rejected_inputs,
    )

    range_totals_df = totals_by(
        fill_measures(history_df), ["first", "last", YEAR, AIRLINE]
    )
    states = F.slice(
        F.lit(list(STATES)), F.col("first") + 1, F.col("last") - F.col("first") + 1
    )
    prior_totals_df = totals_by(
        range_totals_df.withColumn(STATE, F.explode(states)), [STATE, YEAR, AIRLINE]
    )
    current_totals_df = totals_by(
        stages, [F.lit(STATES[_CURRENT]).alias(STATE), YEAR, AIRLINE]
    )
    attachments = (read_attachment(spark, output, name) for name in rejected_inputs)
    return CurrentTraffic(
        stages, prior_totals_df.unionByName(current_totals_df), *attachments
    )


def _history(
    filed_stages: DataFrame, reissues: DataFrame, revision_feed: DataFrame
) -> DataFrame:
    """Return the commercial rows that are valid in any state, tagged with their ``first`` and ``last`` state."""
    latest_versions_df = checkpoint(
        reissues.groupBy(*MONTH_KEYS).agg(F.max(VERSION).alias(VERSION))
    ).as_lookup()
    latest_revisions = materialize_with_metrics(
        revisions.get_latest_revisions(
            revision_feed.select(*revisions.REVISION_METADATA_COLUMNS, *CORE_COLUMNS)
        )
    )

    def tag_first_state(state: int, df: DataFrame, *extra_columns: str) -> DataFrame:
        return filter_commercial(df).select(
            *CORE_COLUMNS, F.lit(state).alias("first"), *extra_columns
        )

    published_df = tag_first_state(
        _FILED,
        filed_stages.select(*CORE_COLUMNS).join(latest_versions_df, MONTH_KEYS, "left"),
        VERSION,
    ).unionByName(
        tag_first_state(
            _REISSUED, reissues.join(latest_versions_df, [*MONTH_KEYS, VERSION], "semi")
        ),
        allowMissingColumns=True,
    )
    last_state = (
        F.when(F.isnotnull(VERSION), _FILED)
        .when(F.isnotnull(OPERATION), _REISSUED)
        .otherwise(_REVISED)
    )
    joined_df = published_df.join(
        latest_revisions.as_lookup(latest_revisions.rows.select(STAGE_ID, OPERATION)),
        STAGE_ID,
        "left",
    )
    upserts_df = tag_first_state(
        _REVISED, latest_revisions.rows.filter(F.col(OPERATION) != revisions.DELETE)
    )
    return joined_df.select(*CORE_COLUMNS, "first", last_state.alias("last")).union(
        upserts_df.select("*", F.lit(_REVISED))
    )
