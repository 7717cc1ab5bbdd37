"""Additive group-effects model that predicts a stage's measures from keys such as airline, route and season."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import checkpoint

_GROUP_KEY = "group_key"


class GroupEffects:
    """Predicts each target as its global mean plus one effect per grouping.

    The input is scanned once and aggregated into ``cells``: each target's sum and count per combination of
    all keys. Groupings are then fitted sequentially, each on the residuals of the earlier ones. Effects are
    shrunk towards zero by a pseudo-count of ``prior_rows``, so a rare route stays close to its airline's
    estimate. Null keys form their own group, unseen groups have zero effect, and null targets are ignored.
    """

    def __init__(
        self,
        rows: DataFrame,
        targets: Mapping[str, Column],
        groupings: Sequence[Sequence[str]],
        prior_rows: int = 3,
    ):
        keys = dict.fromkeys(key for grouping in groupings for key in grouping)
        cells = checkpoint(
            rows.groupBy(*keys).agg(
                *(
                    F.sum(value.cast("double")).alias(f"{name}_sum")
                    for name, value in targets.items()
                ),
                *(
                    F.count(value).alias(f"{name}_rows")
                    for name, value in targets.items()
                ),
            ),
            **{
                name: F.expr(
                    f"coalesce(try_divide(sum({name}_sum), sum({name}_rows)), 0)"
                )
                for name in targets
            },
        )
        self.cells = cells.rows
        self.means: dict[str, float] = cells.metrics
        self._effects: list[tuple[Sequence[str], DataFrame]] = []

        def estimate_shrunk_effect(name: str) -> Column:
            residual_sum = f"sum({name}_sum - {name}_rows * expected_{name})"
            return F.expr(
                f"{residual_sum} / (sum({name}_rows) + {prior_rows}) AS {name}_effect"
            )

        for grouping in groupings:
            effects = (
                self.predict(self.cells)
                .groupBy(_hash_group_key(grouping))
                .agg(*map(estimate_shrunk_effect, targets))
            )
            self._effects.append((grouping, checkpoint(effects).as_lookup()))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a non-null ``expected_<target>`` column for each target."""
        rows = rows.withColumns(
            {f"expected_{name}": F.lit(mean) for name, mean in self.means.items()}
        )
        adjusted = {
            f"expected_{name}": F.expr(f"expected_{name} + nvl({name}_effect, 0)")
            for name in self.means
        }
        for grouping, effects in self._effects:
            joined = rows.select("*", _hash_group_key(grouping)).join(
                effects, _GROUP_KEY, "left"
            )
            rows = joined.withColumns(adjusted).drop(*effects.columns)
        return rows


def _hash_group_key(grouping: Sequence[str]) -> Column:
    """Hash the grouping columns into a 64-bit join key, which keeps lookup tables small and joins null-safe."""
    hash_args = ", ".join(f"{key}, {key} IS NULL" for key in grouping)
    return F.expr(f"xxhash64({hash_args}) AS {_GROUP_KEY}")
