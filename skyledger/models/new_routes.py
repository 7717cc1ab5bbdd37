"""Predict which unserved routes an airline is likely to open.

A logistic regression is trained on every historical year to predict which unserved pairs an airline opened
the following year. Features are its flights at both endpoints, the size of both airports and of the airline,
the distance, and whether the route is domestic. Training uses all openings and a few sampled negatives per airport.

The top-k search is exact but avoids scoring every pair. A pair's log odds are the sum of a per-endpoint score
(``strength``) and a bounded pairwise term. Pairing the few highest-scoring airports with the rest gives a lower
bound on the k-th best score, and pairs that cannot reach this threshold are pruned.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.routes import (
    EARTH_RADIUS_KM,
    AIRPORT_PAIR_COLUMNS,
    airport_pair,
    great_circle_km,
    has_distinct_endpoints,
)
from skyledger.models import linear
from skyledger.operators.totals import totals_by
from skyledger.schema import (
    AIRLINE,
    AIRPORT,
    AIRPORT_CODE,
    COUNTRY,
    LAST_YEAR,
    LATITUDE,
    LONGITUDE,
    POSITION,
    TOTAL_FLIGHTS,
    TOTAL_PASSENGERS,
    YEAR,
)
from skyledger.workspace import Stored, checkpoint

DISTANCE = "distance_km"
OPENING_PROBABILITY = "opening_chance"

# Floor for the distance feature, which does not discriminate between shorter routes.
_MIN_DISTANCE_KM = 150
_ROUNDING_TOLERANCE = 1e-9
_ENDPOINT_SUFFIXES = ("_a", "_b")
_AS_OF = "as_of"
_NETWORK_KEYS = (_AS_OF, AIRLINE)

# Each station is paired with this many others to sample negative examples (routes that were not opened).
_NUM_CONTROLS = 4

_BASELINE_MODEL = linear.LinearModel(
    0, {"presence": 1, "size": 0, "airline": 0, "distance": 0, "domestic": 0}
)


def suggest_routes(
    stages: DataFrame,
    airports: DataFrame,
    k: int = 10,
    last_year: int = LAST_YEAR,
    lookback_years: int = 3,
) -> DataFrame:
    """Return each airline's ``k`` airport pairs most likely to be opened in the year after ``last_year``.

    An airline's network as of a year is what it flew in the ``lookback_years`` years ending with that year.
    Candidates are unserved pairs of its airports, both of which need coordinates in ``airports``. ``reopened``
    marks pairs it served in the past, and ``rival_passengers`` is other airlines' annual traffic on the pair.
    If no route was ever opened, the probability is null and pairs are ranked by the flights at both endpoints.
    """
    valid_stages = stages.filter(
        (F.col(YEAR) <= last_year) & F.isnotnull(AIRLINE) & has_distinct_endpoints()
    )
    yearly_routes = checkpoint(
        totals_by(
            valid_stages,
            [YEAR, AIRLINE, *airport_pair()],
            TOTAL_FLIGHTS,
            TOTAL_PASSENGERS,
        )
    )
    year = F.col(YEAR).cast("long")
    as_of_routes = yearly_routes.parts.withColumn(
        _AS_OF,
        F.explode(
            F.sequence(year, F.least(year + lookback_years - 1, F.lit(last_year)))
        ),
    )
    served = checkpoint(
        totals_by(
            as_of_routes,
            [*_NETWORK_KEYS, *AIRPORT_PAIR_COLUMNS],
            TOTAL_FLIGHTS,
            TOTAL_PASSENGERS,
        )
    )
    stations = checkpoint(_build_stations(served.rows, airports))
    fitted_model = _fit_opening_model(yearly_routes, served, stations, last_year)
    model = fitted_model or _BASELINE_MODEL

    is_current = F.col(_AS_OF) == last_year
    strength_window = Window.partitionBy(AIRLINE).orderBy(F.desc("strength"), AIRPORT)
    ranked = checkpoint(
        stations.rows.filter(is_current)
        .withColumn("strength", model.terms(_build_station_features("")))
        .withColumn("place", F.row_number().over(strength_window))
    )
    search = _CandidateSearch(ranked, served, model, k)
    seed_pairs = search.best_pairs(ranked.rows.withColumn("partners", F.lit(k + 1)))
    thresholds = checkpoint(
        seed_pairs.filter(F.col(POSITION) == k).select(
            AIRLINE, F.col("log_odds").alias("bar")
        )
    )
    market_totals = served.as_lookup(
        totals_by(
            served.rows.filter(is_current), AIRPORT_PAIR_COLUMNS, TOTAL_PASSENGERS
        )
    )
    route_history = yearly_routes.as_lookup(
        yearly_routes.rows.groupBy(AIRLINE, *AIRPORT_PAIR_COLUMNS).agg(
            F.max(YEAR).alias("last_flown")
        )
    )
    probability = (
        1 / (1 + F.exp(-F.col("log_odds") - model.intercept))
        if fitted_model
        else F.lit(None).cast("double")
    )
    return (
        search.best_pairs(search.with_partners(thresholds))
        .join(market_totals, list(AIRPORT_PAIR_COLUMNS), "left")
        .join(route_history, [AIRLINE, *AIRPORT_PAIR_COLUMNS], "left")
        .select(
            AIRLINE,
            POSITION,
            *AIRPORT_PAIR_COLUMNS,
            DISTANCE,
            probability.alias(OPENING_PROBABILITY),
            F.isnotnull("last_flown").alias("reopened"),
            (F.coalesce(TOTAL_PASSENGERS, F.lit(0)) / lookback_years).alias(
                "rival_passengers"
            ),
        )
    )


class _CandidateSearch:
    """Scores pairs of an airline's stations, where ``place`` is a station's rank by descending ``strength``."""

    def __init__(
        self, stations: Stored, served: Stored, model: linear.LinearModel, k: int
    ):
        self.stations = stations
        self.served = served
        self.model = model
        self.k = k

    def best_pairs(self, probe_stations: DataFrame) -> DataFrame:
        """Return each airline's top-k unserved pairs, pairing each probe station with the top ``partners`` stations."""
        max_partner_rank = F.least("partners_a", F.col("place_a") - 1)
        pairs = (
            _repartition_for_fanout(
                _add_column_suffix(probe_stations, "_a").filter(max_partner_rank > 0)
            )
            .withColumn("place_b", F.explode(F.sequence(F.lit(1), max_partner_rank)))
            .join(
                self.stations.as_lookup(_add_column_suffix(self.stations.rows, "_b")),
                [*_NETWORK_KEYS, "place_b"],
            )
        )
        log_odds = (
            F.col("strength_a")
            + F.col("strength_b")
            + self.model.terms(_build_pair_features())
        )
        rank_window = Window.partitionBy(AIRLINE).orderBy(
            F.desc("log_odds"), *AIRPORT_PAIR_COLUMNS
        )
        return (
            _filter_unserved_pairs(pairs, self.served)
            .withColumn("log_odds", log_odds)
            .withColumn(POSITION, F.row_number().over(rank_window))
            .filter(F.col(POSITION) <= self.k)
        )

    def with_partners(self, thresholds: Stored) -> DataFrame:
        """Add ``partners``: the number of stations each station could pair with to reach the threshold ``bar``."""
        weights = self.model.weights
        stations = self.stations.rows
        distance_terms = (
            weights["distance"] * math.log(km)
            for km in (_MIN_DISTANCE_KM, math.pi * EARTH_RADIUS_KM)
        )
        max_pair_term = (
            max(distance_terms) + max(weights["domestic"], 0) + _ROUNDING_TOLERANCE
        )
        min_partner_strength = F.coalesce(
            F.col("bar") - max_pair_term - F.col("strength"), F.lit(-math.inf)
        )
        probes = stations.join(thresholds.as_lookup(), AIRLINE, "left").withColumn(
            "level", min_partner_strength
        )
        candidates = stations.select(
            AIRLINE, F.col("strength").alias("level"), F.lit(1).alias("supply")
        )
        partner_count = F.count("supply").over(
            Window.partitionBy(AIRLINE).orderBy(F.desc("level"))
        )
        merged = probes.unionByName(candidates, allowMissingColumns=True)
        return merged.withColumn("partners", partner_count).filter(F.isnull("supply"))


def _build_stations(served: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each network's geocoded airports, with flight totals per station, per airport and per airline."""
    geocoded_airports = airports.dropna(subset=[LATITUDE, LONGITUDE])
    network_window = Window.partitionBy(*_NETWORK_KEYS)
    hash_order_window = network_window.orderBy(
        F.xxhash64(*_NETWORK_KEYS, AIRPORT), AIRPORT
    )
    return (
        served.withColumn(AIRPORT, F.explode(F.array(*AIRPORT_PAIR_COLUMNS)))
        .groupBy(*_NETWORK_KEYS, AIRPORT)
        .agg(F.sum(TOTAL_FLIGHTS).alias("presence"))
        .join(
            geocoded_airports.select(
                F.col(AIRPORT_CODE).alias(AIRPORT), COUNTRY, LATITUDE, LONGITUDE
            ),
            AIRPORT,
        )
        .withColumn("size", F.sum("presence").over(Window.partitionBy(_AS_OF, AIRPORT)))
        .withColumns(
            {
                "airline": F.sum("presence").over(network_window),
                "stations": F.count("*").over(network_window),
            }
        )
        .withColumn("seat", F.row_number().over(hash_order_window) - 1)
    )


def _add_column_suffix(stations: DataFrame, suffix: str) -> DataFrame:
    return stations.toDF(
        *(name if name in _NETWORK_KEYS else name + suffix for name in stations.columns)
    )


def _repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition across all cores before an explode, since even a small input fans out to many rows."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *_NETWORK_KEYS, f"{AIRPORT}_a"
    )


def _filter_unserved_pairs(pairs: DataFrame, served: Stored) -> DataFrame:
    """Keep the station pairs that their network does not serve, adding sorted airport codes and the distance."""
    code_cols = [AIRPORT + suffix for suffix in _ENDPOINT_SUFFIXES]
    coordinates = (
        F.col(axis + suffix)
        for suffix in _ENDPOINT_SUFFIXES
        for axis in (LATITUDE, LONGITUDE)
    )
    pair_cols = {
        AIRPORT_PAIR_COLUMNS[0]: F.least(*code_cols),
        AIRPORT_PAIR_COLUMNS[1]: F.greatest(*code_cols),
        DISTANCE: great_circle_km(*coordinates),
    }
    return pairs.withColumns(pair_cols).join(
        served.as_lookup(), [*_NETWORK_KEYS, *AIRPORT_PAIR_COLUMNS], "left_anti"
    )


def _build_station_features(suffix: str) -> dict[str, Column]:
    return {
        name: F.log(F.col(name + suffix)) for name in ("presence", "size", "airline")
    }


def _build_pair_features() -> dict[str, Column]:
    return {
        "distance": F.log(F.greatest(DISTANCE, F.lit(_MIN_DISTANCE_KM))),
        "domestic": F.when(
            F.col(f"{COUNTRY}_a") == F.col(f"{COUNTRY}_b"), 1.0
        ).otherwise(0.0),
    }


def _fit_opening_model(
    yearly_routes: Stored, served: Stored, stations: Stored, last_year: int
) -> linear.LinearModel | None:
    """Fit a case-control model, so the training set scales with the number of stations rather than pairs.

    Controls are sampled by arranging a network's stations in a ring in pseudorandom order and pairing each
    with the next few. Every pair then has a known sampling probability, which the offset corrects for.
    """
    stations_a, stations_b = (
        _add_column_suffix(stations.rows.filter(F.col(_AS_OF) < last_year), suffix)
        for suffix in _ENDPOINT_SUFFIXES
    )
    next_year_routes = yearly_routes.rows.select(
        (F.col(YEAR).cast("long") - 1).alias(_AS_OF), AIRLINE, *AIRPORT_PAIR_COLUMNS
    )
    cases = next_year_routes
    for code_col, suffix, endpoints in zip(
        AIRPORT_PAIR_COLUMNS, _ENDPOINT_SUFFIXES, (stations_a, stations_b)
    ):
        cases = cases.withColumnRenamed(code_col, AIRPORT + suffix).join(
            stations.as_lookup(endpoints), [*_NETWORK_KEYS, AIRPORT + suffix]
        )

    ring_size = F.col("stations_a")
    step = F.col("step")
    controls = (
        _repartition_for_fanout(stations_a)
        .withColumn("step", F.explode(F.lit(list(range(1, _NUM_CONTROLS + 1)))))
        .filter(
            (2 * step < ring_size)
            | ((2 * step == ring_size) & (F.col("seat_a") < step))
        )
        .withColumn("seat_b", (F.col("seat_a") + step) % ring_size)
        .drop("step")
        .join(stations.as_lookup(stations_b), [*_NETWORK_KEYS, "seat_b"])
    )
    controls = _filter_unserved_pairs(controls, served).join(
        yearly_routes.as_lookup(next_year_routes),
        [*_NETWORK_KEYS, *AIRPORT_PAIR_COLUMNS],
        "left_anti",
    )
    cases = _filter_unserved_pairs(cases, served).withColumn("opened", F.lit(1))
    examples = cases.unionByName(controls.withColumn("opened", F.lit(0)))
    features_a, features_b = (
        _build_station_features(suffix) for suffix in _ENDPOINT_SUFFIXES
    )
    features = {
        name: features_a[name] + features_b[name] for name in features_a
    } | _build_pair_features()
    sampling_offset = F.log(
        F.greatest((ring_size - 1) / (2 * _NUM_CONTROLS), F.lit(1.0))
    )
    return linear.fit(
        examples, features, F.col("opened"), "binomial", offset=sampling_offset
    )
