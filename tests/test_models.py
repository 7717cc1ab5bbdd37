"""Test the models against simple baselines on held-out data and on synthetic data with known patterns."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models import (
    closures,
    forecast,
    imputation,
    linear,
    new_routes,
    queries,
    seasonality,
    unusual,
)
from skyledger.preparation.cleaning import load_clean, load_commercial
from skyledger.schema import (
    AIRLINE,
    AIRPORT_CODE,
    COUNTRY,
    LATITUDE,
    LONGITUDE,
    MONTH,
    ORIGIN,
    PASSENGERS,
    ROUTE,
    STAGE_ID,
    YEAR,
)
from skyledger.sources import tables
from tests.invented import make_df, make_stage
from tests.plain_csv import select_columns
from tests.support import assert_same_rows, read_commercial_stages, records, rows


def filter_dated_stages(stages, *required_columns):
    dated = [
        row
        for row in stages
        if row[YEAR] in range(2000, 2026) and row[MONTH] in range(1, 13)
    ]
    return [
        row
        for row in dated
        if all(row[column] is not None for column in required_columns)
    ]


def with_modified_2025_data(stages):
    is_2025 = F.col(YEAR).eqNullSafe(2025)
    truncated = stages.filter(~is_2025 | (F.col(MONTH) < 4))
    return truncated.withColumn(
        PASSENGERS, F.when(is_2025, 7).otherwise(F.col(PASSENGERS))
    )


def reference_auc(labels, scores):
    positive, negative = (
        np.array(scores)[np.array(labels) == label] for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_forecast_covers_every_month_of_active_airports(spark, data_dir):
    monthly_totals = Counter()
    for row in filter_dated_stages(read_commercial_stages(data_dir), ORIGIN):
        monthly_totals[row[ORIGIN], row[YEAR], row[MONTH]] += row[PASSENGERS] or 0
    active_airports = {origin for origin, year, _ in monthly_totals if year == 2024}
    result = rows(queries.forecast_monthly_passengers(spark, data_dir))
    expected = [
        (
            origin,
            month,
            monthly_totals[origin, 2025, month],
            monthly_totals[origin, 2024, month],
        )
        for origin in active_airports
        for month in range(1, 13)
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row[4] < math.inf for row in result)


@pytest.mark.parametrize("year", [2016, 2025])
def test_forecast_beats_seasonal_naive_baseline(spark, larger_dir, year):
    result = forecast.forecast_year(load_clean(spark, larger_dir), year)
    months = rows(result.months)
    assert result.model_error == pytest.approx(
        sum(abs(row[4] - row[2]) for row in months)
    )
    assert (
        result.model_error
        < 0.85 * result.repeat_error
        == 0.85 * sum(abs(row[3] - row[2]) for row in months)
    )


def test_forecast_captures_trend_and_seasonality(spark):
    stages = [
        make_stage(
            year=year,
            month=month,
            passengers=round(1e6 * 1.1 ** (year - 2020) * (1 + (month == 7))),
        )
        for year in range(2020, 2026)
        for month in range(1, 13)
    ]
    for _, _, actual, _, predicted in rows(
        forecast.forecast_year(make_df(spark, stages)).months
    ):
        assert predicted == pytest.approx(actual, rel=1e-3)


def test_2025_data_does_not_leak_into_forecast_or_closure_risk(spark, sample_dir):
    stages = load_clean(spark, sample_dir)
    variants = (stages, with_modified_2025_data(stages))
    assert_same_rows(
        *(
            rows(forecast.forecast_year(df).months, ORIGIN, MONTH, forecast.FORECAST)
            for df in variants
        )
    )
    assert_same_rows(
        *(
            rows(
                closures.predict_closure_risk(df).routes, AIRLINE, *ROUTE, closures.RISK
            )
            for df in variants
        )
    )


def test_imputation_covers_missing_and_held_out_values(spark, data_dir):
    expected = [
        (stage_id, airline, passengers, passengers is not None)
        for stage_id, airline, passengers in select_columns(
            read_commercial_stages(data_dir), [STAGE_ID, AIRLINE, PASSENGERS]
        )
        if passengers is None or (stage_id is not None and stage_id % 10 == 0)
    ]
    result = rows(queries.impute_missing_passengers(spark, data_dir))
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row[4] < math.inf for row in result)


def test_imputation_beats_airline_mean_without_holdout_leakage(spark, sample_dir):
    training = defaultdict(list)
    for stage_id, airline, passengers in select_columns(
        read_commercial_stages(sample_dir), [STAGE_ID, AIRLINE, PASSENGERS]
    ):
        if passengers is not None and (stage_id is None or stage_id % 10):
            for key in {airline, None}:
                training[key].append(passengers)
    means = {airline: np.mean(values) for airline, values in training.items()}

    stages = load_commercial(spark, sample_dir)
    result = imputation.impute_passengers(stages)
    held_out = [row for row in rows(result.estimates) if row[3]]
    assert result.model_error == pytest.approx(
        np.mean([abs(row[4] - row[2]) for row in held_out])
    )
    assert result.airline_mean_error == pytest.approx(
        np.mean([abs(means.get(row[1], means[None]) - row[2]) for row in held_out])
    )
    assert result.model_error < 0.8 * result.airline_mean_error

    perturbed = stages.withColumn(
        PASSENGERS,
        F.col(PASSENGERS) + F.when(F.col(STAGE_ID) % 10 == 0, 500).otherwise(0),
    )
    columns = (STAGE_ID, imputation.PREDICTED)
    assert_same_rows(
        rows(imputation.impute_passengers(perturbed).estimates, *columns),
        rows(result.estimates, *columns),
    )


def test_imputation_without_training_data(spark):
    result = imputation.impute_passengers(
        make_df(spark, [make_stage(passengers=None, airline=None, seats=100)])
    )
    assert (rows(result.estimates), result.model_error) == (
        [(None, None, None, False, 0.0)],
        None,
    )


def test_clusters_converge_with_inertia_at_most_peak_quarter_baseline(
    spark, data_dir, tmp_path
):
    monthly_totals = defaultdict(lambda: np.zeros(12, int))
    for row in read_commercial_stages(data_dir):
        for airport in (
            row[endpoint]
            for endpoint in ROUTE
            if row[endpoint] is not None and row[MONTH] in range(1, 13)
        ):
            monthly_totals[airport][row[MONTH] - 1] += row[PASSENGERS] or 0
    result = rows(
        queries.cluster_airport_seasonality(spark, data_dir, str(tmp_path / "profiles"))
    )
    expected = [
        (airport, int(totals.sum()), int(totals.argmax()) + 1)
        for airport, totals in monthly_totals.items()
        if totals.min() > 0
    ]
    assert_same_rows([row[:3] for row in result], expected)
    if not result:
        return

    profiles = np.array([monthly_totals[row[0]] / row[1] for row in result])
    clusters = np.array([row[3] for row in result])
    quarters = np.array([(row[2] - 1) // 3 for row in result])

    def compute_inertia(labels):
        return sum(
            ((profiles[labels == label] - profiles[labels == label].mean(0)) ** 2).sum()
            for label in set(labels)
        )

    centroids = np.array(
        [profiles[clusters == cluster].mean(0) for cluster in range(4)]
    )
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(2).argmin(1) == clusters
    ).mean() >= 0.99
    assert compute_inertia(clusters) <= compute_inertia(quarters) + 1e-12
    saved_profiles = rows(
        spark.read.parquet(str(tmp_path / "profiles")), "cluster_no", MONTH, "share"
    )
    assert_same_rows(
        saved_profiles,
        [
            (cluster, index + 1, share)
            for (cluster, index), share in np.ndenumerate(centroids)
        ],
    )


def test_clustering_separates_four_profiles_peaking_in_same_quarter(spark):
    profiles = [{1: 90}, {2: 90}, {3: 90}, {1: 90, 7: 85}]
    stages = [
        make_stage(
            origin=f"{profile_id}-{offset}",
            destination=None,
            month=month,
            passengers=profile.get(month, 10) + offset,
        )
        for profile_id, profile in enumerate(profiles)
        for offset in range(3)
        for month in range(1, 13)
    ]
    result = rows(
        seasonality.cluster_airports(make_df(spark, stages)).airports,
        "aeroporto",
        "cluster_no",
    )
    assert (
        len({(airport[0], cluster) for airport, cluster in result})
        == len({cluster for _, cluster in result})
        == 4
    )


def test_closure_risk_covers_2024_routes(spark, data_dir):
    flight_counts = Counter(
        select_columns(
            filter_dated_stages(read_commercial_stages(data_dir), AIRLINE, *ROUTE),
            [AIRLINE, *ROUTE, YEAR],
        )
    )
    expected = [
        (*key[:3], count, (*key[:3], 2025) not in flight_counts)
        for key, count in flight_counts.items()
        if key[3] == 2024
    ]
    result = rows(queries.route_closure_risk(spark, data_dir))
    assert_same_rows([row[:5] for row in result], expected)
    assert all(0 <= row[5] <= 1 for row in result)


def test_closure_risk_auc_beats_flight_count_baseline(
    spark, larger_dir, like_a_cluster
):
    result = closures.predict_closure_risk(load_clean(spark, larger_dir))
    flights, closed, risk = zip(*rows(result.routes, "flights_2024", "closed", "risk"))
    assert result.model_auc == pytest.approx(reference_auc(closed, risk))
    assert result.flight_count_auc == pytest.approx(
        reference_auc(closed, [-count for count in flights])
    )
    assert result.model_auc > result.flight_count_auc > 0.5


@pytest.mark.parametrize(
    "history",
    [[], [make_stage(year=2022), make_stage(year=2023)]],
    ids=["none", "separable"],
)
def test_closure_risk_with_minimal_history(spark, history):
    result = closures.predict_closure_risk(
        make_df(spark, [*history, make_stage(year=2024, destination="Z")])
    )
    ((*_, closed, risk),) = rows(result.routes)
    assert closed and 0 <= risk <= 1 and result.model_auc is None


def make_gravity_model_data(seed=11, num_airports=40):
    """Generate airports, gravity-model demand (from airport sizes and distance) and one airline's stages."""
    rng = random.Random(seed)
    airports = [
        {
            AIRPORT_CODE: f"G{i:02}",
            COUNTRY: rng.choice(["Home", "Home", "Abroad", None]),
            LATITUDE: rng.uniform(-25, 0),
            LONGITUDE: rng.uniform(-60, -40),
        }
        for i in range(num_airports)
    ]
    mass = {airport[AIRPORT_CODE]: math.exp(rng.gauss(0, 1.2)) for airport in airports}
    demand = {
        (a, b): 1e5 * mass[a] * mass[b] / math.sqrt(great_circle_km(*endpoints))
        for (a, b), endpoints in make_airport_pairs(airports)
    }
    # Routes open on 60% of the pairs over the years; higher-demand pairs tend to open earlier.
    served = sorted(
        demand, key=lambda pair: -demand[pair] * math.exp(rng.gauss(0, 0.3))
    )[: len(demand) * 6 // 10]
    stages = [
        make_stage(origin=a, destination=b, year=year)
        for rank, (a, b) in enumerate(served)
        for year in range(2020 + 6 * rank // len(served), 2026)
    ]
    return airports, demand, stages


def make_airport_pairs(airports):
    return [
        ((a[AIRPORT_CODE], b[AIRPORT_CODE]), (a, b))
        for a, b in itertools.combinations(airports, 2)
    ]


def great_circle_km(a, b):
    lat_a, lat_b, delta_lon = map(
        math.radians, (a[LATITUDE], b[LATITUDE], a[LONGITUDE] - b[LONGITUDE])
    )
    cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(delta_lon)
    return 6371 * math.acos(cosine)


def test_suggests_unserved_pairs_with_highest_demand(spark):
    airports, demand, stages = make_gravity_model_data()
    unserved = sorted(
        set(demand) - set(select_columns(stages, ROUTE)), key=demand.get, reverse=True
    )
    result = new_routes.suggest_routes(
        make_df(spark, stages), make_df(spark, airports, "airports")
    )
    assert len(set(rows(result, "airport_a", "airport_b")) & set(unserved[:20])) >= 8


@pytest.mark.parametrize("k", [3, 1_000])
@pytest.mark.parametrize("distance_weight", [-0.5, 0.3])
def test_pruning_matches_exhaustive_scoring(spark, monkeypatch, k, distance_weight):
    airports, _, stages = make_gravity_model_data()
    weights = {
        "presence": 0.6,
        "size": 0.3,
        "airline": 0.0,
        "distance": distance_weight,
        "domestic": 0.4,
    }
    monkeypatch.setattr(
        linear, "fit", lambda *_, **__: linear.LinearModel(-5.0, weights)
    )
    stages = stages + [
        make_stage(origin=row[ORIGIN], destination=f"X{n}", year=2025)
        for n, row in enumerate(stages[::7])
    ]
    flight_counts = Counter(
        row[endpoint] for row in stages if row[YEAR] >= 2023 for endpoint in ROUTE
    )
    served = set(select_columns(stages, ROUTE))

    def predict_probability(a, b):
        airport_terms = sum(
            0.9 * math.log(flight_counts[airport[AIRPORT_CODE]]) for airport in (a, b)
        )
        is_domestic = a[COUNTRY] is not None and a[COUNTRY] == b[COUNTRY]
        log_odds = (
            airport_terms
            + distance_weight * math.log(max(great_circle_km(a, b), 150))
            + 0.4 * is_domestic
            - 5
        )
        return 1 / (1 + math.exp(-log_odds))

    unserved = [
        (pair, endpoints)
        for pair, endpoints in make_airport_pairs(airports)
        if pair not in served and set(pair) <= set(flight_counts)
    ]
    scored = [(predict_probability(*endpoints), pair) for pair, endpoints in unserved]
    expected = [
        (rank, *pair, score)
        for rank, (score, pair) in enumerate(sorted(scored, reverse=True)[:k], 1)
    ]
    result = new_routes.suggest_routes(
        make_df(spark, stages), make_df(spark, airports, "airports"), k
    )
    assert_same_rows(
        rows(
            result, "posicao", "airport_a", "airport_b", new_routes.OPENING_PROBABILITY
        ),
        expected,
    )


def routes_flown(stages, first_year, last_year):
    in_range = [
        row
        for row in stages
        if row[YEAR] is not None and first_year <= row[YEAR] <= last_year
    ]
    return {
        (airline, frozenset(endpoints))
        for airline, *endpoints in select_columns(in_range, [AIRLINE, *ROUTE])
    }


def test_suggestions_exclude_active_routes_and_flag_reopenings(spark, data_dir):
    stages = read_commercial_stages(data_dir)
    active_routes = routes_flown(stages, 2023, 2025)
    past_routes = routes_flown(stages, -math.inf, 2022)
    market_passengers = Counter()
    recent = [
        row
        for row in stages
        if row[YEAR] in (2023, 2024, 2025) and row[AIRLINE] is not None
    ]
    for *endpoints, passengers in select_columns(recent, [*ROUTE, PASSENGERS]):
        market_passengers[frozenset(endpoints)] += passengers or 0
    for airline, rank, a, b, _, probability, reopened, competitor_passengers in rows(
        queries.suggest_new_routes(spark, data_dir)
    ):
        assert (
            1 <= rank <= 10 and a < b and (probability is None or 0 <= probability <= 1)
        )
        assert (airline, frozenset((a, b))) not in active_routes
        assert reopened == ((airline, frozenset((a, b))) in past_routes)
        assert competitor_passengers == pytest.approx(
            market_passengers[frozenset((a, b))] / 3
        )


def test_suggestions_predict_more_openings_than_flight_count_product_baseline(
    spark, larger_dir
):
    history = [
        row
        for row in read_commercial_stages(larger_dir)
        if row[ORIGIN] and row[ROUTE[1]] not in (None, row[ORIGIN])
    ]
    stages = load_clean(spark, larger_dir)
    airports = tables.airports(spark, larger_dir)
    hits = Counter()
    for year in (2010, 2014, 2018, 2022, 2024):
        next_year_routes, by_airline = routes_flown(
            history, year + 1, year + 1
        ), defaultdict(list)
        recent = [row for row in history if row[YEAR] in (year - 2, year - 1, year)]
        flight_counts = Counter(
            (row[AIRLINE], row[endpoint]) for row in recent for endpoint in ROUTE
        )
        for airline, rank, a, b, *_ in rows(
            new_routes.suggest_routes(stages, airports, k=10**6, last_year=year)
        ):
            is_opened = (airline, frozenset((a, b))) in next_year_routes
            hits["model"] += is_opened and rank <= 10
            by_airline[airline].append(
                (
                    -flight_counts[airline, a] * flight_counts[airline, b],
                    a,
                    b,
                    is_opened,
                )
            )
        hits["product"] += sum(
            pair[-1] for pairs in by_airline.values() for pair in sorted(pairs)[:10]
        )
    assert hits["model"] > hits["product"] > 0


def test_injected_anomalies_are_flagged_with_reason(spark):
    rng = random.Random(2)
    departed = datetime(2020, 5, 1)

    def make_filing(
        stage_id, destination, passenger_scale=1.0, duration_scale=1.0, cargo_scale=1.0
    ):
        load_factor, distance = {"BUSY": (0.9, 400), "QUIET": (0.2, 3_000)}[destination]
        return make_stage(
            id=stage_id,
            destination=destination,
            seats=200,
            distance=distance,
            passengers=round(200 * load_factor * passenger_scale + rng.uniform(-8, 8)),
            cargo=cargo_scale * rng.uniform(200, 400),
            departed=departed,
            arrived=departed
            + timedelta(
                minutes=duration_scale * (30 + distance / 12) * rng.uniform(0.95, 1.05)
            ),
        )

    normal_stages = [
        make_filing(stage_id, destination)
        for stage_id in range(300)
        for destination in ("BUSY", "QUIET")
    ]
    # A high load factor is normal on the BUSY route but anomalous on the QUIET route.
    anomalies = [
        make_filing(-1, "QUIET", passenger_scale=4.5),
        make_filing(-2, "BUSY", cargo_scale=100),
        make_filing(-3, "BUSY", duration_scale=3),
    ]
    anomalies += [
        make_filing(-4, "BUSY", duration_scale=-1),
        make_filing(-5, "BUSY", cargo_scale=-1),
        make_stage(id=-6, seats=0, passengers=50),
    ]
    scored = unusual.score_stages(
        make_df(spark, [*normal_stages, *anomalies, make_stage(id=-7, passengers=None)])
    )
    expected = {
        -1: "passengers",
        -2: "cargo",
        -3: "flight_time",
        -4: "flight_time",
        -5: "cargo",
        -6: "passengers",
    }
    assert dict(rows(scored.filter("flagged"), STAGE_ID, "reason")) == expected


def test_invalid_filings_are_flagged_with_few_false_positives(spark, larger_dir):
    scored = unusual.score_stages(load_commercial(spark, larger_dir))
    invalid_condition = "flight_minutes <= 0 OR kg_carga_paga < 0 OR nr_passag_pagos NOT BETWEEN 0 AND 2 * nr_assentos"
    rates = scored.groupBy(F.expr(f"({invalid_condition}) IS TRUE")).agg(
        F.avg(F.col("flagged").cast("int"))
    )
    flag_rates = dict(rows(rates))
    assert flag_rates[True] > 0.99 and flag_rates[False] < 0.01


def test_every_stage_gets_a_score(spark, data_dir):
    scored = records(queries.unusual_stage_scores(spark, data_dir))
    assert len(scored) == len(read_commercial_stages(data_dir))
    assert all(0 <= row["score"] < math.inf for row in scored)
