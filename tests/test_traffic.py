"""Tests for the standard traffic metrics against hand-computed results on a small table, including row order."""

import pytest

from skyledger.analyses import bundles, traffic
from skyledger.preparation.cleaning import clean, load_clean
from skyledger.schema import MARKET_SHARE, TOTAL_PASSENGERS
from tests import plain_csv
from tests.invented import EDGE_CSV, make_csv_line_rows, make_df, make_stage
from tests.support import assert_same_rows, rows

AIRLINES = [("AAA", 300), ("BBB", 200), ("CCC", 120), ("DDD", 100), (None, 90)]
AIRLINES += [("EEE", 70), ("FFF", 50), ("GGG", 50), ("HHH", 20), ("III", 0)]
ROUTES = [
    ("SBGR", "SBRJ", 300),
    ("SBGR", "KMIA", 200),
    ("SBBR", "SBBR", 120),
    ("SBRJ", "SBGR", 100),
]
ROUTES += [
    ("SBSP", "SBRJ", 90),
    ("SBCF", "SBSP", 70),
    (None, "SBGR", 70),
    ("SBSP", None, 50),
    ("SBKP", "KMIA", 0),
]
YEARS = [
    (2017, 100, 1),
    (2018, 200, 1),
    (2019, 200, 1),
    (2020, 200, 4),
    (2021, 20, 1),
    (2024, 120, 1),
    (2025, 90, 1),
]
MONTHS = [
    (0, 20, "0"),
    (1, 370, "Jan"),
    (4, 100, "Abr"),
    (7, 290, "Jul"),
    (12, 120, "Dez"),
    (13, 50, "13"),
]
AIRPORTS = [
    ("SBGR", 670),
    ("SBRJ", 490),
    ("SBBR", 240),
    ("SBSP", 210),
    ("KMIA", 200),
    (None, 120),
    ("SBCF", 70),
    ("SBKP", 0),
]
CARGO = [("III", 5000.0), ("BBB", 900.0), ("AAA", 100.5), ("GGG", 40.0), ("FFF", 30.0)]
CARGO += [("EEE", 20.0), ("CCC", 10.0), (None, 5.25), ("DDD", 0.0), ("HHH", 0.0)]


def with_positions(items):
    return [(row_number, *item) for row_number, item in enumerate(items, 1)]


EXPECTED = {
    traffic.total_passengers: [(1000,)],
    traffic.passengers_by_airline: with_positions(AIRLINES),
    traffic.top_airlines: with_positions(AIRLINES),
    traffic.top_cargo_airlines: with_positions(CARGO),
    traffic.top_routes: with_positions(ROUTES),
    traffic.top_routes_labeled: with_positions(
        (origin, dest, total, origin and dest and f"{origin} → {dest}")
        for origin, dest, total in ROUTES
    ),
    traffic.top_airports: with_positions(AIRPORTS),
    traffic.yearly_traffic: [(None, 70, 1), *YEARS],
    traffic.yearly_traffic_known: YEARS,
    traffic.monthly_seasonality: [(None, 50), *(month[:2] for month in MONTHS)],
    traffic.monthly_seasonality_named: MONTHS,
    traffic.nature_distribution: [
        ("Doméstica", 680, 7),
        ("Internacional", 270, 3),
        (None, 50, 1),
    ],
    traffic.nature_shares: [
        ("Doméstica", 680, 7, 71.6, 70.0),
        ("Internacional", 270, 3, 28.4, 30.0),
    ],
    traffic.market_share: with_positions(
        (code, total, total / 10) for code, total in AIRLINES
    ),
    traffic.market_share_with_others: with_positions(
        (code, total, total / 10) for code, total in [*AIRLINES[:7], ("Outras", 70)]
    ),
    traffic.period_monthly_traffic: [
        (2018, 7, 200),
        (2019, 1, 200),
        (2020, 4, 100),
        (2020, 13, 50),
        (2021, 0, 20),
        (2024, 12, 120),
    ],
    traffic.period_year_series: [
        (2018, 1, "7:200"),
        (2019, 1, "1:200"),
        (2020, 2, "4:100,13:50"),
        (2021, 1, "0:20"),
        (2024, 1, "12:120"),
    ],
    traffic.dataset_summary: [(11, 9, 6, 5, 1000, 6105.75, 2017, 2025)],
}

REPORT_TABLES = {
    "airlines": traffic.top_airlines,
    "routes": traffic.top_routes_labeled,
    "years": traffic.yearly_traffic_known,
    "months": traffic.monthly_seasonality_named,
    "natures": traffic.nature_shares,
    "airports": traffic.top_airports,
    "share": traffic.market_share_with_others,
    "cargo": traffic.top_cargo_airlines,
    "period": traffic.period_monthly_traffic,
    "summary": traffic.dataset_summary,
}


@pytest.fixture(scope="module")
def edge(spark):
    return clean(
        make_df(
            spark,
            plain_csv.parse_typed_records(make_csv_line_rows({"edge.csv": EDGE_CSV})),
        )
    )


@pytest.mark.parametrize("analysis", EXPECTED, ids=lambda analysis: analysis.__name__)
def test_analysis_matches_hand_computed_results(edge, either_size, analysis):
    assert rows(analysis(edge)) == EXPECTED[analysis]


def test_exploratory_analyses_return_seven_named_tables(edge):
    results = bundles.run_exploratory_analyses(edge)
    assert len(results) == 7
    for name, result in results.items():
        assert rows(result) == EXPECTED[getattr(traffic, name)]


def test_report_tables_match_individual_analyses(spark, data_dir):
    stages = load_clean(spark, data_dir)
    report = bundles.report(stages)
    assert list(report) == list(REPORT_TABLES)
    for name, analysis in REPORT_TABLES.items():
        assert report[name].dtypes == analysis(stages).dtypes
        assert_same_rows(rows(report[name]), rows(analysis(stages)))


def test_report_union_contains_primary_metric_of_each_row(edge):
    report_rows = rows(bundles.union_report_results(bundles.report(edge)))
    assert len(report_rows) == sum(
        len(EXPECTED[analysis]) for analysis in REPORT_TABLES.values()
    )
    assert {
        ("summary", None, None, 11.0),
        ("period", "2020", "13", 50.0),
        ("share", "Outras", None, 70.0),
    } < set(report_rows)


def test_others_row_ranks_eighth_with_fewer_than_seven_airlines(spark):
    stages = make_df(
        spark,
        [
            make_stage(airline="A", passengers=3),
            make_stage(airline="Outras", passengers=1),
        ],
    )
    expected = [(1, "A", 3, 75.0), (2, "Outras", 1, 25.0), (8, "Outras", 0, 0.0)]
    assert rows(traffic.market_share_with_others(stages)) == expected


def test_market_share_is_null_when_total_is_zero(spark):
    stages = make_df(
        spark,
        [make_stage(airline="A", passengers=5), make_stage(airline="B", passengers=-5)],
    )
    assert rows(traffic.market_share(stages), MARKET_SHARE) == [(None,), (None,)]


def test_market_share_rounds_half_up(spark):
    stages = make_df(
        spark,
        [
            make_stage(airline="A", passengers=1977),
            make_stage(airline="B", passengers=23),
        ],
    )
    assert rows(traffic.market_share_with_others(stages), MARKET_SHARE) == [
        (98.9,),
        (1.2,),
        (0.0,),
    ]


def test_breakdowns_add_up_to_the_total(spark, awkward_dir):
    stages = load_clean(spark, awkward_dir)

    def sum_passengers(analysis):
        return sum(total for (total,) in rows(analysis(stages), TOTAL_PASSENGERS))

    grand_total = sum_passengers(traffic.total_passengers)
    for analysis in (
        traffic.yearly_traffic,
        traffic.nature_distribution,
        traffic.market_share_with_others,
    ):
        assert sum_passengers(analysis) == grand_total
    assert sum_passengers(traffic.airport_movements) == 2 * grand_total
