"""Boundary tests for turnarounds and connections, at microsecond precision."""

from datetime import datetime, timedelta

import pytest

from skyledger.analyses import operations
from tests.invented import make_df, make_stage
from tests.support import rows

# A Saturday night when DST starts in the session time zone, skipping the hour after midnight.
LANDING_TIME = datetime(2018, 11, 3, 23, 30)
ONE_MICROSECOND = timedelta(microseconds=1)


def make_leg(origin, destination, departed, **values):
    return make_stage(
        origin=origin,
        destination=destination,
        departed=departed,
        arrived=departed + timedelta(hours=1),
        **values,
    )


def make_inbound_leg(landing_time=LANDING_TIME, **values):
    return make_leg("A", "HUB", landing_time - timedelta(hours=1), **values)


@pytest.mark.parametrize(
    ("wait", "connects"),
    [
        (timedelta(minutes=45) - ONE_MICROSECOND, 0),
        (timedelta(minutes=45), 1),
        (timedelta(hours=4), 1),
        (timedelta(hours=4) + ONE_MICROSECOND, 0),
    ],
)
def test_connection_time_bounds_are_inclusive(spark, wait, connects):
    result = operations.flight_connections(
        make_df(spark, [make_inbound_leg(), make_leg("HUB", "B", LANDING_TIME + wait)])
    )
    assert ("AAA", "HUB", 1, connects, connects) in rows(result)


def test_connections_count_duplicates_and_exclude_return_legs_and_other_airlines(spark):
    departure_time = LANDING_TIME + timedelta(hours=1)
    stages = (
        [make_inbound_leg()] * 300
        + [make_leg("HUB", "B", departure_time)] * 200
        + [
            make_leg("HUB", "A", departure_time),
            make_leg("HUB", "B", departure_time, airline="ZZZ"),
        ]
    )
    assert ("AAA", "HUB", 300, 60_000, 300) in rows(
        operations.flight_connections(make_df(spark, stages))
    )


def test_connection_window_can_exceed_one_day(spark):
    stages = make_df(
        spark,
        [
            make_inbound_leg(),
            *(
                make_leg("HUB", "B", LANDING_TIME + timedelta(days=days))
                for days in range(1, 6)
            ),
        ],
    )
    assert ("AAA", "HUB", 1, 3, 1) in rows(
        operations.flight_connections(stages, max_minutes=3 * 24 * 60)
    )


def test_turnaround_spans_week_boundary(spark):
    landing_time = LANDING_TIME + timedelta(days=1)
    stages = [
        make_inbound_leg(landing_time, aircraft="P"),
        *[
            make_leg(
                "HUB", "B", landing_time + timedelta(hours=6), aircraft="P", code="7"
            )
        ]
        * 2,
    ]
    assert rows(operations.turnaround_times(make_df(spark, stages))) == [
        ("HUB", 2018, 1, 360.0, 360.0)
    ]


def test_turnaround_requires_consecutive_stages(spark):
    intervening_leg = make_leg(
        "C", "D", LANDING_TIME - timedelta(minutes=30), aircraft="P"
    )
    stages = [
        make_inbound_leg(aircraft="P"),
        intervening_leg,
        make_leg("HUB", "B", LANDING_TIME + timedelta(hours=2), aircraft="P"),
    ]
    assert rows(operations.turnaround_times(make_df(spark, stages))) == []
