"""Aircraft utilisation and schedule analyses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import (
    DAY_MICROS,
    MINUTE_MICROS,
    ntz_epoch_micros,
    duration_seconds,
)
from skyledger.functions.ratios import percent
from skyledger.operators.ordered import describe
from skyledger.operators.rotations import (
    get_distinct_legs,
    build_rotations,
    filter_valid_times,
)
from skyledger.schema import (
    AIRCRAFT,
    AIRLINE,
    AIRPORT,
    ARRIVED_AT,
    DEPARTED_AT,
    DESTINATION,
    DISTANCE,
    ORIGIN,
    PASSENGERS,
    SEATS,
    TOTAL_FLIGHTS,
    YEAR,
)


def load_factor(stages: DataFrame) -> DataFrame:
    """Compute the load factor (passenger-kilometres over seat-kilometres) per airline and year.

    Expects stages whose null measures have not been filled, so that a stage with a null passenger count
    is excluded rather than counted as empty.
    """
    distance = F.col(DISTANCE).cast("bigint")
    return (
        stages.filter(
            (F.col(SEATS) > 0) & (F.col(DISTANCE) > 0) & F.isnotnull(PASSENGERS)
        )
        .groupBy(AIRLINE, YEAR)
        .agg(
            F.count("*").alias(TOTAL_FLIGHTS),
            F.sum(distance * F.col(PASSENGERS)).alias("passenger_km"),
            F.sum(distance * F.col(SEATS)).alias("seat_km"),
        )
        .withColumn("load_factor_pct", percent(F.col("passenger_km"), F.col("seat_km")))
    )


def utilisation(stages: DataFrame) -> DataFrame:
    """Compute flights, days flown and block (gate-to-gate) hours per aircraft and departure year.

    Expects raw stages, not filtered by code. Duplicate filings are counted once.
    """
    daily_totals = (
        get_distinct_legs(stages)
        .groupBy(AIRCRAFT, F.to_date(DEPARTED_AT).alias("day"))
        .agg(
            F.count("*").alias("flights"),
            F.sum(duration_seconds(F.col(ARRIVED_AT) - F.col(DEPARTED_AT))).alias(
                "seconds"
            ),
        )
    )
    block_hours = F.sum("seconds").cast("double") / 3600
    return daily_totals.groupBy(AIRCRAFT, F.year("day").alias("departure_year")).agg(
        F.sum("flights").alias(TOTAL_FLIGHTS),
        F.count("*").alias("days_flown"),
        block_hours.alias("block_hours"),
        (block_hours / F.count("*")).alias("hours_per_day_flown"),
    )


def turnaround_times(stages: DataFrame, max_minutes: int = 360) -> DataFrame:
    """Compute ground time statistics per airport and landing year.

    A turnaround is a pair of consecutive stages of one aircraft where the second departs from the first's
    destination within ``max_minutes``. Expects raw stages, since ferry and charter flights also move the
    aircraft. Duplicate filings are counted once.
    """
    ground_time = F.col(f"next.{DEPARTED_AT}") - F.col(ARRIVED_AT)
    turnarounds = (
        build_rotations(stages, wanted=[ORIGIN, DEPARTED_AT])
        .filter(F.col(f"next.{ORIGIN}") == F.col(DESTINATION))
        .filter(ground_time.between(timedelta(0), timedelta(minutes=max_minutes)))
        .withColumns(
            {
                AIRPORT: F.col(DESTINATION),
                "landing_year": F.year(ARRIVED_AT),
                "seconds": duration_seconds(ground_time),
            }
        )
    )
    return describe(turnarounds, [AIRPORT, "landing_year"], "seconds").select(
        AIRPORT,
        "landing_year",
        F.col("count").alias("turnarounds"),
        (F.col("mean") / 60).alias("mean_minutes"),
        (F.col("median") / 60).alias("median_minutes"),
    )


def peak_hours(stages: DataFrame, minutes: int = 60) -> DataFrame:
    """Compute total movements and the busiest sliding window, by movements and by passengers, per airport and year.

    Each stage produces two movements: a departure at its origin and an arrival at its destination. A window
    starts at any movement, lasts ``minutes`` (end exclusive) and is assigned to the year in which it starts.
    Ties go to the earliest window.

    Window totals are the difference of two running sums. To avoid skew, events are partitioned by day, with the
    first movements of each day replicated into the previous one, so a hub's year is spread over hundreds of tasks.
    """
    window_micros = minutes * MINUTE_MICROS
    if not 0 < window_micros <= DAY_MICROS:
        raise ValueError(
            f"A stretch lasts from a minute to a day, not {minutes} minutes."
        )
    day_window = Window.partitionBy(AIRPORT, "day").orderBy("time")

    def sliding_sum(measure: str) -> Column:
        end_frame, start_frame = (
            day_window.rangeBetween(Window.unboundedPreceding, offset)
            for offset in (window_micros - 1, 0)
        )
        return (
            F.sum(measure).over(end_frame)
            - F.sum(measure).over(start_frame)
            + F.col(measure)
        )

    time_of_day = F.pmod("time", F.lit(DAY_MICROS))
    event_day = F.col("time") - time_of_day
    day_buckets = F.when(
        time_of_day < window_micros, F.array(event_day, event_day - DAY_MICROS)
    ).otherwise(F.array(event_day))
    movements_sql = f"stack(2, {ORIGIN}, {DEPARTED_AT}, {DESTINATION}, {ARRIVED_AT}) AS ({AIRPORT}, start)"
    return (
        stages.selectExpr(movements_sql, PASSENGERS)
        .dropna(subset=[AIRPORT, "start"])
        .withColumn("time", ntz_epoch_micros("start"))
        .withColumn("day", F.explode(day_buckets))
        .groupBy(AIRPORT, "day", "time", "start")
        .agg(F.count("*").alias("movements"), F.sum(PASSENGERS).alias(PASSENGERS))
        .withColumns(
            {"busy": sliding_sum("movements"), "crowd": sliding_sum(PASSENGERS)}
        )
        .filter(F.col("day") == event_day)
        .groupBy(AIRPORT, F.year("start").alias("movement_year"))
        .agg(
            F.sum("movements").alias("movements"),
            F.max("busy").alias("peak_movements"),
            F.min(F.struct(-F.col("busy"), "start"))["start"].alias("peak_start"),
            F.max("crowd").alias("peak_passengers"),
        )
    )


def flight_connections(
    stages: DataFrame, min_minutes: int = 45, max_minutes: int = 240
) -> DataFrame:
    """Count arrivals, onward connections and arrivals with at least one connection, per airline and airport.

    An arrival connects to every departure of the same airline between ``min_minutes`` and ``max_minutes``
    later, excluding flights back to the arrival's origin.

    Arrival-departure pairs are never materialised. Both event types share one timeline, where the number of
    connecting departures is the difference of two running counts. The timeline is partitioned by day to
    avoid skew from hub airports.
    """
    if not 0 <= min_minutes <= max_minutes:
        raise ValueError(
            f"{min_minutes} to {max_minutes} minutes is not a connection time."
        )
    min_micros = min_minutes * MINUTE_MICROS
    max_micros = max_minutes * MINUTE_MICROS

    def count_departures_in_range(*extra_keys: str) -> Column:
        day_window = Window.partitionBy(AIRLINE, AIRPORT, "day", *extra_keys).orderBy(
            "time"
        )
        count_through_max, count_before_min = (
            F.sum("departures").over(
                day_window.rangeBetween(Window.unboundedPreceding, offset)
            )
            for offset in (max_micros, min_micros - 1)
        )
        return count_through_max - F.coalesce(count_before_min, F.lit(0))

    landings = F.col("landings")
    onward_flights = F.col("onward")
    return (
        _build_event_timeline(
            filter_valid_times(stages, AIRLINE), min_micros, max_micros
        )
        .withColumn(
            "onward",
            count_departures_in_range() - count_departures_in_range("other_end"),
        )
        .filter(landings > 0)
        .groupBy(AIRLINE, AIRPORT)
        .agg(
            F.sum(landings).alias("arrivals"),
            F.sum(landings * onward_flights).alias("connections"),
            F.sum(F.when(onward_flights > 0, landings).otherwise(0)).alias(
                "connected_arrivals"
            ),
        )
    )


def _build_event_timeline(
    stages: DataFrame, min_micros: int, max_micros: int
) -> DataFrame:
    """Count arrivals and departures per timestamp, replicating departures into each day bucket that can connect to them."""
    bucket_micros = max(DAY_MICROS, max_micros)
    departure_time = F.col("left")
    arrival_time = F.col("landed")

    def build_event(
        airport_col: str, other_airport_col: str, event_time: Column, offset_micros: int
    ) -> Column:
        return F.struct(
            F.col(airport_col).alias(AIRPORT),
            F.col(other_airport_col).alias("other_end"),
            event_time.alias("time"),
            F.floor((event_time - offset_micros) / bucket_micros).alias("day"),
            F.lit(airport_col == DESTINATION).alias("is_landing"),
        )

    departure = build_event(ORIGIN, DESTINATION, departure_time, min_micros)
    departure_replica = build_event(ORIGIN, DESTINATION, departure_time, max_micros)
    events = F.array(
        build_event(DESTINATION, ORIGIN, arrival_time, 0),
        departure,
        F.when(departure_replica["day"] != departure["day"], departure_replica),
    )
    return (
        stages.withColumns(
            {
                "left": ntz_epoch_micros(DEPARTED_AT),
                "landed": ntz_epoch_micros(ARRIVED_AT),
            }
        )
        .select(AIRLINE, F.inline(events))
        .filter(F.isnotnull("time"))
        .groupBy(AIRLINE, AIRPORT, "day", "other_end", "time")
        .agg(
            F.count_if("is_landing").alias("landings"),
            F.count_if(~F.col("is_landing")).alias("departures"),
        )
    )
