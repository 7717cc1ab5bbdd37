"""Tests for jobs that publish a table: validated releases, the current table and the repaired table."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger.plans.current import build_current_traffic
from skyledger.plans.releases import PublishResult, publish
from skyledger.preparation import repairs
from skyledger.schema import (
    AIRLINE,
    AIRPORT_CODE,
    COUNTRY,
    PASSENGERS,
    STAGE_ID,
    STAGE_TYPES,
    YEAR,
)
from skyledger.sources import tables
from skyledger.sources.store import StoreError, read_store
from tests.invented import make_df, make_stage
from tests.support import assert_same_rows, snapshot_data_files, rows


def make_stages_for_years(spark, *years):
    return make_df(spark, [make_stage(year=year) for year in years])


def test_publish_leaves_files_unchanged_on_failure_or_missing_year(spark, tmp_path):
    store_path = str(tmp_path / "store")
    assert publish(
        make_stages_for_years(spark, 19, 2019, 2019, None), store_path
    ) == PublishResult(4)
    files_before = snapshot_data_files(tmp_path)
    rejected = publish(make_stages_for_years(spark, 2019, 2020), store_path)
    assert (rejected, rejected.published) == (PublishResult(4, [19, None]), False)
    with pytest.raises(StoreError):
        publish(
            make_stages_for_years(spark, 19, 2019, None, 0).withColumn(
                PASSENGERS, F.expr(f"1 div {YEAR}")
            ),
            store_path,
        )
    assert snapshot_data_files(tmp_path) == files_before

    assert publish(
        make_stages_for_years(spark, 2019, 2020, None), store_path, may_drop=[19]
    ).published
    assert_same_rows(
        rows(spark.read.parquet(store_path), YEAR), [(2019,), (2020,), (None,)]
    )


def test_current_traffic_applies_steps_in_order_and_reports_invalid_input(
    spark, tmp_path
):
    filed = [
        make_stage(id=1),
        make_stage(id=1),
        make_stage(id=None),
        make_stage(id=None),
        make_stage(id=2, code="D"),
        make_stage(id=3, month=2),
    ]
    reissued = [make_stage(id=stage_id, month=2, version=3) for stage_id in (4, 5, 5)]
    reissued += [make_stage(id=6, month=2, version=2), make_stage(id=7, version=None)]
    revisions = [
        make_stage(message=1, operation="U", id=2),
        make_stage(message=2, operation="D", id=5),
        make_stage(message=3, id=1),
    ]
    sources = (
        make_df(spark, filed),
        make_df(spark, reissued, "reissued_stages"),
        make_df(spark, revisions, "stage_revisions"),
    )
    current = build_current_traffic(*sources, str(tmp_path))
    flights_by_state = dict(rows(current.reconciliation, "state", "total_voos"))
    assert flights_by_state == {"filed": 5, "reissued": 7, "revised": 6, "current": 5}
    assert_same_rows(
        rows(read_store(spark, str(tmp_path)), STAGE_ID),
        [(1,), (None,), (None,), (2,), (4,)],
    )
    assert (
        rows(current.ignored_reissues, STAGE_ID),
        rows(current.invalid_revisions, STAGE_ID),
    ) == ([(7,)], [(1,)])


def test_repairs_are_logged_and_counted(spark, tmp_path):
    airlines = make_df(
        spark, [{AIRLINE: code} for code in ("AAA", "BBB", "bbb")], "airlines"
    )
    airport_rows = [("X", "Home"), ("Y", "Home"), ("Z", "Abroad"), ("S", None)]
    airports = make_df(
        spark,
        [{AIRPORT_CODE: code, COUNTRY: country} for code, country in airport_rows],
        "airports",
    )
    input_rows = [
        make_stage(
            id=1, airline=" aaa ", code=" 002.0", destination="z", nature="Doméstica"
        ),
        make_stage(
            id=2,
            airline="bbb",
            origin="ſ",
            year=19,
            month=None,
            departed=datetime(2020, 3, 1),
        ),
        make_stage(
            id=3,
            airline="ccc",
            origin="\tX",
            year=None,
            month=13,
            departed=datetime(1999, 3, 1),
        ),
        make_stage(id=4, code="01", origin="S"),
        make_stage(id=5, code="0.00", origin="S"),
    ]
    repaired = repairs.repair_and_store(
        make_df(spark, input_rows), airlines, airports, str(tmp_path)
    )
    expected = [
        (1, "sg_empresa_icao", " aaa ", "AAA"),
        (1, "cd_di", " 002.0", "2"),
        (1, "sg_icao_destino", "z", "Z"),
        (1, "ds_natureza_etapa", "Doméstica", "Internacional"),
        (2, "nr_ano_referencia", "19", "2020"),
        (2, "nr_mes_referencia", None, "3"),
        (4, "cd_di", "01", "1"),
    ]
    assert_same_rows(rows(repaired.changes), expected)
    assert Counter(repaired.counts) == Counter(change[1] for change in expected)
    assert repaired.stages.columns == [*STAGE_TYPES, repairs.REPAIRS]
    repairs_by_id = dict(rows(repaired.stages, STAGE_ID, repairs.REPAIRS))
    assert repairs_by_id.keys() == {1, 2, 3} and (
        repairs_by_id[2],
        repairs_by_id[3],
    ) == ("nr_ano_referencia,nr_mes_referencia", "")


def test_repairs_are_idempotent(spark, awkward_dir):
    lookups = tables.read_airlines(spark, awkward_dir), tables.airports(
        spark, awkward_dir
    )
    repaired_df = repairs.repair_stages(
        tables.stages(spark, awkward_dir), *lookups
    ).checkpoint()
    assert repaired_df.filter(F.size(repairs.CHANGES) > 0).count() > 100
    assert (
        repairs.repair_stages(repaired_df, *lookups)
        .filter(F.size(repairs.CHANGES) > 0)
        .isEmpty()
    )
