"""Tests for the query plan and checkpoint properties that jobs need to run reliably on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger import workspace
from skyledger.analyses import queries as analyses
from skyledger.cli import available_queries
from skyledger.schema import AIRLINE, FILE_PATH, PASSENGERS, STAGE_CODE, YEAR
from skyledger.sources.csv_folder import read_csv
from tests.invented import EDGE_CASE_FILES, write_files
from tests.support import (
    assert_same_rows,
    executed_plan,
    capture_executed_plans,
    rows,
    without_initial_plans,
)

ANALYSES = {
    name: query
    for name, query in available_queries().items()
    if query.__module__ == analyses.__name__
}


def final_plan(df):
    return without_initial_plans(executed_plan(df))


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_scans_stages_once_without_python_udfs_or_cross_joins(
    spark, awkward_dir, settings, name
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = capture_executed_plans(
        spark, lambda: ANALYSES[name](spark, awkward_dir).collect()
    )
    assert len(re.findall(r"FileScan.*flight_stages", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = final_plan(analyses.period_monthly_traffic(spark, awkward_dir))
    assert (
        f"In({STAGE_CODE}, [0,2])" in plan
        and f"GreaterThanOrEqual({YEAR},2018)" in plan
    )
    plan = final_plan(analyses.market_share(spark, awkward_dir))
    assert (
        f"ReadSchema: struct<{AIRLINE}:string,{STAGE_CODE}:string,{PASSENGERS}:bigint>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("with_path", [False, True])
def test_csv_layouts_share_one_pruned_scan_without_shuffle(spark, tmp_path, with_path):
    df = read_csv(spark, write_files(tmp_path, EDGE_CASE_FILES), with_path=with_path)
    plan = final_plan(df.select(PASSENGERS, *[FILE_PATH] * with_path))
    assert sorted(re.findall(r"FileScan csv.*ReadSchema: struct<(.*)>", plan)) == [
        "f3:string,f4:string"
    ]
    assert not re.search(r"(?<!Broadcast)Exchange", plan)


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (9_999, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, like_a_cluster, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", limit)
    lookup = workspace.checkpoint(spark.range(10).withColumn("text", F.lit("x" * 952)))
    joined_df = spark.range(100).join(lookup.as_lookup(), "id")
    assert ("BroadcastHashJoin" in final_plan(joined_df)) == broadcast
    assert len(rows(joined_df)) == 10


@pytest.mark.parametrize(("count", "partitions"), [(1_000, 1), (1_000_000, 4)])
def test_only_small_checkpoints_are_coalesced_to_one_partition(
    spark, count, partitions
):
    checkpoint = workspace.checkpoint(spark.range(count, numPartitions=4))
    assert (checkpoint.count, checkpoint.rows.rdd.getNumPartitions()) == (
        count,
        partitions,
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    configured_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    paths_before = set(configured_dir.glob("*/*"))
    workspace.checkpoint(spark.range(3))
    workspace.materialize_with_metrics(spark.range(3))
    assert sorted(
        path.name.split("-")[0]
        for path in set(configured_dir.glob("*/*")) - paths_before
    ) == ["rdd", "table"]


@pytest.mark.parametrize(
    "name", ["stratified_sample", "route_cumulative_share", "network_components"]
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, awkward_dir, like_a_cluster, name
):
    result = available_queries()[name](spark, awkward_dir)
    rows_before = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert_same_rows(result.collect(), rows_before)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
