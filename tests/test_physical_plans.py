"""Tests for physical plan and session properties whose regressions would only show at scale."""

import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from hazecast import session
from hazecast.plans import exploration, features, ingestion, monitoring, serving
from hazecast.sinks.tables import KeyedTable
from hazecast.sources.inputs import Inputs
from tests.support import session_setting


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        features.feature_frame_build,
        features.nearest_weather_match,
        features.clock_lag_features,
        exploration.pollutant_summary,
        monitoring.missing_hour_gaps,
        serving.recursive_forecast,
        serving.recursive_backtest,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_folder, plan_of, query
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(query(spark, small_folder))
    assert "Exchange" in plan
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|InPandas", plan
    )


def test_time_range_filter_is_pushed_down(spark, small_folder, plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: \[(.*?)\]",
        plan_of(ingestion.weather_window_hourly(spark, small_folder)),
    )
    assert (
        "GreaterThanOrEqual(event_time" in pushed_filters
        and "LessThanOrEqual(event_time" in pushed_filters
    )


def test_lag_scan_is_pruned_to_key_and_score_columns(spark, small_folder, plan_of):
    plan = plan_of(features.lag_rolling_features(spark, small_folder))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "city_id:bigint,event_time:timestamp,aqi_score:double"
    ]


@pytest.mark.parametrize(
    "query", [ingestion.pollution_payload_flatten, ingestion.current_weather_flatten]
)
def test_json_payload_is_parsed_once(spark, small_folder, plan_of, query):
    assert plan_of(query(spark, small_folder)).count("from_json") == 1


@pytest.mark.parametrize(
    "query", [exploration.worst_hours, monitoring.latest_observation]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, small_folder, plan_of, query
):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plan_of(query(spark, small_folder)),
    )


def test_upsert_shuffles_existing_rows_once(spark, small_folder, tmp_path, plan_of):
    table = KeyedTable(spark, str(tmp_path))
    df = Inputs(spark, small_folder)["stored_features"]
    table.upsert(df)
    with mock.patch.object(table, "_write", return_value={}) as mock_write:
        table.upsert(df)
    assert plan_of(*mock_write.call_args.args).count("Exchange") == 1


def test_materialized_lookup_is_broadcast_only_within_row_threshold(spark, plan_of):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, session.BROADCAST_ROWS_SETTING, "5"),
    ):
        small_plan, large_plan = (
            plan_of(
                spark.range(99).join(
                    session.materialize_lookup(spark.range(num_rows)), "id"
                )
            )
            for num_rows in (5, 6)
        )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan


def test_lookup_with_wide_rows_is_not_broadcast(spark, plan_of):
    wide_df = spark.range(5).selectExpr("id", "array_repeat(id, 1000000) AS values")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" not in plan_of(
            spark.range(99).join(session.materialize_lookup(wide_df), "id")
        )


def test_only_skewed_cities_are_joined_to_time_slices(spark, small_folder, plan_of):
    with session_setting(spark, session.GROUP_ROWS_SETTING, "250"):
        plan = plan_of(features.lag_rolling_features(spark, small_folder))
    above_union, below_union = plan.split("Union")
    non_skewed_branch = "\n".join(
        line for line in below_union.splitlines() if not line.lstrip().startswith(":")
    )
    assert above_union.count("Exchange") == 1 and "Join" in below_union
    assert "FileScan" in non_skewed_branch and not re.search(
        "Join|Exchange", non_skewed_branch
    )


def test_materialized_results_and_scratch_paths_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = session.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert Path(urlparse(session.new_scratch_path(spark, "trial")).path).is_relative_to(
        checkpoint_dir
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(mock_spark, "trial")
