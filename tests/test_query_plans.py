"""Tests for physical plan properties that affect query scalability."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from plantlake.operators.features import compute_lagged_features
from plantlake.operators.repair import with_adjacent_readings, device_slicing
from plantlake.plans.batch import apply_backfill
from plantlake.queries import explore, features, gold, scoring, streams
from plantlake.schemas import SENSOR_COLUMNS
from plantlake.session import temporary_settings
from plantlake.sources.inputs import load
from tests.support import parametrize_queries, get_input_dir, physical_plan


@pytest.fixture
def data_dir():
    return get_input_dir("sf0.01")


@pytest.fixture
def plan(query, spark, data_dir):
    return physical_plan(query(spark, data_dir))


@parametrize_queries(explore.sentinel_rows)
def test_sentinel_filter_is_pushed_down_to_scan(plan):
    assert "PushedFilters: [Or(Or(EqualTo(reading_1,999.99)" in plan


@parametrize_queries(explore.device_counts, gold.plant_mapping_audit)
def test_column_pruning_reads_only_device_id(plan):
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<device_id:string>"}


@parametrize_queries(
    scoring.score_batch, features.time_ordered_split, gold.history_quality_enrich
)
def test_plan_has_no_shuffles_or_python_udfs(plan):
    assert not re.search(r"\bExchange|Python|Arrow", plan)


@parametrize_queries(
    features.asof_window_features,
    streams.all_plant_window_pairs,
    gold.gold_by_assignment_period,
)
def test_plan_uses_only_equi_joins(plan):
    assert not re.search("Cartesian|NestedLoop", plan)


@parametrize_queries(
    gold.history_quality_enrich,
    scoring.score_batch,
    scoring.sql_confusion_counts,
    features.one_hot_encoding,
)
def test_tables_that_scale_with_device_count_respect_broadcast_threshold(
    no_broadcast, plan
):
    assert "Broadcast" not in plan


def test_gold_view_filter_is_pushed_down_to_both_scans(spark, data_dir, no_broadcast):
    gold.gold_view_preview(spark, data_dir)
    filtered_df = spark.sql(f"SELECT * FROM {gold.RAW_VIEW} WHERE device_id = 'A'")
    assert physical_plan(filtered_df).count("EqualTo(device_id,A)") == 2


@parametrize_queries(gold.gold_view_preview)
def test_preview_pushes_device_filter_down_to_both_scans(
    no_broadcast, query, spark, data_dir
):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert (
            len(
                re.findall(
                    r"PushedFilters: \[.*?In\(device_id",
                    physical_plan(query(spark, data_dir)),
                )
            )
            == 2
        )


def test_adjacent_readings_shuffle_once_and_reshuffle_only_slice_boundaries(
    spark, data_dir
):
    readings_df = load(spark, data_dir, "historical_readings")
    adjacent_df = with_adjacent_readings(
        readings_df, slicing=device_slicing(readings_df, slices=8)
    )
    adjacent_df.toArrow()
    final_plan = physical_plan(adjacent_df).partition("Initial Plan")[0]
    assert (
        final_plan.count("ReusedExchange"),
        len(re.findall(r"- Exchange", final_plan)),
    ) == (1, 2)
    assert re.search(
        r"Filter \(isnull\(previous#\d+\) OR isnull\(next#\d+\)\)", final_plan
    )


def test_backfill_merge_reuses_exchange(spark, data_dir):
    merged_df = apply_backfill(
        load(spark, data_dir, "historical_readings"),
        load(spark, data_dir, "backfill_readings"),
    )
    merged_df.toArrow()
    assert "ReusedExchange" in physical_plan(merged_df)


def test_lagged_features_distribute_skewed_timestamp_across_partitions(
    spark, no_broadcast
):
    readings_df = spark.range(0, 400_001, 1, 8).selectExpr(
        "id",
        "'hot' AS device_id",
        "timestampadd(MINUTE, IF(id = 0, 0, 5), TIMESTAMP_NTZ '2025-03-03') AS reading_time",
        *(f"1D AS {column}" for column in SENSOR_COLUMNS),
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_partition = dict(
            compute_lagged_features(readings_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(rows_per_partition.values()) == 400_000
    assert max(rows_per_partition.values()) <= 200_000
