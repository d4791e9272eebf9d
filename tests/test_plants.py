"""Tests for joining readings to the plant dimension, with and without broadcast joins."""

import pytest

from plantlake.operators.joins import join_dimension, join_salted
from plantlake.operators.plants import (
    GOLD_GROUP_COLUMNS,
    gold_counts,
    gold_rows,
    suggest_device_id_corrections,
    join_plants_by_effective_date,
    join_plants,
)
from plantlake.operators.windows import (
    PLANT_GROUP_COLUMNS,
    select_window_metrics,
    compute_cross_join_metrics,
    get_latest_windows,
    aggregate_window_totals,
)
from plantlake.schemas import READING_SCHEMA
from plantlake.session import temporary_settings
from plantlake.sources.scratch import materialize
from plantlake.streaming.landing import LandingTable
from plantlake.streaming.runner import append_to_folder
from tests.support import (
    Reading,
    assert_same_rows,
    at,
    generate_messy_readings,
    physical_plan,
    make_plants_df,
    make_readings_df,
    collect_sorted_rows,
)

MINUTES_PER_DAY = 24 * 60
PLANT_REGISTER = [
    (1, "hot", "GAS"),
    (1, "hot", "GAS"),
    (2, "hot", None),
    (None, "D1", "WIND"),
    (3, None, "SOLAR"),
]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    fact_df = spark.range(0, 6000, 1, 6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    )
    dimension_df = spark.range(80).selectExpr(
        "int(id % 40) AS key", "id AS detail", "id AS _salts", "id AS _key"
    )
    joined_df = join_salted(fact_df, dimension_df, ["key"], how, rows_per_salt=300)
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, no_broadcast):
    fact_df = spark.range(0, 8000, 1, 8).selectExpr("0L AS key")
    dimension_df = spark.range(10).toDF("key")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_salted(fact_df, dimension_df, ["key"], rows_per_salt=500)
        assert joined_df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_large_dimension_is_broadcast_only_when_filtered_below_threshold(spark):
    fact_df = spark.range(100_000).toDF("key")
    dimension_df = materialize(
        spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS detail")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "BroadcastHashJoin" in physical_plan(
            join_dimension(fact_df, dimension_df.filter("key % 500 = 0"), ["key"])
        )
        assert "BroadcastHashJoin" not in physical_plan(
            join_dimension(fact_df, dimension_df, ["key"])
        )


def test_stream_static_join_works_without_broadcast(
    spark, no_broadcast, tmp_path, options
):
    readings_df = make_readings_df(spark, generate_messy_readings(100, seed=1))
    plants_df = make_plants_df(spark, PLANT_REGISTER)
    landing = LandingTable(spark, str(tmp_path / "landing"), READING_SCHEMA)
    landing.append(readings_df)
    output_path = str(tmp_path / "joined")
    append_to_folder(
        join_plants(landing.read_stream(), plants_df, "left"), output_path, options
    ).awaitTermination()
    joined_df = spark.read.parquet(output_path)
    assert_same_rows(
        joined_df,
        readings_df.join(plants_df, "device_id", "left").select(*joined_df.columns),
    )


def test_gold_counts_match_grouped_gold_rows(spark):
    readings_df = make_readings_df(spark, generate_messy_readings(200, seed=2))
    plants_df = make_plants_df(spark, PLANT_REGISTER)
    assert_same_rows(
        gold_counts(readings_df, plants_df),
        gold_rows(readings_df, plants_df).groupBy(*GOLD_GROUP_COLUMNS).count(),
    )


def test_cross_join_metrics_match_naive_cross_join(spark):
    readings_df = make_readings_df(spark, generate_messy_readings(200, seed=3))
    plants_df = make_plants_df(spark, PLANT_REGISTER)
    cross_joined_df = readings_df.join(plants_df.drop("device_id"))
    expected_df = get_latest_windows(
        select_window_metrics(
            aggregate_window_totals(cross_joined_df, PLANT_GROUP_COLUMNS)
        ),
        rows=25,
    )
    assert_same_rows(
        compute_cross_join_metrics(readings_df, plants_df, rows=25), expected_df
    )


def test_effective_date_join_matches_at_most_one_plant_per_device_and_day(spark):
    plants = [
        (1, "A", "GAS", "whenever", "2025-03-04"),
        (3, "A", "WIND", "2025-03-04", "2025-03-05"),
        (2, "A", None, "2025-03-04", "2025-03-04"),
        (None, "A", "COAL", "2025-03-04", "2025-03-04"),
    ]
    readings = [
        Reading(day, at(day * MINUTES_PER_DAY + MINUTES_PER_DAY - 1))
        for day in range(4)
    ] + [Reading(9, None)]
    joined_df = join_plants_by_effective_date(
        make_readings_df(spark, readings), make_plants_df(spark, plants)
    )
    assert dict(joined_df.select("id", "plant_id").collect()) == {
        0: 1,
        1: 2,
        2: 3,
        3: None,
        9: None,
    }


def test_suggests_corrections_only_for_unregistered_variants_of_registered_ids(spark):
    reported_ids = [
        "7G007TTTTT",
        "7g007t",
        "7G007T ",
        "7G007T",
        "7G0077",
        "7G008RR",
        "7G009RR",
        None,
    ]
    readings_df = make_readings_df(
        spark,
        [Reading(i, device_id=device_id) for i, device_id in enumerate(reported_ids)],
    )
    plants_df = make_plants_df(
        spark,
        [(1, device_id) for device_id in ("7G007T", "7G007", "7G008R", "7G008RR")],
    )
    expected = [(device_id, "7G007T", 1) for device_id in reported_ids[:3]]
    assert collect_sorted_rows(
        suggest_device_id_corrections(readings_df, plants_df)
    ) == collect_sorted_rows(expected)
