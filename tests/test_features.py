"""Tests for full builds and incremental updates of lagged features, checked against a brute-force reference."""

from collections import defaultdict
from datetime import timedelta
from statistics import mean

import pytest

from plantlake.operators.features import (
    FeatureLookup,
    compute_lagged_features,
    with_features,
    with_lagged_means,
)
from plantlake.plans import features as feature_jobs
from plantlake.plans.features import (
    FEATURE_READINGS,
    FEATURES,
    build_features,
    build_training_data,
    ensure_sample,
    build_scoring_data,
    start_feature_upkeep,
    update_features,
)
from plantlake.schemas import FEED_SCHEMA
from plantlake.sources.literal import create_local_dataframe
from plantlake.streaming.features import maintain_features
from plantlake.streaming.landing import LandingTable
from plantlake.tables.readings import BY_DAY, ReadingTable
from plantlake.tables.versioned import DuplicateKeyError
from tests.support import (
    MINUTES_PER_DAY,
    START,
    Reading,
    assert_same_rows,
    at,
    list_data_files,
    make_feed_df,
    generate_messy_readings,
    spread_over_days,
    physical_plan,
    make_readings_df,
    collect_sorted_rows,
)

WINDOW = timedelta(minutes=5)


def reference_features(rows):
    """Yield each reading's ID and the means of its device's latest window ending at or before the reading time."""
    valid_rows = [
        row
        for row in rows
        if row.device_id is not None and row.reading_time is not None
    ]
    windows = defaultdict(list)
    for row in valid_rows:
        windows[
            row.device_id, START + ((row.reading_time - START) // WINDOW + 1) * WINDOW
        ].append(row.values)
    for row in valid_rows:
        window_ends = [
            end
            for device_id, end in windows
            if device_id == row.device_id and end <= row.reading_time
        ]
        if window_ends:
            columns = zip(*windows[row.device_id, max(window_ends)])
            non_null_values = [
                [value for value in column if value is not None] for column in columns
            ]
            yield row.id, *(
                mean(values) if values else None for values in non_null_values
            )


def apply_upserts(*batches):
    return list({row.id: row for batch in batches for row in batch}.values())


def collect_reading_1_means(features_df):
    return dict(features_df.select("id", "mean_5m_reading_1").collect())


def test_uses_latest_completed_window_per_device_regardless_of_age(spark):
    rows = [
        Reading(1, at(0), reading_1=10.0),
        Reading(2, at(4.9), reading_1=20.0),
        Reading(3, at(5), reading_1=None),
        Reading(4, at(5000)),
        Reading(5, at(6), device_id="B"),
    ]
    assert collect_reading_1_means(
        compute_lagged_features(make_readings_df(spark, rows))
    ) == {3: 15.0, 4: None}


def test_features_match_brute_force_reference(spark, no_broadcast):
    rows = generate_messy_readings(400, seed=1)
    assert_same_rows(
        compute_lagged_features(make_readings_df(spark, rows)), reference_features(rows)
    )


def test_emptying_window_updates_features_of_unchanged_readings(spark, database):
    rows = [Reading(i, at(10 * i), reading_1=float(i)) for i in (1, 2, 3)]
    rows += [Reading(4, at(0), device_id="B"), Reading(5, at(10), device_id="B")]
    readings_df = make_readings_df(spark, rows)
    assert collect_reading_1_means(
        start_feature_upkeep(database, readings_df).read()
    ) == {2: 1.0, 3: 2.0, 5: 1.0}
    changes_df = make_readings_df(
        spark, [Reading(2, None), Reading(4, at(0), device_id="C")]
    )
    assert collect_reading_1_means(update_features(database, changes_df).read()) == {
        3: 1.0
    }


@pytest.mark.parametrize("seed, days", [(1, 1), (2, 25)])
def test_incremental_update_matches_full_rebuild(
    spark, database, no_broadcast, seed, days
):
    rows, changes = (
        spread_over_days(batch, days)
        for batch in (
            generate_messy_readings(150, seed),
            generate_messy_readings(40, seed + 10, 125),
        )
    )
    start_feature_upkeep(database, make_readings_df(spark, rows))
    feature_table = update_features(database, make_readings_df(spark, changes))
    assert_same_rows(
        feature_table.read().drop("reading_time"),
        reference_features(apply_upserts(rows, changes)),
    )
    assert feature_table.latest().row_count == feature_table.read().count()


def test_single_device_update_does_not_read_or_rewrite_unaffected_partitions(
    spark, database
):
    rows = [
        Reading(10 * day + i, at(day * MINUTES_PER_DAY), device_id=device_id)
        for day in range(8)
        for i, device_id in enumerate("AB")
    ]
    feature_table = start_feature_upkeep(database, make_readings_df(spark, rows))
    reading_table = ReadingTable(database, FEATURE_READINGS)

    def list_partition_files(table, days):
        return {
            file
            for file in list_data_files(table)
            for day in days
            if str(at(day * MINUTES_PER_DAY).date()) in str(file)
        }

    # Zero the Parquet data pages but keep the footer, so ID min/max statistics stay readable while any row scan fails.
    for file in list_partition_files(
        reading_table.rows, [0, 1, 5, 6, 7]
    ) | list_partition_files(feature_table, [0, 1, 2, 5, 6, 7]):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(bytes(footer_offset) + content[footer_offset:])
        file.with_name(f".{file.name}.crc").unlink()
    update_features(
        database,
        make_readings_df(spark, [Reading(30, at(3 * MINUTES_PER_DAY), reading_1=9.0)]),
    )

    for table, days in [
        (reading_table.rows, [3]),
        (reading_table.calendar, [3]),
        (feature_table, [3, 4]),
    ]:
        assert list_data_files(table) - list_data_files(
            table, 0
        ) == list_partition_files(table, days)
    assert collect_reading_1_means(
        feature_table.read(partitions=["2025-03-06", "2025-03-07"])
    ) == {30: 1.0, 31: 1.0, 40: 9.0, 41: 1.0}


def test_incremental_streaming_updates_match_full_rebuild(
    spark, database, tmp_path, options
):
    batches = [
        spread_over_days(generate_messy_readings(100, seed=3), 9),
        spread_over_days(generate_messy_readings(30, seed=4, first_id=80), 9),
    ]
    landing_table = LandingTable(spark, str(tmp_path / "landing"), FEED_SCHEMA)
    for _ in landing_table.replay(make_feed_df(spark, *batches)):
        maintain_features(
            landing_table.read_stream(), database, options
        ).awaitTermination()
    assert database.table(FEATURES).latest().operation == "REPLACE"
    assert_same_rows(
        database.read(FEATURES).drop("reading_time"),
        reference_features(apply_upserts(*batches)),
    )


def test_first_live_reading_per_device_gets_features_from_history(spark):
    historical_rows = [
        Reading(1, at(0), reading_1=10.0),
        Reading(2, at(1), reading_1=20.0),
        Reading(3, at(2), reading_1=99.0),
    ]
    live_rows = [
        Reading(3, at(2), reading_1=60.0),
        Reading(4, at(9 * MINUTES_PER_DAY)),
        Reading(5, at(9 * MINUTES_PER_DAY), device_id="new"),
    ]
    scoring_df = build_scoring_data(
        make_readings_df(spark, live_rows), make_readings_df(spark, historical_rows)
    )
    assert collect_reading_1_means(scoring_df) == {3: None, 4: 30.0, 5: None}


def test_features_with_duplicate_ids_are_not_published(spark, database):
    with pytest.raises(DuplicateKeyError):
        build_features(
            database,
            make_readings_df(
                spark, [Reading(1, at(0)), Reading(2, at(5)), Reading(2, at(6))]
            ),
        )
    assert not database.table(FEATURES).exists()


def test_lookups_join_multiple_tables_and_preserve_all_rows(spark):
    id_features_df = create_local_dataframe(
        spark, [(1, 0.5, 9.0)], "id bigint, load double, unused double"
    )
    device_features_df = create_local_dataframe(
        spark, [("A", 12)], "device_id string, age int"
    )
    lookups = [
        FeatureLookup(id_features_df, ["load"]),
        FeatureLookup(device_features_df, ["age"], keys=["device_id"]),
    ]
    rows = [Reading(1), Reading(2, device_id=None)]
    assert collect_sorted_rows(
        with_features(make_readings_df(spark, rows), lookups)
    ) == [(*rows[0], 0.5, 12), (*rows[1], None, None)]


def test_reuses_stored_sample(spark, database):
    first_sample = collect_sorted_rows(
        ensure_sample(database, spark.range(1000)).read()
    )
    assert (
        collect_sorted_rows(ensure_sample(database, spark.range(5000, 6000)).read())
        == first_sample
        != []
    )


def test_features_are_partitioned_by_day_only_after_incremental_maintenance_starts(
    spark, database
):
    rows = spread_over_days(generate_messy_readings(60, seed=5), 3)
    readings_df = make_readings_df(spark, rows)
    for build, partition_by in [
        (build_features, None),
        (start_feature_upkeep, BY_DAY),
        (build_features, BY_DAY),
    ]:
        feature_table = build(database, readings_df)
        assert feature_table.latest().partition_by == partition_by
        assert_same_rows(
            feature_table.read().drop("reading_time"), reference_features(rows)
        )


def test_update_does_not_recompute_joins_that_select_readings(
    spark, database, no_broadcast, monkeypatch
):
    start_feature_upkeep(
        database, make_readings_df(spark, [Reading(1, at(0)), Reading(2, at(10))])
    )
    plans = []

    def spy_with_lagged_means(readings_df):
        plans.append(physical_plan(readings_df))
        return with_lagged_means(readings_df)

    monkeypatch.setattr(feature_jobs, "with_lagged_means", spy_with_lagged_means)
    feature_table = update_features(
        database,
        make_readings_df(spark, [Reading(1, at(0), reading_1=7.0), Reading(3, at(20))]),
    )
    assert ["Join" in plan for plan in plans] == [False]
    assert collect_reading_1_means(feature_table.read()) == {2: 7.0, 3: 1.0}


def test_feature_and_training_tables_use_zstd_compression(spark, database):
    training_table = build_training_data(
        database,
        make_readings_df(spark, [Reading(1, at(0), reading_1=4.0), Reading(2, at(5))]),
    )
    assert {
        file.suffixes[-2]
        for file in list_data_files(training_table)
        | list_data_files(database.table(FEATURES))
    } == {".zstd"}
    assert collect_reading_1_means(training_table.read()) == {2: 4.0}
