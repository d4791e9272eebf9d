"""Tests for streaming jobs with restarts, failures and late-arriving data."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from plantlake.ml.linear import LinearModel
from plantlake.operators.plants import gold_counts, gold_rows
from plantlake.operators.repair import apply_interpolations
from plantlake.operators.windows import (
    select_window_metrics,
    get_latest_windows,
    aggregate_plant_window_totals,
)
from plantlake.plans.batch import (
    GOLD,
    GOLD_COUNTS,
    SILVER,
    drop_corrupted_and_fix_device_ids,
)
from plantlake.schemas import FEED_SCHEMA, MODEL_WEIGHT_SCHEMA
from plantlake.session import temporary_settings
from plantlake.sources.literal import create_local_dataframe
from plantlake.streaming.alerts import maintain_fault_alerts
from plantlake.streaming.details import (
    append_first_deliveries,
    append_quality_gold,
    upsert_readings,
)
from plantlake.streaming.figures import (
    maintain_device_activity,
    keep_display,
    keep_plant_windows,
    maintain_running_average,
    maintain_sliding_windows,
    publish_final_windows,
)
from plantlake.streaming.gold import maintain_cleaned_gold, initialize_cleaned_gold
from plantlake.streaming.landing import LandingTable
from plantlake.streaming.runner import StreamOptions, for_each_batch
from plantlake.streaming.scoring import maintain_model_quality
from tests.support import (
    BAD_VALUE,
    MINUTES_PER_DAY,
    Reading,
    assert_same_rows,
    at,
    list_data_files,
    make_feed_df,
    generate_messy_readings,
    spread_over_days,
    make_plants_df,
    make_readings_df,
    collect_sorted_rows,
)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingTable(spark, str(tmp_path / "landing"), FEED_SCHEMA)


@pytest.fixture
def deliver(spark, landing):
    """Return a function that appends readings to the landing table as the next batch."""
    batches = []

    def append_batch(*rows):
        batches.append(rows)
        landing.append(make_feed_df(spark, rows, first_batch=len(batches)).coalesce(1))

    return append_batch


def test_sliding_windows_write_only_changes_and_restart_without_input_is_noop(
    landing, deliver, table, options
):
    def run_stream():
        maintain_sliding_windows(
            landing.read_stream(), table, options
        ).awaitTermination()
        return table.latest()

    deliver(
        Reading(1, at(1), reading_1=10.0),
        Reading(2, at(60), reading_1=5.0),
        Reading(3, None),
    )
    run_stream()
    deliver(Reading(4, at(0.5), reading_1=20.0))
    updated_version = run_stream()
    assert (updated_version.rows_inserted, updated_version.rows_updated) == (1, 1)
    assert run_stream().number == updated_version.number
    assert collect_sorted_rows(
        table.read().select("window_start", "count", "average")
    ) == [
        (at(-1), 1, 20.0),
        (at(0), 2, 15.0),
        (at(1), 1, 10.0),
        (at(59), 1, 5.0),
        (at(60), 1, 5.0),
    ]


def test_final_windows_are_published_once_and_drop_readings_behind_watermark(
    spark, landing, deliver, tmp_path, options
):
    def run_stream():
        query = publish_final_windows(
            landing.read_stream(), str(tmp_path / "final"), options
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "Australia/Adelaide"}
    ):
        deliver(Reading(1, at(0.5)), Reading(2, at(30)))
        run_stream()
        deliver(
            Reading(3, at(0.5)),
            Reading(4, at(21)),
            Reading(5, at(41)),
            Reading(6, None),
        )
        open_window_count = run_stream()
    published_df = spark.read.parquet(str(tmp_path / "final")).select(
        "window_end", "count"
    )
    assert collect_sorted_rows(published_df) == [
        (at(end), 1) for end in (1, 2, 22, 23, 31)
    ]
    assert open_window_count == 3


def test_pre_epoch_reading_is_not_dropped_as_late_in_first_batch(
    spark, landing, deliver, tmp_path, options
):
    deliver(Reading(1, datetime(1969, 12, 31, 19)), Reading(2))
    publish_final_windows(
        landing.read_stream(), str(tmp_path / "final"), options
    ).awaitTermination()
    published_df = spark.read.parquet(str(tmp_path / "final")).select(
        "window_end", "count"
    )
    assert collect_sorted_rows(published_df) == [
        (datetime(1969, 12, 31, 19, minute), 1) for minute in (1, 2)
    ]


def test_max_files_per_batch_splits_backlog_into_micro_batches(
    landing, deliver, table, options
):
    for voltage in (10.0, 20.0, 60.0):
        deliver(Reading(1, reading_1=voltage))
    query = maintain_running_average(
        landing.read_stream(max_files_per_batch=2), table, options
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 1]
    assert collect_sorted_rows(table.read()) == [("RECTIFIER", "NOMINAL", 30.0)]


def test_batch_retry_after_post_write_failure_is_idempotent(
    landing, deliver, table, options
):
    def fail_after_write(batch):
        raise RuntimeError("power cut")

    deliver(Reading(1, at(1)), Reading(2, at(2)))
    with pytest.raises(StreamingQueryException, match="power cut"):
        maintain_device_activity(
            landing.read_stream(), table, options, after_write=fail_after_write
        ).awaitTermination()
    assert collect_sorted_rows(table.read()) == [("A", "NOMINAL", 2, at(2))]

    deliver(Reading(3, at(0)))
    written_batches = []
    maintain_device_activity(
        landing.read_stream(), table, options, after_write=written_batches.append
    ).awaitTermination()
    assert [batch.number for batch in written_batches] == [0, 1]
    assert collect_sorted_rows(table.read()) == [("A", "NOMINAL", 3, at(2))]


def test_query_with_trigger_interval_keeps_running(
    spark, landing, deliver, table, options
):
    query = maintain_running_average(
        landing.read_stream(), table, replace(options, interval="100 milliseconds")
    )
    try:
        for voltage, expected_average in [(10.0, 10.0), (20.0, 15.0)]:
            deliver(Reading(1, reading_1=voltage))
            # Wait twice: the first call can return on a trigger that listed files just before the append.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(table.read()) == [
                ("RECTIFIER", "NOMINAL", expected_average)
            ]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_display_matches_batch_result_with_only_displayed_rows_as_state(
    spark, landing, deliver, table, options
):
    plants_df = make_plants_df(
        spark, [(1, "hot", "GAS"), (1, "hot", "GAS"), (None, "D1"), (2, "D2", "WIND")]
    )
    for seed in range(3):
        deliver(*generate_messy_readings(200, seed))
        keep_display(
            landing.read_stream(), table, options, plants_df
        ).awaitTermination()
    assert_same_rows(
        select_window_metrics(table.read()),
        get_latest_windows(
            select_window_metrics(
                aggregate_plant_window_totals(landing.read(), plants_df)
            )
        ),
    )


@pytest.mark.parametrize("job", [keep_display, keep_plant_windows])
def test_restart_with_new_checkpoint_does_not_double_count(
    spark, landing, deliver, table, tmp_path, job
):
    deliver(Reading(1))
    for checkpoint in ("lost", "new"):
        options = StreamOptions(str(tmp_path / checkpoint))
        job(
            landing.read_stream(),
            table=table,
            options=options,
            plants=make_plants_df(spark, [(1, "A")]),
        ).awaitTermination()
    assert collect_sorted_rows(table.read().select("count")) == [(1,), (1,)]


def test_delivery_order_is_preserved_within_micro_batch(
    database, landing, deliver, tmp_path, options
):
    first_delivery_table = database.table("first")
    upsert_table = database.table("latest")
    deliver(Reading(1, at(9), reading_1=10.0), Reading(1, at(9), reading_1=10.0))
    deliver(Reading(1, at(0), reading_1=None))
    append_first_deliveries(
        landing.read_stream(), first_delivery_table, options
    ).awaitTermination()
    upsert_readings(
        landing.read_stream(), upsert_table, StreamOptions(str(tmp_path / "other"))
    ).awaitTermination()
    assert collect_sorted_rows(first_delivery_table.read()) == [
        (*Reading(1, at(9), reading_1=10.0), 1)
    ]
    assert collect_sorted_rows(upsert_table.read()) == [
        Reading(1, at(0), reading_1=None)
    ]


def test_rows_failing_quality_rules_are_counted_and_excluded_from_gold(
    spark, database, landing, deliver, options
):
    gold_table = database.table("gold")
    log_table = database.table("log")
    unchecked_readings = Reading(3, status="CORRUPTED"), Reading(4, status=None)
    deliver(
        Reading(1), Reading(2, reading_1=BAD_VALUE, reading_2=None), *unchecked_readings
    )
    append_quality_gold(
        landing.read_stream(), make_plants_df(spark, []), gold_table, log_table, options
    ).awaitTermination()
    assert collect_sorted_rows(gold_table.read().select("id", "plant_id")) == [
        (1, None)
    ]
    rule_counts = collect_sorted_rows(log_table.read().drop("micro_batch"))
    assert rule_counts == [
        ("all", 1, 1),
        ("reading1", 1, 1),
        ("reading2", 1, 1),
        ("reading3", 2, 0),
    ]


@pytest.fixture
def model(spark):
    """Return a model that predicts a fault when the voltage exceeds 100."""
    weights = [(1, "FAULT", "reading_1", 1.0), (1, "NOMINAL", "intercept", 100.0)]
    return LinearModel.from_weights(
        create_local_dataframe(spark, weights, MODEL_WEIGHT_SCHEMA), 1
    )


def power_cut():
    raise RuntimeError("power cut")


@pytest.mark.parametrize(
    "deliveries, expected",
    [
        (None, [[batch_no] for batch_no in [*range(1, 9), 1000]]),
        (3, [[1, 2, 3], [4, 5, 6], [7, 8, 1000]]),
    ],
)
def test_replay_splits_by_distinct_batch_numbers_ignoring_gaps(
    spark, landing, options, deliveries, expected
):
    feed_df = make_feed_df(spark, *[[Reading(1)]] * 8).union(
        make_feed_df(spark, [Reading(1)], first_batch=1000)
    )
    seen_batch_numbers = []

    def record_batch_numbers(batch_df, batch):
        seen_batch_numbers.append(sorted(row.batch_no for row in batch_df.collect()))

    for _ in landing.replay(feed_df, deliveries):
        for_each_batch(
            landing.read_stream(), record_batch_numbers, options
        ).awaitTermination()
    assert seen_batch_numbers == expected


def test_model_quality_is_recomputed_only_for_affected_windows(
    database, landing, deliver, options, model
):
    confusion_table = database.table("confusion")
    quality_table = database.table("quality")
    first_batch = [
        Reading(1, at(0)),
        Reading(2, at(MINUTES_PER_DAY)),
        Reading(3, at(MINUTES_PER_DAY + 9)),
    ]
    for rows in (first_batch, [Reading(4, at(MINUTES_PER_DAY), status="FAULT")]):
        deliver(*rows)
        maintain_model_quality(
            landing.read_stream(), model, confusion_table, quality_table, options
        ).awaitTermination()
    assert (
        quality_table.latest().rows_inserted,
        len(list_data_files(quality_table) & list_data_files(quality_table, 1)),
    ) == (1, 1)
    assert_same_rows(
        quality_table.read(),
        [
            (at(0), 1, 1, 1.0),
            (at(MINUTES_PER_DAY), 2, 1, 1 / 3),
            (at(MINUTES_PER_DAY + 5), 1, 1, 1.0),
        ],
    )


def test_late_predicted_faults_extend_and_merge_alerts_after_failure(
    database, landing, deliver, options, model
):
    scored_table = database.table("judged")
    alerts_table = database.table("alerts")

    def make_predicted_fault(reading_id, minute, **overrides):
        return Reading(reading_id, at(minute), reading_1=200.0)._replace(**overrides)

    def run_stream():
        maintain_fault_alerts(
            landing.read_stream(), model, scored_table, alerts_table, options
        ).awaitTermination()
        return collect_sorted_rows(alerts_table.read())

    non_alerting_readings = (
        Reading(5, at(2), status="FAULT"),
        make_predicted_fault(6, 2, reading_2=BAD_VALUE),
        make_predicted_fault(7, 2, device_id=None),
    )
    deliver(
        make_predicted_fault(1, -6, status="FAULT"),
        make_predicted_fault(1, -6, status="FAULT"),
        make_predicted_fault(2, -1),
        make_predicted_fault(3, 4.5),
        make_predicted_fault(4, 30),
        *non_alerting_readings
    )
    assert run_stream() == [
        ("A", at(-6), at(-1), 2, 1),
        ("A", at(4.5), at(4.5), 1, 0),
        ("A", at(30), at(30), 1, 0),
    ]

    deliver(
        make_predicted_fault(8, 2),
        make_predicted_fault(5, 27),
        make_predicted_fault(9, 35, status="FAULT"),
        make_predicted_fault(10, 2, device_id="B"),
    )
    scored_table.after_commit = power_cut
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream()
    assert run_stream() == [
        ("A", at(-6), at(4.5), 4, 1),
        ("A", at(30), at(35), 2, 1),
        ("B", at(2), at(2), 1, 0),
    ]


def test_late_reading_updates_interpolated_value_from_earlier_day(
    spark, database, landing, deliver, options
):
    plants_df = make_plants_df(spark, [(1, "A")])
    initial_readings = [
        Reading(1, at(0), reading_1=10.0),
        Reading(2, at(3 * MINUTES_PER_DAY), reading_1=BAD_VALUE),
        Reading(3, at(9 * MINUTES_PER_DAY)),
    ]
    initialize_cleaned_gold(
        database, make_readings_df(spark, initial_readings), plants_df
    )
    assert collect_sorted_rows(database.read(GOLD).select("id", "reading_1")) == [
        (1, 10.0),
        (2, 5.5),
        (3, 1.0),
    ]
    deliver(Reading(4, at(6 * MINUTES_PER_DAY), status="CORRUPTED", reading_1=30.0))
    maintain_cleaned_gold(
        landing.read_stream(), database, plants_df, options
    ).awaitTermination()
    assert collect_sorted_rows(database.read(GOLD).select("id", "reading_1")) == [
        (1, 10.0),
        (2, 20.0),
        (3, 1.0),
    ]


def test_cleaned_gold_matches_batch_result_after_micro_batch_retry(
    spark, database, landing, deliver, options
):
    plants_df = make_plants_df(
        spark, [(1, "hot"), (1, "hot"), (2, "D1", "WIND"), (None, "D2"), (3, "7G007T")]
    )
    initial_readings = [
        *spread_over_days(generate_messy_readings(150, seed=1), 12),
        Reading(-1, device_id="7G007TTTTT", reading_1=BAD_VALUE),
    ]
    incoming_readings = [
        *spread_over_days(generate_messy_readings(30, seed=2, first_id=130), 12),
        Reading(-2, device_id="7G007TTTTT"),
    ]
    initialize_cleaned_gold(
        database, make_readings_df(spark, initial_readings), plants_df
    )
    deliver(*incoming_readings)
    database.table(SILVER).after_commit = power_cut
    with pytest.raises(StreamingQueryException, match="power cut"):
        maintain_cleaned_gold(
            landing.read_stream(), database, plants_df, options
        ).awaitTermination()
    maintain_cleaned_gold(
        landing.read_stream(), database, plants_df, options
    ).awaitTermination()

    expected_silver_df = drop_corrupted_and_fix_device_ids(
        apply_interpolations(
            make_readings_df(
                spark,
                {row.id: row for row in initial_readings + incoming_readings}.values(),
            )
        )
    )
    assert_same_rows(database.read(SILVER), expected_silver_df)
    assert_same_rows(
        database.read(GOLD).drop("id"), gold_rows(expected_silver_df, plants_df)
    )
    assert_same_rows(
        database.read(GOLD_COUNTS), gold_counts(expected_silver_df, plants_df)
    )


def test_updating_old_interpolation_does_not_rewrite_valid_rows_from_same_day(
    spark, database, landing, deliver, options
):
    plants_df = make_plants_df(spark, [(1, "A"), (2, "B")])
    initial_readings = [
        Reading(1, at(0), reading_1=10.0),
        Reading(2, at(1), reading_1=BAD_VALUE),
    ]
    initial_readings += [
        row._replace(id=row.id + 2, device_id="B") for row in initial_readings
    ]
    initialize_cleaned_gold(
        database, make_readings_df(spark, initial_readings), plants_df
    )

    def get_valid_row_files():
        valid_dfs = (
            database.read(table_name).filter("id IN (1, 3)")
            for table_name in (SILVER, GOLD)
        )
        return [
            collect_sorted_rows(df.select("id", "_metadata.file_path"))
            for df in valid_dfs
        ]

    files_before = get_valid_row_files()
    for row in [
        Reading(5, at(5 * MINUTES_PER_DAY), reading_1=30.0),
        Reading(6, at(5 * MINUTES_PER_DAY), device_id="B", reading_1=50.0),
    ]:
        deliver(row)
        maintain_cleaned_gold(
            landing.read_stream(), database, plants_df, options
        ).awaitTermination()

    assert get_valid_row_files() == files_before
    expected = [(1, 10.0), (2, 20.0), (3, 10.0), (4, 30.0), (5, 30.0), (6, 50.0)]
    assert (
        collect_sorted_rows(database.read(GOLD).select("id", "reading_1")) == expected
    )
    assert database.table(GOLD).latest().row_count == 6
