"""Test queries on small synthetic inputs against hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from plantlake.operators.plants import gold_counts
from plantlake.plans.batch import (
    GOLD_COUNTS,
    SILVER,
    write_valid_readings,
    update_gold_counts,
)
from plantlake.queries import (
    cleaning,
    explore,
    features,
    gold,
    ingest,
    registry,
    scoring,
    streams,
    tables,
)
from plantlake.sources.inputs import get_input_path
from tests.odd_tables import make_input_table
from tests.support import (
    BAD_VALUE,
    MINUTES_PER_DAY,
    START,
    Reading,
    assert_same_rows,
    at,
    get_input_dir,
    make_plants_df,
    make_readings_df,
    collect_sorted_rows,
)

MARCH_3 = date(2025, 3, 3)
MARCH_4 = date(2025, 3, 4)

# Version 1 always predicts NOMINAL. Version 2 (production) predicts FAULT above 100 volts. Version 3 always predicts FAULT.
MODELS = {
    "model_versions": [
        (1, None, "Archived", START),
        (2, None, "Production", START),
        (3, None, "Staging", START),
    ],
    "model_weights": [
        (1, "NOMINAL", "intercept", 1.0),
        (2, "NOMINAL", "intercept", 100.0),
        (2, "FAULT", "reading_1", 1.0),
        (3, "FAULT", "intercept", 1.0),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes row lists as input tables, runs a query and collects its rows in order."""

    def run_query(query, **input_tables):
        for table_name, rows in input_tables.items():
            pq.write_table(
                make_input_table(table_name, rows),
                get_input_path(str(tmp_path), table_name),
            )
        return list(map(tuple, query(spark, str(tmp_path)).collect()))

    return run_query


def make_feed_rows(*batches):
    return [
        (*row, batch_no)
        for batch_no, rows in enumerate(batches, start=1)
        for row in rows
    ]


def register(device_ids):
    return [(1, device_id, None, None, None) for device_id in device_ids]


def make_model_run(
    run_id, experiment_id, start_minute, score, params=None, model="ridge"
):
    return (
        run_id,
        experiment_id,
        None,
        None,
        at(start_minute),
        model,
        params,
        score,
        None,
    )


RUNS = [
    *(
        make_model_run("a", 1, 0, 0.9),
        make_model_run("b", 1, 5, 0.9),
        make_model_run("c", 1, 5, 0.9),
        make_model_run("d", 1, 9, 0.5),
    ),
    *(
        make_model_run("e", 1, 9, None),
        make_model_run("f", 2, 0, 0.6),
        make_model_run("g", 3, 0, None),
    ),
]


def test_good_runs_break_ties_by_latest_start_then_smallest_id(run):
    ranks = sorted(row[:3] for row in run(registry.good_runs, model_runs=RUNS))
    assert ranks == [("a", 1, 3), ("b", 1, 1), ("c", 1, 2), ("f", 2, 1)]


def test_best_and_worst_runs_ignore_null_scores(run):
    expected = [(1, 4, "b", 0.9, "d", 0.5), (2, 1, "f", 0.6, "f", 0.6)]
    assert sorted(run(registry.best_and_worst_runs, model_runs=RUNS)) == expected


def test_parameter_parsing_preserves_literals_and_requires_valid_json_object(run):
    invalid_params = [None, "", "7", '[{"a": 1}]', '{"a": 1} x', '{"a": 1},{"a": 1}']
    invalid_params += ["{'a': 1}", '{"a": 01}', '{"a": 1, "b": NaN}']
    runs = [
        make_model_run(
            "a",
            1,
            0,
            0.5,
            '{"a": 1, "nested": {"a": 2}, "list": ["x", ":1"], "none": null}',
        ),
        make_model_run("b", 1, 1, 0.7, ' { "a" :1 , "a": 9, "b":1.0e-1 }\n'),
        make_model_run(
            "c",
            2,
            2,
            0.7,
            '{"a": "1", "b": 0.10, "c\\"": "\\u00e9: {\\"x\\": 1}", "": true}',
        ),
        make_model_run("d", 2, 3, None, '{"a": 1, "b": ""}'),
        make_model_run("e", 2, 3, 0.1, '{"a": 1.0}', model=None),
        *(
            make_model_run(f"broken {i}", 3, 0, 1.0, params)
            for i, params in enumerate(invalid_params)
        ),
    ]
    expected = [
        ("ridge", "a", "1", 4, 3, 1.9 / 3, 0.7, "c"),
        ("ridge", "b", "1.0e-1", 1, 1, 0.7, 0.7, "b"),
        ("ridge", "b", "0.10", 1, 1, 0.7, 0.7, "c"),
        ("ridge", "b", "", 1, 0, None, None, None),
        ("ridge", 'c"', 'é: {"x": 1}', 1, 1, 0.7, 0.7, "c"),
        ("ridge", "", "true", 1, 1, 0.7, 0.7, "c"),
        (None, "a", "1.0", 1, 1, 0.1, 0.1, "e"),
    ]
    assert_same_rows(run(registry.run_parameter_scores, model_runs=runs), expected)


def test_bronze_overview_distinguishes_valid_partially_valid_and_invalid_rows(run):
    rows = [
        Reading(1),
        Reading(2, at(9), "T", "B", "X", BAD_VALUE),
        Reading(3, None, None, None, None, None, None, None),
    ]
    assert run(explore.bronze_overview, historical_readings=rows) == [
        (2, at(0), at(9), 3, 1, 2, 1)
    ]


def test_resent_readings_match_on_all_columns_except_id(run):
    rows = [
        Reading(5),
        Reading(3),
        Reading(9),
        Reading(1, reading_3=4.0),
        Reading(7, None),
        Reading(8, None),
    ]
    assert run(explore.resent_readings, historical_readings=rows) == [
        (3, 3, *Reading(3)[1:])
    ]


def test_status_counts_sort_descending_and_device_counts_ascending(run):
    names = ["B", "A", None, "B", None, "B"]
    rows = [Reading(i, device_id=name, status=name) for i, name in enumerate(names)]
    assert run(explore.status_counts, historical_readings=rows) == [
        ("B", 3),
        (None, 2),
        ("A", 1),
    ]
    assert run(explore.device_counts) == [("A", 1), (None, 2), ("B", 3)]


def test_running_averages_are_sorted_by_device_type(run):
    first_batch = [Reading(1, device_type="T"), Reading(2, device_type="R")]
    feed = make_feed_rows(
        first_batch,
        [Reading(3, at(0), "T", reading_1=5.0)],
        [Reading(4, device_type=None)],
    )
    expected = [(None, "NOMINAL", 1.0), ("R", "NOMINAL", 1.0), ("T", "NOMINAL", 3.0)]
    assert run(streams.stream_running_average, current_readings=feed) == expected


def test_feed_delay_is_measured_against_earlier_batches_only(run):
    minutes_by_batch = [[0, 30], [60, 29.5, 19], [None], [58]]
    feed = make_feed_rows(
        *(
            [Reading(1, minute if minute is None else at(minute)) for minute in batch]
            for batch in minutes_by_batch
        )
    )
    assert sorted(run(explore.feed_delays, current_readings=feed)) == [
        (0, 3),
        (1, 1),
        (2, 1),
        (11, 1),
    ]


def test_about_five_percent_of_sample_feed_is_over_ten_minutes_late(spark):
    counts_by_delay = dict(
        explore.feed_delays(spark, get_input_dir("sf0.01")).collect()
    )
    late_count = sum(
        count for delay_minutes, count in counts_by_delay.items() if delay_minutes > 10
    )
    assert late_count / sum(counts_by_delay.values()) == pytest.approx(0.05, abs=0.01)


def test_missing_periods_ignore_gap_caused_by_clock_reset(run):
    history = [
        *(Reading(i, at(0)) for i in range(10)),
        Reading(10, at(5 * 60 + 1)),
        Reading(11, at(-60 * MINUTES_PER_DAY)),
    ]
    actual = run(
        cleaning.missing_periods,
        historical_readings=history,
        backfill_readings=[Reading(12, at(90))],
    )
    assert sorted(actual) == [("after", at(120), at(300)), ("before", at(60), at(300))]


def test_sample_backfill_fills_both_history_gaps(spark):
    expected_gaps = [
        ("before", at(7 * MINUTES_PER_DAY), at(8 * MINUTES_PER_DAY)),
        ("before", at(9 * MINUTES_PER_DAY), at(9 * MINUTES_PER_DAY + 6 * 60)),
    ]
    assert (
        collect_sorted_rows(cleaning.missing_periods(spark, get_input_dir("sf0.01")))
        == expected_gaps
    )


def test_daily_counts_reflect_timestamps_updated_by_backfill(run):
    backfill = [
        Reading(1, at(MINUTES_PER_DAY)),
        Reading(1, at(MINUTES_PER_DAY)),
        Reading(3, None),
        Reading(4, at(0)),
        Reading(4, at(1)),
    ]
    history = [Reading(1), Reading(2)]
    actual = run(
        cleaning.backfill_daily_counts,
        historical_readings=history,
        backfill_readings=backfill,
    )
    assert_same_rows(actual, [(MARCH_3, 2, 2, 1), (MARCH_4, 0, 2, 1), (None, 0, 1, 1)])


def test_valid_readings_are_written_to_silver(spark, database):
    rows = [
        Reading(1),
        Reading(2, reading_2=BAD_VALUE),
        Reading(3, reading_3=None),
        Reading(4, status="CORRUPTED"),
    ]
    rule_counts = collect_sorted_rows(
        write_valid_readings(database, make_readings_df(spark, rows))
    )
    assert rule_counts == [
        ("all", 1, 2),
        ("reading1", 3, 0),
        ("reading2", 2, 1),
        ("reading3", 2, 1),
    ]
    assert collect_sorted_rows(database.read(SILVER)) == rows[:1]


def test_mapping_audit_reports_unmapped_duplicated_and_inactive_devices(run):
    rows = [
        Reading(i, device_id=device_id)
        for i, device_id in enumerate(["fine", "lost", None, "twice", "twice"])
    ]
    plants = register(["fine", "twice", "twice", "spare", None])
    expected = [("lost", "no_plant", 1, 0, 0), (None, "no_plant", 1, 0, 0)]
    expected += [("twice", "multiplied", 2, 2, 4), ("spare", "no_readings", 0, 1, 0)]
    assert_same_rows(
        run(gold.plant_mapping_audit, historical_readings=rows, dim_plant=plants),
        expected,
    )


def test_daily_health_counts_repaired_readings_once_per_dimension_row(run):
    history = [
        Reading(1, at(1), reading_1=10.0),
        Reading(2, at(2), status="FAULT", reading_1=BAD_VALUE),
        Reading(3, at(3), status="CORRUPTED", reading_1=30.0),
        Reading(4, at(1), device_id="B", status=None, reading_1=5.0),
    ]
    backfill = [Reading(5, at(MINUTES_PER_DAY))]
    plants = register("ABB")
    actual = run(
        gold.plant_daily_health,
        historical_readings=history,
        backfill_readings=backfill,
        dim_plant=plants,
    )
    assert sorted(actual) == [
        (1, MARCH_3, 4, 2, 1, (10 + 20 + 5 + 5) / 4),
        (1, MARCH_4, 1, 1, 0, 1.0),
    ]


def test_backfill_updates_gold_counts_in_query_and_stored_table(spark, database, run):
    history = [
        Reading(1),
        Reading(2),
        Reading(3, status="STANDBY"),
        Reading(4, status="FAULT"),
    ]
    backfill = [
        Reading(1, status=None),
        Reading(3, status="CORRUPTED"),
        Reading(5, status=None),
    ]
    plants = register("A")
    query = gold.gold_counts_after_backfill
    changed_counts = run(
        query, historical_readings=history, backfill_readings=backfill, dim_plant=plants
    )
    assert_same_rows(
        [row[3:] for row in changed_counts],
        [("NOMINAL", 2, 1), ("STANDBY", 1, 0), (None, 0, 2)],
    )

    database.store(
        GOLD_COUNTS,
        gold_counts(make_readings_df(spark, history), make_plants_df(spark, plants)),
    )
    update_gold_counts(
        database,
        make_readings_df(spark, history),
        make_readings_df(spark, backfill),
        make_plants_df(spark, plants),
    )
    assert [row[3:] for row in collect_sorted_rows(database.read(GOLD_COUNTS))] == [
        ("FAULT", 1),
        ("NOMINAL", 1),
        (None, 2),
    ]


def test_preview_returns_all_rows_of_small_view(run):
    rows = [Reading(1), Reading(2, device_id="B")]
    actual = run(
        gold.gold_view_preview,
        historical_readings=rows,
        dim_plant=[(7, "A", "GAS", None, None)],
    )
    assert actual == [(7, "A", "GAS", "RECTIFIER", "NOMINAL", START, 1.0, 2.0, 3.0)]


def test_constraint_is_rejected_until_violating_rows_are_quarantined(run):
    history = [
        Reading(1),
        Reading(2, reading_1=BAD_VALUE, reading_3=BAD_VALUE),
        Reading(3, reading_3=None),
    ]
    assert run(
        tables.constrain_existing_table,
        historical_readings=history,
        backfill_readings=history,
    ) == [
        (1, "reading_1_check", 1, False, 3, 0, 0),
        (2, "reading_1_check", 0, True, 2, 1, 1),
        (3, "reading_2_check", 0, True, 2, 1, 2),
        (4, "reading_2_check", 0, True, 2, 1, 2),
        (5, "reading_3_check", 1, False, 2, 1, 2),
        (6, "reading_3_check", 0, True, 1, 2, 3),
        (7, None, 2, False, 1, 2, 3),
    ]


def test_replay_returns_all_rows_below_max_id_of_first_batch(run):
    feed = make_feed_rows(
        [Reading(2), Reading(5)], [Reading(2), Reading(4), Reading(5), Reading(9)]
    )
    assert sorted(run(ingest.id_range_replay, current_readings=feed)) == [
        Reading(2),
        Reading(2),
        Reading(4),
    ]


def test_label_encoding_orders_labels_by_code_point(run):
    rows = [
        Reading(i, status=status) for i, status in enumerate(["b", "Z", None, "É", "Z"])
    ]
    actual = run(features.label_encoding, historical_readings=rows)
    assert sorted(actual) == [(0, 1, "b"), (1, 0, "Z"), (3, 2, "É"), (4, 0, "Z")]


def test_first_and_production_models_disagree_above_100_volts(run):
    rows = [
        Reading(1),
        Reading(2, reading_1=200.0),
        Reading(3, reading_1=200.0, reading_2=None),
    ]
    assert run(scoring.model_disagreements, historical_readings=rows, **MODELS) == [
        (2, "NOMINAL", "NOMINAL", "FAULT")
    ]


def test_predicted_status_counts_device_once_per_plant_using_latest_valid_reading(run):
    first_batch = [
        Reading(1, at(5), reading_1=200.0),
        Reading(2, at(9), reading_2=BAD_VALUE),
        Reading(3, device_id="B"),
    ]
    feed = make_feed_rows(first_batch, [Reading(4, at(1)), Reading(5, device_id="C")])
    plants = register("AAB")
    actual = run(
        scoring.predicted_status_by_plant,
        current_readings=feed,
        dim_plant=plants,
        **MODELS,
    )
    assert_same_rows(actual, [(1, "FAULT", 1), (1, "NOMINAL", 1), (None, "NOMINAL", 1)])


def test_late_reading_updates_model_quality_for_its_window(run):
    first_batch = [Reading(1, at(1)), Reading(2, at(5)), Reading(3, at(5), status=None)]
    feed = make_feed_rows(first_batch, [Reading(4, at(4), status="FAULT")])
    actual = run(scoring.stream_model_quality, current_readings=feed, **MODELS)
    assert_same_rows(actual, [(at(0), 2, 1, 1 / 3), (at(5), 1, 1, 1.0)])
