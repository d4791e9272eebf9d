"""Test queries with no SQL equivalent: models by exact solutions and held-out accuracy, estimates by error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from plantlake.queries import explore, features, gold, scoring, streams, tables
from plantlake.schemas import SENSOR_COLUMNS, STATUS
from tests.exact_models import Split
from tests.support import (
    BAD_VALUE,
    assert_matches_sql,
    parametrize_queries,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def split(data_dir):
    return Split.of(data_dir)


@pytest.fixture
def by_id(result):
    return result.to_pandas().set_index("id", verify_integrity=True)


@pytest.fixture
def sql(data_dir):
    return lambda statement: run_sql(data_dir, statement).to_pandas()


@parametrize_queries(tables.seeded_trial_channels)
def test_trial_channels_are_uniform_independent_and_deterministic(
    spark, query, result, data_dir
):
    assert_matches_sql(
        result.drop_columns(["reading_4", "reading_5"]),
        data_dir,
        "FROM historical_readings",
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        query(spark, data_dir).toArrow()
    )
    result_pdf = result.to_pandas().assign(
        everything=True, day=lambda pdf: pdf.reading_time.dt.date
    )
    assert (
        result_pdf.reading_4.between(0, 1 / 8, "left").all()
        and result_pdf.reading_5.between(0, 1 / 9, "left").all()
    )
    assert result_pdf.reading_4.is_unique and result_pdf.reading_5.is_unique
    result_pdf["cell"] = 4 * (result_pdf.reading_4 * 32).astype(int) + (
        result_pdf.reading_5 * 36
    ).astype(int)
    for column in ("everything", "day", STATUS):
        for _, bin_ids in result_pdf.groupby(column, dropna=False).cell:
            assert (
                abs(np.bincount(bin_ids, minlength=16) - len(bin_ids) / 16).max()
                <= 1.5 * math.sqrt(len(bin_ids)) + 3
            )


@parametrize_queries(scoring.retrain_loop)
def test_retraining_replaces_underperforming_model_with_better_version(
    result, data_dir
):
    first_round, second_round = collect_sorted_rows(result)
    (expected_check,) = collect_sorted_rows(
        run_sql(data_dir, scoring.RETRAIN_CHECK_SQL)
    )
    ((max_version,),) = collect_sorted_rows(
        run_sql(data_dir, "SELECT max(model_version) FROM model_versions")
    )
    _, rows_scored, baseline_score, needs_retraining = expected_check
    assert needs_retraining
    assert first_round == pytest.approx((1, *expected_check))
    assert second_round[:3] == (2, max_version + 1, rows_scored)
    assert second_round[3] > baseline_score


@parametrize_queries(scoring.challenger_scores)
def test_challenger_scores_match_individually_scored_models(result, data_dir, sql):
    score_queries = [
        scoring.weighted_f1_sql(
            scoring.scored_sql("FROM current_readings", str(version)),
            f"{version}::BIGINT",
        )
        for version in sql(
            "FROM model_versions WHERE model_stage <> 'Archived'"
        ).model_version
    ]
    assert_matches_sql(
        result,
        data_dir,
        f"SELECT * RENAME (part AS model_version) FROM ({' UNION ALL '.join(score_queries)})",
    )


@parametrize_queries(streams.stream_watermarked_windows)
def test_finalized_window_counts_are_between_on_time_and_total_counts(result, data_dir):
    bounds = run_sql(
        data_dir,
        f"""
        WITH feed AS (
            SELECT *, (reading_time + INTERVAL 10 MINUTE < max(reading_time) OVER lower_batches) IS TRUE AS late
            FROM current_readings WHERE reading_time IS NOT NULL
            WINDOW lower_batches AS (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        SELECT date_trunc('minute', reading_time) + to_minutes(ahead) AS window_end, device_type, {STATUS},
               count(device_type) FILTER (NOT late), count(device_type), avg(reading_1), bool_or(late), bool_and(late)
        FROM feed, (VALUES (1), (2)) windows(ahead)
        WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(reading_time) FROM feed) GROUP BY ALL
        """,
    )
    emitted_windows = {row[1:4]: row[4:] for row in collect_sorted_rows(result)}
    assert len(emitted_windows) == result.num_rows > 0
    for (
        *group_key,
        on_time_count,
        total_count,
        overall_average,
        any_late,
        all_late,
    ) in collect_sorted_rows(bounds):
        if all_late and tuple(group_key) not in emitted_windows:
            continue
        count, average = emitted_windows.pop(tuple(group_key))
        assert on_time_count <= count <= total_count
        assert any_late or average == pytest.approx(overall_average)
    assert emitted_windows == {}


@parametrize_queries(explore.bronze_sample)
def test_bronze_sample_contains_about_five_percent_per_device_and_status(
    result, data_dir
):
    bronze = run_sql(data_dir, "FROM historical_readings")
    assert (
        len(set(collect_sorted_rows(result)) & set(collect_sorted_rows(bronze)))
        == result.num_rows
    )
    bronze_pdf = bronze.to_pandas().assign(
        kept=lambda pdf: pdf.id.isin(result["id"].to_pylist()), everything=True
    )
    for column in ("everything", "device_id", STATUS):
        for _, is_sampled in bronze_pdf.groupby(column, dropna=False).kept:
            assert (
                abs(is_sampled.sum() - 0.05 * len(is_sampled))
                <= 6 * math.sqrt(0.05 * 0.95 * len(is_sampled)) + 3
            )


@parametrize_queries(explore.spot_check_sample)
def test_spot_check_returns_at_most_ten_distinct_readings(result, data_dir):
    bronze_rows = set(
        collect_sorted_rows(run_sql(data_dir, "FROM historical_readings"))
    )
    assert len(set(collect_sorted_rows(result)) & bronze_rows) == result.num_rows <= 10
    assert result.num_rows > 0 or 0.999 ** len(bronze_rows) > 1e-9


@parametrize_queries(gold.gold_view_preview)
def test_preview_returns_100_joined_rows(result, data_dir):
    view_sql = f"SELECT {', '.join(result.column_names)} FROM historical_readings JOIN dim_plant USING (device_id)"
    assert result.num_rows == 100
    assert set(collect_sorted_rows(result)) <= set(
        collect_sorted_rows(run_sql(data_dir, view_sql))
    )


@parametrize_queries(explore.reading_quantile_drift)
def test_percentiles_are_observed_values_within_one_percent_rank_error(result, sql):
    def get_valid_values_by_group(table_name):
        unpivoted_pdf = (
            sql(f"FROM {table_name}")
            .fillna({"device_type": "unknown"})
            .melt("device_type", SENSOR_COLUMNS)
            .dropna()
        )
        return dict(
            list(
                unpivoted_pdf[unpivoted_pdf.value != BAD_VALUE]
                .groupby(["device_type", "variable"])
                .value
            )
        )

    history = get_valid_values_by_group("historical_readings")
    current = get_valid_values_by_group("current_readings")
    assert result.num_rows == 3 * len(history.keys() & current.keys())
    for (
        device_type,
        sensor_column,
        percentile,
        history_value,
        current_value,
        drift,
    ) in collect_sorted_rows(result):
        group_key = device_type or "unknown", sensor_column
        assert drift == current_value - history_value
        for values, estimate in [
            (history[group_key], history_value),
            (current[group_key], current_value),
        ]:
            assert (values == estimate).any()
            assert (
                (values < estimate).mean() - 0.01
                <= percentile / 100
                <= (values <= estimate).mean() + 0.01
            )


@parametrize_queries(features.time_split_cutoff_approx)
def test_approximate_cutoff_is_within_tolerance_and_split_counts_are_exact(result, sql):
    timestamps = sql("FROM historical_readings").reading_time.dropna()
    ((cutoff, *counts),) = collect_sorted_rows(result)
    assert counts == [
        (timestamps <= cutoff).sum(),
        (timestamps > cutoff).sum(),
        len(timestamps),
    ]
    assert (
        (timestamps < cutoff).mean() - 0.001
        <= 0.8
        <= (timestamps <= cutoff).mean() + 0.001
    )
