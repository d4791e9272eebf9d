"""Tests that episodes (runs of consecutive readings) do not depend on how each device's time series is sliced."""

from itertools import groupby

import pytest

from plantlake.operators.episodes import find_episodes
from plantlake.operators.repair import device_slicing
from tests.support import assert_same_rows, generate_messy_readings, make_readings_df


@pytest.mark.parametrize("slices", [1, 64])
def test_episodes_match_sequential_scan_per_device(spark, slices):
    rows = generate_messy_readings(400, seed=slices)
    valid_rows = [row for row in rows if row.device_id and row.reading_time]
    sorted_rows = sorted(
        valid_rows, key=lambda row: (row.device_id, row.reading_time, row.id)
    )
    runs = [
        list(run)
        for _, run in groupby(
            sorted_rows, lambda row: (row.device_id, row.reading_1 is not None)
        )
    ]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], []]):
        first, last = run[0], run[-1]
        if first.reading_1 is not None:
            ended_at = next(
                (
                    row.reading_time
                    for row in next_run
                    if row.device_id == first.device_id
                ),
                None,
            )
            expected.append(
                (
                    first.device_id,
                    first.id,
                    first.reading_time,
                    last.reading_time,
                    ended_at,
                )
            )

    readings_df = make_readings_df(spark, rows)
    assert_same_rows(
        find_episodes(
            readings_df, "reading_1 >= 0", device_slicing(readings_df, slices)
        ),
        expected,
    )
