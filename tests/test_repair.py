"""Test sentinel value repairs against hand-written cases and pure Python reference implementations."""

from collections import defaultdict
from statistics import mean

import pytest

from plantlake.operators.repair import (
    device_slicing,
    count_interpolation_risks,
    compute_interpolations,
    compute_nearest_good_repairs,
)
from tests.support import (
    BAD_VALUE,
    START,
    Reading,
    assert_same_rows,
    at,
    generate_messy_readings,
    make_readings_df,
    collect_sorted_rows,
)


def make_voltage_series(*voltages, device_id="A", first_id=0):
    return [
        Reading(first_id + i, at(i), device_id=device_id, reading_1=voltage)
        for i, voltage in enumerate(voltages)
    ]


def collect_voltages(repairs_df):
    return dict(repairs_df.select("id", "reading_1").collect())


def group_by_device(rows):
    rows_by_device = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row.reading_time is not None,
            row.reading_time or START,
            row.id,
        ),
    ):
        rows_by_device[row.device_id].append(row)
    return rows_by_device.values()


def test_interpolation_treats_missing_neighbour_as_zero(spark):
    rows = make_voltage_series(BAD_VALUE, 10.0, BAD_VALUE) + make_voltage_series(
        BAD_VALUE, device_id="alone", first_id=9
    )
    assert collect_voltages(compute_interpolations(make_readings_df(spark, rows))) == {
        0: 5.0,
        2: 5.0,
        9: 0.0,
    }


def test_interpolation_replaces_all_sensor_values_when_any_is_sentinel(spark):
    rows = [
        Reading(1, at(1)),
        Reading(2, at(2), reading_1=50.0, reading_2=BAD_VALUE),
        Reading(3, at(3), reading_3=None),
    ]
    assert collect_sorted_rows(
        compute_interpolations(make_readings_df(spark, rows))
    ) == [Reading(2, at(2), reading_3=None)]


def test_interpolation_audit_flags_middle_of_consecutive_sentinels_as_unrepaired(spark):
    (risks,) = count_interpolation_risks(
        make_readings_df(
            spark, make_voltage_series(BAD_VALUE, BAD_VALUE, BAD_VALUE, None)
        )
    ).collect()
    assert risks.asDict() == dict(
        device_id="A",
        bad_rows=3,
        at_edge=1,
        bad_neighbour=3,
        null_neighbour=1,
        still_bad=1,
    )


def test_nearest_good_repairs_skip_sentinel_and_null_neighbours(spark):
    rows = make_voltage_series(
        BAD_VALUE, 10.0, BAD_VALUE, None, BAD_VALUE, 20.0
    ) + make_voltage_series(BAD_VALUE, device_id="alone", first_id=9)
    assert collect_voltages(
        compute_nearest_good_repairs(make_readings_df(spark, rows))
    ) == {0: 10.0, 2: 15.0, 4: 15.0, 9: None}


def test_nearest_good_repairs_span_slices_with_no_valid_values(spark):
    readings_df = make_readings_df(
        spark, make_voltage_series(10.0, *[BAD_VALUE] * 60, 20.0)
    )
    repairs_df = compute_nearest_good_repairs(
        readings_df, slicing=device_slicing(readings_df, slices=8)
    )
    assert collect_voltages(repairs_df) == dict.fromkeys(range(1, 61), 15.0)


@pytest.mark.parametrize("slices", [1, 8, 128])
def test_interpolations_are_independent_of_slice_count(spark, slices):
    rows = generate_messy_readings(400, seed=slices)
    expected = []
    for device_rows in group_by_device(rows):
        padded_values = [(0.0,) * 3, *(row.values for row in device_rows), (0.0,) * 3]
        for previous_values, row, next_values in zip(
            padded_values, device_rows, padded_values[2:]
        ):
            if BAD_VALUE in row.values:
                expected.append(
                    (
                        *row[:5],
                        *(
                            None if None in pair else mean(pair)
                            for pair in zip(previous_values, next_values)
                        ),
                    )
                )

    readings_df = make_readings_df(spark, rows)
    assert_same_rows(
        compute_interpolations(
            readings_df, slicing=device_slicing(readings_df, slices)
        ),
        expected,
    )


@pytest.mark.parametrize("slices", [1, 8, 128])
def test_nearest_good_repairs_are_independent_of_slice_count(spark, slices):
    def has_device_and_time(row):
        return row.device_id is not None and row.reading_time is not None

    def take_first_valid(candidates, column_index):
        return [
            row.values[column_index]
            for row in candidates
            if has_device_and_time(row)
            and row.values[column_index] not in (None, BAD_VALUE)
        ][:1]

    def repair_value(device_rows, row_index, column_index):
        row = device_rows[row_index]
        if row.values[column_index] != BAD_VALUE:
            return row.values[column_index]
        neighbour_values = take_first_valid(
            reversed(device_rows[:row_index]), column_index
        ) + take_first_valid(device_rows[row_index + 1 :], column_index)
        return (
            mean(neighbour_values)
            if neighbour_values and has_device_and_time(row)
            else None
        )

    rows = generate_messy_readings(400, seed=slices)
    expected = [
        (
            *row[:5],
            *(
                repair_value(device_rows, row_index, column_index)
                for column_index in range(3)
            ),
        )
        for device_rows in group_by_device(rows)
        for row_index, row in enumerate(device_rows)
        if BAD_VALUE in row.values
    ]
    readings_df = make_readings_df(spark, rows)
    assert_same_rows(
        compute_nearest_good_repairs(
            readings_df, slicing=device_slicing(readings_df, slices)
        ),
        expected,
    )
