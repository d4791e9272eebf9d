"""Tests for training, saving and applying status models on small synthetic datasets."""

import random
from dataclasses import replace

import numpy as np
import pytest
from plantlake.ml.encoding import Vocabulary
from plantlake.ml.examples import CATEGORICAL_FEATURES, limit_train_rows, split_examples
from plantlake.ml.linear import LinearModel
from plantlake.schemas import MODEL_WEIGHT_SCHEMA
from plantlake.sources.literal import create_local_dataframe
from tests.support import (
    Reading,
    at,
    make_feed_df,
    physical_plan,
    make_readings_df,
    collect_sorted_rows,
)

EDGE_CASE_ROWS = [
    Reading(-1, device_type=None, device_id=None),
    Reading(-2, device_id="new"),
    Reading(-3, reading_2=None),
]


def generate_labelled_readings(count, seed):
    """Generate readings labelled FAULT at both ends of the voltage range, except for one device that is always OFF."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        device_id = rng.choice(["A", "B", "it's off", None])
        voltage = rng.uniform(0, 100)
        status = (
            "OFF"
            if device_id == "it's off"
            else "NOMINAL" if 25 < voltage < 75 else "FAULT"
        )
        rows.append(
            Reading(
                i,
                at(i),
                rng.choice(["R", "T", None]),
                device_id,
                status,
                voltage,
                rng.random(),
            )
        )
    return rows


def collect_predictions(predictions_df):
    return dict(predictions_df.select("id", "prediction").collect())


@pytest.fixture(scope="module")
def train(spark):
    return make_readings_df(spark, generate_labelled_readings(1500, seed=1))


@pytest.fixture(scope="module")
def linear(spark):
    weights = [
        (1, "FAULT", "intercept", 1.0),
        (1, "NOMINAL", "reading_1", 1.0),
        (1, "NOMINAL", "device_id=a=b", 0.5),
        (1, "OFF", "device_type=T", 50.0),
        (1, "OFF", "colour=red", 99.0),
        (2, "OTHER", "intercept", 99.0),
    ]
    return LinearModel.from_weights(
        create_local_dataframe(spark, weights, MODEL_WEIGHT_SCHEMA), version=1
    )


def test_stored_linear_model_breaks_ties_by_label_and_ignores_unknown_features(
    spark, linear
):
    rows = [
        Reading(1),
        Reading(2, device_id="a=b"),
        Reading(3, device_type="T"),
        Reading(4, reading_3=None),
    ]
    assert collect_predictions(linear.predict(make_readings_df(spark, rows))) == {
        1: "FAULT",
        2: "NOMINAL",
        3: "OFF",
        4: None,
    }


def test_sql_scoring_is_salted_when_encodings_cannot_be_broadcast(
    spark, linear, no_broadcast
):
    readings_df = make_readings_df(
        spark, generate_labelled_readings(100, seed=4) + EDGE_CASE_ROWS
    )
    linear.register("status_of", readings_df.schema)
    sql_predictions_df = spark.sql(
        "SELECT id, status_of(*) AS prediction FROM {rows}", rows=readings_df
    )
    assert "_salt" in physical_plan(sql_predictions_df)
    assert collect_predictions(sql_predictions_df) == collect_predictions(
        linear.predict(readings_df)
    )


def test_split_drops_incomplete_examples_and_holds_out_latest(spark):
    complete_rows = [Reading(i, at(-i)) for i in range(9)]
    split = split_examples(
        make_readings_df(
            spark,
            [*complete_rows, Reading(10, status=None), Reading(11, reading_1=None)],
        )
    )
    assert (split.train_rows, split.test_rows) == (7, 2)
    assert (collect_sorted_rows(split.train), collect_sorted_rows(split.test)) == (
        complete_rows[2:],
        complete_rows[:2],
    )


def test_train_split_is_exactly_80_percent_with_duplicates_at_boundary(spark):
    split = split_examples(make_feed_df(spark, [Reading(1), *[Reading(2)] * 4]))
    assert (
        collect_sorted_rows(split.train.select("id")),
        collect_sorted_rows(split.test.select("id")),
    ) == ([(1,), *[(2,)] * 3], [(2,)])
    assert collect_sorted_rows(limit_train_rows(split, 2).train.select("id")) == [
        (1,),
        (2,),
    ]
    assert limit_train_rows(split, 9).train_rows == 4


def test_one_hot_encoding_ignores_null_and_unseen_categories(spark):
    train_rows = [Reading(1, device_id="a"), Reading(2, device_id="B")]
    vocabulary = Vocabulary.learn(
        make_readings_df(spark, train_rows), CATEGORICAL_FEATURES
    )
    encoded_df = vocabulary.one_hot(
        make_readings_df(spark, [train_rows[0], *EDGE_CASE_ROWS[:2]])
    )
    assert collect_sorted_rows(encoded_df.select("id", "width", "hot_positions")) == [
        (-2, 3, [0]),
        (-1, 3, []),
        (1, 3, [0, 2]),
    ]
