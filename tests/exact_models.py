"""In-memory reference datasets, ridge solutions and metrics for validating the distributed implementations."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from plantlake.queries.features import TRAINING_DATA_BUILD_SQL
from plantlake.schemas import LAGGED_MEAN_COLUMNS, SENSOR_COLUMNS, STATUS
from tests.support import run_sql


class Split(NamedTuple):
    """Training and test examples, indexed by id."""

    train: pd.DataFrame
    test: pd.DataFrame

    @classmethod
    def of(cls, data_dir: str) -> "Split":
        examples = (
            run_sql(data_dir, TRAINING_DATA_BUILD_SQL)
            .to_pandas()
            .dropna(subset=[STATUS, *SENSOR_COLUMNS, *LAGGED_MEAN_COLUMNS])
        )
        examples = examples.sort_values(["reading_time", "id"]).set_index("id")
        return cls(
            examples.iloc[: len(examples) * 4 // 5],
            examples.iloc[len(examples) * 4 // 5 :],
        )

    def commonest_label(self) -> str:
        return self.train[STATUS].mode()[0]

    def allowed_errors(self) -> float:
        """Return half the error count of a baseline that always predicts the majority training label."""
        return (self.test[STATUS] != self.commonest_label()).sum() / 2

    def assert_predicts_well(self, predictions: pd.Series) -> None:
        assert predictions.isin(self.train[STATUS]).all()
        assert (
            predictions[self.test.index] != self.test[STATUS]
        ).sum() <= self.allowed_errors()


def build_design_matrix(rows: pd.DataFrame, features: Sequence[str]) -> pd.DataFrame:
    """Select the features, one-hot encode the categorical ones and add an intercept column."""
    encoded_df = pd.get_dummies(
        rows[list(features)],
        prefix_sep="=",
        columns=["device_type", "device_id"],
        dtype=float,
    )
    return encoded_df.assign(intercept=1.0)


def assert_same_weights(rows: pd.DataFrame, expected_weights: pd.DataFrame) -> None:
    weights = rows.pivot(index="feature_name", columns="class_label", values="weight")
    pd.testing.assert_frame_equal(
        weights, expected_weights, check_like=True, check_names=False, atol=1e-6
    )


def compute_averaged_metrics(
    labels: pd.Series, predictions: pd.Series
) -> dict[str, float]:
    series_by_name = {
        "support": labels,
        "predicted": predictions,
        "correct": labels[labels == predictions],
    }
    counts = pd.DataFrame(
        {name: values.value_counts() for name, values in series_by_name.items()}
    ).fillna(0)
    per_label_metrics = {
        "precision": counts.correct / counts.predicted,
        "recall": counts.correct / counts.support,
        "f1_score": 2 * counts.correct / (counts.support + counts.predicted),
    }
    return {
        f"{average}__{metric}": np.average(values.fillna(0), weights=weights)
        for average, weights in [("macro_avg", None), ("weighted_avg", counts.support)]
        for metric, values in per_label_metrics.items()
    }
