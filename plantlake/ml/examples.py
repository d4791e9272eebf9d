"""Labelled examples, time-based train/test splits and feature sets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from plantlake.operators.slicing import is_in_top_n, split_at_rank
from plantlake.operators.splits import TIME_ORDER, TRAIN_SHARE, rows_in_share
from plantlake.schemas import LAGGED_MEAN_COLUMNS, SENSOR_COLUMNS, STATUS

CATEGORICAL_FEATURES = ("device_type", "device_id")
BASE_FEATURES = (*CATEGORICAL_FEATURES, *SENSOR_COLUMNS)
EXTENDED_FEATURES = (*BASE_FEATURES, *LAGGED_MEAN_COLUMNS)

# Default limit on the number of distinct status labels in a model.
MAX_LABELS = 256


class HighCardinalityError(ValueError):
    """Raised when a column expected to have low cardinality, such as the label, has too many distinct values."""


@dataclass(frozen=True)
class TrainTestSplit:
    """A chronological train/test split, with its source table and version."""

    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    source_table: str | None = None
    source_version: int | None = None


def get_numeric_features(features: Sequence[str]) -> list[str]:
    """Return the numeric features, preserving their order."""
    return [name for name in features if name not in CATEGORICAL_FEATURES]


def get_categorical_features(features: Sequence[str]) -> list[str]:
    """Return the categorical features, preserving their order."""
    return [name for name in features if name in CATEGORICAL_FEATURES]


def filter_complete_examples(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any status, sensor or lagged mean column present in the schema."""
    required_cols = [
        name
        for name in (STATUS, *SENSOR_COLUMNS, *LAGGED_MEAN_COLUMNS)
        if name in rows.columns
    ]
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))


def _split_at_count(
    examples: DataFrame, count: int, total: int
) -> tuple[DataFrame, DataFrame]:
    """Split into exactly the earliest ``count`` examples and the rest. Only feeds can contain duplicate rows."""
    if "batch_no" in examples.columns:
        return split_at_rank(examples, [*TIME_ORDER, "batch_no"], count, total)
    is_train = is_in_top_n(examples, TIME_ORDER, count, total)
    return examples.filter(is_train), examples.filter(~is_train)


def split_examples(
    rows: DataFrame, train_fraction: float = TRAIN_SHARE
) -> TrainTestSplit:
    """Split the complete examples chronologically, so that all test data follows the training data."""
    examples = filter_complete_examples(rows)
    total = examples.count()
    train_rows = rows_in_share(total, train_fraction)
    return TrainTestSplit(
        *_split_at_count(examples, train_rows, total), train_rows, total - train_rows
    )


def limit_train_rows(split: TrainTestSplit, max_rows: int) -> TrainTestSplit:
    """Limit the training set to its earliest ``max_rows`` rows, leaving the test set unchanged."""
    if max_rows >= split.train_rows:
        return split
    return replace(
        split,
        train=_split_at_count(split.train, max_rows, split.train_rows)[0],
        train_rows=max_rows,
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver. If it exceeds ``limit`` rows, raise without collecting the rest."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise HighCardinalityError(f"found more than {limit} {description}")
    return collected
