"""Linear status models, which score rows with built-in expressions alone."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from plantlake.functions.sql import array_of, double_literal, quoted, text_literal
from plantlake.ml.encoding import ENCODING_SCHEMA
from plantlake.ml.examples import (
    CATEGORICAL_FEATURES,
    BASE_FEATURES,
    MAX_LABELS,
    collect_bounded,
    get_numeric_features,
)
from plantlake.ml.model import StatusModel
from plantlake.operators.tuning import coalesce_if_small
from plantlake.schemas import SENSOR_COLUMNS
from plantlake.sources.literal import create_local_dataframe

INTERCEPT = "intercept"


@dataclass(frozen=True, eq=False)
class LinearModel(StatusModel):
    """Each label scores a weighted sum of the features. The top score wins, and a tie goes to the first label.

    ``coefficients`` holds, per label, the intercept and then a weight per numeric feature. The codes
    of a category value are its weights.
    """

    coefficients: Sequence[Sequence[float]]

    @classmethod
    def from_weights(
        cls, weights: DataFrame, version: int | None, max_labels: int = MAX_LABELS
    ) -> "LinearModel":
        """The model stored as rows of ``model_version, class_label, feature_name, weight``.

        Known features are ``intercept``, the three readings, ``device_type=V`` and ``device_id=V``.
        Any other name counts as a feature that is always 0. More than ``max_labels`` labels are refused.
        """
        own = coalesce_if_small(weights).filter(col("model_version") == lit(version))
        dense = array_of(
            f"sum(IF(feature_name = '{name}', weight, 0))"
            for name in (INTERCEPT, *SENSOR_COLUMNS)
        )
        per_label = sorted(
            collect_bounded(
                own.groupBy("class_label").agg(expr(dense)), max_labels, "labels"
            )
        )
        labels = [label for label, _ in per_label]
        if not labels:
            return cls(
                [],
                BASE_FEATURES,
                create_local_dataframe(weights.sparkSession, [], ENCODING_SCHEMA),
                [],
            )
        codes = array_of(
            f"sum(IF(class_label = {text_literal(label)}, weight, 0))"
            for label in labels
        )
        encodings = (
            own.filter(
                " OR ".join(
                    f"startswith(feature_name, '{column}=')"
                    for column in CATEGORICAL_FEATURES
                )
            )
            .groupBy("feature_name")
            .agg(
                expr("split(feature_name, '=', 2) AS parts"), expr(f"{codes} AS codes")
            )
            .selectExpr(
                "get(parts, 0) AS column_name", "get(parts, 1) AS value", "codes"
            )
        )
        return cls(
            labels, BASE_FEATURES, encodings, [values for _, values in per_label]
        )

    def weights(self) -> DataFrame:
        """The model as rows of ``class_label, feature_name, weight``."""
        names = [INTERCEPT, *get_numeric_features(self.features)]
        dense = [
            (label, *pair)
            for label, values in zip(self.labels, self.coefficients)
            for pair in zip(names, values)
        ]
        schema = "class_label string, feature_name string, weight double"
        indicators = self.encodings.selectExpr(
            "concat(column_name, '=', value) AS feature_name",
            "posexplode(codes) AS (label_no, weight)",
        ).selectExpr(
            f"get({self._label_array()}, label_no) AS class_label",
            "feature_name",
            "weight",
        )
        return create_local_dataframe(self.encodings.sparkSession, dense, schema).union(
            indicators
        )

    def predict_with_score(self, rows: DataFrame) -> DataFrame:
        """Add the ``prediction`` and the ``score`` with which it won."""
        coded, codes = self.with_category_codes(rows)
        top_score = expr(f"array_max({self._scores(codes)}) AS score")
        return coded.select(
            *rows.columns, self.prediction(codes).alias("prediction"), top_score
        )

    def _label_array(self) -> str:
        return f"CAST({array_of(map(text_literal, self.labels))} AS array<string>)"

    def _scores(self, codes: Sequence[str]) -> str:
        def score(label_no: int) -> str:
            intercept, *slopes = map(double_literal, self.coefficients[label_no])
            numeric = [
                f"{slope} * {quoted(name)}"
                for slope, name in zip(slopes, get_numeric_features(self.features))
            ]
            return " + ".join(
                [
                    intercept,
                    *numeric,
                    *(f"nvl(get({code}, {label_no}), 0D)" for code in codes),
                ]
            )

        return f"CAST({array_of(map(score, range(len(self.labels))))} AS array<double>)"

    def prediction_sql(self, codes: Sequence[str], helper_name: str = "") -> str:
        scores = self._scores(codes)
        return f"get({self._label_array()}, int(array_position({scores}, array_max({scores}))) - 1)"

    def prediction(self, codes: Sequence[str]) -> Column:
        return expr(self.prediction_sql(codes))

    def parameters(self) -> dict[str, Any]:
        return {"coefficients": self.coefficients}
