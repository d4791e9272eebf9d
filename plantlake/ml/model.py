"""Base class for status models, with batch and streaming scoring and SQL function registration."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from plantlake.functions.sql import quoted
from plantlake.ml.encoding import get_category_encodings, with_target_encodings
from plantlake.ml.examples import get_categorical_features
from plantlake.operators.joins import UNIFORM_SALTS, register_lookup
from plantlake.operators.tuning import fits_broadcast


@dataclass(frozen=True, eq=False)
class StatusModel(ABC):
    """A classifier made up of a small set of parameters and a table of categorical encodings.

    The prediction is null for a row with a null numeric feature, and for all rows if the model has no labels.
    In the methods below, ``codes`` holds SQL expressions for a row's encodings, one per categorical feature.
    """

    labels: Sequence[str]
    features: Sequence[str]
    encodings: DataFrame

    @abstractmethod
    def prediction(self, codes: Sequence[str]) -> Column:
        """Return a column expression for the predicted label."""

    @abstractmethod
    def prediction_sql(self, codes: Sequence[str], helper_name: str) -> str:
        """Return a SQL expression for the predicted label. May register and use a function named ``helper_name``."""

    @abstractmethod
    def parameters(self) -> dict[str, Any]:
        """Return the subclass-specific fields as JSON-serialisable constructor arguments."""

    @cached_property
    def _codes_are_small(self) -> dict[str, bool]:
        """Whether each categorical feature's encodings can be broadcast. Cached, as the check may run a Spark job."""
        return {
            name: fits_broadcast(get_category_encodings(self.encodings, name))
            for name in get_categorical_features(self.features)
        }

    def with_category_codes(
        self, rows: DataFrame, stream_salts: int = UNIFORM_SALTS
    ) -> tuple[DataFrame, list[str]]:
        """Join the categorical encodings onto ``rows`` and return the result and the new column names."""
        code_cols = []
        for feature, can_broadcast in self._codes_are_small.items():
            rows, added_cols = with_target_encodings(
                rows,
                self.encodings,
                [feature],
                stream_salts=stream_salts,
                is_small=can_broadcast,
            )
            code_cols += added_cols
        return rows, code_cols

    def predict(
        self,
        rows: DataFrame,
        output_col: str = "prediction",
        stream_salts: int = UNIFORM_SALTS,
    ) -> DataFrame:
        """Add the predicted label to a batch or streaming DataFrame."""
        return with_predictions(rows, {output_col: self}, stream_salts)

    def register(
        self, name: str, row_schema: StructType, num_salts: int = UNIFORM_SALTS
    ) -> None:
        """Register the model as a temporary SQL function over rows of ``row_schema``, called as ``name(*)``."""
        spark = self.encodings.sparkSession
        columns = row_schema.names
        lookups = {
            f"_{column}": register_lookup(
                get_category_encodings(self.encodings, column),
                f"{name}_{column}",
                column,
                columns,
                num_salts,
            )
            for column in get_categorical_features(self.features)
        }
        row_params = [
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            for field in row_schema
        ]
        encoded_params = [
            *row_params,
            *(f"{param_name} array<double>" for param_name in lookups),
        ]
        arguments = [*map(quoted, row_schema.names), *lookups.values()]
        for function_name, parameters, body in [
            (
                f"{name}_coded",
                encoded_params,
                self.prediction_sql(list(lookups), f"{name}_helper"),
            ),
            (name, row_params, f"{name}_coded({', '.join(arguments)})"),
        ]:
            signature = f"{function_name}({', '.join(parameters)}) RETURNS string"
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def with_predictions(
    rows: DataFrame,
    models: Mapping[str, StatusModel],
    stream_salts: int = UNIFORM_SALTS,
) -> DataFrame:
    """Add one prediction column per model in a single pass. Models with the same encodings share their joins."""
    encoded = rows
    code_cols_by_id = {}
    predictions = []
    for output_col, model in models.items():
        if id(model.encodings) not in code_cols_by_id:
            encoded, code_cols_by_id[id(model.encodings)] = model.with_category_codes(
                encoded, stream_salts
            )
        predictions.append(
            model.prediction(code_cols_by_id[id(model.encodings)]).alias(output_col)
        )
    return encoded.select(*rows.columns, *predictions)
