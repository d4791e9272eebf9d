"""Model registry that tracks status model versions and their lifecycle stages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plantlake.functions.sql import text_literal
from plantlake.functions.times import utc_now
from plantlake.ml.linear import LinearModel
from plantlake.ml.model import StatusModel
from plantlake.operators.tuning import coalesce_if_small
from plantlake.schemas import MODEL_VERSION_SCHEMA, MODEL_WEIGHT_SCHEMA
from plantlake.session import run_concurrently
from plantlake.sources.literal import create_local_dataframe
from plantlake.tables.changes import replace_rows, update
from plantlake.tables.database import Database

UNSTAGED, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)

_PRODUCTION_VERSION = f"max(IF(model_stage = '{PRODUCTION}', model_version, NULL))"
_CANDIDATE_VERSION = (
    f"IF(max_by(model_stage, model_version) = '{STAGING}', max(model_version), NULL)"
)
_PROMOTION_SCHEMA = "promotion_no bigint, model_version bigint, replaced_version bigint"


def production_version(versions: DataFrame) -> int | None:
    """Return the highest version in the Production stage, or None if there is none."""
    return coalesce_if_small(versions).selectExpr(_PRODUCTION_VERSION).collect()[0][0]


def _validate_stage(stage: str) -> str:
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES}")
    return stage
