"""Queries for comparing recorded training runs and promoting the best one."""

from pyspark.sql import DataFrame, SparkSession
from plantlake.ml.runs import (
    DEFAULT_METRIC,
    get_best_run_id,
    get_best_and_worst_runs,
    rank_runs,
    summarise_scores_by_param,
)
from plantlake.sources.inputs import load
from plantlake.tables.database import Database

_BEST_FIRST_SQL = "ORDER BY macro_avg__f1_score DESC, start_time DESC, run_id"
_WORST_FIRST_SQL = "ORDER BY macro_avg__f1_score, start_time DESC, run_id"


def good_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs above the macro F1 threshold, ranked within each experiment."""
    ranked_df = rank_runs(load(spark, data_dir, "model_runs"))
    return ranked_df.select(
        "run_id", "experiment_id", "run_rank", "model_name", DEFAULT_METRIC
    )


GOOD_RUNS_SQL = f"""
    SELECT run_id, experiment_id, row_number() OVER (PARTITION BY experiment_id {_BEST_FIRST_SQL}) AS run_rank,
           model_name, macro_avg__f1_score
    FROM model_runs WHERE macro_avg__f1_score > 0.5
"""


def best_and_worst_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best and worst run by macro F1, as candidates for the model registry."""
    return get_best_and_worst_runs(load(spark, data_dir, "model_runs"))


BEST_AND_WORST_RUNS_SQL = f"""
    SELECT experiment_id, count(*) AS scored_runs,
           first(run_id {_BEST_FIRST_SQL}) AS best_run_id, max(macro_avg__f1_score) AS best_score,
           first(run_id {_WORST_FIRST_SQL}) AS worst_run_id, min(macro_avg__f1_score) AS worst_score
    FROM model_runs WHERE macro_avg__f1_score IS NOT NULL GROUP BY experiment_id
"""


def run_parameter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise macro F1 by logged parameter and value to show which values performed best."""
    return summarise_scores_by_param(load(spark, data_dir, "model_runs"))


PROMOTE_BEST_RUN_SQL = f"""
    WITH best AS (SELECT run_id FROM model_runs WHERE macro_avg__f1_score IS NOT NULL {_BEST_FIRST_SQL} LIMIT 1),
         replaced AS (SELECT max(model_version) FROM model_versions, best WHERE model_stage = 'Production')
    SELECT model_version, run_id, IF(model_version = (FROM replaced), 'Archived', model_stage) AS model_stage
    FROM model_versions
    UNION ALL
    SELECT (SELECT coalesce(max(model_version), 0) + 1 FROM model_versions), run_id, 'Production' FROM best
"""
