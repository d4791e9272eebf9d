"""Rank and summarise training runs by a metric. Ties are broken by latest start time, then smallest run id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from plantlake.functions.parsing import extract_json_scalars
from plantlake.functions.sql import quoted
from plantlake.functions.times import epoch_micros
from plantlake.operators.ordering import with_row_number

DEFAULT_METRIC = "macro_avg__f1_score"
ACCEPTABLE_SCORE = 0.5


def _build_sort_keys(metric: str, best_first: bool = True) -> tuple[str, ...]:
    return (
        f"{'-' if best_first else '+'}{quoted(metric)}",
        f"-{epoch_micros('start_time')}",
        "run_id",
    )


def rank_runs(
    runs: DataFrame, metric: str = DEFAULT_METRIC, threshold: float = ACCEPTABLE_SCORE
) -> DataFrame:
    """Return the runs scoring above ``threshold``, with a 1-based ``run_rank`` within each experiment."""
    return with_row_number(
        runs.filter(col(metric) > threshold),
        ["experiment_id"],
        _build_sort_keys(metric),
        "run_rank",
    )


def get_best_and_worst_runs(runs: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Return each experiment's scored run count and the id and score of its best and worst runs."""

    def build_top_run_expr(sort_keys: tuple[str, ...]) -> str:
        return f"min_by(struct(run_id, {quoted(metric)} AS score), struct({', '.join(sort_keys)}))"

    return (
        runs.dropna(subset=metric)
        .groupBy("experiment_id")
        .agg(
            expr("count(1) AS scored_runs"),
            expr(f"{build_top_run_expr(_build_sort_keys(metric))} AS best"),
            expr(
                f"{build_top_run_expr(_build_sort_keys(metric, best_first=False))} AS worst"
            ),
        )
        .selectExpr(
            "experiment_id",
            "scored_runs",
            *(
                f"{prefix}.{field} AS {prefix}_{field}"
                for prefix in ("best", "worst")
                for field in ("run_id", "score")
            ),
        )
    )


def get_best_run_id(runs: DataFrame, metric: str = DEFAULT_METRIC) -> str | None:
    """Return the id of the best run across all experiments, or None if no run has a score."""
    best_run = (
        runs.dropna(subset=metric)
        .orderBy(*map(expr, _build_sort_keys(metric)))
        .select("run_id")
        .first()
    )
    return best_run.run_id if best_run else None


def summarise_scores_by_param(
    runs: DataFrame, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Return run counts, mean score and best run per model name, logged parameter and parameter value."""
    score = quoted(metric)
    return (
        runs.selectExpr(
            "*",
            f"inline({extract_json_scalars('run_params')}) AS (param_name, param_value)",
        )
        .groupBy("model_name", "param_name", "param_value")
        .agg(
            expr("count(1) AS runs"),
            expr(f"count({score}) AS scored_runs"),
            expr(f"avg({score}) AS mean_score"),
            expr(f"max({score}) AS best_score"),
            expr(
                f"min_by(run_id, IF({score} IS NULL, NULL, struct({', '.join(_build_sort_keys(metric))}))) AS best_run_id"
            ),
        )
    )
