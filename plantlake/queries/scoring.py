"""Batch, SQL and streaming scoring with the registry's production model, and model evaluation."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from plantlake.ml.linear import LinearModel
from plantlake.ml.metrics import (
    class_report,
    confusion_counts,
    confusion_per_model,
    disagreements,
    weighted_f1,
)
from plantlake.ml.model import with_predictions
from plantlake.ml.registry import ARCHIVED, ModelRegistry, production_version
from plantlake.operators.plants import count_devices_per_plant
from plantlake.plans.analytics import LABELED
from plantlake.plans.deployment import MODEL_FUNCTION
from plantlake.plans.monitoring import (
    assess,
    check_and_retrain,
    current_device_states,
    performance_log,
)
from plantlake.queries.streams import (
    ONE_DELIVERY_PER_BATCH,
    STREAM_DEDUPLICATE_SQL,
    replay_feed,
)
from plantlake.schemas import FEED_SCHEMA, SENSOR_COLUMNS, STATUS
from plantlake.session import run_concurrently
from plantlake.sources.inputs import load
from plantlake.sources.literal import create_local_dataframe
from plantlake.sources.scratch import new_scratch_path
from plantlake.streaming.alerts import maintain_fault_alerts
from plantlake.streaming.runner import StreamOptions
from plantlake.streaming.scoring import (
    append_predictions,
    maintain_model_quality,
    read_predictions,
)
from plantlake.tables.database import Database

# Maximum number of models scored in one pass over the readings. More would make the query plan too large to compile.
VERSIONS_PER_PASS = 16

_LABEL = f"{STATUS} AS label"


def _load_production_model(
    spark: SparkSession, data_dir: str
) -> tuple[int | None, LinearModel]:
    version = production_version(load(spark, data_dir, "model_versions"))
    return version, LinearModel.from_weights(
        load(spark, data_dir, "model_weights"), version
    )


PRODUCTION_VERSION_SQL = (
    "(SELECT max(model_version) FROM model_versions WHERE model_stage = 'Production')"
)


def scored_sql(readings: str, version: str = PRODUCTION_VERSION_SQL) -> str:
    """Build SQL that adds a stored linear model's ``prediction`` to each row of the ``readings`` query."""
    feature_values = {
        "'intercept'": "1",
        **{f"'{column}'": column for column in SENSOR_COLUMNS},
        **{f"'{column}=' || {column}": "1" for column in ("device_type", "device_id")},
    }
    score_expr = " + ".join(
        f"coalesce(c.weights[{feature}], 0) * {value}"
        for feature, value in feature_values.items()
    )
    return f"""
        WITH classes AS (SELECT class_label AS label, map(list(feature_name), list(weight)) AS weights
                         FROM model_weights WHERE model_version = {version} GROUP BY class_label)
        SELECT r.*, IF(reading_1 + reading_2 + reading_3 IS NULL, NULL,
                       list_min([struct_pack(loss := -({score_expr}), label := c.label) FOR c IN model]).label) AS prediction
        FROM ({readings}) r, (SELECT list(classes) AS model FROM classes)
    """


def _class_counts_sql(scored_query: str, group_expr: str = "0") -> str:
    return f"""
        SELECT part, label, count(*) FILTER (is_truth) AS support, count(*) FILTER (NOT is_truth) AS predicted,
               count(*) FILTER (is_truth AND device_operational_status = prediction) AS correct
        FROM (SELECT *, {group_expr} AS part, unnest([device_operational_status, prediction]) AS label,
                     unnest([true, false]) AS is_truth
              FROM ({scored_query}) WHERE device_operational_status IS NOT NULL AND prediction IS NOT NULL)
        WHERE part IS NOT NULL GROUP BY ALL
    """


def weighted_f1_sql(scored_query: str, group_expr: str = "0") -> str:
    """Build SQL that computes weighted F1 over ``scored_query``, grouped by ``group_expr``."""
    return f"""
        SELECT part, sum(support)::BIGINT AS rows_scored, sum(correct)::BIGINT AS correct_rows,
               sum(support * 2 * correct / (support + predicted)) / sum(support) AS score
        FROM ({_class_counts_sql(scored_query, group_expr)}) GROUP BY part
    """


SCORED_HISTORY_SQL = scored_sql("FROM historical_readings")
SCORED_FEED_SQL = scored_sql("FROM current_readings")


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the production model's version and prediction to every historical reading."""
    version, model = _load_production_model(spark, data_dir)
    readings_df = load(spark, data_dir, "historical_readings")
    return model.predict(
        readings_df.withColumn("model_version", lit(version).cast("bigint"))
    )


SCORE_BATCH_SQL = f"""
    SELECT * EXCLUDE (prediction), {PRODUCTION_VERSION_SQL} AS model_version, prediction FROM ({SCORED_HISTORY_SQL})
"""


def sql_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the production model through a SQL function and a view, and count readings by label and prediction."""
    _, model = _load_production_model(spark, data_dir)
    readings_df = load(spark, data_dir, "historical_readings")
    readings_df.createOrReplaceTempView("readings_to_score")
    model.register(MODEL_FUNCTION, readings_df.schema)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW status_predictions AS
        SELECT {_LABEL}, {MODEL_FUNCTION}(*) AS prediction FROM readings_to_score
    """)
    return spark.sql(
        "SELECT label, prediction, count(*) AS count FROM status_predictions GROUP BY label, prediction"
    )


SQL_CONFUSION_COUNTS_SQL = f"SELECT {_LABEL}, prediction, count(*) AS count FROM ({SCORED_HISTORY_SQL}) GROUP BY ALL"


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's per-class precision, recall, F1 and support, with macro and weighted averages."""
    _, model = _load_production_model(spark, data_dir)
    scored_df = model.predict(load(spark, data_dir, "historical_readings"))
    return class_report(confusion_counts(scored_df)).drop("predicted", "correct")


CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS (
        SELECT label, IF(predicted = 0, 0, correct / predicted) AS precision_score,
               IF(support = 0, 0, correct / support) AS recall_score,
               2 * correct / (support + predicted) AS f1_score, support
        FROM ({_class_counts_sql(SCORED_HISTORY_SQL)}))
    SELECT 'class' AS row_kind, * FROM classes
    UNION ALL
    SELECT 'macro_avg', NULL, avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
    UNION ALL
    SELECT 'weighted_avg', NULL, weighted_avg(precision_score, support), weighted_avg(recall_score, support),
           weighted_avg(f1_score, support), sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
"""


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for which the first registered model and the production model predict different classes."""

    def load_first_model() -> LinearModel:
        version = (
            load(spark, data_dir, "model_versions")
            .selectExpr("min(model_version)")
            .collect()[0][0]
        )
        return LinearModel.from_weights(load(spark, data_dir, "model_weights"), version)

    first_model, (_, production_model) = run_concurrently(
        spark, [load_first_model, lambda: _load_production_model(spark, data_dir)]
    )
    models = {
        "prediction_first": first_model,
        "prediction_production": production_model,
    }
    scored_df = with_predictions(load(spark, data_dir, "historical_readings"), models)
    return disagreements(scored_df, *models).selectExpr("id", _LABEL, *models)


MODEL_DISAGREEMENTS_SQL = f"""
    SELECT id, a.{_LABEL}, a.prediction AS prediction_first, b.prediction AS prediction_production
    FROM ({scored_sql("FROM historical_readings", "(SELECT min(model_version) FROM model_versions)")}) a
    JOIN ({SCORED_HISTORY_SQL}) b USING (id) WHERE a.prediction <> b.prediction
"""


def challenger_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted F1 on the current readings for each non-archived model version, to compare serving candidates."""
    active_versions_df = (
        load(spark, data_dir, "model_versions")
        .filter(col("model_stage") != ARCHIVED)
        .select("model_version")
    )
    versions = [version for (version,) in active_versions_df.collect()]
    weights_df = load(spark, data_dir, "model_weights")

    def evaluate_versions(version_chunk: Sequence[int]) -> DataFrame:
        loaded_models = run_concurrently(
            spark,
            [
                partial(LinearModel.from_weights, weights_df, version)
                for version in version_chunk
            ],
        )
        models = dict(zip(map(str, version_chunk), loaded_models))
        confusion_df = confusion_per_model(
            load(spark, data_dir, "current_readings"), models, "model_version"
        )
        return weighted_f1(confusion_df, ["model_version"]).withColumn(
            "model_version", expr("bigint(model_version)")
        )

    score_dfs = [
        evaluate_versions(versions[i : i + VERSIONS_PER_PASS])
        for i in range(0, len(versions), VERSIONS_PER_PASS)
    ]
    empty_df = create_local_dataframe(
        spark,
        [],
        "model_version bigint, rows_scored bigint, correct_rows bigint, score double",
    )
    return reduce(DataFrame.union, score_dfs, empty_df)


def retrain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the production model's weighted F1 on the current readings is below the retraining threshold."""
    version, model = _load_production_model(spark, data_dir)
    evaluation_df = assess(model, load(spark, data_dir, "current_readings"))
    return evaluation_df.select(lit(version).cast("bigint").alias("model_version"), "*")


RETRAIN_CHECK_SQL = f"""
    SELECT {PRODUCTION_VERSION_SQL} AS model_version, rows_scored, score, score < 0.7 AS need_retrain
    FROM ({weighted_f1_sql(SCORED_FEED_SQL)})
"""


def retrain_loop(spark: SparkSession, data_dir: str, passes: int = 2) -> DataFrame:
    """Run the monitoring job ``passes`` times on the current readings and a copy of the registry, and return its log."""
    database = Database.in_scratch_space(spark)
    versions_df = load(spark, data_dir, "model_versions")
    weights_df = load(spark, data_dir, "model_weights")
    run_concurrently(
        spark,
        [
            lambda: ModelRegistry(database).take_over(versions_df, weights_df),
            lambda: database.store(LABELED, load(spark, data_dir, "current_readings")),
        ],
    )
    for _ in range(passes):
        check_and_retrain(database, LABELED)
    return (
        performance_log(database)
        .drop("checked_at")
        .withColumnRenamed("check_no", "pass_no")
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live feed with the same production model that batch scoring uses."""
    _, model = _load_production_model(spark, data_dir)
    output_dir = new_scratch_path(spark, "predictions")
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: append_predictions(
            stream_df, model, output_dir, options
        ),
    )
    scored_df = read_predictions(spark, output_dir, FEED_SCHEMA)
    return scored_df.selectExpr(
        "id", "batch_no", "reading_time", "device_id", _LABEL, "prediction"
    )


STREAM_SCORE_SQL = f"SELECT id, batch_no, reading_time, device_id, {_LABEL}, prediction FROM ({SCORED_FEED_SQL})"


def stream_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's weighted F1 on the live feed per five-minute window to detect drift."""
    _, model = _load_production_model(spark, data_dir)
    confusion_table, quality_table = map(
        Database.in_scratch_space(spark).table, ("live_confusion", "model_quality")
    )
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: maintain_model_quality(
            stream_df, model, confusion_table, quality_table, options
        ),
    )
    return quality_table.read()


STREAM_MODEL_QUALITY_SQL = f"""
    SELECT part AS window_start, * EXCLUDE (part)
    FROM ({weighted_f1_sql(SCORED_FEED_SQL, "time_bucket(INTERVAL 5 MINUTE, reading_time)")})
"""


def stream_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed's predicted faults into per-device alerts, counting faults the reported status confirms."""
    _, model = _load_production_model(spark, data_dir)
    scored_table, alerts_table = map(
        Database.in_scratch_space(spark).table, ("judged_readings", "fault_alerts")
    )

    def start_alerts_query(
        stream_df: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        return maintain_fault_alerts(
            stream_df, model, scored_table, alerts_table, options
        )

    replay_feed(spark, data_dir, start_alerts_query, ONE_DELIVERY_PER_BATCH)
    return alerts_table.read()


STREAM_FAULT_ALERTS_SQL = f"""
    WITH hits AS (
        SELECT *, reading_time > lag(reading_time) OVER device + INTERVAL 5 MINUTE AS starts_anew
        FROM ({scored_sql(STREAM_DEDUPLICATE_SQL)})
        WHERE prediction = 'FAULT' AND device_id IS NOT NULL AND reading_time IS NOT NULL
              AND 999.99 NOT IN (reading_1, reading_2, reading_3)
        WINDOW device AS (PARTITION BY device_id ORDER BY reading_time))
    SELECT device_id, min(reading_time) AS alert_start, max(reading_time) AS alert_end, count(*) AS fault_readings,
           count(*) FILTER (device_operational_status = 'FAULT') AS confirmed_readings
    FROM (SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY device_id ORDER BY reading_time) AS n FROM hits)
    GROUP BY device_id, n
"""


def predicted_status_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices by plant and predicted status, using each device's latest valid reading."""
    _, model = _load_production_model(spark, data_dir)
    device_states_df = current_device_states(
        model, load(spark, data_dir, "current_readings")
    )
    return count_devices_per_plant(
        device_states_df, load(spark, data_dir, "dim_plant"), by="prediction"
    )


_LATEST_GOOD_READINGS_SQL = """
    SELECT DISTINCT ON (device_id) * FROM current_readings
    WHERE device_id IS NOT NULL AND reading_time IS NOT NULL AND 999.99 NOT IN (reading_1, reading_2, reading_3)
    ORDER BY device_id, reading_time DESC, id DESC, batch_no DESC
"""

PREDICTED_STATUS_BY_PLANT_SQL = f"""
    SELECT plant_id, prediction, count(DISTINCT device_id) AS devices
    FROM ({scored_sql(_LATEST_GOOD_READINGS_SQL)}) LEFT JOIN dim_plant USING (device_id) GROUP BY ALL
"""
