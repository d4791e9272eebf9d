"""Feature engineering queries: lagged features, time-based train/test splits and categorical encoding."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantlake.ml.encoding import Vocabulary
from plantlake.ml.examples import CATEGORICAL_FEATURES
from plantlake.operators.features import compute_window_means, with_lagged_means
from plantlake.operators.splits import (
    TRAIN_ROWS,
    TRAIN_SHARE,
    approximate_cutoff,
    rows_in_share,
    split_name,
)
from plantlake.plans.batch import prepare_backfill
from plantlake.plans.features import (
    FEATURES,
    build_training_data,
    start_feature_upkeep,
    update_features,
)
from plantlake.queries.cleaning import BACKFILL_MERGE_SQL
from plantlake.queries.streams import (
    ONE_DELIVERY_PER_BATCH,
    LATEST_DELIVERIES_SQL,
    replay_feed,
)
from plantlake.schemas import LAGGED_MEAN_COLUMNS, STATUS
from plantlake.session import run_concurrently
from plantlake.sources.inputs import load
from plantlake.streaming.features import maintain_features
from plantlake.tables.database import Database
from plantlake.tables.versioned import require_unique


def _window_means_sql(readings: str) -> str:
    return f"""
        SELECT device_id, time_bucket(INTERVAL 5 MINUTE, reading_time) AS window_start,
               window_start + INTERVAL 5 MINUTE AS window_end, avg(reading_1) AS mean_5m_reading_1,
               avg(reading_2) AS mean_5m_reading_2, avg(reading_3) AS mean_5m_reading_3
        FROM ({readings}) WHERE reading_time IS NOT NULL GROUP BY device_id, window_start
    """


def _lagged_means_sql(readings: str, columns: str) -> str:
    return f"""
        SELECT {columns}, mean_5m_reading_1, mean_5m_reading_2, mean_5m_reading_3
        FROM ({readings}) r ASOF JOIN ({_window_means_sql(readings)}) w
             ON r.device_id = w.device_id AND r.reading_time >= w.window_end
        WHERE r.reading_time IS NOT NULL
    """


def training_data_sql(readings: str) -> str:
    """Return SQL that builds the training table from the ``readings`` query."""
    return _lagged_means_sql(readings, "r.*") + " AND mean_5m_reading_1 IS NOT NULL"


def device_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's mean readings over five-minute tumbling windows."""
    return compute_window_means(load(spark, data_dir, "historical_readings"))


DEVICE_WINDOW_MEANS_SQL = _window_means_sql("FROM historical_readings")


def asof_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the means of its device's last completed five-minute window, avoiding data leakage."""
    return with_lagged_means(load(spark, data_dir, "historical_readings")).select(
        "id", "window_end", *LAGGED_MEAN_COLUMNS
    )


ASOF_WINDOW_FEATURES_SQL = _lagged_means_sql(
    "FROM historical_readings", "id, window_end"
)


def training_data_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lagged features keyed by reading ID and join them to the readings to build the training table."""
    return build_training_data(
        Database.in_scratch_space(spark), load(spark, data_dir, "historical_readings")
    ).read()


TRAINING_DATA_BUILD_SQL = training_data_sql("FROM historical_readings")


def feature_backfill_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored features for a backfill, including later readings whose previous window changed."""
    database = Database.in_scratch_space(spark)
    history = load(spark, data_dir, "historical_readings")
    _, backfill = run_concurrently(
        spark,
        [
            lambda: start_feature_upkeep(database, history),
            lambda: prepare_backfill(load(spark, data_dir, "backfill_readings")),
        ],
    )
    features = update_features(database, backfill.rows).read()
    require_unique(features, ["id"])
    return features.select("id", *LAGGED_MEAN_COLUMNS)


FEATURE_BACKFILL_UPDATE_SQL = _lagged_means_sql(BACKFILL_MERGE_SQL, "id")


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the live feed's lagged features so that the eight-feature model can score it."""
    database = Database.in_scratch_space(spark)
    replay_feed(
        spark,
        data_dir,
        lambda feed, options: maintain_features(feed, database, options),
        ONE_DELIVERY_PER_BATCH,
    )
    return database.read(FEATURES).select("id", *LAGGED_MEAN_COLUMNS)


STREAM_WINDOW_FEATURES_SQL = _lagged_means_sql(LATEST_DELIVERIES_SQL, "id")


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign readings to ``train`` or ``test`` under two chronological splits: at 250,000 rows and at 80% of rows."""
    readings = load(spark, data_dir, "historical_readings").select("id", "reading_time")
    total_rows = readings.count()
    train_sizes = {
        "split_by_count": TRAIN_ROWS,
        "split_by_share": rows_in_share(total_rows, TRAIN_SHARE),
    }
    splits = run_concurrently(
        spark,
        [
            partial(split_name, readings, size, total_rows)
            for size in train_sizes.values()
        ],
    )
    return readings.withColumns(dict(zip(train_sizes, splits)))


TIME_ORDERED_SPLIT_SQL = """
    SELECT id, reading_time, IF(row_number() OVER in_time <= 250000, 'train', 'test') AS split_by_count,
           IF(row_number() OVER in_time <= count(*) OVER () * 4 // 5, 'train', 'test') AS split_by_share
    FROM historical_readings WINDOW in_time AS (ORDER BY reading_time NULLS LAST, id)
"""


def time_split_cutoff_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff timestamp for an 80/20 train/test split, at low cost even on a very large history."""
    return approximate_cutoff(load(spark, data_dir, "historical_readings"))


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoding of device types and IDs on historical readings and apply it to current readings."""
    vocabulary = Vocabulary.learn(
        load(spark, data_dir, "historical_readings"), CATEGORICAL_FEATURES
    )
    encoded = vocabulary.one_hot(load(spark, data_dir, "current_readings"))
    return encoded.select("id", "batch_no", "width", "hot_positions")


ONE_HOT_ENCODING_SQL = """
    WITH positions AS (
        SELECT *, (row_number() OVER (ORDER BY kind, value) - 1)::INT AS position
        FROM (SELECT 1 AS kind, device_type AS value FROM historical_readings
              UNION SELECT 2, device_id FROM historical_readings)
        WHERE value IS NOT NULL)
    SELECT id, batch_no, (SELECT count(*) FROM positions)::INT AS width,
           [p FOR p IN [t.position, d.position] IF p IS NOT NULL] AS hot_positions
    FROM current_readings
    LEFT JOIN positions t ON t.kind = 1 AND t.value = device_type
    LEFT JOIN positions d ON d.kind = 2 AND d.value = device_id
"""


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the statuses in alphabetical order, then decode the indices back to statuses."""
    labelled = load(spark, data_dir, "historical_readings").filter(
        f"{STATUS} IS NOT NULL"
    )
    vocabulary = Vocabulary.learn(labelled, [STATUS])
    encoded = vocabulary.encode(labelled, STATUS, "label_index").select(
        "id", "label_index"
    )
    return vocabulary.decode(encoded, STATUS, "label_index", "decoded_label")


LABEL_ENCODING_SQL = """
    SELECT id, (dense_rank() OVER (ORDER BY device_operational_status) - 1)::INT AS label_index,
           device_operational_status AS decoded_label
    FROM historical_readings WHERE device_operational_status IS NOT NULL
"""
