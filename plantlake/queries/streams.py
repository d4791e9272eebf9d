"""Streaming jobs run on a replay of the live feed, and their batch counterparts.

The feed is delivered to a landing table incrementally. After each delivery the job resumes from its
checkpoint, processes the available data and stops, as it would under a scheduler.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantlake.operators.windows import (
    select_window_metrics,
    compute_cross_join_metrics,
    get_latest_windows,
    aggregate_window_totals,
)
from plantlake.plans.analytics import DASHBOARD
from plantlake.plans.batch import GOLD
from plantlake.queries.cleaning import silver_versions_sql, create_history_table
from plantlake.schemas import FEED_SCHEMA
from plantlake.sources.inputs import load
from plantlake.sources.parquet import read_parquet
from plantlake.sources.scratch import new_scratch_path
from plantlake.streaming.details import (
    append_first_deliveries,
    append_quality_gold,
    upsert_readings,
)
from plantlake.streaming.figures import (
    keep_display,
    keep_plant_windows,
    maintain_running_average,
    maintain_sliding_windows,
    publish_final_windows,
)
from plantlake.streaming.gold import maintain_cleaned_gold, initialize_cleaned_gold
from plantlake.streaming.landing import LandingTable
from plantlake.streaming.runner import StreamOptions, append_to_folder
from plantlake.tables.database import Database

# Jobs that don't depend on batch order receive the feed in a few deliveries; all others get one delivery per batch.
DEFAULT_DELIVERY_COUNT = 3
ONE_DELIVERY_PER_BATCH = None

StreamJob = Callable[[DataFrame, StreamOptions], StreamingQuery]


def create_replay_options(spark: SparkSession) -> StreamOptions:
    """Create stream options with a new checkpoint location and one state store partition per core."""
    return StreamOptions(
        new_scratch_path(spark, "checkpoint"),
        partitions=spark.sparkContext.defaultParallelism,
    )


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    deliveries: int | None = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay the current readings through a streaming job in ``deliveries`` increments, or batch by batch if None."""
    landing_table = LandingTable(spark, new_scratch_path(spark, "landing"), FEED_SCHEMA)
    options = create_replay_options(spark)
    for remaining in landing_table.replay(
        load(spark, data_dir, "current_readings"), deliveries
    ):
        job(
            landing_table.read_stream(), replace(options, publish_at_once=not remaining)
        ).awaitTermination()


def _windows_sql(readings: str, extra_group_cols: str = "") -> str:
    return f"""
        SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, {extra_group_cols} device_type,
               device_operational_status, count(device_type) AS count, avg(reading_1) AS average
        FROM (SELECT *, date_trunc('minute', reading_time) - to_minutes(unnest([0, 1])) AS window_start
              FROM {readings} WHERE reading_time IS NOT NULL)
        GROUP BY ALL
    """


_FIRST_PLANT_GROUPS_SQL = """
    ORDER BY window_start DESC, device_type NULLS FIRST, plant_id NULLS FIRST, plant_type NULLS FIRST,
             device_operational_status NULLS FIRST
    LIMIT 10
"""


def history_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's sliding-window metrics over all historical readings in one batch."""
    return select_window_metrics(
        aggregate_window_totals(load(spark, data_dir, "historical_readings"))
    )


HISTORY_SLIDING_WINDOWS_SQL = _windows_sql("historical_readings")


def all_plant_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the fleet-wide window metrics with the plants and return the first ten rows."""
    return compute_cross_join_metrics(
        load(spark, data_dir, "current_readings"), load(spark, data_dir, "dim_plant")
    )


ALL_PLANT_WINDOW_PAIRS_SQL = f"""
    SELECT window_start, window_end, plant_id, plant_type, device_type, device_operational_status,
           count * listings AS count, average
    FROM ({_windows_sql("current_readings")}),
         (SELECT plant_id, plant_type, count(*) AS listings FROM dim_plant GROUP BY ALL)
    {_FIRST_PLANT_GROUPS_SQL}
"""


def stream_append_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing table into a detail table through a SQL view, appending each row exactly once."""
    output_dir = new_scratch_path(spark, "details")

    def start_copy_query(
        stream_df: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        stream_df.createOrReplaceTempView("live_readings")
        return append_to_folder(
            spark.sql("SELECT * FROM live_readings"), output_dir, options
        )

    replay_feed(spark, data_dir, start_copy_query)
    return read_parquet(spark, [output_dir], FEED_SCHEMA)


STREAM_APPEND_COPY_SQL = "SELECT * FROM current_readings"


def stream_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running average voltage per device type and status over the entire feed."""
    table = Database.in_scratch_space(spark).table("running_average")
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: maintain_running_average(stream_df, table, options),
    )
    return table.read().orderBy("device_type")


STREAM_RUNNING_AVERAGE_SQL = """
    SELECT device_type, device_operational_status, avg(reading_1) AS average
    FROM current_readings GROUP BY ALL ORDER BY device_type NULLS FIRST
"""


def stream_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of fleet-wide sliding-window metrics, writing only the rows each micro-batch changes."""
    table = Database.in_scratch_space(spark).table("sliding_windows")
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: maintain_sliding_windows(stream_df, table, options),
    )
    return table.read()


STREAM_SLIDING_WINDOWS_SQL = _windows_sql("current_readings")


def stream_latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest rows of fleet-wide window metrics for a live dashboard."""
    table = Database.in_scratch_space(spark).table("latest_windows")
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: keep_display(stream_df, table, options),
    )
    return get_latest_windows(select_window_metrics(table.read()))


STREAM_LATEST_WINDOWS_SQL = f"""
    {STREAM_SLIDING_WINDOWS_SQL}
    ORDER BY window_start DESC, device_type NULLS FIRST, device_operational_status NULLS FIRST LIMIT 10
"""


def stream_plant_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of per-plant sliding-window metrics from the feed."""
    table = Database.in_scratch_space(spark).table("plant_windows")
    plants_df = load(spark, data_dir, "dim_plant")
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: keep_plant_windows(
            stream_df, plants_df, table, options
        ),
    )
    return select_window_metrics(table.read())


STREAM_PLANT_WINDOWS_SQL = _windows_sql(
    "current_readings JOIN dim_plant USING (device_id)", "plant_id, plant_type,"
)


def stream_plant_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dashboard table across restarts and return the ten latest rows of plant-level window metrics."""
    table = Database.in_scratch_space(spark).table(DASHBOARD)
    plants_df = load(spark, data_dir, "dim_plant")
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: keep_display(stream_df, table, options, plants_df),
    )
    return get_latest_windows(select_window_metrics(table.read()))


STREAM_PLANT_DASHBOARD_SQL = STREAM_PLANT_WINDOWS_SQL + _FIRST_PLANT_GROUPS_SQL


def stream_watermarked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each fleet-wide window once, after the watermark passes. Readings over ten minutes late may be dropped."""
    output_dir = new_scratch_path(spark, "final-windows")
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: publish_final_windows(
            stream_df, output_dir, options
        ),
        ONE_DELIVERY_PER_BATCH,
    )
    return read_parquet(
        spark,
        [output_dir],
        select_window_metrics(
            aggregate_window_totals(load(spark, data_dir, "current_readings"))
        ).schema,
    )


def stream_quality_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed by the quality rules, enrich it with plant attributes and append it to gold."""
    database = Database.in_scratch_space(spark)
    plants_df = load(spark, data_dir, "dim_plant")
    gold_table = database.table("live_gold")
    quality_log_table = database.table("quality_log")
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: append_quality_gold(
            stream_df.drop("batch_no"),
            plants_df,
            gold_table,
            quality_log_table,
            options,
        ),
    )
    return gold_table.read()


STREAM_QUALITY_ENRICH_SQL = """
    SELECT r.* EXCLUDE (batch_no), p.* EXCLUDE (device_id)
    FROM current_readings r LEFT JOIN dim_plant p ON r.device_id = p.device_id
    WHERE device_operational_status <> 'CORRUPTED' AND 999.99 NOT IN (reading_1, reading_2, reading_3)
"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by id, keeping the first delivery of each reading."""
    table = Database.in_scratch_space(spark).table("first_deliveries")
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: append_first_deliveries(stream_df, table, options),
        ONE_DELIVERY_PER_BATCH,
    )
    return table.read()


STREAM_DEDUPLICATE_SQL = (
    "SELECT DISTINCT ON (id) * FROM current_readings ORDER BY id, batch_no"
)

LATEST_DELIVERIES_SQL = "SELECT DISTINCT ON (id) * EXCLUDE (batch_no) FROM current_readings ORDER BY id, batch_no DESC"


def stream_upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into silver batch by batch, keeping the latest delivery of each reading."""
    silver_table = create_history_table(spark, data_dir)
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: upsert_readings(stream_df, silver_table, options),
        ONE_DELIVERY_PER_BATCH,
    )
    return silver_table.read()


STREAM_UPSERT_SILVER_SQL = f"""
    SELECT * FROM historical_readings WHERE id NOT IN (SELECT id FROM current_readings)
    UNION ALL SELECT * FROM ({LATEST_DELIVERIES_SQL})
"""


def stream_cleaned_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cleaned gold from the feed, recomputing repaired values when late or corrected readings arrive."""
    database = Database.in_scratch_space(spark)
    plants_df = load(spark, data_dir, "dim_plant")
    initialize_cleaned_gold(
        database, load(spark, data_dir, "historical_readings"), plants_df
    )
    replay_feed(
        spark,
        data_dir,
        lambda stream_df, options: maintain_cleaned_gold(
            stream_df, database, plants_df, options
        ),
        ONE_DELIVERY_PER_BATCH,
    )
    return database.read(GOLD)


STREAM_CLEANED_GOLD_SQL = f"""
    {silver_versions_sql(STREAM_UPSERT_SILVER_SQL)}
    SELECT id, plant_id, device_id, plant_type, device_type, device_operational_status, reading_time,
           reading_1, reading_2, reading_3
    FROM v4 JOIN dim_plant USING (device_id)
"""
