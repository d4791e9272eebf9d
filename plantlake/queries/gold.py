"""Gold-layer queries: readings enriched with plant attributes, downstream reports and the jobs that write them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantlake.functions.readings import is_sentinel
from plantlake.functions.sql import text_literal
from plantlake.operators.plants import (
    diff_row_counts,
    aggregate_daily_health,
    sample_devices_with_gold_rows,
    gold_counts,
    build_gold_view,
    find_mapping_issues,
    join_plants_by_effective_date,
    join_plants,
)
from plantlake.operators.quality import filter_valid_readings
from plantlake.plans.analytics import (
    ANALYTICS_TABLES,
    AnalyticsInputs,
    build_analytics_database,
)
from plantlake.plans.batch import (
    GOLD,
    GOLD_COUNTS,
    PLANTS,
    apply_backfill,
    build_silver,
    cleanse_readings,
    prepare_backfill,
    publish_gold_view,
    restate_gold,
    run_batch_job,
    drop_corrupted_and_fix_device_ids,
    update_gold_counts,
)
from plantlake.queries.cleaning import (
    BACKFILL_MERGE_SQL,
    SILVER_CLEANSE_SQL,
    SILVER_VERSIONS_SQL,
)
from plantlake.queries.ingest import PLANT_DIMENSION_LOAD_SQL
from plantlake.queries.streams import STREAM_PLANT_DASHBOARD_SQL
from plantlake.queries.tables import CONSTRAINED_INSERT_SQL
from plantlake.schemas import PLANT_SCHEMA, SENSOR_COLUMNS, STATUS
from plantlake.session import run_concurrently
from plantlake.sources.csv import read_csv, restore_csv_files
from plantlake.sources.inputs import get_input_path, load
from plantlake.sources.literal import create_local_dataframe
from plantlake.sources.scratch import new_scratch_path
from plantlake.tables.database import Database

CLEANED_VIEW = "gold_readings"
RAW_VIEW = "raw_gold_readings"
PREVIEW_ROWS = 100


def _gold_sql(readings: str) -> str:
    return f"""
        SELECT plant_id, device_id, plant_type, device_type, device_operational_status, reading_time,
               reading_1, reading_2, reading_3
        FROM ({readings}) JOIN dim_plant USING (device_id)
    """


def _gold_counts_sql(readings: str) -> str:
    return f"""
        SELECT plant_id, plant_type, device_type, device_operational_status, count(*) AS count
        FROM ({readings}) r JOIN dim_plant p ON p.device_id = IF(r.device_id = '7G007TTTTT', '7G007T', r.device_id)
        WHERE device_operational_status IS DISTINCT FROM 'CORRUPTED' GROUP BY ALL
    """


def _build_batch_database(spark: SparkSession, data_dir: str) -> Database:
    database = Database.in_scratch_space(spark)
    input_paths = [
        get_input_path(data_dir, name)
        for name in ("historical_readings", "backfill_readings", "dim_plant")
    ]
    run_batch_job(spark, *input_paths, output=database.location)
    return database


def batch_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job end to end, from raw readings and backfill to cleaned readings joined to their plants."""
    return _build_batch_database(spark, data_dir).read(GOLD)


BATCH_BRONZE_TO_GOLD_SQL = _gold_sql(SILVER_CLEANSE_SQL)


def gold_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned reading counts by plant, device type and status, and register the underlying rows as a temp view.

    Interpolation does not affect the grouping keys, so the counts skip it. The view applies it lazily when queried.
    """
    history = load(spark, data_dir, "historical_readings")
    backfill = load(spark, data_dir, "backfill_readings")
    plants = load(spark, data_dir, "dim_plant")
    database = Database.in_scratch_space(spark)
    counts_table, _ = run_concurrently(
        spark,
        [
            lambda: database.store(
                GOLD_COUNTS,
                gold_counts(
                    drop_corrupted_and_fix_device_ids(
                        apply_backfill(history, backfill)
                    ),
                    plants,
                ),
            ),
            lambda: build_gold_view(
                cleanse_readings(history, backfill), plants
            ).createOrReplaceTempView(CLEANED_VIEW),
        ],
    )
    return counts_table.read()


GOLD_STATUS_COUNTS_SQL = _gold_counts_sql(BACKFILL_MERGE_SQL)


def gold_view_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a temp view of raw readings joined to their plants and return up to 100 of its rows.

    A bare ``LIMIT`` would shuffle both tables first, so the query filters on a few devices known to have enough rows.
    """
    readings = load(spark, data_dir, "historical_readings")
    plants = load(spark, data_dir, "dim_plant")
    build_gold_view(readings, plants).createOrReplaceTempView(RAW_VIEW)
    device_ids = sample_devices_with_gold_rows(readings, plants, PREVIEW_ROWS)
    device_filter = (
        f"device_id IN ({', '.join(map(text_literal, device_ids))})"
        if device_ids
        else "true"
    )
    return spark.sql(
        f"SELECT * FROM {RAW_VIEW} WHERE {device_filter} LIMIT {PREVIEW_ROWS}"
    )


def gold_view_sensor_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the cleaned gold view with SQL for each sensor's range per plant, device type and status."""
    database = Database.in_scratch_space(spark)
    database.store(PLANTS, load(spark, data_dir, "dim_plant"))
    build_silver(
        database,
        load(spark, data_dir, "historical_readings"),
        load(spark, data_dir, "backfill_readings"),
    )
    return spark.sql(f"""
        SELECT plant_id, device_type, {STATUS}, reading_name, count(*) AS row_count, count(value) AS filled_values,
               count_if({is_sentinel("value")}) AS bad_values,
               min(value) AS minimum, avg(value) AS average, max(value) AS maximum
        FROM {publish_gold_view(database)} UNPIVOT INCLUDE NULLS (value FOR reading_name IN ({", ".join(SENSOR_COLUMNS)}))
        GROUP BY ALL
    """)


GOLD_VIEW_SENSOR_RANGES_SQL = f"""
    SELECT plant_id, device_type, device_operational_status, 'reading_' || n AS reading_name, count(*) AS row_count,
           count(x) AS filled_values, count(*) FILTER (x = 999.99) AS bad_values,
           min(x) AS minimum, avg(x) AS average, max(x) AS maximum
    FROM (SELECT *, unnest([1, 2, 3]) AS n, unnest([reading_1, reading_2, reading_3]) AS x
          FROM ({BATCH_BRONZE_TO_GOLD_SQL}))
    GROUP BY ALL
"""


def gold_after_register_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate gold from a new plant dimension export and return the changed row counts per device and plant."""
    export_path = new_scratch_path(spark, "csv")
    restore_export = partial(
        restore_csv_files, load(spark, data_dir, "plant_csv_lines"), export_path
    )
    database, _ = run_concurrently(
        spark, [partial(_build_batch_database, spark, data_dir), restore_export]
    )
    gold_before = database.read(GOLD)
    restate_gold(database, read_csv(spark, export_path, PLANT_SCHEMA))
    return diff_row_counts(gold_before, database.read(GOLD))


GOLD_AFTER_REGISTER_UPDATE_SQL = f"""
    SELECT device_id, plant_id, plant_type, count(*) FILTER (NOT is_new) AS rows_before,
           count(*) FILTER (is_new) AS rows_after
    FROM ({SILVER_CLEANSE_SQL})
    JOIN (SELECT *, false AS is_new FROM dim_plant UNION ALL SELECT *, true FROM ({PLANT_DIMENSION_LOAD_SQL}))
    USING (device_id)
    GROUP BY ALL HAVING rows_before <> rows_after
"""


def history_quality_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join historical readings that pass the quality rules to their plants, matching the streaming gold schema."""
    valid_readings = filter_valid_readings(load(spark, data_dir, "historical_readings"))
    return join_plants(valid_readings, load(spark, data_dir, "dim_plant"), "left")


HISTORY_QUALITY_ENRICH_SQL = """
    SELECT r.*, p.* EXCLUDE (device_id) FROM historical_readings r LEFT JOIN dim_plant p ON r.device_id = p.device_id
    WHERE device_operational_status <> 'CORRUPTED' AND 999.99 NOT IN (reading_1, reading_2, reading_3)
"""


def gold_by_assignment_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to one plant assignment effective on its date, so relocated devices are not double-counted."""
    enriched = join_plants_by_effective_date(
        load(spark, data_dir, "historical_readings"), load(spark, data_dir, "dim_plant")
    )
    return enriched.select("id", "reading_time", "device_id", "plant_id", "plant_type")


GOLD_BY_ASSIGNMENT_PERIOD_SQL = r"""
    WITH periods AS (
        SELECT *,
               IF(regexp_full_match(start_date, '\d{4}-\d\d-\d\d'), try_cast(start_date AS DATE), NULL) AS first_day,
               IF(regexp_full_match(end_date, '\d{4}-\d\d-\d\d'), try_cast(end_date AS DATE), NULL) AS last_day
        FROM dim_plant)
    SELECT id, reading_time, r.device_id, plant_id, plant_type
    FROM historical_readings r LEFT JOIN periods p ON r.device_id = p.device_id
         AND reading_time::DATE BETWEEN coalesce(first_day, '-infinity') AND coalesce(last_day, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY first_day DESC NULLS LAST, plant_id NULLS LAST, plant_type NULLS LAST) = 1
"""


def plant_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose readings the gold join drops or duplicates, and registered devices with no readings."""
    return find_mapping_issues(
        load(spark, data_dir, "historical_readings"), load(spark, data_dir, "dim_plant")
    )


PLANT_MAPPING_AUDIT_SQL = """
    WITH devices AS (
        SELECT device_id, coalesce(r.n, 0) AS reading_rows, coalesce(p.n, 0) AS plant_rows
        FROM (SELECT device_id, count(*) AS n FROM historical_readings GROUP BY ALL) r
        FULL JOIN (SELECT device_id, count(*) AS n FROM dim_plant WHERE device_id IS NOT NULL GROUP BY ALL) p
        USING (device_id))
    SELECT device_id,
           CASE WHEN plant_rows = 0 THEN 'no_plant' WHEN reading_rows = 0 THEN 'no_readings' ELSE 'multiplied' END
               AS issue,
           reading_rows, plant_rows, reading_rows * plant_rows AS gold_rows
    FROM devices WHERE plant_rows <> 1 OR reading_rows = 0
"""


def gold_counts_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored gold counts for a backfill and return the groups whose counts changed."""
    history = load(spark, data_dir, "historical_readings")
    plants = load(spark, data_dir, "dim_plant")
    database = Database.in_scratch_space(spark)
    _, backfill = run_concurrently(
        spark,
        [
            lambda: database.store(
                GOLD_COUNTS,
                gold_counts(drop_corrupted_and_fix_device_ids(history), plants),
            ),
            lambda: prepare_backfill(load(spark, data_dir, "backfill_readings")),
        ],
    )
    return update_gold_counts(database, history, backfill.rows, plants)


GOLD_COUNTS_AFTER_BACKFILL_SQL = f"""
    SELECT plant_id, plant_type, device_type, device_operational_status,
           sum(IF(merged, 0, count))::BIGINT AS count_before, sum(IF(merged, count, 0))::BIGINT AS count_after
    FROM (SELECT *, false AS merged FROM ({_gold_counts_sql("FROM historical_readings")})
          UNION ALL SELECT *, true FROM ({GOLD_STATUS_COUNTS_SQL}))
    GROUP BY ALL HAVING count_before <> count_after
"""


def plant_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily report per plant from cleaned readings: row count, device count, abnormal rows and mean voltage."""
    silver = cleanse_readings(
        load(spark, data_dir, "historical_readings"),
        load(spark, data_dir, "backfill_readings"),
    )
    report = aggregate_daily_health(silver, load(spark, data_dir, "dim_plant"))
    return Database.in_scratch_space(spark).store("gold_daily_health", report).read()


PLANT_DAILY_HEALTH_SQL = f"""
    SELECT plant_id, reading_time::DATE AS reading_date, count(*) AS count, count(DISTINCT device_id) AS devices,
           count(*) FILTER (device_operational_status <> 'NOMINAL') AS abnormal_rows, avg(reading_1) AS average
    FROM ({BATCH_BRONZE_TO_GOLD_SQL}) GROUP BY ALL
"""


def analytics_database_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all batch and streaming analytics tables and return the row count of each."""
    database = Database.in_scratch_space(spark, "analytics")
    build_analytics_database(database, AnalyticsInputs.from_folder(spark, data_dir))
    row_counts = run_concurrently(
        spark, [spark.table(database.publish(name)).count for name in ANALYTICS_TABLES]
    )
    return create_local_dataframe(
        spark, zip(ANALYTICS_TABLES, row_counts), "table_name string, row_count bigint"
    )


ANALYTICS_DATABASE_BUILD_SQL = f"""
    {SILVER_VERSIONS_SQL}
    SELECT 'dim_plant' AS table_name, count(*) AS row_count FROM dim_plant
    UNION ALL SELECT 'bronze', count(*) FROM v0
    UNION ALL SELECT 'silver', count(*) FROM v4
    UNION ALL SELECT 'interpolations', count(*) FROM v1 WHERE 999.99 IN (reading_1, reading_2, reading_3)
    UNION ALL SELECT 'silver_constrained', table_rows FROM ({CONSTRAINED_INSERT_SQL}) WHERE attempt_no = 1
    UNION ALL SELECT 'silver_clone', count(*) + (SELECT count(*) FROM upgraded_readings) FROM v1
    UNION ALL SELECT 'gold', count(*) FROM v4 JOIN dim_plant USING (device_id)
    UNION ALL SELECT 'current_labeled', count(*) FROM current_readings
    UNION ALL SELECT 'current_unlabeled', count(*) FROM current_readings
    UNION ALL SELECT 'readings_agg', count(*) FROM ({STREAM_PLANT_DASHBOARD_SQL})
"""
