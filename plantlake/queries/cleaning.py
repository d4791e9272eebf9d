"""Bronze-to-silver queries: backfill merges, sentinel interpolation, deletes, corrections and data quality rules."""

import logging

from pyspark.sql import DataFrame, SparkSession

from plantlake.functions.readings import (
    IS_CORRUPTED,
    corrected_device,
    is_mistyped_device_id,
)
from plantlake.operators.dedupe import find_duplicate_source_keys
from plantlake.operators.mutate import MERGE_BY_ID, MergeRule
from plantlake.operators.profile import (
    count_rows_by_day,
    detect_reporting_period,
    find_reporting_gaps,
)
from plantlake.operators.repair import (
    with_adjacent_readings,
    count_interpolation_risks,
    compute_interpolations,
    compute_nearest_good_repairs,
)
from plantlake.plans.batch import (
    INTERPOLATIONS,
    SILVER,
    UPSERT_READINGS_RULE,
    apply_backfill,
    build_silver,
    prepare_backfill,
    write_valid_readings,
)
from plantlake.session import run_concurrently
from plantlake.sources.inputs import load
from plantlake.tables.changes import AmbiguousMergeError, delete, merge, update
from plantlake.tables.database import Database
from plantlake.tables.readings import BY_DAY
from plantlake.tables.versioned import VersionedTable

log = logging.getLogger(__name__)


def create_history_table(
    spark: SparkSession, data_dir: str, partition_by: str | None = BY_DAY
) -> VersionedTable:
    """Create a scratch table initialised with the historical readings."""
    return Database.in_scratch_space(spark).store(
        SILVER, load(spark, data_dir, "historical_readings"), partition_by
    )


def create_silver_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create a scratch silver table with all five of its versions."""
    database = Database.in_scratch_space(spark)
    build_silver(
        database,
        load(spark, data_dir, "historical_readings"),
        load(spark, data_dir, "backfill_readings"),
    )
    return database.table(SILVER)


def _merge_backfill(spark: SparkSession, data_dir: str, rule: MergeRule) -> DataFrame:
    database = Database.in_scratch_space(spark)
    silver, backfill = run_concurrently(
        spark,
        [
            lambda: database.store(
                SILVER, load(spark, data_dir, "historical_readings"), BY_DAY
            ),
            lambda: prepare_backfill(load(spark, data_dir, "backfill_readings")),
        ],
    )
    _, skipped_ids_table = run_concurrently(
        spark,
        [
            lambda: merge(silver, backfill.rows, rule, source_is_stored=True),
            lambda: database.store("skipped_backfill_ids", backfill.skipped_ids),
        ],
    )
    log.info(
        "skipped %d ambiguous backfill ids, listed in %s",
        skipped_ids_table.latest().row_count,
        skipped_ids_table.location,
    )
    return silver.read()


UNAMBIGUOUS_BACKFILL_SQL = """
    SELECT * FROM (SELECT DISTINCT * FROM backfill_readings) QUALIFY count(*) OVER (PARTITION BY id) = 1
"""


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backfill into silver. IDs with conflicting backfill rows are skipped and recorded in a table."""
    return _merge_backfill(spark, data_dir, MERGE_BY_ID)


BACKFILL_MERGE_SQL = f"""
    WITH fill AS ({UNAMBIGUOUS_BACKFILL_SQL})
    SELECT * FROM historical_readings WHERE id NOT IN (SELECT id FROM fill) UNION ALL SELECT * FROM fill
"""


def merge_reading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backfill, updating only the three sensor columns of matched IDs and inserting new rows in full."""
    return _merge_backfill(spark, data_dir, UPSERT_READINGS_RULE)


MERGE_READING_COLUMNS_SQL = f"""
    WITH fill AS ({UNAMBIGUOUS_BACKFILL_SQL})
    SELECT * FROM historical_readings WHERE id NOT IN (SELECT id FROM fill)
    UNION ALL
    SELECT * FROM fill WHERE id NOT IN (SELECT id FROM historical_readings)
    UNION ALL
    SELECT h.* EXCLUDE (reading_1, reading_2, reading_3), fill.reading_1, fill.reading_2, fill.reading_3
    FROM historical_readings h JOIN fill ON h.id = fill.id
"""


def backfill_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to merge the raw backfill and return its duplicate IDs, flagging those that block the merge."""
    silver = create_history_table(spark, data_dir)
    backfill = load(spark, data_dir, "backfill_readings")
    conflicts = find_duplicate_source_keys(silver.read(), backfill)
    try:
        merge(silver, backfill, source_is_stored=True)
    except AmbiguousMergeError as error:
        log.info("the backfill was refused: %s", error)
    return conflicts


BACKFILL_CONFLICTS_SQL = """
    SELECT id, count(*) AS source_rows, count(DISTINCT b) AS distinct_rows,
           id IN (SELECT id FROM historical_readings) AS blocks_merge
    FROM backfill_readings b GROUP BY id HAVING count(*) > 1
"""


def backfill_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day before the merge, in the backfill and after the merge, to verify that gaps were filled."""
    history = load(spark, data_dir, "historical_readings")
    backfill = load(spark, data_dir, "backfill_readings")
    merged = apply_backfill(history, backfill)
    return count_rows_by_day(
        {"rows_before": history, "backfill_rows": backfill, "rows_after": merged}
    )


BACKFILL_DAILY_COUNTS_SQL = f"""
    SELECT reading_time::DATE AS reading_date, count(*) FILTER (origin = 'before') AS rows_before,
           count(*) FILTER (origin = 'backfill') AS backfill_rows, count(*) FILTER (origin = 'after') AS rows_after
    FROM (SELECT reading_time, 'before' AS origin FROM historical_readings
          UNION ALL SELECT reading_time, 'backfill' FROM backfill_readings
          UNION ALL SELECT reading_time, 'after' FROM ({BACKFILL_MERGE_SQL}))
    GROUP BY ALL
"""


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which no device reported, ``before`` and ``after`` the backfill, to show what is left to fetch.

    Only the history's reporting period is checked, so a device clock reset does not create a false gap.
    """
    history = load(spark, data_dir, "historical_readings")
    backfill = load(spark, data_dir, "backfill_readings")
    before = history.selectExpr("'before' AS stage", "reading_time")
    after = apply_backfill(history, backfill).selectExpr(
        "'after' AS stage", "reading_time"
    )
    return find_reporting_gaps(
        before.union(after), ["stage"], detect_reporting_period(history)
    )


MISSING_PERIODS_SQL = f"""
    WITH busy AS (SELECT reading_time::DATE AS day FROM historical_readings WHERE day IS NOT NULL
                  GROUP BY day QUALIFY count(*) >= 0.1 * max(count(*)) OVER ())
    SELECT stage, hour + INTERVAL 1 HOUR AS silent_from,
           lead(hour) OVER (PARTITION BY stage ORDER BY hour) AS silent_until
    FROM (SELECT 'before' AS stage, date_trunc('hour', reading_time) AS hour FROM historical_readings
          UNION SELECT 'after', date_trunc('hour', reading_time) FROM ({BACKFILL_MERGE_SQL}))
    WHERE hour::DATE BETWEEN (SELECT min(day) FROM busy) AND (SELECT max(day) FROM busy)
    QUALIFY silent_from < silent_until
"""


def neighbour_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its device's previous and next values, for inspecting interpolation inputs."""
    return with_adjacent_readings(load(spark, data_dir, "historical_readings"))


NEIGHBOUR_READINGS_SQL = """
    SELECT *,
           lag(reading_1, 1, 0) OVER device AS previous_reading_1, lead(reading_1, 1, 0) OVER device AS next_reading_1,
           lag(reading_2, 1, 0) OVER device AS previous_reading_2, lead(reading_2, 1, 0) OVER device AS next_reading_2,
           lag(reading_3, 1, 0) OVER device AS previous_reading_3, lead(reading_3, 1, 0) OVER device AS next_reading_3
    FROM historical_readings WINDOW device AS (PARTITION BY device_id ORDER BY reading_time NULLS FIRST, id)
"""


def _neighbours_sql(table: str) -> str:
    """Return SQL that adds a sentinel flag and the device's previous (``p``) and next (``n``) rows to each row."""
    return f"""
        SELECT *, coalesce(999.99 IN (reading_1, reading_2, reading_3), false) AS is_bad,
               lag(r) OVER device AS p, lead(r) OVER device AS n
        FROM {table} r WINDOW device AS (PARTITION BY device_id ORDER BY reading_time NULLS FIRST, id)
    """


def _interpolated_sql(table: str) -> str:
    interpolation_exprs = ", ".join(
        f"IF(is_bad, (IF(p.id IS NULL, 0, p.{name}) + IF(n.id IS NULL, 0, n.{name})) / 2, {name}) AS {name}"
        for name in ("reading_1", "reading_2", "reading_3")
    )
    return f"SELECT * EXCLUDE (p, n) REPLACE ({interpolation_exprs}) FROM ({_neighbours_sql(table)})"


def interpolate_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a replacement for each sentinel row, using the mean of its device's previous and next readings."""
    interpolations = compute_interpolations(
        load(spark, data_dir, "historical_readings")
    )
    return Database.in_scratch_space(spark).store(INTERPOLATIONS, interpolations).read()


INTERPOLATE_BAD_READINGS_SQL = f"""
    SELECT * EXCLUDE (is_bad) FROM ({_interpolated_sql("historical_readings")}) WHERE is_bad
"""


def interpolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per device, the interpolations that are unreliable and those that still yield a sentinel value."""
    return count_interpolation_risks(load(spark, data_dir, "historical_readings"))


INTERPOLATION_AUDIT_SQL = f"""
    SELECT device_id, count(*) AS bad_rows, count(*) FILTER (p.id IS NULL OR n.id IS NULL) AS at_edge,
           count(*) FILTER (999.99 IN (p.reading_1, p.reading_2, p.reading_3, n.reading_1, n.reading_2, n.reading_3))
               AS bad_neighbour,
           count(*) FILTER (p.id IS NOT NULL AND p.reading_1 + p.reading_2 + p.reading_3 IS NULL
                         OR n.id IS NOT NULL AND n.reading_1 + n.reading_2 + n.reading_3 IS NULL) AS null_neighbour,
           count(*) FILTER (p.reading_1 = 999.99 AND n.reading_1 = 999.99
                         OR p.reading_2 = 999.99 AND n.reading_2 = 999.99
                         OR p.reading_3 = 999.99 AND n.reading_3 = 999.99) AS still_bad
    FROM ({_neighbours_sql("historical_readings")}) WHERE is_bad GROUP BY device_id
"""


def interpolate_nearest_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate only sentinel values, from the device's nearest valid ones, so sentinel runs don't skew results."""
    return compute_nearest_good_repairs(load(spark, data_dir, "historical_readings"))


def _nearest_good_sql(name: str) -> str:
    valid_value = f"IF(device_id IS NOT NULL AND reading_time IS NOT NULL, nullif({name}, 999.99), NULL)"
    neighbours = f"[last_value({valid_value} IGNORE NULLS) OVER earlier, first_value({valid_value} IGNORE NULLS) OVER later]"
    return f"IF({name} = 999.99, IF(reading_time IS NULL, NULL, list_avg({neighbours})), {name}) AS {name}"


INTERPOLATE_NEAREST_GOOD_SQL = f"""
    SELECT * FROM (
        SELECT * REPLACE ({", ".join(map(_nearest_good_sql, ("reading_1", "reading_2", "reading_3")))})
        FROM historical_readings
        WINDOW earlier AS (PARTITION BY device_id ORDER BY reading_time, id ROWS UNBOUNDED PRECEDING),
               later AS (PARTITION BY device_id ORDER BY reading_time, id
                         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
    WHERE id IN (SELECT id FROM historical_readings WHERE 999.99 IN (reading_1, reading_2, reading_3))
"""


def delete_corrupted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete corrupted readings from a versioned table in a single commit."""
    silver = create_history_table(spark, data_dir)
    delete(silver, IS_CORRUPTED)
    return silver.read()


DELETE_CORRUPTED_SQL = "SELECT * FROM historical_readings WHERE device_operational_status IS DISTINCT FROM 'CORRUPTED'"


def correct_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the mistyped device ID throughout a versioned table in a single commit."""
    silver = create_history_table(spark, data_dir)
    update(silver, {"device_id": corrected_device()}, is_mistyped_device_id())
    return silver.read()


CORRECT_DEVICE_ID_SQL = """
    SELECT * REPLACE (IF(device_id = '7G007TTTTT', '7G007T', device_id) AS device_id) FROM historical_readings
"""


def silver_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver: merge the backfill, interpolate sentinel rows, delete corrupted rows and correct the device ID."""
    return create_silver_table(spark, data_dir).read()


def silver_versions_sql(merged_sql: str) -> str:
    """Return a WITH clause defining silver versions ``v0`` to ``v4``, using the query ``merged_sql`` as ``v1``."""
    return f"""
        WITH v0 AS (SELECT * FROM historical_readings),
             v1 AS ({merged_sql}),
             v2 AS (SELECT * EXCLUDE (is_bad) FROM ({_interpolated_sql("v1")})),
             v3 AS (SELECT * FROM v2 WHERE device_operational_status IS DISTINCT FROM 'CORRUPTED'),
             v4 AS (SELECT * REPLACE (IF(device_id = '7G007TTTTT', '7G007T', device_id) AS device_id) FROM v3)
    """


SILVER_VERSIONS_SQL = silver_versions_sql(BACKFILL_MERGE_SQL)

SILVER_CLEANSE_SQL = f"{SILVER_VERSIONS_SQL} SELECT * FROM v4"


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings that pass the data quality rules to silver and return pass/fail counts per rule."""
    return write_valid_readings(
        Database.in_scratch_space(spark), load(spark, data_dir, "historical_readings")
    )


EXPECTATION_METRICS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name, count(*) FILTER (999.99 NOT IN ({columns})) AS passed_rows,
           count(*) - passed_rows AS failed_rows
    FROM historical_readings WHERE device_operational_status <> 'CORRUPTED'
    """
    for name, columns in [
        ("reading1", "reading_1"),
        ("reading2", "reading_2"),
        ("reading3", "reading_3"),
        ("all", "reading_1, reading_2, reading_3"),
    ]
)
