"""Table management queries: constraints, schema evolution, versioning, clones and file layout."""

import logging
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from plantlake.functions.readings import (
    IS_ABNORMAL,
    IS_CORRUPTED,
    all_valid,
    any_sentinel,
    any_valid,
    is_sentinel,
)
from plantlake.functions.sql import not_true
from plantlake.operators.sampling import hash_uniform_sql
from plantlake.plans.analytics import CLONE, CONSTRAINED, READING_CONSTRAINTS
from plantlake.plans.batch import BRONZE
from plantlake.queries.cleaning import (
    SILVER_VERSIONS_SQL,
    UNAMBIGUOUS_BACKFILL_SQL,
    create_history_table,
    create_silver_table,
)
from plantlake.schemas import READING_SCHEMA, STATUS
from plantlake.session import run_concurrently
from plantlake.sources.inputs import load
from plantlake.sources.literal import create_local_dataframe
from plantlake.tables.changes import read_change_log, delete, move_rows
from plantlake.tables.database import Database
from plantlake.tables.history import VersionUnavailable
from plantlake.tables.maintenance import (
    RetentionTooShortError,
    cluster,
    compact,
    deep_clone,
    restore,
    shallow_clone,
    vacuum,
)
from plantlake.tables.versioned import (
    ConstraintViolationError,
    UnknownColumnsError,
    VersionedTable,
)

log = logging.getLogger(__name__)

LOOKUP_FILE_BYTES = 10_485_760
SMALL_FILES = 32
SMALL_FILE_ROWS = 100_000

# Channels that upgraded sensors will report, mapped to the (seed, divisor) used to generate synthetic values.
TRIAL_CHANNELS = {"reading_4": (10000, 8), "reading_5": (1000, 9)}


def constrained_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt three inserts into a table whose constraints reject any batch containing an invalid reading."""
    readings = load(spark, data_dir, "historical_readings")
    table = Database.in_scratch_space(spark).table(CONSTRAINED)
    table.create(READING_SCHEMA, READING_CONSTRAINTS)

    def try_insert(condition: str) -> tuple:
        try:
            return table.append(readings.filter(condition)).rows_inserted, 0, 0, 0, True
        except ConstraintViolationError as error:
            return (
                error.checked_rows,
                *(error.failures[name] for name in READING_CONSTRAINTS),
                False,
            )

    conditions = [any_valid(), all_valid(), is_sentinel("reading_1")]
    results = [
        (attempt_no, *try_insert(condition), table.latest().row_count)
        for attempt_no, condition in enumerate(conditions, start=1)
    ]
    schema = """
        attempt_no int, offered_rows bigint, reading_1_failures bigint, reading_2_failures bigint,
        reading_3_failures bigint, accepted boolean, table_rows bigint
    """
    return create_local_dataframe(spark, results, schema)


CONSTRAINED_INSERT_SQL = """
    WITH flags AS (
        SELECT (reading_1 <> 999.99) IS TRUE AS good_1, (reading_2 <> 999.99) IS TRUE AS good_2,
               (reading_3 <> 999.99) IS TRUE AS good_3, reading_1 FROM historical_readings),
    offers AS (
        SELECT 1 AS attempt_no, * FROM flags WHERE good_1 OR good_2 OR good_3
        UNION ALL SELECT 2, * FROM flags WHERE good_1 AND good_2 AND good_3
        UNION ALL SELECT 3, * FROM flags WHERE reading_1 = 999.99),
    attempts AS (
        SELECT attempt_no, count(good_1) AS offered_rows, count(*) FILTER (NOT good_1) AS reading_1_failures,
               count(*) FILTER (NOT good_2) AS reading_2_failures, count(*) FILTER (NOT good_3) AS reading_3_failures,
               reading_1_failures + reading_2_failures + reading_3_failures = 0 AS accepted
        FROM (VALUES (1), (2), (3)) numbers(attempt_no) LEFT JOIN offers USING (attempt_no) GROUP BY attempt_no)
    SELECT *, sum(IF(accepted, offered_rows, 0)) OVER (ORDER BY attempt_no)::BIGINT AS table_rows FROM attempts
"""


def constrain_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try adding each constraint to a populated table before and after quarantining violations, then try an append."""
    table = create_history_table(spark, data_dir)
    quarantine = Database.in_scratch_space(spark).table("quarantine")
    results = []

    def record_attempt(name: str | None, operation: Callable[[], object]) -> None:
        try:
            operation()
            violation_count = 0
        except ConstraintViolationError as error:
            violation_count = error.failed_rows
        totals = (
            table.latest().row_count,
            quarantine.base().row_count,
            len(table.latest().constraints),
        )
        results.append(
            (len(results) + 1, name, violation_count, not violation_count, *totals)
        )

    for name, condition in READING_CONSTRAINTS.items():
        record_attempt(name, partial(table.add_constraint, name, condition))
        move_rows(table, quarantine, not_true(condition))
        record_attempt(name, partial(table.add_constraint, name, condition))
    reopened = VersionedTable(spark, table.location)
    record_attempt(
        None, partial(reopened.append, load(spark, data_dir, "backfill_readings"))
    )
    schema = """
        attempt_no int, constraint_name string, violating_rows bigint, accepted boolean,
        table_rows bigint, quarantined_rows bigint, constraints_in_force int
    """
    return create_local_dataframe(spark, results, schema)


CONSTRAIN_EXISTING_TABLE_SQL = """
    WITH stored AS (
        SELECT coalesce(list_position([(r <> 999.99) IS TRUE FOR r IN [reading_1, reading_2, reading_3]], false), 9)
                   AS first_broken
        FROM historical_readings),
    offered AS (
        SELECT count(*) AS total, count(*) FILTER ((999.99 IN (reading_1, reading_2, reading_3)) IS NOT FALSE) AS bad
        FROM backfill_readings)
    SELECT n::INT AS attempt_no, IF(n < 7, 'reading_' || (n + 1) // 2 || '_check', NULL) AS constraint_name,
           IF(n < 7, (SELECT count(*) FROM stored WHERE 2 * first_broken - 1 = n), bad) AS violating_rows,
           IF(n < 7, NOT EXISTS (FROM stored WHERE 2 * first_broken - 1 = n), bad = 0) AS accepted,
           (SELECT count(*) FROM stored WHERE 2 * first_broken > n) + IF(n = 7 AND bad = 0, total, 0) AS table_rows,
           (SELECT count(*) FROM stored WHERE 2 * first_broken <= n) AS quarantined_rows,
           (n // 2)::INT AS constraints_in_force
    FROM range(1, 8) attempts(n), offered
"""


def seeded_trial_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the two new channels to every reading, using deterministic pseudorandom values to test the wider schema."""
    channel_exprs = [
        f"{hash_uniform_sql(seed)} / {divisor} AS {name}"
        for name, (seed, divisor) in TRIAL_CHANNELS.items()
    ]
    return load(spark, data_dir, "historical_readings").selectExpr("*", *channel_exprs)


def append_schema_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt four appends and report which ones schema enforcement rejects for unknown columns."""
    table = create_history_table(spark, data_dir)
    backfill = load(spark, data_dir, "backfill_readings")
    feed = load(spark, data_dir, "current_readings")

    def try_append(df: DataFrame) -> tuple:
        try:
            table.append(df)
        except UnknownColumnsError as error:
            return False, ",".join(error.columns)
        return True, None

    batches = [
        load(spark, data_dir, "upgraded_readings"),
        backfill.select(*reversed(backfill.columns)),
        feed,
        feed.drop("batch_no", STATUS),
    ]
    results = [
        (attempt_no, *try_append(df), table.latest().row_count)
        for attempt_no, df in enumerate(batches, start=1)
    ]
    return create_local_dataframe(
        spark,
        results,
        "attempt_no int, accepted boolean, unknown_columns string, table_rows bigint",
    )


APPEND_SCHEMA_ENFORCEMENT_SQL = """
    SELECT attempt_no, accepted, unknown_columns,
           (SELECT count(*) FROM historical_readings)
           + IF(attempt_no >= 2, (SELECT count(*) FROM backfill_readings), 0)
           + IF(attempt_no >= 4, (SELECT count(*) FROM current_readings), 0) AS table_rows
    FROM (VALUES (1, false, 'reading_4,reading_5'), (2, true, NULL), (3, false, 'batch_no'), (4, true, NULL))
         attempts(attempt_no, accepted, unknown_columns)
"""


def append_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append readings with two new channels, which the table accepts only with schema evolution enabled."""
    table = create_history_table(spark, data_dir)
    upgraded = load(spark, data_dir, "upgraded_readings")
    try:
        table.append(upgraded)
    except UnknownColumnsError as error:
        log.info("widening the schema, since %s", error)
        table.append(upgraded, evolve_schema=True)
    return table.read()


APPEND_SCHEMA_EVOLUTION_SQL = "SELECT * FROM historical_readings UNION ALL BY NAME SELECT * FROM upgraded_readings"


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver table version with its operation and its inserted, updated and deleted row counts."""
    return create_silver_table(spark, data_dir).history().drop("committed_at", "detail")


TABLE_HISTORY_SQL = f"""
    {SILVER_VERSIONS_SQL},
    fill AS (SELECT id IN (SELECT id FROM v0) AS known FROM ({UNAMBIGUOUS_BACKFILL_SQL})),
    steps(table_version, operation, rows_inserted, rows_updated, rows_deleted) AS (
        SELECT 0::BIGINT, 'CREATE', count(*), 0, 0 FROM v0
        UNION ALL SELECT 1, 'MERGE', count(*) FILTER (NOT known), count(*) FILTER (known), 0 FROM fill
        UNION ALL SELECT 2, 'MERGE', 0, count(*), 0 FROM v1 WHERE 999.99 IN (reading_1, reading_2, reading_3)
        UNION ALL SELECT 3, 'DELETE', 0, 0, count(*) FROM v2 WHERE device_operational_status = 'CORRUPTED'
        UNION ALL SELECT 4, 'UPDATE', 0, count(*), 0 FROM v3 WHERE device_id = '7G007TTTTT')
    SELECT *, sum(rows_inserted - rows_deleted) OVER (ORDER BY table_version)::BIGINT AS row_count FROM steps
"""


def time_travel_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per device in the post-backfill and latest silver versions to audit the cleaning steps."""
    silver = create_silver_table(spark, data_dir)
    backfilled_df = silver.read(1).selectExpr("device_id", "false AS is_latest")
    latest_df = silver.read().selectExpr("device_id", "true AS is_latest")
    counts = expr("count_if(NOT is_latest) AS count_version_1"), expr(
        "count_if(is_latest) AS count_latest"
    )
    return backfilled_df.union(latest_df).groupBy("device_id").agg(*counts)


TIME_TRAVEL_DEVICE_COUNTS_SQL = f"""
    {SILVER_VERSIONS_SQL}
    SELECT device_id, count(*) FILTER (number = 1) AS count_version_1, count(*) FILTER (number = 4) AS count_latest
    FROM (SELECT device_id, 1 AS number FROM v1 UNION ALL SELECT device_id, 4 FROM v4) GROUP BY device_id
"""


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows and columns that changed between consecutive versions of the silver table."""
    return read_change_log(create_silver_table(spark, data_dir))


def _changes_sql(version: int) -> str:
    changed_columns_sql = ", ".join(
        f"IF(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
        for name in READING_SCHEMA.names
    )
    return f"""
        SELECT {version}::BIGINT AS table_version, coalesce(a.id, b.id) AS id,
               CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
               IF(a.id = b.id, concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns
        FROM v{version - 1} a FULL JOIN v{version} b ON a.id = b.id WHERE changed_columns IS DISTINCT FROM ''
    """


VERSION_CHANGES_SQL = SILVER_VERSIONS_SQL + " UNION ALL ".join(
    map(_changes_sql, range(1, 5))
)


def rollback_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the silver table's delete and update by restoring it to the timestamp of the repair commit."""
    silver = create_silver_table(spark, data_dir)
    restore(silver, silver.resolve(2).committed_at)
    return silver.read()


ROLLBACK_TO_TIMESTAMP_SQL = f"{SILVER_VERSIONS_SQL} SELECT * FROM v2"


def _summarize_statuses(tables: Mapping[str, VersionedTable]) -> DataFrame:
    status_dfs = [
        table.read().selectExpr(
            f"'{name}' AS table_name", STATUS, f"{any_sentinel()} AS is_bad"
        )
        for name, table in tables.items()
    ]
    counts = expr("count(1) AS count"), expr("count_if(is_bad) AS bad_rows")
    return (
        reduce(DataFrame.union, status_dfs).groupBy("table_name", STATUS).agg(*counts)
    )


def _status_summary_sql(source: str, clone: str) -> str:
    return f"""
        SELECT table_name, device_operational_status, count(*) AS count,
               count(*) FILTER (999.99 IN (reading_1, reading_2, reading_3)) AS bad_rows
        FROM (SELECT 'source' AS table_name, * FROM ({source})
              UNION ALL BY NAME SELECT 'clone' AS table_name, * FROM ({clone}))
        GROUP BY ALL
    """


def deep_clone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep clone the post-backfill silver version, append upgraded readings to the clone, and compare both tables."""
    silver = create_silver_table(spark, data_dir)
    clone = Database.in_scratch_space(spark).table(CLONE)
    deep_clone(silver, clone, as_of=1)
    clone.append(load(spark, data_dir, "upgraded_readings"), evolve_schema=True)
    return _summarize_statuses({"source": silver, "clone": clone})


DEEP_CLONE_SUMMARY_SQL = SILVER_VERSIONS_SQL + _status_summary_sql(
    "FROM v4", "FROM v1 UNION ALL BY NAME FROM upgraded_readings"
)


def shallow_clone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shallow clone a table, modify both the source and the clone, and show that their changes are isolated."""
    source = create_history_table(spark, data_dir)
    clone = Database.in_scratch_space(spark).table(CLONE)
    shallow_clone(source, clone)
    backfill = load(spark, data_dir, "backfill_readings")
    run_concurrently(
        spark, [partial(delete, clone, IS_CORRUPTED), partial(source.append, backfill)]
    )
    return _summarize_statuses({"source": source, "clone": clone})


SHALLOW_CLONE_SUMMARY_SQL = _status_summary_sql(
    "FROM historical_readings UNION ALL FROM backfill_readings",
    "FROM historical_readings WHERE device_operational_status IS DISTINCT FROM 'CORRUPTED'",
)


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze table as many small files to simulate frequent appends, then compact it into 10 MiB files."""
    readings = load(spark, data_dir, "historical_readings")
    bronze = Database.in_scratch_space(spark).table(BRONZE)
    bronze.overwrite(
        readings,
        rows_per_file=min(max(readings.count() // SMALL_FILES, 1), SMALL_FILE_ROWS),
    )
    log.info("compacted %s: %s", bronze.location, compact(bronze, LOOKUP_FILE_BYTES))
    return bronze.read()


COMPACT_SMALL_FILES_SQL = "SELECT * FROM historical_readings"


def clustered_device_lookup(
    spark: SparkSession, data_dir: str, device_id: str = "7G007R"
) -> DataFrame:
    """Cluster the bronze table by device and status, then look up one device's abnormal readings."""
    bronze = create_history_table(spark, data_dir, partition_by=None)
    log.info(
        "clustered %s: %s",
        bronze.location,
        cluster(bronze, ["device_id", STATUS], LOOKUP_FILE_BYTES),
    )
    return bronze.read().filter(col("device_id") == device_id).filter(IS_ABNORMAL)


CLUSTERED_DEVICE_LOOKUP_SQL = """
    SELECT * FROM historical_readings WHERE device_id = '7G007R' AND device_operational_status <> 'NOMINAL'
"""


def vacuum_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacuum the silver table's old versions and report which versions are readable before and after."""
    silver = create_silver_table(spark, data_dir)
    versions = range(silver.latest().number + 1)

    def try_count_rows(version: int) -> int | None:
        try:
            return silver.read(version).count()
        except VersionUnavailable:
            return None

    counts_before = run_concurrently(
        spark, [partial(try_count_rows, version) for version in versions]
    )
    try:
        vacuum(silver, timedelta(0))
    except RetentionTooShortError:
        log.info(
            "switching off the retention check, since no other query reads %s",
            silver.location,
        )
        vacuum(silver, timedelta(0), check_retention=False)
    counts = zip(versions, counts_before, map(try_count_rows, versions))
    return create_local_dataframe(
        spark, counts, "table_version bigint, rows_before bigint, rows_after bigint"
    )


VACUUM_OLD_VERSIONS_SQL = f"""
    SELECT table_version, row_count AS rows_before, IF(table_version = 4, row_count, NULL) AS rows_after
    FROM ({TABLE_HISTORY_SQL})
"""
