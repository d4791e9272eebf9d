"""Exploratory queries on raw readings: value counts, sentinel values, faults, late data, sampling and drift."""

from pyspark.sql import DataFrame, SparkSession

from plantlake.functions.readings import HAS_USABLE_STATUS, IS_FAULTY, any_sentinel
from plantlake.operators.dedupe import find_duplicates_ignoring_key
from plantlake.operators.episodes import find_episodes
from plantlake.operators.plants import suggest_device_id_corrections
from plantlake.operators.profile import (
    count_readings_by_delay,
    summarize_readings,
    compute_percentile_drift,
    value_counts,
)
from plantlake.operators.sampling import take_random_sample
from plantlake.plans.features import ensure_sample
from plantlake.schemas import STATUS
from plantlake.sources.inputs import load
from plantlake.tables.database import Database


def bronze_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze's device count, time range, total row count and counts of valid and sentinel rows."""
    return summarize_readings(load(spark, data_dir, "historical_readings"))


BRONZE_OVERVIEW_SQL = """
    SELECT count(DISTINCT device_id) AS devices, min(reading_time) AS first_reading_time,
           max(reading_time) AS last_reading_time, count(*) AS total_rows,
           count(*) FILTER (999.99 NOT IN (reading_1, reading_2, reading_3)) AS all_good_rows,
           count(*) FILTER (reading_1 <> 999.99 OR reading_2 <> 999.99 OR reading_3 <> 999.99) AS any_good_rows,
           count(*) FILTER (999.99 IN (reading_1, reading_2, reading_3)) AS bad_rows
    FROM historical_readings
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze readings per operational status, most frequent first."""
    return value_counts(load(spark, data_dir, "historical_readings"), STATUS)


STATUS_COUNTS_SQL = """
    SELECT device_operational_status, count(*) AS count FROM historical_readings GROUP BY ALL ORDER BY count DESC
"""


def device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per device, least frequent first, so that mistyped IDs stand out."""
    return value_counts(
        load(spark, data_dir, "historical_readings"), "device_id", rarest_first=True
    )


DEVICE_COUNTS_SQL = "SELECT device_id, count(*) AS count FROM historical_readings GROUP BY ALL ORDER BY count"


def device_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device IDs that look mistyped, each with a suggested correction from the plant dimension."""
    return suggest_device_id_corrections(
        load(spark, data_dir, "historical_readings"), load(spark, data_dir, "dim_plant")
    )


DEVICE_ID_SUGGESTIONS_SQL = """
    WITH devices AS (
        SELECT device_id, upper(trim(device_id, ' ')) AS plain, count(*) AS reading_rows
        FROM historical_readings ANTI JOIN dim_plant USING (device_id) GROUP BY device_id),
    suggestions AS (
        SELECT device_id,
               IF(plain[-1] BETWEEN 'A' AND 'Z', rtrim(plain, plain[-1]) || plain[-1], plain) AS suggested_id,
               reading_rows
        FROM devices)
    SELECT * FROM suggestions SEMI JOIN dim_plant p ON suggested_id = p.device_id
"""


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings resent under a new ID, which a merge on ID cannot detect."""
    readings = load(spark, data_dir, "historical_readings")
    return find_duplicates_ignoring_key(
        readings.filter("device_id IS NOT NULL AND reading_time IS NOT NULL")
    )


RESENT_READINGS_SQL = """
    SELECT min(id) AS first_id, count(*) AS copies, reading_time, device_type, device_id, device_operational_status,
           reading_1, reading_2, reading_3
    FROM historical_readings WHERE device_id IS NOT NULL AND reading_time IS NOT NULL GROUP BY ALL HAVING copies > 1
"""


def sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in which any sensor reported the sentinel value."""
    return load(spark, data_dir, "historical_readings").filter(any_sentinel())


SENTINEL_ROWS_SQL = "SELECT * FROM historical_readings WHERE 999.99 IN (reading_1, reading_2, reading_3)"


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's fault episodes and recovery times. Null or corrupted statuses do not end an episode."""
    return find_episodes(
        load(spark, data_dir, "historical_readings").filter(HAS_USABLE_STATUS),
        IS_FAULTY,
    )


FAULT_EPISODES_SQL = """
    WITH readings AS (
        SELECT *, count(*) FILTER (device_operational_status <> 'FAULT') OVER device AS episode,
               lead(reading_time) OVER device AS next_time
        FROM historical_readings
        WHERE device_id IS NOT NULL AND reading_time IS NOT NULL AND device_operational_status <> 'CORRUPTED'
        WINDOW device AS (PARTITION BY device_id ORDER BY reading_time, id))
    SELECT device_id, first(id ORDER BY reading_time, id) AS first_id, min(reading_time) AS first_time,
           max(reading_time) AS last_time, IF(count(next_time) = count(*), max(next_time), NULL) AS over_at
    FROM readings WHERE device_operational_status = 'FAULT' GROUP BY device_id, episode
"""


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed readings by event-time lag behind earlier batches, to help choose a watermark delay."""
    return count_readings_by_delay(load(spark, data_dir, "current_readings"))


FEED_DELAYS_SQL = """
    SELECT greatest(ceil(epoch(newest - reading_time) / 60), 0)::BIGINT AS minutes_behind, count(*) AS count
    FROM (SELECT *, (SELECT max(reading_time) FROM current_readings WHERE batch_no < r.batch_no) AS newest
          FROM current_readings r)
    WHERE reading_time IS NOT NULL GROUP BY ALL
"""


def bronze_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 5% sample of bronze for model development."""
    return ensure_sample(
        Database.in_scratch_space(spark), load(spark, data_dir, "historical_readings")
    ).read()


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a non-deterministic sample of up to ten readings for smoke-testing a scoring job."""
    return take_random_sample(load(spark, data_dir, "historical_readings"))


def reading_quantile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure percentile drift between historical and current readings. No labels are required."""
    return compute_percentile_drift(
        load(spark, data_dir, "historical_readings"),
        load(spark, data_dir, "current_readings"),
    )
