"""Joins and aggregations that combine readings with the device-to-plant mapping.

The mapping table grows with the fleet, so it is broadcast only if it passes the size check.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, regexp_replace, trim, upper
from pyspark.sql.types import DateType

from plantlake.functions.parsing import parse_field
from plantlake.functions.readings import IS_ABNORMAL
from plantlake.operators.joins import join_dimension
from plantlake.operators.tuning import coalesce_if_small
from plantlake.schemas import SENSOR_COLUMNS, STATUS
from plantlake.sources.literal import create_local_dataframe
from plantlake.sources.scratch import materialize

GOLD_COLUMNS = (
    "plant_id",
    "device_id",
    "plant_type",
    "device_type",
    STATUS,
    "reading_time",
    *SENSOR_COLUMNS,
)
GOLD_GROUP_COLUMNS = ("plant_id", "plant_type", "device_type", STATUS)

OVERSAMPLING_FACTOR = 20

_PLANT_MAPPING_COLUMNS = ("device_id", "plant_id", "plant_type")


def join_plants(
    readings: DataFrame, plants: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each reading to every mapping row for its device, ignoring effective dates. Supports streaming.

    With ``how="left"``, readings from unmapped devices are kept with null plant columns.
    """
    plant_columns = [name for name in plants.columns if name != "device_id"]
    return join_dimension(readings, plants, ["device_id"], how).select(
        *readings.columns, *plant_columns
    )


def count_plant_mappings(plants: DataFrame, *columns: str) -> DataFrame:
    """Count mapping rows per device and ``columns``, as ``listings``.

    Aggregations use this count as a weight, so duplicate mapping rows never cause join fan-out.
    """
    return (
        coalesce_if_small(plants)
        .groupBy("device_id", *columns)
        .agg(expr("count(1) AS listings"))
    )


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the device-plant pairs whose row counts differ between two snapshots of the mapping or gold table."""
    combined = before.selectExpr(*_PLANT_MAPPING_COLUMNS, "false AS is_after").union(
        after.selectExpr(*_PLANT_MAPPING_COLUMNS, "true AS is_after")
    )
    count_exprs = expr("count_if(NOT is_after) AS rows_before"), expr(
        "count_if(is_after) AS rows_after"
    )
    return (
        combined.groupBy(*_PLANT_MAPPING_COLUMNS)
        .agg(*count_exprs)
        .filter("rows_before != rows_after")
    )


def changed_devices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the devices whose gold rows differ between two mapping snapshots. Gold ignores effective dates."""
    return diff_row_counts(before, after).select("device_id").dropna().distinct()


def gold_rows(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Inner-join readings to their plants and select the gold table's columns."""
    return join_plants(
        readings, plants.select("device_id", "plant_id", "plant_type")
    ).select(*GOLD_COLUMNS)


def build_gold_view(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Build the same rows as :func:`gold_rows` with a plain join, so Spark can optimize for downstream filters."""
    return readings.join(plants, "device_id").select(*GOLD_COLUMNS)


def sample_devices_with_gold_rows(
    readings: DataFrame, plants: DataFrame, rows_needed: int
) -> list[str] | None:
    """Pick low-volume devices with at least ``rows_needed`` gold rows in total, or ``None`` if the sample has too few."""
    sample_counts = Counter(
        device
        for (device,) in readings.select("device_id").take(
            OVERSAMPLING_FACTOR * rows_needed
        )
    )
    candidates = broadcast(
        create_local_dataframe(
            readings.sparkSession, zip(sample_counts), "device_id string"
        )
    )
    mapped_devices = (
        plants.join(candidates, "device_id", "left_semi").select("device_id").distinct()
    )
    selected = []
    for (device,) in sorted(
        mapped_devices.collect(),
        key=lambda row: (sample_counts[row.device_id], row.device_id),
    ):
        selected.append(device)
        if (rows_needed := rows_needed - sample_counts[device]) <= 0:
            return selected
    return None


def gold_counts(
    readings: DataFrame, plants: DataFrame, weight: str = "1L"
) -> DataFrame:
    """Count the rows :func:`gold_rows` would produce per plant, device type and status.

    Both sides are pre-aggregated per device and the counts multiplied, so the join handles only a few
    rows per device regardless of skew. Each reading contributes ``weight``; -1 retracts a reading.
    """
    per_device = readings.groupBy("device_id", "device_type", STATUS).agg(
        expr(f"sum({weight}) AS readings")
    )
    joined = per_device.join(
        count_plant_mappings(plants, "plant_id", "plant_type"), "device_id"
    )
    return joined.groupBy(*GOLD_GROUP_COLUMNS).agg(
        expr("sum(readings * listings) AS count")
    )


def aggregate_daily_health(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Count gold rows, reporting devices and abnormal rows, and average ``reading_1``, per plant and day."""
    per_device = readings.groupBy(
        "device_id", expr("date(reading_time) AS reading_date")
    ).agg(
        expr("count(1) AS readings"),
        expr(f"count_if({IS_ABNORMAL}) AS abnormal"),
        expr("sum(reading_1) AS voltage_sum"),
        expr("count(reading_1) AS voltages"),
    )
    return (
        per_device.join(count_plant_mappings(plants, "plant_id"), "device_id")
        .groupBy("plant_id", "reading_date")
        .agg(
            expr("sum(readings * listings) AS count"),
            expr("count(1) AS devices"),
            expr("sum(abnormal * listings) AS abnormal_rows"),
            expr(
                "try_divide(sum(voltage_sum * listings), sum(voltages * listings)) AS average"
            ),
        )
    )


def join_plants_by_effective_date(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Add the single plant each device was mapped to as of the reading date, or nulls if there is none.

    Effective periods are inclusive, and a bound that isn't a valid ``yyyy-MM-dd`` date is open-ended.
    Overlaps are resolved by latest start date, then smallest plant ID and type. The plant is resolved
    per device and period, then per device and day, so the work per device is bounded by the number of
    distinct dates rather than by its number of readings and mapping rows.
    """
    periods = plants.groupBy(
        "device_id",
        expr(f"{parse_field('start_date', DateType())} AS first_day"),
        expr(f"{parse_field('end_date', DateType())} AS last_day"),
    ).agg(
        expr(
            "min(struct(plant_id IS NULL, plant_id, plant_type IS NULL, plant_type)) AS plant"
        )
    )
    dated_readings = readings.selectExpr("*", "date(reading_time) AS _day")
    daily_mappings = materialize(
        dated_readings.select("device_id", "_day")
        .dropna()
        .distinct()
        .join(periods, "device_id")
        .filter("_day BETWEEN nvl(first_day, _day) AND nvl(last_day, _day)")
        .groupBy("device_id", "_day")
        .agg(
            expr("min(struct(first_day IS NULL, -unix_date(first_day), plant)) AS best")
        )
        .select("device_id", "_day", "best.plant.plant_id", "best.plant.plant_type")
    )
    enriched = join_dimension(
        dated_readings, daily_mappings, ["device_id", "_day"], "left"
    )
    return enriched.select(*readings.columns, "plant_id", "plant_type")


def count_devices_per_plant(
    devices: DataFrame, plants: DataFrame, by: str
) -> DataFrame:
    """Count devices per plant and ``by`` column, given one row per device. Unmapped devices have a null plant."""
    joined = devices.select("device_id", by).join(
        count_plant_mappings(plants, "plant_id"), "device_id", "left"
    )
    return joined.groupBy("plant_id", by).agg(expr("count(1) AS devices"))


def find_mapping_issues(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Find devices whose readings the gold join drops or duplicates, and mapped devices with no readings."""
    reading_keys = readings.selectExpr("device_id", "true AS is_reading")
    mapping_keys = plants.filter("device_id IS NOT NULL").selectExpr(
        "device_id", "false AS is_reading"
    )
    issue_expr = """
        CASE WHEN plant_rows = 0 THEN 'no_plant'
             WHEN reading_rows = 0 THEN 'no_readings'
             WHEN plant_rows > 1 THEN 'multiplied' END
    """
    return (
        reading_keys.union(mapping_keys)
        .groupBy("device_id")
        .agg(
            expr("count_if(is_reading) AS reading_rows"),
            expr("count_if(NOT is_reading) AS plant_rows"),
        )
        .selectExpr(
            "device_id",
            f"{issue_expr} AS issue",
            "reading_rows",
            "plant_rows",
            "reading_rows * plant_rows AS gold_rows",
        )
        .filter("issue IS NOT NULL")
    )


def suggest_device_id_corrections(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Find unmapped device IDs that differ from a mapped ID only by case, surrounding spaces or a repeated last letter.

    Each ID is normalized and looked up with an equi-join, which avoids pairwise comparisons.
    """
    mapped_ids = plants.selectExpr("device_id AS listed_id").distinct()
    normalized_id = regexp_replace(upper(trim("device_id")), r"([A-Z])\1++\z", "$1")
    return (
        readings.groupBy("device_id")
        .agg(normalized_id.alias("suggested_id"), expr("count(1) AS reading_rows"))
        .join(mapped_ids, expr("device_id = listed_id"), "left_anti")
        .join(mapped_ids, expr("suggested_id = listed_id"), "left_semi")
    )
