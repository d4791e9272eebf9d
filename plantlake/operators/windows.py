"""Dashboard metrics for batch and streaming: counts and mean voltage over sliding windows.

Totals store the sum and count behind each mean, so they can be merged across
batches. :func:`select_window_metrics` converts them to the final dashboard metrics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, window

from plantlake.operators.plants import count_plant_mappings, join_plants
from plantlake.operators.tuning import coalesce_if_small
from plantlake.schemas import STATUS

WINDOW_LENGTH = "2 minutes"
WINDOW_SLIDE = "1 minute"
DISPLAY_ROWS = 10

WINDOW_COLUMNS = ("window_start", "window_end")
FLEET_GROUP_COLUMNS = ("device_type", STATUS)
PLANT_GROUP_COLUMNS = ("plant_id", "plant_type", *FLEET_GROUP_COLUMNS)
TOTAL_COLUMNS = ("count", "voltage_sum", "voltages")

_DISPLAY_ORDER = ("device_type", "plant_id", "plant_type", STATUS)


def compute_average_voltage(readings: DataFrame) -> DataFrame:
    """Compute the all-time mean of ``reading_1`` per device type and status."""
    return readings.groupBy(*FLEET_GROUP_COLUMNS).agg(expr("avg(reading_1) AS average"))


def aggregate_window_totals(
    readings: DataFrame,
    group_columns: Sequence[str] = FLEET_GROUP_COLUMNS,
    window_duration: str = WINDOW_LENGTH,
    slide_duration: str = WINDOW_SLIDE,
    weight: str = "1L",
) -> DataFrame:
    """Aggregate totals per sliding window and group, weighting each reading by ``weight``.

    ``count`` only includes readings with a non-null device type.
    """
    return (
        readings.groupBy(
            window("reading_time", window_duration, slide_duration), *group_columns
        )
        .agg(
            expr(f"sum(IF(device_type IS NULL, 0, {weight})) AS count"),
            expr(f"sum(nvl(reading_1, 0D) * {weight}) AS voltage_sum"),
            expr(f"sum(IF(reading_1 IS NULL, 0, {weight})) AS voltages"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            *group_columns,
            *TOTAL_COLUMNS,
        )
    )


def aggregate_plant_window_totals(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Aggregate window totals per plant. A reading counts once per plant dimension row matching its device."""
    return aggregate_window_totals_from_mappings(
        readings, count_plant_mappings(plants, "plant_id", "plant_type")
    )


def aggregate_window_totals_from_mappings(
    readings: DataFrame, mapping_counts: DataFrame
) -> DataFrame:
    """Aggregate window totals per plant using the precomputed output of :func:`count_plant_mappings`."""
    return aggregate_window_totals(
        join_plants(readings, mapping_counts), PLANT_GROUP_COLUMNS, weight="listings"
    )


def merge_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of partial totals by summing them per group."""
    keys = [name for name in left.columns if name not in TOTAL_COLUMNS]
    return (
        left.unionByName(right)
        .groupBy(*keys)
        .agg(*(expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS))
    )


def with_average(totals: DataFrame) -> DataFrame:
    """Add the mean of ``reading_1``, which is null for a group without values."""
    return totals.selectExpr("*", "try_divide(voltage_sum, voltages) AS average")


def select_window_metrics(totals: DataFrame) -> DataFrame:
    """Return the ``count`` and ``average`` for each window and group."""
    return with_average(totals.drop("average")).drop("voltage_sum", "voltages")


def get_latest_windows(windows: DataFrame, rows: int = DISPLAY_ROWS) -> DataFrame:
    """Return the top rows in display order: latest window first, then by device type, plant and status."""
    tiebreakers = [name for name in _DISPLAY_ORDER if name in windows.columns]
    return windows.orderBy(desc("window_start"), *tiebreakers).limit(rows)


def compute_cross_join_metrics(
    readings: DataFrame, plants: DataFrame, rows: int = DISPLAY_ROWS
) -> DataFrame:
    """Compute the latest window metrics for a cross join of readings and the plant dimension.

    The full join is never executed. A group's count is the fleet count times the plant's dimension row count,
    and its average is the fleet average. The top ``rows`` groups in display order can only come from the
    top ``rows`` fleet groups and the top ``rows`` plants.
    """
    top_plants = (
        coalesce_if_small(plants)
        .groupBy("plant_id", "plant_type")
        .agg(expr("count(1) AS listings"))
        .orderBy("plant_id", "plant_type")
        .limit(rows)
        .selectExpr("collect_list(struct(plant_id, plant_type, listings))")
    )
    metrics_with_plants = get_latest_windows(
        select_window_metrics(aggregate_window_totals(readings)), rows
    ).withColumn("plants", top_plants.scalar())
    plant_metrics = metrics_with_plants.selectExpr("*", "inline(plants)")
    return get_latest_windows(
        plant_metrics.selectExpr(
            *WINDOW_COLUMNS,
            *PLANT_GROUP_COLUMNS,
            "count * listings AS count",
            "average",
        ),
        rows,
    )
