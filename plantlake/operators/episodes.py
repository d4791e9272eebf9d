"""Episode detection (gaps and islands): consecutive device readings that meet a condition, such as being faulty."""

from pyspark.sql import DataFrame

from plantlake.operators.ordering import with_neighbours
from plantlake.operators.repair import DEVICE_KEY, DEVICE_ORDER_COLUMNS, device_slicing
from plantlake.operators.slicing import Slicing


def find_episodes(
    readings: DataFrame, condition: str, slicing: Slicing | None = None
) -> DataFrame:
    """Return one row per episode with its device, ``first_id``, ``first_time``, ``last_time`` and ``over_at``.

    ``over_at`` is the time of the device's next reading, or null if the episode is ongoing. Readings
    with a null device or time are ignored. Episodes are built from their boundary rows alone, so even
    a very long episode never has to be shuffled into a single task.
    """
    valid_readings = readings.dropna(subset=["device_id", "reading_time"])
    flagged = valid_readings.selectExpr(
        *DEVICE_KEY, *DEVICE_ORDER_COLUMNS, f"({condition}) IS TRUE AS inside"
    )
    slicing = slicing or device_slicing(flagged)
    boundaries = (
        with_neighbours(
            flagged,
            DEVICE_KEY,
            DEVICE_ORDER_COLUMNS,
            ["reading_time", "inside"],
            "inside",
            slicing,
        )
        .selectExpr(
            *DEVICE_KEY,
            *DEVICE_ORDER_COLUMNS,
            "previous.inside IS NOT TRUE AS opens",
            "next.inside IS NOT TRUE AS closes",
            "struct(reading_time AS last_time, next.reading_time AS over_at) AS ending",
        )
        .filter("opens OR closes")
    )
    return (
        with_neighbours(
            boundaries, DEVICE_KEY, DEVICE_ORDER_COLUMNS, ["ending"], "opens", slicing
        )
        .selectExpr(
            *DEVICE_KEY,
            "id AS first_id",
            "reading_time AS first_time",
            "IF(closes, ending, next.ending) AS end",
        )
        .select(*DEVICE_KEY, "first_id", "first_time", "end.*")
    )
