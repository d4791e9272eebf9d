"""Row sampling and deterministic pseudo-random values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def sample_by_hash(
    rows: DataFrame, fraction: float, seed: int, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Sample rows deterministically, keeping each key with probability ``fraction``.

    Selection uses a hash of the seed and the key. Unlike ``DataFrame.sample``, the result doesn't depend
    on file layout, task count or row order.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {fraction}")
    return rows.filter(
        f"shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 11) < {int(fraction * 2**53)}L"
    )


def hash_uniform_sql(seed: int, keys: Sequence[str] = ("id",)) -> str:
    """Build SQL for a uniform value in [0, 1) that, unlike ``rand(seed)``, depends only on the seed and the row's keys."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 16) / {2**48}D)"


def take_random_sample(
    rows: DataFrame, fraction: float = 0.001, max_rows: int = 10
) -> DataFrame:
    """Return a small random sample that differs between runs. The scan stops once ``max_rows`` are found."""
    return rows.sample(fraction).limit(max_rows)
