"""Skew-resistant joins between a fact table and a potentially large dimension table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from plantlake.functions.sql import quoted, make_unique_column_name
from plantlake.operators.tuning import fits_broadcast, is_estimated_small
from plantlake.sources.literal import create_local_dataframe

HOT_KEY_SAMPLE_FRACTION = 0.01
ROWS_PER_SALT = 50_000

# Default number of salts per key when the facts can't be sampled up front, as in a stream.
UNIFORM_SALTS = 32


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stream_salts: int = UNIFORM_SALTS,
    is_small: bool | None = None,
) -> DataFrame:
    """Run an inner or left equi-join on non-null keys without sending all rows of a hot key to one task.

    Broadcasts the dimension if it passes the size check, and falls back to :func:`join_salted` otherwise.
    Callers that join the same dimension repeatedly can run the check once and pass the result as ``is_small``.
    """
    _validate_join_type(how)
    if fits_broadcast(dimension) if is_small is None else is_small:
        return facts.join(broadcast(dimension), list(keys), how)
    return join_salted(facts, dimension, keys, how, stream_salts=stream_salts)


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    stream_salts: int = UNIFORM_SALTS,
) -> DataFrame:
    """Run an inner or left join, salting hot keys to spread their fact rows across tasks.

    Hot keys are detected from a sample of the facts, and only their dimension rows are replicated per
    salt. For streaming input, every key gets ``stream_salts`` salts.
    """
    _validate_join_type(how)
    hash_col, num_salts_col, salt_col = (
        make_unique_column_name(facts.columns + dimension.columns, name)
        for name in ("_key", "_salts", "_salt")
    )
    if facts.isStreaming:
        sides = [
            side.withColumn(num_salts_col, lit(stream_salts))
            for side in (facts, dimension)
        ]
    else:
        hot_keys = (
            []
            if is_estimated_small(facts)
            else _find_hot_keys(facts, keys, rows_per_salt)
        )
        if not hot_keys:
            return facts.join(dimension, list(keys), how)
        hot_keys_df = broadcast(
            create_local_dataframe(
                facts.sparkSession,
                hot_keys,
                f"{hash_col} bigint, {num_salts_col} bigint",
            )
        )
        sides = [
            side.withColumn(hash_col, _key_hash(facts, keys)).join(
                hot_keys_df, hash_col, "left"
            )
            for side in (facts, dimension)
        ]
    # Salt by input partition ID: it spreads even identical rows and is stable across task retries.
    salt_exprs = (
        f"spark_partition_id() % nvl({num_salts_col}, 1)",
        f"explode(sequence(0, nvl({num_salts_col}, 1) - 1))",
    )
    salted = [
        side.withColumn(salt_col, expr(salt_expr)).drop(hash_col, num_salts_col)
        for side, salt_expr in zip(sides, salt_exprs)
    ]
    return salted[0].join(salted[1], [*keys, salt_col], how).drop(salt_col)


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"a dimension join is 'inner' or 'left', not {how!r}")


def register_lookup(
    lookup_df: DataFrame,
    view_name: str,
    key: str,
    salt_columns: Sequence[str],
    num_salts: int = UNIFORM_SALTS,
) -> str:
    """Register a key-value table with unique keys as a temp view, and return a subquery that looks up ``key``.

    Spark runs the subquery as a join. If the table is too large to broadcast, that join is salted with
    a hash of ``salt_columns``.
    """
    lookup_df = lookup_df.toDF("_key", "_value")
    join_condition = f"_key = {quoted(key)}"
    if fits_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    else:
        lookup_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
        )
        join_condition += f" AND _salt = pmod(hash({', '.join(map(quoted, salt_columns))}), {num_salts})"
    lookup_df.createOrReplaceTempView(view_name)
    return f"(SELECT first(_value) FROM {view_name} WHERE {join_condition})"


def _key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to the fact table's types so that equal keys hash the same on both sides."""
    return xxhash64(*(col(key).try_cast(facts.schema[key].dataType) for key in keys))


def _find_hot_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> list[tuple[int, int]]:
    """Return the hashes of the most frequent keys and the number of salts each needs.

    Returns at most four keys per shuffle partition, so a key cut off by that limit fills under a quarter of one.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled_rows_per_salt = rows_per_salt * HOT_KEY_SAMPLE_FRACTION
    hot_key_counts = (
        facts.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(_key_hash(facts, keys).alias("key"))
        .count()
        .filter(f"count > {sampled_rows_per_salt}")
        .orderBy(desc("count"))
        .limit(4 * num_partitions)
    )
    return hot_key_counts.selectExpr(
        "key",
        f"least(bigint(ceil(count / {sampled_rows_per_salt})), {4 * num_partitions})",
    ).collect()
