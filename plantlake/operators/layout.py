"""Z-order clustering, so that filters can skip most files using Parquet min/max statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from plantlake.functions.sql import quoted
from plantlake.operators.slicing import Slicing

# About a million Z-values. Each extra bit grows the generated code, which soon exceeds the JVM's compilation limit.
_MAX_BITS = 20
_SPARE_BITS_PER_COLUMN = 4


def repartition_by_z_order(
    rows: DataFrame,
    columns: Sequence[str],
    partitions: int,
    row_count: int | None = None,
    partition_expr: str | None = None,
) -> DataFrame:
    """Repartition by Z-order into balanced partitions that each cover a narrow range of all ``columns``.

    Each column is ranked into range slices, and the bits of the ranks are interleaved. Ties are broken
    by a row hash, so a very frequent value is spread over many partitions.
    The SQL expression ``partition_expr``, such as a table's partitioning, takes precedence over the Z-order.
    """
    if not 1 <= len(columns) <= _MAX_BITS:
        raise ValueError(f"a table is clustered on 1 to {_MAX_BITS} columns")
    bits_per_column = min(
        partitions.bit_length() // len(columns) + _SPARE_BITS_PER_COLUMN,
        _MAX_BITS // len(columns),
    )
    ranked = rows
    rank_cols = [f"_rank_{index}" for index in range(len(columns))]
    for column, rank_col in zip(reversed(columns), rank_cols):
        ranked = Slicing.of(
            rows, [quoted(column)], 2**bits_per_column, row_count
        ).numbered(ranked, rank_col)
    z_value_expr = " | ".join(
        f"shiftleft(bigint(getbit({rank_col}, {bit})), {bit * len(rank_cols) + offset})"
        for bit in range(bits_per_column)
        for offset, rank_col in enumerate(rank_cols)
    )
    sort_keys = [*([expr(partition_expr)] if partition_expr else []), "_z", *columns]
    return (
        ranked.select(*rows.columns, expr(f"{z_value_expr} AS _z"))
        .repartitionByRange(partitions, *sort_keys, xxhash64(*rows.columns))
        .sortWithinPartitions(*sort_keys)
        .drop("_z")
    )
