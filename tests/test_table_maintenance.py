"""Tests for table restore, cloning, compaction, clustering and vacuum."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from plantlake.tables.changes import delete
from plantlake.tables.maintenance import (
    RetentionTooShortError,
    cluster,
    compact,
    deep_clone,
    restore,
    shallow_clone,
    vacuum,
)
from plantlake.tables.versioned import VersionedTable
from tests.support import list_data_files, to_local_path, collect_sorted_rows

FILE_BYTES = 40_000


def ids(table, as_of=None):
    return [row[0] for row in collect_sorted_rows(table.read(as_of).select("id"))]


def checksum(rows):
    return rows.selectExpr("count(1)", "bit_xor(xxhash64(*))").collect()


@pytest.fixture
def two_versions(spark, table):
    """Return a table where version 0 has IDs 0 to 3 in two partitions and version 1 deletes ID 0."""
    table.overwrite(spark.range(4), partition_by="id DIV 2")
    delete(table, "id = 0")
    return table


@pytest.fixture
def bulky_rows(spark):
    return spark.range(0, 20_000, 1, 4).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', concat('D', hash(id) % 200)) AS device",
        "nullif(string(pmod(hash(id, 1), 9)), '0') AS status",
        "md5(string(id)) AS ballast",
    )


def test_restore_creates_new_version(two_versions):
    assert restore(two_versions, two_versions.resolve(0).committed_at).number == 2
    assert [ids(two_versions, version_number) for version_number in (1, 2)] == [
        [1, 2, 3],
        [0, 1, 2, 3],
    ]


def test_deep_clone_references_only_its_own_data_files(database, two_versions):
    clone = database.table("clone")
    assert deep_clone(two_versions, clone, as_of=0).number == 0
    assert ids(clone) == [0, 1, 2, 3]
    assert all(
        file.is_relative_to(to_local_path(clone.location))
        for file in list_data_files(clone)
    )


def test_shallow_clone_copies_no_data_and_does_not_modify_source(
    spark, database, two_versions
):
    clone = database.table("clone")
    shallow_clone(two_versions, clone)
    assert not to_local_path(clone.data_folder).exists()
    delete(clone, "id = 3")
    two_versions.append(spark.range(9, 10))
    vacuum(clone, timedelta(0), check_retention=False)
    assert (ids(clone), ids(two_versions)) == ([1, 2], [1, 2, 3, 9])


@pytest.mark.parametrize(
    "rows_per_file", [300, 20_000], ids=["small files", "large files"]
)
def test_compaction_produces_files_near_target_size(table, bulky_rows, rows_per_file):
    table.overwrite(bulky_rows, rows_per_file=rows_per_file)
    report = compact(table, FILE_BYTES)
    assert table.latest().number == 1
    assert (
        report.files_after
        == len(list_data_files(table))
        <= 2 + 2 * report.bytes_after / FILE_BYTES
    )
    assert max(file.stat().st_size for file in list_data_files(table)) <= 2 * FILE_BYTES
    assert checksum(table.read()) == checksum(bulky_rows)


def test_compaction_skips_already_compact_partitions(spark, two_versions):
    two_versions.append(spark.range(3, 4))
    assert compact(two_versions).files_after == 2
    assert len(list_data_files(two_versions) & list_data_files(two_versions, 2)) == 1
    compact(two_versions)
    assert (two_versions.latest().number, ids(two_versions)) == (3, [1, 2, 3, 3])


def test_clustering_enables_data_skipping_on_either_column(table, bulky_rows):
    def get_scanned_file_fraction(column, value):
        row_groups = [
            pq.read_metadata(file).row_group(0) for file in list_data_files(table)
        ]
        column_stats = [
            row_group.column(bulky_rows.columns.index(column)).statistics
            for row_group in row_groups
        ]
        return sum(
            stats.has_min_max and stats.min <= value <= stats.max
            for stats in column_stats
        ) / len(column_stats)

    table.overwrite(bulky_rows)
    assert (
        get_scanned_file_fraction("device", "D42")
        == get_scanned_file_fraction("status", "3")
        == 1
    )
    cluster(table, ["device", "status"], FILE_BYTES // 2)
    assert get_scanned_file_fraction("device", "D42") < 0.5
    assert get_scanned_file_fraction("status", "3") < 0.5
    assert max(file.stat().st_size for file in list_data_files(table)) <= FILE_BYTES
    assert checksum(table.read()) == checksum(bulky_rows)


def test_vacuum_retains_recent_versions_and_rejects_short_retention(two_versions):
    with pytest.raises(RetentionTooShortError):
        vacuum(two_versions, timedelta(hours=1))
    assert vacuum(two_versions).removed == []
    assert ids(two_versions, 0) == [0, 1, 2, 3]


def test_vacuum_reports_but_does_not_delete_files_from_another_run(spark, two_versions):
    report = vacuum(
        VersionedTable(spark, two_versions.location),
        timedelta(0),
        check_retention=False,
    )
    assert report.removed == []
    assert [to_local_path(file).exists() for file in report.removable] == [True]
