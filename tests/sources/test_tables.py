import pytest
from pyspark.sql import DataFrame

from ledgerwind.operators.changes import absent_rows
from ledgerwind.sources import files
from ledgerwind.sources.tables import AppendTable, VersionedTable
from ledgerwind.values import create_dataframe
from tests.support import collect_rows

SCHEMA = "id int, value string, part int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = VersionedTable(
        spark, str(tmp_path / "my table"), SCHEMA, partition_by="part"
    )
    table.replace_partitions(rows((1, "old", 1), (2, "old", 2)))
    return table


@pytest.mark.parametrize("partition_by", [None, "part"])
@pytest.mark.parametrize("small_batch", [0, 10])
def test_insert_if_absent_skips_existing_keys(
    spark, tmp_path, rows, monkeypatch, partition_by, small_batch
):
    monkeypatch.setattr("ledgerwind.sources.tables.MAX_BROADCAST_ROWS", small_batch)
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA, partition_by)
    assert collect_rows(table.read()) == []
    table.insert_if_absent(
        rows((1, "b", 1), (1, "c", 1), (None, "b", 1)), ["id"], ["value"]
    )
    table.insert_if_absent(
        rows((1, "a", 1), (None, "a", 1), (2, "a", 2)), ["id"], ["value"]
    )
    table.insert_if_absent(rows(), ["id"], ["value"])
    assert collect_rows(table.read()) == [(1, "b", 1), (2, "a", 2), (None, "b", 1)]


def test_orphaned_task_files_are_not_committed(spark, tmp_path, rows):
    batch_df = rows((1, "a", 1))
    batch_df.write.parquet(
        str(tmp_path / "table" / "_temporary" / "0" / "task_of_a_killed_run")
    )
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    table.insert_if_absent(batch_df, ["id"], ["value"])
    assert collect_rows(table.read()) == [(1, "a", 1)]


def test_merge_reads_and_rewrites_only_affected_partitions(table, rows):
    unaffected_files = table.read(["2"]).inputFiles()
    replaced_folder = table.folders()["1"]

    def merge_batch(existing_df, batch_df):
        assert collect_rows(existing_df) == [(1, "old", 1)]
        return existing_df.union(batch_df)

    table.merge(rows((3, "new", 1)), merge_batch)
    assert collect_rows(table.read()) == [(1, "old", 1), (2, "old", 2), (3, "new", 1)]
    assert table.read(["2"]).inputFiles() == unaffected_files
    [obsolete_folder] = table.obsolete_folders()
    assert obsolete_folder.endswith(replaced_folder)


def test_emptied_partition_does_not_return_stale_rows(table, rows):
    table.merge(rows((1, "old", 1)), DataFrame.subtract)
    assert collect_rows(table.read()) == [(2, "old", 2)]
    table.merge(rows((2, "old", 2)), DataFrame.subtract)
    assert collect_rows(table.read()) == []


@pytest.mark.parametrize("step", ["make_file", "publish_file"])
def test_failed_write_is_not_visible_and_retries_are_idempotent(
    table, rows, monkeypatch, step
):
    def fail_commit(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, step, fail_commit)
        table.merge(rows((3, "new", 1)), DataFrame.union, label="batch-1")
    assert collect_rows(table.read()) == [(1, "old", 1), (2, "old", 2)]
    # Another write claims the commit number that the failed write would have used.
    table.replace_partitions(rows((2, "old", 2)))

    for _ in range(2):
        table.merge(rows((3, "new", 1)), DataFrame.union, label="batch-1")
    assert collect_rows(table.read()) == [(1, "old", 1), (2, "old", 2), (3, "new", 1)]
    assert not table.has_label("1")


def test_rejects_path_or_glob_pattern_as_label(table):
    with pytest.raises(ValueError, match="label"):
        table.has_label("../*")


def test_read_does_not_list_commit_history(table, rows, monkeypatch):
    for commit_number in range(2, 10):
        table.set_partition(
            1, rows((commit_number, "new", 1)), label=f"batch-{commit_number}"
        )
        assert table.last_commit().number == commit_number
    patterns, original_glob = [], files.glob
    monkeypatch.setattr(
        files,
        "glob",
        lambda spark, pattern: patterns.append(pattern)
        or original_glob(spark, pattern),
    )
    assert collect_rows(table.read()) == [(2, "old", 2), (9, "new", 1)]
    assert len(patterns) < 10 and not any("*" in pattern for pattern in patterns)


def test_file_io_per_batch_is_bounded_for_increasing_ids(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("ledgerwind.sources.tables.IDS_PER_RANGE", 20)
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA, ranged_by="id")
    input_file_counts = []

    def spy_absent_rows(existing_df, *args):
        input_file_counts.append(len(existing_df.inputFiles()))
        return absent_rows(existing_df, *args)

    monkeypatch.setattr("ledgerwind.sources.tables.absent_rows", spy_absent_rows)
    for start in range(0, 200, 10):
        batch_df = rows(
            *[(row_id, f"from {start}", 0) for row_id in range(start - 1, start + 10)]
        )
        table.insert_if_absent(batch_df, ["id"], ["value"])
    assert collect_rows(table.read()) == [
        (row_id, f"from {max(0, row_id) // 10 * 10}", 0) for row_id in range(-1, 200)
    ]
    assert 0 < max(input_file_counts) <= 2 and len(table.read().inputFiles()) == 20


def test_range_partition_count_is_bounded_for_sparse_and_null_ids(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("ledgerwind.sources.tables.MAX_RANGES", 4)
    table = AppendTable(spark, str(tmp_path), SCHEMA, ranged_by="id")
    batch_df = rows(
        (None, "a", 0), *[(row_id, "a", 0) for row_id in range(-(2**31), 2**31, 10**8)]
    )
    for _ in range(2):
        table.insert_if_absent(batch_df, ["id"], ["value"])
    assert collect_rows(table.read()) == collect_rows(batch_df)
    assert len(list(tmp_path.glob("id_range=*"))) == 4


def test_read_fails_on_incompatible_table_layout(spark, tmp_path, rows):
    AppendTable(spark, str(tmp_path), SCHEMA).append(rows((1, "a", 1)))
    files.make_file(spark, f"{tmp_path}/_commits/000000000001_0123456789ab_")
    path = str(tmp_path)
    for table in (
        AppendTable(spark, path, SCHEMA, ranged_by="id"),
        VersionedTable(spark, path, SCHEMA, "part"),
    ):
        with pytest.raises(ValueError, match="another layout"):
            table.read()
