from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from logweir.sources.table import (
    RETAINED_VERSIONS,
    ConcurrentWriteError,
    LoadId,
    Table,
    list_obsolete_folders,
)
from tests.compare import frame, tuples
from tests.crashes import interrupt, start_new_run

SCHEMA = "number INT, part STRING"


@pytest.fixture
def reopen(spark, work_dir):
    return lambda: Table(spark, work_dir, SCHEMA, partition_by="part")


@pytest.fixture
def table(spark, reopen):
    table = reopen()
    table.append(frame(spark, [(1, "a"), (2, "b=/c")], SCHEMA))
    return table


def numbers(table: Table) -> list[int]:
    return sorted(number for number, _ in tuples(table.read()))


def test_empty_table_has_declared_schema(reopen):
    assert reopen().is_empty()
    assert reopen().read().dtypes == [("number", "int"), ("part", "string")]


def test_load_is_applied_exactly_once_after_reopening(spark, table, reopen):
    df = frame(spark, [(3, "a")], SCHEMA)
    table.append(df, LoadId("stream", 4))
    for load_id in (
        LoadId("stream", 4),
        LoadId("stream", 3),
        LoadId("other stream", 0),
    ):
        reopen().append(df, load_id)
    assert numbers(table) == [1, 2, 3, 3]


def test_rewrite_leaves_other_partitions_unchanged(table):
    original_files = table.read(["a"]).inputFiles()
    table.rewrite(["b=/c"], lambda df: df.withColumn("number", col("number") * 10))
    assert numbers(table) == [1, 20]
    assert table.read(["a"]).inputFiles() == original_files


def test_rewrite_drops_empty_partition(table):
    table.rewrite(["a"], lambda df: df.where("number > 5"))
    assert table.partitions() == ["b=/c"]


def test_failed_write_leaves_table_unchanged(table):
    error_expr = raise_error("staged failure").cast("int")
    with pytest.raises(PySparkException, match="staged failure"):
        table.rewrite(
            None, lambda df: df.withColumn("number", error_expr), LoadId("failing")
        )
    assert numbers(table) == [1, 2]
    assert not table.holds(LoadId("failing"))


def test_uncommitted_write_is_not_visible(spark, table):
    interrupt(
        lambda: table.overwrite(frame(spark, [(3, "a")], SCHEMA)), after_commits=0
    )
    assert numbers(table) == [1, 2]


def test_concurrent_appends_are_all_committed(spark, reopen):
    def append(writer_id: int) -> None:
        reopen().append(
            frame(spark, [(writer_id, "a")], SCHEMA), LoadId(f"writer {writer_id}")
        )
        for batch_id in range(5):
            reopen().replace([], None, LoadId(f"writer {writer_id}", batch_id))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append, range(6)))
    assert numbers(reopen()) == list(range(6))
    assert all(
        reopen().holds(LoadId(f"writer {writer_id}", 4)) for writer_id in range(6)
    )


def test_conflicting_rewrite_raises_concurrent_write_error(table, reopen):
    folders = table.folders(["a"])
    reopen().replace(folders, None)
    with pytest.raises(ConcurrentWriteError):
        table.replace(folders, table.read_folders(folders))
    assert numbers(table) == [2]


def test_replaced_files_remain_readable_until_sweep(table):
    snapshot_df = table.read()
    table.replace(table.folders(["a"]), None)
    assert snapshot_df.count() == 2
    table.sweep()
    assert list_obsolete_folders(table.root) == []


def test_sweep_deletes_files_replaced_by_any_table_instance_in_same_run(table, reopen):
    unrelated_file = Path(table.root.path, "notes.txt")
    unrelated_file.write_text("not the table's")
    reopen().replace(table.folders(["a"]), None)
    reopen().sweep()
    assert unrelated_file.exists()
    assert len(list(Path(table.root.path).rglob("*.parquet"))) == 1


def test_old_manifests_are_pruned(spark, table, reopen):
    for number in range(2 * RETAINED_VERSIONS):
        reopen().rewrite(["a"], lambda df: df.withColumn("number", lit(number)))
    reopen().sweep()
    assert len(list(Path(table.root.path).rglob("_manifest.json"))) == RETAINED_VERSIONS
    assert len(table.root.subfolders()) == RETAINED_VERSIONS + 1
    assert sorted(tuples(table.read_disk())) == sorted(tuples(table.read()))
    assert numbers(table) == [2, 5]


def test_obsolete_files_from_previous_run_are_listed_but_not_deleted(
    table, reopen, monkeypatch
):
    start_new_run(monkeypatch)
    reopened = reopen()
    reopened.replace(reopened.folders(["a"]), None)
    reopened.sweep()
    (obsolete_folder,) = list_obsolete_folders(reopened.root)
    assert list(Path(obsolete_folder).glob("*.parquet"))


def test_remove_rejects_folders_not_owned_by_current_run(table):
    for folder in (table.root, table.root / "version=1/../other"):
        with pytest.raises(PermissionError, match="not made in this run"):
            folder.remove()
