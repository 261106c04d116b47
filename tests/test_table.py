from pathlib import Path

import pytest
from pyspark.sql import functions as F

from citylake.sources.table import (
    EMPTY_FILE_MESSAGE,
    EmptyFileError,
    NoDataError,
    Table,
)
from tests.helpers import create_df, values

SCHEMA = "part string, file string, n int"
INITIAL_ROWS = [
    ("a", "a1", 1),
    ("a", "a1", 2),
    ("a", "a2", 3),
    ("b:/ %", "b1", 4),
    (None, "c1", 5),
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, ["part"], sort_by=["n"])
    table.load(create_df(spark, SCHEMA, INITIAL_ROWS), ["file"])
    return table


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def test_missing_table_reads_as_empty_unless_required(spark, tmp_path):
    table = Table(spark, str(tmp_path / "missing"), SCHEMA)
    assert table.read().isEmpty() and table.read().columns == ["part", "file", "n"]
    with pytest.raises(NoDataError, match="missing"):
        table.require()


def test_upsert_appends_new_keys_without_rewriting_files(spark, table):
    files_before = list_data_files(table)
    table.upsert(create_df(spark, SCHEMA, [("a", "a3", 6), ("d", "d1", 7)]), ["file"])
    assert files_before < list_data_files(table)
    assert values(table.read(), "n") == [1, 2, 3, 4, 5, 6, 7]


def test_upsert_replaces_existing_keys_without_rewriting_other_partitions(spark, table):
    unaffected_files = {
        path for path in list_data_files(table) if path.parent.name.startswith("part=b")
    }
    for _ in range(2):
        table.upsert(
            create_df(spark, SCHEMA, [("a", "a1", 10), (None, "c1", 50)]), ["file"]
        )
        assert values(table.read(), "n") == [3, 4, 10, 50]
    assert unaffected_files and unaffected_files < list_data_files(table)
    assert not any("_updates" in path.parts for path in list_data_files(table))


def test_deleting_keys_can_empty_a_partition(spark, table):
    table.upsert(
        create_df(spark, SCHEMA, []),
        ["file"],
        retired=create_df(spark, SCHEMA, INITIAL_ROWS[2:]),
    )
    assert values(table.read(), "n") == [1, 2]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    for number in (6, 7):
        table.upsert(create_df(spark, SCHEMA, [("a", f"a{number}", number)]), ["file"])
    files_before = list_data_files(table)
    assert table.compact() == 1 and table.compact() == 0
    assert (
        len(files_before),
        len(list_data_files(table)),
        len(files_before & list_data_files(table)),
    ) == (5, 3, 2)
    assert values(table.read(), "n") == [1, 2, 3, 4, 5, 6, 7]


def test_interrupted_compaction_recovers_with_target_file_count(
    spark, table, monkeypatch
):
    def fail_during_publish(self, update):
        self.no_rows().drop("part").write.parquet(f"{self.path}/part=a", "overwrite")
        raise InterruptedError

    for start in range(6, 66, 20):
        table.append(
            create_df(spark, SCHEMA, [("a", "a3", n) for n in range(start, start + 20)])
        )
    file_count, partition_size = table.file_counts()["a",]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_during_publish)
        table.compact(partition_size - 1)
    table.finish_interrupted_update()
    assert (file_count, table.file_counts()["a",][0]) == (4, 2)
    assert values(table.read(), "n") == list(range(1, 66))


def test_upsert_interrupted_during_partition_swap_loses_no_data(
    spark, table, monkeypatch
):
    def fail_during_publish(self, update):
        self.read().limit(0).drop("part").write.parquet(
            f"{self.path}/part=a", "overwrite"
        )
        raise InterruptedError

    updates_df = create_df(spark, SCHEMA, [("a", "a1", 10), ("d", "d1", 7)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_during_publish)
        table.upsert(updates_df, ["file"])
    assert 3 not in values(table.read(), "n")
    table.upsert(updates_df, ["file"])
    assert values(table.read(), "n") == [3, 4, 5, 7, 10]


def test_reload_interrupted_during_partition_swap_completes_on_retry(
    spark, table, monkeypatch
):
    def fail_during_swap(self, partitions, df):
        df.limit(0).drop("part").write.parquet(f"{self.path}/part=a", "overwrite")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_swap", fail_during_swap)
        table.load(create_df(spark, SCHEMA, INITIAL_ROWS), ["file"])
    table.load(create_df(spark, SCHEMA, INITIAL_ROWS), ["file"])
    assert values(table.read(), "n") == [1, 2, 3, 4, 5]
    assert not Path(table.path, "_updates").exists()


def test_append_does_not_commit_stale_task_output_from_interrupted_write(spark, table):
    stale_task_dir = f"{table.path}/_temporary/0/task_202501010000_0001_m_000000/part=a"
    create_df(spark, "file string, n int", [("a3", 6)]).write.parquet(stale_task_dir)
    table.upsert(create_df(spark, SCHEMA, [("a", "a3", 6)]), ["file"])
    assert values(table.read(), "n") == [1, 2, 3, 4, 5, 6]


def test_corrupt_file_is_skipped_only_when_excluded_and_blocks_upsert(spark, table):
    # Create a synthetic corrupt file.
    corrupt_file = Path(table.path, "part=a", "broken.parquet")
    corrupt_file.write_text("not Parquet at all")
    (reported_file,) = table.damaged_files()
    assert values(table.without([reported_file]).read(F.col("part") == "a"), "n") == [
        1,
        2,
        3,
    ]
    with pytest.raises(Exception, match="broken.parquet"):
        table.read().collect()
    with pytest.raises(Exception, match="broken.parquet"):
        table.upsert(create_df(spark, SCHEMA, [("a", "a1", 10)]), ["file"])
    assert corrupt_file.exists()


def test_empty_file_in_escaped_path_is_reported_and_blocks_only_its_partition(
    spark, table
):
    (empty_file,) = Path(table.path).glob("part=b*/*.parquet")
    empty_file.write_bytes(b"")
    ((reported_file, error),) = table.damaged_files().items()
    assert (error, table.partition_of(reported_file)) == (
        EMPTY_FILE_MESSAGE,
        ("b:/ %",),
    )
    for read in (
        table.read,
        table.file_counts,
        lambda: table.read_partitions([("b:/ %",)]),
    ):
        with pytest.raises(EmptyFileError, match=empty_file.name):
            read()
    table.upsert(create_df(spark, SCHEMA, [("a", "a1", 10)]), ["file"])
    assert values(table.without([reported_file]).read(), "n") == [3, 5, 10]


def test_read_resolves_columns_by_name(spark, table):
    create_df(spark, "n int, extra int", [(9, 0)]).write.parquet(f"{table.path}/part=z")
    assert values(table.read(F.col("n") == 9)) == [("z", None, 9)]
