"""Tests for detecting and repairing silent data loss. All data and corruption are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from citylake import cli
from citylake.operators.reconcile import (
    compare_fingerprints,
    compare_tables,
    compute_fingerprints,
)
from citylake.plans import air, bikes
from citylake.sources.history import CorruptHistoryError
from citylake.sources.paths import LakePath
from tests.helpers import create_df, values
from tests.test_jobs import stop
from tests.test_recovery import counts
from tests.test_updates import (
    SNAPSHOT_FILE,
    corrupt_data_file,
    make_air_document,
    make_snapshot_df,
)

SCHEMA = "key string, a int, b int, nested struct<x: int, y: int>"


def test_tables_are_compared_as_multisets_of_whole_rows(spark):
    common_rows = [("same", 1), ("same", 1), ("same", 2), (None, 1)]
    expected_rows = [
        ("gone", 1),
        ("moved", 1),
        ("inner", 1, 1, {"x": 1}),
        *[("pairs", 1)] * 2,
    ]
    actual_rows = [
        ("extra", 1),
        ("moved", None, 1),
        ("inner", 1, 1, {"y": 1}),
        *[("pairs", 2)] * 2,
    ]
    reordered_df = create_df(spark, SCHEMA, common_rows[::-1] + actual_rows).select(
        "nested", "b", "a", "key"
    )
    assert values(
        compare_tables(
            create_df(spark, SCHEMA, common_rows + expected_rows), reordered_df, ["key"]
        )
    ) == [
        (None, 1, 1, "equal"),
        ("extra", 0, 1, "unexpected"),
        ("gone", 1, 0, "missing"),
        ("inner", 1, 1, "different"),
        ("moved", 1, 1, "different"),
        ("pairs", 2, 2, "different"),
        ("same", 3, 3, "equal"),
    ]
    assert (
        values(compare_tables(reordered_df.limit(0), reordered_df.limit(0), ["key"]))
        == []
    )


def test_comparison_falls_back_to_row_counts_without_recorded_fingerprints(spark):
    recorded_df = create_df(spark, "key string, row_count long", [("a", 1), ("b", 2)])
    actual_df = compute_fingerprints(
        create_df(spark, SCHEMA, [("a", 1), ("b", 1)]), ["key"]
    )
    comparison_df = compare_fingerprints(recorded_df, actual_df, ["key"])
    assert values(comparison_df, "key", "status") == [
        ("a", "equal"),
        ("b", "different"),
    ]


def test_interrupted_restore_of_corrupt_documents_completes_on_retry(
    spark, lake, monkeypatch
):
    history = lake.bronze_history("air")
    documents_df = create_df(
        spark,
        "air_snapshots",
        [make_air_document(1, "a"), make_air_document(2, "b", "2025-01-17")],
    )
    history.land(documents_df)
    for part_file, truncated_size in zip(
        Path(history.path).glob("rows/*/*/*.parquet"), (0, 100), strict=True
    ):
        part_file.write_bytes(part_file.read_bytes()[:truncated_size])
    assert values(history.verify(), "status") == ["missing", "missing"]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LakePath, "create", stop)
        history.restore(documents_df)
    with pytest.raises(CorruptHistoryError):
        history.read()
    assert history.restore(documents_df) == 2
    assert values(history.read()) == values(documents_df)


def test_verify_command_fails_until_lake_is_repaired(spark, lake, capsys, monkeypatch):
    rebuilt_roots = []
    monkeypatch.setattr(
        cli, "rebuild_gold", lambda lake, _: rebuilt_roots.append(lake.root)
    )
    lake.bronze_bikes.land(make_snapshot_df(spark, 5))
    assert cli.main(["verify", "silver", "--lake", lake.root]) == 1
    assert SNAPSHOT_FILE in capsys.readouterr().out and not rebuilt_roots
    assert cli.main(["verify", "silver", "--mend", "--lake", lake.root]) == 0
    assert counts(lake) == [5] and rebuilt_roots == [lake.root]
    for layer in ("history", "gold-air"):
        assert cli.main(["verify", layer, "--lake", lake.root]) == 0
