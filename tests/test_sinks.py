"""Tests that publishing is atomic and never deletes files written by an earlier run."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from funnelworks.errors import PublishRefused
from funnelworks.sinks import partitioned, read_published, list_superseded_folders
from funnelworks.sinks.partitioned import Batch, PartitionedTable, monthly_table
from funnelworks.sinks.snapshots import SnapshotTable
from funnelworks.storage import Journal, Location, create_scratch_folder
from tests.compare import assert_same_rows

DAILY_SCHEMA = "fecha date, n bigint"


def list_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def add(stored, updates):
    return stored.unionByName(updates).groupBy("fecha").sum("n").toDF("fecha", "n")


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_publish_replaces_snapshot_without_affecting_existing_readers(
    spark, output, file_format
):
    table = SnapshotTable(Location(spark, output), file_format)
    table.publish(spark.range(5))
    previous_df = table.read()
    previous_path = table.current_path()
    assert table.publish(spark.range(10, 12), metrics={"top": "max(id)"}) == {
        "filas": 2,
        "top": 11,
    }
    assert_same_rows(read_published(spark, output).collect(), [(10,), (11,)])
    assert previous_df.count() == 5
    assert list_superseded_folders(spark, output) == [previous_path]


def test_rejected_or_unchanged_snapshot_leaves_no_new_files(spark, output):
    table = SnapshotTable(Location(spark, output))
    table.publish(spark.range(5))
    files_before = list_files(output)
    with pytest.raises(PublishRefused, match="4 rows, 5 required"):
        table.publish(spark.range(4), min_rows=5)
    assert table.publish_if_changed(spark.range(4, -1, -1))["publicado"] is False
    assert list_files(output) == files_before


def test_failed_write_preserves_previous_snapshot(spark, output):
    table = SnapshotTable(Location(spark, output))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(5))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(0, 100, numPartitions=1).selectExpr(
                "IF(id < 99, id, raise_error('lost')) AS id"
            )
        )
    assert table.read().count() == 5


def test_merge_rewrites_only_affected_partitions(spark, frame, output):
    table = PartitionedTable(Location(spark, output), DAILY_SCHEMA, "fecha")
    table.merge(
        frame(DAILY_SCHEMA, ("2026-01-01", 1), ("2026-01-02", 2), (None, 3)), add
    )
    files_before = list_files(output)
    table.merge(frame(DAILY_SCHEMA, ("2026-01-02", 10), (None, 10)), add)
    assert dict(table.read().collect()) == {
        date(2026, 1, 1): 1,
        date(2026, 1, 2): 12,
        None: 13,
    }
    assert files_before < list_files(output)
    assert not any(
        "fecha=2026-01-01" in path.parts for path in list_files(output) - files_before
    )
    assert table.read([date(2026, 1, 2)]).count() == 1
    superseded = sorted(
        Path(folder).name for folder in list_superseded_folders(spark, output)
    )
    assert superseded == ["fecha=2026-01-02", "fecha=__HIVE_DEFAULT_PARTITION__"]


def test_merge_is_idempotent_for_replayed_batches(spark, frame, output):
    table = monthly_table(Location(spark, output), DAILY_SCHEMA)
    df = frame(DAILY_SCHEMA, ("2026-01-01", 1))
    for batch_id in (0, 0, 1, 1):
        table.merge(df, add, Batch("stream", batch_id))
    assert read_published(spark, output).first().n == 2
    with pytest.raises(PublishRefused, match="another checkpoint"):
        table.merge(df, add, Batch("other stream", 0))


def test_direct_read_fails_instead_of_duplicating_rewritten_partition(
    spark, frame, output
):
    table = PartitionedTable(Location(spark, output), DAILY_SCHEMA, "fecha")
    df = frame(DAILY_SCHEMA, ("2026-01-01", 1))
    table.merge(df, add)
    table.merge(df, add)
    with pytest.raises(Exception, match="CONFLICTING_DIRECTORY_STRUCTURES"):
        spark.read.parquet(output).count()


def test_append_compacts_partition_only_when_fragmented(
    spark, frame, output, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_PIECES", 2)
    table = monthly_table(Location(spark, output), DAILY_SCHEMA)
    superseded_counts = []
    for batch_id in (0, 1, 1, 2):
        table.append(
            frame(DAILY_SCHEMA, ("2026-01-01", batch_id)), Batch("stream", batch_id)
        )
        superseded_counts.append(len(list_superseded_folders(spark, output)))
    assert superseded_counts == [0, 0, 0, 2]
    assert sorted(row.n for row in table.read().collect()) == [0, 1, 2]


def test_journal_finds_latest_commit_without_directory_listing(
    spark, output, monkeypatch
):
    journal = Journal(Location(spark, output))
    journal.append({})
    with monkeypatch.context() as patch:
        patch.delattr(Location, "children")
        assert [journal.append({})["version"] for _ in range(20)] == list(range(2, 22))
    min(Path(output).glob("0*.json")).unlink()
    assert journal.latest()["version"] == 21


def test_merge_rejects_mismatched_partitioning(spark, frame, output):
    df = frame(DAILY_SCHEMA, ("2026-01-01", 1))
    monthly_table(Location(spark, output), DAILY_SCHEMA).merge(df, add)
    with pytest.raises(ValueError, match="was written as"):
        PartitionedTable(Location(spark, output), DAILY_SCHEMA, "fecha").merge(df, add)


def test_merge_can_delete_all_rows_in_partition(spark, frame, output):
    table = monthly_table(Location(spark, output), DAILY_SCHEMA)
    df = frame(DAILY_SCHEMA, ("2026-01-01", 1))
    table.create_if_absent(df)
    table.merge(df, lambda stored, updates: stored.exceptAll(updates))
    table.create_if_absent(df)
    assert table.read().isEmpty()


def test_second_writer_fails_on_commit_conflict(spark, output):
    journal = Journal(Location(spark, output))
    journal.append({"writer": "first"}, after=0)
    with pytest.raises(FileExistsError):
        journal.append({"writer": "second"}, after=0)
    assert [row.writer for row in spark.read.json(output).collect()] == ["first"]


def fake_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_folder_on_cluster_requires_shared_checkpoint_dir():
    assert create_scratch_folder(
        fake_cluster_session("hdfs:///shared"), "links"
    ).path.startswith("hdfs:///shared/links-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_cluster_session(None), "links")
