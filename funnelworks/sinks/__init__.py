"""Atomic publishing. Data is written to a new folder and made visible by a single commit record."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.sinks.partitioned import WRITE_PREFIX, PartitionedTable
from funnelworks.sinks.snapshots import COPY_PREFIX, SnapshotTable
from funnelworks.storage import Location


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a snapshot or partitioned table."""
    table = SnapshotTable(Location(spark, path))
    commit = table.commits.latest() or {}
    if "partitions" in commit:
        return PartitionedTable(table.folder, **commit["layout"]).read()
    return table.read()


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List data folders not referenced by the latest commit, for a retention job to delete between runs."""
    root = Location(spark, path)
    commit = SnapshotTable(root).commits.latest() or {}
    if "partitions" not in commit:
        snapshots = (name for name in root.children() if name.startswith(COPY_PREFIX))
        return [(root / name).path for name in snapshots if name != commit.get("copy")]
    writes = (name for name in root.children() if name.startswith(WRITE_PREFIX))
    fragments = (
        (write, partition)
        for write in writes
        for partition in (root / write).children()
    )
    return [
        (root / write / name).path
        for write, name in fragments
        if write not in commit["partitions"].get(name, ())
    ]
