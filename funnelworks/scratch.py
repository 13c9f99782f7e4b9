"""Intermediate tables in the scratch directory shared by all executors.

Materializing a table truncates its lineage, so losing an executor recomputes at most part of one
step. It also gives later joins accurate size statistics for deciding whether to broadcast it.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from funnelworks.storage import ManagedFolder, create_scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.purpose = purpose
        self._root = create_scratch_folder(spark, purpose)
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._root.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a temporary table that is valid until the context exits."""
        folder = ManagedFolder(self._root, "step-")
        table = _write_and_reload(df, folder)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete intermediate tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the final result so that it remains available after the context exits."""
        return materialize(df, f"{self.purpose}-result")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back. The scratch directory's owner handles cleanup."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, purpose))


def _write_and_reload(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(folder.path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
