"""Snapshot tables that are fully replaced on each refresh."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from funnelworks.errors import PublishRefused
from funnelworks.functions.expressions import Expr, alias_expr
from funnelworks.operators.relational import snapshot_diff
from funnelworks.sources.csv_files import CSV_OPTIONS
from funnelworks.storage import Journal, Location, ManagedFolder, Record

log = logging.getLogger(__name__)

COPY_PREFIX = "copy-"
_OPTIONS = {"parquet": {}, "json": {"ignoreNullFields": False}, "csv": CSV_OPTIONS}


@dataclass(frozen=True)
class StagedSnapshot:
    """A written but uncommitted snapshot, with the metrics collected during the write."""

    folder: ManagedFolder
    schema: str
    metrics: Record


class SnapshotTable:
    """A Parquet, JSON or CSV table that is replaced atomically, so readers always see a complete snapshot.

    Each snapshot has its own folder, and the latest record in ``_commits`` points to the current one.
    An interrupted run leaves the last committed snapshot in place.
    """

    def __init__(self, folder: Location, file_format: str = "parquet") -> None:
        self.folder = folder
        self.file_format = file_format
        self.commits = Journal(folder / "_commits")

    def exists(self) -> bool:
        """Return whether a snapshot has been published."""
        return self.commits.latest() is not None

    def current_path(self) -> str:
        """Return the path of the current snapshot's folder."""
        return (self.folder / self._current()["copy"]).path

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        commit = self._current()
        return self._load(
            self.folder / commit["copy"], commit["schema"], commit["format"]
        )

    def read_draft(self, staged: StagedSnapshot) -> DataFrame:
        """Read a staged snapshot before it is committed."""
        return self._load(staged.folder, staged.schema, self.file_format)

    def stage(
        self,
        df: DataFrame,
        min_rows: int = 0,
        metrics: Mapping[str, Expr] | None = None,
    ) -> StagedSnapshot:
        """Write a new snapshot, computing the row count (``filas``) and any other ``metrics`` in the same pass.

        A result with fewer than ``min_rows`` rows is rejected, since it likely indicates an upstream failure.
        """
        folder = ManagedFolder(self.folder, COPY_PREFIX)
        observation = Observation()
        metric_exprs = (
            alias_expr(expr, name)
            for name, expr in {"filas": "count(*)", **(metrics or {})}.items()
        )
        writer = df.observe(observation, *metric_exprs).write
        writer.save(folder.path, self.file_format, **_OPTIONS[self.file_format])
        staged = StagedSnapshot(folder, df.schema.toNullable().toDDL(), observation.get)
        if staged.metrics["filas"] < min_rows:
            folder.remove()
            raise PublishRefused(
                f"{self.folder.path}: {staged.metrics['filas']} rows, {min_rows} required"
            )
        return staged

    def commit(self, staged: StagedSnapshot, **metadata: object) -> Record:
        """Commit a staged snapshot and return its metrics. ``metadata`` is stored in the commit record."""
        layout = {
            "copy": staged.folder.name,
            "format": self.file_format,
            "schema": staged.schema,
        }
        self.commits.append(layout | staged.metrics | metadata)
        return staged.metrics

    def publish(
        self,
        df: DataFrame,
        min_rows: int = 0,
        metrics: Mapping[str, Expr] | None = None,
    ) -> Record:
        """Stage and commit a new snapshot."""
        return self.commit(self.stage(df, min_rows, metrics))

    def publish_if_changed(
        self, df: DataFrame, metrics: Mapping[str, Expr] | None = None
    ) -> Record:
        """Publish only if the rows differ from the current snapshot. Return the metrics and a ``publicado`` flag."""
        staged = self.stage(df, metrics=metrics)
        if (
            self.exists()
            and snapshot_diff(self.read_draft(staged), self.read()).isEmpty()
        ):
            staged.folder.remove()
            return staged.metrics | {"publicado": False}
        return self.commit(staged) | {"publicado": True}

    def _current(self) -> Record:
        commit = self.commits.latest()
        if commit is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return commit

    def _load(self, folder: Location, schema: str, file_format: str) -> DataFrame:
        return self.folder.spark.read.load(
            folder.path, file_format, schema, **_OPTIONS[file_format]
        )


class SideTables:
    """Best-effort auxiliary tables that must not block the main report.

    Tables staged inside the ``with`` block are committed if the block succeeds, and discarded if it fails.
    """

    def __init__(self, output: Location, file_format: str) -> None:
        self.output = output
        self.file_format = file_format
        self.drafts: list[tuple[SnapshotTable, StagedSnapshot]] = []
        self.failures: list[str] = []

    def __enter__(self) -> "SideTables":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        for table, staged in self.drafts:
            if exc_type is None:
                table.commit(staged)
            else:
                staged.folder.remove()

    def stage(
        self, name: str, build_fn: Callable[[], DataFrame], min_rows: int = 1
    ) -> None:
        """Stage one table. On failure, record the error and leave the last committed snapshot in place."""
        table = SnapshotTable(self.output / name, self.file_format)
        try:
            self.drafts.append((table, table.stage(build_fn(), min_rows)))
        except Exception as error:
            log.warning("the %s table was not refreshed: %s", name, error)
            self.failures.append(f"{name}: {error}")

    def warning(self) -> str | None:
        """Return a summary of refresh failures, or ``None`` if there were none."""
        return "; ".join(sorted(self.failures)) or None


def publish_snapshot(
    df: DataFrame, folder: Location, min_rows: int = 0, file_format: str = "parquet"
) -> DataFrame:
    """Replace the table in ``folder`` and return the published snapshot."""
    table = SnapshotTable(folder, file_format)
    table.publish(df, min_rows)
    return table.read()
