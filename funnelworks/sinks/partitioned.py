"""Partitioned Parquet tables that support upserts and appends."""

from collections.abc import Callable, Container, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.errors import PublishRefused
from funnelworks.operators.relational import (
    cached,
    with_columns,
    empty_frame,
    snapshot_diff,
)
from funnelworks.storage import Journal, Location, ManagedFolder, Record

# Takes the existing rows of the affected partitions and the updates; returns those partitions' new rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Deliberately not ``name=value``, so partition discovery cannot read multiple writes as one table.
WRITE_PREFIX = "write-"

# A partition with this many fragments is compacted on the next append.
MAX_PIECES = 64

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_VALUE_COLUMN = "partition_value"


class Batch(NamedTuple):
    """A stream ID and micro-batch number. Batch numbers restart with each new checkpoint."""

    stream: str
    number: int


class PartitionedTable:
    """A table where merges rewrite only changed partitions and appends rewrite only for compaction.

    Each write goes to a new folder, and the latest record in ``_commits`` maps each partition to
    its folders. A write therefore never modifies the files it is reading, and an interrupted
    write leaves the table unchanged. Only one writer at a time is supported.

    ``partition`` is a column in the schema or, with ``derived_as``, the alias of a SQL expression
    over it. Values are dates, months or bucket numbers, so cardinality does not grow with row count.

    The ``batch`` ID is committed with the data, and already committed batches are skipped. This makes
    replays idempotent even for additive merges. Batches from another stream are rejected because
    there is no way to tell which of their rows the table already contains.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        partition: str,
        derived_as: str | None = None,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.no_rows = empty_frame(folder.spark, schema)
        self.partition = partition
        self.derived_as = derived_as or partition
        self.commits = Journal(folder / "_commits")

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partition values."""
        state = self.current()
        return self._read(
            state,
            (
                state["partitions"]
                if partitions is None
                else self._folder_names(partitions)
            ),
        )

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the current contents of the partitions that ``rows`` map to."""
        state = self.current()
        return self._read(state, self._touched_by(rows) if state["partitions"] else ())

    def current(self) -> Record:
        """Return the latest commit, or the initial state if nothing has been committed."""
        layout = {
            "schema": " ".join(self.schema.split()),
            "partition": self.partition,
            "derived_as": self.derived_as,
        }
        state = self.commits.latest() or {
            "version": 0,
            "layout": layout,
            "partitions": {},
            "batch": None,
        }
        if state["layout"] != layout:
            raise ValueError(
                f"{self.folder.path} was written as {state['layout']}, not as {layout}"
            )
        return state | {"batch": state["batch"] and Batch(*state["batch"])}

    def create_if_absent(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it has no commits."""
        if self.current()["version"] == 0:
            self.replace(rows)

    def replace(self, rows: DataFrame, **metadata: object) -> None:
        """Overwrite the table with ``rows``. ``metadata`` carries over to later commits until overridden."""
        state = self.current()
        self._commit(rows, state["partitions"], state | metadata)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: MergeFunction,
        batch: Batch | None = None,
        **metadata: object,
    ) -> None:
        """Merge updates with the existing rows of their partitions, rewriting only partitions that change.

        The updates must be valid to store as is, because ``merge_fn`` is skipped when the table is empty.
        """
        if (state := self._admit(batch)) is None:
            return
        state |= metadata
        if not state["partitions"]:
            self._commit(updates, (), state)
            return
        with cached(updates):
            existing = self._read(state, self._touched_by(updates))
            with cached(merge_fn(existing, updates).to(self.no_rows.schema)) as merged:
                if changed := self._touched_by(snapshot_diff(merged, existing)):
                    self._commit(
                        merged.where(self._folder_name().isin(sorted(changed))),
                        changed,
                        state,
                    )
                elif batch is not None:
                    self.commits.append(state, after=state["version"])

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append rows and compact any partition that has reached ``MAX_PIECES`` fragments."""
        if (state := self._admit(batch)) is not None:
            to_compact = {
                name
                for name, writes in state["partitions"].items()
                if len(writes) >= MAX_PIECES
            }
            self._commit(
                rows.unionByName(self._read(state, to_compact)), to_compact, state
            )

    def _admit(self, batch: Batch | None) -> Record | None:
        """Validate a batch and return the base state for its commit, or ``None`` if already committed."""
        state = self.current()
        previous = state["batch"]
        if batch and previous and batch.stream != previous.stream:
            raise PublishRefused(
                f"{self.folder.path} was filled under another checkpoint; restore that one, or use a new output folder"
            )
        return (
            None
            if batch and previous and batch.number <= previous.number
            else state | {"batch": batch or previous}
        )

    def _folder_name(self) -> Column:
        return F.expr(
            f"concat('{self.partition}=', coalesce(string({self.derived_as}), '{_NULL_PARTITION}'))"
        )

    def _folder_names(self, values: Iterable[object]) -> set[str]:
        return {
            f"{self.partition}={_NULL_PARTITION if value is None else value}"
            for value in values
        }

    def _touched_by(self, rows: DataFrame) -> set[str]:
        return {
            name for (name,) in rows.select(self._folder_name()).distinct().collect()
        }

    def _read(self, state: Record, partition_names: Iterable[str]) -> DataFrame:
        fragments = (
            (write, name)
            for name in sorted(partition_names)
            for write in state["partitions"].get(name, ())
        )
        paths = [(self.folder / write / name).path for write, name in fragments]
        if not paths:
            return self.no_rows
        file_schema = self.no_rows.withColumnRenamed(
            self.partition, _PARTITION_VALUE_COLUMN
        ).schema
        return (
            self.folder.spark.read.schema(file_schema)
            .parquet(*paths)
            .toDF(*self.no_rows.columns)
        )

    def _commit(
        self, rows: DataFrame, replaced_partitions: Container[str], state: Record
    ) -> None:
        folder = ManagedFolder(self.folder, WRITE_PREFIX)
        rows = with_columns(
            rows.to(self.no_rows.schema),
            **dict.fromkeys([self.partition, _PARTITION_VALUE_COLUMN], self.derived_as),
        )
        # Rebalance so that small partitions produce one file and skewed ones are split across tasks.
        rows.hint("rebalance", self.partition).write.partitionBy(
            self.partition
        ).parquet(folder.path)
        retained = {
            name: writes
            for name, writes in state["partitions"].items()
            if name not in replaced_partitions
        }
        written = {
            name: [*retained.get(name, ()), folder.name] for name in folder.children()
        }
        if not written:
            folder.remove()
        self.commits.append(
            state | {"partitions": retained | written}, after=state["version"]
        )


def monthly_table(
    folder: Location, schema: str, date_column: str = "fecha"
) -> PartitionedTable:
    """Return a table partitioned by the ``yyyy-MM`` month of a date or timestamp column, for multi-year history."""
    return PartitionedTable(
        folder, schema, "mes", derived_as=f"date_format({date_column}, 'yyyy-MM')"
    )
