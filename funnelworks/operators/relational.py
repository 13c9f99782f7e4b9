"""Projection, aggregation and union helpers that name output columns with keyword arguments."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelworks.functions.amounts import exact_sum
from funnelworks.functions.expressions import (
    Expr,
    as_column,
    alias_expr,
    quote_identifier,
)


def _build_select_list(
    kept: Iterable[Expr], derived: Mapping[str, Expr]
) -> list[Column]:
    return [
        *map(as_column, kept),
        *(alias_expr(expr, name) for name, expr in derived.items()),
    ]


def project(df: DataFrame, /, *kept: Expr, **derived: Expr) -> DataFrame:
    """Select the ``kept`` expressions, followed by the ``derived`` expressions aliased to their keyword names."""
    if all(isinstance(expr, str) for expr in (*kept, *derived.values())):
        return df.selectExpr(
            *kept,
            *(f"{expr} AS {quote_identifier(name)}" for name, expr in derived.items()),
        )
    return df.select(_build_select_list(kept, derived))


def with_columns(df: DataFrame, /, **columns: Expr) -> DataFrame:
    """Add or replace columns, preserving the position of existing ones."""
    return df.withColumns({name: as_column(expr) for name, expr in columns.items()})


def aggregate(df: DataFrame, keys: Sequence[Expr], /, **measures: Expr) -> DataFrame:
    """Group by ``keys`` and compute ``measures``. Empty ``keys`` yields a single global aggregate row."""
    return df.groupBy(_build_select_list(keys, {})).agg(
        *_build_select_list((), measures)
    )


def sums(*counts: str, amounts: Sequence[str] = ()) -> dict[str, Expr]:
    """Build measures for ``aggregate`` that sum each column under its own name, defaulting to 0."""
    count_sums: dict[str, Expr] = {name: f"coalesce(sum({name}), 0)" for name in counts}
    return count_sums | {name: exact_sum(name, default=0) for name in amounts}


def project_without_pushdown(
    df: DataFrame, /, *kept: Expr, **derived: Expr
) -> DataFrame:
    """Like ``project``, but block predicate pushdown for expensive expressions such as parsers.

    Spark pushes a downstream filter below a projection by inlining the projected expression, which
    would parse each row several times. Filters on a generator's output are not pushed down.
    """
    computed = project(df, *kept, _computed=F.struct(_build_select_list((), derived)))
    return computed.selectExpr("* EXCEPT (_computed)", "inline(array(_computed))")


def prepare_window_partitioning(df: DataFrame, *keys: str) -> tuple[DataFrame, str]:
    """Return a DataFrame and ``PARTITION BY`` clause for windows over many small groups with string keys.

    Spark sorts fastest when the 8-byte prefix of the first key differs, which is rare for phone numbers
    and campaign names. Prepending a hash of the keys speeds up the sort without changing the groups.
    """
    return (
        with_columns(df, _group=F.xxhash64(*keys)),
        f"PARTITION BY _group, {', '.join(keys)}",
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
        for f in StructType.fromDDL(schema)
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending ``source_col`` to identify the source of each row."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in sources.items()
    )


def snapshot_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return rows ``added`` or ``removed`` between snapshots (column ``cambio``), preserving duplicates.

    Summing +1 for new rows and -1 for old rows finds both kinds of change in a single shuffle.
    """
    signed = project(new, "*", _balance="1L").unionByName(
        project(old, "*", _balance="-1L")
    )
    changed = aggregate(signed, new.columns, _balance="sum(_balance)").where(
        "_balance <> 0"
    )
    exploded = project(changed, "*", _copy="explode(sequence(1, abs(_balance)))")
    return project(
        exploded, "IF(_balance > 0, 'added', 'removed') AS cambio", *new.columns
    )
