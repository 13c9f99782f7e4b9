"""Per-key deduplication and ranking. Rows are reduced map-side first, so hot keys stay cheap."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.expressions import Expr
from funnelworks.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_tagged,
)

_PRUNED_KEYS = 10_000


def deduplicate_by_key(
    df: DataFrame, key: str, columns: Sequence[str], **measures: Expr
) -> DataFrame:
    """Keep the first row per key, ordered by ``columns`` (ascending, nulls last).

    The ordering covers every returned column, so the result does not depend on input order. Optional
    ``measures`` are aggregated over all rows of the key, which requires the slower aggregation path.
    """
    if not measures:
        return top_k(
            df, [key], [F.asc_nulls_last(name) for name in columns], 1, "_place"
        ).selectExpr(key, *columns)
    sort_fields = ", ".join(f"{name} IS NULL AS _no_{name}, {name}" for name in columns)
    first_rows = aggregate(df, [key], _row=f"min(struct({sort_fields}))", **measures)
    return project(first_rows, key, *(f"_row.{name}" for name in columns), *measures)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order`` values per key; the remaining columns break ties."""
    sort_fields = [
        *order,
        *(name for name in df.columns if name not in {*keys, *order}),
    ]
    latest_rows = aggregate(df, keys, _row=f"max(struct({', '.join(sort_fields)}))")
    return project(
        latest_rows, *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def merge_by_source_priority(
    sources: Mapping[str, DataFrame], keys: Sequence[str], source_col: str
) -> DataFrame:
    """Keep the entire row from the first source that contains each key, even if its measures are null."""
    ranked = {
        name: with_columns(df, _trust=F.lit(-index))
        for index, (name, df) in enumerate(sources.items())
    }
    return latest_per_key(union_tagged(ranked, source_col), keys, ["_trust"]).drop(
        "_trust"
    )


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by the named columns, descending where a name has a leading ``-``. Null is the smallest value."""
    return df.orderBy(
        [
            F.desc_nulls_last(key[1:]) if key[0] == "-" else F.asc_nulls_first(key)
            for key in keys
        ]
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {int(k)}")


def prefilter_top_k(
    df: DataFrame, keys: Sequence[str], measure: str, k: int
) -> DataFrame:
    """Keep rows that could be in their key's top ``k`` by ``measure``, so ``top_k`` avoids a full sort.

    A column-pruned scan hashes each key's values into buckets and takes each bucket's maximum. At
    least ``k`` rows are at or above the k-th largest maximum, making it a safe lower bound. Bounds
    are broadcast only for the ``_PRUNED_KEYS`` keys with the most rows; other keys are not pruned.
    """
    non_null = with_columns(
        df.where(f"{measure} IS NOT NULL"), _key=f"struct({', '.join(keys)})"
    )
    bucket = f"pmod(xxhash64({measure}), {8 * int(k)})"
    bucket_stats = aggregate(
        non_null, [*keys, bucket], top=f"max({measure})", size="count(*)"
    )
    bounds = aggregate(
        bucket_stats,
        [f"struct({', '.join(keys)}) AS _key"],
        _bound=f"try_element_at(sort_array(collect_list(top), false), {int(k)})",
        size="sum(size)",
    )
    largest_key_bounds = bounds.orderBy(F.desc("size")).limit(_PRUNED_KEYS).drop("size")
    with_bounds = non_null.join(F.broadcast(largest_key_bounds), "_key", "left")
    return with_bounds.where(f"_bound IS NULL OR {measure} >= _bound").drop(
        "_key", "_bound"
    )


def value_with_max_weight(value: str, weight: str) -> Column:
    """Build an aggregate selecting the value with the greatest non-null weight; ties go to the smallest value."""
    return F.expr(
        f"min_by({value}, IF({weight} IS NULL, NULL, struct(-{weight}, {value})))"
    )
