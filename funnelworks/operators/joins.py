"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.relational import aggregate, with_columns, project
from funnelworks.operators.sizing import fits_broadcast, get_shuffle_partitions

# Keys are counted in hash buckets, so the cost does not depend on key cardinality.
# A session uses four buckets per shuffle partition, clamped to these bounds.
MIN_BUCKETS, MAX_BUCKETS = 4096, 1 << 20

# Minimum target row count per salt value. A bucket is salted once it exceeds both this and twice the mean.
ROWS_PER_SALT = 1000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    **salt_options: Any,
) -> DataFrame:
    """Join facts to an aggregated table, broadcasting it if small enough and using ``salted_join`` otherwise."""
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, **salt_options)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt: str = "spark_partition_id()",
    weight: str = "1",
    rows_per_slice: int = ROWS_PER_SALT,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to spread their fact rows across tasks.

    A first pass over ``facts`` finds the hot buckets, counting each row ``weight`` times, so ``facts``
    must be deterministic. Callers that can compute the ``find_hot_buckets`` result more cheaply can
    pass it as ``hot`` instead. Only lookup rows in hot buckets are replicated, once per salt value.
    The ``salt`` expression determines each fact row's salt value. It defaults to the input partition
    id, which also spreads exact duplicates and is stable across task retries.
    """
    salt_counts = (
        find_hot_buckets(facts, keys, weight, rows_per_slice) if hot is None else hot
    ).scalar()
    key_hash = F.xxhash64(*keys)
    num_salts = F.get(
        salt_counts, F.pmod(key_hash, F.lit(_bucket_count(facts))).cast("int")
    )
    facts, lookup = (
        with_columns(side, _hash=key_hash, _slices=num_salts)
        for side in (facts, lookup)
    )
    # A non-nullable salt avoids an inferred null filter on the scans, which would evaluate it a second time.
    salted_facts = with_columns(
        facts, _slice=f"coalesce(pmod({salt}, _slices), 0)"
    ).drop("_slices")
    replicated_lookup = with_columns(
        lookup, _slice="explode(sequence(0, _slices - 1))"
    ).drop("_slices")
    # With the hash as the first join key, the join's sort rarely has to compare strings.
    return salted_facts.join(replicated_lookup, ["_hash", "_slice", *keys], how).drop(
        "_hash", "_slice"
    )


def find_hot_buckets(
    facts: DataFrame,
    keys: Sequence[str],
    weight: str = "1",
    rows_per_slice: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return one row with an array of salt counts, one per hash bucket (at most ``MAX_BUCKETS`` integers)."""
    num_buckets = _bucket_count(facts)
    weighted = project(
        facts,
        bucket=F.pmod(F.xxhash64(*keys), F.lit(num_buckets)),
        size=f"bigint({weight})",
    )
    all_buckets = facts.sparkSession.sql(
        f"SELECT explode(sequence(0L, {num_buckets - 1})) AS bucket, 0L AS size"
    )
    histogram = aggregate(
        aggregate(weighted.union(all_buckets), ["bucket"], size="sum(size)"),
        [],
        sizes="sort_array(collect_list(struct(bucket, size))).size",
        fair=f"greatest({int(rows_per_slice)}, 2 * sum(size) / {num_buckets})",
    )
    return project(
        histogram,
        slices="transform(sizes, size -> int(greatest(ceil(size / fair), 1)))",
    )


def _bucket_count(df: DataFrame) -> int:
    return min(max(MIN_BUCKETS, 4 * get_shuffle_partitions(df)), MAX_BUCKETS)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows of non-skewed keys, which each fit in one task, and rows in hot buckets.

    ``hot`` is the result of ``find_hot_buckets``. Only the hot bucket ids and salt counts are broadcast.
    If there are none, Spark skips all work on the second DataFrame.
    """
    hot_buckets = hot.selectExpr("posexplode(slices) AS (_bucket, _slices)").where(
        "_slices > 1"
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_bucket_count(df))).cast("int")
    # A non-nullable bucket adds no filter to the scan, so both outputs can reuse an upstream shuffle.
    tagged = with_columns(df, _bucket=F.coalesce(bucket, F.lit(0))).join(
        F.broadcast(hot_buckets), "_bucket", "left"
    )
    return tagged.where("_slices IS NULL").select(df.columns), tagged.where(
        "_slices IS NOT NULL"
    ).select(df.columns)


def add_group_totals(df: DataFrame, key: str, /, **totals: str) -> DataFrame:
    """Add the ``totals`` aggregates to each row, grouped by ``key``, which must not be null.

    Non-skewed keys use a window function, which needs one shuffle. Hot keys are aggregated and joined
    back, with salting if needed. A first pass detects the hot keys, so ``df`` must be deterministic.
    """
    hot_buckets = find_hot_buckets(df, [key])
    regular, skewed = split_hot_keys(df, [key], hot_buckets)
    windowed = with_columns(
        regular,
        **{name: f"{expr} OVER (PARTITION BY {key})" for name, expr in totals.items()},
    )
    return windowed.unionByName(
        lookup_join(skewed, aggregate(skewed, [key], **totals), [key], hot=hot_buckets)
    )


def semi_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], **salt_options: Any
) -> DataFrame:
    """Return the rows whose key exists in ``lookup``."""
    return lookup_join(
        df, lookup.select(*keys).distinct(), keys, "left_semi", **salt_options
    )


def filter_by_key_range(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the min/max key range of ``lookup``, preserving every row that could join to it.

    Lead ids increase over time, so for recent leads the scan skips most of a log's history.
    """
    min_key, max_key = (
        lookup.selectExpr(f"{agg_func}({key})").scalar() for agg_func in ("min", "max")
    )
    return df.where(F.col(key).between(min_key, max_key))


def flag_membership(
    df: DataFrame, lookup: DataFrame, flag_col: str, key: str = "nid"
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the key occurs in ``lookup`` at least once.

    ``df`` should already be reduced to a few rows per key; its partitioning is then reused.
    """
    distinct_keys = aggregate(
        lookup.where(f"{key} IS NOT NULL"), [key], **{flag_col: "true"}
    )
    return with_columns(
        df.join(distinct_keys, key, "left"), **{flag_col: f"{flag_col} IS NOT NULL"}
    )


def outer_join_aggregates(
    baseline: DataFrame, candidate: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two aggregates for comparison. Null keys never match.

    ``lado`` records each row's origin: ``ambos`` (both), ``actual`` (baseline only) or ``regional`` (candidate only).
    """
    joined = project(baseline, "*", _trusted="true").join(
        project(candidate, "*", _candidate="true"), list(keys), "full"
    )
    side = "CASE WHEN _trusted AND _candidate THEN 'ambos' WHEN _trusted THEN 'actual' ELSE 'regional' END"
    return with_columns(joined, lado=side).drop("_trusted", "_candidate")
