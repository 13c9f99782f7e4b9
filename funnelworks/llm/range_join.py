"""Sort-merge join of keys to their matching prefixes, using only Spark's built-in functions.

In sorted order, the keys with a given prefix form one interval, and any two such intervals are
either nested or disjoint. A sweep over interval starts, keys and interval ends can therefore
maintain a stack of open intervals, which holds exactly the prefixes matching the current key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelworks.operators.relational import with_columns, project, union_all
from funnelworks.operators.sizing import get_shuffle_partitions

# Keys are range-partitioned on sampled bounds. These limit the sample, which only affects load balancing.
_RANGES_PER_TASK = 4
_MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 8
_SPLITTER_BYTES = 256

_SWEEP_WINDOW_SQL = "OVER (PARTITION BY key_range ORDER BY position, step DESC ROWS UNBOUNDED PRECEDING)"


def join_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``probe`` with the ``stack`` of payloads for prefixes matching its ``key``, shortest first.

    ``prefixes`` must have a unique ``key`` and a ``payload``. Keys must be non-null, valid UTF-8. Both
    inputs can be any size and are scanned several times, so they should be materialized. Each key range
    is swept independently, and a prefix is replicated to every range that its interval overlaps.
    """
    range_bounds = _compute_range_bounds(
        probes.select("key").unionByName(prefixes.select("key"))
    )
    # 0xFF never occurs in valid UTF-8, so prefix + 0xFF sorts after every matching key and before all later keys.
    intervals = project(
        prefixes, "payload", opening="binary(key)", closing="concat(binary(key), X'FF')"
    )
    ranges_sql = f"sequence({_range_index_sql('opening', range_bounds)}, {_range_index_sql('closing', range_bounds)})"
    interval_events = project(
        intervals, "*", key_range=f"explode({ranges_sql})"
    ).selectExpr(
        "key_range", "payload", "stack(2, opening, 1, closing, -1) AS (position, step)"
    )
    (max_depth,) = (
        project(interval_events, depth=f"sum(step) {_SWEEP_WINDOW_SQL}")
        .selectExpr("coalesce(max(depth), 1)")
        .first()
    )

    probe_events = project(probes, "probe", position="binary(key)", step="0")
    events = union_all(
        [
            interval_events,
            with_columns(
                probe_events, key_range=_range_index_sql("position", range_bounds)
            ),
        ]
    )
    # Each stack level holds the interval most recently opened at that depth.
    level_exprs = (
        f"last(IF(step = 1 AND depth = {level + 1}, payload, NULL), true) {_SWEEP_WINDOW_SQL}"
        for level in range(max_depth)
    )
    events_with_levels = with_columns(
        with_columns(events, depth=f"int(sum(step) {_SWEEP_WINDOW_SQL})"),
        levels=f"array({', '.join(level_exprs)})",
    )
    return project(
        events_with_levels.where("step = 0"), "probe", stack="slice(levels, 1, depth)"
    )


def _compute_range_bounds(keys: DataFrame) -> list[bytes]:
    """Sample bounds that partition the keys into ranges of roughly equal size."""
    sample_size = (
        min(_RANGES_PER_TASK * get_shuffle_partitions(keys), _MAX_RANGES)
        * _SAMPLES_PER_RANGE
    )
    sample = keys.sample(fraction=min(1.0, sample_size / max(keys.count(), 1)), seed=0)
    rows = sample.selectExpr(f"substring(binary(key), 1, {_SPLITTER_BYTES})").collect()
    return sorted({b"", *(bytes(key) for (key,) in rows)})[::_SAMPLES_PER_RANGE]


def _range_index_sql(column: str, range_bounds: Sequence[bytes]) -> str:
    """Build a SQL binary search that counts the range bounds less than or equal to ``column``."""
    bounds_sql = ", ".join(f"X'{bound.hex()}'" for bound in range_bounds)
    strides_sql = ", ".join(
        str(1 << level) for level in reversed(range(len(range_bounds).bit_length()))
    )
    condition_sql = f"get(array({bounds_sql}), passed + stride - 1) <= {column}"
    return f"aggregate(array({strides_sql}), 0, (passed, stride) -> IF({condition_sql}, passed + stride, passed))"
