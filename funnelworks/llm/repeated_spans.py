"""Exact substring deduplication: remove all long repeated byte strings using sharded suffix arrays.

A *window* is a substring of the minimum length. Equal windows have the same anchor, so all
duplicates of a window lie in the text *fragments* around that anchor's occurrences:

1. Count anchors and prune those that occur once, since their windows are unique.
2. Extract the remaining fragments and deduplicate them, keeping a count of copies.
3. Split the fragments of hot anchors, which are too frequent for one task, using longer anchors.
4. Shard fragments by anchor. Equal windows are adjacent in each shard's suffix array.

Shards emit the unique windows, each of which belongs to a single document. All other candidate
windows are duplicates, which avoids joining results back to every copy of a common passage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.anchors import RUNS_SCHEMA, compute_anchor_runs
from funnelworks.llm.arrays import Ragged
from funnelworks.llm.documents import (
    DOC_KEY,
    DOC_REPARTITION_OPTIONS,
    join_results,
    select_with_key,
)
from funnelworks.llm.suffix_array import compute_lcp_array, build_suffix_array
from funnelworks.llm.workers import make_arrow_udf
from funnelworks.operators.joins import find_hot_buckets, lookup_join
from funnelworks.operators.relational import (
    aggregate,
    project_without_pushdown,
    with_columns,
    project,
    union_all,
)
from funnelworks.scratch import Scratch

MIN_BYTES = 200

# Anchors with more distinct fragments than this are split. This bounds shard size without affecting results.
MAX_ANCHOR_FRAGMENTS = 2048
_SHARD_FRAGMENTS = 1024

# Separates the fragments in a shard so that a run of identical bytes never spans multiple fragments.
_SEPARATOR = 0xFF


def _anchor_runs_column(
    df: DataFrame, column: str, width: int, anchor_bytes: int
) -> Column:
    def find_anchor_runs(content: pa.Array) -> pa.Array:
        return compute_anchor_runs(Ragged.from_text(content), width, anchor_bytes)

    return make_arrow_udf(df.sparkSession, find_anchor_runs, RUNS_SCHEMA)(column)


def _find_candidate_runs(docs: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Find each document's ``runs`` of windows whose anchor occurs more than once in the corpus."""
    doc_runs = scratch.store(
        select_with_key(
            docs, runs=_anchor_runs_column(docs, "text", width, max(width // 3, 1))
        )
    )
    runs = doc_runs.selectExpr(*DOC_KEY, "inline(runs)")
    repeated_anchors = scratch.store(
        aggregate(runs, ["anchor"], n_places="sum(n_places)").where("n_places > 1")
    )
    hot_buckets = find_hot_buckets(repeated_anchors, ["anchor"], "n_places")
    candidate_runs = lookup_join(
        runs,
        repeated_anchors,
        ["anchor"],
        "left_semi",
        hot=hot_buckets,
        **DOC_REPARTITION_OPTIONS,
    )
    candidates = scratch.store(
        aggregate(
            candidate_runs, DOC_KEY, runs="collect_set(struct(start, stop, anchor))"
        )
    )
    scratch.release(doc_runs, repeated_anchors)
    return candidates


def _extract_fragments(sources: DataFrame, width: int) -> DataFrame:
    """Extract the distinct fragments covered by the ``runs`` of each ``content``, at document offset ``origin``.

    A fragment's ``DOC_KEY`` and ``origin`` are only meaningful when ``copies`` is 1.
    """
    fragment_sql = (
        f"substring(whole, run.start + 1, run.stop - run.start + {width - 1})"
    )
    fields_sql = (
        f"run.anchor AS anchor, origin + run.start AS origin, {fragment_sql} AS content"
    )
    # Bind the content to a lambda variable so it is copied out of the row once instead of once per run.
    extract_sql = f"transform(array(content), whole -> transform(runs, run -> struct({fields_sql})))[0]"
    fragments = sources.selectExpr(*DOC_KEY, "copies", f"inline({extract_sql})")
    location_aggs = {name: f"min({name})" for name in (*DOC_KEY, "origin")}
    return aggregate(
        fragments, ["anchor", "content"], copies="sum(copies)", **location_aggs
    )


def _split_skewed_anchors(
    fragments: DataFrame, width: int, max_fragments: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Split hot anchors, preserving all windows, and return the fragments and an upper bound on their count.

    Longer anchors are more selective. The last pass uses the full window, so its copies collapse into one row.
    """
    non_skewed_parts = []
    n_fragments = fragments.count()
    for anchor_bytes in (width - width // 12, width):
        anchor_counts = aggregate(fragments, ["anchor"], size="count(*)")
        hot_anchors = scratch.store(anchor_counts.where(f"size > {max_fragments}"))
        if hot_anchors.isEmpty():
            break
        non_skewed_parts.append(
            lookup_join(
                fragments,
                hot_anchors,
                ["anchor"],
                "left_anti",
                **DOC_REPARTITION_OPTIONS,
            )
        )
        hot_fragments = lookup_join(
            fragments, hot_anchors, ["anchor"], "left_semi", **DOC_REPARTITION_OPTIONS
        )
        reanchored = scratch.store(
            hot_fragments.withColumn(
                "runs",
                _anchor_runs_column(hot_fragments, "content", width, anchor_bytes),
            )
        )
        fragments = scratch.store(_extract_fragments(reanchored, width))
        n_fragments += fragments.count()
    return union_all([*non_skewed_parts, fragments]), n_fragments


def _unique_windows(fragments: DataFrame, n_fragments: int, width: int) -> DataFrame:
    """Return each document's ``[start, stop)`` ranges of windows that occur only once in the corpus."""

    def search_shard(shard: pa.Table) -> pa.Table:
        texts = Ragged.from_text(shard["content"].combine_chunks()).padded(
            0, 1, _SEPARATOR
        )
        windows = texts.window_starts(width + 1)
        is_window = np.zeros(len(texts.values), bool)
        is_window[windows.values] = True
        suffixes = build_suffix_array(texts.values, width)
        suffixes = suffixes[is_window[suffixes]]
        equals_next = compute_lcp_array(texts.values, suffixes, width) == width
        is_unique = np.zeros(len(texts.values), bool)
        is_unique[windows.values] = shard["copies"].to_numpy()[windows.rows] == 1
        is_unique[suffixes[:-1][equals_next]] = is_unique[suffixes[1:][equals_next]] = (
            False
        )
        starts, stops = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        shift = shard["origin"].to_numpy()[rows] - texts.offsets[rows]
        ranges = {
            "start": (starts + shift).astype(np.int32),
            "stop": (stops + shift).astype(np.int32),
        }
        return pa.table({name: shard[name].take(rows) for name in DOC_KEY} | ranges)

    shards = with_columns(
        fragments,
        shard=f"pmod(xxhash64(anchor), {n_fragments // _SHARD_FRAGMENTS + 1})",
    ).groupBy("shard")
    return shards.applyInArrow(
        search_shard, "doc bigint, version int, start int, stop int"
    )


def _find_repeated_spans(
    suspects: DataFrame, unique_ranges: DataFrame, width: int
) -> DataFrame:
    """Find each document's maximal byte ``spans`` covered by non-unique candidate windows.

    A run of repeated windows starts where a candidate run starts or a unique range ends, and ends
    where a candidate run ends or a unique range starts, so the sorted starts and ends can be zipped.
    """
    boundaries = union_all(
        [
            suspects.selectExpr(*DOC_KEY, "runs.start AS opens", "runs.stop AS closes"),
            unique_ranges.selectExpr(
                *DOC_KEY, "array(stop) AS opens", "array(start) AS closes"
            ),
        ]
    )
    sorted_boundaries = aggregate(
        boundaries,
        DOC_KEY,
        **{
            side: f"sort_array(flatten(collect_list({side})))"
            for side in ("opens", "closes")
        },
    )
    repeated_runs = project_without_pushdown(
        sorted_boundaries,
        *DOC_KEY,
        runs="filter(arrays_zip(opens, closes), run -> run.opens < run.closes)",
    )
    first_runs_sql = f"filter(runs, (run, n) -> n = 0 OR run.opens - get(runs, n - 1).closes >= {width})"
    last_runs_sql = f"filter(runs, (run, n) -> n = size(runs) - 1 OR get(runs, n + 1).opens - run.closes >= {width})"
    span_sql = f"struct(head.opens AS start, tail.closes + {width - 1} AS stop)"
    return project(
        repeated_runs.where("size(runs) > 0"),
        *DOC_KEY,
        spans=f"zip_with({first_runs_sql}, {last_runs_sql}, (head, tail) -> {span_sql})",
    )


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    max_anchor_fragments: int = MAX_ANCHOR_FRAGMENTS,
) -> DataFrame:
    """Add ``n_bytes``, the removed ``spans``, their total ``n_removed`` and the ``kept`` bytes to each row.

    A byte of the UTF-8 text is removed if it is in a substring of length ``min_bytes`` that also
    occurs elsewhere in the input, in the same row or another, including overlaps. All copies are
    removed, so no tie-breaking is needed, and duplicate rows count as repeats of each other. Spans are
    zero-based ``[start, stop)`` ranges and may split a character, so ``kept`` is binary. Null text is
    treated as empty, null ids get no special handling, and texts are never truncated. Existing columns
    with the same names are overwritten. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string needs at least one byte")
    with Scratch(docs.sparkSession, "repeated-spans") as scratch:
        candidates = _find_candidate_runs(docs, min_bytes, scratch)
        texts = select_with_key(docs, content="binary(text)").join(candidates, DOC_KEY)
        fragments = scratch.store(
            _extract_fragments(with_columns(texts, origin="0", copies="1L"), min_bytes)
        )
        fragments, n_fragments = _split_skewed_anchors(
            fragments, min_bytes, max_anchor_fragments, scratch
        )
        spans = scratch.keep(
            _find_repeated_spans(
                candidates,
                _unique_windows(fragments, n_fragments, min_bytes),
                min_bytes,
            )
        )
    gap_start_sql = "coalesce(get(spans, gap - 1).stop, 0)"
    gap_text_sql = f"string(substring(whole, {gap_start_sql} + 1, coalesce(get(spans, gap).start, length(whole)) - {gap_start_sql}))"
    remaining_sql = (
        f"concat_ws('', transform(sequence(0, size(spans)), gap -> {gap_text_sql}))"
    )
    return with_columns(
        join_results(docs, spans).withColumn("spans", F.coalesce("spans", F.array())),
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_removed="aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)",
        kept=f"binary(transform(array(binary(coalesce(text, ''))), whole -> {remaining_sql})[0])",
    )
