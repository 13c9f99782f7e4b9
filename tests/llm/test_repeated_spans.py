import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelworks.llm import repeated_spans
from funnelworks.llm.anchors import compute_anchor_runs
from funnelworks.llm.queries import repeated_span_totals
from funnelworks.llm.repeated_spans import remove_repeated_spans
from funnelworks.llm.suffix_array import compute_lcp_array, build_suffix_array
from funnelworks.llm.tables import scan_corpus
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_text_batch,
    collect,
    make_documents,
    generate_text,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 7]), max_size=40
).map(b"".join)


def reference_span_removal(rows, width):
    """Yield each row's ID, byte length, removed byte count, spans and remaining bytes by counting every window."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + width]
        for _, data in encoded_rows
        for start in range(len(data) - width + 1)
    )
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_reference(spark, rows, width, **options):
    result_df = remove_repeated_spans(
        make_documents(spark, rows, "spans", "kept"), min_bytes=width, **options
    )
    assert_same_rows(
        collect(result_df, "doc_id", "n_bytes", "n_removed", "spans", "kept"),
        reference_span_removal(rows, width),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 30))
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(data, depth):
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(array, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(array, suffix_array, depth).tolist() == expected_lcp


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5), st.integers(1, 12))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes
):
    anchor_by_window = {}
    for text, runs in zip(
        texts,
        compute_anchor_runs(make_text_batch(texts), 12, anchor_bytes).to_pylist(),
        strict=True,
    ):
        assert [
            start for run in runs for start in range(run["start"], run["stop"])
        ] == list(range(len(text) - 11))
        for run in runs:
            windows = [
                text[start : start + 12] for start in range(run["start"], run["stop"])
            ]
            assert all(
                anchor_by_window.setdefault(window, run["anchor"]) == run["anchor"]
                for window in windows
            )
            assert run["n_places"] > 1 or len(set(windows)) == len(windows)


def test_handles_known_repeats_and_edge_case_rows(either_session):
    passage = re.sub("[^a-z ]", "y", generate_text(1, 200))
    rows = [
        (1, f"<{passage[:200]}>{generate_text(2, 50)}({passage[300:499]})"),
        (2, f"[{passage[:200]}]{generate_text(3, 50)}{{{passage[300:499]}}}"),
        (3, f"{passage[600:850]}|{generate_text(4, 40)}|{passage[600:850]}"),
        (4, "q" * 200),
        (5, "r" * 201),
        (6, "né" * 500),
        (7, passage[900:1050]),
        (8, passage[1050:1200]),
        (9, passage[900:1200]),
        (10, passage[:200] + passage[600:800]),
        (11, f"é{generate_text(5, 60)}é"),
        (None, f"©{generate_text(5, 60)}è"),
        (12, generate_text(9010, 30_000)[100_000:101_000]),
    ]
    assert_matches_reference(either_session, rows + EDGE_CASE_ROWS, 200)


@pytest.mark.parametrize(("width", "max_fragments"), [(14, 2), (24, 2048)])
def test_handles_dense_repeats_in_small_alphabet(spark, width, max_fragments):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("aaab", k=rng.randint(0, 400))))
        for doc_id in range(60)
    ]
    assert_matches_reference(spark, rows, width, max_anchor_fragments=max_fragments)


def test_passage_shared_by_all_documents_does_not_skew_anchor_groups(
    without_broadcast, monkeypatch
):
    max_group_sizes = []
    original_unique_windows = repeated_spans._unique_windows

    def spy_unique_windows(fragments_df, *args):
        max_group_sizes.append(
            fragments_df.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        )
        return original_unique_windows(fragments_df, *args)

    monkeypatch.setattr(repeated_spans, "_unique_windows", spy_unique_windows)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(0, 22 + 20 * (n % 2))} {generate_text(1000 + n // 2, 30)}",
        )
        for n in range(1, 300)
    ]
    assert_matches_reference(without_broadcast, rows, 200, max_anchor_fragments=16)
    assert max_group_sizes[0] <= 16


def test_empty_table(spark):
    assert_matches_reference(spark, [], 200)


def test_query_matches_reference(spark, sample_dir):
    small_dir = sample_dir.replace("sf0.01", "sf0.001")
    rows = scan_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, remaining_bytes in reference_span_removal(
            rows, 200
        )
    ]
    assert_same_rows(repeated_span_totals(spark, small_dir).collect(), expected)
