import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelworks.llm import decontamination
from funnelworks.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from funnelworks.llm.queries import contamination_flags
from funnelworks.llm.tables import SCHEMAS, scan_corpus
from funnelworks.llm.tiling import greedy_string_tiling
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect,
    make_documents,
    generate_text,
    make_df,
    add_extra_columns,
)


def reference_tiles(pattern, text, min_length):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                length = 0
                for pattern_token, text_token in zip(
                    pattern[pattern_start:],
                    text[text_start : text_start + len(pattern)],
                ):
                    if pattern_token is None or pattern_token != text_token:
                        break
                    length += 1
                if length > longest_match[2]:
                    longest_match = pattern_start, text_start, length
        pattern_start, text_start, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def make_benchmark(spark, rows):
    return add_extra_columns(make_df(spark, SCHEMAS["benchmark"], rows))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-1, 1), max_size=24),
    st.lists(st.sampled_from([-1, 0, 1] * 4 + [None])),
    st.integers(1, 4),
)
def test_tiling_matches_brute_force_reference(pattern, text, min_length):
    assert greedy_string_tiling(pattern, text, min_length) == reference_tiles(
        pattern, text, min_length
    )


def test_detects_reordered_and_reformatted_items(either_session):
    item_words = generate_text(1, 40).split()
    chunks = [" ".join(item_words[start : start + 5]) for start in range(0, 40, 5)]
    rows = [
        (1, f"{generate_text(2, 50)} {' '.join(item_words)} {generate_text(3, 50)}"),
        (2, f" {generate_text(4, 9)}.\n".join(reversed(chunks))),
        (3, "“" + ", ".join(item_words).upper() + "!”"),
        (4, " ".join(item_words[:20])),
        (5, " ".join(item_words[:19] * 5)),
        (6, " ".join(reversed(item_words))),
        (7, f"{generate_text(5, 30_000)} {' '.join(item_words)}"),
        (None, " ".join(item_words)),
        (4, " ".join(item_words[:20])),
        (4, generate_text(6, 30)),
    ]
    coverages = [1.0, 1.0, 1.0, 0.5, 0.0, 0.0, 1.0, 1.0, 0.5, 0.0] + [0.0] * len(
        EDGE_CASE_ROWS
    )
    item_text = " ".join(item_words)
    edge_case_items = [(1, None), (2, ""), (3, "x"), (None, generate_text(7, 9))]
    benchmark = make_benchmark(
        either_session,
        [(8, item_text), (8, item_text), (9, item_text), *edge_case_items],
    )
    docs = make_documents(either_session, rows + EDGE_CASE_ROWS, "coverage")
    flagged_rows = collect(
        flag_contaminated(docs, benchmark),
        "doc_id",
        "contaminated",
        "n_items",
        "coverage",
        "item_id",
    )
    expected = [
        (doc_id, True, 2, coverage, 8) if coverage else (doc_id, False, 0, 0.0, None)
        for (doc_id, _), coverage in zip(rows + EDGE_CASE_ROWS, coverages)
    ]
    assert_same_rows(flagged_rows, expected)
    clean_rows = [
        (*row, "mine")
        for row, coverage in zip(rows + EDGE_CASE_ROWS, coverages)
        if not coverage
    ]
    assert_same_rows(
        collect(drop_contaminated(docs, benchmark), "doc_id", "text", "coverage"),
        clean_rows,
    )


@pytest.mark.parametrize("filter_cells", [1, decontamination.MAX_FILTER_CELLS])
def test_finds_all_overlaps_regardless_of_seed_filter_size(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(0)
    texts, items = (
        [rng.choices("abcde", k=rng.randint(2, max_words)) for _ in range(25)]
        for max_words in (60, 16)
    )
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = sorted(reference_tiles(item, text, 3))
            if sum(length for _, _, length in tiles) >= 0.6 * len(item):
                expected.append((doc_id, item_id, tiles))
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))
    overlaps = find_benchmark_overlaps(
        docs, benchmark, min_tile=3, min_coverage=0.6
    ).collect()
    assert len(expected) > 20
    assert (
        sorted(
            (row.doc_id, row.item_id, list(map(tuple, row.tiles))) for row in overlaps
        )
        == expected
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            make_documents(spark, []), make_benchmark(spark, [(1, generate_text(1, 9))])
        ).count()
        == 0
    )
    assert collect(
        flag_contaminated(
            make_documents(spark, [(1, "a b c d")]), make_benchmark(spark, [])
        ),
        "n_items",
    ) == [(0,)]


def test_query_flags_all_verbatim_matches_with_low_overall_flag_rate(spark, sample_dir):
    items = [row.text for row in scan_corpus(spark, sample_dir, "benchmark").collect()]
    docs = scan_corpus(spark, sample_dir, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in contamination_flags(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 0.1 * len(docs)
    )
