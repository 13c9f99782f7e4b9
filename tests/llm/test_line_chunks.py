import random

from pyspark.sql import functions as F

from funnelworks.llm import line_chunks as module
from funnelworks.llm.line_chunks import (
    drop_repeated_chunks,
    line_chunks,
    remove_repeated_chunks,
)
from funnelworks.llm.queries import deduplicated_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, collect, make_documents, generate_text


def generate_lines(seed, count):
    return [generate_text(1000 * seed + i, 5) for i in range(count)]


def reference_chunk_removal(texts, chunks_df):
    seen = set()
    removed_ranges = {doc_id: [] for doc_id in texts}
    for doc_id, (start, n_lines, stop) in sorted(
        (row.doc, tuple(row.chunk)) for row in chunks_df.collect()
    ):
        content = tuple(texts[doc_id].split("\n")[start : start + n_lines])
        if content in seen:
            removed_ranges[doc_id].append(range(start, stop))
        seen.add(content)
    for doc_id, text in texts.items():
        remaining_lines = [
            line
            for i, line in enumerate(text.split("\n"))
            if not any(i in line_range for line_range in removed_ranges[doc_id])
        ]
        yield doc_id, "\n".join(remaining_lines), len(removed_ranges[doc_id]), sum(
            map(len, removed_ranges[doc_id])
        )


def test_chunks_cover_text_with_shift_invariant_boundaries(spark):
    shared_lines = generate_lines(1, 60)
    docs_df = make_documents(
        spark,
        [
            (shift, "\n".join(generate_lines(2, shift) + shared_lines))
            for shift in (0, 1, 7)
        ],
    )
    chunks = line_chunks(docs_df).collect()
    inner_boundaries = []
    for shift in (0, 1, 7):
        doc_chunks = sorted(row.chunk for row in chunks if row.doc == shift)
        assert [chunk.first for chunk in doc_chunks] + [shift + 60] == [0] + [
            chunk.until for chunk in doc_chunks
        ]
        assert min(chunk.n_lines for chunk in doc_chunks) >= 2
        inner_boundaries.append(
            {chunk.first - shift for chunk in doc_chunks if chunk.first - shift >= 2}
        )
    assert (
        len(inner_boundaries[0]) > 10
        and inner_boundaries[0] == inner_boundaries[1] == inner_boundaries[2]
    )


def test_shared_block_is_removed_only_from_later_document(spark):
    shared_lines = generate_lines(1, 40)
    unique_lines = generate_lines(2, 10)
    first_text = "\n".join(generate_lines(3, 3) + shared_lines)
    later_text = "\n".join(unique_lines[:5] + shared_lines + unique_lines[5:])
    texts = dict(
        collect(
            remove_repeated_chunks(
                make_documents(spark, [(2, later_text), (1, first_text)])
            ),
            "doc_id",
            "text",
        )
    )
    remaining_lines = texts[2].split("\n")
    assert (
        texts[1] == first_text
        and [line for line in remaining_lines if line in unique_lines] == unique_lines
        and len(set(remaining_lines) & set(shared_lines)) <= 10
    )


def test_chunk_removal_matches_reference(either_session):
    rng = random.Random(0)
    line_pool = [*generate_lines(1, 4), "", " "]
    texts = {
        doc_id: "\n".join(rng.choices(line_pool, k=rng.randint(1, 30)))
        for doc_id in range(80)
    }
    texts |= dict.fromkeys(range(100, 300), "\n".join(generate_lines(2, 6))) | {
        300: "\n".join(generate_lines(3, 900) * 6)
    }
    docs_df = make_documents(either_session, texts.items(), "n_removed_lines")
    result = collect(
        remove_repeated_chunks(docs_df),
        "doc_id",
        "text",
        "n_removed_chunks",
        "n_removed_lines",
    )
    assert_same_rows(result, reference_chunk_removal(texts, line_chunks(docs_df)))


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        module,
        "line_chunks",
        lambda *args: line_chunks(*args).withColumn("fingerprint", F.lit(0)),
    )
    docs_df = make_documents(
        spark, [(1, "a\nb"), (2, "a\nc"), (3, "a\n\nb"), (4, "a\nb")]
    )
    texts = dict(collect(remove_repeated_chunks(docs_df), "doc_id", "text"))
    assert texts == {1: "a\nb", 2: "a\nc", 3: "a\n\nb", 4: ""}


def test_handles_edge_case_rows(spark):
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "c\nd"),
        (2, "one line"),
        (3, "one line"),
    ]
    docs_df = make_documents(
        spark, [*unchanged_rows, (None, "a\nb"), (5, "\nc\nd\n")], "n_removed_chunks"
    )
    assert_same_rows(
        collect(remove_repeated_chunks(docs_df), "doc_id", "text"),
        [*unchanged_rows, (None, ""), (5, "")],
    )
    deduplicated_df = drop_repeated_chunks(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(collect(deduplicated_df, "doc_id", "text"), unchanged_rows)


def test_empty_table(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).count() == 0


def test_query_avoids_python_udfs_and_reuses_shuffle(without_broadcast, sample_dir):
    result_df = deduplicated_lines(without_broadcast, sample_dir)
    assert sum(row.n_removed_chunks for row in result_df.collect()) > 0
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "Python" not in plan and "Arrow" not in plan
