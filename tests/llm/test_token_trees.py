import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from funnelworks.llm.token_trees import apply_edits, attach_edits, build_token_trees
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect,
    make_documents,
    generate_text,
    make_df,
)

EDITS_SCHEMA = "doc_id bigint, start bigint, n_deleted int, inserted string"


def apply_edit_rows(trees_df, vocabulary, edits, **options):
    return apply_edits(
        attach_edits(trees_df, make_df(trees_df.sparkSession, EDITS_SCHEMA, edits)),
        vocabulary,
        **options,
    )


@pytest.mark.parametrize("leaf_pieces", [1, 4])
def test_token_counts_stay_exact_after_successive_edits(
    spark, vocabulary, encoding, tmp_path, leaf_pieces
):
    rng = random.Random(leaf_pieces)

    def generate_fragment(max_parts):
        parts = [
            "'",
            "'s",
            "'re",
            "l",
            "ll",
            "e",
            " ",
            "  ",
            "\n",
            "the",
            "日本",
            "42",
            "!",
            "🙂",
        ]
        return "".join(rng.choices(parts, k=rng.randint(0, max_parts)))

    texts = {doc_id: generate_fragment(80) for doc_id in range(400)}
    trees_df = build_token_trees(
        make_documents(spark, texts.items()), vocabulary, leaf_pieces=leaf_pieces
    )
    for step in range(3):
        edits = []
        for doc_id, text in texts.items():
            offsets = sorted(
                rng.sample(range(len(text) + 1), min(6, len(text) + 1)), reverse=True
            )
            for start, limit in zip(offsets, [len(text), *offsets]):
                n_deleted = min(rng.choice([0, 0, 1, 2, 40]), limit - start)
                inserted = generate_fragment(rng.choice([1, 2, 30]))
                edits.append((doc_id, start, n_deleted, inserted))
                texts[doc_id] = (
                    texts[doc_id][:start]
                    + inserted
                    + texts[doc_id][start + n_deleted :]
                )
        apply_edit_rows(
            trees_df, vocabulary, edits, leaf_pieces=leaf_pieces
        ).write.parquet(str(tmp_path / str(step)))
        trees_df = spark.read.parquet(str(tmp_path / str(step)))
        for doc_id, text, n_tokens, tree in collect(
            trees_df, "doc_id", "text", "n_tokens", "tree"
        ):
            assert (text, n_tokens) == (
                texts[doc_id],
                len(encoding.encode_ordinary(text)),
            )
            for sums in tree.values():
                assert all(
                    sums[node] == sums[2 * node] + sums[2 * node + 1]
                    for node in range(1, len(sums) // 2)
                )


def test_edit_reencodes_only_nearby_text(spark, vocabulary, encoding):
    trees_df = build_token_trees(
        make_documents(spark, [(1, generate_text(1, 50_000))]), vocabulary
    )
    result_df = apply_edit_rows(trees_df, vocabulary, [(1, 200_000, 3, "new words")])
    ((text, n_tokens, reencoded_chars),) = collect(
        result_df, "text", "n_tokens", "reencoded_chars"
    )
    assert n_tokens == len(encoding.encode_ordinary(text)) and 0 < reencoded_chars < 400


def test_handles_edge_case_rows_and_edits(spark, vocabulary, encoding):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "0123456789") for doc_id in range(1, 6)),
        (6, None),
    ]
    edits = [
        *[(1, 2, 4, "a"), (1, 4, 4, "b")],
        *[(2, -5, 6, None), (2, 99, 1, "end")],
        *[(3, 5, None, "y"), (3, 5, 0, "x"), (3, 5, 0, "x"), (3, None, 3, "ignored")],
        *[
            (4, 0, 10, ""),
            (6, 0, 0, "from nothing"),
            (None, 0, 5, "ignored"),
            (77, 0, 5, "ignored"),
        ],
    ]
    trees_df = build_token_trees(
        make_documents(spark, rows, "tree", "n_tokens", "edits"), vocabulary
    )
    result = collect(
        apply_edit_rows(trees_df, vocabulary, edits), "doc_id", "text", "n_tokens"
    )
    edited_texts = {
        1: "01ab89",
        2: "123456789end",
        3: "01234xy56789",
        4: "",
        6: "from nothing",
    }
    expected = [(doc_id, edited_texts.get(doc_id, text)) for doc_id, text in rows]
    assert sorted((row[:2] for row in result), key=repr) == sorted(expected, key=repr)
    assert all(
        n_tokens == len(encoding.encode_ordinary(text or ""))
        for _, text, n_tokens in result
    )


def test_rejects_tree_built_from_different_text(spark, vocabulary):
    trees_df = build_token_trees(
        make_documents(spark, [(1, "one")]), vocabulary
    ).withColumn("text", F.lit("another"))
    with pytest.raises(PythonException, match="not built from its text"):
        apply_edit_rows(trees_df, vocabulary, []).collect()


def test_empty_table(spark, vocabulary):
    assert (
        apply_edit_rows(
            build_token_trees(make_documents(spark, []), vocabulary), vocabulary, []
        ).collect()
        == []
    )
