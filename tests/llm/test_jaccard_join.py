import random
import re

import pytest

from funnelworks.llm import jaccard_join
from funnelworks.llm.definitions import SIMILARITY_COMPONENTS_SQL
from funnelworks.llm.jaccard_join import (
    drop_near_duplicates,
    assign_similarity_components,
)
from funnelworks.llm.queries import similarity_components
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    collect,
    make_documents,
    generate_text,
    split_words,
)
from tests.measure import rows_moved


def reference_jaccard_join(rows, shingle_words, min_percent):
    """Yield each row's ID, shingle count, component ID and link count using a brute-force pairwise comparison."""
    shingle_sets = []
    for _, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_words])
                for start in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        )

    links = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    for row_index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(links[node] for node in frontier)) - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[row_index]), min(ids, default=None), len(
            links[row_index]
        )


def assert_matches_reference(spark, rows, shingle_words, min_percent, **options):
    components_df = assign_similarity_components(
        make_documents(spark, rows, "n_links"),
        shingle_words=shingle_words,
        min_percent=min_percent,
        **options,
    )
    result = collect(components_df, "doc_id", "n_shingles", "component_id", "n_links")
    assert_same_rows(result, reference_jaccard_join(rows, shingle_words, min_percent))


def generate_near_threshold_texts(seed, min_percent):
    """Generate chains of texts of varying length in which consecutive texts are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in (*range(1, 25), 30, 31, 45, 46, 47, 68, 70, 103, 150, 400):
        words = [f"w{word_id}" for word_id in rng.sample(range(4 * size), size)]
        for _ in range(10):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 1 + size * (100 - min_percent) // 90)):
                if rng.random() < 0.5 and words:
                    words.pop(rng.randrange(len(words)))
                else:
                    words.append(f"w{rng.randrange(4 * size)}")
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("percent", "block_shingles"),
    [(90, 1), (80, 1), (50, 1), (80, 600), (100, 1 << 17)],
)
def test_finds_all_links_near_threshold(spark, percent, block_shingles):
    assert_matches_reference(
        spark,
        generate_near_threshold_texts(percent, percent),
        1,
        percent,
        block_shingles=block_shingles,
    )


def test_handles_edge_case_rows_ties_and_short_texts(spark):
    words = generate_text(1, 12).split()
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:11])),
        (3, " ".join(words[:10])),
        (4, "Two Words"),
        (5, "two\nwords "),
        (6, "two"),
        (7, "É"),
        (8, "é"),
        (9, ""),
        (None, "TWO"),
        (10, generate_text(9010, 30_000)[:-9000]),
    ]
    assert_matches_reference(spark, rows + EDGE_CASE_ROWS, 3, 90)


@pytest.fixture
def verified_sizes(monkeypatch):
    """Return a list that records the number of texts in each verified block pair."""
    sizes = []
    original_verified_links = jaccard_join._verified_links

    def spy_verified_links(candidates_df, *args):
        sizes.extend(
            row["count"]
            for row in candidates_df.groupBy("low", "high").count().collect()
        )
        return original_verified_links(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified_links", spy_verified_links)
    return sizes


def replace_words(words, seed, n_edits):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}.{i}" if i in positions else word for i, word in enumerate(words)
    )


def test_large_near_duplicate_group_is_verified_in_blocks(
    without_broadcast, verified_sizes
):
    words = generate_text(1, 110).split()
    near_duplicates = [
        (n, " ".join([*words[: n % 110], f"edit{n}", *words[n % 110 + 1 :]]))
        for n in range(300)
    ]
    exact_duplicates = [(n, generate_text(2, 40)) for n in range(300, 500)]
    assert_matches_reference(
        without_broadcast,
        near_duplicates + exact_duplicates,
        3,
        90,
        block_shingles=20_000,
    )
    assert max(verified_sizes) < 200 and sum(verified_sizes) <= 4 * len(near_duplicates)


def test_highly_similar_texts_are_counted_without_pairwise_verification(
    without_broadcast, verified_sizes
):
    words = generate_text(1, 200).split()
    near_duplicates = [(n, replace_words(words, n % 350, 1)) for n in range(400)]
    assert_matches_reference(
        without_broadcast, near_duplicates, 3, 90, block_shingles=3000
    )
    assert sum(verified_sizes) < len(near_duplicates)


def test_links_are_exact_inside_and_around_cluster_core(spark):
    # Editing 5 of 95 words puts a text on the core boundary; two such texts just meet the similarity threshold.
    words = [f"w{word_id}" for word_id in range(95)]
    rows = [(n, replace_words(words, n % 230, n % 230 % 14)) for n in range(260)]
    assert_matches_reference(spark, rows, 1, 80, block_shingles=4000)


def test_exact_duplicate_detection_does_not_shuffle_text(spark, frame, tmp_path):
    # Use random words so that compression cannot hide shuffled text.
    rng = random.Random(1)
    texts = [" ".join(rng.randbytes(20).hex() for _ in range(300)) for _ in range(200)]
    docs_df = frame("doc_id bigint, text string", *enumerate(texts * 2))
    with rows_moved(spark, tmp_path / "log") as metrics:
        result = (
            assign_similarity_components(docs_df)
            .select("doc_id", "component_id", "n_links")
            .collect()
        )
    assert_same_rows(result, [(n, n % 200, 1) for n in range(400)])
    assert metrics["shuffled_bytes"] < sum(map(len, texts)) / 2


def test_exact_duplicates_keep_near_duplicate_links_and_edge_case_ids(
    without_broadcast,
):
    text = generate_text(1, 100)
    unrelated_text = generate_text(2, 100)
    near_duplicates = [
        *[(4, text)] * 2,
        (None, text),
        *[(3, f"{text} more")] * 3,
        (4, text.upper()),
    ]
    blank_rows = [(7, None), (7, None), (None, None), (8, ""), (9, " ")]
    assert_matches_reference(
        without_broadcast,
        [
            *near_duplicates,
            (None, unrelated_text),
            (None, unrelated_text),
            (3, generate_text(3, 100)),
            *blank_rows,
        ],
        3,
        90,
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, generate_text(1, 50)),
        (8, ""),
        (9, ""),
    ]
    docs_df = make_documents(spark, [*rows, (10, None)], "n_links")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect(deduplicated_df, "doc_id", "n_links")) == [
        (doc_id, "mine") for doc_id in (3, 7, 8, 9, 10)
    ]


def test_empty_table(spark):
    assert_matches_reference(spark, [], 3, 90)


def test_query_matches_sql(spark, sample_dir):
    assert_matches_statement(
        similarity_components(spark, sample_dir), SIMILARITY_COMPONENTS_SQL, sample_dir
    )
