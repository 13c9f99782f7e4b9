from collections import Counter
from pathlib import Path

import numpy as np

from funnelworks.llm.decision_list import Condition, Rule, learn_rules
from funnelworks.llm.definitions import BASE_QUALITY_SQL
from funnelworks.llm.quality_rules import (
    BASE_STATISTICS,
    QualityModel,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from funnelworks.llm.queries import quality_verdicts
from funnelworks.llm.tables import scan_corpus
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    collect,
    make_documents,
    generate_text,
    make_df,
    split_words,
)

UPPERCASE_RULE = Rule((Condition("upper_case_share", True, 0.5),))
SYMBOL_RULE = Rule(
    (Condition("symbols_per_word", True, 0.5), Condition("digit_share", False, 0.1))
)


def reference_statistics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a b c d a b c\n \n \na b c d a b c\na\r\na"),
        (2, "<#> a a a a"),
        (3, "a b c"),
    ]
    verdicts_df = evaluate_quality(
        make_documents(spark, rows, "kept", "n_words"), QualityModel()
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert_same_rows(
        collect(verdicts_df, "doc_id", *BASE_STATISTICS, "base_failed"), expected
    )


def test_base_rules_keep_documents_exactly_at_thresholds(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    over_half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 29)} {generate_text(1, 15)}"
    )
    docs_df = make_documents(
        spark,
        enumerate(
            [
                generate_text(3, 49),
                generate_text(3, 50),
                half_repeated,
                over_half_repeated,
            ]
        ),
    )
    verdicts_df = evaluate_quality(docs_df, QualityModel())
    assert dict(collect(verdicts_df, "doc_id", "kept")) == {
        0: False,
        1: True,
        2: True,
        3: False,
    }


def test_first_matching_rule_rejects_document(spark):
    clean_text = generate_text(1, 60)
    texts = [
        clean_text,
        clean_text.upper(),
        clean_text.replace(" ", "# "),
        clean_text.upper().replace(" ", "# "),
        "SHORT",
    ]
    docs_df = make_documents(spark, enumerate(texts), "kept")
    verdicts = collect(
        evaluate_quality(docs_df, QualityModel([UPPERCASE_RULE, SYMBOL_RULE])),
        "doc_id",
        "kept",
        "rule",
    )
    reasons = [
        None,
        str(UPPERCASE_RULE),
        "symbols_per_word > 0.5 and digit_share <= 0.1",
        str(UPPERCASE_RULE),
        None,
    ]
    assert sorted(verdicts) == [
        (doc_id, doc_id == 0, reason) for doc_id, reason in enumerate(reasons)
    ]
    assert collect(
        drop_low_quality(docs_df, QualityModel([UPPERCASE_RULE, SYMBOL_RULE])),
        "doc_id",
        "kept",
    ) == [(0, "mine")]


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(3000) for name in "abcd"} for _ in range(2)
    )

    def compute_true_labels(x):
        return (x["a"] > 0.7) & (x["b"] <= 0.4) | (x["c"] > 0.9)

    rules = learn_rules(
        train_features,
        compute_true_labels(train_features) ^ (rng.random(3000) < 0.02),
        min_precision=0.9,
        min_support=10,
    )
    predicted = np.logical_or.reduce([rule.holds(test_features) for rule in rules])
    assert (predicted == compute_true_labels(test_features)).mean() > 0.98
    assert len(rules) <= 5 and max(len(rule.conditions) for rule in rules) >= 2


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            {"a": rng.random(500), "b": np.zeros(500)}, rng.random(500) < 0.2, 0.9, 10
        )
        == ()
    )


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        scan_corpus(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = learn_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0").drop("toxic")
    )
    held_out_df = (
        evaluate_quality(docs_df, model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in held_out_df.select("quality", "kept").collect()
    )
    assert (
        confusion_matrix[0, False] >= 10
        and confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.02 * confusion_matrix.total()
    )


def test_rejects_toxic_and_keeps_clean_held_out_documents(spark, sample_dir):
    corpus_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df, labels_df = (
        scan_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = learn_quality_rules(docs_df, labels_df.where("doc_id % 4 > 0"))
    held_out_df = (
        evaluate_quality(docs_df, model)
        .join(labels_df.where("doc_id % 4 = 0"), "doc_id")
        .where("NOT base_failed")
    )
    rows = held_out_df.select("quality", "toxic", "kept").collect()
    assert np.mean([row.kept for row in rows if row.toxic]) <= 0.05
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.02
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) >= 0.99


def test_flagged_words_are_learned_from_distinct_toxic_texts(spark):
    # "Grobble" is an insult made up for the test.
    toxic_rows = [
        (n, f"{generate_text(n, 60)} you {'Grobble!' if n % 2 else 'grobble'}")
        for n in range(9)
    ]
    duplicate_rows = [
        (n, f"{generate_text(50, 60)} grobble bystander") for n in range(10, 16)
    ]
    clean_rows = [
        (n, f"{generate_text(n, 60)} you {'There!' if n % 2 else 'there'}")
        for n in range(20, 80)
    ]
    labels = [
        *((n, 1, 1) for n, _ in toxic_rows + duplicate_rows),
        *((n, 1, 0) for n, _ in clean_rows),
        (9001, None, 1),
        (9002, 1, None),
    ]
    docs_df = make_documents(
        spark, toxic_rows + duplicate_rows + clean_rows + EDGE_CASE_ROWS
    )
    model = learn_quality_rules(
        docs_df, make_df(spark, "doc_id bigint, quality int, toxic int", labels)
    )
    assert model.flagged_words == ("grobble",) and list(map(str, model.rules)) == [
        "flagged_words > 0.5"
    ]
    held_out_df = make_documents(
        spark,
        [
            (1, f'{generate_text(90, 9000)} "GROBBLE"'),
            (2, f"{generate_text(91, 60)} grobbler bystander"),
        ],
    )
    assert collect(drop_low_quality(held_out_df, model), "doc_id") == [(2,)]


def test_ignores_invalid_labels_and_limits_sample_size(spark):
    docs_df = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *(
                (n, generate_text(n, 60).upper() if n % 2 else generate_text(n, 60))
                for n in range(20)
            ),
        ],
    )
    invalid_labels = [(None, 0), (0, None), (2, 0), (777, 0), (1, 0)]
    labels_df = make_df(
        spark,
        "doc_id bigint, quality int",
        [*((n, 1 - n % 2) for n in range(20)), *invalid_labels],
    )
    (rule,) = learn_quality_rules(docs_df, labels_df).rules
    assert [condition.feature for condition in rule.conditions] == ["upper_case_share"]
    assert learn_quality_rules(docs_df, labels_df, max_examples=1) == QualityModel()


def test_empty_tables(spark):
    docs_df = make_documents(spark, [])
    labels_df = make_df(spark, "doc_id bigint, quality int", [])
    assert (
        evaluate_quality(docs_df, learn_quality_rules(docs_df, labels_df)).count() == 0
    )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_statement(
        quality_verdicts(spark, sample_dir), BASE_QUALITY_SQL, sample_dir
    )
