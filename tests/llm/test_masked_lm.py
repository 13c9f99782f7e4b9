import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from funnelworks.llm import masked_lm
from funnelworks.llm.masked_lm import (
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from funnelworks.llm.tables import scan_corpus
from funnelworks.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect,
    make_documents,
    generate_text,
    split_words,
)


def test_gradient_matches_finite_differences():
    network = WindowNetwork(n_inputs=5, n_classes=4, embedding_size=3, hidden_size=4)
    rng = np.random.default_rng(0)
    weights = 5 * network.initial_weights(0).astype(np.float64)
    examples = rng.integers(0, 5, (20, 4)), rng.integers(0, 4, 20)
    loss_deltas = [
        (
            network.log_probabilities(weights - step, *examples)
            - network.log_probabilities(weights + step, *examples)
        )
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, *examples) == pytest.approx(
        np.mean(loss_deltas, axis=1) / 2e-6, abs=1e-7
    )


def test_prediction_uses_left_and_right_context(spark):
    rng = random.Random(0)

    def generate_phrase():
        left, right = rng.choice("abc"), rng.choice("xyz")
        return f"{left} {left}{right} {right}"

    model = train_masked_model(
        make_documents(
            spark,
            [(n, " ".join(generate_phrase() for _ in range(300))) for n in range(300)],
        )
    )
    sample = model.lexicon.sample(
        pa.array(["a ax x b bz z", "a ax x c bz z", "a ax x b bz y"])
    )
    scores = model.network.log_probabilities(
        model.weights, sample.contexts, sample.classes
    ).reshape(3, 6)
    correct_prob, wrong_left_prob, wrong_right_prob = np.exp(scores[:, 4])
    assert correct_prob > 0.6 and max(wrong_left_prob, wrong_right_prob) < 0.2


@pytest.mark.parametrize("max_common", [200, masked_lm.MAX_COMMON_WORDS])
def test_scores_match_sum_of_word_log_probabilities(
    without_broadcast, monkeypatch, max_common
):
    monkeypatch.setattr(masked_lm, "MAX_COMMON_WORDS", max_common)
    corpus = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 40).replace(" ", " the ")) for n in range(30)),
    ]
    model = train_masked_model(
        make_documents(without_broadcast, corpus), TrainingConfig(averagings=2)
    )
    word_counts = Counter(word for _, text in corpus for word in split_words(text))
    assert sorted(row.n for row in model.word_counts.collect()) == sorted(
        word_counts.values()
    )
    assert len(model.lexicon.words) <= max_common
    class_by_word = dict(
        zip(word_counts, model.lexicon.sample(pa.array(list(word_counts))).classes)
    )
    class_counts = Counter(class_by_word[word] for word in word_counts.elements())

    rows = [*corpus, (50, "words that the corpus never had")]
    scored_df = score_documents(
        make_documents(without_broadcast, rows, "n_words"), model
    )
    results = collect(
        scored_df, "text", "n_words", "log_likelihood", "pseudo_perplexity"
    )
    assert len(results) == len(rows)
    for text, n_words, log_likelihood, perplexity in results:
        sample, words = model.lexicon.sample(
            pa.array([text], pa.string())
        ), split_words(text)
        expected = model.network.log_probabilities(
            model.weights, sample.contexts, sample.classes
        ).sum(dtype=float)
        expected += sum(
            math.log((word_counts[word] or 1) / (class_counts[class_id] + 1))
            for word, class_id in zip(words, sample.classes)
        )
        assert (n_words, log_likelihood) == (
            len(words),
            pytest.approx(expected, rel=1e-5),
        )
        assert perplexity == (
            pytest.approx(math.exp(-expected / n_words), rel=1e-3) if words else None
        )


def test_held_out_text_scores_higher_than_shuffled_words(spark, sample_dir):
    docs_df, labels_df = (
        scan_corpus(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_masked_model(docs_df.where("doc_id % 5 <> 0"))
    held_out_rows = (
        docs_df.where("doc_id % 5 = 0 AND n_chars > 1000")
        .join(labels_df.where("quality = 1"), "doc_id")
        .collect()
    )
    rng, rows = random.Random(0), []
    for doc_id, row in enumerate(held_out_rows, 1):
        words = split_words(row.text)
        rows += [(doc_id, row.text), (-doc_id, " ".join(rng.sample(words, len(words))))]
    scores = dict(
        collect(
            score_documents(make_documents(spark, rows), model),
            "doc_id",
            "log_likelihood",
        )
    )
    original_is_higher = [
        scores[doc_id] > scores[-doc_id] for doc_id in scores if doc_id > 0
    ]
    assert len(original_is_higher) > 20 and np.mean(original_is_higher) > 0.95


def test_empty_table(spark):
    model = train_masked_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).count() == 0
    assert (
        score_documents(make_documents(spark, [(1, "some words")]), model)
        .first()
        .log_likelihood
        < 0
    )
