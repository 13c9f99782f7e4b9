"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the whole corpus.

Each word is masked in turn and predicted from its neighbours on both sides, using two factors::

    P(word | neighbours) = P(class | neighbours) * P(word | class)

A ``WindowNetwork`` models the first factor. The most frequent words each get their own class, and the
rest are grouped by *shape*: the case of the first character and the last bytes. The second factor is the
word's relative frequency within its class, so even rare words have their own probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.arrays import Ragged, mix64
from funnelworks.llm.documents import (
    DOC_KEY,
    DOC_REPARTITION_OPTIONS,
    join_results,
    select_with_key,
)
from funnelworks.llm.window_network import Adam, WindowNetwork
from funnelworks.llm.words import split_words
from funnelworks.llm.workers import map_batches
from funnelworks.operators.joins import lookup_join
from funnelworks.operators.relational import aggregate, with_columns, project
from funnelworks.scratch import Scratch, materialize

# Counts are broadcast for words with a relative frequency of at least 1 / MAX_COMMON_WORDS, which limits
# the broadcast to this many words. Counts of all other words are looked up with a join.
MAX_COMMON_WORDS = 1 << 20

N_SHAPES = 1024
_PADDING_ID = N_SHAPES
_WORDS_PER_STEP = 1024

# Each training round uses this many times as many documents as the previous round.
_ROUND_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters. ``averagings`` is the number of weight-averaging rounds."""

    embedded_words: int = 2048
    word_classes: int = 64
    shape_classes: int = 64
    reach: int = 2
    averagings: int = 3
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class WordBatch:
    """A batch of words, each with its context input ids, class and corpus count (0 for rare words)."""

    hashes: Ragged
    contexts: np.ndarray
    classes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the common words by descending frequency, and the mapping from words to network inputs and classes."""

    words: pd.Index
    counts: np.ndarray
    class_of_shape: np.ndarray
    class_totals: np.ndarray
    training: TrainingConfig

    def sample(self, text: pa.Array) -> WordBatch:
        """Build one example per word. Its context excludes the word itself and never crosses a text boundary."""
        words = split_words(Ragged.from_text(text))
        config = self.training
        hashes = words.spelling_hashes().view(np.int64)
        shapes = _shapes(words.spellings)
        ids = words.ids.values
        rank = self.words.get_indexer(hashes)
        input_ids = np.where(
            (rank >= 0) & (rank < config.embedded_words), _PADDING_ID + 1 + rank, shapes
        )
        classes = np.where(
            (rank >= 0) & (rank < config.word_classes),
            rank,
            self.class_of_shape[shapes],
        )
        padded = words.ids.holding(input_ids[ids]).padded(
            config.reach, config.reach, _PADDING_ID
        )
        context_offsets = np.delete(np.arange(2 * config.reach + 1), config.reach)
        contexts = padded.values[
            padded.window_starts(2 * config.reach + 1).values[:, None] + context_offsets
        ]
        return WordBatch(
            words.ids.holding(hashes[ids]),
            contexts,
            classes[ids],
            np.append(self.counts, 0)[rank][ids],
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained model. ``word_counts`` is a materialized table of counts for every word in the corpus."""

    lexicon: Lexicon
    network: WindowNetwork
    weights: np.ndarray
    word_counts: DataFrame


def _shapes(spellings: Ragged) -> np.ndarray:
    first = spellings.offsets[:-1]
    last = spellings.offsets[1:] - 1
    is_capitalized = spellings.values[first] - np.uint8(ord("A")) < 26
    suffix = (
        spellings.values[np.maximum(last - 1, first)].astype(np.int64) << 8
        | spellings.values[last]
    )
    return (mix64(suffix << 1 | is_capitalized) % np.uint64(N_SHAPES)).astype(np.int64)


def _count_words(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(Ragged.from_text(batch["text"]))
            columns = (
                words.spelling_hashes().view(np.int64),
                _shapes(words.spellings),
                np.bincount(words.ids.values),
            )
            yield pa.record_batch(list(columns), ["word", "shape", "n"])

    partial_counts = map_batches(
        docs.select("text"), count_words, "word bigint, shape bigint, n bigint"
    )
    return aggregate(partial_counts, ["word"], shape="min(shape)", n="sum(n)")


def _build_lexicon(word_counts: DataFrame, config: TrainingConfig) -> Lexicon:
    shape_counts = aggregate(word_counts, ["shape"], n="sum(n)").toArrow()
    shape_totals = np.zeros(N_SHAPES, np.int64)
    shape_totals[shape_counts["shape"].to_numpy()] = shape_counts["n"].to_numpy()
    common_words = word_counts.where(
        F.col("n") >= float(shape_totals.sum() / MAX_COMMON_WORDS)
    ).toArrow()
    common_words = common_words.sort_by([("n", "descending"), ("word", "ascending")])
    counts = common_words["n"].to_numpy()
    shapes = common_words["shape"].to_numpy()
    top_words = slice(min(config.word_classes, len(counts)))
    np.subtract.at(shape_totals, shapes[top_words], counts[top_words])
    # The most frequent shapes each get their own class; the rest share the last class.
    shape_rank = np.argsort(np.argsort(-shape_totals, kind="stable"))
    class_of_shape = config.word_classes + np.minimum(
        shape_rank, config.shape_classes - 1
    )
    class_totals = np.bincount(
        class_of_shape, shape_totals, config.word_classes + config.shape_classes
    )
    class_totals[top_words] = counts[top_words]
    return Lexicon(
        pd.Index(common_words["word"].to_numpy()),
        counts,
        class_of_shape,
        class_totals,
        config,
    )


def _train_round(
    texts: DataFrame, lexicon: Lexicon, network: WindowNetwork, weights: np.ndarray
) -> np.ndarray:
    """Train on each partition from the same initial weights, then average the results weighted by word count."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast((lexicon, weights))

    def train_network(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, initial_weights = broadcast_state.value
        rng = np.random.default_rng(
            [lexicon.training.seed, TaskContext.get().partitionId()]
        )
        optimiser = Adam(initial_weights, lexicon.training.learning_rate)
        n_words = 0
        for batch in batches:
            examples = lexicon.sample(batch["text"])
            order = rng.permutation(len(examples.classes))
            for start in range(0, len(order), _WORDS_PER_STEP):
                minibatch = order[start : start + _WORDS_PER_STEP]
                optimiser.step(
                    network.gradient(
                        optimiser.weights,
                        examples.contexts.take(minibatch, 0),
                        examples.classes[minibatch],
                    )
                )
            n_words += len(order)
        if n_words:
            columns = (
                np.arange(len(initial_weights)),
                optimiser.weights,
                np.full(len(initial_weights), n_words),
            )
            yield pa.record_batch(list(columns), ["place", "weight", "n_words"])

    partition_weights = map_batches(
        texts, train_network, "place bigint, weight float, n_words bigint"
    )
    mean_weights = aggregate(
        partition_weights,
        ["place"],
        weight="float(sum(double(weight) * n_words) / sum(n_words))",
    ).toArrow()
    broadcast_state.unpersist()
    return (
        mean_weights.sort_by("place")["weight"].to_numpy()
        if len(mean_weights)
        else weights
    )


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Count the words in the documents and train the network for one epoch.

    Documents are split by text hash into rounds of increasing size, and task weights are averaged
    after each round. The short early rounds keep the tasks from diverging. Training is deterministic
    given the same files and partitioning. Only ``text`` is read: null and empty texts contribute
    nothing, duplicate rows each count, and empty input returns an untrained model.
    """
    word_counts = materialize(_count_words(docs), "word-counts")
    lexicon = _build_lexicon(word_counts, config)
    network = WindowNetwork(
        _PADDING_ID + 1 + config.embedded_words, len(lexicon.class_totals), config.reach
    )
    weights = network.initial_weights(config.seed)
    bounds = np.cumsum(
        [
            0,
            *(
                _ROUND_GROWTH_FACTOR**round_index
                for round_index in range(config.averagings)
            ),
        ]
    ).tolist()
    bucket = F.pmod(F.xxhash64("text"), F.lit(bounds[-1]))
    for start, stop in zip(bounds, bounds[1:]):
        weights = _train_round(
            docs.select("text").where(bucket.between(start, stop - 1)),
            lexicon,
            network,
            weights,
        )
    return MaskedLanguageModel(lexicon, network, weights, word_counts)


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add ``n_words``, the total ``log_likelihood`` (natural log) and ``pseudo_perplexity`` to each row.

    Lower perplexity means the text is more like the corpus. Each class reserves one count for
    out-of-vocabulary words. Null, empty and blank texts get no words, a log-likelihood of 0 and a null
    perplexity. Texts are never truncated, and identical texts get the same score regardless of id.
    The new columns replace existing columns of the same name. Empty input returns no rows.
    """
    network = model.network
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.weights)
    )

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = broadcast_state.value
        for batch in batches:
            examples = lexicon.sample(batch["text"])
            scores = np.log(
                np.maximum(examples.counts, 1)
                / (lexicon.class_totals[examples.classes] + 1)
            )
            for start in range(0, len(scores), _WORDS_PER_STEP):
                minibatch = slice(start, start + _WORDS_PER_STEP)
                scores[minibatch] += network.log_probabilities(
                    weights, examples.contexts[minibatch], examples.classes[minibatch]
                )
            score_columns = {
                "n_words": examples.hashes.lengths,
                "partial": examples.hashes.holding(scores).sums(np.float64),
                "rare_words": examples.hashes.where(examples.counts == 0).to_list(),
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY} | score_columns
            )

    schema = "doc bigint, version int, n_words bigint, partial double, rare_words array<bigint>"
    with Scratch(docs.sparkSession, "masked-scores") as scratch:
        partial_scores = scratch.store(
            map_batches(
                select_with_key(docs, "text"), score_words, schema
            ).dropDuplicates(DOC_KEY)
        )
        rare_words = partial_scores.selectExpr(*DOC_KEY, "explode(rare_words) AS word")
        # Partial scores assume a count of 1 for rare words, so add a correction for those with higher counts.
        rare_counts = lookup_join(
            rare_words,
            model.word_counts.where("n > 1"),
            ["word"],
            "inner",
            **DOC_REPARTITION_OPTIONS
        )
        with_corrections = partial_scores.join(
            aggregate(rare_counts, DOC_KEY, gain="sum(ln(n))"), DOC_KEY, "left"
        )
        totals = project(
            with_corrections,
            *DOC_KEY,
            "n_words",
            log_likelihood="partial + coalesce(gain, 0)"
        )
        scores = scratch.keep(
            with_columns(
                totals, pseudo_perplexity="exp(-try_divide(log_likelihood, n_words))"
            )
        )
    return join_results(docs, scores)
