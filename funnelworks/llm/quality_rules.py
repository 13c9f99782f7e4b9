"""Interpretable rule-based quality filtering, with rules learned from labelled documents."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.arrays import Ragged, make_struct_array, factorize_columns
from funnelworks.llm.decision_list import Rule, first_matching_rule, learn_rules
from funnelworks.llm.flagged_words import count_flagged, learn_flagged_words
from funnelworks.llm.words import split_words
from funnelworks.llm.workers import make_arrow_udf
from funnelworks.operators.relational import aggregate, project
from funnelworks.scratch import Scratch

# Thresholds for the fixed base rules, which are applied before the learned rules.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# Byte categories, counted separately. If a byte appears in several entries, the last takes precedence.
_BYTE_KINDS = {
    "other": bytes(range(256)),
    "uncounted": b" \t\n\v\f\r" + bytes(range(0x80, 0xC0)),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_symbols": b"#*$%&|<>",
}
_KIND_OF_BYTE = np.array(
    [
        max(
            kind for kind, members in enumerate(_BYTE_KINDS.values()) if byte in members
        )
        for byte in range(256)
    ],
    np.uint8,
)

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (
    *BASE_STATISTICS,
    "n_lines",
    "n_distinct_words",
    "n_upper",
    "n_digits",
    "n_punctuation",
    "n_flagged",
)

# Ratio features for the learned rules, as (numerator, denominator). A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}


@dataclass(frozen=True)
class QualityModel:
    """Ordered rejection rules and the word list behind the ``flagged_words`` feature."""

    rules: Sequence[Rule] = ()
    flagged_words: Sequence[str] = ()


def compute_text_statistics(
    text: pa.Array, flagged_words: Sequence[str] = ()
) -> pa.Array:
    """Compute exact ``STATISTICS`` for each text. Lines without words are not counted."""
    texts = Ragged.from_text(text)
    words = split_words(texts)
    lines = split_words(texts, texts.values != ord("\n"))
    has_word = (
        np.diff(
            np.searchsorted(words.starts, np.append(lines.starts, len(texts.values)))
        )
        > 0
    )
    nonblank_lines = lines.ids.where(has_word)
    bin_indices = np.repeat(np.arange(len(texts)) * len(_BYTE_KINDS), texts.lengths)
    bin_indices += _KIND_OF_BYTE.take(texts.values)
    histogram = np.bincount(
        bin_indices, minlength=len(texts) * len(_BYTE_KINDS)
    ).reshape(-1, len(_BYTE_KINDS))
    counts = dict(zip(_BYTE_KINDS, histogram.T))
    counts |= {
        "n_words": words.ids.lengths,
        "word_chars": texts.lengths - counts["uncounted"],
        "n_lines": nonblank_lines.lengths,
        "n_dup_lines": nonblank_lines.lengths - _count_distinct(nonblank_lines),
        "n_repeat_words": _count_repeated(words.ids),
        "n_distinct_words": _count_distinct(words.ids),
        "n_flagged": count_flagged(words, flagged_words),
    }
    return make_struct_array(**{name: counts[name] for name in STATISTICS})


def _count_distinct(ids: Ragged) -> np.ndarray:
    pairs = np.sort(ids.rows << 32 | ids.values)
    return ids.holding(np.diff(pairs, prepend=-1) != 0).sums()


def _count_repeated(words: Ragged) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids = factorize_columns(
        starts.rows,
        *(words.values[starts.values + offset] for offset in range(REPEAT_WINDOW)),
    )
    repeated_starts = starts.values[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words.values), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.holding(covered).sums()


def _statistics_column(docs: DataFrame, flagged_words: Sequence[str]) -> Column:
    def compute_batch_statistics(text: pa.Array) -> pa.Array:
        return compute_text_statistics(text, flagged_words)

    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return make_arrow_udf(docs.sparkSession, compute_batch_statistics, schema)("text")


def _build_features(statistics: Column) -> dict[str, Column]:
    ratios = {
        name: F.coalesce(
            F.try_divide(statistics[numerator], statistics[denominator]), F.lit(0.0)
        )
        for name, (numerator, denominator) in RATIOS.items()
    }
    return ratios | {"flagged_words": statistics["n_flagged"]}


def _fails_base_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _build_verdict_columns(
    statistics: Column, rules: Sequence[Rule]
) -> dict[str, Column]:
    base_failed = _fails_base_rules(statistics)
    rule = F.when(~base_failed, first_matching_rule(rules, _build_features(statistics)))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }


def _select_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the texts of up to ``max_examples`` labelled ids, with their ``bad`` and ``toxic`` flags."""
    toxic_sql = "toxic <> 0" if "toxic" in labels.columns else "boolean(NULL)"
    normalized_labels = project(labels, "doc_id", "quality", toxic=toxic_sql)
    bad_sql = "(quality = 0 OR toxic IS TRUE)"
    doc_labels = aggregate(
        normalized_labels,
        ["doc_id"],
        bad=f"bool_or({bad_sql})",
        good=f"bool_or(NOT {bad_sql})",
        toxic="bool_or(toxic)",
    )
    valid_labels = doc_labels.where("bad <> good").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    min_precision: float = 0.9,
    min_support: int = 2,
) -> QualityModel:
    """Learn rules that reject documents like those labelled with ``quality`` 0 or a nonzero ``toxic``.

    Omit the ``toxic`` column to train on quality alone. At most ``max_examples`` labelled documents
    are sampled by id hash, which bounds both the broadcast labels and the statistics collected to
    the driver. Documents that already fail the base rules are excluded from rule learning. Null ids,
    null labels, labels for unknown documents and conflicting labels are ignored, and duplicate rows
    count once. Unless both classes have examples, the rule list is empty and only the base rules
    apply.
    """
    with Scratch(docs.sparkSession, "quality-examples") as scratch:
        texts = scratch.store(_select_labelled_texts(docs, labels, max_examples))
        flagged_words = learn_flagged_words(texts)
        doc_stats = project(
            texts, "doc_id", "bad", statistics=_statistics_column(texts, flagged_words)
        ).distinct()
        sample = doc_stats.orderBy(F.xxhash64("doc_id"), "statistics").limit(
            max_examples
        )
        statistics = F.col("statistics")
        table = project(
            sample,
            "bad",
            uncovered=~_fails_base_rules(statistics),
            **_build_features(statistics),
        ).toArrow()
    table = table.filter(table["uncovered"])
    features = {name: table[name].to_numpy() for name in _build_features(statistics)}
    return QualityModel(
        learn_rules(features, table["bad"].to_numpy(), min_precision, min_support),
        flagged_words,
    )


def evaluate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``BASE_STATISTICS``, ``base_failed``, ``kept`` and the rejecting learned ``rule``, if any, to each row.

    A row fails the base rules if it has fewer than ``MIN_WORDS`` words or over half of its words are
    in repeated n-grams, so null and empty texts fail. Other rows are rejected by the first matching
    learned rule. Each row is evaluated independently on its full text, regardless of id, without a
    shuffle. Existing columns with the same names are overwritten. Empty input returns no rows.
    """
    statistics = _statistics_column(docs, model.flagged_words)
    return docs.withColumns(
        {name: statistics[name] for name in BASE_STATISTICS}
        | _build_verdict_columns(statistics, model.rules)
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with the input columns unchanged."""
    return docs.where(
        _build_verdict_columns(
            _statistics_column(docs, model.flagged_words), model.rules
        )["kept"]
    )
