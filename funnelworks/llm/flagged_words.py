"""Learn and count words that indicate toxic documents, so that quality rules can set a threshold on the count."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.arrays import Ragged
from funnelworks.llm.words import Words, split_words
from funnelworks.llm.workers import make_arrow_udf
from funnelworks.operators.relational import aggregate, project

# The word list is collected to the driver and sent to every task, so its size is capped.
MAX_FLAGGED_WORDS = 10_000

# To be flagged, a word must occur in at least this many distinct toxic texts, making up this share of its texts.
MIN_TOXIC_TEXTS = 5
MIN_TOXIC_PERCENT = 90


def _normalize_terms(words: Words) -> pa.Array:
    """Lowercase each distinct word (ASCII only) and strip its leading and trailing punctuation."""
    return pc.ascii_trim(
        pc.ascii_lower(words.spellings.to_binary().view(pa.string())),
        string.punctuation,
    )


def count_flagged(words: Words, flagged_words: Sequence[str]) -> np.ndarray:
    """Count the occurrences of ``flagged_words`` in each text."""
    is_flagged = pc.is_in(
        _normalize_terms(words), pa.array(flagged_words, pa.string())
    ).to_numpy(zero_copy_only=False)
    return words.ids.holding(is_flagged[words.ids.values]).sums()


def learn_flagged_words(examples: DataFrame) -> tuple[str, ...]:
    """Return the words found almost only in ``toxic`` texts, by descending toxic text count and then by word.

    Duplicate texts count once, and rows with a null label are ignored.
    """

    def extract_terms(text: pa.Array) -> pa.Array:
        words = split_words(Ragged.from_text(text))
        return words.ids.to_list(_normalize_terms(words).take(words.ids.values))

    terms_udf = make_arrow_udf(examples.sparkSession, extract_terms, "array<string>")
    texts = project(
        examples.where("toxic IS NOT NULL"), "toxic", text="make_valid_utf8(text)"
    ).distinct()
    occurrences = project(
        texts, "toxic", word=F.explode_outer(F.array_distinct(terms_udf("text")))
    ).where("word <> ''")
    counts = aggregate(
        occurrences, ["word"], n_toxic="count_if(toxic)", n_texts="count(*)"
    )
    flagged = counts.where(
        f"n_toxic >= {MIN_TOXIC_TEXTS} AND 100 * n_toxic >= {MIN_TOXIC_PERCENT} * n_texts"
    )
    return tuple(
        row.word
        for row in flagged.orderBy(F.desc("n_toxic"), "word").take(MAX_FLAGGED_WORDS)
    )
