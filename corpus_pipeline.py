"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Null and empty texts fail the quality rules; later
stages pass them through if they receive any. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.bpe import encode_documents
from funnelworks.llm.decontamination import drop_contaminated
from funnelworks.llm.jaccard_join import drop_near_duplicates
from funnelworks.llm.line_chunks import drop_repeated_chunks
from funnelworks.llm.quality_rules import drop_low_quality, learn_quality_rules
from funnelworks.llm.tables import scan_corpus
from funnelworks.llm.vocabulary import Vocabulary
from funnelworks.scratch import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from ``labels``."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, scan_corpus(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove multi-line chunks seen earlier in the corpus, and drop documents with no remaining content."""
    return drop_repeated_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard threshold on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item."""
    return drop_contaminated(docs, scan_corpus(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE token ``ids``. Use ``decode_documents`` to restore the text."""
    return encode_documents(docs, Vocabulary.load()).drop("text", "offsets")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet in the shared scratch directory."""
    *cleaning_stages, (_, encode) = STAGES
    docs = scan_corpus(spark, sf_dir, "documents")
    previous_outputs = []
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return scratch.keep(encode(spark, docs, sf_dir))
