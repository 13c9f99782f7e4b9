"""Queries that run each operator with production settings on a full table in a data directory."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks import settings
from funnelworks.llm.bpe import decode_documents, encode_documents, pack_token_ids
from funnelworks.llm.decontamination import flag_contaminated
from funnelworks.llm.jaccard_join import assign_similarity_components
from funnelworks.llm.line_chunks import remove_repeated_chunks
from funnelworks.llm.masked_lm import score_documents, train_masked_model
from funnelworks.llm.quality_rules import evaluate_quality, learn_quality_rules
from funnelworks.llm.repeated_spans import remove_repeated_spans
from funnelworks.llm.tables import scan_corpus
from funnelworks.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from funnelworks.llm.vocabulary import Vocabulary
from funnelworks.llm.warc import read_archives, write_archives
from funnelworks.operators.relational import project
from funnelworks.storage import resolve_output_folder

# The crawl's URL policy, as (verdict, host, path) tuples.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_corpus(spark, data_dir, "documents").select("doc_id", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and those learned from ``labels``."""
    docs = _read_texts(spark, data_dir)
    return evaluate_quality(
        docs, learn_quality_rules(docs, scan_corpus(spark, data_dir, "labels"))
    ).drop("text")


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a ``benchmark`` item, in any order, and identify the item."""
    return flag_contaminated(
        _read_texts(spark, data_dir), scan_corpus(spark, data_dir, "benchmark")
    ).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the multi-line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC records, then read them back and return each record's metadata."""
    archive_dir = resolve_output_folder(spark, output_dir, "warc").path
    write_archives(
        scan_corpus(spark, data_dir, "pages"),
        archive_dir,
        datetime.combine(settings.TODAY, time(), UTC),
    )
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_span_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document totals and a digest of the remaining bytes."""
    cleaned = remove_repeated_spans(_read_texts(spark, data_dir), min_bytes=200)
    return project(
        cleaned,
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    pages = scan_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = Vocabulary.load(rank_file)
    decoded = decode_documents(
        encode_documents(_read_texts(spark, data_dir), vocabulary), vocabulary
    )
    ids_digest = F.sha2(pack_token_ids(spark, "ids"), 256)
    return project(
        decoded,
        "doc_id",
        "n_tokens",
        ids_sha256=ids_digest,
        decoded_sha256="sha2(decoded, 256)",
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at a 90% Jaccard threshold on three-word shingles."""
    return assign_similarity_components(
        _read_texts(spark, data_dir), shingle_words=3, min_percent=90
    ).drop("text")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = _read_texts(spark, data_dir)
    return score_documents(docs, train_masked_model(docs)).drop("text")
