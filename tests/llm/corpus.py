"""Helpers for building small test corpora. All text is synthetic."""

import base64
import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelworks.llm.arrays import Ragged
from funnelworks.llm.tables import SCHEMAS
from funnelworks.llm.vocabulary import DEFAULT_RANK_FILE
from funnelworks.sources.tables import table_path
from tests.compare import assert_same_rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = (
    "doc",
    "version",
    "row",
    "lines",
    "anchor",
    "content",
    "node",
    "key",
    "word",
    "seed",
    "odd.name",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random synthetic words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "né",
        "ru",
        "sa",
        "ti",
        "vo",
        "zu",
        "be",
        "dri",
        "ön",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls, empty and blank texts, a duplicate row, a duplicate ID with different texts, and very long texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (None, generate_text(9004, 60)),
    (None, generate_text(9005, 60)),
    (None, None),
    (9006, generate_text(9006, 70)),
    (9006, generate_text(9006, 70)),
    (9007, generate_text(9007, 55)),
    (9007, generate_text(9008, 55)),
    (-9009, "ñandú 日本語\u00a0🙂 \x00 one\x1ftwo"),
    (9010, generate_text(9010, 30_000)),
    (9011, "x" * 20_000),
]


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame with three partitions from a DDL schema and rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence[object]], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with ``COLLIDING_COLUMNS`` and ``extra_columns`` set to "mine"."""
    return add_extra_columns(
        make_df(spark, "doc_id bigint, text string", rows), *extra_columns
    )


def add_extra_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*COLLIDING_COLUMNS, *extra_columns), F.lit("mine"))
    )


def collect(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, asserting that column names are unique and ``COLLIDING_COLUMNS`` are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]


def make_text_batch(texts: Sequence[str | None]) -> Ragged:
    return Ragged.from_text(pa.array(texts, pa.string()))


def reference_encoding() -> tiktoken.Encoding:
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_statement(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result matches a DuckDB query over the corpus tables, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(query)
        assert_same_rows(result.select(expected.columns).collect(), expected.fetchall())
