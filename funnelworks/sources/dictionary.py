"""Readers for the campaign dictionary, a manually maintained sheet that maps campaigns to channels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.errors import FeedError
from funnelworks.functions.expressions import quote_identifier
from funnelworks.operators.relational import project
from funnelworks.rules import DICTIONARY_LABELS, LEAD_JOIN_KEY, SPEND_JOIN_KEY
from funnelworks.sources.tables import table_path

# Abbreviated JSON field name -> dictionary column.
JSON_FIELDS = {
    "utm": LEAD_JOIN_KEY,
    "cmp": SPEND_JOIN_KEY,
    "big": "mkt_channel_big",
    "med": "mkt_channel_medium",
    "pl": "mkt_platform",
    "media": "mkt_media",
}

# Fewer rows than this means the dictionary was accidentally cleared or truncated.
MIN_ROWS = 50


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the raw dictionary. Its headers are edited manually, so no schema is declared."""
    return normalize_dictionary(
        spark.read.parquet(table_path(data_dir, "campaign_dict"))
    )


def read_dictionary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read and normalize a dictionary stored as one or more JSON arrays with abbreviated field names."""
    return normalize_dictionary(
        explode_json_records(
            spark.read.text(path, wholetext=True), "value", JSON_FIELDS
        )
    )


def explode_json_records(
    df: DataFrame, column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Explode a JSON array into rows, renaming ``fields`` and converting empty strings to null."""
    schema = (
        "array<struct<"
        + ", ".join(f"{quote_identifier(field)}: string" for field in fields)
        + ">>"
    )
    records = df.select(F.inline(F.from_json(column, schema)))
    return project(
        records,
        **{
            name: f"nullif({quote_identifier(field)}, '')"
            for field, name in fields.items()
        },
    )


def normalize_dictionary(sheet: DataFrame) -> DataFrame:
    """Select the six dictionary columns, convert empty strings to null and drop rows with neither join key.

    Each column is matched to the first header that starts with its name, since users append notes
    to headers and insert columns.
    """
    column_exprs = {}
    for name in (LEAD_JOIN_KEY, *DICTIONARY_LABELS):
        index = next(
            (
                i
                for i, header in enumerate(sheet.columns)
                if header.strip().startswith(name)
            ),
            None,
        )
        if index is None:
            raise FeedError(
                f"the campaign dictionary lacks the column {name}; it has {sheet.columns}"
            )
        column_exprs[name] = f"nullif(CAST(_{index} AS STRING), '')"
    renamed = sheet.toDF(*(f"_{index}" for index in range(len(sheet.columns))))
    return project(renamed, **column_exprs).where(
        f"{LEAD_JOIN_KEY} IS NOT NULL OR {SPEND_JOIN_KEY} IS NOT NULL"
    )


def require_min_rows(dictionary: DataFrame, min_rows: int = MIN_ROWS) -> int:
    """Return the dictionary's row count, raising ``FeedError`` if it is below ``min_rows``."""
    row_count = dictionary.count()
    if row_count < min_rows:
        raise FeedError(
            f"the campaign dictionary has {row_count} keyed rows, {min_rows} required"
        )
    return row_count
