"""Spreadsheet-style CSV files with a header row, day-first dates and decimal commas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelworks.errors import FeedError
from funnelworks.functions.amounts import parse_count, parse_typed_number
from funnelworks.functions.dates import parse_sheet_day
from funnelworks.functions.expressions import Expr, quote_identifier
from funnelworks.functions.text import BYTE_ORDER_MARK, strip
from funnelworks.operators.relational import project_without_pushdown, project

# Standard CSV quoting that preserves commas, quotes, line breaks and surrounding whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_PARSERS = {
    "date": parse_sheet_day,
    "bigint": parse_count,
    "double": parse_typed_number,
}
_FORMATS = {
    "date": "date_format({}, 'd/M/yyyy')",
    "double": "replace(format_number({}, '0.#########'), '.', ',')",
}


def format_for_sheet(df: DataFrame) -> DataFrame:
    """Format dates and decimals to match a Spanish-locale spreadsheet export."""
    return project(
        df,
        **{
            name: _FORMATS.get(dtype, "{}").format(quote_identifier(name))
            for name, dtype in df.dtypes
        },
    )


def read_sheet_csv(
    spark: SparkSession, path: str, schema: str, date_column: str = "fecha"
) -> DataFrame:
    """Read exported CSV files into ``schema``, dropping rows where ``date_column`` is missing or unparseable.

    Columns are matched by trimmed, lowercased header, so column order and extra columns are
    ignored. All files under ``path`` must have the same header.
    """
    raw = spark.read.options(**CSV_OPTIONS, enforceSchema=False).csv(path)
    headers = {
        header.lstrip(BYTE_ORDER_MARK).strip().lower(): header
        for header in reversed(raw.columns)
    }
    column_exprs = {}
    for field in StructType.fromDDL(schema):
        if field.name not in headers:
            raise FeedError(
                f"{path} lacks the column {field.name}; it has {raw.columns}"
            )
        column_exprs[field.name] = _coerce(
            quote_identifier(headers[field.name]), field.dataType.simpleString()
        )
    return project_without_pushdown(raw, **column_exprs).where(
        f"{date_column} IS NOT NULL"
    )


def _coerce(column: str, dtype: str) -> Expr:
    return (
        _PARSERS[dtype](strip(column))
        if dtype in _PARSERS
        else f"try_cast({column} AS {dtype})"
    )
