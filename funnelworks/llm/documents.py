"""Helpers for joining per-document results back to their source rows.

Intermediate results identify a row by ``DOC_KEY``: its id and a hash of its text. Rows with the same
id but different texts therefore never get each other's results. A null id is treated as the largest id.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.expressions import Expr, quote_identifier
from funnelworks.operators.relational import project

DOC_KEY = ["doc", "version"]
NULL_ID = 2**63 - 1

# Skew handling for joins of rows with a DOC_KEY: salt hot keys by document, in small slices as each row is expensive.
DOC_REPARTITION_OPTIONS: dict[str, Any] = {
    "salt": "hash(doc, version)",
    "rows_per_slice": 64,
}


def select_with_key(docs: DataFrame, /, *exprs: Expr, **named_exprs: Expr) -> DataFrame:
    """Select only the ``DOC_KEY`` columns, followed by the given expressions."""
    return project(
        docs,
        f"coalesce(bigint(doc_id), {NULL_ID}) AS doc",
        "hash(text) AS version",
        *exprs,
        **named_exprs,
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results`` on ``DOC_KEY``, replacing existing columns of the same name as ``withColumns`` does."""
    result_columns = {
        name.lower(): name for name in results.columns if name not in DOC_KEY
    }
    passthrough_columns = [
        quote_identifier(name)
        for name in docs.columns
        if name.lower() not in result_columns
    ]
    joined = select_with_key(docs, row=F.struct(passthrough_columns)).join(
        results, DOC_KEY, how
    )
    ordered_columns = [
        result_columns.pop(name.lower(), None) or f"row.{quote_identifier(name)}"
        for name in docs.columns
    ]
    return joined.select(*ordered_columns, *result_columns.values())


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``DOC_KEY`` is not in ``excluded``, with their columns unchanged."""
    return (
        select_with_key(docs, row="struct(*)")
        .join(excluded.select(DOC_KEY), DOC_KEY, "left_anti")
        .select("row.*")
    )
