"""Parsers for raw HTTP responses: ad API pages and saved warehouse query results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks import settings
from funnelworks.functions.amounts import parse_number
from funnelworks.functions.dates import parse_first_valid_date, parse_iso_day
from funnelworks.functions.expressions import Parser, as_column, case_when
from funnelworks.functions.json_fields import (
    RECORD_SCHEMA,
    is_valid_json_object,
    get_json_array_elements,
    get_json_field,
    parse_record,
    parse_json_object,
    resolve_json_field,
)
from funnelworks.operators.filters import filter_allowed_values
from funnelworks.operators.ranking import latest_per_key
from funnelworks.operators.relational import (
    project_without_pushdown,
    with_columns,
    project,
)
from funnelworks.operators.sizing import ensure_min_parallelism

INSIGHTS = "insights"
QUERY_RESULT = "query_result"

# Output column -> API field for each measure in an insight record.
_INSIGHT_MEASURES = {
    "spend_mxn": "spend",
    "clics": "clicks",
    "impresiones": "impressions",
}

# Fallback date keys, used when a record's ``metadata.readable_time`` cannot be parsed.
_FALLBACK_DAY_KEYS = ("readable_time", "date", "day")

# Output column -> (result field, parser) for a saved spend query.
SPEND_RESULT_FIELDS: Mapping[str, tuple[str, Parser]] = {
    "fecha": ("date", parse_iso_day),
    "plataforma": ("plataforma", as_column),
    "campana_original": ("campana_original", as_column),
    "spend": ("spend", parse_number),
    "clics": ("clicks", parse_number),
    "impresiones": ("impressions", parse_number),
}


def _parse_successful_pages(pages: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Return an endpoint's successful, well-formed responses, with the parsed body in ``page``."""
    successful = ensure_min_parallelism(
        filter_allowed_values(pages, endpoint=[endpoint]).where("http_status = 200"),
        "page_id",
    )
    return project_without_pushdown(
        successful, "*", page=parse_json_object("body", schema)
    ).where("page IS NOT NULL")


def get_failed_pages(pages: DataFrame, endpoint: str = INSIGHTS) -> DataFrame:
    """Return pages with an HTTP error or invalid JSON, including their status, raw body and reason (``motivo``)."""
    reasons = [
        (F.expr("http_status IS DISTINCT FROM 200"), "error http"),
        (~is_valid_json_object("body"), "json invalido"),
    ]
    validated = project_without_pushdown(
        filter_allowed_values(pages, endpoint=[endpoint]),
        "*",
        motivo=case_when(reasons),
    )
    return validated.where("motivo IS NOT NULL")


def _explode_raw_records(pages: DataFrame) -> DataFrame:
    """Explode each page's ``data`` array into one row per ``record`` and parse its nested objects."""
    # Spark cannot parse the array if any element is not an object, so fall back to per-element parsing.
    fallback_records = F.transform(
        get_json_array_elements("body", "data"), parse_record
    )
    parsed = with_columns(
        _parse_successful_pages(pages, INSIGHTS, f"data: array<{RECORD_SCHEMA}>"),
        data=F.coalesce("page.data", fallback_records),
    )
    records = parsed.selectExpr(
        "page_id", "fetched_at", "posexplode_outer(data) AS (place, record)"
    )
    nested = {key: parse_record(f"record['{key}']") for key in ("campaign", "metadata")}
    return with_columns(
        records.where("place IS NOT NULL"), posicion="place + 1", **nested
    )


def insight_records(pages: DataFrame, time_zone: str = settings.TIME_ZONE) -> DataFrame:
    """Parse valid ad API pages into one typed row per record.

    The API's field names and date formats have changed over time, and all variants are supported.
    Unparseable measures default to 0; unparseable dates and empty names become null.
    """

    def get_field(parent: str, name: str) -> Column:
        return resolve_json_field("record", parent, parent, name)

    id_columns = ("page_id", "posicion", "fetched_at")
    date_candidates = {"stated": get_field("metadata", "readable_time")} | {
        key: f"record['{key}']" for key in _FALLBACK_DAY_KEYS
    }
    measures = {
        column: parse_number(get_field("campaign", name))
        for column, name in _INSIGHT_MEASURES.items()
    }
    extracted = project_without_pushdown(
        _explode_raw_records(pages),
        *id_columns,
        campana=get_field("campaign", "name"),
        **date_candidates,
        **measures,
    )
    parsed = project_without_pushdown(
        extracted,
        *id_columns,
        "campana",
        *measures,
        fecha=parse_first_valid_date(date_candidates, time_zone),
    )
    return project(
        parsed, *id_columns, "nullif(campana, '') AS campana", "fecha", *measures
    ).fillna(0, list(measures))


def get_latest_insights(records: DataFrame) -> DataFrame:
    """Return the latest record per campaign and date. The API restates past days, so versions must not be summed."""
    dated_records = records.where("fecha IS NOT NULL")
    return latest_per_key(
        dated_records, ["campana", "fecha"], ["fetched_at", "page_id", "posicion"]
    )


def _parse_result_pages(pages: DataFrame) -> DataFrame:
    """Parse each result page's field ``names`` and ``rows`` as string arrays.

    A single malformed element stops Spark from parsing its array, so such pages are parsed per element.
    """

    def extract_values(json_col: Column, array_field: str, key: str) -> Column:
        return F.transform(
            get_json_array_elements(json_col, array_field),
            lambda item: get_json_field(item, key),
        )

    schema = "schema: struct<fields: array<struct<name: string>>>, rows: array<struct<f: array<struct<v: string>>>>"
    parsed_rows = F.expr(
        "IF(forall(page.rows, row -> row.f IS NOT NULL), transform(page.rows, row -> row.f.v), NULL)"
    )
    return project_without_pushdown(
        _parse_successful_pages(pages, QUERY_RESULT, schema),
        "page_id",
        names=F.coalesce(
            "page.schema.fields.name",
            extract_values(get_json_field("body", "schema"), "fields", "name"),
        ),
        rows=F.coalesce(
            parsed_rows,
            F.transform(
                get_json_array_elements("body", "rows"),
                lambda row: extract_values(row, "f", "v"),
            ),
        ),
    )


def parse_result_rows(
    pages: DataFrame, fields: Mapping[str, tuple[str, Parser]] = SPEND_RESULT_FIELDS
) -> DataFrame:
    """Parse saved query results into one typed row per element of ``rows``, including malformed elements.

    Each page has its own schema, so field positions are resolved once per page. Missing or
    unparseable values become null.
    """
    with_positions = with_columns(
        _parse_result_pages(pages),
        **{
            f"{name}_place": F.array_position("names", field).cast("int")
            for name, (field, _) in fields.items()
        },
    )
    return project_without_pushdown(
        with_positions.selectExpr("*", "posexplode(rows) AS (place, cells)"),
        "page_id",
        "place + 1 AS posicion",
        **{
            name: parse(f"get(cells, {name}_place - 1)")
            for name, (_, parse) in fields.items()
        },
    )
