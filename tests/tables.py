"""Helpers for writing small raw test tables. Columns omitted from a row are null."""

import itertools
import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from funnelworks import rules, settings
from funnelworks.sources.tables import SCHEMAS, table_path

Row = Mapping[str, object]

ALL_SCHEMAS = SCHEMAS | {
    "campaign_dict": ", ".join(
        f"{name} string" for name in (rules.LEAD_JOIN_KEY, *rules.DICTIONARY_LABELS)
    )
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ISO_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
_file_counter = itertools.count()


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))


def write_rows(path: Path, schema: str, rows: Iterable[Row]) -> None:
    """Write rows to a new Parquet file under ``path``. Dates and timestamps may be ISO strings."""
    rows, dtypes = list(rows), column_types(schema)
    unknown_columns = {name for row in rows for name in row} - dtypes.keys()
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    columns = {}
    for name, dtype in dtypes.items():
        values = [row.get(name) for row in rows]
        if dtype in _ISO_PARSERS:
            values = [
                None if value is None else _ISO_PARSERS[dtype](str(value))
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path / f"part-{next(_file_counter):05d}.parquet")


def append_to_tables(data_dir: str, **tables: Iterable[Row]) -> None:
    """Append rows to each named table as one new file."""
    for name, rows in tables.items():
        write_rows(Path(table_path(data_dir, name)), ALL_SCHEMAS[name], rows)


def create_tables(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Create a data directory with every raw table; unspecified tables are empty."""
    append_to_tables(str(data_dir), **(dict.fromkeys(ALL_SCHEMAS, ()) | tables))
    return str(data_dir)


def lead(
    nid: int | None,
    created_at: object = "2026-12-10",
    tag: str | None = None,
    **overrides: object,
) -> Row:
    """Build a website lead row."""
    return {
        "nid": nid,
        "fecha_creacion": created_at,
        "fuente_id": rules.WEB,
        "campana_mercadeo": tag,
        **overrides,
    }


def dictionary_row(
    tag: str | None,
    spend_key: str | None = None,
    channel: str = "WEB",
    **labels: str | None,
) -> Row:
    """Build a campaign dictionary row. The spend join key defaults to the lead join key."""
    return {
        rules.LEAD_JOIN_KEY: tag,
        rules.SPEND_JOIN_KEY: spend_key or tag,
        "mkt_channel_big": channel,
        **labels,
    }


def filler_dictionary_rows(count: int = 50) -> list[Row]:
    """Build enough unused dictionary rows to pass the minimum row count check."""
    return [dictionary_row(f"ended_{i}") for i in range(count)]


def sheet_cells(tab: str, rows: Iterable[Iterable[object]]) -> list[Row]:
    """Convert the rows of a workbook tab into one record per cell."""
    return [
        {
            "hoja": tab,
            "fila": row,
            "columna": column,
            "valor": None if value is None else str(value),
        }
        for row, values in enumerate(rows, 1)
        for column, value in enumerate(values, 1)
    ]


def target_tab(
    tab: str, weeks: int, extra_rows: Iterable[Iterable[object]] = ()
) -> list[Row]:
    """Build a planning tab with one segment and a weekly target of 10, starting on 2026-01-01."""
    week_starts = (date(2026, 1, 1) + timedelta(weeks=week) for week in range(weeks))
    period_rows = (
        [None, None, start, None, start + timedelta(days=6), 10]
        for start in week_starts
    )
    return sheet_cells(
        tab,
        [
            [None] * 5 + ["TOTAL"],
            [None] * 5 + ["Meta"],
            ["Semanales"],
            *period_rows,
            *extra_rows,
        ],
    )


def page(page_id: int, records: list[dict], **overrides: object) -> Row:
    """Build a row for a successful ad API response page."""
    metadata = {
        "page_id": page_id,
        "endpoint": "insights",
        "fetched_at": "2026-12-01",
        "http_status": 200,
    }
    return (
        metadata
        | {"body": json.dumps({"data": records, "has_more": False})}
        | overrides
    )


def sheet(export_id: int, body: str | None, **overrides: object) -> Row:
    """Build a row for an export of the single-channel spend sheet."""
    metadata = {
        "export_id": export_id,
        "campana": settings.CHANNEL_CAMPAIGN,
        "fetched_at": "2026-12-01",
    }
    return metadata | {"prioridad": 1, "body": body} | overrides
