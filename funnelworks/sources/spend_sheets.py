"""Exports of manually maintained spend sheets. Each row of the landing table holds an entire CSV file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.amounts import parse_count, parse_typed_number
from funnelworks.functions.dates import parse_sheet_day
from funnelworks.functions.expressions import Expr, as_column, case_when
from funnelworks.functions.text import BYTE_ORDER_MARK, strip
from funnelworks.operators.joins import lookup_join
from funnelworks.operators.ranking import latest_per_key
from funnelworks.operators.relational import (
    aggregate,
    project_without_pushdown,
    with_columns,
    project,
)
from funnelworks.operators.sizing import ensure_min_parallelism

# Output column -> (sheet header, parser). The first three are required.
_COLUMN_PARSERS = {
    "fecha": ("fecha", parse_sheet_day),
    "spend_mxn": ("spend_mxn", parse_typed_number),
    "tipo_cambio": ("tipo_cambio", parse_typed_number),
    "clics": ("clicks", parse_count),
    "impresiones": ("impressions", parse_count),
}
_HAS_REQUIRED_COLUMNS = "least(fecha_place, spend_mxn_place, tipo_cambio_place) > 0"

# Matches a quoted or unquoted cell and its trailing comma, capturing the value without the quotes.
# ``from_csv`` cannot be used here because it needs the number of columns up front.
_CELL_PATTERN = r'\s*+"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?+\s*+,'

# Sort key, highest first: latest fetch time, then preferred source URL, then earliest ingested.
_EXPORT_PRIORITY = "struct(fetched_at, ~prioridad AS address, ~export_id AS landing)"


def _split_line(line: Expr) -> Column:
    return F.regexp_extract_all(
        F.concat(as_column(line), F.lit(",")), F.lit(_CELL_PATTERN)
    )


def _get_cell(cells: Expr, column: str) -> Column:
    return strip(F.get(as_column(cells), F.expr(f"CAST({column}_place AS INT) - 1")))


def _read_headers(exports: DataFrame) -> DataFrame:
    """Add the position of each known column and, for invalid exports, the rejection reason (``motivo``)."""
    first_line = F.btrim(F.substring_index("body", "\n", 1), F.lit(BYTE_ORDER_MARK))
    headers = F.transform(_split_line(first_line), lambda cell: F.lower(strip(cell)))
    with_positions = project(
        project_without_pushdown(exports, "*", headers=headers),
        "* EXCEPT (headers)",
        **{
            f"{name}_place": F.array_position("headers", header)
            for name, (header, _) in _COLUMN_PARSERS.items()
        },
    )
    reasons = [
        (F.expr("body IS NULL OR body = ''"), "sin cuerpo"),
        (F.col("body").rlike(rf"(?U)\A{BYTE_ORDER_MARK}?\s*<"), "pagina web"),
        (F.expr(f"NOT {_HAS_REQUIRED_COLUMNS}"), "falta columna"),
    ]
    return with_columns(with_positions, motivo=case_when(reasons))


def get_rejected_exports(exports: DataFrame) -> DataFrame:
    """Return exports rejected for an empty body, an HTML (login) page or a missing required column."""
    rejected = _read_headers(exports).where("motivo IS NOT NULL")
    return project(
        rejected, "export_id", "campana", "fetched_at", "prioridad", "motivo"
    )


def parse_sheet_rows(exports: DataFrame) -> DataFrame:
    """Parse accepted exports into one typed row per line with a valid date, keeping the export metadata."""
    metadata_columns = [name for name in exports.columns if name != "body"]
    accepted = _read_headers(ensure_min_parallelism(exports, "export_id")).where(
        "motivo IS NULL"
    )
    lines = accepted.selectExpr(
        "*", r"posexplode(split(body, '\n')) AS (place, line)"
    ).where("place > 0")
    cells = with_columns(lines, linea="place + 1", cells=_split_line("line"))
    raw_values = with_columns(
        cells, **{name: _get_cell("cells", name) for name in _COLUMN_PARSERS}
    )
    column_exprs = {name: parse(name) for name, (_, parse) in _COLUMN_PARSERS.items()}
    return project_without_pushdown(
        raw_values, *metadata_columns, "linea", **column_exprs
    ).where("fecha IS NOT NULL")


def select_preferred_exports(exports: DataFrame) -> DataFrame:
    """Select each sheet's highest-priority export that has a line with a valid date.

    Validation needs only one such line, so only the selected exports are ever fully parsed.
    """
    has_valid_date = F.exists(
        F.split("body", "\n"),
        lambda line: parse_sheet_day(_get_cell(_split_line(line), "fecha")).isNotNull(),
    )
    valid = _read_headers(exports).where(F.isnull("motivo") & has_valid_date)
    ranked = project(valid, *exports.columns, preference=_EXPORT_PRIORITY)
    return latest_per_key(ranked, ["campana"], ["preference"]).drop("preference")


def read_preferred_exports(exports: DataFrame) -> DataFrame:
    """Parse each sheet's highest-priority valid export. Exports of the same sheet are never mixed."""
    return parse_sheet_rows(select_preferred_exports(exports))


def get_export_errors(exports: DataFrame) -> DataFrame:
    """Return the ``error`` of each sheet's highest-priority export, to report if no export is valid."""
    error_expr = f"max_by(coalesce(motivo, 'sin filas con fecha'), {_EXPORT_PRIORITY})"
    return aggregate(_read_headers(exports), ["campana"], error=error_expr)


def summarize_selected_exports(exports: DataFrame) -> DataFrame:
    """Return each sheet's selected export, its row count and latest date, and the number of exports skipped."""
    id_columns = ["export_id", "fetched_at", "prioridad"]
    selected = aggregate(
        read_preferred_exports(exports),
        ["campana", *id_columns],
        filas="count(*)",
        ultimo_dia="max(fecha)",
    )
    candidates = lookup_join(
        project(exports, "campana", preference=_EXPORT_PRIORITY), selected, ["campana"]
    )
    return aggregate(
        candidates,
        [
            "campana",
            "filas IS NOT NULL AS ok",
            *id_columns,
            "coalesce(filas, 0) AS filas",
            "ultimo_dia",
        ],
        descartados=f"count_if(filas IS NULL OR preference > {_EXPORT_PRIORITY})",
    )
