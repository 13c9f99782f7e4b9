"""Ingestion of manually maintained and landed feeds: validate, quarantine unreadable input and parse the rest."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks import settings
from funnelworks.operators.attribution import summarize_dictionary_entries
from funnelworks.sinks.snapshots import SnapshotTable, publish_snapshot
from funnelworks.sources import api_pages, dictionary, spend_sheets, workbook
from funnelworks.sources.tables import scan_table
from funnelworks.storage import resolve_output_folder


def load_campaign_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    json_path: str | None = None,
    min_rows: int = dictionary.MIN_ROWS
) -> DataFrame:
    """Validate the campaign dictionary and return the resolved entry for each key, flagging conflicts.

    If ``json_path`` is set, the dictionary is read from that JSON file instead of the landed sheet.
    """
    if json_path is None:
        entries = dictionary.read_dictionary(spark, data_dir)
    else:
        entries = dictionary.read_dictionary_json(spark, json_path)
    dictionary.require_min_rows(entries, min_rows)
    return summarize_dictionary_entries(entries)


def parse_insight_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    time_zone: str = settings.TIME_ZONE
) -> DataFrame:
    """Parse ad API pages into typed records, quarantining unreadable pages unchanged in ``failed_pages``."""
    pages = scan_table(spark, data_dir, "api_pages")
    output = resolve_output_folder(spark, output_dir, "insight-records")
    SnapshotTable(output / "failed_pages").publish(api_pages.get_failed_pages(pages))
    return api_pages.insight_records(pages, time_zone)


def read_spend_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse spend sheet exports into typed rows, listing unreadable exports in ``refused`` with a reason."""
    exports = scan_table(spark, data_dir, "spend_sheets")
    output = resolve_output_folder(spark, output_dir, "spend-sheets")
    SnapshotTable(output / "refused").publish(
        spend_sheets.get_rejected_exports(exports)
    )
    columns = (
        "export_id",
        "linea",
        "campana",
        "fecha",
        "spend_mxn",
        "tipo_cambio",
        "clics",
        "impresiones",
    )
    return spend_sheets.parse_sheet_rows(exports).selectExpr(*columns)


def checked_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the layout of the workbook's tabs and return its targets."""
    grid = scan_table(spark, data_dir, "plan_grid")
    workbook.require_target_tabs(grid)
    return workbook.unpivot_plan_grid(grid)


def plan_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the planning workbook's targets per period and segment as CSV with ISO dates."""
    folder = resolve_output_folder(spark, output_dir, "plan-targets") / "targets"
    return publish_snapshot(
        checked_targets(spark, data_dir), folder, workbook.MIN_TARGETS, "csv"
    )
