"""Refresh jobs for the paid-media dashboards."""

import logging
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from funnelworks import settings
from funnelworks.jobs.feeds import checked_targets
from funnelworks.operators.paid_media import (
    COHORT_KEY,
    HAS_CONVERTIBLE_SPEND,
    convert_local_spend,
)
from funnelworks.operators.ranking import sort_report
from funnelworks.operators.relational import (
    aggregate,
    cached,
    empty_frame,
    project,
    snapshot_diff,
)
from funnelworks.plans.feeds import monthly_fx_rates
from funnelworks.plans.paid_media import paid_media_cohort, paid_media_daily
from funnelworks.session import run_concurrently
from funnelworks.sinks.notices import failure_notice, write_manifest
from funnelworks.sinks.snapshots import SideTables, SnapshotTable, publish_snapshot
from funnelworks.sources import spend_sheets
from funnelworks.sources.dictionary import read_dictionary, require_min_rows
from funnelworks.sources.tables import SCHEMAS, scan_table
from funnelworks.sources.workbook import MIN_TARGETS
from funnelworks.storage import resolve_output_folder

log = logging.getLogger(__name__)

_DATE_RANGE_AGGS = {"desde": "string(min(fecha))", "hasta": "string(max(fecha))"}
_ROW_COUNT_AGGS = {
    "filas_gasto": "count_if(spend > 0 OR imp > 0)",
    "filas_leads": "count_if(cre > 0)",
}


def paid_media_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    today: date = settings.TODAY,
    min_rows: int = 1000,
) -> DataFrame:
    """Run the main job: publish the daily paid-media report, plan targets and exchange rates.

    All history is recomputed to pick up late-arriving rows and dictionary edits. An invalid dictionary
    or a report with fewer than ``min_rows`` rows fails the run, queues a notification and keeps the last
    valid snapshot. An invalid planning workbook only adds a warning to the manifest.
    """
    output = resolve_output_folder(spark, output_dir, "paid-media-daily")
    report = SnapshotTable(output / "report")
    plan_tables = SideTables(output, "csv")
    with failure_notice(output, "paid_media_daily_refresh"):
        dictionary_count = require_min_rows(read_dictionary(spark, data_dir))
        with plan_tables:
            metrics, *_ = run_concurrently(
                spark,
                lambda: report.publish(
                    paid_media_daily(spark, data_dir, today=today),
                    min_rows,
                    _DATE_RANGE_AGGS,
                ),
                lambda: plan_tables.stage(
                    "targets", partial(checked_targets, spark, data_dir), MIN_TARGETS
                ),
                lambda: plan_tables.stage(
                    "rates", partial(monthly_fx_rates, spark, data_dir)
                ),
            )
        write_manifest(
            output,
            metrics
            | {"filas_diccionario": dictionary_count, "aviso": plan_tables.warning()},
        )
    return report.read()


def paid_media_cohort_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    today: date = settings.TODAY,
) -> DataFrame:
    """Export the cohort report as the dashboard's sorted JSON feed, unless it is unchanged."""
    output = resolve_output_folder(spark, output_dir, "paid-media-cohort")
    feed_table = SnapshotTable(output / "report", "json")
    report = sort_report(
        paid_media_cohort(spark, data_dir, today=today), [*COHORT_KEY, "tipo"]
    )
    write_manifest(output, feed_table.publish_if_changed(report, _ROW_COUNT_AGGS))
    return feed_table.read()


def publish_if_changed(report: DataFrame, table: SnapshotTable) -> DataFrame:
    """Replace a stored report only if a row differs, and return the rows added and removed."""
    if not table.exists():
        table.publish(report)
        return snapshot_diff(table.read(), table.read().limit(0))
    draft = table.stage(report)
    changes_table = SnapshotTable(table.folder / "changes")
    if changes_table.publish(snapshot_diff(table.read_draft(draft), table.read()))[
        "filas"
    ]:
        table.commit(draft)
    else:
        draft.folder.remove()
    return changes_table.read()


def cohort_report_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    today: date = settings.TODAY,
) -> DataFrame:
    """Refresh the stored cohort report and return the rows added and removed."""
    output = resolve_output_folder(spark, output_dir, "cohort-changes")
    return publish_if_changed(
        paid_media_cohort(spark, data_dir, today=today),
        SnapshotTable(output / "report"),
    )


def cohort_report_with_local_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    platform: str = settings.CHANNEL_PLATFORM,
    sub_source: str = settings.CHANNEL_SUB_SOURCE,
    today: date = settings.TODAY,
) -> DataFrame:
    """Export the cohort report together with spreadsheet spend, converted from pesos to dollars.

    A secondary feed must not break the dashboard, so unreadable sheets are skipped and recorded
    in the ``sheets`` table.
    """
    output = resolve_output_folder(spark, output_dir, "cohort-with-sheets")
    exports = _read_spend_sheets(spark, data_dir)
    status_table = SnapshotTable(output / "sheets", "json")
    with cached(spend_sheets.read_preferred_exports(exports)) as rows:
        converted_spend = convert_local_spend(rows, platform, sub_source)
        combined = paid_media_cohort(spark, data_dir, today=today).unionByName(
            converted_spend
        )
        report, metrics = run_concurrently(
            spark,
            lambda: publish_snapshot(combined, output / "report", file_format="json"),
            lambda: status_table.publish(
                _build_sheet_status(exports, rows),
                metrics={"fallidas": "count_if(NOT ok)"},
            ),
        )
    if metrics["fallidas"]:
        log.warning(
            "%(fallidas)d of %(filas)d spend sheets could not be loaded", metrics
        )
    return report


def _read_spend_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    try:
        return scan_table(spark, data_dir, "spend_sheets")
    except AnalysisException as error:
        log.warning("no spend sheets were loaded: %s", error)
        return empty_frame(spark, SCHEMAS["spend_sheets"])


def _build_sheet_status(exports: DataFrame, rows: DataFrame) -> DataFrame:
    load_stats = aggregate(
        rows,
        ["campana"],
        filas=f"count_if({HAS_CONVERTIBLE_SPEND})",
        ultimo_dia=f"max(IF({HAS_CONVERTIBLE_SPEND}, fecha, NULL))",
    )
    return project(
        spend_sheets.get_export_errors(exports).join(load_stats, "campana", "left"),
        "campana",
        "filas IS NOT NULL AS ok",
        "coalesce(filas, 0) AS filas",
        "ultimo_dia",
        "IF(filas IS NULL, error, NULL) AS error",
    )
