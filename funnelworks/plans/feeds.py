"""Typed views and health checks for the raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import settings
from funnelworks.operators.profiles import profile_freshness
from funnelworks.operators.relational import project
from funnelworks.operators.spend_loads import get_rejected_loads, summarize_restatements
from funnelworks.sources import api_pages, spend_sheets, workbook
from funnelworks.sources.tables import DAY_COLUMNS, scan_table


def decode_result_pages(
    spark: SparkSession, data_dir: str, *, fill_nulls: bool = False
) -> DataFrame:
    """Parse the second country's trusted spend from saved result pages, each of which includes its own schema.

    ``fill_nulls`` replaces nulls with empty strings and zeros, for spreadsheet formulas that cannot handle nulls.
    """
    spend = api_pages.parse_result_rows(scan_table(spark, data_dir, "api_pages"))
    return spend.fillna("").fillna(0) if fill_nulls else spend


def spend_restatements_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much the ad API has restated each day's spend since first reporting it."""
    return summarize_restatements(
        api_pages.insight_records(scan_table(spark, data_dir, "api_pages"))
    )


def first_valid_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export selected for each spend sheet and the number of invalid exports before it."""
    return spend_sheets.summarize_selected_exports(
        scan_table(spark, data_dir, "spend_sheets")
    )


def monthly_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly average exchange rate (pesos per dollar) from the planning workbook."""
    return workbook.monthly_fx(
        workbook.daily_fx(scan_table(spark, data_dir, "plan_grid"))
    )


def source_freshness(
    spark: SparkSession, data_dir: str, *, today: date = settings.TODAY
) -> DataFrame:
    """Report each daily feed's latest date and whether it is stale (earlier than yesterday)."""
    feeds = {
        name: project(scan_table(spark, data_dir, name), fecha=date_column)
        for name, date_column in DAY_COLUMNS.items()
    }
    return profile_freshness(feeds, today)


def failed_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad API pages that failed or are not valid JSON. Their dates may need to be refetched."""
    return api_pages.get_failed_pages(scan_table(spark, data_dir, "api_pages"))


def refused_sheet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable sheet exports, with a rejection reason to share with the sheet's owner."""
    return spend_sheets.get_rejected_exports(
        scan_table(spark, data_dir, "spend_sheets")
    )


def rejected_manual_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected manual spend rows with the rejection reason and submitter."""
    return get_rejected_loads(scan_table(spark, data_dir, "manual_loads"))
