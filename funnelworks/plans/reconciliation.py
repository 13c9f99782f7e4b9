"""Monthly and daily reconciliation reports to check whether the regional spend table can replace the trusted one."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import settings
from funnelworks.operators import reconcile, spend_controls
from funnelworks.operators.filters import filter_allowed_values
from funnelworks.operators.relational import union_tagged
from funnelworks.operators.repair import rebuild_area_spend
from funnelworks.periods import Period
from funnelworks.plans.feeds import decode_result_pages, monthly_fx_rates
from funnelworks.sources.tables import scan_table


def scan_home_spend_tables(
    spark: SparkSession,
    data_dir: str,
    period: Period | None,
    **allowed_values: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame]:
    """Read trusted spend and home-country regional spend, both filtered by ``period`` and ``allowed_values``."""
    trusted, regional = (
        scan_table(spark, data_dir, name, period)
        for name in ("ad_spend", "regional_spend")
    )
    return filter_allowed_values(trusted, **allowed_values), filter_allowed_values(
        regional, pais=[settings.HOME_COUNTRY], **allowed_values
    )


def reconcile_monthly(
    spark: SparkSession, data_dir: str, *, start: date = settings.AUDIT_PERIOD.start
) -> DataFrame:
    """Compare the raw tables by month and platform, reporting the difference and implied exchange rate."""
    return reconcile.compare_raw(
        *scan_home_spend_tables(spark, data_dir, Period(start))
    )


def reconcile_repaired(
    spark: SparkSession, data_dir: str, *, start: date = settings.AUDIT_PERIOD.start
) -> DataFrame:
    """Report the monthly discrepancy that would remain after removing unallocated duplicates."""
    return reconcile.compare_repaired(
        *scan_home_spend_tables(spark, data_dir, Period(start))
    )


def reconcile_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = settings.AUDIT_FULL_MONTH,
    platforms: Sequence[str] = settings.AUDIT_PLATFORMS,
) -> DataFrame:
    """Compare both tables' spend, clicks and row counts per campaign to find the cause of a monthly discrepancy."""
    return reconcile.compare_campaigns(
        *scan_home_spend_tables(spark, data_dir, period, plataforma=platforms)
    )


def campaign_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = settings.AUDIT_PERIOD,
    platforms: Sequence[str] = settings.AUDIT_PLATFORMS,
    min_total: float = 50,
    min_month: float = 20,
) -> DataFrame:
    """Return campaigns that still differ from the trusted table after the repair, with the affected months."""
    tables = scan_home_spend_tables(spark, data_dir, period, plataforma=platforms)
    return reconcile.find_campaign_discrepancies(*tables, min_total, min_month)


def reconcile_campaign_days(
    spark: SparkSession, data_dir: str, *, campaigns: Sequence[str] | None = None
) -> DataFrame:
    """Compare both tables by day for all or selected campaigns, including unallocated and catch-all amounts."""
    return reconcile.compare_campaign_days(
        *scan_home_spend_tables(spark, data_dir, None, campana_original=campaigns)
    )


def _scan_trusted_spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    trusted_by_country = {
        settings.HOME_COUNTRY: scan_table(spark, data_dir, "ad_spend"),
        settings.SECOND_COUNTRY: decode_result_pages(spark, data_dir),
    }
    return union_tagged(trusted_by_country, "pais")


def missing_spend_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report campaign-days listed with no spend in the regional table, with dollar amounts from the trusted tables."""
    regional = scan_table(spark, data_dir, "regional_spend")
    return reconcile.estimate_missing_spend(
        _scan_trusted_spend_by_country(spark, data_dir), regional
    )


def controlled_campaign_days(
    spark: SparkSession, data_dir: str, start: date, tolerance: float
) -> DataFrame:
    """Run ``control_campaign_days`` for both countries that have trusted spend."""
    trusted = _scan_trusted_spend_by_country(spark, data_dir).where(
        Period(start).contains("fecha")
    )
    regional = scan_table(spark, data_dir, "regional_spend", Period(start))
    regional_in_scope = filter_allowed_values(
        regional, pais=[settings.HOME_COUNTRY, settings.SECOND_COUNTRY]
    )
    return spend_controls.control_campaign_days(trusted, regional_in_scope, tolerance)


def catch_all_charges(
    spark: SparkSession, data_dir: str, *, start: date = settings.AUDIT_PERIOD.start
) -> DataFrame:
    """Return campaigns with extra regional charges in the catch-all area or on days with no trusted spend."""
    return spend_controls.extra_charges(
        controlled_campaign_days(spark, data_dir, start, settings.AUDIT_TOLERANCE)
    )


def acceptance_check(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = settings.AUDIT_PERIOD,
    tolerance: float = settings.AUDIT_TOLERANCE,
) -> DataFrame:
    """Validate each spend table against the monthly control totals reported by the ad platforms."""
    trusted, regional = scan_home_spend_tables(spark, data_dir, period)
    control_totals = scan_table(spark, data_dir, "platform_totals")
    return reconcile.check_control_totals(
        {"ad_spend": trusted, "regional_spend": regional}, control_totals, tolerance
    )


def repaired_acceptance_check(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = settings.AUDIT_PERIOD,
    tolerance: float = settings.AUDIT_TOLERANCE,
) -> DataFrame:
    """Run the acceptance check on the regional table as ``rebuild_regional_spend`` would write it."""
    _, regional = scan_home_spend_tables(spark, data_dir, period)
    control_totals = scan_table(spark, data_dir, "platform_totals")
    rebuilt = rebuild_area_spend(regional, monthly_fx_rates(spark, data_dir))
    return reconcile.check_control_totals(
        {"corregida": rebuilt}, control_totals, tolerance
    )
