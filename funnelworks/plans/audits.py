"""Data quality audits of individual spend tables: defects, their impact and sample rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks import settings
from funnelworks.operators import profiles, repair, spend_controls
from funnelworks.operators.filters import filter_allowed_values
from funnelworks.periods import DAY, Period
from funnelworks.plans.feeds import monthly_fx_rates
from funnelworks.sources.tables import scan_table


def repair_allocated_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected spend, clicks and impressions for each campaign-day in the regional table."""
    return repair.repair_campaign_days(scan_table(spark, data_dir, "regional_spend"))


def regional_row_details(
    spark: SparkSession,
    data_dir: str,
    *,
    campaigns: Sequence[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Flag unallocated duplicate regional rows for deletion, optionally filtering by campaign and period."""
    regional = scan_table(spark, data_dir, "regional_spend", period)
    return repair.flag_unallocated_duplicates(
        filter_allowed_values(regional, campana_original=campaigns)
    )


def repair_impact(
    spark: SparkSession, data_dir: str, *, period: Period = settings.AUDIT_OPEN_MONTH
) -> DataFrame:
    """Summarize double-counted spend in the regional table by country and platform."""
    return repair.summarize_repair(
        scan_table(spark, data_dir, "regional_spend", period)
    )


def largest_duplicate_evidence(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = settings.AUDIT_FULL_MONTH,
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` double-counted campaign-days per country and platform, with their source rows."""
    regional = scan_table(spark, data_dir, "regional_spend", period)
    return repair.attach_source_rows(
        regional, repair.find_largest_duplicates(regional, k)
    )


def copied_clicks_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each campaign-day's clicks and impressions as copied, left on the original row or split by area."""
    return spend_controls.traffic_treatments(
        scan_table(spark, data_dir, "regional_spend")
    )


def area_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metropolitan areas by monthly spend, spend share and click costs, using the rebuilt regional table."""
    rebuilt = repair.rebuild_area_spend(
        scan_table(spark, data_dir, "regional_spend"), monthly_fx_rates(spark, data_dir)
    )
    return spend_controls.area_costs(rebuilt)


def spend_coverage_profile(
    spark: SparkSession, data_dir: str, *, start: date = settings.AUDIT_PERIOD.start
) -> DataFrame:
    """Profile the country, platform and date coverage of each spend table."""
    trusted, regional = (
        scan_table(spark, data_dir, name, Period(start))
        for name in ("ad_spend", "regional_spend")
    )
    trusted_with_country = trusted.withColumn("pais", F.lit(settings.HOME_COUNTRY))
    return profiles.profile_coverage(
        {"actual": trusted_with_country, "nueva": regional}
    )


def region_dimension_profile(
    spark: SparkSession, data_dir: str, *, period: Period = settings.AUDIT_FULL_MONTH
) -> DataFrame:
    """Check whether the regional table's region, area and source columns are complete enough for reporting."""
    return profiles.profile_dimensions(
        scan_table(spark, data_dir, "regional_spend", period)
    )


def currency_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = settings.HOME_COUNTRY,
    period: Period = settings.AUDIT_PERIOD,
) -> DataFrame:
    """Report mismatched amounts and their implied exchange rates to detect mislabelled currencies."""
    return profiles.compute_implied_rates(
        filter_allowed_values(
            scan_table(spark, data_dir, "regional_spend", period), pais=[country]
        )
    )


def null_amount_audit(
    spark: SparkSession, data_dir: str, *, period: Period = settings.AUDIT_PERIOD
) -> DataFrame:
    """Report months with null regional spend or currency conversions, and the dollar amount affected."""
    return profiles.audit_nulls(scan_table(spark, data_dir, "regional_spend", period))


def unallocated_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily regional spend with no allocation source, to show when the defect started or stopped."""
    return profiles.summarize_unallocated_spend(
        scan_table(spark, data_dir, "regional_spend")
    )


def campaign_month_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "Google",
    period: Period = settings.AUDIT_PIVOT_PERIOD,
) -> DataFrame:
    """Pivot one platform's spend by campaign and month, matching the layout of the platform's export."""
    return profiles.pivot_monthly_spend(
        filter_allowed_values(
            scan_table(spark, data_dir, "ad_spend"), plataforma=[platform]
        ),
        period,
    )


def spend_at_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = (
        settings.AUDIT_PERIOD.end,
        settings.AUDIT_PERIOD.end + DAY,
    ),
) -> DataFrame:
    """Compute month-to-date spend per platform at each cutoff, to identify the date of an export."""
    return profiles.sum_spend_at_cutoffs(
        scan_table(spark, data_dir, "ad_spend"), cutoffs
    )


def largest_regional_rows(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` regional spend rows per country and platform, in all currencies, for use as examples."""
    return profiles.get_top_spend_rows(scan_table(spark, data_dir, "regional_spend"), k)


def newest_spend_rows(
    spark: SparkSession, data_dir: str, *, table: str = "regional_spend", k: int = 5
) -> DataFrame:
    """Preview a spend table's latest rows with all columns, to inspect what its feed currently delivers."""
    return profiles.get_latest_rows(scan_table(spark, data_dir, table), k)
