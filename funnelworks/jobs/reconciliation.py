"""Jobs that publish reconciliation reports for the regional table's owners, and the corrected table."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks import settings
from funnelworks.operators import profiles
from funnelworks.operators.filters import (
    filter_by_platform_cutoff,
    filter_allowed_values,
)
from funnelworks.operators.reconcile import compare_three_way
from funnelworks.operators.relational import cached
from funnelworks.operators.repair import rebuild_area_spend
from funnelworks.operators.spend_controls import monthly_findings
from funnelworks.periods import DAY, Period
from funnelworks.plans.feeds import decode_result_pages, monthly_fx_rates
from funnelworks.plans.reconciliation import (
    controlled_campaign_days,
    scan_home_spend_tables,
)
from funnelworks.session import run_concurrently
from funnelworks.sinks.snapshots import publish_snapshot
from funnelworks.sources.tables import scan_table
from funnelworks.storage import resolve_output_folder


def reconcile_three_way(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = settings.AUDIT_PERIOD,
    cutoffs: Mapping[str, date] = settings.AUDIT_CUTOFFS,
) -> DataFrame:
    """Publish a comparison of trusted, raw and repaired monthly spend, up to each platform's cutoff date."""
    trusted, regional = (
        filter_by_platform_cutoff(df, period, cutoffs)
        for df in scan_home_spend_tables(spark, data_dir, None)
    )
    output = resolve_output_folder(spark, output_dir, "three-way")
    return publish_snapshot(
        compare_three_way(trusted, regional), output / "report", file_format="json"
    )


def reconcile_second_country(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    country: str = settings.SECOND_COUNTRY,
    period: Period = settings.AUDIT_PERIOD,
) -> DataFrame:
    """Publish the second country's three-way comparison with currencies, reading trusted spend from result pages."""
    trusted = decode_result_pages(spark, data_dir).where(period.contains("fecha"))
    regional = filter_allowed_values(
        scan_table(spark, data_dir, "regional_spend", period), pais=[country]
    )
    comparison = compare_three_way(trusted, regional, currencies=True)
    output = resolve_output_folder(spark, output_dir, "second-country")
    return publish_snapshot(comparison, output / "report", file_format="json")


def rebuild_regional_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a corrected regional table whose spend, clicks and impressions can be summed by area."""
    rebuilt = rebuild_area_spend(
        scan_table(spark, data_dir, "regional_spend"), monthly_fx_rates(spark, data_dir)
    )
    return publish_snapshot(
        rebuilt,
        resolve_output_folder(spark, output_dir, "regional-spend") / "regional_spend",
    )


def campaign_day_control(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = settings.AUDIT_PERIOD.start,
    tolerance: float = settings.AUDIT_TOLERANCE,
) -> DataFrame:
    """Validate each rebuilt campaign-day against trusted spend and write remaining mismatches to ``exceptions``."""
    output = resolve_output_folder(spark, output_dir, "campaign-day-control")
    campaign_days = controlled_campaign_days(spark, data_dir, start, tolerance).drop(
        "cargo"
    )
    report = publish_snapshot(campaign_days, output / "report")
    publish_snapshot(report.where("estado <> 'ok'"), output / "exceptions")
    return report


def second_country_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    country: str = settings.SECOND_COUNTRY,
    period: Period = settings.AUDIT_PERIOD,
    pivot_platform: str = "Google",
    pivot_period: Period = settings.AUDIT_PIVOT_PERIOD,
    tolerance: float = settings.AUDIT_TOLERANCE,
) -> DataFrame:
    """Profile the second country's trusted spend, then accept or reject each month of regional spend.

    Writes ``coverage``, ``month_pivot`` and ``cutoffs`` alongside ``report``. The result pages are
    decoded once and cached for all four outputs.
    """
    output, (start, end) = (
        resolve_output_folder(spark, output_dir, "second-country-audit"),
        period.bounds(),
    )
    regional = filter_allowed_values(
        scan_table(spark, data_dir, "regional_spend"), pais=[country]
    )
    with cached(
        decode_result_pages(spark, data_dir).withColumn("pais", F.lit(country))
    ) as trusted:
        sources = {"actual": trusted, "nueva": regional}
        findings = monthly_findings(
            *(df.where(period.contains("fecha")) for df in sources.values()), tolerance
        )
        sources_since_start = {
            name: df.where(Period(start).contains("fecha"))
            for name, df in sources.items()
        }
        tables = {
            "coverage": profiles.profile_coverage(sources_since_start),
            "month_pivot": profiles.pivot_monthly_spend(
                filter_allowed_values(trusted, plataforma=[pivot_platform]),
                pivot_period,
            ),
            "cutoffs": profiles.sum_spend_at_cutoffs(
                trusted, [end, end + DAY] if (end + DAY).day > 1 else [end]
            ),
            "report": findings,
        }
        publish_tasks = (
            partial(publish_snapshot, df, output / name, file_format="json")
            for name, df in tables.items()
        )
        return run_concurrently(spark, *publish_tasks)[-1]
