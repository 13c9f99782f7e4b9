"""Paid-media dashboard reports: combined spend and funnel metrics, and the views derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import rules, settings
from funnelworks.operators import kpis, paid_media
from funnelworks.operators.filters import filter_allowed_values
from funnelworks.periods import DAY, Period
from funnelworks.plans.feeds import monthly_fx_rates
from funnelworks.sources.dictionary import read_dictionary
from funnelworks.sources.tables import scan_table
from funnelworks.sources.workbook import unpivot_plan_grid


def paid_media_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    start: date = settings.HISTORY_START,
) -> DataFrame:
    """Aggregate spend and funnel stages by event date, segment, sub-channel, platform and campaign."""
    return paid_media.build_daily_report(
        scan_table(spark, data_dir, "leads"),
        scan_table(spark, data_dir, "ad_spend"),
        read_dictionary(spark, data_dir),
        scan_table(spark, data_dir, "assignments"),
        scan_table(spark, data_dir, "stage_log"),
        scan_table(spark, data_dir, "deals"),
        Period.complete_days(start, today),
    )


def paid_media_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    start: date = settings.COHORT_START,
) -> DataFrame:
    """Report each campaign's daily spend and the funnel progress of the leads created that day."""
    return paid_media.build_cohort_report(
        scan_table(spark, data_dir, "leads"),
        scan_table(spark, data_dir, "ad_spend"),
        read_dictionary(spark, data_dir),
        Period.complete_days(start, today),
    )


def platform_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "Google",
    source: int = rules.WEB,
    period: Period = settings.PLATFORM_COHORT_PERIOD,
) -> DataFrame:
    """Count a platform's created, qualified and assigned leads, daily and in total, to reconcile with its console."""
    leads = filter_allowed_values(
        scan_table(spark, data_dir, "leads", period), fuente_id=[source]
    )
    return paid_media.build_platform_funnel(
        leads, read_dictionary(spark, data_dir), platform
    )


def period_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    start: date = settings.COHORT_START,
    sources: Sequence[int] | None = None,
    platforms: Sequence[str] | None = None,
    campaigns: Sequence[str] | None = None,
) -> DataFrame:
    """Compute volumes, conversion rates and cost per stage by day, week, month, quarter and year."""
    cohort = paid_media_cohort(spark, data_dir, today=today, start=start)
    return kpis.kpis_by_period(
        filter_allowed_values(cohort, fid=sources, pl=platforms, cmp=campaigns)
    )


def segment_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: kpis.Grain = "semana",
    today: date = settings.TODAY,
) -> DataFrame:
    """Compute each segment's funnel, spend and unit costs per ``grain`` (weekly by default) for the business review."""
    return kpis.kpis_by_segment(paid_media_daily(spark, data_dir, today=today), grain)


def trailing_period_kpis(
    spark: SparkSession, data_dir: str, *, today: date = settings.TODAY
) -> DataFrame:
    """Compute totals for every combination of the dashboard's period, source and platform filters."""
    windows = {f"{days}d": Period.trailing(days, today) for days in (7, 30, 90)}
    windows |= {"ytd": Period((today - DAY).replace(month=1, day=1)), "todo": Period()}
    return kpis.kpis_by_filter(paid_media_cohort(spark, data_dir, today=today), windows)


def source_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    start: date = settings.COHORT_START,
) -> DataFrame:
    """Report spend, leads and unit costs per sub-source, with a drill-down by platform and campaign."""
    return kpis.kpis_by_source(
        paid_media_cohort(spark, data_dir, today=today, start=start)
    )


def plan_attainment(
    spark: SparkSession, data_dir: str, *, today: date = settings.TODAY
) -> DataFrame:
    """Compare actual assigned leads and spend with their planned targets."""
    return kpis.compare_with_plan(
        paid_media_daily(spark, data_dir, today=today),
        unpivot_plan_grid(scan_table(spark, data_dir, "plan_grid")),
        monthly_fx_rates(spark, data_dir),
        today,
    )


def twin_day_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    incident: Period = settings.INCIDENT,
    today: date = settings.TODAY,
) -> DataFrame:
    """Measure an incident's impact on each segment against the same weekdays of the previous week."""
    incident_start, incident_end = incident.bounds()
    daily = paid_media_daily(
        spark,
        data_dir,
        start=incident_start - 7 * DAY,
        today=min(today, incident_end + DAY),
    )
    return kpis.compare_with_previous_week(daily, incident)


def campaign_cost_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: str = "WEB Paid",
    bands: rules.CostBands = rules.BENCHMARK_BANDS,
    today: date = settings.TODAY,
) -> DataFrame:
    """Classify each campaign's cost per qualified lead against ``bands``, cumulatively and over the last 7 days."""
    daily = filter_allowed_values(
        paid_media_daily(spark, data_dir, today=today), segmento=[segment]
    )
    return kpis.classify_campaign_costs(
        daily, {"acumulado": Period(), "7d": Period.trailing(7, today)}, bands
    )
