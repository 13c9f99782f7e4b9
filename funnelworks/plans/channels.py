"""Cost benchmarks for paid web channels, and reports that track a single channel from launch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import rules, settings
from funnelworks.operators import channel_costs
from funnelworks.operators.filters import exclude_test_leads, filter_campaigns
from funnelworks.operators.series import densify_daily
from funnelworks.operators.spend_loads import get_latest_valid_loads
from funnelworks.periods import Period
from funnelworks.sources.dictionary import read_dictionary
from funnelworks.sources.tables import scan_for_leads, scan_table


def _scan_milestone_logs(
    spark: SparkSession, data_dir: str, creation_period: Period
) -> list[DataFrame]:
    return [
        scan_for_leads(spark, data_dir, name, creation_period)
        for name in ("assignments", "stage_log")
    ]


def channel_benchmark(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = settings.BENCHMARK_PERIOD,
    dedupe: bool = False,
) -> DataFrame:
    """Compute each web channel's cost per lead, qualified lead and assigned lead, as a benchmark for new channels."""
    return channel_costs.benchmark_channels(
        scan_table(spark, data_dir, "leads", period),
        scan_table(spark, data_dir, "ad_spend", period),
        scan_for_leads(spark, data_dir, "assignments", period),
        dedupe,
    )


def benchmark_cost_bands(
    spark: SparkSession, data_dir: str, *, period: Period = settings.BENCHMARK_PERIOD
) -> DataFrame:
    """Recompute the cost band thresholds: the blended and the highest per-channel cost per qualified lead."""
    return channel_costs.compute_blended_and_max_cost(
        *(scan_table(spark, data_dir, name, period) for name in ("leads", "ad_spend"))
    )


def required_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = settings.BENCHMARK_PERIOD,
    targets: Sequence[int] = (rules.BENCHMARK_BANDS.low, rules.BENCHMARK_BANDS.high),
) -> DataFrame:
    """Compute each channel's qualified leads per 100 clicks and the rate required to meet each target cost."""
    return channel_costs.compute_required_conversion(
        scan_table(spark, data_dir, "leads", period),
        scan_table(spark, data_dir, "ad_spend", period),
        targets,
    )


def channel_cohort_series(
    spark: SparkSession,
    data_dir: str,
    *,
    token: str = settings.CHANNEL_TOKEN,
    start: date = settings.CHANNEL_LAUNCH,
    today: date = settings.TODAY,
    dedupe: bool = False,
) -> DataFrame:
    """Build one channel's funnel by lead creation date, for every day from launch through today."""
    period = Period(start, today)
    leads = filter_campaigns(
        scan_table(spark, data_dir, "leads", period), "campana_mercadeo", [token]
    )
    cohorts = channel_costs.aggregate_channel_cohorts(
        leads, *_scan_milestone_logs(spark, data_dir, period), dedupe=dedupe
    )
    return densify_daily(cohorts, period, channel_costs.SERIES_COUNTS)


def channel_event_series(
    spark: SparkSession,
    data_dir: str,
    *,
    token: str = settings.CHANNEL_TOKEN,
    test_ids: Sequence[int] = rules.TEST_LEAD_IDS,
    start: date = settings.CHANNEL_LAUNCH,
    today: date = settings.TODAY,
) -> DataFrame:
    """Build one channel's funnel by event date through today, excluding test leads and organic referrals."""
    leads = filter_campaigns(
        scan_table(spark, data_dir, "leads"), "campana_mercadeo", [token]
    )
    logs = (scan_table(spark, data_dir, name) for name in ("assignments", "stage_log"))
    return channel_costs.aggregate_channel_events(
        exclude_test_leads(leads, test_ids), *logs, Period(start, today)
    )


def channel_daily_costs(
    spark: SparkSession,
    data_dir: str,
    *,
    token: str = settings.CHANNEL_TOKEN,
    platform: str = settings.CHANNEL_PLATFORM,
    sub_source: str = settings.CHANNEL_SUB_SOURCE,
    start: date = settings.CHANNEL_COSTS_START,
) -> DataFrame:
    """Compute one channel's daily cohorts and unit costs, using manual spend on days with no connector data."""

    def scan_channel_rows(table: str, campaign_column: str) -> DataFrame:
        return filter_campaigns(
            scan_table(spark, data_dir, table, Period(start)), campaign_column, [token]
        )

    fallback_labels = {"mkt_platform": platform, "mkt_channel_medium": sub_source}
    dictionary = read_dictionary(spark, data_dir)
    leads = channel_costs.label_with_fallback(
        scan_channel_rows("leads", "campana_mercadeo"), dictionary, **fallback_labels
    )
    return channel_costs.join_daily_spend(
        channel_costs.aggregate_channel_cohorts(
            leads,
            *_scan_milestone_logs(spark, data_dir, Period(start)),
            labels=list(fallback_labels),
        ),
        connector=scan_channel_rows("ad_spend", "campana_original"),
        manual=get_latest_valid_loads(
            scan_channel_rows("manual_loads", "campana_original")
        ),
    )
