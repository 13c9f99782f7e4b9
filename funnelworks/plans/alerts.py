"""Lead-quality alerts for a single day or replayed over a date range. Only website leads are monitored."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import settings
from funnelworks.operators import alerts
from funnelworks.operators.quality import (
    lead_days,
    compute_missing_price_rate,
    filter_website_leads,
)
from funnelworks.operators.relational import project
from funnelworks.periods import DAY, Period
from funnelworks.plans.quality import get_extract_period, scan_leads_and_deals
from funnelworks.rules import ALERT_THRESHOLDS, AlertThresholds


def _load_monitored_leads_and_deals(
    spark: SparkSession, data_dir: str, creation_period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return ``lead_days`` for website leads created in the period, along with their deals."""
    leads, deals = scan_leads_and_deals(spark, data_dir, creation_period)
    return lead_days(filter_website_leads(leads)), deals


def _build_ad_windows(
    spark: SparkSession, data_dir: str, today: date, limits: AlertThresholds
) -> DataFrame:
    run_period = Period(today, today)
    return alerts.build_ad_windows(
        compute_missing_price_rate(
            *_load_monitored_leads_and_deals(
                spark, data_dir, alerts.get_lookback_period(run_period, limits)
            )
        ),
        run_period,
        limits,
    )


def _replay_alerts(
    spark: SparkSession, data_dir: str, run_period: Period, limits: AlertThresholds
) -> DataFrame:
    daily_leads, deals = _load_monitored_leads_and_deals(
        spark, data_dir, alerts.get_lookback_period(run_period, limits)
    )
    return alerts.detect_active_alerts(
        alerts.build_ad_windows_from_lead_days(daily_leads, deals, run_period, limits),
        limits,
    )


def ad_recent_vs_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    limits: AlertThresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Return the per-ad metrics that drive alerts: by default, the last week versus the previous three."""
    return project(
        alerts.add_channel_shares(_build_ad_windows(spark, data_dir, today, limits)),
        *("canal", "anuncio", "leads", "sin_precio", "leads_base", "sin_precio_base"),
        *("pct", "pct_base", "share", "share_base", "aporte", "campana"),
    )


def channel_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    limits: AlertThresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Return channels whose missing-price rate has risen relative to their own baseline."""
    run_period = Period(today, today)
    daily = compute_missing_price_rate(
        *_load_monitored_leads_and_deals(
            spark, data_dir, alerts.get_lookback_period(run_period, limits)
        ),
        ["fecha", "canal"],
    )
    return alerts.detect_channel_alerts(
        alerts.aggregate_recent_and_baseline(daily, ["canal"], run_period, limits),
        limits,
    ).drop("dia")


def ad_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    limits: AlertThresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Return ads to review or pause, even if their channel has no alert."""
    ads = alerts.detect_ad_alerts(
        _build_ad_windows(spark, data_dir, today, limits), limits
    )
    return project(
        ads,
        "canal",
        "anuncio",
        "campana",
        "leads",
        "pct",
        "share",
        "share_base",
        "aporte",
        "nuevo",
    )


def alert_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    limits: AlertThresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Format today's alerts as messages for the dashboard banner and notification body."""
    return alerts.describe_alerts(
        _build_ad_windows(spark, data_dir, today, limits), limits
    ).drop("dia")


def alert_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    limits: AlertThresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Report whether each daily run in the current month sends a notification, and which alerts it covers."""
    month_to_date = Period(today.replace(day=1), today)
    active_alerts = _replay_alerts(
        spark, data_dir, Period(month_to_date.start - DAY, today), limits
    )
    daily_leads, _ = _load_monitored_leads_and_deals(
        spark, data_dir, get_extract_period(today)
    )
    return alerts.digest(
        alerts.flag_alert_onsets(active_alerts), daily_leads, month_to_date
    )


def alert_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = settings.ALERT_REPLAY_START,
    today: date = settings.TODAY,
    limits: AlertThresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Report when and how often each alert would have fired historically, for threshold tuning."""
    return alerts.summarize_alert_episodes(
        _replay_alerts(spark, data_dir, Period(start, today), limits)
    )
