"""Lead-quality reports, mostly derived from the missing-price extract."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import settings
from funnelworks.operators import quality
from funnelworks.periods import DAY, Period
from funnelworks.sources.tables import scan_for_leads, scan_table


def scan_leads_and_deals(
    spark: SparkSession, data_dir: str, creation_period: Period
) -> tuple[DataFrame, DataFrame]:
    """Read the leads created in the period and the deals that could match them."""
    return scan_table(spark, data_dir, "leads", creation_period), scan_for_leads(
        spark, data_dir, "deals", creation_period
    )


def get_extract_period(today: date) -> Period:
    """Return the period covered by the production extract, including today."""
    return Period(today - settings.QUALITY_DAYS * DAY)


def build_current_extract(
    spark: SparkSession,
    data_dir: str,
    today: date,
    dimensions: Sequence[str] = quality.EXTRACT_KEY,
    dedupe: bool = False,
) -> DataFrame:
    """Build the production missing-price extract, optionally rolled up to fewer dimensions."""
    leads, deals = scan_leads_and_deals(spark, data_dir, get_extract_period(today))
    return quality.compute_missing_price_rate(
        quality.lead_days(leads), deals, dimensions, dedupe
    )


def missing_price_per_lead(
    spark: SparkSession, data_dir: str, *, today: date = settings.TODAY
) -> DataFrame:
    """Build the missing-price extract, counting each lead once per output row so that no rate exceeds 100%."""
    return build_current_extract(spark, data_dir, today, dedupe=True)


def missing_price_web(
    spark: SparkSession, data_dir: str, *, today: date = settings.TODAY
) -> DataFrame:
    """Report the daily missing-price rate and outcomes of paid website leads under both naming schemes."""
    return quality.build_web_extract(
        *scan_leads_and_deals(
            spark, data_dir, Period.trailing(settings.QUALITY_DAYS, today)
        )
    )


def channel_quality_series(
    spark: SparkSession, data_dir: str, *, today: date = settings.TODAY
) -> DataFrame:
    """Build gap-filled chart series of each channel's lead count, missing-price count and missing-price rate."""
    return quality.build_channel_series(
        build_current_extract(spark, data_dir, today, ["fecha", "canal"])
    )


def spike_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    low: float = 25,
    high: float = 70
) -> DataFrame:
    """Detect missing-price rate spikes on each channel's latest day, such as those caused by a broken form."""
    return quality.detect_rate_spikes(
        build_current_extract(spark, data_dir, today, ["canal", "fuente", "fecha"]),
        low,
        high,
    )


def best_and_worst_channel(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = settings.TODAY,
    threshold: float = 30
) -> DataFrame:
    """Return the best channel by missing prices, and the worst if it breaches ``threshold``."""
    return quality.find_best_and_worst_channels(
        build_current_extract(spark, data_dir, today, ["canal"]), threshold
    )


def lead_quality_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly shares of out-of-zone, repeat and priced leads per channel."""
    return quality.summarize_monthly_quality(
        scan_table(spark, data_dir, "leads"), scan_table(spark, data_dir, "deals")
    )
