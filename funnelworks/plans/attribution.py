"""Attribution of leads and spend to sources, segments and channels, plus audits of unclassified records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import settings
from funnelworks.operators import attribution, feed_health
from funnelworks.operators.leads import get_reported_leads
from funnelworks.operators.relational import aggregate, project, sums
from funnelworks.periods import Period
from funnelworks.sources.api_pages import insight_records
from funnelworks.sources.dictionary import read_dictionary
from funnelworks.sources.tables import scan_table


def lead_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each lead to a source, sub-source, platform and campaign.

    Uses the campaign dictionary, falling back to the lead's own source.
    """
    leads = get_reported_leads(scan_table(spark, data_dir, "leads"))
    label_columns = ("fid", "sub", "canal_big", "plataforma", "campana", "es_paid")
    attributed = attribution.attribute_leads(leads, read_dictionary(spark, data_dir))
    return project(attributed, "nid", "fecha_creacion", "fuente_id", *label_columns)


def lead_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each lead by business segment and paid status. Reactivated leads get a separate segment."""
    leads = get_reported_leads(scan_table(spark, data_dir, "leads"))
    flagged = attribution.flag_reactivated(leads, scan_table(spark, data_dir, "deals"))
    segmented = attribution.segment_leads(
        attribution.attribute_leads(flagged, read_dictionary(spark, data_dir))
    )
    return project(
        segmented, "nid", "segmento", "sub_canal", "plataforma", "campana", "medio"
    )


def spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by day, platform, campaign, segment and sub-channel without dropping or double-counting any."""
    spend = attribution.segment_spend(
        scan_table(spark, data_dir, "ad_spend"), read_dictionary(spark, data_dir)
    )
    group_keys = ["fecha", "plataforma", "campana", "segmento", "sub_canal"]
    return aggregate(spend, group_keys, **sums("spend", "clics", "impresiones"))


def campaign_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each campaign name to its channel, showing the leads and spend that the legacy naming rule misses."""
    return attribution.classify_campaigns(
        scan_table(spark, data_dir, "leads"), scan_table(spark, data_dir, "ad_spend")
    )


def unmatched_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign names that have leads or spend but no campaign dictionary entry."""
    return attribution.find_unmapped_campaigns(
        scan_table(spark, data_dir, "leads"),
        scan_table(spark, data_dir, "ad_spend"),
        read_dictionary(spark, data_dir),
    )


def referrer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a lead's referrer matches its campaign's platform, and what referrer attribution would miss."""
    return attribution.compare_referrers(
        scan_table(spark, data_dir, "leads"), read_dictionary(spark, data_dir)
    )


def campaign_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each campaign from the ad feeds to the cohort report and identify the first failing step."""
    table_names = ("ad_spend", "manual_loads", "api_pages", "leads")
    spend, manual_loads, pages, leads = (
        scan_table(spark, data_dir, name) for name in table_names
    )
    return feed_health.trace_campaigns(
        spend,
        manual_loads,
        insight_records(pages),
        read_dictionary(spark, data_dir),
        leads,
    )


def spend_feed_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = settings.HISTORY_START,
    today: date = settings.TODAY
) -> DataFrame:
    """Find date gaps in each platform's spend feed, with the paid leads received and the estimated missing spend."""
    spend, leads = (scan_table(spark, data_dir, name) for name in ("ad_spend", "leads"))
    period = Period.complete_days(start, today)
    return feed_health.find_spend_gaps(
        spend, leads, read_dictionary(spark, data_dir), period
    )
