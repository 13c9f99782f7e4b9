"""Registry of the reports and jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelworks.jobs import alerts as alert_jobs
from funnelworks.jobs import feeds as feed_jobs
from funnelworks.jobs import paid_media as paid_media_jobs
from funnelworks.jobs import quality as quality_jobs
from funnelworks.jobs import reconciliation as reconciliation_jobs
from funnelworks.jobs import series as series_jobs
from funnelworks.jobs import spend as spend_jobs
from funnelworks.plans import (
    alerts,
    attribution,
    audits,
    channels,
    experiment,
    feeds,
    funnel,
    leads,
    paid_media,
    quality,
    reconciliation,
)
from funnelworks.streaming import alerts as alert_streams
from funnelworks.streaming import funnel as funnel_streams
from funnelworks.streaming import spend as spend_streams

Report = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Report, ...]] = {
    "Paid media": (
        paid_media_jobs.paid_media_daily_refresh,
        paid_media_jobs.paid_media_cohort_export,
        paid_media_jobs.cohort_report_with_local_spend,
        paid_media_jobs.cohort_report_changes,
        paid_media.paid_media_daily,
        paid_media.paid_media_cohort,
        paid_media.platform_cohort,
        paid_media.period_kpis,
        paid_media.segment_kpis,
        paid_media.trailing_period_kpis,
        paid_media.source_breakdown,
        paid_media.plan_attainment,
        paid_media.twin_day_impact,
        paid_media.campaign_cost_verdicts,
    ),
    "Attribution": (
        feed_jobs.load_campaign_dictionary,
        attribution.lead_sources,
        attribution.lead_segments,
        attribution.spend_segments,
        attribution.campaign_channels,
        attribution.unmatched_campaigns,
        attribution.referrer_reliability,
        attribution.campaign_landing_audit,
        attribution.spend_feed_gaps,
    ),
    "Leads and funnel": (
        leads.dedupe_leads,
        leads.excluded_test_leads,
        leads.repeat_leads,
        leads.approx_unique_sellers,
        leads.seller_identity_groups,
        funnel.lead_milestones,
        funnel.lead_stage_events,
        funnel.latest_closing,
        funnel.funnel_lags,
        funnel.approx_funnel_lags,
        funnel.milestone_source_gap,
        funnel.cohort_maturation,
        funnel.closing_outlook,
    ),
    "Channels": (
        channels.channel_benchmark,
        channels.benchmark_cost_bands,
        channels.required_conversion,
        channels.channel_daily_costs,
        channels.channel_cohort_series,
        channels.channel_event_series,
        series_jobs.channel_event_series_refresh,
    ),
    "Lead quality and alerts": (
        quality_jobs.missing_price_by_ad,
        quality_jobs.quality_dashboard_cards,
        quality_jobs.qualification_propensity,
        quality.missing_price_per_lead,
        quality.missing_price_web,
        quality.channel_quality_series,
        quality.spike_alerts,
        quality.best_and_worst_channel,
        quality.lead_quality_by_channel,
        alert_jobs.daily_alert_run,
        alerts.ad_recent_vs_baseline,
        alerts.channel_alerts,
        alerts.ad_alerts,
        alerts.alert_messages,
        alerts.alert_digest,
        alerts.alert_backtest,
    ),
    "Experiment": (
        series_jobs.experiment_daily_refresh,
        experiment.experiment_daily,
        experiment.experiment_scorecard,
        experiment.experiment_weekly,
        experiment.experiment_running_cpql,
    ),
    "Reconciliation and repair": (
        reconciliation_jobs.reconcile_three_way,
        reconciliation_jobs.reconcile_second_country,
        reconciliation_jobs.rebuild_regional_spend,
        reconciliation_jobs.campaign_day_control,
        reconciliation_jobs.second_country_audit,
        reconciliation.acceptance_check,
        reconciliation.repaired_acceptance_check,
        reconciliation.reconcile_monthly,
        reconciliation.reconcile_repaired,
        reconciliation.reconcile_campaigns,
        reconciliation.campaign_drift,
        reconciliation.reconcile_campaign_days,
        reconciliation.missing_spend_evidence,
        reconciliation.catch_all_charges,
        audits.repair_allocated_spend,
        audits.regional_row_details,
        audits.repair_impact,
        audits.largest_duplicate_evidence,
        audits.copied_clicks_audit,
        audits.area_spend_report,
        audits.spend_coverage_profile,
        audits.region_dimension_profile,
        audits.currency_audit,
        audits.null_amount_audit,
        audits.unallocated_by_day,
        audits.campaign_month_pivot,
        audits.spend_at_cutoffs,
        audits.largest_regional_rows,
        audits.newest_spend_rows,
    ),
    "Feeds": (
        spend_jobs.channel_spend_refresh,
        spend_jobs.connector_spend_merge,
        spend_jobs.manual_spend_upsert,
        feed_jobs.parse_insight_records,
        feed_jobs.read_spend_sheets,
        feed_jobs.plan_targets,
        feeds.decode_result_pages,
        feeds.spend_restatements_by_day,
        feeds.first_valid_export,
        feeds.monthly_fx_rates,
        feeds.source_freshness,
        feeds.failed_api_pages,
        feeds.refused_sheet_exports,
        feeds.rejected_manual_loads,
    ),
    "Streams": (
        funnel_streams.stream_daily_funnel,
        funnel_streams.stream_lead_status,
        spend_streams.stream_spend_restatements,
        alert_streams.stream_alert_transitions,
    ),
}

REPORTS: dict[str, Report] = {
    report.__name__: report for topic in TOPICS.values() for report in topic
}
