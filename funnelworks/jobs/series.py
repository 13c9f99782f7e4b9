"""Jobs that refresh the zero-filled daily time series for the channel and experiment dashboards."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import rules, settings
from funnelworks.plans.channels import channel_event_series
from funnelworks.plans.experiment import experiment_daily
from funnelworks.sinks.notices import failure_notice
from funnelworks.sinks.snapshots import publish_snapshot
from funnelworks.storage import resolve_output_folder


def channel_event_series_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    token: str = settings.CHANNEL_TOKEN,
    test_ids: Sequence[int] = rules.TEST_LEAD_IDS,
    start: date = settings.CHANNEL_LAUNCH,
    today: date = settings.TODAY,
) -> DataFrame:
    """Publish a channel's funnel by event date. If the series is empty, fail and write a failure notice."""
    output = resolve_output_folder(spark, output_dir, "channel-events")
    with failure_notice(output, "channel_event_series_refresh"):
        series = channel_event_series(
            spark, data_dir, token=token, test_ids=test_ids, start=start, today=today
        )
        return publish_snapshot(series, output / "report", min_rows=1)


def experiment_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arms: Mapping[str, str] = settings.EXPERIMENT.arms,
    start: date = settings.EXPERIMENT.start,
    today: date = settings.TODAY,
) -> DataFrame:
    """Publish the experiment's daily report. If the report is empty, fail and write a failure notice."""
    output = resolve_output_folder(spark, output_dir, "experiment-daily")
    with failure_notice(output, "experiment_daily_refresh"):
        report = experiment_daily(spark, data_dir, arms=arms, start=start, today=today)
        return publish_snapshot(report, output / "report", min_rows=1)
