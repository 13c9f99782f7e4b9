"""Incremental lead-quality alerts. Past days are re-evaluated when late data arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import settings
from funnelworks.operators import alerts, quality
from funnelworks.operators.joins import filter_by_key_range
from funnelworks.operators.relational import aggregate, sums
from funnelworks.periods import DAY, Period
from funnelworks.rules import ALERT_THRESHOLDS, AlertThresholds
from funnelworks.sinks.partitioned import Batch, PartitionedTable, monthly_table
from funnelworks.sinks.snapshots import SnapshotTable
from funnelworks.sources.tables import scan_table, stream_table
from funnelworks.storage import Location, resolve_output_folder
from funnelworks.streaming.runner import drain

LEAD_DAYS_SCHEMA = "nid bigint, fecha date, campana string, filas bigint"
AD_DAYS_SCHEMA = "fecha date, canal string, anuncio string, total_leads bigint, leads_without_price bigint"


class AlertTracker:
    """Maintains four tables: monitored leads, daily counts per ad, active alerts per run day, and alert onsets."""

    def __init__(
        self,
        output: Location,
        deals: DataFrame,
        run_days: Period,
        limits: AlertThresholds,
    ) -> None:
        self.lead_days = PartitionedTable(
            output / "lead_days", LEAD_DAYS_SCHEMA, "fecha"
        )
        self.ad_days = monthly_table(output / "ad_days", AD_DAYS_SCHEMA)
        self.active = SnapshotTable(output / "active")
        self.outbox = SnapshotTable(output / "outbox")
        self.deals = deals
        self.limits = limits
        self.run_days = Period(
            run_days.start, max(run_days.end, self._evaluated_through())
        )

    def watched(self, leads: DataFrame) -> DataFrame:
        """Filter to website leads in or after the lookback period and select the columns needed for alerting."""
        lookback_start = alerts.get_lookback_period(self.run_days, self.limits).start
        recent_leads = leads.where(Period(lookback_start).contains("fecha_creacion"))
        return quality.filter_website_leads(recent_leads).select(
            "nid", "fecha_creacion", "campana_mercadeo"
        )

    def add_batch(self, monitored_leads: DataFrame, batch: Batch) -> None:
        """Append a batch of leads idempotently, recompute counts for its dates, and evaluate the affected run days."""
        batch_days = [
            day
            for (day,) in monitored_leads.selectExpr("date(fecha_creacion)")
            .distinct()
            .collect()
        ]
        if not batch_days:
            return
        self.lead_days.append(quality.lead_days(monitored_leads), batch)
        leads = aggregate(
            self.lead_days.read(batch_days),
            ["nid", "fecha", "campana"],
            **sums("filas"),
        )
        counts = quality.compute_missing_price_rate(
            leads, filter_by_key_range(self.deals, leads, "nid"), alerts.AD_DAY_KEY
        )
        self.ad_days.merge(
            counts.select(self.ad_days.no_rows.columns),
            lambda stored, updates: stored.where(
                ~stored["fecha"].isin(batch_days)
            ).unionByName(updates),
        )
        self.evaluate(
            Period(
                min(batch_days) + DAY, max(batch_days) + self.limits.history_days * DAY
            ).overlap(self.run_days)
        )

    def evaluate(self, affected_period: Period | None = None) -> None:
        """Evaluate the run days in ``affected_period`` and any not yet evaluated, then republish the alert onsets."""
        pending_period = Period(self._evaluated_through() + DAY).overlap(self.run_days)
        days_to_evaluate = pending_period.days() + (
            affected_period.days() if affected_period else []
        )
        if not days_to_evaluate:
            return
        period = Period(min(days_to_evaluate), max(days_to_evaluate))
        daily_counts = self.ad_days.read(
            {
                f"{day:%Y-%m}"
                for day in alerts.get_lookback_period(period, self.limits).days()
            }
        )
        ad_windows = alerts.build_ad_windows_from_counts(
            daily_counts, period, self.limits
        )
        active_alerts = alerts.detect_active_alerts(ad_windows, self.limits).drop(
            "campana", "aporte"
        )
        if self.active.exists():
            active_alerts = active_alerts.unionByName(
                self.active.read().where(~period.contains("dia"))
            )
        staged_snapshot = self.active.stage(active_alerts)
        self.outbox.publish(
            alerts.flag_alert_onsets(self.active.read_draft(staged_snapshot))
            .where("nueva")
            .drop("nueva")
        )
        self.active.commit(staged_snapshot, evaluated_through=self.run_days.end)

    def _evaluated_through(self) -> date:
        commit = self.active.commits.latest()
        return date.fromisoformat(commit["evaluated_through"]) if commit else date.min


def stream_alert_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = settings.ALERT_REPLAY_START,
    today: date = settings.TODAY,
    limits: AlertThresholds = ALERT_THRESHOLDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain an outbox table with one row per alert activation from ``start`` through ``today``."""
    if today < start:
        raise ValueError(f"the first run day, {start}, is after today, {today}")
    output = resolve_output_folder(spark, output_dir, "stream-alerts")
    tracker = AlertTracker(
        output, scan_table(spark, data_dir, "deals"), Period(start, today), limits
    )
    drain(
        tracker.watched(stream_table(spark, data_dir, "leads", files_per_batch)),
        output,
        tracker.add_batch,
    )
    # The sliding windows advance even on days with no new leads.
    tracker.evaluate()
    return tracker.outbox.read()
