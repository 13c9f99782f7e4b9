"""Daily lead-quality alert job, with persisted state to track alerts that were already reported."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import settings
from funnelworks.jobs.quality import missing_price_by_ad
from funnelworks.operators import alerts
from funnelworks.periods import Period
from funnelworks.rules import ALERT_THRESHOLDS, AlertThresholds
from funnelworks.sinks.notices import queue_notice
from funnelworks.sinks.snapshots import SnapshotTable
from funnelworks.storage import Location, resolve_output_folder


def run_alerts(
    extract: DataFrame,
    output: Location,
    today: date,
    limits: AlertThresholds,
    force: bool = False,
) -> DataFrame:
    """Evaluate one day's alerts, queue a notification in ``outbox`` if needed, and save active alerts as ``state``.

    State is committed last, so a retry after a failure flags the same alerts as new and none are
    lost. A forced run always queues a notification and does not update the state.
    """
    run_period = Period(today, today)
    state_table = SnapshotTable(output / "state")
    web_extract = extract.where("fuente = 'Web'")
    active_alerts = alerts.detect_active_alerts(
        alerts.build_ad_windows(web_extract, run_period, limits), limits
    )
    previous_alerts = state_table.read() if state_table.exists() else None
    target_table = SnapshotTable(output / "forced") if force else state_table
    draft = target_table.stage(
        alerts.add_display_order(alerts.flag_new_alerts(active_alerts, previous_alerts))
    )
    flagged_alerts = target_table.read_draft(draft)
    notification = (
        alerts.digest(flagged_alerts, web_extract, run_period).first().asDict()
    )
    if notification.pop("enviar") or force:
        queue_notice(
            output, notification | {"forzado": force, "alertas": draft.folder.path}
        )
    target_table.commit(draft)
    return flagged_alerts.drop("dia")


def daily_alert_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    today: date = settings.TODAY,
    force: bool = False,
    limits: AlertThresholds = ALERT_THRESHOLDS,
) -> DataFrame:
    """Refresh the quality extract and return today's alerts in display order, flagging new ones.

    State is stored in ``output_dir`` and treated as empty if missing. Each call queues at most one notification.
    """
    output = resolve_output_folder(spark, output_dir, "alerts")
    extract = missing_price_by_ad(spark, data_dir, output.path, today=today)
    return run_alerts(extract, output, today, limits, force)
