"""Idempotent jobs that ingest spend from the ad API and from manual loads."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks import settings
from funnelworks.operators import spend_loads
from funnelworks.operators.currency import in_dollars
from funnelworks.operators.filters import filter_allowed_values
from funnelworks.operators.relational import with_columns, project
from funnelworks.periods import Period
from funnelworks.plans.feeds import monthly_fx_rates
from funnelworks.session import run_concurrently
from funnelworks.sinks.partitioned import PartitionedTable, monthly_table
from funnelworks.sinks.snapshots import SnapshotTable, publish_snapshot
from funnelworks.sources.api_pages import insight_records, get_latest_insights
from funnelworks.sources.spend_sheets import read_preferred_exports
from funnelworks.sources.tables import SCHEMAS, scan_table
from funnelworks.storage import resolve_output_folder

# Merge key: a connector row replaces all existing rows with the same key.
CONNECTOR_KEY = ("fecha", "plataforma", "campana_original")

# Constant dimension values for the rows from each feed.
CONNECTOR_LABELS = {
    "plataforma": settings.CHANNEL_PLATFORM,
    "categoria": "Performance",
    "formato": "Otro",
    "formato_v2": "Otro",
    "producto": "Venta",
    "medio": "Paid",
    "canal_adquisicion": "Web",
    "objetivo_campana": "Chatbot_conversions",
}
MANUAL_LABELS = {
    "plataforma": settings.CHANNEL_PLATFORM,
    "medio": "Paid",
    "canal_adquisicion": "WEB Paid",
    "objetivo_campana": "Conversiones",
}

MANUAL_SPEND_SCHEMA = """
    fecha date, campana_original string, plataforma string, campana string,
    spend double, clics bigint, impresiones bigint, medio string, canal_adquisicion string,
    objetivo_campana string, cargado_en timestamp_ntz, cargado_por string
"""


def channel_spend_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    campaign: str = settings.CHANNEL_CAMPAIGN,
) -> DataFrame:
    """Rebuild a campaign's daily spend sheet from the ad API, preserving manually entered exchange rates.

    Records with a null campaign name are attributed to ``campaign``. If there are no dated records,
    the job fails and leaves the existing sheet unchanged.
    """
    records = insight_records(scan_table(spark, data_dir, "api_pages"))
    insights = get_latest_insights(
        records.where(F.isnull("campana") | (F.col("campana") == campaign))
    )
    previous_sheet = read_preferred_exports(
        filter_allowed_values(
            scan_table(spark, data_dir, "spend_sheets"), campana=[campaign]
        )
    )
    sheet = spend_loads.carry_over_manual_values(
        spend_loads.aggregate_daily_channel_spend(insights),
        previous_sheet,
        "fecha",
        "tipo_cambio",
        order="linea",
    )
    output = resolve_output_folder(spark, output_dir, "channel-spend")
    return publish_snapshot(sheet, output / "sheet", min_rows=1, file_format="csv")


def connector_spend_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = settings.CHANNEL_CONNECTOR_START,
) -> DataFrame:
    """Convert ad API insights to dollars and merge them into a stored copy of the spend table.

    The copy is created on the first run. Each run merges all dates since ``start`` because the API
    restates historical data. Records with no monthly exchange rate skip the merge and go to ``unrated``.
    """
    output = resolve_output_folder(spark, output_dir, "connector-spend")
    source = scan_table(spark, data_dir, "ad_spend")
    spend_table = monthly_table(output / "spend", SCHEMAS["ad_spend"])
    unrated_table = SnapshotTable(output / "unrated")
    records = insight_records(scan_table(spark, data_dir, "api_pages"))
    insights = get_latest_insights(
        records.where("campana IS NOT NULL").where(Period(start).contains("fecha"))
    )
    usd_insights, _ = run_concurrently(
        spark,
        lambda: publish_snapshot(
            in_dollars(insights, monthly_fx_rates(spark, data_dir)), output / "readings"
        ),
        lambda: spend_table.create_if_absent(source),
    )
    valid_insights = with_columns(
        usd_insights.where("spend IS NOT NULL"), campana_original="campana"
    )
    updates = project(
        spend_loads.add_feed_labels(valid_insights, CONNECTOR_LABELS), *source.columns
    )
    run_concurrently(
        spark,
        lambda: spend_table.merge(
            updates, partial(spend_loads.replace_rows, keys=CONNECTOR_KEY)
        ),
        lambda: unrated_table.publish(
            usd_insights.where("spend IS NULL").drop("spend")
        ),
    )
    return spend_table.read()


def manual_spend_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded: Period | None = None,
) -> DataFrame:
    """Upsert manual loads into a date-partitioned table, keeping the latest load per campaign-day.

    ``loaded`` restricts the run to loads submitted in that period. Rows with a missing key or a
    conflict within the same load go to ``rejected``, which retains rejected rows from earlier runs.
    """
    output = resolve_output_folder(spark, output_dir, "manual-spend")
    loads = scan_table(spark, data_dir, "manual_loads")
    if loaded is not None:
        loads = loads.where(loaded.contains("cargado_en"))
    spend_table = PartitionedTable(output / "spend", MANUAL_SPEND_SCHEMA, "fecha")
    rejected_table = monthly_table(
        output / "rejected", f"motivo string, {SCHEMAS['manual_loads']}", "cargado_en"
    )
    updates = spend_loads.add_feed_labels(
        spend_loads.get_latest_valid_loads(loads), MANUAL_LABELS
    )
    run_concurrently(
        spark,
        lambda: spend_table.merge(updates, spend_loads.upsert_spend),
        lambda: rejected_table.merge(
            spend_loads.get_rejected_loads(loads), spend_loads.replace_loads
        ),
    )
    return spend_table.read()
