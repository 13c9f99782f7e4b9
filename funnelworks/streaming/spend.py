"""Incrementally upsert spend from an ad feed that restates past days."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.ranking import latest_per_key
from funnelworks.session import run_concurrently
from funnelworks.sinks.partitioned import Batch, PartitionedTable, monthly_table
from funnelworks.sources.api_pages import (
    get_failed_pages,
    insight_records,
    get_latest_insights,
)
from funnelworks.sources.tables import SCHEMAS, stream_table
from funnelworks.storage import Location, resolve_output_folder
from funnelworks.streaming.runner import drain

READINGS_SCHEMA = """
    campana string, fecha date, spend_mxn double, clics double, impresiones double,
    fetched_at timestamp_ntz, page_id bigint
"""


def failed_pages_table(output: Location) -> PartitionedTable:
    """Return the dead-letter table for API pages that the stream cannot parse."""
    return monthly_table(
        output / "failed_pages", f"{SCHEMAS['api_pages']}, motivo string", "fetched_at"
    )


def _upsert_readings(stored: DataFrame, readings: DataFrame) -> DataFrame:
    return latest_per_key(
        stored.unionByName(readings), ["campana", "fecha"], ["fetched_at", "page_id"]
    )


def _insert_new_pages(stored: DataFrame, pages: DataFrame) -> DataFrame:
    return stored.unionByName(pages.join(stored, "page_id", "left_anti"))


def stream_spend_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest spend record per campaign and day, regardless of page arrival order."""
    output = resolve_output_folder(spark, output_dir, "stream-spend")
    spend_table = PartitionedTable(output / "spend", READINGS_SCHEMA, "fecha")
    dead_letter_table = failed_pages_table(output)

    def merge_batch(pages: DataFrame, batch: Batch) -> None:
        latest_insights = get_latest_insights(
            insight_records(pages).fillna({"campana": ""})
        )
        run_concurrently(
            spark,
            lambda: spend_table.merge(
                latest_insights.drop("posicion"), _upsert_readings
            ),
            lambda: dead_letter_table.merge(get_failed_pages(pages), _insert_new_pages),
        )

    drain(
        stream_table(spark, data_dir, "api_pages", files_per_batch), output, merge_batch
    )
    return spend_table.read()
