"""Incremental jobs that maintain the event-date funnel and each lead's current status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import rules, settings
from funnelworks.functions.expressions import map_labels
from funnelworks.functions.text import first_non_empty
from funnelworks.operators.attribution import deduplicate_dictionary, enrich_leads
from funnelworks.operators.funnel import explode_stage_events
from funnelworks.operators.joins import filter_by_key_range
from funnelworks.operators.milestones import LEAD_DATE_EXPRS
from funnelworks.operators.relational import (
    aggregate,
    cached,
    with_columns,
    project,
    sums,
)
from funnelworks.periods import DAY, Period
from funnelworks.sinks.partitioned import Batch, PartitionedTable, monthly_table
from funnelworks.sources.dictionary import read_dictionary
from funnelworks.sources.tables import stream_table
from funnelworks.storage import Location, resolve_output_folder
from funnelworks.streaming.runner import drain

FUNNEL_KEY = ("fecha", "plataforma", "campana")
FUNNEL_STAGES = {
    "creados": LEAD_DATE_EXPRS["creado"],
    "calificados": LEAD_DATE_EXPRS["calificado"],
    "citas": LEAD_DATE_EXPRS["cita"],
}
FUNNEL_SCHEMA = "fecha date, plataforma string, campana string, creados bigint, calificados bigint, citas bigint"

EVENT_KEY = ("nid", "etapa", "fecha", "campana_mercadeo")
EVENT_SCHEMA = (
    "nid bigint, etapa string, fecha date, campana_mercadeo string, first_batch bigint"
)
STATUS_SCHEMA = "nid bigint, estado string, estado_desde timestamp_ntz, dia_cierre date"

IDS_PER_BUCKET = 16_384
MAX_BUCKETS = 4096


def per_lead_table(
    folder: Location, schema: str, ids_per_bucket: int
) -> PartitionedTable:
    """Return a table partitioned by lead ID range.

    IDs increase over time and most updates affect recent leads, so a batch touches few partitions. Choose
    ``ids_per_bucket`` once, such that the IDs in use span at most ``MAX_BUCKETS`` buckets.
    """
    return PartitionedTable(
        folder,
        schema,
        "bucket",
        derived_as=f"pmod(nid DIV {int(ids_per_bucket)}, {MAX_BUCKETS})",
    )


def _count_events(
    events: DataFrame, dictionary: DataFrame, since_batch: int
) -> DataFrame:
    """Count stage events first seen in or after ``since_batch`` per ``FUNNEL_KEY``, deduplicated across raw tags."""
    enriched_events = with_columns(
        enrich_leads(events, dictionary),
        plataforma=first_non_empty("mkt_platform", default=rules.NO_PLATFORM),
        campana=first_non_empty("mkt_campaign_name", default=rules.NO_CAMPAIGN),
    )
    deduplicated_events = aggregate(
        enriched_events, ["nid", "etapa", *FUNNEL_KEY], first_batch="min(first_batch)"
    )
    count_exprs = {stage: f"count_if(etapa = '{stage}')" for stage in FUNNEL_STAGES}
    return aggregate(
        deduplicated_events.where(f"first_batch >= {since_batch}"),
        FUNNEL_KEY,
        **count_exprs,
    )


def _fingerprint_labels(dictionary: DataFrame) -> int:
    """Return a fingerprint of the dictionary's tag-to-label mapping."""
    entries = deduplicate_dictionary(dictionary, rules.LEAD_JOIN_KEY, "tag")
    hash_expr = "xxhash64(to_json(struct(tag, mkt_platform, mkt_campaign_name)))"
    return entries.selectExpr(f"coalesce(bit_xor({hash_expr}), 0)").first()[0]


def _add_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    return aggregate(stored.unionByName(counts), FUNNEL_KEY, **sums(*FUNNEL_STAGES))


def stream_daily_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    today: date = settings.TODAY,
    ids_per_bucket: int = IDS_PER_BUCKET,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily counts of created, qualified and booked leads per campaign, deduplicating redelivered rows.

    The append-only ``events`` table stores each event with its raw tag and the batch in which it was
    first seen; only that batch counts it. This deduplication state must never expire, so it is kept
    in a table rather than the streaming state store. If the dictionary's labels change, the
    counts are recomputed from the stored events.
    """
    output = resolve_output_folder(spark, output_dir, "stream-funnel")
    events_table = per_lead_table(output / "events", EVENT_SCHEMA, ids_per_bucket)
    funnel_table = monthly_table(output / "funnel", FUNNEL_SCHEMA)
    dictionary = read_dictionary(spark, data_dir)
    fingerprint = _fingerprint_labels(dictionary)
    funnel_state = funnel_table.current()
    if funnel_state["batch"] and funnel_state["labelling"] != fingerprint:
        processed_events = events_table.read().where(
            f"first_batch <= {funnel_state['batch'].number}"
        )
        funnel_table.replace(
            _count_events(processed_events, dictionary, since_batch=0),
            labelling=fingerprint,
        )

    def process_batch(leads: DataFrame, batch: Batch) -> None:
        leads = leads.where("nid IS NOT NULL")
        events = explode_stage_events(leads, ["nid", "campana_mercadeo"], FUNNEL_STAGES)
        lead_ids = leads.select("nid").distinct()
        stored_events = filter_by_key_range(
            events_table.read_beside(leads), leads, "nid"
        ).join(lead_ids, "nid", "left_semi")
        combined_events = with_columns(
            events, first_batch=f"{batch.number}L"
        ).unionByName(stored_events)
        with cached(
            aggregate(combined_events, EVENT_KEY, first_batch="min(first_batch)")
        ) as deduplicated_events:
            events_table.append(
                deduplicated_events.where(f"first_batch = {batch.number}"), batch
            )
            funnel_table.merge(
                _count_events(deduplicated_events, dictionary, batch.number),
                _add_counts,
                batch,
                labelling=fingerprint,
            )

    required_columns = (
        "nid",
        "campana_mercadeo",
        "fecha_creacion",
        "fecha_a_pricing",
        "fecha_cita_agendada",
    )
    drain(
        stream_table(spark, data_dir, "leads", files_per_batch).select(
            *required_columns
        ),
        output,
        process_batch,
    )
    return with_columns(
        funnel_table.read(),
        provisional=Period(today - settings.PROVISIONAL_DAYS * DAY).contains("fecha"),
    )


def get_current_status(statuses: DataFrame) -> DataFrame:
    """Reduce ``STATUS_SCHEMA`` rows to one per lead. Row order and duplicates do not affect the result."""
    latest_expr = "max(struct(estado_desde, estado))"
    return aggregate(
        statuses,
        ["nid"],
        estado=f"{latest_expr}.estado",
        estado_desde=f"{latest_expr}.estado_desde",
        dia_cierre="min(dia_cierre)",
    )


def stream_lead_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ids_per_bucket: int = IDS_PER_BUCKET,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each lead's current status and first closing date, using the output table as the state."""
    output = resolve_output_folder(spark, output_dir, "stream-status")
    status_table = per_lead_table(output / "status", STATUS_SCHEMA, ids_per_bucket)

    def merge_batch(changes: DataFrame, batch: Batch) -> None:
        status_table.merge(
            get_current_status(changes),
            lambda stored, updates: get_current_status(stored.unionByName(updates)),
        )

    stage_log = stream_table(spark, data_dir, "stage_log", files_per_batch).dropna()
    closing_date = map_labels(
        "valor", {rules.CLOSED_STATUS: stage_log["fecha"].cast("date")}
    )
    drain(
        project(
            stage_log,
            "nid",
            estado="valor",
            estado_desde="fecha",
            dia_cierre=closing_date,
        ),
        output,
        merge_batch,
    )
    return status_table.read()
