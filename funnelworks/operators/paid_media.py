"""Daily and cohort paid-media reports, which combine advertising spend with attributed leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.amounts import exact_sum, half_ceiling, round_half_up, whole
from funnelworks.functions.channels import normalize_platform
from funnelworks.functions.expressions import map_labels
from funnelworks.functions.text import first_non_empty
from funnelworks.operators import attribution
from funnelworks.operators.filters import filter_allowed_values
from funnelworks.operators.funnel import build_cohort_funnel, build_event_funnel
from funnelworks.operators.leads import get_reported_leads
from funnelworks.operators.milestones import attach_milestones, add_lead_dates
from funnelworks.operators.relational import (
    aggregate,
    with_columns,
    project,
    sums,
    union_all,
    union_tagged,
)
from funnelworks.operators.sizing import fits_broadcast
from funnelworks.periods import Period
from funnelworks.scratch import materialize

DAILY_KEY = ("fecha", "segmento", "sub_canal", "plataforma", "campana", "medio")
DAILY_STAGES = {
    "creados": "creado",
    "calificados": "calificado",
    "asignados": "asignado",
    "cita_agendada": "cita",
    "cierres": "cierre",
}

# The cohort report uses the dashboard feed's abbreviated column names. Keys: day, source, platform,
# campaign and sub-source. Counts: created, qualified, assigned, appointments and closed.
COHORT_KEY = ("d", "fid", "pl", "cmp", "sub")
COHORT_MILESTONES = {
    "cal": "fecha_primer_calificacion",
    "asg": "fecha_primer_asignacion",
    "cit": "fecha_cita_agendada",
    "cie": "fecha_cierre",
}
COHORT_COUNTS = ("cre", *COHORT_MILESTONES)

# Predicate for spreadsheet rows whose spend can be converted to USD.
HAS_CONVERTIBLE_SPEND = "spend_mxn IS NOT NULL AND tipo_cambio > 0"


def build_daily_report(
    leads: DataFrame,
    spend: DataFrame,
    dictionary: DataFrame,
    assignments: DataFrame,
    stage_log: DataFrame,
    deals: DataFrame,
    period: Period,
) -> DataFrame:
    """Aggregate spend and the event-date funnel to one row per ``DAILY_KEY``.

    Each large table is shuffled once, by lead. Events are pre-aggregated by raw campaign tag, so
    the dictionary is joined to daily counts and a dominant campaign cannot skew that join.
    """
    unique_leads = add_lead_dates(
        get_reported_leads(leads, through="fecha_cita_agendada")
    )
    timelines = attribution.flag_reactivated(
        attach_milestones(unique_leads, assignments, stage_log), deals
    )
    counts = build_event_funnel(
        timelines, ["fuente_id", "campana_mercadeo", "reactivado"], DAILY_STAGES, period
    )
    funnel = attribution.segment_leads(attribution.attribute_counts(counts, dictionary))
    paid = with_columns(
        attribution.segment_spend(spend.where(period.contains("fecha")), dictionary),
        medio="'Paid'",
    )
    facts = union_all(
        [
            project(funnel, *DAILY_KEY, *DAILY_STAGES),
            project(paid, *DAILY_KEY, "spend", "impresiones", "clics"),
        ]
    )
    return aggregate(
        with_columns(facts, plataforma=normalize_platform("plataforma")),
        DAILY_KEY,
        **sums(*DAILY_STAGES),
        inversion=round_half_up(exact_sum("spend", default=0), 2),
        impresiones=whole(exact_sum("impresiones", default=0)),
        clics=whole(exact_sum("clics", default=0)),
    )


def build_cohort_report(
    leads: DataFrame, spend: DataFrame, dictionary: DataFrame, period: Period
) -> DataFrame:
    """Aggregate spend and lead creation cohorts by ``COHORT_KEY`` and union them, with the row type in ``tipo``."""
    parts = {
        "spend": _aggregate_cohort_spend(
            spend.where(period.contains("fecha")), dictionary
        ),
        "lead": _aggregate_cohort_leads(
            leads.where(period.contains("fecha_creacion")), dictionary
        ),
    }
    return union_tagged(parts, "tipo").fillna(0)


def _aggregate_cohort_spend(spend: DataFrame, dictionary: DataFrame) -> DataFrame:
    enriched = with_columns(
        attribution.enrich_spend(
            filter_allowed_values(spend, plataforma=rules.DASHBOARD_PLATFORMS),
            dictionary,
        ),
        d="fecha",
        fid=map_labels("mkt_channel_big", rules.SOURCE_BY_CHANNEL, rules.NO_SOURCE),
        pl="plataforma",
        cmp=first_non_empty("campana_original", "campana", default=rules.NO_CAMPAIGN),
        sub=first_non_empty("mkt_channel_medium", default=rules.NO_SUB_SOURCE),
    )
    return aggregate(
        enriched,
        COHORT_KEY,
        imp=whole(exact_sum("impresiones")),
        clk=whole(exact_sum("clics")),
        spend=round_half_up(exact_sum("spend"), 2),
    )


def _aggregate_cohort_leads(leads: DataFrame, dictionary: DataFrame) -> DataFrame:
    marketing = filter_allowed_values(
        leads.where("nid IS NOT NULL"), fuente_id=rules.MARKETING_SOURCES
    )
    stage_flags = {
        name: f"bigint({column} IS NOT NULL)"
        for name, column in COHORT_MILESTONES.items()
    }
    df = project(
        marketing,
        "nid",
        "fuente_id",
        "campana_mercadeo",
        d="date(fecha_creacion)",
        sole="0L",
        **stage_flags,
    )
    enriched = with_columns(
        attribution.enrich_leads(
            df if fits_broadcast(dictionary) else _preaggregate_by_tag(df), dictionary
        ),
        fid=attribution.reassign_source(rules.COHORT_SOURCE_BY_CHANNEL),
        pl="mkt_platform",
        cmp="mkt_campaign_name",
        sub=attribution.derive_sub_source(),
    )
    return aggregate(
        enriched,
        COHORT_KEY,
        cre="count(DISTINCT nid) + sum(sole)",
        **sums(*COHORT_MILESTONES),
    )


def _preaggregate_by_tag(leads: DataFrame) -> DataFrame:
    """Materialize counts per day, source and tag before joining a dictionary too large to broadcast.

    Leads with a single source and tag on a given day are counted in ``sole``. The few with several keep
    their ``nid`` for the distinct count, because the dictionary may map those to the same label.
    """
    tag_keys = ["d", "fuente_id", "campana_mercadeo"]
    variants = aggregate(leads, [*tag_keys, "nid"], **sums(*COHORT_MILESTONES))
    flagged = with_columns(variants, is_sole="count(*) OVER (PARTITION BY nid, d) = 1")
    keys = [*tag_keys, "IF(is_sole, NULL, nid) AS nid"]
    return materialize(
        aggregate(flagged, keys, sole="count_if(is_sole)", **sums(*COHORT_MILESTONES)),
        "cohort-counts",
    )


def convert_local_spend(
    sheet_rows: DataFrame, platform: str, sub_source: str
) -> DataFrame:
    """Convert spreadsheet rows in MXN to cohort report rows in USD, dropping those without spend or a valid rate."""
    return project(
        sheet_rows.where(HAS_CONVERTIBLE_SPEND),
        tipo="'sheet'",
        d="fecha",
        fid=F.lit(rules.WEB),
        pl=F.lit(platform),
        cmp="campana",
        sub=F.lit(sub_source),
        imp="impresiones",
        clk="clics",
        spend=half_ceiling("spend_mxn / tipo_cambio", 2),
        **dict.fromkeys(COHORT_COUNTS, "0L"),
    )


def build_platform_funnel(
    leads: DataFrame, dictionary: DataFrame, platform: str
) -> DataFrame:
    """Count a platform's created, qualified and assigned leads by creation date, always including a total row."""
    cohort = filter_allowed_values(
        attribution.enrich_leads(leads.where("nid IS NOT NULL"), dictionary),
        mkt_platform=[platform],
    )
    exploded = with_columns(cohort, fecha="explode(array(date(fecha_creacion), NULL))")
    total_placeholder = leads.sparkSession.range(1).drop("id")
    milestones = {
        "calificados": "fecha_primer_calificacion",
        "asignados": "fecha_primer_asignacion",
    }
    counts = build_cohort_funnel(
        union_all([exploded, total_placeholder]), ["fecha"], "registros", milestones
    )
    return project(counts, "IF(fecha IS NULL, 'total', 'dia') AS nivel", "*")
