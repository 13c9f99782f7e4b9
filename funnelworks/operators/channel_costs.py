"""Cost per lead for paid web channels, and daily single-channel reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.amounts import (
    remove_float_noise,
    exact_sum,
    round_half_up,
    percent,
)
from funnelworks.functions.channels import classify_channel
from funnelworks.functions.text import first_non_empty
from funnelworks.operators.attribution import enrich_leads
from funnelworks.operators.filters import filter_campaigns
from funnelworks.operators.funnel import (
    build_event_funnel,
    build_cohort_funnel_from_logs,
)
from funnelworks.operators.milestones import attach_milestones, add_lead_dates
from funnelworks.operators.ranking import (
    value_with_max_weight,
    merge_by_source_priority,
)
from funnelworks.operators.relational import aggregate, with_columns, project, sums
from funnelworks.operators.series import densify_daily, explode_dimensions
from funnelworks.periods import Period

# Maps each count column in a channel's time series to its funnel stage.
SERIES_STAGES = {
    "registros": "creado",
    "calificados": "calificado",
    "asignados": "asignado",
    "citas": "cita",
    "cierres": "cierre",
}
SERIES_COUNTS = tuple(SERIES_STAGES)
SPEND_MEASURES = ("spend", "clics", "impresiones")


def aggregate_spend(spend: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum spend, clicks and impressions by ``dimensions``. A sum is null if all of its inputs are null."""
    return aggregate(
        spend, dimensions, **{name: exact_sum(name) for name in SPEND_MEASURES}
    )


def _filter_non_brand(
    df: DataFrame, campaign_column: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add ``canal`` and keep classified, non-brand campaigns.

    Brand campaigns are excluded because their low-cost leads were already searching for the company.
    """
    non_brand = filter_campaigns(
        df, campaign_column, exclude=[rules.BRAND_TOKEN, *exclude]
    )
    return with_columns(non_brand, canal=classify_channel(campaign_column)).where(
        F.col("canal") != rules.OTHER
    )


def filter_web_spend(spend: DataFrame) -> DataFrame:
    """Keep spend from classified, non-brand campaigns that target the website rather than an in-app form."""
    return _filter_non_brand(spend, "campana_original", rules.LEAD_FORM_TOKENS)


def filter_web_leads(leads: DataFrame) -> DataFrame:
    """Keep website leads from classified, non-brand campaigns."""
    return _filter_non_brand(
        leads.where(f"fuente_id = {rules.WEB}"), "campana_mercadeo"
    )


def benchmark_channels(
    leads: DataFrame, spend: DataFrame, assignments: DataFrame, dedupe: bool = False
) -> DataFrame:
    """Compute unit costs and stage conversion rates for each channel with both spend and leads."""
    channel_spend = aggregate(
        filter_web_spend(spend), ["canal"], spend=exact_sum("spend")
    )
    funnel = build_cohort_funnel_from_logs(
        filter_web_leads(leads),
        ["canal"],
        {"calificados": "fecha_a_pricing"},
        assignments,
        dedupe=dedupe,
    )
    return project(
        channel_spend.join(funnel, "canal"),
        "canal",
        round_half_up("spend").alias("inversion_usd"),
        "registros",
        "calificados",
        "asignados",
        cpl_usd=round_half_up("try_divide(spend, registros)", 2),
        cpql_usd=round_half_up("try_divide(spend, calificados)", 2),
        cpla_usd=round_half_up("try_divide(spend, asignados)", 2),
        pct_reg_a_calif=percent("calificados", "registros", places=1),
        pct_calif_a_asig=percent("asignados", "calificados", places=1),
    )


def _aggregate_spend_and_qualified_leads(
    leads: DataFrame, spend: DataFrame
) -> DataFrame:
    """Aggregate spend, clicks and distinct qualified leads for each channel with both spend and leads."""
    channel_spend = aggregate(
        filter_web_spend(spend), ["canal"], **sums(amounts=["spend", "clics"])
    )
    qualified_count = "count(DISTINCT IF(fecha_a_pricing IS NULL, NULL, nid))"
    return channel_spend.join(
        aggregate(filter_web_leads(leads), ["canal"], calificados=qualified_count),
        "canal",
    )


def compute_blended_and_max_cost(leads: DataFrame, spend: DataFrame) -> DataFrame:
    """Return one row with the blended cost per qualified lead and that of the most expensive channel."""
    channel_costs = with_columns(
        _aggregate_spend_and_qualified_leads(leads, spend),
        cpql="try_divide(spend, calificados)",
    )
    return aggregate(
        channel_costs,
        [],
        canales="count(*)",
        cpql_mezcla=round_half_up(
            F.try_divide(exact_sum("spend"), F.sum("calificados")), 2
        ),
        cpql_maximo=round_half_up("max(cpql)", 2),
        canal_maximo=value_with_max_weight("canal", "cpql"),
    )


def compute_required_conversion(
    leads: DataFrame, spend: DataFrame, target_costs: Sequence[int]
) -> DataFrame:
    """Compute qualified leads per 100 clicks, both observed and required to meet each target cost at the current CPC."""
    return project(
        explode_dimensions(
            _aggregate_spend_and_qualified_leads(leads, spend), objetivo=target_costs
        ),
        "canal",
        "objetivo",
        "spend",
        "clics",
        "calificados",
        cpc="try_divide(spend, clics)",
        observado=percent("calificados", "clics"),
        requerido=percent("spend", "clics * objetivo"),
        cumple=remove_float_noise(
            "(calificados * objetivo - spend) * nullifzero(sign(clics))"
        )
        > 0,
    )


def aggregate_channel_cohorts(
    leads: DataFrame,
    assignments: DataFrame,
    stage_log: DataFrame,
    labels: Sequence[str] = (),
    dedupe: bool = False,
) -> DataFrame:
    """Aggregate ``SERIES_COUNTS`` by creation date (``fecha``) and ``labels``."""
    milestones = {
        "calificados": "fecha_primer_calificacion",
        "citas": "fecha_cita_agendada",
    }
    dated_leads = with_columns(leads, fecha="date(fecha_creacion)")
    return build_cohort_funnel_from_logs(
        dated_leads, ["fecha", *labels], milestones, assignments, stage_log, dedupe
    )


def aggregate_channel_events(
    leads: DataFrame, assignments: DataFrame, stage_log: DataFrame, period: Period
) -> DataFrame:
    """Aggregate ``SERIES_COUNTS`` by event date for every day in the period. Lead rows are not deduplicated."""
    grouped_leads = aggregate(
        add_lead_dates(leads), ["nid", "creado", "calificado", "cita"], filas="count(*)"
    )
    counts = build_event_funnel(
        attach_milestones(grouped_leads, assignments, stage_log),
        [],
        SERIES_STAGES,
        period,
        "filas",
    )
    return densify_daily(counts, period, SERIES_COUNTS)


def label_with_fallback(
    leads: DataFrame, dictionary: DataFrame, **defaults: str
) -> DataFrame:
    """Enrich one channel's leads, using default labels for campaigns not yet in the dictionary."""
    labels = {
        label: first_non_empty(label, default=default)
        for label, default in defaults.items()
    }
    return with_columns(enrich_leads(leads, dictionary), **labels)


def join_daily_spend(
    cohorts: DataFrame, connector: DataFrame, manual: DataFrame
) -> DataFrame:
    """Join daily cohorts to daily spend, preferring connector data and falling back to manual entries.

    Spend is only available at daily grain, so the total repeats for each label and must not be summed across labels.
    """
    sources = {
        "conector": aggregate_spend(connector, ["fecha"]),
        "manual": aggregate_spend(manual, ["fecha"]),
    }
    labels = [name for name in cohorts.columns if name not in ("fecha", *SERIES_COUNTS)]
    return project(
        cohorts.join(
            merge_by_source_priority(sources, ["fecha"], "fuente_gasto"),
            "fecha",
            "full",
        ),
        "fecha AS dia",
        *labels,
        "fuente_gasto",
        *SPEND_MEASURES,
        *SERIES_COUNTS,
        cpl=round_half_up("try_divide(spend, registros)", 2),
        cpql=round_half_up("try_divide(spend, calificados)", 2),
        cpca=round_half_up("try_divide(spend, citas)", 2),
        cvr_pct=percent("calificados", "registros", places=1),
        ctr_pct=percent("clics", "impresiones", places=2),
    )
