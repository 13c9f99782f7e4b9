"""Feed health checks for ad platform spend that is absent from reports: missing days and unmapped campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.amounts import exact_sum
from funnelworks.functions.channels import normalize_platform
from funnelworks.operators.attribution import attribute_counts, deduplicate_dictionary
from funnelworks.operators.leads import get_reported_leads
from funnelworks.operators.relational import (
    aggregate,
    with_columns,
    project,
    sums,
    union_all,
)
from funnelworks.periods import Period

_ATTRIBUTION_KEY = ["fuente_id", "campana_mercadeo"]

# Checks a campaign must pass, in order, to appear in the cohort report.
_TRACE_STATUS_SQL = """
    CASE
        WHEN filas_gasto = 0 THEN 'sin gasto'
        WHEN NOT listed THEN 'sin diccionario'
        WHEN etiquetas = 0 THEN 'sin etiqueta'
        WHEN leads = 0 THEN 'sin leads'
        WHEN NOT reported THEN 'plataforma filtrada'
        ELSE 'ok'
    END"""


def trace_campaigns(
    spend: DataFrame,
    manual_spend: DataFrame,
    api_readings: DataFrame,
    dictionary: DataFrame,
    leads: DataFrame,
) -> DataFrame:
    """Return each campaign in the spend feeds with its status (``estado``) and, if unmapped, a suggested dictionary key."""
    dictionary_keys = project(dictionary, campana=rules.SPEND_JOIN_KEY)
    tags = deduplicate_dictionary(dictionary, rules.LEAD_JOIN_KEY, "tag")
    attributed_counts = attribute_counts(
        aggregate(get_reported_leads(leads), _ATTRIBUTION_KEY, leads="count(*)"),
        dictionary,
    )
    is_reported = F.col("plataforma").isin(*rules.DASHBOARD_PLATFORMS)
    campaign_sources = [
        project(
            spend,
            "spend",
            campana="campana_original",
            filas_gasto="1L",
            reported=is_reported,
        ),
        project(manual_spend, campana="campana_original", en_manual="true"),
        project(api_readings, "campana", en_api="true"),
        with_columns(dictionary_keys, listed="true"),
        project(tags, campana=rules.SPEND_JOIN_KEY, etiquetas="1L"),
        project(attributed_counts, "campana", "leads"),
    ]
    campaigns = aggregate(
        union_all(campaign_sources).where("campana <> ''"),
        ["campana"],
        **{
            flag: f"count_if({flag}) > 0"
            for flag in ("en_manual", "en_api", "listed", "reported")
        },
        **sums("filas_gasto", "etiquetas", "leads", amounts=["spend"]),
    )
    normalized_name = "lower(trim(campana))"
    suggestions = aggregate(
        dictionary_keys, [f"{normalized_name} AS loose"], nearest="min(campana)"
    )
    feed_campaigns = with_columns(
        campaigns.where("filas_gasto > 0 OR en_manual OR en_api"), loose=normalized_name
    )
    return project(
        feed_campaigns.join(suggestions, "loose", "left"),
        *(
            "campana",
            "en_manual",
            "en_api",
            "filas_gasto",
            "spend",
            "etiquetas",
            "leads",
        ),
        estado=_TRACE_STATUS_SQL,
        sugerencia="IF(listed, NULL, nearest)",
    )


def find_spend_gaps(
    spend: DataFrame, leads: DataFrame, dictionary: DataFrame, period: Period
) -> DataFrame:
    """Find date ranges in which a platform has no spend rows, with their paid leads and estimated missing spend.

    Each missing day is imputed from the same weekday in the week before the gap. Inputs are first aggregated
    by platform and day, so each window partition has at most one row per day.
    """
    _, end_date = period.bounds()
    raw_platform_spend = aggregate(
        spend.where(period.contains("fecha")),
        ["plataforma", "fecha"],
        spend=exact_sum("spend"),
    )
    normalized_spend = with_columns(
        raw_platform_spend, plataforma=normalize_platform("plataforma")
    )
    daily_spend = aggregate(
        normalized_spend, ["plataforma", "fecha"], spend=exact_sum("spend")
    )
    gap_end = f"coalesce(lead(fecha) OVER (PARTITION BY plataforma ORDER BY fecha) - 1, DATE '{end_date}')"
    gaps = project(daily_spend, "plataforma", desde="fecha + 1", hasta=gap_end)
    gaps = gaps.where("desde <= hasta").where(F.col("plataforma") != rules.NO_PLATFORM)
    gap_days = with_columns(gaps, day="explode(sequence(desde, hasta))")
    with_reference_day = with_columns(
        gap_days, twin="desde - 7 + datediff(day, desde) % 7"
    )

    period_leads = get_reported_leads(leads).where(period.contains("fecha_creacion"))
    daily_leads = attribute_counts(
        aggregate(
            period_leads,
            ["date(fecha_creacion) AS day", *_ATTRIBUTION_KEY],
            leads="count(*)",
        ),
        dictionary,
    )
    paid_leads = with_columns(
        daily_leads.where("es_paid"), plataforma=normalize_platform("plataforma")
    )
    imputed_days = with_reference_day.join(
        daily_spend.withColumnRenamed("fecha", "twin"), ["plataforma", "twin"], "left"
    ).join(
        aggregate(paid_leads, ["plataforma", "day"], **sums("leads")),
        ["plataforma", "day"],
        "left",
    )
    return aggregate(
        imputed_days,
        ["plataforma", "desde", "hasta"],
        dias="count(*)",
        abierto=f"hasta = DATE '{end_date}'",
        **sums("leads"),
        spend_estimado=exact_sum("spend", default=0),
    )
