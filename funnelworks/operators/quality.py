"""Lead quality metrics. Leads without an asking price are low quality, so their share is monitored per ad."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.amounts import percent
from funnelworks.functions.channels import (
    classify_form_source,
    classify_channel,
    classify_channel_legacy,
)
from funnelworks.functions.dates import month_label, month_start
from funnelworks.functions.expressions import Expr
from funnelworks.functions.text import first_non_empty, strip
from funnelworks.operators.filters import filter_campaigns
from funnelworks.operators.joins import flag_membership, lookup_join
from funnelworks.operators.leads import deduplicate_leads
from funnelworks.operators.ranking import top_k
from funnelworks.operators.relational import aggregate, with_columns, project, sums
from funnelworks.operators.repeats import find_repeats
from funnelworks.operators.series import explode_dimensions
from funnelworks.operators.sizing import ensure_min_parallelism

EXTRACT_SCHEMA = """
    fecha date, canal string, fuente string, campana string, anuncio string,
    total_leads bigint, leads_with_price bigint, leads_without_price bigint, pct_without_price double
"""
EXTRACT_KEY = ("fecha", "canal", "fuente", "campana", "anuncio")
PRICE_COUNTS = ("total_leads", "leads_with_price", "leads_without_price")

# A lead with no deals is treated as having one unpriced deal.
_NO_DEAL_DEFAULTS = {"priced": 0, "unpriced": 1}


def _missing_pct(default: float | None = None) -> Column:
    return percent("leads_without_price", "total_leads", places=2, default=default)


def _count_deals(deals: DataFrame, *extra_keys: Expr) -> DataFrame:
    valid_deals = deals.where("nid IS NOT NULL")
    return aggregate(
        valid_deals,
        ["nid", *extra_keys],
        priced="count(ask_price)",
        unpriced="count_if(ask_price IS NULL)",
    )


def filter_monitored_leads(leads: DataFrame) -> DataFrame:
    """Keep leads from the extract's channels, excluding the valuation tool, which never asks for a price."""
    non_valuation_leads = filter_campaigns(
        leads, "campana_mercadeo", exclude=[rules.VALUATION_TOKEN]
    )
    return non_valuation_leads.where(
        classify_channel_legacy("campana_mercadeo") != rules.OTHER
    )


def filter_website_leads(leads: DataFrame) -> DataFrame:
    """Keep leads whose campaign sends sellers to the website rather than an in-app form."""
    return leads.where(classify_form_source("campana_mercadeo") == "Web")


def lead_days(leads: DataFrame) -> DataFrame:
    """Count monitored lead rows (``filas``) per lead, creation date and campaign."""
    keys = ["nid", "date(fecha_creacion) AS fecha", "campana_mercadeo AS campana"]
    return aggregate(filter_monitored_leads(leads), keys, filas="count(*)")


def _compute_lead_weights(
    daily_leads: DataFrame, keys: Sequence[str], dedupe: bool
) -> DataFrame:
    """Compute each lead's contribution to the lead count (``veces``) and row count (``filas``) per key."""
    unit_weight = "IF(nid IS NULL, 0L, 1L)"
    weighted = with_columns(
        daily_leads,
        canal=classify_channel_legacy("campana"),
        fuente=classify_form_source("campana"),
        veces=unit_weight,
        filas=unit_weight if dedupe else "filas",
    )
    already_unique = {"fecha", "campana"} <= set(keys)
    return (
        weighted
        if already_unique
        else aggregate(weighted, keys, **sums("veces", "filas"))
    )


def _count_deals_by_ad(deals: DataFrame, dedupe: bool) -> DataFrame:
    """Count priced and unpriced deals per lead and ad."""
    ad = first_non_empty(strip("utm_content"), default=rules.NO_AD).alias("anuncio")
    capped_counts = (
        {"priced": "least(priced, 1)", "unpriced": "int(priced = 0)"} if dedupe else {}
    )
    return with_columns(_count_deals(deals, ad), ads="1", **capped_counts)


def compute_missing_price_rate(
    daily_leads: DataFrame,
    deals: DataFrame,
    dimensions: Sequence[str] = EXTRACT_KEY,
    dedupe: bool = False,
) -> DataFrame:
    """Build the quality extract from ``lead_days`` output, optionally rolled up to fewer ``dimensions``.

    Leads are counted once per ad, and prices once per (lead row, deal row) pair. To avoid join
    fan-out, each side is pre-aggregated to the requested dimensions and the counts are multiplied.
    With ``dedupe``, prices are also counted once per lead and ad.
    """
    keys = ["nid", *(name for name in dimensions if name != "anuncio")]
    lead_weights = _compute_lead_weights(daily_leads, keys, dedupe)
    deal_counts = _count_deals_by_ad(deals, dedupe)
    if "anuncio" in dimensions:
        # A lead with many days and many ads fans out into many rows, so salt the join to limit skew.
        salt = f"hash({', '.join(keys)})"
        joined = lookup_join(
            ensure_min_parallelism(lead_weights, *keys),
            deal_counts,
            ["nid"],
            salt=salt,
            weight="greatest(filas, veces)",
        )
        joined = joined.fillna({"anuncio": rules.NO_AD})
    else:
        joined = lead_weights.join(
            aggregate(deal_counts, ["nid"], **sums("ads", *_NO_DEAL_DEFAULTS)),
            "nid",
            "left",
        )
    counts = aggregate(
        joined.fillna(_NO_DEAL_DEFAULTS | {"ads": 1}),
        dimensions,
        total_leads="sum(veces * ads)",
        leads_with_price="sum(filas * priced)",
        leads_without_price="sum(filas * unpriced)",
    )
    return with_columns(counts, pct_without_price=_missing_pct())


def build_web_extract(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Build daily price counts per channel for paid website leads, with assigned and qualified breakdowns."""
    unpaid_tokens = [
        rules.VALUATION_TOKEN,
        *rules.ORGANIC_TOKENS,
        rules.REACTIVATION_TOKEN,
    ]
    paid_leads = filter_campaigns(
        leads.where(f"fuente_id = {rules.WEB}"),
        "campana_mercadeo",
        exclude=unpaid_tokens,
    )
    classified = with_columns(
        paid_leads,
        fecha="date(fecha_creacion)",
        canal=classify_channel("campana_mercadeo"),
    )
    lead_counts = aggregate(
        classified.where(F.col("canal") != rules.OTHER),
        ["nid", "fecha", "canal"],
        filas="count(*)",
        assigned="count(fecha_primer_asignacion)",
        qualified="count(fecha_primer_calificacion)",
    )
    breakdowns = {
        "sin_precio_asignados": "sum(assigned * unpriced)",
        "con_precio_asignados": "sum(assigned * priced)",
        "calificados": "sum(qualified * (priced + unpriced))",
    }
    counts = aggregate(
        lead_counts.join(_count_deals(deals), "nid", "left").fillna(_NO_DEAL_DEFAULTS),
        ["fecha", "canal"],
        total_leads="count(nid)",
        leads_with_price="sum(filas * priced)",
        leads_without_price="sum(filas * unpriced)",
        **breakdowns,
    )
    return project(
        with_columns(counts, fuente="'Web'", pct_without_price=_missing_pct()),
        *("fecha", "canal", "fuente", *PRICE_COUNTS, "pct_without_price", *breakdowns),
        pct_calificado=percent("calificados", "total_leads", places=2),
    )


def compute_pooled_rate(extract: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the missing-price rate from summed counts, so each day is weighted by its lead volume."""
    return with_columns(
        aggregate(extract, dimensions, **sums(*PRICE_COUNTS)),
        pct_without_price=_missing_pct(0),
    )


def build_channel_series(
    extract: DataFrame, channels: Sequence[str] = rules.LEGACY_CHANNELS
) -> DataFrame:
    """Build a zero-filled series over all observed dates for each of ``channels`` present in the extract."""
    daily = compute_pooled_rate(extract, ["fecha", "canal AS observed"])
    channel_days = aggregate(
        explode_dimensions(daily, canal=channels).repartition("canal"),
        ["fecha", "canal"],
        total_leads="sum(IF(observed = canal, total_leads, 0))",
        leads_without_price="sum(IF(observed = canal, leads_without_price, 0))",
        seen="bool_or(observed = canal)",
    )
    series = (
        with_columns(channel_days, seen="bool_or(seen) OVER (PARTITION BY canal)")
        .where("seen")
        .drop("seen")
    )
    return with_columns(series, pct_without_price=_missing_pct(0))


def detect_rate_spikes(
    extract: DataFrame, low: float = 25, high: float = 70
) -> DataFrame:
    """Compare the last two observed days per channel and source, flagging rate jumps from ``low`` to ``high``."""
    series_keys = ["canal", "fuente"]
    over_latest_first = "OVER (PARTITION BY canal, fuente ORDER BY fecha DESC)"
    with_previous = project(
        compute_pooled_rate(extract, [*series_keys, "fecha"]),
        *series_keys,
        fecha_anterior=f"lead(fecha) {over_latest_first}",
        pct_anterior=f"lead(pct_without_price) {over_latest_first}",
        fecha="fecha",
        pct="pct_without_price",
    )
    latest = top_k(with_previous, series_keys, [F.desc("fecha")], 1, "place").where(
        "fecha_anterior IS NOT NULL"
    )
    return with_columns(
        latest.drop("place"),
        alerta=(F.col("pct_anterior") <= low) & (F.col("pct") >= high),
    )


def find_best_and_worst_channels(
    extract: DataFrame, threshold: float = 30
) -> DataFrame:
    """Return the channel with the lowest rate (``mejor``) and, if above ``threshold``, the highest (``peor``)."""
    channel_rates = compute_pooled_rate(extract, ["canal"]).where("total_leads > 0")
    candidates = explode_dimensions(
        project(channel_rates, "canal", "total_leads", pct="pct_without_price"),
        rol=["mejor", "peor"],
    )
    eligible = candidates.where((F.col("rol") == "mejor") | (F.col("pct") > threshold))
    order = [F.expr("IF(rol = 'mejor', pct, -pct)"), F.col("canal")]
    return project(
        top_k(eligible, ["rol"], order, 1, "place"),
        "rol",
        "canal",
        "total_leads",
        "pct",
    )


def flag_priced(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Add ``con_precio``, which is true if any of the lead's deals has an asking price."""
    return flag_membership(leads, deals.where("ask_price IS NOT NULL"), "con_precio")


def summarize_monthly_quality(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Count out-of-zone, repeat, priced and qualified leads per month and channel."""
    unique_leads = deduplicate_leads(
        leads.where("fecha_creacion IS NOT NULL"), through="fecha_a_pricing"
    )
    flagged = flag_priced(
        flag_membership(unique_leads, find_repeats(leads, leads), "repetido"), deals
    )
    counts = aggregate(
        with_columns(
            flagged,
            mes=month_start("date(fecha_creacion)"),
            canal=classify_channel("campana_mercadeo"),
        ),
        ["mes", "canal"],
        leads="count(*)",
        fuera_zona="count_if(zona_activa = 0)",
        repetidos="count_if(repetido)",
        con_precio="count_if(con_precio)",
        calificados="count(fecha_a_pricing)",
    )
    percentages = {
        f"pct_{name}": percent(name, "leads")
        for name in ("fuera_zona", "repetidos", "con_precio")
    }
    return with_columns(counts, mes=month_label("mes"), **percentages)
