"""Attribution of leads and spend to sources, segments and campaigns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.amounts import percent
from funnelworks.functions.channels import (
    classify_channel,
    classify_channel_legacy,
    normalize_platform,
)
from funnelworks.functions.expressions import Expr, case_when, map_labels
from funnelworks.functions.text import first_non_empty, contains_any_token
from funnelworks.operators.filters import filter_allowed_values
from funnelworks.operators.joins import flag_membership, lookup_join
from funnelworks.operators.relational import (
    aggregate,
    with_columns,
    project,
    sums,
    union_all,
    union_tagged,
)
from funnelworks.operators.sizing import fits_broadcast
from funnelworks.scratch import materialize


def deduplicate_dictionary(
    dictionary: DataFrame, join_key: str, key_alias: str, **measures: Expr
) -> DataFrame:
    """Return one entry per ``join_key``, aliased as ``key_alias``, to prevent join fan-out.

    Conflicts resolve to the minimum value of each label, which keeps the result deterministic.
    """
    label_aggs = {label: f"min({label})" for label in rules.DICTIONARY_LABELS}
    return aggregate(
        dictionary.where(f"{join_key} IS NOT NULL"),
        [f"{join_key} AS {key_alias}"],
        **label_aggs,
        **measures,
    )


def summarize_dictionary_entries(dictionary: DataFrame) -> DataFrame:
    """Return the entries for the lead and spend join keys (``lado``), each with a row count and conflict flag."""
    has_conflict = " OR ".join(
        f"min({label}) IS DISTINCT FROM max({label})"
        for label in rules.DICTIONARY_LABELS
    )
    entries_by_side = {
        side: deduplicate_dictionary(
            dictionary, join_key, "clave", filas="count(*)", conflicto=has_conflict
        )
        for side, join_key in (
            ("lead", rules.LEAD_JOIN_KEY),
            ("spend", rules.SPEND_JOIN_KEY),
        )
    }
    return union_tagged(entries_by_side, "lado")


def enrich_leads(leads: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join dictionary labels to leads by campaign tag. Unmatched leads get null labels."""
    entries = deduplicate_dictionary(
        dictionary, rules.LEAD_JOIN_KEY, "campana_mercadeo"
    )
    return lookup_join(leads, entries, ["campana_mercadeo"])


def enrich_spend(spend: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join dictionary labels to spend by campaign name. Unmatched rows get null labels."""
    entries = deduplicate_dictionary(
        dictionary, rules.SPEND_JOIN_KEY, "campana_original"
    )
    return lookup_join(spend, entries, ["campana_original"])


def has_campaign() -> Column:
    """Return whether a lead has a non-placeholder campaign tag, or null if the tag is null."""
    return ~F.col("campana_mercadeo").isin(*rules.EMPTY_CAMPAIGN_TAGS)


def reassign_source(
    source_by_channel: Mapping[str, int] = rules.SOURCE_BY_CHANNEL,
) -> Column:
    """Derive an enriched lead's source from its campaign's channel, falling back to the form's source."""
    return F.ifnull(
        F.when(has_campaign(), map_labels("mkt_channel_big", source_by_channel)),
        "fuente_id",
    )


def derive_sub_source(
    sub_source_by_source: Mapping[int, str] = rules.SUB_SOURCE_BY_SOURCE,
) -> Column:
    """Derive an enriched lead's sub-source. Unmapped campaigns keep their raw tag so they are easy to spot."""
    campaign_sub_source = F.when(
        has_campaign(), F.expr("coalesce(mkt_channel_medium, campana_mercadeo)")
    )
    return campaign_sub_source.otherwise(
        map_labels("fuente_id", sub_source_by_source, rules.OTHER)
    )


def attribute_leads(leads: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``fid``, ``sub``, ``canal_big``, ``plataforma``, ``campana`` and ``es_paid``.

    Only ``fuente_id`` and ``campana_mercadeo`` are read, so this also works on counts grouped by those columns.
    """
    return with_columns(
        enrich_leads(leads, dictionary),
        fid=reassign_source(),
        sub=derive_sub_source(),
        canal_big="mkt_channel_big",
        plataforma="mkt_platform",
        campana=first_non_empty("mkt_campaign_name", default=rules.NO_CAMPAIGN),
        es_paid="(mkt_media = 'Paid' OR endswith(mkt_channel_medium, ' Paid')) IS TRUE",
    )


def attribute_counts(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Apply ``attribute_leads`` to counts that are expensive to recompute.

    If the dictionary is too large to broadcast, the join reads the counts twice, so they are materialized first.
    """
    return attribute_leads(
        counts if fits_broadcast(dictionary) else materialize(counts, "tag-counts"),
        dictionary,
    )


def flag_reactivated(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Flag leads that came from a reactivation campaign rather than new acquisition (``reactivado``)."""
    reactivated_deals = deals.where(
        F.col("utm_campaign").contains(rules.REACTIVATION_TOKEN)
    )
    return flag_membership(
        leads,
        filter_allowed_values(reactivated_deals, country=[rules.DEAL_COUNTRY]),
        "reactivado",
    )


def segment_leads(attributed_leads: DataFrame) -> DataFrame:
    """Add ``segmento``, ``sub_canal`` and ``medio`` to attributed leads. Requires the ``reactivado`` column."""
    segment_override = case_when(
        [
            (F.col("reactivado"), rules.REACTIVATED_SEGMENT),
            (F.col("canal_big").isin(*rules.STANDALONE_CHANNELS), F.col("canal_big")),
            (F.col("es_paid"), map_labels("fid", rules.PAID_SEGMENT_BY_SOURCE)),
        ]
    )
    return with_columns(
        attributed_leads,
        segmento=F.ifnull(
            segment_override, map_labels("fid", rules.SEGMENT_BY_SOURCE, rules.OTHER)
        ),
        sub_canal="sub",
        medio=f"IF(es_paid OR fid = {rules.LEAD_FORMS} OR canal_big = 'Brand', 'Paid', 'Orgánico')",
    )


def segment_spend(spend: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``segmento``, ``sub_canal`` and the campaign display name (``campana``) to each spend row."""
    campaign_name = F.lower("campana_original")
    segment = F.coalesce(
        F.when(
            campaign_name.contains(rules.REACTIVATION_TOKEN), rules.REACTIVATED_SEGMENT
        ),
        map_labels("mkt_channel_big", rules.SPEND_SEGMENT_BY_CHANNEL),
        map_labels("canal_adquisicion", rules.SPEND_SEGMENT_BY_ACQUISITION),
        case_when(
            (
                (campaign_name.rlike(pattern), label)
                for pattern, label in rules.SPEND_SEGMENT_BY_PATTERN.items()
            ),
            rules.OTHER,
        ),
    )
    return with_columns(
        enrich_spend(spend, dictionary),
        campana=first_non_empty(
            "campana_original", "campana", default=rules.NO_CAMPAIGN
        ),
        segmento=segment,
        sub_canal=first_non_empty("mkt_channel_medium", default=rules.NO_SUB_CHANNEL),
    )


def classify_campaigns(leads: DataFrame, spend: DataFrame) -> DataFrame:
    """Return each campaign's channel under the current and legacy rules, with its lead count and spend."""
    lead_campaigns = project(leads, "nid", campana="campana_mercadeo").distinct()
    campaign_rows = union_all(
        [lead_campaigns, project(spend, "spend", campana="campana_original")]
    )
    totals = aggregate(
        campaign_rows.where("campana IS NOT NULL"),
        ["campana"],
        leads="count(nid)",
        **sums("spend"),
    )
    return project(
        totals,
        "campana",
        canal=classify_channel("campana"),
        es_marca=contains_any_token("campana", [rules.BRAND_TOKEN]),
        canal_anterior=classify_channel_legacy("campana"),
        leads="leads",
        spend="spend",
    )


def compare_referrers(leads: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count lead rows per dictionary platform by whether ``utm_source`` matches it, differs or is blank."""
    counts = aggregate(
        leads,
        ["campana_mercadeo", "lower(nullif(utm_source, '')) AS referrer"],
        n="count(*)",
    )
    mapped_counts = enrich_leads(counts, dictionary).where("mkt_platform IS NOT NULL")
    platform_counts = aggregate(
        with_columns(mapped_counts, plataforma=normalize_platform("mkt_platform")),
        ["plataforma"],
        filas="sum(n)",
        coincide="sum(IF(referrer = lower(mkt_platform), n, 0))",
        distinto="sum(IF(referrer <> lower(mkt_platform), n, 0))",
        sin_referente="sum(IF(referrer IS NULL, n, 0))",
    )
    return with_columns(platform_counts, pct_coincide=percent("coincide", "filas"))


def find_unmapped_campaigns(
    leads: DataFrame, spend: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return lead and spend campaigns unmatched on their dictionary join key, flagging matches on the other key."""
    rows_by_side = {
        "lead": project(
            leads.where(has_campaign()),
            campana="campana_mercadeo",
            fecha="date(fecha_creacion)",
        ),
        "spend": project(
            spend, "fecha", campana="campana_original", spend="coalesce(spend, 0)"
        ),
    }
    totals = aggregate(
        union_tagged(rows_by_side, "lado").where("campana <> ''"),
        ["lado", "campana"],
        filas="count(*)",
        desde="min(fecha)",
        hasta="max(fecha)",
        spend="sum(spend)",
    )
    dictionary_keys = dictionary.selectExpr(
        f"stack(2, 'lead', {rules.LEAD_JOIN_KEY}, 'spend', {rules.SPEND_JOIN_KEY}) AS (side, campana)"
    )
    mapped_campaigns = aggregate(
        dictionary_keys,
        ["campana"],
        for_leads="bool_or(side = 'lead')",
        for_spend="bool_or(side = 'spend')",
    )
    unmapped_campaigns = totals.join(mapped_campaigns, "campana", "left").where(
        "IF(lado = 'lead', for_leads, for_spend) IS NOT TRUE"
    )
    return project(
        unmapped_campaigns, *totals.columns, en_otra_llave="for_leads IS NOT NULL"
    )
