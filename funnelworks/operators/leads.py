"""Lead deduplication. The lead table should have one row per lead but contains exact and conflicting duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelworks import rules
from funnelworks.operators.filters import exclusion_reason, filter_allowed_values
from funnelworks.operators.joins import find_hot_buckets, split_hot_keys
from funnelworks.operators.ranking import deduplicate_by_key
from funnelworks.operators.relational import aggregate, with_columns


def deduplicate_leads(leads: DataFrame, through: str) -> DataFrame:
    """Keep the earliest created row per non-null ``nid``, ordering by all columns in schema order.

    Only columns up to and including ``through`` are returned. Later columns cannot affect the
    result, so they are neither read nor shuffled.
    """
    columns = [
        name
        for name in leads.columns[: leads.columns.index(through) + 1]
        if name != "nid"
    ]
    return deduplicate_by_key(leads.where("nid IS NOT NULL"), "nid", columns)


def get_reported_leads(
    leads: DataFrame, through: str = "campana_mercadeo"
) -> DataFrame:
    """Return deduplicated leads that have a creation date and a source included in the business plan."""
    dated_leads = leads.where("fecha_creacion IS NOT NULL")
    return deduplicate_leads(
        filter_allowed_values(dated_leads, fuente_id=rules.REPORTED_SOURCES), through
    )


def count_lead_versions(leads: DataFrame) -> DataFrame:
    """Return each lead's first row with its row count (``copias``) and distinct row count (``versiones``).

    Non-skewed leads are shuffled once and their versions counted with ``dense_rank``. Skewed leads
    are pre-aggregated to distinct rows, so no single task has to process all their duplicates.
    """
    valid_leads = leads.where("nid IS NOT NULL")
    columns = [name for name in leads.columns if name != "nid"]
    regular, skewed = split_hot_keys(
        valid_leads, ["nid"], find_hot_buckets(valid_leads, ["nid"])
    )
    ranked = with_columns(
        regular,
        _version=f"dense_rank() OVER (PARTITION BY nid ORDER BY {', '.join(columns)})",
    )
    distinct_rows = aggregate(skewed, leads.columns, copias="count(*)")
    regular_counts = deduplicate_by_key(
        ranked, "nid", columns, copias="count(*)", versiones="bigint(max(_version))"
    )
    skewed_counts = deduplicate_by_key(
        distinct_rows, "nid", columns, copias="sum(copias)", versiones="count(*)"
    )
    return regular_counts.unionByName(skewed_counts)


def summarize_exclusions(
    leads: DataFrame, test_ids: Sequence[int] = rules.TEST_LEAD_IDS
) -> DataFrame:
    """Summarize the rows removed by ``exclude_test_leads``, per lead and exclusion reason."""
    excluded = with_columns(leads, motivo=exclusion_reason(test_ids)).where(
        "nid IS NOT NULL AND motivo IS NOT NULL"
    )
    return aggregate(
        excluded,
        ["nid", "motivo"],
        filas="count(*)",
        primer_dia="date(min(fecha_creacion))",
    )
