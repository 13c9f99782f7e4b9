"""Corrections for double counting in the regional spend table.

The table splits each campaign-day across areas into *allocated* rows, which have a non-null ``fuente``.
Two defects inflate its totals. The original unsplit row often remains as an *unallocated duplicate*,
and most platforms' clicks are either copied to every area or left on the original row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.amounts import remove_float_noise, exact_sum, round_half_up
from funnelworks.functions.expressions import Expr
from funnelworks.operators.currency import with_monthly_rate
from funnelworks.operators.joins import find_hot_buckets, lookup_join
from funnelworks.operators.ranking import top_k
from funnelworks.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_tagged,
    prepare_window_partitioning,
)
from funnelworks.scratch import materialize

CAMPAIGN_DAY = ("pais", "fecha", "plataforma", "campana_original")
TRAFFIC = ("clics", "impresiones")

# Composite join key for a campaign-day. Struct fields are compared null-safely.
_DAY_KEY = f"struct({', '.join(CAMPAIGN_DAY)})"

# True if a campaign-day has both allocated and unallocated rows.
_HAS_UNALLOCATED_DUPLICATE = "count(fuente) BETWEEN 1 AND count(*) - 1"


def deduplicated_sum(amount: str) -> Column:
    """Sum ``amount`` over a campaign-day's allocated rows, or over all its rows if none are allocated."""
    allocated_sum = exact_sum(f"IF(fuente IS NULL, NULL, {amount})")
    return F.when(F.expr("count(fuente) > 0"), allocated_sum).otherwise(
        _unallocated_sum(amount)
    )


def _unallocated_sum(amount: str) -> Column:
    return exact_sum(f"IF(fuente IS NULL, {amount}, NULL)")


def repair_campaign_days(
    regional: DataFrame,
    additive_platforms: Sequence[str] = rules.ADDITIVE_PLATFORMS,
    **measures: Expr,
) -> DataFrame:
    """Compute corrected totals per campaign-day, with double-counted spend in ``spend_duplicado``.

    Allocated and unallocated rows are summed separately, then the applicable sum is selected. This
    takes one aggregation with map-side combine, whereas flagging each row would require a window.
    Additional ``measures`` are computed over the raw rows in the same pass.
    """
    zero = F.lit(0.0)
    is_additive = F.col("plataforma").isin(list(additive_platforms))
    has_duplicate = F.expr(_HAS_UNALLOCATED_DUPLICATE)
    return aggregate(
        regional,
        CAMPAIGN_DAY,
        spend=F.ifnull(deduplicated_sum("spend"), F.when(has_duplicate, zero)),
        spend_duplicado=F.ifnull(
            F.when(has_duplicate, _unallocated_sum("spend")), zero
        ),
        **{
            name: F.when(is_additive, F.sum(name)).otherwise(F.max(name))
            for name in TRAFFIC
        },
        filas="count(*)",
        filas_repartidas="count(fuente)",
        **measures,
    )


def flag_unallocated_duplicates(regional: DataFrame) -> DataFrame:
    """Add the campaign-day's allocated row count to each row and flag unallocated duplicates."""
    keyed = with_columns(regional, _day=_DAY_KEY)
    day_counts = aggregate(
        keyed,
        ["_day"],
        filas_repartidas="count(fuente)",
        others="count_if(fuente IS NULL)",
    )
    # Reuse the row counts to detect hot campaign-day keys.
    joined = lookup_join(
        keyed,
        day_counts,
        ["_day"],
        hot=find_hot_buckets(day_counts, ["_day"], "filas_repartidas + others"),
    )
    is_duplicate = "fuente IS NULL AND least(filas_repartidas, others) > 0"
    return project(
        joined, *regional.columns, "filas_repartidas", es_original=is_duplicate
    )


def summarize_repair(regional: DataFrame) -> DataFrame:
    """Summarize raw spend, repaired spend and the unallocated duplicate count per country and platform."""
    return aggregate(
        repair_campaign_days(
            regional, cruda=exact_sum("spend"), mxn=exact_sum("conversion_mxn")
        ),
        ["pais", "plataforma"],
        cruda=round_half_up(exact_sum("cruda"), 2),
        corregida=round_half_up(exact_sum("spend"), 2),
        mxn=round_half_up(exact_sum("mxn"), 2),
        originales="sum(IF(filas_repartidas > 0, filas - filas_repartidas, 0))",
    )


def rebuild_area_spend(
    regional: DataFrame,
    rates: DataFrame,
    additive_platforms: Sequence[str] = rules.ADDITIVE_PLATFORMS,
) -> DataFrame:
    """Build one corrected row per campaign-day and area, with fully additive measures.

    Unallocated duplicates are dropped, copied traffic is prorated by spend, and ``valor_original`` is
    treated as USD regardless of its currency label. Rows are pre-aggregated to at most two per area,
    so the size of each window partition depends only on the campaign-day's number of areas.
    """
    area_totals = aggregate(
        regional,
        [*CAMPAIGN_DAY, "area_metropolitana", "fuente IS NOT NULL AS allocated"],
        spend=exact_sum("valor_original", default=0),
        **{f"own_{name}": f"sum({name})" for name in TRAFFIC},
        **{f"top_{name}": f"max({name})" for name in TRAFFIC},
    )
    area_totals, partition_clause = prepare_window_partitioning(
        area_totals, *CAMPAIGN_DAY
    )
    day_window = f"OVER ({partition_clause})"
    with_day_totals = with_columns(
        area_totals,
        allocated_areas=f"count_if(allocated) {day_window}",
        allocated_spend=f"sum(IF(allocated, spend, NULL)) {day_window}",
        all_areas=f"count(*) {day_window}",
        all_spend=f"sum(spend) {day_window}",
        **{f"top_{name}": f"max(top_{name}) {day_window}" for name in TRAFFIC},
    )
    deduplicated = with_columns(
        with_day_totals.where("allocated OR allocated_areas = 0"),
        areas="IF(allocated, allocated_areas, all_areas)",
        day_spend=remove_float_noise("IF(allocated, allocated_spend, all_spend)"),
    )
    spend_share = F.expr("IF(day_spend = 0, 1 / areas, spend / day_spend)")
    is_additive = F.col("plataforma").isin(list(additive_platforms))
    return project(
        with_monthly_rate(deduplicated, rates),
        *CAMPAIGN_DAY,
        "area_metropolitana",
        "spend",
        spend_mxn="spend * tasa",
        **{
            name: F.when(is_additive, F.col(f"own_{name}")).otherwise(
                F.col(f"top_{name}") * spend_share
            )
            for name in TRAFFIC
        },
    )


def find_largest_duplicates(regional: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` repaired campaign-days with the most double-counted spend per country and platform."""
    order = [
        round_half_up("spend_duplicado", 2).desc(),
        F.asc_nulls_last("fecha"),
        F.asc_nulls_last("campana_original"),
    ]
    double_counted = repair_campaign_days(regional).where("spend_duplicado > 0")
    return top_k(double_counted, ["pais", "plataforma"], order, k, "puesto")


def attach_source_rows(regional: DataFrame, findings: DataFrame) -> DataFrame:
    """Union the repaired campaign-days in ``findings`` (``resumen``) with their source rows (``detalle``).

    The findings are materialized so they are computed once and the broadcast decision uses their actual
    size. Only source rows for their dates are re-read, and their row counts identify the hot keys.
    """
    findings = materialize(findings, "findings")
    finding_keys = project(findings, "filas", _day=_DAY_KEY)
    dates = findings.selectExpr("collect_set(fecha)").scalar()
    candidate_rows = with_columns(
        regional.where(F.array_contains(dates, F.col("fecha")) | F.isnull("fecha")),
        _day=_DAY_KEY,
    )
    details = lookup_join(
        candidate_rows,
        finding_keys,
        ["_day"],
        "left_semi",
        hot=find_hot_buckets(finding_keys, ["_day"], "filas"),
    )
    measure_cols = ("spend", "spend_duplicado", *TRAFFIC, "filas_repartidas")
    sections = {
        "resumen": project(findings, *CAMPAIGN_DAY, *measure_cols),
        "detalle": project(
            details, *CAMPAIGN_DAY, "area_metropolitana", "fuente", "spend", *TRAFFIC
        ),
    }
    dimension_cols = (
        "tipo",
        "pais",
        "plataforma",
        "fecha",
        "campana_original",
        "area_metropolitana",
        "fuente",
    )
    return project(union_tagged(sections, "tipo"), *dimension_cols, *measure_cols)
