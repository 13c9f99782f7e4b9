"""Roll-ups of the paid-media reports. Every ratio is a ratio of sums, never a mean of ratios."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.amounts import exact_sum, percent
from funnelworks.functions.dates import month_start
from funnelworks.functions.expressions import Expr, alias_expr, map_labels
from funnelworks.functions.grades import cost_verdict
from funnelworks.operators.currency import with_monthly_rate
from funnelworks.operators.paid_media import COHORT_COUNTS, DAILY_STAGES
from funnelworks.operators.relational import (
    aggregate,
    with_columns,
    project,
    sums,
    union_all,
)
from funnelworks.operators.series import explode_dimensions
from funnelworks.periods import Period

# Stage-to-stage conversion rates and cost per stage, as (numerator, denominator) over the cohort report's columns.
RATIOS = {
    "pct_ctr": ("100D * clk", "imp"),
    "pct_lead": ("100D * cre", "clk"),
    "pct_calificado": ("100D * cal", "cre"),
    "pct_asignado": ("100D * asg", "cal"),
    "pct_cita": ("100D * cit", "asg"),
    "pct_cierre": ("100D * cie", "cit"),
    "asg_por_cierre": ("asg", "cie"),
    "cpm": ("1000 * spend", "imp"),
    "cpc": ("spend", "clk"),
    "cp_lead": ("spend", "cre"),
    "cp_calificado": ("spend", "cal"),
    "cp_asignado": ("spend", "asg"),
    "cp_cita": ("spend", "cit"),
    "cp_cierre": ("spend", "cie"),
}

Grain = Literal["dia", "semana", "mes", "trimestre", "anio"]

# SQL expressions that truncate date ``d`` to the start of its period, per grain.
GRAINS: dict[Grain, str] = {
    "dia": "d",
    "semana": "trunc(d, 'week')",
    "mes": "trunc(d, 'month')",
    "trimestre": "trunc(d, 'quarter')",
    "anio": "trunc(d, 'year')",
}

ALL = "Todas"
ALL_SEGMENTS = "TOTAL"
_MEASURES = ("imp", "clk", "spend", *COHORT_COUNTS)


def _sum_measures() -> dict[str, Expr]:
    return sums("imp", "clk", amounts=["spend"]) | sums(*COHORT_COUNTS)


def add_unit_economics(totals: DataFrame, names: Iterable[str] = RATIOS) -> DataFrame:
    """Add the named ``RATIOS``; each is null where its denominator is zero."""
    return with_columns(
        totals, **{name: "try_divide({}, {})".format(*RATIOS[name]) for name in names}
    )


def explode_date_windows(
    df: DataFrame, date_col: str, windows: Mapping[str, Period]
) -> DataFrame:
    """Explode each row into one row per named window (``ventana``) that contains its date."""
    window_names = F.array(
        [F.when(period.contains(date_col), name) for name, period in windows.items()]
    )
    return with_columns(df, ventana=F.explode(window_names)).where(
        "ventana IS NOT NULL"
    )


def kpis_by_period(cohort: DataFrame) -> DataFrame:
    """Compute totals and all ratios per period at every grain."""
    periods = project(cohort, *_MEASURES, **GRAINS).unpivot(
        list(_MEASURES), list(GRAINS), "grano", "periodo"
    )
    return add_unit_economics(
        aggregate(periods, ["grano", "periodo"], **_sum_measures())
    )


def kpis_by_filter(cohort: DataFrame, windows: Mapping[str, Period]) -> DataFrame:
    """Compute totals for every combination of window, source and platform, zero-filling those without data."""
    source = map_labels("fid", rules.DASHBOARD_SOURCES)
    platform = F.when(F.col("pl").isin(*rules.DASHBOARD_PLATFORMS), F.col("pl"))
    daily = aggregate(
        cohort,
        ["d", alias_expr(source, "fuente"), alias_expr(platform, "plataforma")],
        **_sum_measures(),
    )
    for dim in ("fuente", "plataforma"):
        daily = daily.withColumn(dim, F.explode(F.array(dim, F.lit(ALL)))).where(
            f"{dim} IS NOT NULL"
        )
    grid = explode_dimensions(
        cohort.sparkSession.range(0, 1, numPartitions=1),
        ventana=list(windows),
        fuente=[*rules.DASHBOARD_SOURCES.values(), ALL],
        plataforma=[*rules.DASHBOARD_PLATFORMS, ALL],
    )
    densified = union_all([explode_date_windows(daily, "d", windows), grid])
    totals = aggregate(
        densified, ["ventana", "fuente", "plataforma"], **_sum_measures()
    )
    return add_unit_economics(totals, ["cp_lead", "cp_calificado", "cp_cierre"])


def kpis_by_source(cohort: DataFrame) -> DataFrame:
    """Compute totals and costs per sub-source and, within each, per platform and campaign (level in ``nivel``)."""
    coarse = ["fid", "sub"]
    fine = ["fid", "sub", "pl", "cmp"]
    measures = _sum_measures() | {
        "nivel": "IF(grouping_id() = 0, 'campana', 'subfuente')"
    }
    totals = cohort.groupingSets([coarse, fine], *fine).agg(
        *(alias_expr(e, name) for name, e in measures.items())
    )
    ratios = [
        "pct_ctr",
        "pct_calificado",
        "cpc",
        "cp_lead",
        "cp_calificado",
        "cp_cierre",
    ]
    return add_unit_economics(project(totals, "nivel", "* EXCEPT (nivel, cit)"), ratios)


def kpis_by_segment(daily: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate the event-date funnel and its costs by period and segment, with a ``TOTAL`` row per period."""
    totals = aggregate(
        _with_total_segment(with_columns(daily, d="fecha")),
        [f"{GRAINS[grain]} AS periodo", "segmento"],
        **sums(*DAILY_STAGES, amounts=["inversion"]),
    )
    stages = {
        "cpl": "creados",
        "cpql": "calificados",
        "cpla": "asignados",
        "cpca": "cita_agendada",
    }
    return with_columns(
        totals,
        **{
            metric: f"try_divide(inversion, {stage})"
            for metric, stage in stages.items()
        },
    )


def _with_total_segment(daily: DataFrame) -> DataFrame:
    return with_columns(
        daily, segmento=F.explode(F.array("segmento", F.lit(ALL_SEGMENTS)))
    )


def classify_campaign_costs(
    daily: DataFrame, windows: Mapping[str, Period], bands: rules.CostBands
) -> DataFrame:
    """Compute cost per lead and per qualified lead by campaign and window, and classify the latter by ``bands``."""
    totals = aggregate(
        explode_date_windows(daily, "fecha", windows),
        ["ventana", "plataforma", "campana"],
        inversion=exact_sum("inversion"),
        **sums("creados", "calificados"),
    )
    costs = with_columns(
        totals,
        cpl="try_divide(inversion, creados)",
        cpql="try_divide(inversion, calificados)",
    )
    return with_columns(costs, veredicto=cost_verdict("cpql", "calificados", bands))


def compare_with_previous_week(daily: DataFrame, incident: Period) -> DataFrame:
    """Compare each day of an incident with the same weekday of the previous week, per segment."""
    stacked = daily.selectExpr(
        "*", "stack(2, fecha, false, fecha + 7, true) AS (dia, is_twin)"
    )
    comparison = aggregate(
        stacked.where(incident.contains("dia")),
        ["dia AS fecha", "segmento", "dia - 7 AS gemelo"],
        creados="sum(IF(is_twin, 0, creados))",
        creados_base="sum(IF(is_twin, creados, 0))",
        calificados="sum(IF(is_twin, 0, calificados))",
        calificados_base="sum(IF(is_twin, calificados, 0))",
        inversion=exact_sum("IF(is_twin, 0, inversion)"),
        inversion_base=exact_sum("IF(is_twin, inversion, 0)"),
    )
    return with_columns(
        comparison,
        dif_creados="creados - creados_base",
        dif_calificados="calificados - calificados_base",
        pct_creados=percent("creados - creados_base", "creados_base"),
    )


def compare_with_plan(
    daily: DataFrame, targets: DataFrame, rates: DataFrame, today: date
) -> DataFrame:
    """Compare each target with the actual assigned leads and spend (USD and MXN) in its period.

    Target periods overlap, so each is exploded by month and joined only to those months' daily totals.
    """
    totals = aggregate(
        _with_total_segment(daily),
        ["fecha", "segmento"],
        **sums("asignados", amounts=["inversion"]),
    )
    actuals = with_columns(with_monthly_rate(totals, rates), mes=month_start("fecha"))
    months = "explode(sequence(trunc(desde, 'month'), greatest(desde, hasta), INTERVAL 1 MONTH))"
    in_period = "fecha BETWEEN desde AND hasta"
    attainment = aggregate(
        with_columns(targets, mes=months).join(actuals, ["segmento", "mes"], "left"),
        targets.columns,
        asignados=f"sum(IF({in_period}, asignados, 0))",
        inversion_usd=exact_sum(f"IF({in_period}, inversion, 0)"),
        inversion_mxn=exact_sum(f"IF({in_period}, inversion * tasa, 0)", default=0),
        usd_sin_tasa=exact_sum(f"IF({in_period} AND tasa IS NULL, inversion, 0)"),
    )
    return with_columns(
        attainment,
        pct_asignados=percent("asignados", "meta_asignados"),
        pct_inversion=percent("inversion_mxn", "meta_inversion_mxn"),
        cerrado=F.col("hasta") < today,
    )
