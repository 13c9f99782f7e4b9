"""Lags between funnel stages, cohort maturation and reconciliation of milestone sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from funnelworks.functions.amounts import percent
from funnelworks.functions.dates import month_label, month_start, week_start
from funnelworks.operators.funnel import explode_stage_events
from funnelworks.operators.milestones import STAGES
from funnelworks.operators.relational import aggregate, with_columns, project

# Maps each funnel transition to its (start stage, end stage).
STAGE_TRANSITIONS = {
    "registro_calificacion": ("creado", "calificado"),
    "calificacion_asignacion": ("calificado", "asignado"),
    "asignacion_cita": ("asignado", "cita"),
    "calificacion_cierre": ("calificado", "cierre"),
}

# Timestamp column in the lead table for each stage after creation.
STAGE_TIMESTAMP_COLUMNS = {
    "calificado": "fecha_a_pricing",
    "asignado": "fecha_primer_asignacion",
    "cita": "fecha_cita_agendada",
    "cierre": "fecha_cierre",
}


def compute_lag_percentiles(
    timelines: DataFrame, transitions: Mapping[str, tuple[str, str]] = STAGE_TRANSITIONS
) -> DataFrame:
    """Compute the exact median and 90th percentile lag in days, per transition and source.

    Lags are whole days, so each group is pre-aggregated to a small histogram bounded by the date range.
    """
    lags = project(
        timelines,
        "fuente_id",
        **{
            name: f"datediff({end}, {start})"
            for name, (start, end) in transitions.items()
        },
    )
    non_null_lags = lags.unpivot("fuente_id", list(transitions), "tramo", "dias").where(
        "dias IS NOT NULL"
    )
    return aggregate(
        aggregate(non_null_lags, ["tramo", "fuente_id", "dias"], n="count(*)"),
        ["tramo", "fuente_id"],
        leads="sum(n)",
        p50="percentile(dias, 0.5, n)",
        p90="percentile(dias, 0.9, n)",
    )


def estimate_lag_percentiles(leads: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median and 90th percentile of hours from creation to each stage, per month and source.

    Both come from one fixed-size sketch per group, with a rank error of about ``1 / accuracy``.
    """
    hours_by_stage = {
        stage: f"timestampdiff(MICROSECOND, fecha_creacion, {column}) / 3.6e9"
        for stage, column in STAGE_TIMESTAMP_COLUMNS.items()
    }
    lags = project(
        leads, "fuente_id", mes=month_start("date(fecha_creacion)"), **hours_by_stage
    )
    non_null_lags = lags.unpivot(
        ["mes", "fuente_id"], list(hours_by_stage), "etapa", "horas"
    ).where("horas IS NOT NULL")
    quantiles = f"percentile_approx(horas, array(0.5, 0.9), {int(accuracy)})"
    summary = aggregate(
        non_null_lags,
        ["mes", "fuente_id", "etapa"],
        filas="count(*)",
        p50_horas=f"{quantiles}[0]",
        p90_horas=f"{quantiles}[1]",
    )
    return with_columns(summary, mes=month_label("mes"))


def compute_cohort_maturation(timelines: DataFrame) -> DataFrame:
    """Count the leads reaching each stage per month for each monthly creation cohort, with the cumulative share."""
    cohorts = with_columns(
        timelines.where("creado IS NOT NULL"), cohorte=month_start("creado")
    )
    events = explode_stage_events(
        cohorts, ["cohorte"], {stage: stage for stage in STAGES}
    )
    monthly_counts = aggregate(
        with_columns(events, mes=month_start("fecha")),
        ["cohorte", "etapa", "mes"],
        eventos="count(*)",
    )
    running_totals = project(
        monthly_counts,
        "cohorte",
        "etapa",
        "mes",
        leads="sum(IF(etapa = 'creado', eventos, 0)) OVER (PARTITION BY cohorte)",
        eventos="eventos",
        acumulado="sum(eventos) OVER (PARTITION BY cohorte, etapa ORDER BY mes)",
    )
    return with_columns(
        running_totals.where("etapa <> 'creado'"),
        pct_acumulado=percent("acumulado", "leads"),
    )


def compare_milestone_sources(timelines: DataFrame) -> DataFrame:
    """Count weekly assignments and closings according to the lead table, the official logs and both."""
    date_pairs = timelines.selectExpr(
        "fuente_id",
        """stack(2, 'asignado', date(fecha_primer_asignacion), asignado, 'cierre', date(fecha_cierre), cierre)
           AS (etapa, own, official)""",
    )
    week_pairs = with_columns(
        date_pairs, own=week_start("own"), official=week_start("official")
    )
    stacked_weeks = week_pairs.selectExpr(
        "*", "stack(2, own, nullif(official, own)) AS semana"
    ).where("semana IS NOT NULL")
    counts = aggregate(
        stacked_weeks,
        ["etapa", "semana", "fuente_id"],
        segun_lead="count_if(own = semana)",
        segun_log="count_if(official = semana)",
        ambos="count_if(own = official)",
    )
    return with_columns(counts, exceso="try_divide(segun_lead, segun_log) - 1")
