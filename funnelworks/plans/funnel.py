"""Lead timelines and funnel velocity reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import settings
from funnelworks.operators import funnel_timing
from funnelworks.operators.closing_outlook import (
    forecast_closings,
    count_qualified_by_age,
)
from funnelworks.operators.funnel import explode_stage_events
from funnelworks.operators.milestones import (
    STAGES,
    summarize_closings,
    build_lead_timelines,
)
from funnelworks.operators.relational import project
from funnelworks.periods import Period
from funnelworks.sources.dictionary import read_dictionary
from funnelworks.sources.tables import scan_table


def _load_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_lead_timelines(
        *(
            scan_table(spark, data_dir, name)
            for name in ("leads", "assignments", "stage_log")
        )
    )


def lead_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lead with each stage's date. Assignment and closing dates come from the official logs."""
    qualification_columns = (
        "primera_calificacion",
        "calificado",
        "calificado_amplio",
        "solo_amplio",
    )
    columns = (
        "nid",
        "fuente_id",
        "creado",
        *qualification_columns,
        "asignado",
        "cita",
        "cierre",
    )
    return project(_load_timelines(spark, data_dir), *columns)


def lead_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per lead and stage reached, with its date and the days since lead creation."""
    timelines = project(_load_timelines(spark, data_dir), "*", origin="creado")
    events = explode_stage_events(
        timelines, ["nid", "fuente_id", "origin"], {stage: stage for stage in STAGES}
    )
    return project(
        events,
        "nid",
        "etapa",
        "fecha",
        "fuente_id",
        dias_desde_creacion="datediff(fecha, origin)",
    )


def latest_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's first and latest closing in the status history, since deals can reopen and close again."""
    return summarize_closings(scan_table(spark, data_dir, "stage_log"))


def funnel_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile of days between stages, showing how long cohorts take to mature."""
    return funnel_timing.compute_lag_percentiles(_load_timelines(spark, data_dir))


def approx_funnel_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of hours from creation to each stage by month and source, in one pass without joins."""
    return funnel_timing.estimate_lag_percentiles(scan_table(spark, data_dir, "leads"))


def milestone_source_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the lead table overstates weekly assignments and closings relative to the official logs."""
    return funnel_timing.compare_milestone_sources(_load_timelines(spark, data_dir))


def cohort_maturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each monthly cohort reaches each stage, to explain why cohort and event-date funnels differ."""
    return funnel_timing.compute_cohort_maturation(_load_timelines(spark, data_dir))


def closing_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = settings.HISTORY_START,
    today: date = settings.TODAY
) -> DataFrame:
    """Compare actual and expected closings per segment, adjusting for lead age so new channels are not penalized."""
    leads, deals, stage_log = (
        scan_table(spark, data_dir, name) for name in ("leads", "deals", "stage_log")
    )
    period = Period.complete_days(start, today)
    return forecast_closings(
        count_qualified_by_age(
            leads, read_dictionary(spark, data_dir), deals, stage_log, period
        )
    )
