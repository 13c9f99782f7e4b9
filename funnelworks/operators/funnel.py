"""Funnel aggregations by event date (the day each stage was reached) and by creation cohort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from funnelworks.operators.joins import flag_membership
from funnelworks.operators.milestones import filter_closings
from funnelworks.operators.relational import aggregate, project
from funnelworks.periods import Period


def explode_stage_events(
    leads: DataFrame, id_columns: Sequence[str], stages: Mapping[str, str]
) -> DataFrame:
    """Unpivot leads to one row (``etapa``, ``fecha``) per stage reached. ``stages`` maps names to date expressions."""
    stage_dates = project(leads, *id_columns, **stages)
    return stage_dates.unpivot(list(id_columns), list(stages), "etapa", "fecha").where(
        "fecha IS NOT NULL"
    )


def build_event_funnel(
    leads: DataFrame,
    dimensions: Sequence[str],
    stages: Mapping[str, str],
    period: Period,
    weight: str = "1",
) -> DataFrame:
    """Count events by ``fecha`` and ``dimensions`` in a single pass, with one column per stage.

    The period filters events rather than leads, since an older lead can close within it. Each row is
    counted ``weight`` times.
    """
    weighted_leads = project(leads, "*", _weight=weight)
    events = explode_stage_events(
        weighted_leads, [*dimensions, "_weight"], stages
    ).where(period.contains("fecha"))
    count_aggs = {stage: f"sum(IF(etapa = '{stage}', _weight, 0))" for stage in stages}
    return aggregate(events, ["fecha", *dimensions], **count_aggs)


def build_cohort_funnel(
    leads: DataFrame,
    dimensions: Sequence[str],
    total_column: str,
    milestones: Mapping[str, str],
) -> DataFrame:
    """Count distinct leads (as ``total_column``) and the rows that reached each milestone, by ``dimensions``."""
    count_aggs = {name: f"count({column})" for name, column in milestones.items()}
    return aggregate(
        leads, dimensions, **{total_column: "count(DISTINCT nid)"}, **count_aggs
    )


def build_cohort_funnel_from_logs(
    leads: DataFrame,
    dimensions: Sequence[str],
    milestones: Mapping[str, str],
    assignments: DataFrame,
    stage_log: DataFrame | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Build a cohort funnel where ``asignados`` and ``cierres`` count leads with a logged assignment or closing.

    The published reports count a milestone once per pair of lead row and assignment row, so it can exceed
    ``registros``. This is reproduced by multiplying the two row counts, which avoids join fan-out.
    With ``dedupe``, each lead is counted once.
    """
    per_lead = aggregate(
        leads,
        [*dimensions, "nid"],
        **{name: f"count({column})" for name, column in milestones.items()},
    )
    assignment_counts = aggregate(
        assignments.where("nid IS NOT NULL"), ["nid"], asignaciones="count(*)"
    )
    per_lead = per_lead.join(assignment_counts, "nid", "left")
    count_template = (
        "count_if(nid IS NOT NULL AND {} > 0)"
        if dedupe
        else "sum({} * coalesce(asignaciones, 1))"
    )
    count_aggs = {name: count_template.format(name) for name in milestones}
    if stage_log is not None:
        per_lead = flag_membership(per_lead, filter_closings(stage_log), "cerrado")
        count_aggs["cierres"] = "count_if(cerrado)"
    return aggregate(
        per_lead,
        dimensions,
        registros="count(nid)",
        asignados="count(asignaciones)",
        **count_aggs,
    )
