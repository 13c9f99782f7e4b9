"""Dates on which each lead reached each funnel stage.

Assignments and closings come from the authoritative logs. The lead table's dates for these two
stages also include handoffs and deals that the business does not count.
"""

from pyspark.sql import DataFrame

from funnelworks import rules
from funnelworks.operators.filters import filter_allowed_values
from funnelworks.operators.leads import deduplicate_leads
from funnelworks.operators.relational import aggregate, with_columns, project, union_all

# Dates derived from the lead table alone. ``calificado`` means the lead reached pricing; ``calificado_amplio``
# also accepts a first qualification, and ``solo_amplio`` is a first qualification that never reached pricing.
LEAD_DATE_EXPRS = {
    "creado": "date(fecha_creacion)",
    "primera_calificacion": "date(fecha_primer_calificacion)",
    "calificado": "date(fecha_a_pricing)",
    "calificado_amplio": "date(least(fecha_a_pricing, fecha_primer_calificacion))",
    "solo_amplio": "IF(fecha_a_pricing IS NULL, date(fecha_primer_calificacion), NULL)",
    "cita": "date(fecha_cita_agendada)",
}

# Funnel stages. Stages can be skipped: a lead can be assigned without having qualified.
STAGES = ("creado", "calificado", "asignado", "cita", "cierre")


def add_lead_dates(leads: DataFrame) -> DataFrame:
    """Add the date columns defined in ``LEAD_DATE_EXPRS``."""
    return with_columns(leads, **LEAD_DATE_EXPRS)


def filter_closings(stage_log: DataFrame) -> DataFrame:
    """Filter the stage log to closed-deal events with a non-null ``nid``."""
    return filter_allowed_values(
        stage_log.where("nid IS NOT NULL"), valor=[rules.CLOSED_STATUS]
    )


def get_first_milestones(assignments: DataFrame, stage_log: DataFrame) -> DataFrame:
    """Return each lead's first assignment date in ``rules.ASSIGNMENT_COUNTRY`` and its first closing date.

    Both logs share one shuffle, and map-side aggregation reduces each lead to one row per task.
    """
    assigned = project(
        filter_allowed_values(assignments, pais=[rules.ASSIGNMENT_COUNTRY]),
        "nid",
        asignado="dia",
    )
    closed = project(filter_closings(stage_log), "nid", cierre="date(fecha)")
    events = union_all([assigned, closed]).where("nid IS NOT NULL")
    return aggregate(events, ["nid"], asignado="min(asignado)", cierre="min(cierre)")


def attach_milestones(
    leads: DataFrame, assignments: DataFrame, stage_log: DataFrame
) -> DataFrame:
    """Add ``asignado`` and ``cierre`` to leads that are already reduced to a few rows per ``nid``."""
    return leads.join(get_first_milestones(assignments, stage_log), "nid", "left")


def build_lead_timelines(
    leads: DataFrame, assignments: DataFrame, stage_log: DataFrame
) -> DataFrame:
    """Deduplicate leads and add the ``LEAD_DATE_EXPRS`` columns and the logged assignment and closing dates."""
    deduplicated = deduplicate_leads(leads, through="fecha_cierre")
    return attach_milestones(add_lead_dates(deduplicated), assignments, stage_log)


def summarize_closings(stage_log: DataFrame) -> DataFrame:
    """Return each lead's latest and earliest closing and its number of closing events."""
    return aggregate(
        filter_closings(stage_log),
        ["nid"],
        ultimo_cierre="max(fecha)",
        dia_cierre="date(max(fecha))",
        primer_cierre="min(fecha)",
        cierres="count(*)",
    )
