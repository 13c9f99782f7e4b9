"""Survival analysis of closings, using a life table by lead age in days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.channels import normalize_platform
from funnelworks.operators import attribution
from funnelworks.operators.leads import get_reported_leads
from funnelworks.operators.milestones import filter_closings
from funnelworks.operators.relational import aggregate, with_columns, project, sums
from funnelworks.periods import Period
from funnelworks.scratch import materialize


def count_qualified_by_age(
    leads: DataFrame,
    dictionary: DataFrame,
    deals: DataFrame,
    stage_log: DataFrame,
    period: Period,
) -> DataFrame:
    """Count leads qualified in the period, and how many of them closed, by segment, platform and ``age``.

    Age is the number of days from qualification to first closing. Open leads are right-censored at the
    end of the period. Leads that closed before qualifying are excluded.
    """
    _, end_date = period.bounds()
    qualified_leads = get_reported_leads(leads, through="fecha_a_pricing").where(
        period.contains("fecha_a_pricing")
    )
    first_closings = aggregate(
        filter_closings(stage_log), ["nid"], cierre="date(min(fecha))"
    )
    timelines = attribution.flag_reactivated(
        qualified_leads.join(first_closings, "nid", "left"), deals
    )
    counts = aggregate(
        with_columns(
            timelines,
            age=f"datediff(least(cierre, DATE '{end_date}'), date(fecha_a_pricing))",
        ).where("age >= 0"),
        ["fuente_id", "campana_mercadeo", "reactivado", "age"],
        calificados="count(*)",
        cierres=f"count_if(cierre <= DATE '{end_date}')",
    )
    segmented = attribution.segment_leads(
        attribution.attribute_counts(counts, dictionary)
    )
    normalized = with_columns(segmented, plataforma=normalize_platform("plataforma"))
    return aggregate(
        normalized, ["segmento", "plataforma", "age"], **sums("calificados", "cierres")
    )


def _build_life_table(counts_by_age: DataFrame) -> DataFrame:
    """Compute, per age, the cumulative hazard (``expected``) and the probability an open lead closes later (``chance``).

    The table has at most one row per day of the period, so it is computed in a single task and broadcast.
    """
    at_risk = "sum(calificados) OVER (ORDER BY age DESC)"
    hazards = with_columns(
        aggregate(counts_by_age, ["age"], **sums("calificados", "cierres")),
        hazard=f"cierres / {at_risk}",
    )
    later_ages_window = (
        "OVER (ORDER BY age DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return project(
        hazards,
        "age",
        expected="sum(hazard) OVER (ORDER BY age)",
        chance=f"IF(max(hazard) {later_ages_window} = 1, 1, 1 - exp(coalesce(sum(log1p(-hazard)) {later_ages_window}, 0)))",
    )


def forecast_closings(counts_by_age: DataFrame) -> DataFrame:
    """Return actual and age-adjusted expected closings, their ratio and forecast closings per segment and platform."""
    counts_by_age = materialize(counts_by_age, "lead-ages")
    forecast = aggregate(
        counts_by_age.join(F.broadcast(_build_life_table(counts_by_age)), "age"),
        ["segmento", "plataforma"],
        **sums("calificados", "cierres"),
        esperados="sum(calificados * expected)",
        pendientes="sum((calificados - cierres) * chance)",
    )
    return project(
        forecast,
        "* EXCEPT (pendientes)",
        indice="try_divide(cierres, esperados)",
        pendientes="pendientes",
    )
