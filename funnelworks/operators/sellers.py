"""Seller identity resolution and reach estimates. The same seller often appears as multiple leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.dates import month_label, month_start
from funnelworks.operators.graph import find_connected_components
from funnelworks.operators.joins import lookup_join
from funnelworks.operators.relational import aggregate, with_columns, project, union_all


def estimate_reach(leads: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct phone numbers per month and source, with subtotals and a grand total.

    HyperLogLog sketches are built once per month and source, then merged for the totals. Each has
    ``2 ** precision`` registers; the default gives a standard error of 0.8%.
    """
    valid_leads = leads.where(
        "fecha_creacion IS NOT NULL AND fuente_id IS NOT NULL AND telefono <> ''"
    )
    sketches = aggregate(
        valid_leads.where(F.col("telefono") != rules.PLACEHOLDER_PHONE),
        [month_start("date(fecha_creacion)").alias("mes"), "fuente_id"],
        filas="count(*)",
        sketch=F.hll_sketch_agg("telefono", precision),
    )
    # Union the sketch with itself so the estimate uses only its registers and is independent of row order.
    merged = F.hll_union_agg("sketch")
    totals = sketches.cube("mes", "fuente_id").agg(
        F.sum("filas").alias("filas"),
        F.hll_sketch_estimate(F.hll_union(merged, merged)).alias("personas"),
    )
    return project(
        with_columns(totals, mes=month_label("mes")),
        "coalesce(mes, 'todo') AS mes",
        "coalesce(string(fuente_id), 'todas') AS fuente",
        "filas",
        "personas",
    )


def build_contact_edges(leads: DataFrame) -> DataFrame:
    """Build edges from each lead to the lowest lead ID sharing its phone number, and likewise its email.

    A contact shared by n leads produces n - 1 edges, with the same connectivity as linking all pairs.
    """
    cleaned = with_columns(
        leads.where("nid IS NOT NULL"),
        telefono=F.nullif("telefono", F.lit(rules.PLACEHOLDER_PHONE)),
    )
    contacts = cleaned.selectExpr(
        "nid", "stack(2, true, telefono, false, correo) AS (is_phone, contact)"
    )
    contacts = contacts.where("contact <> ''")
    keys = ["is_phone", "contact"]
    shared_contacts = (
        aggregate(contacts, keys, target="min(nid)", last="max(nid)")
        .where("target < last")
        .drop("last")
    )
    return (
        lookup_join(contacts, shared_contacts, keys, "inner")
        .where("nid > target")
        .select("nid", "target")
        .distinct()
    )


def resolve_identities(leads: DataFrame) -> DataFrame:
    """Return each lead with the lowest lead ID (``persona``) and size of its connected component."""
    self_edges = project(leads.where("nid IS NOT NULL"), "nid", target="nid")
    components = find_connected_components(build_contact_edges(leads))
    identities = aggregate(
        union_all([self_edges, components]), ["nid"], persona="min(target)"
    )
    member_counts = aggregate(components, ["target AS persona"], others="count(*)")
    return project(
        lookup_join(identities, member_counts, ["persona"]),
        "nid",
        "persona",
        leads="coalesce(others, 0) + 1",
    )
