"""Lead qualification propensity model, using only features available at lead creation.

The model groups historical leads into a hierarchy of increasingly granular levels. Each group's rate
is smoothed towards its parent's, so a large campaign is scored on its own history and a new one falls
back to its channel's rate. The model is fitted in a single pass and stored as a regular table.
"""

from pyspark.sql import DataFrame

from funnelworks.operators.attribution import enrich_leads
from funnelworks.operators.joins import lookup_join
from funnelworks.operators.leads import deduplicate_leads
from funnelworks.operators.relational import aggregate, project, sums
from funnelworks.periods import Period

# All model features, from the coarsest level to the finest. Null is treated as a separate category.
FEATURE_HIERARCHY = (
    "zona_activa",
    "fuente_id",
    "mkt_channel_medium",
    "campana_mercadeo",
)

# Smoothing strength: the weight of the parent level's rate, as a pseudo-count of leads.
PRIOR_LEADS = 200


def build_labeled_examples(
    leads: DataFrame, dictionary: DataFrame, period: Period
) -> DataFrame:
    """Return one labeled row per lead first created in ``period``, with ``FEATURE_HIERARCHY`` values in ``traits``."""
    candidates = leads.where(Period(end=period.end).contains("fecha_creacion"))
    unique_leads = deduplicate_leads(candidates, through="fecha_a_pricing").where(
        period.contains("fecha_creacion")
    )
    return project(
        enrich_leads(unique_leads, dictionary),
        "nid",
        calificado="fecha_a_pricing IS NOT NULL",
        traits=f"array({', '.join(f'string({name})' for name in FEATURE_HIERARCHY)})",
    )


def _explode_hierarchy_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per hierarchy level, keyed by that level's feature prefix (``grupo``)."""
    groups = ", ".join(
        f"slice(traits, 1, {depth})" for depth in range(1, len(FEATURE_HIERARCHY) + 1)
    )
    return df.selectExpr(
        "* EXCEPT (traits)", f"stack({len(FEATURE_HIERARCHY)}, {groups}) AS grupo"
    )


def fit_model(train_df: DataFrame) -> DataFrame:
    """Count total and qualified leads for each group at every hierarchy level."""
    leaf_counts = aggregate(
        train_df, ["traits"], leads="count(*)", calificados="count_if(calificado)"
    )
    return aggregate(
        _explode_hierarchy_levels(leaf_counts),
        ["grupo"],
        **sums("leads", "calificados"),
    )


def score(
    examples: DataFrame, model: DataFrame, prior_weight: float = PRIOR_LEADS
) -> DataFrame:
    """Return each lead's predicted probability (``probabilidad``) and the top-level baseline rate (``base``).

    The baseline uses Laplace (add-one) smoothing, which keeps every level's rate strictly between 0 and 1.
    """

    def level_count(depth: int, count_col: str) -> str:
        return f"coalesce(max(IF(size(grupo) = {depth}, {count_col}, NULL)), 0)"

    rate = base_rate = (
        f"({level_count(1, 'calificados')} + 1) / ({level_count(1, 'leads')} + 2)"
    )
    weight = f"{float(prior_weight)}D"
    for depth in range(2, len(FEATURE_HIERARCHY) + 1):
        rate = f"({level_count(depth, 'calificados')} + {weight} * {rate}) / ({level_count(depth, 'leads')} + {weight})"
    with_counts = lookup_join(_explode_hierarchy_levels(examples), model, ["grupo"])
    return aggregate(
        with_counts, ["nid", "calificado"], probabilidad=rate, base=base_rate
    )


def log_loss(probability_col: str) -> str:
    """Return a SQL aggregate for the mean log loss of a probability column against ``calificado``."""
    return f"avg(-ln(IF(calificado, {probability_col}, 1 - {probability_col})))"
