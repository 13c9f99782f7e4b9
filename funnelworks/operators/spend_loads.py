"""Transformations that prepare spend from the ad API and manual loads for idempotent upserts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.amounts import exact_sum, round_half_up
from funnelworks.operators.joins import lookup_join, semi_join
from funnelworks.operators.ranking import latest_per_key
from funnelworks.operators.relational import (
    aggregate,
    with_columns,
    project,
    sums,
    union_tagged,
)

MANUAL_KEY = ("fecha", "campana_original")
_LOAD_KEY = (*MANUAL_KEY, "cargado_en")
_HAS_KEY = "fecha IS NOT NULL AND campana_original IS NOT NULL"


def add_feed_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Add the feed's constant label columns and copy ``campana_original`` to ``campana``."""
    return with_columns(
        df,
        campana="campana_original",
        **{name: F.lit(value) for name, value in labels.items()},
    )


def aggregate_daily_channel_spend(records: DataFrame) -> DataFrame:
    """Sum MXN spend, clicks and impressions per day. Conversions are 0 because the insights feed omits them."""
    return aggregate(
        records,
        ["fecha"],
        spend_mxn=round_half_up(exact_sum("spend_mxn"), 2),
        **sums("clics", "impresiones"),
        conversiones_plataforma="0L",
    )


def summarize_restatements(records: DataFrame) -> DataFrame:
    """Sum each day's first and latest reported campaign spend, and count the restated campaigns."""
    versioned_spend = "struct(fetched_at, page_id, posicion, spend_mxn)"
    campaign_days = aggregate(
        records.where("fecha IS NOT NULL"),
        ["campana", "fecha"],
        lecturas="count(*)",
        oldest=f"min({versioned_spend}).spend_mxn",
        newest=f"max({versioned_spend}).spend_mxn",
    )
    return aggregate(
        campaign_days,
        ["fecha"],
        campanas="count(*)",
        lecturas="sum(lecturas)",
        corregidas="count_if(oldest <> newest)",
        mxn_inicial=exact_sum("oldest"),
        mxn_final=exact_sum("newest"),
    )


def carry_over_manual_values(
    refreshed: DataFrame, previous: DataFrame, key: str, column: str, order: str
) -> DataFrame:
    """Copy a manually entered column to refreshed rows, using each key's latest non-null value by ``order``.

    Keys missing from ``refreshed`` are dropped along with their values.
    """
    manual_values = previous.where(f"{column} IS NOT NULL")
    return refreshed.join(
        aggregate(manual_values, [key], **{column: f"max_by({column}, {order})"}),
        key,
        "left",
    )


def replace_rows(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates``, replacing all stored rows with a matching key."""
    return lookup_join(stored, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def replace_loads(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert entire loads, replacing all stored rows whose ``cargado_en`` appears in ``updates``."""
    unchanged = lookup_join(
        stored, updates.select("cargado_en").distinct(), ["cargado_en"], "left_anti"
    )
    return unchanged.unionByName(updates)


def _deduplicate_loads(loads: DataFrame) -> DataFrame:
    """Return one row per load and key, flagging whether all its duplicates have identical values (``agreed``)."""
    payload = "struct(spend, clics, impresiones, cargado_por)"
    return aggregate(
        loads.where(_HAS_KEY),
        _LOAD_KEY,
        figures=f"min({payload})",
        agreed=f"min({payload}) = max({payload})",
    )


def get_latest_valid_loads(loads: DataFrame) -> DataFrame:
    """Return each campaign-day's row from the latest load that has no conflicting values for it."""
    valid_rows = project(
        _deduplicate_loads(loads).where("agreed"), *_LOAD_KEY, "figures.*"
    )
    return latest_per_key(valid_rows, MANUAL_KEY, ["cargado_en"])


def get_rejected_loads(loads: DataFrame) -> DataFrame:
    """Return rows with a null key or conflicting values within a load, with the rejection reason (``motivo``)."""
    conflicting = semi_join(
        loads.where(_HAS_KEY), _deduplicate_loads(loads).where("NOT agreed"), _LOAD_KEY
    )
    return union_tagged(
        {"sin llave": loads.where(f"NOT ({_HAS_KEY})"), "en conflicto": conflicting},
        "motivo",
    )


def upsert_spend(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep the row from the latest load per campaign-day, so reloading an old file is a no-op."""
    return latest_per_key(stored.unionByName(updates), MANUAL_KEY, ["cargado_en"])
