"""Row filters shared by the reports."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.expressions import case_when, map_labels
from funnelworks.functions.text import contains_any_token
from funnelworks.periods import Period


def filter_allowed_values(
    df: DataFrame, /, **allowed_values: Sequence[object] | None
) -> DataFrame:
    """Keep rows where each named column has an allowed value. ``None`` skips the filter; an empty list matches nothing."""
    for column, values in allowed_values.items():
        if values is not None:
            df = df.where(F.col(column).isin(list(values)))
    return df


def filter_campaigns(
    df: DataFrame, column: str, include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose campaign contains an ``include`` token, if any are given, and no ``exclude`` token.

    Matching is case-insensitive, and rows with a null campaign are dropped.
    """
    is_included = (
        contains_any_token(column, include) if include else F.col(column).isNotNull()
    )
    return df.where(
        is_included & ~contains_any_token(column, exclude) if exclude else is_included
    )


def filter_quality_extract(
    extract: DataFrame, period: Period, source: str | None, channels: Sequence[str]
) -> DataFrame:
    """Apply the quality dashboard's filters: period, channels and an optional source."""
    return filter_allowed_values(
        extract.where(period.contains("fecha")),
        canal=channels,
        fuente=[source] if source else None,
    )


def filter_by_platform_cutoff(
    spend: DataFrame, period: Period, cutoffs: Mapping[str, date]
) -> DataFrame:
    """Filter spend to a period, overriding the end date for the platforms in ``cutoffs``."""
    if not cutoffs:
        return spend.where(period.contains("fecha"))
    default_cutoff = period.end or date.max
    widest_period = Period(
        period.start, period.end and max(default_cutoff, *cutoffs.values())
    )
    return spend.where(
        widest_period.contains("fecha")
        & (F.col("fecha") <= map_labels("plataforma", cutoffs, default_cutoff))
    )


def exclusion_reason(
    test_ids: Sequence[int] = rules.TEST_LEAD_IDS,
    email_token: str = rules.TEST_EMAIL_TOKEN,
    organic_referrer: str = rules.ORGANIC_REFERRER,
) -> Column:
    """Return the reason a row is excluded from paid leads (``lista``, ``correo``, ``organico``), or null."""
    return case_when(
        [
            (F.col("nid").isin(list(test_ids)), "lista"),
            (contains_any_token("correo", [email_token]), "correo"),
            (F.lower("utm_source") == organic_referrer.lower(), "organico"),
        ]
    )


def exclude_test_leads(
    leads: DataFrame, test_ids: Sequence[int] = rules.TEST_LEAD_IDS
) -> DataFrame:
    """Drop internal test leads, organic referrals and rows with a null ``nid``."""
    return leads.where("nid IS NOT NULL").where(exclusion_reason(test_ids).isNull())
