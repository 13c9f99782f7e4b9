"""Alerts on the share of leads with a missing price.

Each channel is compared with its own baseline, because some have a consistently high rate. An ad triggers
an alert when its rate is high and it is large enough to affect its channel. Functions process a range of
run days (``dia``) at once, so daily runs and historical backfills share the same code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.amounts import percent, rate_exceeds_baseline, whole
from funnelworks.functions.dates import is_stale
from funnelworks.functions.text import concat_distinct
from funnelworks.operators.quality import compute_missing_price_rate
from funnelworks.operators.ranking import value_with_max_weight
from funnelworks.operators.relational import (
    aggregate,
    with_columns,
    project,
    sums,
    union_all,
)
from funnelworks.operators.series import build_date_spine
from funnelworks.periods import DAY, Period
from funnelworks.rules import AlertThresholds

ALERT_KEY = ("tipo", "canal", "anuncio")
AD_DAY_KEY = ("fecha", "canal", "anuncio")
_COUNT_COLUMNS = ("leads", "sin_precio", "leads_base", "sin_precio_base")
_CHANNEL_BASELINE_COLUMNS = ("canal_sin_precio_base", "canal_leads_base")

_CHANNEL_ALERT_TEMPLATE = (
    "%s: %d%% de sus %d leads recientes llegó sin precio; antes era %d%%."
)
_AD_ALERT_TEMPLATE = "%s: %d%% de sus %d leads llegó sin precio. Trae %d%% del canal (antes %d%%) y %d%% de sus faltantes."


def get_lookback_period(run_days: Period, thresholds: AlertThresholds) -> Period:
    """Return the range of lead dates read by the given runs. Each run excludes its own, incomplete day."""
    start_date, end_date = run_days.bounds()
    return Period(start_date - thresholds.history_days * DAY, end_date - DAY)


def aggregate_recent_and_baseline(
    daily_counts: DataFrame,
    dimensions: Sequence[str],
    run_days: Period,
    thresholds: AlertThresholds,
) -> DataFrame:
    """Sum total and missing-price leads in the recent and baseline windows, per run day and dimension.

    Empty windows yield null. Each row is exploded to the few run days whose lookback includes it,
    which avoids a range join.
    """
    start_date, end_date = run_days.bounds()
    run_days_sql = f"sequence(greatest(fecha + 1, DATE '{start_date}'), least(fecha + {thresholds.history_days}, DATE '{end_date}'))"
    lookback_counts = daily_counts.where(
        get_lookback_period(run_days, thresholds).contains("fecha")
    )
    is_recent = f"datediff(dia, fecha) <= {thresholds.recent_days}"
    return aggregate(
        with_columns(lookback_counts, dia=f"explode({run_days_sql})").where(
            run_days.contains("dia")
        ),
        ["dia", *dimensions],
        leads=f"sum(IF({is_recent}, total_leads, NULL))",
        sin_precio=f"sum(IF({is_recent}, leads_without_price, NULL))",
        leads_base=f"sum(IF({is_recent}, NULL, total_leads))",
        sin_precio_base=f"sum(IF({is_recent}, NULL, leads_without_price))",
    )


def build_ad_windows(
    extract: DataFrame, run_days: Period, thresholds: AlertThresholds
) -> DataFrame:
    """Return recent and baseline counts per ad and run day, with the ad's top campaign by recent leads."""
    by_campaign = aggregate_recent_and_baseline(
        extract, ["canal", "anuncio", "campana"], run_days, thresholds
    )
    return aggregate(
        by_campaign,
        ["dia", "canal", "anuncio"],
        **sums(*_COUNT_COLUMNS),
        campana=value_with_max_weight("campana", "leads"),
    )


def build_ad_windows_from_lead_days(
    lead_days: DataFrame,
    deals: DataFrame,
    run_days: Period,
    thresholds: AlertThresholds,
) -> DataFrame:
    """Build ad windows directly from ``lead_days``, omitting campaigns to reduce data volume in long backfills."""
    lookback_leads = lead_days.where(
        get_lookback_period(run_days, thresholds).contains("fecha")
    )
    return build_ad_windows_from_counts(
        compute_missing_price_rate(lookback_leads, deals, AD_DAY_KEY),
        run_days,
        thresholds,
    )


def build_ad_windows_from_counts(
    daily_counts: DataFrame, run_days: Period, thresholds: AlertThresholds
) -> DataFrame:
    """Build ad windows from counts per ``AD_DAY_KEY``. That grain has no campaign, so ``campana`` is null."""
    windows = aggregate_recent_and_baseline(
        daily_counts, ["canal", "anuncio"], run_days, thresholds
    ).fillna(0)
    return with_columns(windows, campana="CAST(NULL AS STRING)")


def _aggregate_channel_totals(windows: DataFrame) -> DataFrame:
    return aggregate(
        windows,
        ["dia", "canal"],
        **{f"canal_{name}": total for name, total in sums(*_COUNT_COLUMNS).items()},
    )


def add_channel_shares(windows: DataFrame) -> DataFrame:
    """Add each ad's missing-price rates and its share of the channel's leads and missing prices (``aporte``).

    Channels come from a fixed rule table, so their totals are only a few rows per run day and
    can be broadcast. A window partitioned by channel would be skewed, with most ads in one task.
    """
    return with_columns(
        windows.join(F.broadcast(_aggregate_channel_totals(windows)), ["dia", "canal"]),
        pct=percent("sin_precio", "leads"),
        pct_base=percent("sin_precio_base", "leads_base"),
        share=percent("leads", "canal_leads", default=0),
        share_base=percent("leads_base", "canal_leads_base", default=0),
        aporte=percent("sin_precio", "canal_sin_precio", default=0),
    )


def detect_channel_alerts(windows: DataFrame, thresholds: AlertThresholds) -> DataFrame:
    """Return channels with enough recent leads whose missing-price rate rose above their baseline."""
    rate_increased = rate_exceeds_baseline(
        ("canal_sin_precio", "canal_leads"),
        _CHANNEL_BASELINE_COLUMNS,
        thresholds.channel_min_rise,
    )
    eligible_channels = _aggregate_channel_totals(windows).where(
        f"canal_leads >= {thresholds.channel_min_leads} AND canal_leads_base > 0"
    )
    rates = project(
        eligible_channels.where(rate_increased),
        "dia",
        "canal",
        leads="canal_leads",
        leads_base="canal_leads_base",
        pct=percent("canal_sin_precio", "canal_leads"),
        pct_base=percent(*_CHANNEL_BASELINE_COLUMNS),
    )
    return with_columns(rates, subida="pct - pct_base")


def _ad_alert_condition(thresholds: AlertThresholds) -> Column:
    rate = ("sin_precio", "leads")
    share = ("leads", "canal_leads")
    zero = ("0", "0")
    has_high_rate = rate_exceeds_baseline(
        rate, zero, thresholds.ad_min_rate
    ) & rate_exceeds_baseline(rate, _CHANNEL_BASELINE_COLUMNS, thresholds.ad_min_rise)
    # Alerting on an ad that makes up nearly all of its channel would duplicate the channel alert.
    is_share_in_range = rate_exceeds_baseline(
        share, zero, thresholds.ad_min_share
    ) & ~rate_exceeds_baseline(share, zero, thresholds.ad_max_share)
    is_growing = rate_exceeds_baseline(
        share, ("leads_base", "canal_leads_base"), thresholds.ad_min_share_gain
    )
    is_major_contributor = rate_exceeds_baseline(
        ("sin_precio", "greatest(canal_sin_precio, 1)"),
        zero,
        thresholds.ad_min_contribution,
    )
    return (
        (F.col("leads") >= thresholds.ad_min_leads)
        & has_high_rate
        & is_share_in_range
        & (F.col("nuevo") | is_growing | is_major_contributor)
    )


def detect_ad_alerts(windows: DataFrame, thresholds: AlertThresholds) -> DataFrame:
    """Return named ads with a high missing-price rate and a significant share of their channel.

    An ad must also be new, growing or a major contributor to the channel's missing prices.
    """
    ads = with_columns(
        add_channel_shares(windows),
        nuevo=f"leads_base < {thresholds.established_ad_leads}",
    )
    # A single predicate prevents pushdown of the name filter, so both sides of the join can reuse the same input.
    return ads.where(
        F.least(F.col("anuncio") != rules.NO_AD, _ad_alert_condition(thresholds))
    )


def detect_active_alerts(windows: DataFrame, thresholds: AlertThresholds) -> DataFrame:
    """Union channel and ad alerts. The minimum share threshold limits them to a few per channel and day."""
    common_columns = ("dia", "canal", "leads", "pct")
    channel_alerts = project(
        detect_channel_alerts(windows, thresholds),
        *common_columns,
        tipo="'canal'",
        anuncio="''",
    )
    ad_alerts = project(
        detect_ad_alerts(windows, thresholds),
        *common_columns,
        "anuncio",
        "campana",
        "aporte",
        tipo="'anuncio'",
    )
    return project(
        union_all([channel_alerts, ad_alerts]),
        "dia",
        *ALERT_KEY,
        "campana",
        "leads",
        "pct",
        "aporte",
    )


def describe_alerts(windows: DataFrame, thresholds: AlertThresholds) -> DataFrame:
    """Format each active alert as a message (``texto``) with the metrics that triggered it."""

    def format_message(template: str, subject: str, *metrics: str) -> Column:
        return F.format_string(template, subject, *map(whole, metrics))

    channel_text = format_message(
        _CHANNEL_ALERT_TEMPLATE, "canal", "pct", "leads", "pct_base"
    )
    ad_text = format_message(
        _AD_ALERT_TEMPLATE, "anuncio", "pct", "leads", "share", "share_base", "aporte"
    )
    channel_alerts = with_columns(
        detect_channel_alerts(windows, thresholds),
        tipo="'canal'",
        anuncio="''",
        texto=channel_text,
    )
    ad_alerts = with_columns(
        detect_ad_alerts(windows, thresholds), tipo="'anuncio'", texto=ad_text
    )
    return union_all(
        project(df, "dia", *ALERT_KEY, "texto") for df in (channel_alerts, ad_alerts)
    )


def flag_alert_onsets(active_alerts: DataFrame) -> DataFrame:
    """Flag alerts that were not active the previous day (``nueva``), including those that cleared and fired again."""
    previous_day = f"lag(dia) OVER (PARTITION BY {', '.join(ALERT_KEY)} ORDER BY dia)"
    return with_columns(active_alerts, nueva=f"{previous_day} IS DISTINCT FROM dia - 1")


def flag_new_alerts(
    active_alerts: DataFrame, previous_alerts: DataFrame | None
) -> DataFrame:
    """Flag a run's alerts whose keys the previous run did not save (``nueva``). With no previous run, all are new."""
    if previous_alerts is None:
        return with_columns(active_alerts, nueva="true")
    previous_keys = aggregate(previous_alerts, ALERT_KEY, known="true")
    return project(
        active_alerts.join(previous_keys, list(ALERT_KEY), "left"),
        *active_alerts.columns,
        nueva="known IS NULL",
    )


def add_display_order(active_alerts: DataFrame) -> DataFrame:
    """Add ``orden``, sorting by channel with the channel alert first, then ads by descending contribution."""
    order_by = "canal, tipo <> 'canal', aporte DESC, anuncio"
    return with_columns(
        active_alerts, orden=f"row_number() OVER (PARTITION BY dia ORDER BY {order_by})"
    )


def summarize_alert_episodes(active_alerts: DataFrame) -> DataFrame:
    """Return each alert's first and last date, number of active days and episodes, and first-day metrics."""
    return aggregate(
        flag_alert_onsets(active_alerts),
        ALERT_KEY,
        primer_dia="min(dia)",
        ultimo_dia="max(dia)",
        dias_activa="count(*)",
        episodios="count_if(nueva)",
        leads="min_by(leads, dia)",
        pct="min_by(pct, dia)",
    )


def digest(
    flagged_alerts: DataFrame, extract_dates: DataFrame, run_days: Period
) -> DataFrame:
    """Return one row per run day with whether to send a notification, the reason and the affected channels.

    ``flagged_alerts`` holds alerts with ``nueva``, and ``extract_dates`` the dates (``fecha``) covered by the
    extract. Stale data and new alerts are reported immediately; ongoing alerts only on Mondays.
    """
    start_date, end_date = run_days.bounds()
    distinct_dates = (
        extract_dates.where(Period(end=end_date).contains("fecha"))
        .select("fecha")
        .distinct()
    )
    dates_by_run = with_columns(
        distinct_dates,
        dia=f"explode(sequence(greatest(fecha, DATE '{start_date}'), DATE '{end_date}'))",
    )
    combined = union_all(
        [
            project(flagged_alerts, "dia", "canal", "nueva"),
            dates_by_run,
            build_date_spine(flagged_alerts.sparkSession, run_days, "dia"),
        ]
    )
    runs = aggregate(
        combined.where(run_days.contains("dia")),
        ["dia"],
        activas="count(nueva)",
        nuevas="count_if(nueva)",
        ultimo_dia="max(fecha)",
        desactualizado=is_stale("max(fecha)", "dia"),
        canales=F.coalesce(
            concat_distinct("IF(nueva, canal, NULL)", ", "),
            concat_distinct("canal", ", "),
            F.lit(""),
        ),
    )
    reason = """CASE WHEN desactualizado THEN 'desactualizado' WHEN nuevas > 0 THEN 'nuevas'
                     WHEN weekday(dia) = 0 AND activas > 0 THEN 'lunes' END"""
    return project(
        runs,
        "* EXCEPT (canales)",
        motivo=reason,
        enviar=f"{reason} IS NOT NULL",
        canales="canales",
    )
