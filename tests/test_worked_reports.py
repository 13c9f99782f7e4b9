"""Test funnel, channel and quality reports on small synthetic inputs against hand-calculated results."""

from datetime import date

from funnelworks import rules
from funnelworks.catalog import REPORTS
from funnelworks.operators import kpis, quality
from funnelworks.periods import Period
from tests.compare import assert_same_rows
from tests.tables import dictionary_row, lead, page

EXTRACT_SCHEMA = "fecha date, canal string, total_leads bigint, leads_with_price bigint, leads_without_price bigint"
PAID_SEARCH = dictionary_row("tag", "search", mkt_platform="google", mkt_media="Paid")


def december(day):
    return date(2026, 12, day)


def spend_row(day, campaign, spend, platform="Google", **extra_fields):
    return {
        "fecha": day,
        "plataforma": platform,
        "campana_original": campaign,
        "spend": spend,
        **extra_fields,
    }


def closed_status_row(nid, day):
    return {"nid": nid, "fecha": day, "valor": rules.CLOSED_STATUS}


def assert_result_rows(result_df, columns, *expected_rows):
    assert_same_rows(result_df.select(columns.split()).collect(), expected_rows)


def test_funnel_lag_percentiles_are_interpolated(spark, tables):
    leads = [
        lead(nid, december(1), fecha_a_pricing=december(1 + lag))
        for nid, lag in enumerate([0, 1, 3, 13])
    ]
    lags_df = REPORTS["funnel_lags"](
        spark, tables(leads=leads, stage_log=[closed_status_row(0, december(21))])
    )
    assert_result_rows(
        lags_df,
        "tramo leads p50 p90",
        ("registro_calificacion", 4, 2.0, 10.0),
        ("calificacion_cierre", 1, 20.0, 20.0),
    )


def test_cohort_maturation_accumulates_events_by_month(spark, tables):
    qualification_dates = ["2026-10-20", "2026-11-02", "2026-11-30", None]
    data_dir = tables(
        leads=[
            lead(nid, "2026-10-05", fecha_a_pricing=day)
            for nid, day in enumerate(qualification_dates)
        ]
    )
    assert_result_rows(
        REPORTS["cohort_maturation"](spark, data_dir),
        "mes leads eventos acumulado pct_acumulado",
        (date(2026, 10, 1), 4, 1, 1, 25.0),
        (date(2026, 11, 1), 4, 2, 3, 75.0),
    )


def test_milestone_source_gap_compares_closings_in_leads_and_stage_log(spark, tables):
    leads = [lead(nid, december(1), fecha_cierre=december(8)) for nid in range(3)]
    data_dir = tables(
        leads=leads,
        stage_log=[
            closed_status_row(0, december(13)),
            closed_status_row(1, december(14)),
        ],
    )
    assert_result_rows(
        REPORTS["milestone_source_gap"](spark, data_dir),
        "semana segun_lead segun_log ambos exceso",
        (december(7), 3, 1, 1, 2.0),
        (december(14), 0, 1, 0, -1.0),
    )


def test_closing_outlook_expects_fewer_closings_for_recently_qualified_leads(
    spark, tables
):
    older_leads = [
        lead(nid, december(1), "tag", fecha_a_pricing=december(7)) for nid in (1, 2, 3)
    ]
    recent_leads = [
        lead(nid, december(1), fecha_a_pricing=december(22)) for nid in (4, 5)
    ]
    stage_log = [
        closed_status_row(1, december(9)),
        closed_status_row(2, december(17)),
        closed_status_row(4, december(28)),
        closed_status_row(5, december(21)),
    ]
    outlook_df = REPORTS["closing_outlook"](
        spark,
        tables(
            leads=older_leads + recent_leads,
            stage_log=stage_log,
            campaign_dict=[PAID_SEARCH],
        ),
    )
    # One of four leads closes 2 days after qualification; of the two still open at day 10, one closes that day.
    assert_result_rows(
        outlook_df,
        "plataforma calificados cierres esperados indice pendientes",
        ("Google", 3, 2, 1.75, 2 / 1.75, 0.0),
        (rules.NO_PLATFORM, 1, 0, 0.25, 0.0, 0.5),
    )


def test_missing_spend_is_estimated_from_week_before_feed_gap(spark, tables):
    reported_spend = [
        spend_row(december(day), "search", float(day)) for day in range(1, 8)
    ]
    data_dir = tables(
        ad_spend=[
            *reported_spend,
            spend_row(december(17), "search", None, "google"),
            spend_row(december(1), "search", 5.0, None),
        ],
        leads=[
            lead(1, december(9), "tag"),
            lead(2, december(9)),
            lead(3, december(17), "tag"),
        ],
        campaign_dict=[PAID_SEARCH],
    )
    assert_result_rows(
        REPORTS["spend_feed_gaps"](spark, data_dir),
        "plataforma desde hasta dias abierto leads spend_estimado",
        ("Google", december(8), december(16), 9, False, 1, 28.0 + 1 + 2),
        ("Google", december(18), december(27), 10, True, 0, 0.0),
    )


def test_campaign_audit_reports_first_failed_check(spark, tables):
    campaign_names = ("search", " Search", "untagged", "quiet")
    data_dir = tables(
        ad_spend=[
            *(spend_row(december(1), name, 2.0) for name in campaign_names),
            spend_row(december(1), "video", 2.0, "TikTok"),
        ],
        api_pages=[page(1, [{"campaign.name": "unloaded"}])],
        campaign_dict=[
            PAID_SEARCH,
            dictionary_row(None, "untagged"),
            dictionary_row("quiet"),
            dictionary_row("video"),
        ],
        leads=[lead(1, tag="tag"), lead(1, tag="tag"), lead(2, tag="video")],
    )
    assert_result_rows(
        REPORTS["campaign_landing_audit"](spark, data_dir),
        "campana en_api leads estado sugerencia",
        ("unloaded", True, 0, "sin gasto", None),
        (" Search", False, 0, "sin diccionario", "search"),
        ("untagged", False, 0, "sin etiqueta", None),
        ("quiet", False, 0, "sin leads", None),
        ("video", False, 1, "plataforma filtrada", None),
        ("search", False, 1, "ok", None),
    )


def test_connector_spend_overrides_manual_spend_per_day(spark, tables):
    manual_load = {
        "campana_original": "chatbot_a",
        "spend": 30.0,
        "cargado_en": "2026-12-20",
    }
    qualified_lead = lead(
        1, december(1), "chatbot_a", fecha_primer_calificacion=december(5)
    )
    data_dir = tables(
        leads=[
            qualified_lead,
            lead(2, december(1), "chatbot_a"),
            lead(3, december(2), "chatbot_a"),
        ],
        ad_spend=[spend_row(december(1), "chatbot_a", 25.0, "Chatbot")],
        manual_loads=[manual_load | {"fecha": december(day)} for day in (1, 2)],
    )
    assert_result_rows(
        REPORTS["channel_daily_costs"](spark, data_dir),
        "dia fuente_gasto spend registros cpl cpql cvr_pct",
        (december(1), "conector", 25.0, 2, 12.5, 25.0, 50.0),
        (december(2), "manual", 30.0, 1, 30.0, None, 0.0),
    )


def test_required_conversion_is_derived_from_cost_per_click(spark, tables):
    leads = [
        lead(nid, "2026-03-01", "FB_a", fecha_a_pricing="2026-03-02") for nid in (1, 2)
    ]
    data_dir = tables(
        leads=leads, ad_spend=[spend_row("2026-03-01", "FB_a", 100.0, clics=400.0)]
    )
    conversion_df = REPORTS["required_conversion"](spark, data_dir, targets=[25, 100])
    assert_result_rows(
        conversion_df,
        "objetivo cpc observado requerido cumple",
        (25, 0.25, 0.5, 1.0, False),
        (100, 0.25, 0.5, 0.25, True),
    )


def test_trailing_window_includes_only_complete_days(spark, tables):
    days = (20, 21, 27, 28)
    leads = [lead(day, december(day)) for day in days]
    spend_rows = [spend_row(december(day), "x", 6.0) for day in days]
    totals_df = REPORTS["trailing_period_kpis"](
        spark, tables(leads=leads, ad_spend=spend_rows)
    )
    overall_df = totals_df.where(f"fuente = '{kpis.ALL}' AND plataforma = '{kpis.ALL}'")
    assert_result_rows(
        overall_df, "cre spend cp_lead", (2, 12.0, 6.0), *[(3, 18.0, 6.0)] * 4
    )


def test_incident_day_is_compared_with_previous_week(frame):
    daily_df = frame(
        "fecha date, segmento string, creados bigint, calificados bigint, inversion double",
        *[
            (december(1), "Web", 40, 8, 90.0),
            (december(7), "Web", 99, 9, 9.0),
            (december(8), "Web", 10, 5, 80.0),
        ],
    )
    impact_df = kpis.compare_with_previous_week(
        daily_df, Period(december(8), december(8))
    )
    assert_result_rows(
        impact_df,
        "gemelo dif_creados dif_calificados pct_creados inversion_base",
        (december(1), -30, -3, -75.0, 90.0),
    )


def test_plan_comparison_converts_spend_at_monthly_exchange_rates(frame):
    daily_df = frame(
        "fecha date, segmento string, asignados bigint, inversion double",
        *[
            ("2026-11-29", "Web", 9, 9.0),
            ("2026-11-30", "Web", 2, 10.0),
            ("2026-12-01", "Forms", 3, 7.0),
        ],
    )
    targets_df = frame(
        "segmento string, desde date, hasta date, meta_asignados bigint, meta_inversion_mxn bigint",
        ("TOTAL", "2026-11-30", "2026-12-06", 10, 800),
    )
    attainment_df = kpis.compare_with_plan(
        daily_df,
        targets_df,
        frame("mes string, tasa double", ("2026-11", 20.0)),
        december(6),
    )
    assert_result_rows(
        attainment_df,
        "pct_asignados inversion_mxn usd_sin_tasa pct_inversion cerrado",
        (50.0, 200.0, 7.0, 25.0, False),
    )


def test_quality_series_fill_gaps_and_rank_by_pooled_rate(frame):
    channel_a, channel_b = rules.LEGACY_CHANNELS[:2]
    rows = [
        (december(1), channel_a, 10, 1, 9),
        (december(2), channel_a, 90, 81, 9),
        (december(1), channel_b, 10, 6, 4),
    ]
    extract_df = frame(EXTRACT_SCHEMA, *rows)
    assert_result_rows(
        quality.build_channel_series(extract_df),
        "fecha canal pct_without_price",
        *[(december(1), channel_a, 90.0), (december(2), channel_a, 10.0)],
        *[(december(1), channel_b, 40.0), (december(2), channel_b, 0.0)],
    )
    assert_result_rows(
        quality.find_best_and_worst_channels(extract_df),
        "rol canal pct",
        ("mejor", channel_a, 18.0),
        ("peor", channel_b, 40.0),
    )
    assert_result_rows(
        quality.find_best_and_worst_channels(extract_df, threshold=40),
        "rol",
        ("mejor",),
    )


def test_monthly_quality_counts_each_lead_once(spark, tables):
    leads = [
        lead(1, december(1), "FB_a", telefono="5550001", zona_activa=0),
        *[lead(2, december(2), "FB_a", telefono="5550001")] * 2,
        *[lead(nid, december(2), "FB_a", telefono="5550002") for nid in (3, 4)],
    ]
    deals = [{"nid": nid, "ask_price": 1.0} for nid in (3, 3, 4)]
    quality_df = REPORTS["lead_quality_by_channel"](
        spark, tables(leads=leads, deals=deals)
    )
    assert_result_rows(
        quality_df,
        "mes leads pct_fuera_zona pct_repetidos pct_con_precio",
        ("2026-12", 4, 25.0, 25.0, 50.0),
    )


def test_one_day_of_unpriced_leads_triggers_alert_for_next_seven_days(spark, tables):
    leads = [
        lead(0, "2026-11-25", "FB_a"),
        *(lead(nid, december(10), "FB_a") for nid in range(1, 51)),
    ]
    backtest_df = REPORTS["alert_backtest"](
        spark, tables(leads=leads, deals=[{"nid": 0, "ask_price": 1.0}])
    )
    columns = "tipo primer_dia ultimo_dia dias_activa episodios leads pct"
    assert_result_rows(
        backtest_df, columns, ("canal", december(11), december(17), 7, 1, 50, 100.0)
    )


def test_web_extract_counts_prices_per_deal_and_distinct_leads(spark, tables):
    leads = [
        lead(1, tag="FB_a", fecha_primer_asignacion=december(11)),
        lead(2, tag="FB_a"),
        lead(3, tag="FB_a"),
    ]
    deals = [{"nid": 2, "ask_price": 1.0}, {"nid": 3, "ask_price": 1.0}, {"nid": 3}]
    data_dir = tables(
        leads=[*leads, lead(4, tag="FB_a", fuente_id=rules.LEAD_FORMS)], deals=deals
    )
    columns = "total_leads leads_with_price leads_without_price pct_without_price sin_precio_asignados"
    assert_result_rows(
        REPORTS["missing_price_web"](spark, data_dir), columns, (3, 2, 2, 66.67, 1)
    )


def test_sub_source_cost_per_lead_is_total_spend_over_total_leads(spark, tables):
    data_dir = tables(
        leads=[lead(nid, tag=tag) for nid, tag in enumerate("abbb")],
        ad_spend=[spend_row(december(10), campaign, 30.0) for campaign in "ab"],
        campaign_dict=[
            dictionary_row(tag, mkt_platform="Google", mkt_channel_medium="WEB Paid")
            for tag in "ab"
        ],
    )
    assert_result_rows(
        REPORTS["source_breakdown"](spark, data_dir),
        "nivel cmp cre cp_lead",
        *[
            ("subfuente", None, 4, 15.0),
            ("campana", "a", 1, 30.0),
            ("campana", "b", 3, 10.0),
        ],
    )
