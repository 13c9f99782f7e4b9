"""Tests for attribution and the two paid-media reports, using hand-written rows."""

from datetime import date

import pytest

from funnelworks.plans import attribution, channels, paid_media
from funnelworks.sources.tables import scan_table
from tests.compare import assert_same_rows
from tests.tables import dictionary_row, lead


def test_campaign_overrides_source_unless_tag_is_placeholder(spark, tables):
    data_dir = tables(
        leads=[
            lead(1, tag="forms"),
            lead(2, tag="xxxxx"),
            lead(3, tag=""),
            lead(4, tag="new"),
            lead(5, fuente_id=20),
        ],
        campaign_dict=[
            dictionary_row(
                "forms", "Forms 1", "Lead Forms", mkt_channel_medium="Lead Forms Paid"
            ),
            dictionary_row("forms", "Forms 2", "", mkt_channel_medium=None),
            dictionary_row("xxxxx", channel="Lead Forms"),
            dictionary_row("", "Keyless", "Lead Forms"),
        ],
    )
    assert_same_rows(
        attribution.lead_sources(spark, data_dir)
        .select("nid", "fid", "sub", "campana", "es_paid")
        .collect(),
        [
            (1, 47, "Lead Forms Paid", "Forms 1", True),
            (2, 3, "WEB Direct", "xxxxx", False),
            (3, 3, "WEB Direct", "(sin campaña)", False),
            (4, 3, "new", "(sin campaña)", False),
        ],
    )


def test_spend_is_segmented_by_token_then_dictionary_then_acquisition_then_name(
    spark, tables
):
    campaigns = {
        "a_Reinteresados": "Web",
        "listed_vld": "Web",
        "b_vld": "Web",
        "c_vld": "Otro",
        "d": None,
    }
    data_dir = tables(
        ad_spend=[
            {"campana_original": name, "canal_adquisicion": channel}
            for name, channel in campaigns.items()
        ],
        campaign_dict=[
            dictionary_row(None, "a_Reinteresados", "Brand"),
            dictionary_row(None, "listed_vld", "Brand"),
        ],
    )
    segments = dict(
        attribution.spend_segments(spark, data_dir)
        .select("campana", "segmento")
        .collect()
    )
    assert [segments[name] for name in campaigns] == [
        "Marketing Loop",
        "Brand",
        "WEB Paid",
        "Valuador Paid",
        "Otros",
    ]


def test_attribution_preserves_total_spend(spark, untidy_dir):
    raw_df = scan_table(spark, untidy_dir, "ad_spend")
    segmented_df = attribution.spend_segments(spark, untidy_dir)
    assert segmented_df.selectExpr("sum(spend)").first()[0] == pytest.approx(
        raw_df.selectExpr("sum(spend)").first()[0]
    )


def test_daily_report_counts_closing_of_older_lead_and_excludes_today(spark, tables):
    closing = {"nid": 1, "valor": "Cierre - Comprado"}
    data_dir = tables(
        leads=[
            lead(1, "2023-11-05", "tag"),
            lead(1, "2024-03-01", "other"),
            lead(2, "2026-12-28"),
            lead(None),
        ],
        stage_log=[
            closing | {"fecha": "2024-02-01 09:00"},
            closing | {"fecha": "2024-06-01"},
            closing,
        ],
        assignments=[{"nid": 1, "dia": "2024-01-10", "pais": "colombia"}],
        campaign_dict=[
            dictionary_row(
                "tag", "Name", mkt_channel_medium="WEB Paid", mkt_platform="google"
            )
        ],
        ad_spend=[
            {
                "fecha": "2024-02-01",
                "plataforma": "Google",
                "campana_original": "Name",
                "spend": 1.005,
            }
        ],
    )
    assert_same_rows(
        paid_media.paid_media_daily(spark, data_dir).collect(),
        [
            (
                date(2024, 2, 1),
                "WEB Paid",
                "WEB Paid",
                "Google",
                "Name",
                "Paid",
                0,
                0,
                0,
                0,
                1,
                1.01,
                0,
                0,
            )
        ],
    )


def test_lead_seen_on_two_days_counts_once_in_total(spark, tables):
    data_dir = tables(
        leads=[lead(1, "2026-08-24", "g"), lead(1, "2026-08-25", "g")],
        campaign_dict=[dictionary_row("g", mkt_platform="Google")],
    )
    assert [
        row.registros for row in paid_media.platform_cohort(spark, data_dir).collect()
    ] == [1, 1, 1]
    assert_same_rows(
        paid_media.platform_cohort(spark, data_dir, platform="Bing").collect(),
        [("total", None, 0, 0, 0)],
    )


@pytest.mark.parametrize(("dedupe", "qualified"), [(False, 6), (True, 1)])
def test_assignment_join_fans_out_qualified_leads_unless_deduplicated(
    spark, tables, dedupe, qualified
):
    duplicate_leads = [
        lead(1, tag="ChatBot_1", fecha_primer_calificacion="2026-12-11")
    ] * 2
    data_dir = tables(leads=duplicate_leads, assignments=[{"nid": 1}] * 3)
    series_df = channels.channel_cohort_series(spark, data_dir, dedupe=dedupe)
    assert_same_rows(
        series_df.where("registros > 0").collect(),
        [(date(2026, 12, 10), 1, qualified, 1, 0, 0)],
    )


def test_totals_match_filtered_cohort_at_every_grain(spark, untidy_dir):
    filters = {"sources": [3], "platforms": ["Google"], "start": date(2026, 9, 1)}
    cohort_df = paid_media.paid_media_cohort(spark, untidy_dir).where(
        "fid = 3 AND pl = 'Google' AND d >= '2026-09-01'"
    )
    (clicks,) = cohort_df.selectExpr("sum(clk)").first()
    clicks_by_grain = (
        paid_media.period_kpis(spark, untidy_dir, **filters)
        .groupBy("grano")
        .sum("clk")
        .collect()
    )
    assert clicks > 0
    assert dict(clicks_by_grain) == dict.fromkeys(
        ["dia", "semana", "mes", "trimestre", "anio"], clicks
    )
