"""Tests for reconciliation and audit reports on a small regional table, with hand-computed expected results.

All figures are synthetic. In August the search campaign keeps its original row alongside its two area
rows and has its clicks copied to each, the social campaign has its USD spend mislabeled as MXN, and
the fee campaign has extra charges in the catch-all area.
"""

import json
from datetime import date

import pytest

from funnelworks.catalog import REPORTS
from funnelworks.sinks import read_published
from tests.compare import assert_same_rows
from tests.tables import create_tables, sheet_cells, page

AUG_3 = date(2026, 8, 3)
AUG_4 = date(2026, 8, 4)
AUG_5 = date(2026, 8, 5)
SEP_2 = date(2026, 9, 2)
PLATFORMS = {"search": "Google", "social": "Facebook", "fee": "Bing"}


def trusted_spend_row(day, campaign, spend, clicks):
    keys = {
        "fecha": day,
        "plataforma": PLATFORMS[campaign],
        "campana_original": campaign,
    }
    return keys | {
        "spend": spend,
        "clics": clicks,
        "impresiones": clicks and 10 * clicks,
    }


def regional(
    day, campaign, area, spend, clicks, dollars=None, country="Mexico", **overrides
):
    geography = {
        "pais": country,
        "area_metropolitana": area,
        "region": area,
        "fuente": area and "geo",
    }
    amounts = {
        "valor_original": dollars or spend,
        "moneda": "MXN" if dollars else "USD",
        "conversion_usd": spend,
    }
    converted = {
        "conversion_mxn": spend and 20 * spend,
        "conversion_cop": spend and 4000 * spend,
    }
    return (
        trusted_spend_row(day, campaign, spend, clicks)
        | geography
        | amounts
        | converted
        | overrides
    )


def control(platform, spend, clicks):
    return {
        "plataforma": platform,
        "mes": "2026-08",
        "spend_usd": spend,
        "clics": clicks,
        "impresiones": 10 * clicks,
    }


def result_page(*rows):
    fields = [
        {"name": name} for name in ("date", "plataforma", "campana_original", "spend")
    ]
    cells = [{"f": [{"v": str(value)} for value in row]} for row in rows]
    return page(
        1,
        [],
        endpoint="query_result",
        body=json.dumps({"schema": {"fields": fields}, "rows": cells}),
    )


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return create_tables(
        tmp_path_factory.mktemp("home"),
        ad_spend=[
            trusted_spend_row(AUG_3, "search", 100.0, 50.0),
            trusted_spend_row(AUG_3, "social", 200.0, 30.0),
            trusted_spend_row(AUG_4, "fee", 10.0, 4.0),
            trusted_spend_row(SEP_2, "social", 7.0, 1.0),
        ],
        regional_spend=[
            regional(AUG_3, "search", None, 100.0, 50.0),
            regional(AUG_3, "search", "north", 60.0, 50.0),
            regional(AUG_3, "search", "south", 40.0, 50.0),
            regional(AUG_3, "social", "north", 7.5, 20.0, dollars=150.0),
            regional(AUG_3, "social", "south", 2.5, 10.0, dollars=50.0),
            regional(AUG_4, "fee", "north", 10.0, 4.0),
            regional(AUG_4, "fee", "otros", 37.5, 0.0),
            regional(AUG_5, "fee", "otros", 25.0, None, conversion_mxn=None),
        ],
        platform_totals=[
            control("Google", 100.4, 50),
            control("Facebook", 200.0, 30),
            control("TikTok", 1.0, 1),
        ],
        plan_grid=sheet_cells(
            "TRM", [[None] * 5, [None, None, None, "2026-08-01", 18]]
        ),
    )


WORKED_EXAMPLES = {
    "reconcile_monthly": (
        "mes plataforma lado usd_actual usd_nueva dif tc",
        ("2026-08", "Google", "ambos", 100.0, 200.0, 1.0, 20.0),
        ("2026-08", "Facebook", "ambos", 200.0, 10.0, -0.95, 20.0),
        ("2026-08", "Bing", "ambos", 10.0, 72.5, 6.25, 13.1),
        ("2026-09", "Facebook", "actual", 7.0, None, None, None),
    ),
    "reconcile_three_way": (
        "mes plataforma act_spend cruda_spend corr_spend spend_duplicado cruda_clk corr_clk",
        ("2026-08", "Google", 100.0, 200.0, 100.0, 100.0, 150.0, 50.0),
        ("2026-08", "Facebook", 200.0, 10.0, 10.0, 0.0, 30.0, 30.0),
        ("2026-08", "Bing", 10.0, 72.5, 72.5, 0.0, 4.0, 4.0),
        ("2026-09", "Facebook", 7.0, None, None, None, None, None),
    ),
    "reconcile_repaired": (
        "mes plataforma usd_corregida dif mxn_corregida clk_corregida",
        ("2026-08", "Google", 100.0, 0.0, 2000.0, 50.0),
        ("2026-08", "Facebook", 10.0, -0.95, 200.0, 30.0),
        ("2026-08", "Bing", 72.5, 6.25, 950.0, 4.0),
        ("2026-09", "Facebook", None, None, None, None),
    ),
    "reconcile_campaigns": (
        "campana usd_actual usd_nueva filas_nueva regiones usd_mayor",
        ("search", 100.0, 200.0, 3, 2, 200.0),
        ("fee", 10.0, 72.5, 3, 2, 72.5),
    ),
    "campaign_drift": (
        "campana total_actual total_corregido dif meses",
        ("fee", 10.0, 72.5, 62.5, "08:63"),
    ),
    "acceptance_check": (
        "tabla plataforma mes estado",
        ("ad_spend", "Google", "2026-08", "ok"),
        ("ad_spend", "Facebook", "2026-08", "ok"),
        ("ad_spend", "Facebook", "2026-09", "sin control"),
        ("ad_spend", "Bing", "2026-08", "sin control"),
        ("ad_spend", "TikTok", "2026-08", "sin datos"),
        ("regional_spend", "Google", "2026-08", "falla"),
        ("regional_spend", "Facebook", "2026-08", "falla"),
        ("regional_spend", "Bing", "2026-08", "sin control"),
        ("regional_spend", "TikTok", "2026-08", "sin datos"),
    ),
    "repaired_acceptance_check": (
        "plataforma spend clics estado",
        ("Google", 100.0, 50.0, "ok"),
        ("Facebook", 200.0, 30.0, "ok"),
        ("Bing", 72.5, 4.0, "sin control"),
        ("TikTok", None, None, "sin datos"),
    ),
    "campaign_day_control": (
        "fecha campana_original control cruda corregida dif cruda_ok estado",
        (AUG_3, "search", 100.0, 200.0, 100.0, 0.0, False, "ok"),
        (AUG_3, "social", 200.0, 10.0, 200.0, 0.0, False, "ok"),
        (AUG_4, "fee", 10.0, 47.5, 47.5, 37.5, False, "falla"),
        (AUG_5, "fee", None, 25.0, 25.0, 25.0, False, "sin control"),
        (SEP_2, "social", 7.0, None, None, -7.0, False, "sin datos"),
    ),
    "catch_all_charges": (
        "campana_original dias control exceso dias_otros spend_otros dias_sin_gasto spend_sin_gasto cargo_unitario",
        ("fee", 2, 10.0, 62.5, 2, 62.5, 1, 25.0, 12.5),
    ),
    "copied_clicks_audit": (
        "fecha campana_original trato_clics cruda_clk corr_clk factor_clk",
        (AUG_3, "search", "copiado", 150.0, 50.0, 3.0),
        (AUG_3, "social", "repartido", 30.0, 30.0, 1.0),
        (AUG_4, "fee", "una fila", 4.0, 4.0, 1.0),
        (AUG_5, "fee", "sin valor", None, None, 1.0),
    ),
    "area_spend_report": (
        "plataforma area_metropolitana spend spend_mxn clics pct_spend cpc",
        ("Google", "north", 60.0, 1080.0, 30.0, 60.0, 2.0),
        ("Google", "south", 40.0, 720.0, 20.0, 40.0, 2.0),
        ("Facebook", "north", 150.0, 2700.0, 20.0, 75.0, 7.5),
        ("Facebook", "south", 50.0, 900.0, 10.0, 25.0, 5.0),
        ("Bing", "north", 10.0, 180.0, 16 / 19, 1000 / 72.5, 11.875),
        ("Bing", "otros", 62.5, 1125.0, 60 / 19, 6250 / 72.5, 62.5 * 19 / 60),
    ),
    "largest_duplicate_evidence": (
        "tipo campana_original area_metropolitana spend spend_duplicado clics",
        ("resumen", "search", None, 100.0, 100.0, 50.0),
        ("detalle", "search", None, 100.0, None, 50.0),
        ("detalle", "search", "north", 60.0, None, 50.0),
        ("detalle", "search", "south", 40.0, None, 50.0),
    ),
    "spend_coverage_profile": (
        "tabla plataforma filas desde hasta spend",
        ("actual", "Google", 1, AUG_3, AUG_3, 100.0),
        ("actual", "Facebook", 2, AUG_3, SEP_2, 207.0),
        ("actual", "Bing", 1, AUG_4, AUG_4, 10.0),
        ("nueva", "Google", 3, AUG_3, AUG_3, 200.0),
        ("nueva", "Facebook", 2, AUG_3, AUG_3, 10.0),
        ("nueva", "Bing", 3, AUG_4, AUG_5, 72.5),
    ),
    "region_dimension_profile": (
        "plataforma filas sin_region regiones areas fuentes",
        ("Google", 3, 1, 2, 2, "NULL,geo"),
        ("Facebook", 2, 0, 2, 2, "geo"),
        ("Bing", 3, 0, 2, 2, "geo"),
    ),
    "currency_audit": (
        "plataforma monedas orig_ne_spend tc_mxn_max tc_cop_prom orig_sobre_mxn",
        ("Google", "USD", 0, 20.0, 4000.0, 0.05),
        ("Facebook", "MXN", 2, 20.0, 4000.0, 1.0),
        ("Bing", "USD", 0, 20.0, 4000.0, 0.076),
    ),
    "null_amount_audit": (
        "plataforma filas mxn_null usd_sin_mxn desde",
        ("Google", 3, 0, 0.0, None),
        ("Facebook", 2, 0, 0.0, None),
        ("Bing", 3, 1, 25.0, AUG_5),
    ),
    "unallocated_by_day": ("plataforma fecha spend filas", ("Google", AUG_3, 100.0, 1)),
}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_report_matches_expected_rows(spark, home, name):
    columns, *expected = WORKED_EXAMPLES[name]
    assert_same_rows(
        REPORTS[name](spark, home).select(columns.split()).collect(), expected
    )


def test_repair_only_changes_platform_with_duplicated_spend(spark, home):
    impact = REPORTS["repair_impact"](spark, home, period=None).select(
        "plataforma", "cruda", "corregida", "originales"
    )
    expected = [
        ("Google", 200.0, 100.0, 1),
        ("Facebook", 10.0, 10.0, 0),
        ("Bing", 72.5, 72.5, 0),
    ]
    assert_same_rows(impact.collect(), expected)


def test_exceptions_only_include_differences_above_tolerance(spark, tables, output):
    data = tables(
        ad_spend=[
            trusted_spend_row(day, "search", 200.0, 1.0) for day in (AUG_3, AUG_4)
        ],
        regional_spend=[
            regional(AUG_3, "search", "north", 201.0, 1.0),
            regional(AUG_4, "search", None, 201.01, 1.0),
        ],
    )
    assert REPORTS["campaign_day_control"](spark, data, output).count() == 2
    assert read_published(spark, f"{output}/exceptions").select(
        "fecha", "estado"
    ).collect() == [(AUG_4, "falla")]


def test_clicks_audit_distinguishes_original_only_from_copied_metrics(spark, tables):
    rows = [
        regional(AUG_3, "social", None, 9.0, 8.0),
        regional(AUG_3, "social", "north", 9.0, 0.0, impresiones=80.0),
    ]
    audit = REPORTS["copied_clicks_audit"](spark, tables(regional_spend=rows)).first()
    assert (audit.trato_clics, audit.trato_impresiones) == ("solo original", "copiado")


def test_second_country_audit_detects_defects_and_publishes_profiles(
    spark, tables, output
):
    data = tables(
        api_pages=[
            result_page(
                (AUG_3, "Google", "search", 100), (SEP_2, "Google", "search", 30)
            )
        ],
        regional_spend=[
            regional(AUG_3, "search", None, 100.0, 1.0, country="Colombia"),
            regional(AUG_3, "search", "north", 100.0, 1.0, country="Colombia"),
            regional(SEP_2, "search", "north", 30.1, 1.0, country="Colombia"),
            regional(
                AUG_3, "social", "north", 0.05, 1.0, dollars=200.0, country="Colombia"
            ),
            regional(AUG_3, "fee", "north", None, 1.0, country="Colombia"),
            regional(AUG_3, "search", "north", 999.0, 1.0),
        ],
    )
    findings = REPORTS["second_country_audit"](spark, data, output)
    assert_same_rows(
        findings.select(
            "plataforma",
            "mes",
            "act_filas",
            "sobrantes",
            "vacio",
            "moneda_mal",
            "aceptado",
        ).collect(),
        [
            ("Google", "2026-08", 1, 1, False, False, False),
            ("Google", "2026-09", 1, 0, False, False, True),
            ("Facebook", "2026-08", 0, 0, False, True, False),
            ("Bing", "2026-08", 0, 0, True, False, False),
        ],
    )
    coverage, pivot, cutoffs = (
        read_published(spark, f"{output}/{n}")
        for n in ("coverage", "month_pivot", "cutoffs")
    )
    assert coverage.where("tabla = 'actual'").collect() == [
        ("actual", "Colombia", "Google", 2, AUG_3, SEP_2, 130.0)
    ]
    assert pivot.collect() == [("search", 0.0, 0.0, 0.0, 100.0, 30.0, AUG_3, SEP_2)]
    assert cutoffs.collect() == [("Google", 30.0, 30.0)]
