"""Tests for repair and reconciliation of the regional spend table."""

from datetime import date

import pytest

from funnelworks.jobs.reconciliation import rebuild_regional_spend
from funnelworks.periods import Period
from funnelworks.plans import audits, reconciliation
from funnelworks.sources.tables import scan_table
from tests.compare import assert_same_rows
from tests.tables import sheet_cells


def regional(
    campaign: str,
    area: str | None,
    spend: float | None,
    clicks: float | None,
    **overrides: object
) -> dict:
    """Build a regional spend row, which counts as allocated if it has an area."""
    return {
        "pais": "Mexico",
        "fecha": "2026-08-10",
        "plataforma": "Google",
        "campana_original": campaign,
        "area_metropolitana": area,
        "fuente": area and "WEB",
        "spend": spend,
        "valor_original": spend,
        "clics": clicks,
    } | overrides


DEFECTIVE_ROWS = [
    *(
        regional("copied", area, spend, 40)
        for area, spend in ((None, 100), ("n", 75), ("s", 25))
    ),
    *(
        regional("on original", area, 0, clicks)
        for area, clicks in ((None, 8), ("n", None), ("s", None))
    ),
    *(
        regional("split", area, 5, clicks, plataforma="Facebook")
        for area, clicks in (("n", 1), ("s", 2))
    ),
    regional("alone", None, 7, 3),
]


def test_repair_corrects_each_defect(spark, tables):
    repaired = audits.repair_allocated_spend(
        spark, tables(regional_spend=DEFECTIVE_ROWS)
    )
    assert_same_rows(
        repaired.select(
            "campana_original", "spend", "spend_duplicado", "clics"
        ).collect(),
        [
            ("copied", 100.0, 100.0, 40.0),
            ("on original", 0.0, 0.0, 8.0),
            ("split", 10.0, 0.0, 3.0),
            ("alone", 7.0, 0.0, 3.0),
        ],
    )


def test_rebuild_allocates_clicks_by_spend_or_evenly_when_spend_is_zero(spark, tables):
    rates = sheet_cells("TRM", [[], [None, None, None, "2026-08-01", "20"]])
    rebuilt = rebuild_regional_spend(
        spark, tables(regional_spend=DEFECTIVE_ROWS, plan_grid=rates)
    )
    assert_same_rows(
        rebuilt.select(
            "campana_original", "area_metropolitana", "spend_mxn", "clics"
        ).collect(),
        [
            ("copied", "n", 1500.0, 30.0),
            ("copied", "s", 500.0, 10.0),
            ("on original", "n", 0.0, 4.0),
            ("on original", "s", 0.0, 4.0),
            ("split", "n", 100.0, 1.0),
            ("split", "s", 100.0, 2.0),
            ("alone", None, 140.0, 3.0),
        ],
    )


def test_repaired_and_duplicated_spend_sum_to_raw_total(spark, untidy_dir):
    (raw_total,) = (
        scan_table(spark, untidy_dir, "regional_spend").selectExpr("sum(spend)").first()
    )
    repaired = audits.repair_allocated_spend(spark, untidy_dir)
    assert repaired.selectExpr("sum(spend) + sum(spend_duplicado)").first()[
        0
    ] == pytest.approx(raw_total)


def test_drift_thresholds_are_inclusive_and_configurable(spark, tables):
    daily_spend = {"2026-01-05": 20.0, "2026-02-05": 19.99, "2026-04-05": 36.51}
    data = tables(
        regional_spend=[
            regional("a", "n", spend, 0, fecha=day)
            for day, spend in daily_spend.items()
        ]
        + [regional("b", "n", 49.99, 0)],
        ad_spend=[
            {
                "fecha": "2026-03-05",
                "plataforma": "Google",
                "campana_original": "a",
                "spend": 26.5,
            }
        ],
    )
    drift = reconciliation.campaign_drift(spark, data)
    assert_same_rows(
        drift.select("campana", "dif", "meses").collect(),
        [("a", 50.0, "01:20 03:-27 04:37")],
    )
    assert (
        reconciliation.campaign_drift(spark, data, min_total=1, min_month=1).count()
        == 2
    )


def test_daily_reconciliation_filters_by_campaign(spark, tables):
    daily = reconciliation.reconcile_campaign_days(
        spark, tables(regional_spend=DEFECTIVE_ROWS), campaigns=["copied"]
    )
    assert_same_rows(
        daily.select("nueva", "spend_sin_fuente", "fuentes").collect(),
        [(200.0, 100.0, "NULL,WEB")],
    )


def test_original_row_is_flagged_only_when_allocated_rows_exist(spark, tables):
    details = audits.regional_row_details(
        spark, tables(regional_spend=DEFECTIVE_ROWS), campaigns=["copied", "alone"]
    )
    assert_same_rows(
        details.select("spend", "filas_repartidas", "es_original").collect(),
        [(100.0, 2, True), (75.0, 2, False), (25.0, 2, False), (7.0, 0, False)],
    )


def test_multi_year_pivot_includes_year_in_column_names(spark, tables):
    pivot = audits.campaign_month_pivot(
        spark, tables(), period=Period.parse("2025-12-15..2026-01-15")
    )
    assert pivot.columns == [
        "campana_original",
        "dic_2025",
        "ene_2026",
        "desde",
        "hasta",
    ]


def test_cutoffs_must_be_in_same_month(spark, tables):
    with pytest.raises(ValueError, match="same month"):
        audits.spend_at_cutoffs(
            spark, tables(), cutoffs=[date(2026, 8, 31), date(2026, 9, 1)]
        )
