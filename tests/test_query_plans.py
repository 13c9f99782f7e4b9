"""Tests for the physical plan properties that the reports rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from funnelworks import rules, settings
from funnelworks.catalog import REPORTS
from tests.measure import rows_moved
from tests.tables import dictionary_row, lead

# Lazily evaluated reports. seller_identity_groups is excluded because it runs its iterations eagerly.
LAZY_REPORTS = [
    n
    for n, report in REPORTS.items()
    if ".plans." in report.__module__ and n != "seller_identity_groups"
]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan once the DataFrame has been collected."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("\n+- == Initial Plan ==")[0] or plan


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_reports_avoid_cartesian_joins_and_python_udfs(
    without_broadcast, untidy_dir, name
):
    plan = get_physical_plan(REPORTS[name](without_broadcast, untidy_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)


def test_dictionary_join_is_broadcast_when_small_and_salted_otherwise(
    spark, without_broadcast, untidy_dir
):
    tag_join_pattern = r"(\w+Join) \[[^\]]*campana_mercadeo"
    assert re.findall(
        tag_join_pattern, get_physical_plan(REPORTS["lead_sources"](spark, untidy_dir))
    ) == ["BroadcastHashJoin"]
    salted_plan = get_physical_plan(
        REPORTS["lead_sources"](without_broadcast, untidy_dir)
    )
    assert re.findall(tag_join_pattern, salted_plan) == ["SortMergeJoin"]
    assert "_slice" in salted_plan


def test_paid_media_daily_scans_each_large_table_once(spark, untidy_dir):
    plan = get_physical_plan(REPORTS["paid_media_daily"](spark, untidy_dir))
    columns_after_nid = re.findall(r"FileScan parquet \[nid#\d+L,(\w+)", plan)
    assert sorted(columns_after_nid) == [
        "dia",
        "fecha",
        "fecha_creacion",
        "utm_campaign",
    ]


@pytest.mark.parametrize("name", ["lead_milestones", "largest_regional_rows"])
def test_window_group_limit_is_applied_before_shuffle(spark, untidy_dir, name):
    plan = get_physical_plan(REPORTS[name](spark, untidy_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, untidy_dir):
    plan = get_physical_plan(REPORTS["spend_at_cutoffs"](spark, untidy_dir))
    assert "GreaterThanOrEqual(fecha,2026-09-01)" in plan
    assert "ReadSchema: struct<fecha:date,plataforma:string,spend:double>" in plan
    assert "correo" not in get_physical_plan(REPORTS["lead_sources"](spark, untidy_dir))


@pytest.mark.parametrize(
    "name", ["ad_recent_vs_baseline", "ad_alerts", "alert_backtest", "alert_digest"]
)
def test_ad_and_channel_totals_share_one_deals_scan(
    without_broadcast, sample_dir, name
):
    report_df = REPORTS[name](without_broadcast, sample_dir)
    report_df.collect()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[nid#\d+L,ask_price", get_physical_plan(report_df)
            )
        )
        == 1
    )


NUM_ROWS = 6000


def make_skewed_leads() -> list[dict]:
    """Build leads where a third share the placeholder phone and one tag, and 1% are in the experiment."""
    arm = settings.EXPERIMENT.arms["DP"]
    tags = [
        arm if nid % 100 == 1 else f"tag{nid % 3 and nid % 7}"
        for nid in range(NUM_ROWS)
    ]
    phones = [
        str(nid // 2) if nid % 3 else rules.PLACEHOLDER_PHONE for nid in range(NUM_ROWS)
    ]
    return [
        lead(nid, f"2026-12-{1 + nid % 20:02d}", tags[nid], telefono=phones[nid])
        for nid in range(NUM_ROWS)
    ]


def make_skewed_regional_rows() -> list[dict]:
    """Build regional spend rows where a third share one campaign and date."""
    base_row = {
        "pais": "Mexico",
        "fecha": "2026-08-03",
        "plataforma": "Google",
        "spend": 1.0,
    }
    return [
        base_row
        | {"campana_original": str(n % 3 and n % 50), "fuente": n % 7 and "geo" or None}
        for n in range(NUM_ROWS)
    ]


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("paid_media_cohort", 1),
        ("paid_media_daily", 1),
        ("repeat_leads", 1),
        ("lead_quality_by_channel", 2),
        ("largest_duplicate_evidence", 2),
        ("regional_row_details", 2),
    ],
)
def test_hot_key_detection_does_not_rescan_large_tables(
    without_broadcast, tables, tmp_path, name, scans
):
    data_dir = tables(
        leads=make_skewed_leads(),
        regional_spend=make_skewed_regional_rows(),
        campaign_dict=[dictionary_row("tag0")],
    )
    with rows_moved(without_broadcast, tmp_path / "log") as row_counts:
        assert REPORTS[name](without_broadcast, data_dir).collect()
    assert NUM_ROWS <= row_counts["read"] < (scans + 0.25) * NUM_ROWS


@pytest.mark.parametrize(
    ("name", "shuffles"), [("repeat_leads", 3), ("lead_quality_by_channel", 4)]
)
def test_non_skewed_phones_avoid_extra_join_shuffle(
    without_broadcast, tables, tmp_path, name, shuffles
):
    leads = [
        lead(nid, f"2026-12-{1 + nid % 20:02d}", telefono=str(max(nid, 1)))
        for nid in range(5 * NUM_ROWS)
    ]
    with rows_moved(without_broadcast, tmp_path / "log") as row_counts:
        assert REPORTS[name](without_broadcast, tables(leads=leads)).collect()
    assert row_counts["shuffled"] < shuffles * len(leads)
