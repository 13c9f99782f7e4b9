"""Tests for the scheduled jobs' outputs, publish validation and state across reruns."""

import json
from datetime import date
from pathlib import Path

import pytest

from funnelworks import settings
from funnelworks.definitions import get_definition
from funnelworks.errors import FeedError, PublishRefused
from funnelworks.jobs import paid_media, quality, series, spend
from funnelworks.periods import Period
from funnelworks.sinks import read_published
from funnelworks.sinks.snapshots import SnapshotTable
from funnelworks.storage import Journal, Location
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    sheet_cells,
    append_to_tables,
    lead,
    page,
    sheet,
    filler_dictionary_rows,
    target_tab,
)

EXCHANGE_RATE_CELLS = sheet_cells("TRM", [[], [None, None, None, "2026-09-01", "20"]])
WORKBOOK = (
    target_tab("MX Fuentes", 20) + target_tab("MX Inversion", 20) + EXCHANGE_RATE_CELLS
)
LEADS = [lead(1, "2026-12-11"), lead(2, "2026-12-10")]


@pytest.fixture
def published(spark, output):
    return lambda name: SnapshotTable(Location(spark, output) / name)


@pytest.fixture
def records(spark, output):
    return lambda name: Journal(Location(spark, output) / name).records()


def test_daily_refresh_validates_before_publishing_and_records_each_run(
    spark, tables, output, published, records
):
    def refresh(**overrides):
        data_dir = tables(
            **{
                "leads": LEADS,
                "campaign_dict": filler_dictionary_rows(),
                "plan_grid": WORKBOOK,
            }
            | overrides
        )
        return paid_media.paid_media_daily_refresh(spark, data_dir, output, min_rows=2)

    initial_rows = refresh().collect()
    expected_stats = {
        "filas": 2,
        "desde": "2026-12-10",
        "hasta": "2026-12-11",
        "filas_diccionario": 50,
        "aviso": None,
    }
    assert records("manifest")[0].items() > expected_stats.items()
    with pytest.raises(PublishRefused):
        refresh(
            leads=LEADS[:1],
            plan_grid=target_tab("MX Fuentes", 30) + target_tab("MX Inversion", 30),
        )
    with pytest.raises(FeedError):
        refresh(campaign_dict=filler_dictionary_rows(49))
    assert [failure["error"].split(":")[0] for failure in records("failures")] == [
        "PublishRefused",
        "FeedError",
    ]
    assert_same_rows(published("report").read().collect(), initial_rows)

    assert_same_rows(refresh(plan_grid=EXCHANGE_RATE_CELLS).collect(), initial_rows)
    assert "no tab MX Fuentes" in records("manifest")[1]["aviso"]
    assert (published("targets").read().count(), published("rates").read().count()) == (
        20,
        1,
    )
    assert len(list(Path(output, "targets").glob("copy-*"))) == 1


def test_cohort_feed_is_sorted_typed_and_republished_only_on_change(
    spark, tables, output, published, records
):
    data_dir = tables(
        leads=LEADS,
        ad_spend=[{"fecha": "2026-12-11", "plataforma": "Bing", "spend": 2.675}],
    )
    paid_media.paid_media_cohort_export(spark, data_dir, output)
    first_snapshot_path = published("report").current_path()
    part_files = sorted(Path(first_snapshot_path).glob("part-*"))
    feed = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert [(row["d"], row["fid"], row["pl"], row["spend"]) for row in feed] == [
        ("2026-12-10", 3, None, 0.0),
        ("2026-12-11", 0, "Bing", 2.68),
        ("2026-12-11", 3, None, 0.0),
    ]
    paid_media.paid_media_cohort_export(spark, data_dir, output)
    assert published("report").current_path() == first_snapshot_path
    append_to_tables(data_dir, leads=[lead(3)])
    paid_media.paid_media_cohort_export(spark, data_dir, output)
    runs = [
        (run["publicado"], run["filas"], run["filas_gasto"], run["filas_leads"])
        for run in records("manifest")
    ]
    assert runs == [(True, 3, 1, 2), (False, 3, 1, 2), (True, 3, 1, 2)]


def test_changed_row_is_reported_as_removed_and_added(spark, tables, output, published):
    def collect_changes():
        return (
            paid_media.cohort_report_changes(spark, data_dir, output)
            .select("cambio", "cre")
            .collect()
        )

    data_dir = tables(leads=LEADS)
    assert_same_rows(collect_changes(), [("added", 1)] * 2)
    append_to_tables(data_dir, leads=[lead(3)])
    assert_same_rows(collect_changes(), [("removed", 1), ("added", 2)])
    assert collect_changes() == []
    assert len(published("report").commits.records()) == 2


def test_invalid_spend_sheet_warns_without_failing(
    spark, tables, output, published, caplog
):
    body = "fecha,spend_mxn,tipo_cambio\n2026-09-07,-0.25,50\n2026-09-08,100,20\n2026-09-09,100,0"
    data_dir = tables(
        leads=LEADS,
        spend_sheets=[
            sheet(1, body, campana="good"),
            sheet(2, "<html>", campana="locked"),
        ],
    )
    report_df = paid_media.cohort_report_with_local_spend(spark, data_dir, output)
    assert_same_rows(
        report_df.select("tipo", "spend").collect(),
        [("lead", 0.0)] * 2 + [("sheet", 0.0), ("sheet", 5.0)],
    )
    assert_same_rows(
        published("sheets").read().collect(),
        [
            ("good", True, 2, date(2026, 9, 8), None),
            ("locked", False, 0, None, "pagina web"),
        ],
    )
    assert "1 of 2 spend sheets" in caplog.text


def test_cohort_report_succeeds_without_spend_sheets_table(spark, tmp_path):
    append_to_tables(str(tmp_path), leads=LEADS, ad_spend=[], campaign_dict=[])
    assert paid_media.cohort_report_with_local_spend(spark, str(tmp_path)).count() == 2


def test_empty_channel_series_is_rejected_and_failure_is_recorded(
    spark, tables, output, published, records
):
    data_dir = tables(leads=[lead(nid, tag="Radio_1") for nid in (1, 2)])
    result_df = series.channel_event_series_refresh(
        spark, data_dir, output, token="radio", test_ids=[2]
    )
    assert result_df.selectExpr("sum(registros)").first()[0] == 1
    with pytest.raises(PublishRefused):
        series.channel_event_series_refresh(
            spark, data_dir, output, today=date(2026, 9, 6)
        )
    assert published("report").read().count() == 113
    assert [failure["trabajo"] for failure in records("failures")] == [
        "channel_event_series_refresh"
    ]


@pytest.mark.parametrize(
    ("selection", "leads"),
    [
        ({"source": "LeadForm"}, {"Meta": 1}),
        ({"period": Period.parse("2026-12-11..2026-12-11")}, {"Google Search": 1}),
        ({"channels": []}, {}),
    ],
)
def test_dashboard_cards_apply_filters(spark, tables, selection, leads):
    data_dir = tables(
        leads=[
            lead(1, tag="FB_a"),
            lead(2, tag="FB_LeadAds"),
            lead(3, "2026-12-11", "g_sem"),
        ]
    )
    cards_df = quality.quality_dashboard_cards(spark, data_dir, **selection)
    assert dict(cards_df.select("canal", "total_leads").collect()) == leads


def test_spend_refresh_preserves_manual_exchange_rates_and_rejects_empty_feed(
    spark, tables, output, published
):
    api_record = {"name": settings.CHANNEL_CAMPAIGN, "date": "2026-09-07"}
    previous_csv = "fecha,spend_mxn,tipo_cambio\n7/9/2026,1,17\n7/9/2026,1,18\n7/9/2026,1,\n8/9/2026,1,19"
    data_dir = tables(
        api_pages=[
            page(2, [api_record | {"spend": 99}], fetched_at="2026-09-08"),
            page(
                1,
                [
                    api_record | {"spend": 10},
                    {"date": "2026-09-07", "spend": 1},
                    {"date": "2026-09-09"},
                ],
            ),
        ],
        spend_sheets=[sheet(1, previous_csv)],
    )
    expected = [
        (date(2026, 9, 7), 11.0, 0.0, 0.0, 0, 18.0),
        (date(2026, 9, 9), 0.0, 0.0, 0.0, 0, None),
    ]
    assert_same_rows(
        spend.channel_spend_refresh(spark, data_dir, output).collect(), expected
    )
    with pytest.raises(PublishRefused):
        spend.channel_spend_refresh(
            spark, tables(api_pages=[page(1, [api_record | {"name": "other"}])]), output
        )
    assert_same_rows(published("sheet").read().collect(), expected)


def test_connector_merge_replaces_restated_days_and_is_idempotent(
    spark, tables, output, published
):
    def run_merge():
        return (
            spend.connector_spend_merge(spark, data_dir, output)
            .select("plataforma", "spend")
            .collect()
        )

    existing = {
        "fecha": "2026-09-10",
        "plataforma": "Chatbot",
        "campana_original": "a",
        "spend": 1.0,
    }
    api_record = {"name": "a", "date": "2026-09-10"}
    data_dir = tables(
        ad_spend=[
            existing,
            existing,
            existing | {"plataforma": "Bing"},
            existing | {"fecha": "2026-10-10"},
            {},
        ],
        api_pages=[
            page(1, [api_record | {"spend": 100}, api_record | {"date": "2026-10-10"}])
        ],
        plan_grid=EXCHANGE_RATE_CELLS,
    )
    unchanged_rows = [("Bing", 1.0), ("Chatbot", 1.0), (None, None)]
    assert_same_rows(run_merge(), [("Chatbot", 5.0), *unchanged_rows])
    assert_same_rows(run_merge(), [("Chatbot", 5.0), *unchanged_rows])
    append_to_tables(data_dir, api_pages=[page(2, [api_record | {"spend": 40}])])
    assert_same_rows(run_merge(), [("Chatbot", 2.0), *unchanged_rows])
    assert [row.fecha for row in published("unrated").read().collect()] == [
        date(2026, 10, 10)
    ]


def test_manual_spend_upsert_is_order_independent_and_idempotent(
    spark, untidy_dir, output, published
):
    for load_period in ("2026-11-04..2026-11-05", "2026-11-06..", "..2026-11-04"):
        result_df = spend.manual_spend_upsert(
            spark, untidy_dir, output, loaded=Period.parse(load_period)
        )
    assert_matches_sql(result_df, get_definition("manual_spend_upsert"), untidy_dir)
    rejected_df = read_published(spark, f"{output}/rejected")
    assert {row.motivo for row in rejected_df.collect()} == {
        "sin llave",
        "en conflicto",
    }


def test_rejected_rows_accumulate_and_unchanged_rerun_writes_nothing(
    spark, tables, output
):
    base_row = {"fecha": "2026-12-01", "campana_original": "a", "spend": 1.0}
    rows = [base_row | {"cargado_en": day} for day in ("2026-12-02", "2026-12-03")]
    data_dir = tables(manual_loads=[*rows, *(row | {"fecha": None} for row in rows)])
    for day in (2, 3):
        spend.manual_spend_upsert(
            spark,
            data_dir,
            output,
            loaded=Period(date(2026, 12, day), date(2026, 12, day)),
        )
    paths_before = set(Path(output).rglob("*"))
    spend.manual_spend_upsert(spark, data_dir, output)
    assert set(Path(output).rglob("*")) == paths_before
    assert sorted(
        row.cargado_en.day
        for row in read_published(spark, f"{output}/rejected").collect()
    ) == [2, 3]
