"""Test that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from funnelworks.definitions import get_definition
from funnelworks.storage import Location
from funnelworks.streaming import alerts, funnel, runner, spend
from tests.compare import assert_matches_sql
from tests.measure import rows_moved
from tests.tables import dictionary_row, append_to_tables, lead, page
from tests.untidy import DirtyDataGenerator


def make_fail_once_runner(fail_after_write: bool):
    """Return a stream runner that fails on its first micro-batch, either before or after the write."""

    def run_stream(stream_df, output, handle_batch):
        def fail_batch(batch_df, batch):
            if fail_after_write:
                handle_batch(batch_df, batch)
            raise RuntimeError("stopped for the test")

        runner.drain(stream_df, output, fail_batch)

    return run_stream


@pytest.mark.parametrize(
    ("module", "name", "source"),
    [
        (funnel, "stream_daily_funnel", "leads"),
        (funnel, "stream_lead_status", "stage_log"),
        (spend, "stream_spend_restatements", "api_pages"),
        (alerts, "stream_alert_transitions", "leads"),
    ],
)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, tables, output, monkeypatch, module, name, source
):
    stream = getattr(module, name)
    raw_tables = DirtyDataGenerator(seed=2).tables()
    shuffled_rows = random.Random(4).sample(raw_tables[source], len(raw_tables[source]))
    data_dir = tables(**raw_tables | {source: shuffled_rows[0::3]})
    stream(spark, data_dir, output)
    append_to_tables(data_dir, **{source: shuffled_rows[1::3]})
    append_to_tables(data_dir, **{source: shuffled_rows[2::3]})
    for fail_after_write in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(module, "drain", make_fail_once_runner(fail_after_write))
            stream(spark, data_dir, output, files_per_batch=1)
    result_df = stream(spark, data_dir, output, files_per_batch=1)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, get_definition(name), data_dir)


def test_failure_between_event_write_and_count_update_loses_no_data(
    spark, tables, output, monkeypatch
):
    def inject_failure(*_):
        raise RuntimeError("stopped for the test")

    data_dir = tables(leads=[lead(1), lead(11)])
    funnel.stream_daily_funnel(spark, data_dir, output, ids_per_bucket=10)
    append_to_tables(data_dir, leads=[lead(11), lead(12), lead(21)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(funnel, "_add_counts", inject_failure)
        funnel.stream_daily_funnel(spark, data_dir, output, ids_per_bucket=10)
    assert [
        row.creados
        for row in funnel.stream_daily_funnel(
            spark, data_dir, output, ids_per_bucket=10
        ).collect()
    ] == [4]
    assert len(list(Path(output, "events").glob("*/bucket=0"))) == 1


def test_reads_files_with_old_modification_times(spark, tables, output):
    data_dir = tables(
        stage_log=[{"nid": 1, "fecha": "2026-12-20", "valor": "Descartado"}]
    )
    funnel.stream_lead_status(spark, data_dir, output)
    append_to_tables(
        data_dir,
        stage_log=[{"nid": 1, "fecha": "2026-01-05", "valor": "Cierre - Comprado"}],
    )
    os.utime(max(Path(data_dir, "stage_log.parquet").iterdir()), (10**9, 10**9))
    status = funnel.stream_lead_status(spark, data_dir, output).first()
    assert (status.estado, status.dia_cierre) == ("Descartado", date(2026, 1, 5))


def test_failed_pages_are_quarantined_once_without_failing_stream(
    spark, tables, output
):
    failed_page = page(1, [], http_status=502, body=None)
    data_dir = tables(api_pages=[failed_page])
    assert spend.stream_spend_restatements(spark, data_dir, output).isEmpty()
    append_to_tables(
        data_dir, api_pages=[failed_page, page(2, [{"date": "2026-09-07", "spend": 3}])]
    )
    assert spend.stream_spend_restatements(spark, data_dir, output).first()[:3] == (
        "",
        date(2026, 9, 7),
        3.0,
    )
    assert [
        row.page_id
        for row in spend.failed_pages_table(Location(spark, output)).read().collect()
    ] == [1]


def test_alert_windows_slide_without_new_leads_and_late_leads_retract_alert(
    spark, tables, output
):
    def collect_alert_dates(day_of_month: int) -> list[date]:
        outbox_df = alerts.stream_alert_transitions(
            spark, data_dir, output, today=date(2026, 12, day_of_month)
        )
        return [row.dia for row in outbox_df.collect()]

    unpriced_leads = [lead(nid, "2026-12-10", "FB_a") for nid in range(1, 51)]
    data_dir = tables(
        leads=[lead(0, "2026-11-25", "FB_a"), *unpriced_leads],
        deals=[{"nid": 0, "ask_price": 1.0}],
    )
    assert collect_alert_dates(day_of_month=10) == []
    assert collect_alert_dates(day_of_month=13) == [date(2026, 12, 11)]
    append_to_tables(
        data_dir, leads=[lead(nid, "2026-11-25", "FB_a") for nid in range(100, 200)]
    )
    assert collect_alert_dates(day_of_month=13) == []


@pytest.mark.parametrize(
    "stream", [funnel.stream_daily_funnel, alerts.stream_alert_transitions]
)
def test_existing_tables_reject_new_checkpoint_instead_of_dropping_rows(
    spark, tables, tmp_path, output, stream
):
    data_dir = tables(leads=[lead(1, tag="FB_a")])
    stream(spark, data_dir, output)
    restored_dir = shutil.copytree(
        output, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoint")
    )
    append_to_tables(data_dir, leads=[lead(2, tag="FB_a")])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        stream(spark, data_dir, str(restored_dir))


def test_dictionary_update_reattributes_lead_without_double_counting(
    spark, tables, output
):
    data_dir = tables(leads=[lead(1, tag="new")])
    funnel.stream_daily_funnel(spark, data_dir, output)
    dictionary_rows = [
        dictionary_row(tag, "Search", mkt_platform="Google") for tag in ("new", "newer")
    ]
    append_to_tables(
        data_dir,
        campaign_dict=dictionary_rows,
        leads=[lead(1, tag="new"), lead(1, tag="newer")],
    )
    counts_df = funnel.stream_daily_funnel(spark, data_dir, output)
    assert counts_df.select("plataforma", "campana", "creados").collect() == [
        ("Google", "Search", 1)
    ]


@pytest.mark.parametrize(
    "stream", [funnel.stream_daily_funnel, alerts.stream_alert_transitions]
)
def test_small_batch_on_large_table_writes_few_rows(
    spark, tables, tmp_path, output, stream
):
    data_dir = tables(
        leads=[lead(nid, f"2026-12-{1 + nid % 20:02d}", "FB_a") for nid in range(5000)]
    )
    stream(spark, data_dir, output)
    append_to_tables(
        data_dir,
        leads=[
            lead(5000, tag="FB_a"),
            lead(7, "2026-12-08", "FB_a", fecha_a_pricing="2026-12-21"),
        ],
    )
    with rows_moved(spark, tmp_path / "log") as row_counts:
        stream(spark, data_dir, output)
    assert 0 < row_counts["written"] < 50


def test_newer_status_rewrites_one_bucket_and_stale_status_rewrites_none(
    spark, tables, tmp_path, output
):
    def status_row(nid: int, day: str) -> dict:
        return {"nid": nid, "fecha": day, "valor": "Descartado"}

    data_dir = tables(
        stage_log=[
            status_row(nid, "2026-06-01")
            for nid in range(0, 10 * funnel.IDS_PER_BUCKET, 32)
        ]
    )
    funnel.stream_lead_status(spark, data_dir, output)
    append_to_tables(
        data_dir,
        stage_log=[
            status_row(0, "2026-07-01"),
            status_row(5 * funnel.IDS_PER_BUCKET, "2026-05-01"),
        ],
    )
    with rows_moved(spark, tmp_path / "log") as row_counts:
        funnel.stream_lead_status(spark, data_dir, output)
    assert row_counts["written"] == funnel.IDS_PER_BUCKET // 32
