"""Tests for reading the campaign dictionary, API pages, spreadsheets and the planning workbook."""

import json
import random
from collections import Counter
from datetime import date

import pytest

from funnelworks.errors import FeedError, PublishRefused
from funnelworks.jobs import feeds
from funnelworks.plans.feeds import decode_result_pages, first_valid_export
from funnelworks.sinks import read_published
from funnelworks.sinks.snapshots import SnapshotTable
from funnelworks.sources.csv_files import format_for_sheet, read_sheet_csv
from funnelworks.sources.dictionary import normalize_dictionary
from funnelworks.storage import Location
from tests.compare import assert_same_rows
from tests.tables import (
    dictionary_row,
    sheet_cells,
    page,
    sheet,
    filler_dictionary_rows,
    target_tab,
)

# The malformed pages, sheets and cells in this file are synthetic.


def test_dictionary_columns_resolve_to_first_matching_header(spark):
    headers = [
        " campana_mercadeo_original (utm.tag)",
        "mkt_campaign_name",
        "mkt_channel_big",
        "mkt_channel_medium",
    ]
    headers += ["mkt_platform `v2`", "mkt_platform", "mkt_media"]
    raw = spark.sql("SELECT 'tag', 'name', '', 'sub', 'first', 'second', 'Paid'").toDF(
        *headers
    )
    assert tuple(normalize_dictionary(raw).first()) == (
        "tag",
        "name",
        None,
        "sub",
        "first",
        "Paid",
    )
    with pytest.raises(FeedError, match="mkt_media"):
        normalize_dictionary(raw.drop("mkt_media"))


def test_dictionary_requires_fifty_keyed_rows(spark, tables):
    assert (
        feeds.load_campaign_dictionary(
            spark, tables(campaign_dict=filler_dictionary_rows(50))
        ).count()
        == 100
    )
    with pytest.raises(FeedError, match="49 keyed rows"):
        feeds.load_campaign_dictionary(
            spark,
            tables(campaign_dict=[*filler_dictionary_rows(49), dictionary_row("")]),
        )


def test_json_dictionary_matches_sheet_dictionary(spark, untidy_dir, tmp_path):
    rows = spark.read.parquet(f"{untidy_dir}/campaign_dict.parquet").collect()
    path = tmp_path / "dictionary.json"
    path.write_text(
        json.dumps(
            [
                dict(zip(["utm", "cmp", "big", "med", "pl", "media"], row))
                for row in rows
            ],
            indent=1,
        )
    )
    assert_same_rows(
        feeds.load_campaign_dictionary(
            spark, untidy_dir, json_path=str(path)
        ).collect(),
        feeds.load_campaign_dictionary(spark, untidy_dir).collect(),
    )


def test_uses_first_present_field_alias_even_if_null_and_quarantines_failed_pages(
    spark, tables, output
):
    records = [
        {
            "campaign.spend": None,
            "spend": 5,
            "campaign": {"name": "a"},
            "readable_time": "ayer",
            "day": "2026-09-07",
        },
        {
            "campaign": {"clicks": 1},
            "spend": "2.5",
            "campaign_spend": 9,
            "campaign_name": "",
            "date": 1788933600,
        },
    ]
    pages = [
        page(1, records),
        page(2, records, http_status=429),
        page(3, [], body='{"data": [{"spend": 1},'),
    ]
    parsed = feeds.parse_insight_records(spark, tables(api_pages=pages), output)
    assert_same_rows(
        parsed.select(
            "page_id", "posicion", "campana", "fecha", "spend_mxn", "clics"
        ).collect(),
        [
            (1, 1, "a", date(2026, 9, 7), 0.0, 0.0),
            (1, 2, None, date(2026, 9, 9), 2.5, 1.0),
        ],
    )
    failed = read_published(spark, f"{output}/failed_pages")
    assert_same_rows(
        failed.select("http_status", "body").collect(),
        [(p["http_status"], p["body"]) for p in pages[1:]],
    )


def test_page_parsing_matches_strict_json_parser(spark, tables, output):
    def corrupt_body(body: str) -> str:
        index = rng.randrange(len(body))
        return (
            body[:index]
            + rng.choice(["", *'{}[],:"\\x0 '])
            + body[index + rng.choice([0, 1, len(body)]) :]
        )

    rng = random.Random(1)
    payloads = (
        [{"name": "a", "campaign": {"clicks": 2}}, {"spend": None}],
        [{"spend": 1.5}, [1, {"a": 2}], 5],
    )
    bodies = [
        corrupt_body(json.dumps({"data": rng.choice(payloads), "has_more": False}))
        for _ in range(2000)
    ]
    expected, rejected_ids = Counter(), set()
    for page_id, body in enumerate(bodies):
        try:
            expected[page_id] = len(json.loads(body).get("data", ()))
        except (ValueError, AttributeError):
            rejected_ids.add(page_id)
    data = tables(
        api_pages=[page(page_id, [], body=body) for page_id, body in enumerate(bodies)]
    )
    assert (
        Counter(
            row.page_id
            for row in feeds.parse_insight_records(spark, data, output).collect()
        )
        == expected
    )
    assert {
        row.page_id for row in read_published(spark, f"{output}/failed_pages").collect()
    } == rejected_ids


def test_result_fields_resolve_by_name_with_optional_null_fill(spark, tables):
    fields = [{"name": "spend"}, {"name": "extra"}, {"name": "date"}]
    body = {
        "schema": {"fields": fields},
        "rows": [{"f": [{"v": "1.2E3"}, {"v": "x"}, {"v": "2026-09-07"}]}],
    }
    data = tables(
        api_pages=[page(7, [], endpoint="query_result", body=json.dumps(body))]
    )
    assert decode_result_pages(spark, data).first()[2:] == (
        date(2026, 9, 7),
        None,
        None,
        1200.0,
        None,
        None,
    )
    assert decode_result_pages(spark, data, fill_nulls=True).first()[3:] == (
        "",
        "",
        1200.0,
        0.0,
        0.0,
    )


def test_invalid_exports_are_reported_and_skipped(spark, tables, output):
    header = "Tipo_Cambio,notas,FECHA,spend_mxn"
    valid_csv = f'{header}\r\n\r\n"18,5","a, ""b"",c",7/9/2026,"1.293,71"\r\n'
    bodies = [
        None,
        " <html>",
        "fecha,spend_mxn\n2026-09-07,1",
        f"{header}\n1,,Total,2",
        valid_csv,
        valid_csv,
    ]
    data = tables(
        spend_sheets=[
            sheet(export_id, body, prioridad=export_id)
            for export_id, body in enumerate(bodies)
        ]
    )
    lines = feeds.read_spend_sheets(spark, data, output).drop("campana")
    assert_same_rows(
        lines.collect(),
        [(export_id, 3, date(2026, 9, 7), 1293.71, 18.5, 0, 0) for export_id in (4, 5)],
    )
    rejected = read_published(spark, f"{output}/refused").select("export_id", "motivo")
    assert dict(rejected.collect()) == {
        0: "sin cuerpo",
        1: "pagina web",
        2: "falta columna",
    }
    assert_same_rows(
        first_valid_export(spark, data)
        .select("export_id", "filas", "descartados")
        .collect(),
        [(4, 1, 4)],
    )


def test_sheet_csv_round_trip_preserves_rows(spark, frame, output):
    schema = "fecha date, anuncio string, n bigint, pct double"
    texts = ['a,"b"', " padded ", "two\nlines", "back\\", "piñata 🏠", "#1", None]
    df = frame(
        schema,
        *(("2026-09-07", text, 3, 1234.56) for text in texts),
        ("2026-12-01", "x", 0, None),
    )
    export = SnapshotTable(Location(spark, output), "csv")
    export.publish(format_for_sheet(df))
    assert '7/9/2026,#1,3,"1234,56"' in [
        line.value for line in spark.read.text(export.current_path()).collect()
    ]
    assert_same_rows(
        read_sheet_csv(spark, export.current_path(), schema).collect(), df.collect()
    )


def test_csv_columns_resolve_by_name_and_undated_rows_are_dropped(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "N ,extra, Fecha\r\n 4 ,x,7/9/2026\r\njunk,x,2026-09-08\r\n9,x,\r\n",
        encoding="utf-8-sig",
    )
    df = read_sheet_csv(spark, str(path), "fecha date, n bigint")
    assert_same_rows(df.collect(), [(date(2026, 9, 7), 4), (date(2026, 9, 8), 0)])
    with pytest.raises(FeedError, match="canal"):
        read_sheet_csv(spark, str(path), "fecha date, canal string")


def test_unknown_heading_ends_section_and_last_duplicate_is_kept(spark, tables, output):
    year_range = ["2026-01-01", None, "2026-12-31"]
    extra_rows = [
        ["Anuales"],
        [2026, None, *year_range, 1],
        [None, None, *year_range, 2.5],
        [None, None, *year_range, 0],
    ]
    extra_rows += [["Ciclos"], [None, None, *year_range, 9]]
    data = tables(
        plan_grid=target_tab("MX Fuentes", 20, extra_rows)
        + target_tab("MX Inversion", 1)
    )
    targets = feeds.plan_targets(spark, data, output).where("desde = '2026-01-01'")
    assert_same_rows(
        targets.select("tipo", "meta_asignados", "meta_inversion_mxn").collect(),
        [("anual", 3, None), ("semanal", 10, 10_000)],
    )
    written = spark.read.text(
        SnapshotTable(Location(spark, output) / "targets").current_path()
    )
    assert "anual,2026-01-01,2026-12-31,TOTAL,3," in [
        line.value for line in written.collect()
    ]


@pytest.mark.parametrize(
    ("second_tab", "error", "message"),
    [
        ([], FeedError, "no tab MX Inversion"),
        (
            sheet_cells("MX Inversion", [["TOTAL"], ["meta"]]),
            FeedError,
            "no target column",
        ),
        (target_tab("MX Inversion", 19), PublishRefused, "19 rows"),
    ],
)
def test_workbook_with_unexpected_layout_is_rejected(
    spark, tables, second_tab, error, message
):
    with pytest.raises(error, match=message):
        feeds.plan_targets(
            spark, tables(plan_grid=target_tab("MX Fuentes", 19) + second_tab)
        )
