"""Tests for raw API pages with invalid elements and JSON injection. The bodies are deliberately malformed."""

import json
from datetime import date

import pytest

from funnelworks.functions.amounts import parse_number, parse_typed_number
from funnelworks.jobs.feeds import parse_insight_records
from funnelworks.plans.feeds import decode_result_pages, failed_api_pages
from tests.compare import assert_same_rows
from tests.tables import page

DAY = date(2026, 1, 2)
VALID_ROW = {"f": [{"v": "2026-01-02"}, {"v": "1.5"}]}
FIELDS = [{"name": "date"}, {"name": "spend"}]


def decode_rows(spark, tables, rows, fields=FIELDS):
    body = json.dumps({"rows": rows, "schema": {"fields": fields}})
    data_dir = tables(api_pages=[page(1, [], endpoint="query_result", body=body)])
    return (
        decode_result_pages(spark, data_dir)
        .select("posicion", "fecha", "spend")
        .collect()
    )


@pytest.mark.parametrize("odd", [5, [], [VALID_ROW], "x", None, {}, {"f": 7}])
def test_malformed_row_is_nulled_in_place_without_dropping_page(spark, tables, odd):
    assert_same_rows(
        decode_rows(spark, tables, [VALID_ROW, odd, VALID_ROW]),
        [(1, DAY, 1.5), (2, None, None), (3, DAY, 1.5)],
    )


@pytest.mark.parametrize("odd", ["x", [], {"v": {"a": 1}}, {"v": "1e999"}])
def test_malformed_cell_is_nulled_without_affecting_others(spark, tables, odd):
    assert_same_rows(
        decode_rows(spark, tables, [{"f": [VALID_ROW["f"][0], odd]}, VALID_ROW]),
        [(1, DAY, None), (2, DAY, 1.5)],
    )


def test_malformed_schema_field_nulls_only_its_column(spark, tables):
    assert decode_rows(spark, tables, [VALID_ROW], fields=[3, FIELDS[1]]) == [
        (1, None, 1.5)
    ]


def test_rejects_body_that_escapes_json_wrapper(spark, tables):
    valid_body = '{"data": [{"spend": 1}]}'
    suffixes = [
        '],"x":[1',
        "]",
        "]}",
        ', {"_seal": "guess"}]',
        f'],"values":[{valid_body}',
        ", 1",
        " x",
        ',{"a":[1',
    ]
    bodies = [valid_body, *(valid_body + suffix for suffix in suffixes), "null", ""]
    data_dir = tables(
        api_pages=[page(page_id, [], body=body) for page_id, body in enumerate(bodies)]
    )
    assert [
        row.page_id for row in parse_insight_records(spark, data_dir).collect()
    ] == [0]
    assert sorted(
        row.page_id for row in failed_api_pages(spark, data_dir).collect()
    ) == list(range(1, len(bodies)))


def test_number_parsers_return_null_on_overflow(frame):
    df = frame("text string", ("1e999",), ("-1e999",), ("9" * 400,))
    assert set(
        df.select(parse_number("text"), parse_typed_number("text")).collect()
    ) == {(None, None)}
