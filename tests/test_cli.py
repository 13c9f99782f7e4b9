"""Tests for the command-line interface."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from funnelworks import rules
from funnelworks.catalog import REPORTS
from funnelworks.cli import build_parser, main
from funnelworks.periods import Period
from funnelworks.sinks.snapshots import SnapshotTable
from funnelworks.storage import Location
from tests.tables import lead

TODAY = date(2027, 3, 1)


def test_help_and_readme_list_every_report():
    help_text = build_parser(TODAY).format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in REPORTS
        if name not in help_text or f"| `{name}` |" not in readme
    ] == []


@pytest.mark.parametrize(
    ("arguments", "option", "value"),
    [
        (["source_freshness"], "today", TODAY),
        (["daily_alert_run", "--force"], "force", True),
        (
            ["channel_benchmark", "--period", "2026-02-01.."],
            "period",
            Period(date(2026, 2, 1)),
        ),
        (["quality_dashboard_cards", "--channels"], "channels", []),
        (["excluded_test_leads", "--test-ids", "1", "2"], "test_ids", [1, 2]),
        (
            ["reconcile_three_way", "--cutoffs", '{"Bing": "2026-09-01"}'],
            "cutoffs",
            {"Bing": date(2026, 9, 1)},
        ),
        (
            ["ad_alerts", "--limits", '{"ad_min_leads": 3}'],
            "limits",
            rules.AlertThresholds(ad_min_leads=3),
        ),
    ],
)
def test_options_are_parsed_to_report_parameter_types(arguments, option, value):
    assert (
        getattr(
            build_parser(TODAY).parse_args([*arguments, "--data-dir", "raw"]), option
        )
        == value
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["ad_alerts", "--limits", '{"typo": 3}'],
        ["segment_kpis", "--grain", "week"],
        ["channel_benchmark", "--period", "2026-01-01"],
    ],
)
def test_malformed_option_exits_with_usage_error(arguments):
    with pytest.raises(SystemExit):
        build_parser(TODAY).parse_args([*arguments, "--data-dir", "raw"])


def test_report_is_printed_or_published(spark, tables, output, capsys):
    command = ["dedupe_leads", "--data-dir", tables(leads=[lead(4242)] * 2)]
    assert main(command) == 0
    assert "4242" in capsys.readouterr().out
    assert main([*command, "--output-dir", output, "--format", "json"]) == 0
    assert SnapshotTable(Location(spark, output) / "report").read().first().copias == 2


def test_failed_validation_prints_error_and_returns_nonzero(
    spark, tables, output, capsys
):
    assert (
        main(
            ["paid_media_daily_refresh", "--data-dir", tables(), "--output-dir", output]
        )
        == 1
    )
    assert "0 keyed rows" in capsys.readouterr().err
