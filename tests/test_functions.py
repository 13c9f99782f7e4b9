"""Edge case tests for column functions."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from funnelworks import rules
from funnelworks.functions import amounts, channels, dates, json_fields, text


@pytest.fixture
def check(frame):
    """Return a helper asserting that a single-column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, dtype: str = "string") -> None:
        df = frame(f"x {dtype}", *((value,) for value in cases))
        assert dict(df.select("x", column_fn("x")).collect()) == cases

    return assert_cases


def test_round_half_up_matches_decimal_arithmetic(check):
    rng = random.Random(7)
    decimals = [
        Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-3)
        for digits in (3, 6, 12)
        for _ in range(400)
    ]
    cases = {
        float(value): float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in decimals
    }
    check(
        lambda x: amounts.round_half_up(x, 2),
        cases | {1.005: 1.01, -2.675: -2.68, 1.004999: 1.0, None: None},
        "double",
    )


def test_half_ceiling_rounds_negative_halves_towards_zero(check):
    check(
        amounts.half_ceiling, {2.5: 3.0, -2.5: -2.0, -2.51: -3.0, 0.49: 0.0}, "double"
    )


def test_rounding_never_returns_negative_zero(check):
    check(lambda x: amounts.round_half_up(x).cast("string"), {-0.3: "0.0"}, "double")


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(frame, partitions):
    rng = random.Random(3)
    decimals = [
        Decimal(rng.randrange(-(10**9), 10**10)).scaleb(-6) for _ in range(3000)
    ]
    df = frame("x double", *((float(value),) for value in decimals)).repartition(
        partitions
    )
    assert df.select(amounts.exact_sum("x")).first()[0] == float(sum(decimals))


def test_exact_sum_preserves_precision_and_distinguishes_null_from_zero(frame):
    df = frame("fine double, none double", (1e-9, None), (2e-9, None))
    totals_df = df.select(
        amounts.exact_sum("fine"),
        amounts.exact_sum("none"),
        amounts.exact_sum("none", default=0),
    )
    assert tuple(totals_df.first()) == (pytest.approx(3e-9, abs=1e-20), None, 0.0)


def test_rate_exceeds_baseline_is_exact_and_does_not_overflow(frame):
    scale = 10**12
    rates_df = frame(
        "a bigint, n bigint, b bigint, m bigint",
        (23, 60, 1, 3),
        (23 * scale, 60 * scale, scale, 3 * scale),
        (23 * scale - 1, 60 * scale, scale, 3 * scale),
        (1, 20, 9, 0),
    )
    result_df = rates_df.select(
        amounts.rate_exceeds_baseline(("a", "n"), ("b", "m"), 5)
    )
    assert [row[0] for row in result_df.collect()] == [True, True, False, True]


def test_tolerance_bounds_are_inclusive(check):
    cases = {201.0: True, 199.0: True, 201.000001: False, None: False}
    check(lambda x: amounts.within_tolerance(x, "200", 0.005), cases, "double")


def test_parse_typed_number_uses_last_separator_as_decimal_mark(check):
    valid_cases = {
        "1293,71": 1293.71,
        "1.293,71": 1293.71,
        "1,293.71": 1293.71,
        "1.234.567": 1234.567,
        "-5": -5.0,
    }
    check(
        amounts.parse_typed_number,
        valid_cases | dict.fromkeys(["", "s/d", "1.", ",5", "1e3", "1..2", "+1", None]),
    )


def test_parse_number_is_stricter_than_cast(check):
    valid_cases = {"1.5E3": 1500.0, " 2 ": 2.0, "-.5": -0.5}
    check(
        amounts.parse_number,
        valid_cases | dict.fromkeys(["NaN", "Infinity", "12d", "0x1p3", "1,5", ""]),
    )


def test_parse_count_defaults_to_zero(check):
    check(
        amounts.parse_count, {"12": 12, "-1": -1, "1.5": 0, "9" * 25: 0, "": 0, None: 0}
    )


def test_sheet_dates_are_parsed_day_first(check):
    valid_cases = {
        "2026-09-07": date(2026, 9, 7),
        "7/9/2026": date(2026, 9, 7),
        "29/02/2024": date(2024, 2, 29),
    }
    check(
        dates.parse_sheet_day,
        valid_cases
        | dict.fromkeys(["29/2/2026", "9/13/2026", "2026-9-7", "0000-01-01", "2026"]),
    )


def test_parse_feed_date_applies_timezone_only_to_epoch_timestamps(check):
    valid_cases = {
        "2026-09-08T23:30:00-06:00": date(2026, 9, 8),
        "1788933599": date(2026, 9, 8),
        "1788933600": date(2026, 9, 9),
        "1788933599999": date(2026, 9, 8),
        "Sep 7, 2026": date(2026, 9, 7),
        "September 7, 2026": date(2026, 9, 7),
    }
    invalid_cases = dict.fromkeys(
        ["2026-02-30", "Sep 31, 2026", "178893360", "ayer", ""]
    )
    check(
        lambda x: dates.parse_feed_date(x, "America/Mexico_City"),
        valid_cases | invalid_cases,
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip, {"\N{NO-BREAK SPACE}\t a b\N{IDEOGRAPHIC SPACE}\n": "a b", "  ": ""}
    )


def test_parse_json_object_rejects_malformed_json(check):
    # These bodies are deliberately malformed, e.g. truncated or followed by trailing content.
    malformed = [
        '{"a": 1',
        '{"a": 1}<html>',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1}]}',
        "{'a': 1}",
        "",
        None,
    ]
    cases = {'{"a": 1}': True, ' {"a": [1]}\n': True} | dict.fromkeys(malformed, False)
    check(lambda x: json_fields.parse_json_object(x, "a: int").isNotNull(), cases)


def test_classify_channel_uses_first_case_insensitive_match(check):
    cases = {
        "FB_sem": "Meta",
        "FBx": "Otros",
        "x-TKA-gdg": "TikTok",
        "gpm_sem": "Google P Max",
        "semilla": "Google Search",
        "bingo": "Otros",
        None: "Otros",
    }
    check(channels.classify_channel, cases)


def test_classify_channel_legacy_is_case_sensitive_and_uses_wildcards(check):
    check(
        channels.classify_channel_legacy,
        {"FBx": "Meta", "FB": "Otros", "fb_a": "Otros", "bingo": "Google Search"},
    )


def test_classify_channel_accepts_custom_rules(check):
    custom_rules = [rules.ChannelRule("Radio 'FM'", ("%fm'",))]
    check(
        lambda x: channels.classify_channel(x, custom_rules),
        {"a%FM'": "Radio 'FM'", "afm'": "Otros"},
    )


def test_known_platform_names_are_normalized(check):
    cases = {
        "GOOGLE": "Google",
        "Chatbot": "ChatBot",
        "blog": "blog",
        "": "Sin plataforma",
        None: "Sin plataforma",
    }
    check(channels.normalize_platform, cases)
