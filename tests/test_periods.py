"""Tests for ``Period`` date ranges."""

from datetime import date

import pytest

from funnelworks.periods import Period


def test_trailing_period_excludes_today():
    assert Period.trailing(7, date(2026, 12, 28)) == Period.parse(
        "2026-12-21..2026-12-27"
    )


def test_month_period_includes_leap_day():
    assert len(Period.month(2024, 2).days()) == 29


def test_period_is_empty_when_end_precedes_start():
    assert Period.parse("2026-01-02..2026-01-01").days() == []


def test_overlap_handles_open_ended_periods():
    assert Period.parse("2026-01-05..").overlap(
        Period.parse("..2026-01-09")
    ) == Period.parse("2026-01-05..2026-01-09")


def test_days_raises_for_open_ended_period():
    with pytest.raises(ValueError, match="first and a last day"):
        Period.parse("2026-01-05..").days()


def test_contains_includes_entire_end_date(frame):
    timestamps_df = frame(
        "at timestamp_ntz",
        ("2026-01-01",),
        ("2026-01-01 23:59:59.999999",),
        ("2026-01-02",),
        (None,),
    )
    assert timestamps_df.where(Period.parse("..2026-01-01").contains("at")).count() == 2
