"""Alert thresholds at their exact edges, and the daily job's state."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from funnelworks.jobs import alerts as alert_job
from funnelworks.operators import alerts, quality
from funnelworks.periods import DAY, Period
from funnelworks.rules import ALERT_THRESHOLDS
from funnelworks.storage import Journal, Location

MONDAY = date(2026, 12, 28)
EXTRACT_SCHEMA = """
    fecha date, canal string, fuente string, campana string, anuncio string,
    total_leads bigint, leads_with_price bigint, leads_without_price bigint
"""


def extract_row(day: date, channel: str, ad: str, leads: int, missing: int) -> tuple:
    return day, channel, "Web", "campaign", ad, leads, leads - missing, missing


def window_rows(
    channel: str, ad: str, recent: tuple[int, int], baseline: tuple[int, int]
) -> list[tuple]:
    """An ad's (leads, missing) on the oldest day of each of the two windows."""
    return [
        extract_row(MONDAY - 7 * DAY, channel, ad, *recent),
        extract_row(MONDAY - 28 * DAY, channel, ad, *baseline),
    ]


def get_alerted_channels(frame, rows: list[tuple], kind: str) -> set[str]:
    windows = alerts.build_ad_windows(
        frame(EXTRACT_SCHEMA, *rows), Period(MONDAY, MONDAY), ALERT_THRESHOLDS
    )
    return {
        alert.canal
        for alert in alerts.detect_active_alerts(windows, ALERT_THRESHOLDS).collect()
        if alert.tipo == kind
    }


def test_channel_thresholds(frame):
    cases = {
        "yes: 50 leads": ((50, 25), (100, 0)),
        "no: 49 leads": ((49, 25), (100, 0)),
        "yes: exactly five points": ((60, 23), (3, 1)),
        "no: just under five points": ((6000, 2299), (3, 1)),
        "no: high but steady": ((100, 90), (100, 90)),
        "no: empty baseline": ((100, 90), (0, 0)),
    }
    rows = [
        line
        for name, windows in cases.items()
        for line in window_rows(name, "ad", *windows)
    ]
    rows += [
        extract_row(MONDAY, "no: 49 leads", "ad", 9, 9),
        extract_row(MONDAY - 29 * DAY, "no: empty baseline", "ad", 9, 0),
    ]
    assert get_alerted_channels(frame, rows, "canal") == {
        name for name in cases if name.startswith("yes")
    }


def test_ad_thresholds(frame):
    # The ad's two windows, then those of the rest of its channel.
    cases = {
        "yes: 10 leads": ((10, 10), (0, 0), (90, 0), (100, 0)),
        "no: 9 leads": ((9, 9), (0, 0), (91, 0), (100, 0)),
        "yes: rate of 40": ((10, 4), (0, 0), (90, 0), (0, 0)),
        "no: rate of 39": ((100, 39), (0, 0), (900, 0), (100, 0)),
        "yes: 20 points over the channel": ((10, 5), (0, 0), (90, 0), (100, 30)),
        "no: 19 points over the channel": ((10, 5), (0, 0), (90, 0), (100, 31)),
        "yes: share of 5": ((10, 10), (0, 0), (190, 0), (100, 0)),
        "no: share under 5": ((10, 10), (0, 0), (191, 0), (100, 0)),
        "no: share of 90": ((90, 90), (0, 0), (10, 0), (100, 0)),
        "yes: new with 4 past leads": ((10, 10), (4, 0), (190, 190), (96, 0)),
        "no: settled with 5 past leads": ((10, 10), (5, 0), (190, 190), (95, 0)),
        "yes: gained 4 points of share": ((10, 10), (5, 0), (190, 190), (495, 0)),
        "yes: a tenth of the missing": ((10, 10), (5, 0), (190, 90), (95, 0)),
        "no: under a tenth of the missing": ((10, 10), (5, 0), (190, 91), (95, 0)),
    }
    rows = [
        line
        for name, windows in cases.items()
        for line in window_rows(name, "ad", *windows[:2])
        + window_rows(name, "(sin anuncio)", *windows[2:])
    ]
    assert get_alerted_channels(frame, rows, "anuncio") == {
        name for name in cases if name.startswith("yes")
    }


def test_a_spike_compares_the_last_two_observed_days(frame):
    rates = {
        "leap": (99, 25, 70),
        "from too high": (0, 26, 70),
        "not far enough": (0, 25, 69),
        "alone": (70,),
    }
    rows = [
        extract_row(MONDAY + 3 * step * DAY, name, "ad", 100, n)
        for name, ns in rates.items()
        for step, n in enumerate(ns)
    ]
    spikes = dict(
        quality.detect_rate_spikes(frame(EXTRACT_SCHEMA, *rows))
        .select("canal", "alerta")
        .collect()
    )
    assert spikes == {"leap": True, "from too high": False, "not far enough": False}


class TestDailyRun:
    """A steady channel has a bad day on two Saturdays; each alert lasts the seven days after it."""

    @pytest.fixture
    def run(self, spark, frame, output):
        bad = {date(2026, 12, 5), date(2026, 12, 19)}
        days = (MONDAY - timedelta(days=age) for age in range(1, 60))
        extract = frame(
            EXTRACT_SCHEMA,
            *(
                extract_row(day, "Meta", "ad", 100, 100 if day in bad else 0)
                for day in days
            )
        )

        def run_on(day: int, force: bool = False) -> list[bool]:
            today = date(2026, 12, day)
            active = alert_job.run_alerts(
                extract, Location(spark, output), today, ALERT_THRESHOLDS, force
            )
            return [alert.nueva for alert in active.collect()]

        return run_on

    @pytest.fixture
    def sent(self, spark, output):
        outbox = Journal(Location(spark, output) / "outbox")
        return lambda: [
            (int(notice["dia"][-2:]), notice["motivo"]) for notice in outbox.records()
        ]

    def test_an_alert_is_sent_when_new_on_mondays_and_when_it_returns(self, run, sent):
        assert [run(day) for day in (6, 7, 8, 15, 20)] == [
            [True],
            [False],
            [False],
            [],
            [True],
        ]
        assert sent() == [(6, "nuevas"), (7, "lunes"), (20, "nuevas")]

    def test_a_stale_extract_is_reported_without_any_alert(self, run, sent):
        assert run(28) == run(29) == []
        assert sent() == [(29, "desactualizado")]

    def test_a_forced_run_always_sends_and_saves_no_state(self, run, sent, output):
        assert [run(15, force=True), run(6, force=True)] == [[], [True]]
        assert sent() == [(15, None), (6, "nuevas")]
        assert not Path(output, "state").exists()

    def test_a_run_that_could_not_send_leaves_the_alert_new(
        self, run, sent, monkeypatch
    ):
        def fail(*_):
            raise OSError("outbox unreachable")

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(alert_job, "queue_notice", fail)
            run(6)
        assert run(6) == [True]
        assert sent() == [(6, "nuevas")]


def test_a_first_run_finds_every_alert_new_and_queues_one_notice(
    spark, sample_dir, output
):
    assert {
        alert.nueva
        for alert in alert_job.daily_alert_run(spark, sample_dir, output).collect()
    } == {True}
    assert [
        notice["dia"]
        for notice in Journal(Location(spark, output) / "outbox").records()
    ] == [str(MONDAY)]
