"""Tests for the daily experiment readout, using hand-written rows."""

from datetime import date

import pytest

from funnelworks import rules
from funnelworks.errors import PublishRefused
from funnelworks.jobs.series import experiment_daily_refresh
from funnelworks.sinks.snapshots import SnapshotTable
from funnelworks.storage import Location
from tests.compare import assert_same_rows
from tests.tables import lead

ARMS = {"A": "campaign_a", "B": "campaign_b"}


def test_readout_before_start_contains_only_yesterday_with_zeros(spark, tables):
    data_dir = tables(
        leads=[lead(1, "2026-11-19", "campaign_a")],
        ad_spend=[
            {"fecha": "2026-11-19", "campana_original": "campaign_a", "spend": 9.0}
        ],
    )
    readout_df = experiment_daily_refresh(
        spark, data_dir, arms=ARMS, today=date(2026, 11, 20)
    )
    assert_same_rows(
        readout_df.collect(),
        [(date(2026, 11, 19), *arm, *[0.0] * 3, *[0] * 10) for arm in ARMS.items()],
    )


def test_empty_readout_does_not_overwrite_previous_snapshot(spark, tables, output):
    data_dir = tables()
    experiment_daily_refresh(spark, data_dir, output, arms=ARMS)
    with pytest.raises(PublishRefused):
        experiment_daily_refresh(spark, data_dir, output, arms={})
    assert SnapshotTable(Location(spark, output) / "report").read().count() == 2 * 27
