"""Tests for lead deduplication, with and without a hot key."""

import pytest

from funnelworks.catalog import REPORTS
from tests.compare import assert_same_rows
from tests.measure import rows_moved
from tests.tables import lead


@pytest.mark.parametrize("copies", [1, 500])
def test_version_count_is_independent_of_duplicate_count(
    without_broadcast, tables, copies
):
    versions = [
        lead(1, None, "A"),
        lead(1, tag=None),
        lead(1, tag="b"),
        lead(1, tag="B"),
        lead(1, tag="B "),
    ]
    other_leads = [
        lead(2, None),
        lead(2, None),
        lead(3, tag=""),
        lead(3),
        lead(4),
        lead(None),
        lead(None),
    ]
    deduped_df = REPORTS["dedupe_leads"](
        without_broadcast, tables(leads=versions * copies + other_leads)
    )
    assert deduped_df.dtypes[-2:] == [("copias", "bigint"), ("versiones", "bigint")]
    assert_same_rows(
        deduped_df.select("nid", "campana_mercadeo", "copias", "versiones").collect(),
        [(1, "B", 5 * copies, 5), (2, None, 2, 1), (3, "", 2, 2), (4, None, 1, 1)],
    )


@pytest.mark.parametrize("hot_copies", [0, 30_000])
def test_leads_are_shuffled_once_excluding_hot_key_duplicates(
    without_broadcast, tables, tmp_path, hot_copies
):
    n_leads = 30_000
    data_dir = tables(
        leads=[lead(nid) for nid in range(n_leads)] + [lead(0)] * hot_copies
    )
    with rows_moved(without_broadcast, tmp_path / "log") as row_counts:
        assert (
            len(REPORTS["dedupe_leads"](without_broadcast, data_dir).collect())
            == n_leads
        )
    assert row_counts["shuffled"] < 1.75 * n_leads
