"""Tests that each report matches its SQL definition on sample, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelworks.catalog import REPORTS
from funnelworks.definitions import list_definitions, get_definition
from funnelworks.errors import FeedError, PublishRefused
from tests.compare import assert_matches_sql
from tests.tables import create_tables

DEFINED_REPORTS = [name for name in REPORTS if name in list_definitions()]
REPORTS_REJECTING_EMPTY_TABLES = {
    "paid_media_daily_refresh",
    "load_campaign_dictionary",
    "channel_spend_refresh",
    "plan_targets",
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, without_broadcast, sample_dir, untidy_dir, tmp_path_factory
):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    setups = {
        "sample": (spark, sample_dir),
        "untidy": (without_broadcast, untidy_dir),
        "empty": (spark, create_tables(tmp_path_factory.mktemp("empty"))),
    }

    def compare(name: str, data: str) -> None:
        session, data_dir = setups[data]
        assert_matches_sql(
            REPORTS[name](session, data_dir), get_definition(name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_REPORTS)
@pytest.mark.parametrize("data", ["sample", "untidy", "empty"])
def test_report_matches_sql_definition(comparisons, name, data):
    if data == "empty" and name in REPORTS_REJECTING_EMPTY_TABLES:
        assert isinstance(
            comparisons[name, data].exception(), FeedError | PublishRefused
        )
    else:
        comparisons[name, data].result()
