"""Data quality reports for the lead table: duplicate rows, test leads and returning sellers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelworks import rules
from funnelworks.operators.leads import summarize_exclusions, count_lead_versions
from funnelworks.operators.repeats import REPEAT_DAYS, find_repeats
from funnelworks.operators.sellers import estimate_reach, resolve_identities
from funnelworks.sources.tables import scan_table


def dedupe_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one full row per lead, with counts of its source rows and distinct versions."""
    return count_lead_versions(scan_table(spark, data_dir, "leads"))


def excluded_test_leads(
    spark: SparkSession, data_dir: str, *, test_ids: Sequence[int] = rules.TEST_LEAD_IDS
) -> DataFrame:
    """Report the test leads and organic referrals excluded from the channel series, with the exclusion reason."""
    return summarize_exclusions(scan_table(spark, data_dir, "leads"), test_ids)


def repeat_leads(
    spark: SparkSession, data_dir: str, *, days: int = REPEAT_DAYS
) -> DataFrame:
    """Return leads that share a phone number with another lead, from any source, in the preceding ``days`` days."""
    leads = scan_table(spark, data_dir, "leads")
    return find_repeats(leads, leads, days)


def approx_unique_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sellers each source reaches, per month and overall."""
    return estimate_reach(scan_table(spark, data_dir, "leads"))


def seller_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve seller identities by grouping leads linked transitively by phone number or email.

    Connected components are computed eagerly, using the session's shared scratch directory.
    """
    return resolve_identities(scan_table(spark, data_dir, "leads"))
