"""Campaign classification and platform name normalization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks import rules
from funnelworks.functions.expressions import (
    Expr,
    any_of,
    as_column,
    case_when,
    map_labels,
)
from funnelworks.functions.text import first_non_empty


def classify_channel(
    campaign: Expr, channel_rules: Sequence[rules.ChannelRule] = rules.CHANNEL_RULES
) -> Column:
    """Return a campaign's channel under either naming scheme, ignoring case."""
    name = F.lower(as_column(campaign))
    cases = (
        (
            any_of(
                [*map(name.startswith, rule.prefixes), *map(name.contains, rule.tokens)]
            ),
            rule.channel,
        )
        for rule in channel_rules
    )
    return case_when(cases, rules.OTHER)


def classify_channel_legacy(
    campaign: Expr, patterns: Mapping[str, str] = rules.LEGACY_CHANNEL_BY_PATTERN
) -> Column:
    """Return a campaign's channel using the legacy case-sensitive patterns that the alerts were tuned on."""
    name = as_column(campaign)
    return case_when(
        ((name.like(pattern), channel) for pattern, channel in patterns.items()),
        rules.OTHER,
    )


def classify_form_source(campaign: Expr) -> Column:
    """Classify where the seller submitted the form: ``LeadForm`` on the social network, otherwise ``Web``."""
    return F.when(
        as_column(campaign).like(rules.LEGACY_LEAD_FORM_PATTERN), "LeadForm"
    ).otherwise("Web")


def normalize_platform(
    platform: Expr, spellings: Sequence[str] = rules.CANONICAL_PLATFORM_NAMES
) -> Column:
    """Return the canonical platform name, since the dictionary and the spend table use different casing."""
    canonical_names = {spelling.lower(): spelling for spelling in spellings}
    return map_labels(
        F.lower(as_column(platform)),
        canonical_names,
        first_non_empty(platform, default=rules.NO_PLATFORM),
    )
