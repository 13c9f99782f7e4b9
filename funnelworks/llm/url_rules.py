"""URL allow and block rules by host and path, for rule lists of any size, using only built-in Spark functions.

Reversing the labels turns ``www.example.com`` into ``com.example.www.``, making a domain a prefix of
all its subdomains. One range join finds the rule domains that match each URL, and a second finds
the longest matching path prefix among each of those domains' rules.
"""

import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.functions.expressions import quote_identifier
from funnelworks.llm.range_join import join_matching_prefixes
from funnelworks.operators.joins import lookup_join
from funnelworks.operators.relational import aggregate, project
from funnelworks.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _domain_key_sql(host: str) -> str:
    return f"concat(array_join(reverse(split({host}, '[.]')), '.'), '.')"


def _path_key_sql(domain_key: str, path: str) -> str:
    """Build the path join key. Hosts never contain ``#``, so a domain's paths cannot collide with its subdomains."""
    return f"concat({domain_key}, '#', {path})"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``apply_url_rules`` from a short list of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where(
        f"verdict IN ('{ALLOW}', '{BLOCK}') AND host RLIKE '^[^/?#]+$'"
    )
    normalized = project(
        valid_rules, "verdict", host=_ascii_lower_sql("host"), path="coalesce(path, '')"
    )
    return project(
        aggregate(normalized, ["host", "path"], verdict="max(verdict)"),
        "*",
        domain=_domain_key_sql("host"),
    )


def _resolve_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct ``host`` and ``path`` that matches a rule."""
    with Scratch(urls.sparkSession, "url-rules") as scratch:
        rules = scratch.store(_deduplicate_rules(rules))
        # Include the path in the key to avoid skew: the URLs of a hot host spread over many ranges.
        by_host = project(
            urls.distinct(),
            key=_path_key_sql(_domain_key_sql("host"), "path"),
            probe="struct(host, path)",
        )
        domains = project(rules, key="domain", payload="domain").distinct()
        domain_matches = join_matching_prefixes(
            scratch.store(by_host), scratch.store(domains)
        )
        url_domains = domain_matches.selectExpr("probe", "explode(stack) AS domain")
        by_path = scratch.store(
            project(url_domains, "probe", key=_path_key_sql("domain", "probe.path"))
        )
        ranked_rule_sql = (
            "struct(length(host || path), length(host), host || path AS rule, verdict)"
        )
        paths = project(
            rules, key=_path_key_sql("domain", "path"), payload=ranked_rule_sql
        )
        path_matches = join_matching_prefixes(by_path, paths).where("size(stack) > 0")
        best_matches = aggregate(
            path_matches,
            ["probe.host", "probe.path"],
            best="max(element_at(stack, -1))",
        )
        return scratch.keep(
            best_matches.select("host", "path", "best.rule", "best.verdict")
        )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, the best matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule
    (``verdict``, ``host``, ``path``) matches its host and all subdomains by path prefix. Precedence goes to
    the longest matching rule, then the longer host, then block over allow. If no rule matches, ``rule`` is
    null and the verdict is ``default``. A null rule path matches every path; rules with an invalid
    host or verdict are ignored. URLs are never truncated, and duplicate rows are preserved.
    Existing columns with the same names are replaced. Empty input returns no rows.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        f"coalesce(regexp_extract(url, '{_HOST_AND_PATH_PATTERN}', {group}), '')"
        for group in (1, 2)
    )
    passthrough_columns = [
        quote_identifier(name)
        for name in pages.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    parsed = project(
        pages, row=F.struct(passthrough_columns), host=_ascii_lower_sql(host), path=path
    )
    joined = lookup_join(
        parsed,
        _resolve_matching_rules(parsed.select("host", "path"), rules),
        ["host", "path"],
    )
    return project(
        joined,
        "row.*",
        "host",
        "path",
        "rule",
        verdict=F.coalesce("verdict", F.lit(default)),
    )
