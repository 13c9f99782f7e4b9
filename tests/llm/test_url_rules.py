import random
import re

from funnelworks.llm.definitions import URL_VERDICTS_SQL
from funnelworks.llm.queries import URL_RULES, url_verdicts
from funnelworks.llm.range_join import join_matching_prefixes
from funnelworks.llm.url_rules import apply_url_rules, create_rule_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_matches_statement,
    collect,
    make_df,
    add_extra_columns,
)

RULES_SCHEMA = "verdict string, host string, path string"
COLUMNS = ("url", "host", "path", "rule", "verdict")


def create_pages_df(spark, urls):
    return add_extra_columns(
        make_df(spark, "page_id bigint, url string", [(None, url) for url in urls]),
        "HOST",
        "verdict",
    )


def test_prefix_join_finds_all_matches_across_range_boundaries(spark):
    rng, alphabet = random.Random(0), "ab\U0010ffff"
    keys, prefixes = (
        {"".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(n)}
        for n in (900, 200)
    )
    probes_df = make_df(spark, "key string, probe string", zip(keys, keys))
    matches = join_matching_prefixes(
        probes_df, make_df(spark, "key string, payload string", zip(prefixes, prefixes))
    ).collect()
    assert_same_rows(
        matches,
        [(key, sorted(filter(key.startswith, prefixes), key=len)) for key in keys],
    )


def test_known_urls_get_expected_verdicts(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "https://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com/en", "example.com", "/en", "com/", "allow"),
        ("https://example.com?to=/en/", "example.com", "", None, "allow"),
        ("https://example.com:8080/en/", "example.com:8080", "/en/", None, "allow"),
        ("x://É.net/es/\n://com/", "É.net", "/es/\n://com/", "net/es/", "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = apply_url_rules(
        create_pages_df(spark, [case[0] for case in cases]),
        create_rule_table(spark, URL_RULES),
    )
    assert_same_rows(collect(verdicts_df, *COLUMNS), cases)


def test_nested_rules_match_brute_force_evaluation(without_broadcast):
    rng = random.Random(1)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy", "/."], k=rng.randint(0, 4)))

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(150)]
    addresses = [generate_address() for _ in range(1500)] + [("a.b", "/x")] * 2500
    expected = []
    for host, path in addresses:
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "block"))[2:],
            )
        )
    unnormalized_rules = [
        (verdict, host.upper(), path or None) for verdict, host, path in rules
    ]
    invalid_rules = [
        ("allow", None, "/"),
        ("allow", "", ""),
        (None, "a", "/x/x/x/x"),
        ("maybe", "a", "/xy/xy/xy/xy"),
    ]
    rules_df = add_extra_columns(
        make_df(without_broadcast, RULES_SCHEMA, unnormalized_rules + invalid_rules)
    )
    verdicts_df = apply_url_rules(
        create_pages_df(without_broadcast, [row[0] for row in expected]),
        rules_df,
        default="block",
    )
    assert_same_rows(collect(verdicts_df, *COLUMNS), expected)


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
    unmatched_df = apply_url_rules(
        create_pages_df(spark, ["http://a/"]), create_rule_table(spark, [])
    )
    assert collect(unmatched_df, "rule", "verdict") == [(None, "allow")]


def test_query_matches_sql_and_avoids_python_udfs(spark, sample_dir):
    result_df = url_verdicts(spark, sample_dir)
    assert_matches_statement(result_df, URL_VERDICTS_SQL, sample_dir)
    assert not re.search(
        "Python|Arrow|RDD", result_df._jdf.queryExecution().executedPlan().toString()
    )
