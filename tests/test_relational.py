"""Tests for the join, ranking and time series operators shared across reports."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from funnelworks.operators import joins, ranking, sizing
from funnelworks.operators.filters import filter_by_platform_cutoff
from funnelworks.operators.relational import snapshot_diff
from funnelworks.operators.series import densify_daily
from funnelworks.periods import Period
from tests.compare import assert_same_rows
from tests.measure import rows_moved


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(without_broadcast, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    facts = without_broadcast.range(0, 900, numPartitions=6).selectExpr("id", key_expr)
    lookup = without_broadcast.range(40).selectExpr(
        "nullif(id, 0) AS key", "id * 10 AS label"
    )
    salted = joins.salted_join(facts, lookup, ["key"], how, rows_per_slice=20)
    plain = facts.join(lookup, "key", how)
    assert salted.columns == plain.columns
    assert_same_rows(salted.collect(), plain.collect())


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    facts = session.range(0, 30_000, numPartitions=24).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup = session.range(30_000).selectExpr("id AS key", "id AS label")
    joined = joins.salted_join(facts, lookup, ["key"], rows_per_slice=200)
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 7


def test_only_small_tables_fit_broadcast_threshold(spark, without_broadcast):
    assert sizing.fits_broadcast(spark.range(1000))
    assert not sizing.fits_broadcast(spark.range(10**9))
    assert not sizing.fits_broadcast(without_broadcast.range(1000))


def test_ensure_min_parallelism_only_repartitions_small_inputs(spark):
    large_df = spark.range(10**12)
    assert sizing.ensure_min_parallelism(large_df, "id") is large_df
    repartitioned = sizing.ensure_min_parallelism(
        spark.range(0, 10_000, numPartitions=1), "id"
    )
    assert (
        repartitioned.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("n_hot", [0, 3000])
def test_group_totals_shuffle_once_and_isolate_hot_keys(
    without_broadcast, tmp_path, n_hot
):
    df = without_broadcast.range(-n_hot, 60_000, numPartitions=2).selectExpr(
        "id", "IF(id < 0, -1, id div 3) AS key"
    )
    with rows_moved(without_broadcast, tmp_path / "log") as metrics:
        totals = joins.add_group_totals(
            df, "key", n="count(*)", low="min(id)"
        ).collect()
    expected = [
        (n, -1, n_hot, -n_hot) if n < 0 else (n, n // 3, 3, n - n % 3)
        for n in range(-n_hot, 60_000)
    ]
    assert sorted(map(tuple, totals)) == expected
    assert metrics["shuffled"] < 1.5 * len(expected)
    regular_df, hot_df = joins.split_hot_keys(
        df, ["key"], joins.find_hot_buckets(df, ["key"])
    )
    assert (
        regular_df.where("key = -1").isEmpty()
        and n_hot <= hot_df.count() <= 1.1 * n_hot
    )


def test_outer_join_aggregates_does_not_match_null_keys(frame):
    trusted = frame("key string, a int", ("x", 1), (None, 2))
    candidate = frame("key string, b int", ("x", 3), (None, 4))
    assert_same_rows(
        joins.outer_join_aggregates(trusted, candidate, ["key"]).collect(),
        [("x", 1, 3, "ambos"), (None, 2, None, "actual"), (None, None, 4, "regional")],
    )


@pytest.mark.parametrize("measures", [{}, {"n": "count(*)"}])
def test_deduplicate_keeps_whole_row_and_sorts_nulls_last(frame, measures):
    df = frame(
        "key int, a int, b string",
        (1, None, "a"),
        (1, 2, None),
        (1, 2, "z"),
        (1, 3, "a"),
        (2, None, None),
    )
    deduplicated = ranking.deduplicate_by_key(df, "key", ["a", "b"], **measures)
    assert_same_rows(
        deduplicated.select("key", "a", "b").collect(), [(1, 2, "z"), (2, None, None)]
    )


def test_merge_prefers_higher_priority_source_even_with_null_measures(frame):
    sources = {
        "auto": frame("day int, x int", (1, None)),
        "hand": frame("day int, x int", (1, 5), (2, 6)),
    }
    assert_same_rows(
        ranking.merge_by_source_priority(sources, ["day"], "origin").collect(),
        [("auto", 1, None), ("hand", 2, 6)],
    )


def test_prefilter_keeps_top_k_per_key_and_prunes_most_rows(frame):
    rng = random.Random(5)
    values = {
        "wide": rng.sample(range(10**6), 2000),
        None: list(range(500)),
        "tied": [4] * 9,
        "short": [1, 2],
    }
    df = frame(
        "key string, x bigint",
        ("wide", None),
        *((key, x) for key, xs in values.items() for x in xs),
    )
    candidates = ranking.prefilter_top_k(df, ["key"], "x", 5).collect()
    for key, xs in values.items():
        assert (
            sorted(row.x for row in candidates if row.key == key)[-5:]
            == sorted(xs)[-5:]
        )
    assert len(candidates) < 40


def test_snapshot_diff_counts_duplicates_and_treats_nulls_as_equal(frame):
    new = frame("a int", (None,), (1,), (1,), (1,), (2,))
    old = frame("a int", (None,), (1,), (3,))
    assert_same_rows(
        snapshot_diff(new, old).collect(),
        [("added", 1), ("added", 1), ("added", 2), ("removed", 3)],
    )


def test_densify_daily_fills_every_date_and_dimension_value(frame):
    facts = frame(
        "fecha date, arm string, n bigint",
        ("2026-01-02", "a", 3),
        ("2026-01-03", "a", 9),
    )
    jan_1, jan_2 = date(2026, 1, 1), date(2026, 1, 2)
    assert_same_rows(
        densify_daily(facts, Period(jan_1, jan_2), ["n"], arm=["a", "b"]).collect(),
        [(jan_1, "a", 0), (jan_1, "b", 0), (jan_2, "a", 3), (jan_2, "b", 0)],
    )
    assert densify_daily(facts, Period(jan_2, jan_1), ["n"]).isEmpty()


def test_platform_cutoff_can_be_earlier_or_later_than_default(frame):
    rows = [
        (platform, f"2026-01-0{day}")
        for platform in ("late", "early", None)
        for day in (1, 2, 3, 4)
    ]
    cutoffs = {"late": date(2026, 1, 3), "early": date(2026, 1, 1)}
    filtered = filter_by_platform_cutoff(
        frame("plataforma string, fecha date", *rows),
        Period(end=date(2026, 1, 2)),
        cutoffs,
    )
    assert dict(filtered.groupBy("plataforma").count().collect()) == {
        "late": 3,
        "early": 1,
        None: 2,
    }
