"""Tests for the missing-price extract, especially many-to-many joins between leads and deals."""

from datetime import date

import pytest

from funnelworks.operators import quality
from funnelworks.plans.quality import build_current_extract
from tests.compare import assert_same_rows
from tests.tables import lead

TODAY = date(2026, 12, 28)


@pytest.mark.parametrize(
    ("dedupe", "counts"), [(False, (1, 2, 4, 400.0)), (True, (1, 1, 0, 0.0))]
)
def test_prices_are_counted_per_joined_row_unless_deduplicated(
    spark, tables, dedupe, counts
):
    deals = [
        {"nid": 1, "utm_content": " reel ", "ask_price": price}
        for price in (0.0, None, None)
    ]
    data_dir = tables(
        leads=[lead(1, tag="FB_a")] * 2 + [lead(2, tag="FB_a")], deals=deals
    )
    extract_df = build_current_extract(spark, data_dir, TODAY, dedupe=dedupe).drop(
        "fecha", "canal", "fuente", "campana"
    )
    assert_same_rows(
        extract_df.collect(), [("reel", *counts), ("(sin anuncio)", 1, 0, 1, 100.0)]
    )


@pytest.mark.parametrize(
    "dimensions", [["canal"], ["fecha", "anuncio"], ["fuente", "campana"]]
)
def test_dimension_subset_matches_rollup_of_full_extract(spark, untidy_dir, dimensions):
    rollup_df = quality.compute_pooled_rate(
        build_current_extract(spark, untidy_dir, TODAY), dimensions
    )
    direct_df = build_current_extract(spark, untidy_dir, TODAY, dimensions)
    assert_same_rows(
        direct_df.drop("pct_without_price").collect(),
        rollup_df.drop("pct_without_price").collect(),
    )


def test_channel_totals_avoid_join_explosion_on_hot_key(spark):
    n = 100_000
    leads_df = spark.range(n).selectExpr(
        "1L AS nid",
        "timestamp_ntz'2026-12-10' AS fecha_creacion",
        "concat('FB_', id) AS campana_mercadeo",
    )
    deals_df = spark.range(n).selectExpr(
        "1L AS nid", "string(id) AS utm_content", "nullif(id % 2, 0) AS ask_price"
    )
    totals_df = quality.compute_missing_price_rate(
        quality.lead_days(leads_df), deals_df, ["canal"]
    )
    assert_same_rows(
        totals_df.collect(), [("Meta", n * n, n * n // 2, n * n // 2, 50.0)]
    )
