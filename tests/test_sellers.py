"""Tests for repeat leads, seller identity resolution and the error bounds of estimates."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from funnelworks.jobs.quality import qualification_propensity
from funnelworks.operators.funnel_timing import STAGE_TIMESTAMP_COLUMNS
from funnelworks.operators.sellers import estimate_reach
from funnelworks.plans.funnel import approx_funnel_lags
from funnelworks.plans.leads import (
    approx_unique_sellers,
    repeat_leads,
    seller_identity_groups,
)
from funnelworks.sources.tables import scan_table
from funnelworks.storage import Journal, Location
from tests.compare import assert_same_rows
from tests.tables import lead

# All phone numbers and email addresses in this file are synthetic.


@pytest.fixture(params=["sample_dir", "untidy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_repeat_lead_window_is_1_to_180_days(spark, tables):
    start = date(2026, 1, 1)
    pairs = [
        lead(nid, start + timedelta(days=offset), telefono=f"+999{gap}")
        for gap in (0, 1, 180, 181)
        for nid, offset in ((1000 + gap, 0), (gap, gap))
    ]
    blank_phone_leads = [
        lead(7, "2026-01-01", telefono=""),
        lead(8, "2026-01-02", telefono=""),
    ]
    result = repeat_leads(spark, tables(leads=pairs + blank_phone_leads))
    assert_same_rows(result.select("nid", "dias").collect(), [(1, 1), (180, 180)])


def test_repeat_lead_lookback_skips_rows_with_same_lead_id(spark, tables):
    visits = [(9, 1), (9, 2), (1, 3), (1, 4), (1, 5), (2, 5), (1, 6)]
    result = repeat_leads(
        spark,
        tables(
            leads=[
                lead(nid, date(2026, 1, day), telefono="+9990") for nid, day in visits
            ]
        ),
    )
    assert_same_rows(
        result.selectExpr("nid", "day(dia)", "day(dia_anterior)").collect(),
        [(1, 3, 2), (1, 4, 2), (1, 5, 2), (2, 5, 4), (1, 6, 5)],
    )


def test_chain_and_star_graphs_each_form_one_identity_group(spark, tables):
    ordered = list(range(200))
    shuffled = random.Random(2).sample(range(1000, 1200), 200)
    star = range(-3000, 0)
    rows = [
        lead(
            nid, telefono=f"{prefix}{index // 2}", correo=f"{prefix}{(index + 1) // 2}"
        )
        for prefix, chain in (("a", ordered), ("b", shuffled))
        for index, nid in enumerate(chain)
    ]
    rows += [lead(nid, correo="todos@correo.example") for nid in star]
    rows += [lead(5000, telefono="0000000000"), lead(5001, telefono="0000000000")]
    rows += [lead(None, telefono="a0", correo="b0")]
    groups = [ordered, shuffled, star, [5000], [5001]]
    assert_same_rows(
        seller_identity_groups(spark, tables(leads=rows)).collect(),
        [(nid, min(group), len(group)) for group in groups for nid in group],
    )


def test_seller_estimates_are_within_five_percent(spark, data_dir):
    phones_by_group = defaultdict(list)
    for row in scan_table(spark, data_dir, "leads").collect():
        if (
            row.fecha_creacion
            and row.fuente_id is not None
            and row.telefono not in (None, "", "0000000000")
        ):
            for month in (f"{row.fecha_creacion:%Y-%m}", "todo"):
                for source in (str(row.fuente_id), "todas"):
                    phones_by_group[month, source].append(row.telefono)
    estimates = {
        (row.mes, row.fuente): row
        for row in approx_unique_sellers(spark, data_dir).collect()
    }
    assert estimates.keys() == phones_by_group.keys()
    for key, phones in phones_by_group.items():
        assert estimates[key].filas == len(phones)
        assert estimates[key].personas == pytest.approx(
            len(set(phones)), rel=0.05, abs=3
        )


def test_seller_estimates_do_not_depend_on_order_partitioning_or_duplicates(spark):
    columns = (
        "timestamp_ntz'2026-01-01' AS fecha_creacion",
        "3 AS fuente_id",
        "string(id) AS telefono",
    )
    leads = spark.range(0, 50_000, numPartitions=1).selectExpr(*columns)
    baseline, shuffled = (
        estimate_reach(df).drop("filas")
        for df in (leads, leads.union(leads).repartition(5))
    )
    assert_same_rows(shuffled.collect(), baseline.collect())
    assert baseline.first().personas == pytest.approx(50_000, rel=0.025)


def test_approx_lag_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    lags = defaultdict(list)
    for row in (
        scan_table(spark, data_dir, "leads")
        .where("fecha_creacion IS NOT NULL")
        .collect()
    ):
        for stage, column in STAGE_TIMESTAMP_COLUMNS.items():
            if row[column]:
                hours = (row[column] - row.fecha_creacion) / timedelta(hours=1)
                lags[f"{row.fecha_creacion:%Y-%m}", row.fuente_id, stage].append(hours)
    estimates = {
        tuple(row[:3]): row for row in approx_funnel_lags(spark, data_dir).collect()
    }
    assert estimates.keys() == lags.keys()
    for key, hours in lags.items():
        sorted_hours, n = sorted(hours), len(hours)
        assert estimates[key].filas == n
        for quantile, value in (
            (0.5, estimates[key].p50_horas),
            (0.9, estimates[key].p90_horas),
        ):
            low = max(math.floor((quantile - 0.01) * n), 1)
            high = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert sorted_hours[low - 1] <= value <= sorted_hours[high - 1]


def test_propensity_outperforms_zone_rate_baseline_on_holdout_leads(
    spark, sample_dir, output
):
    scores = qualification_propensity(spark, sample_dir, output).collect()
    manifest = Journal(Location(spark, output) / "manifest").latest()
    losses = [
        -math.log(row.probabilidad if row.calificado else 1 - row.probabilidad)
        for row in scores
    ]
    assert len(scores) == len({row.nid for row in scores}) > 1000
    assert manifest["log_loss"] == pytest.approx(sum(losses) / len(losses))
    assert manifest["log_loss"] < manifest["log_loss_base"]


def test_propensity_has_no_label_leakage_from_scored_leads(without_broadcast, tables):
    def score_leads(pricing_date: str | None) -> dict[int, float]:
        training = [
            lead(nid, "2026-09-30", "a", zona_activa=1, fecha_a_pricing="2026-10-02")
            for nid in range(30)
        ]
        holdout = [
            lead(100, "2026-10-01", "a", zona_activa=1, fecha_a_pricing=pricing_date),
            lead(
                101, "2026-12-24", "unseen", zona_activa=1, fecha_a_pricing=pricing_date
            ),
            lead(102, "2026-11-01", fuente_id=None, fecha_a_pricing=pricing_date),
            lead(103, "2026-12-25"),
        ]
        scores = qualification_propensity(
            without_broadcast, tables(leads=training + holdout)
        )
        return dict(scores.select("nid", "probabilidad").collect())

    baseline = score_leads(None)
    assert baseline == score_leads("2026-12-26")
    assert baseline.keys() == {100, 101, 102}
    assert 1 > baseline[100] > baseline[101] > baseline[102] == 0.5
