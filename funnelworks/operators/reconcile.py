"""Reconciliation of the trusted spend table against the regional table intended to replace it.

Both sides are aggregated to the comparison grain and then full outer joined, so groups present
on only one side are preserved.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.amounts import (
    remove_float_noise,
    exact_sum,
    round_half_up,
    whole,
    within_tolerance,
)
from funnelworks.functions.dates import month_label, month_start
from funnelworks.functions.expressions import Expr
from funnelworks.functions.text import concat_distinct
from funnelworks.operators.joins import outer_join_aggregates
from funnelworks.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_all,
    union_tagged,
)
from funnelworks.operators.repair import (
    CAMPAIGN_DAY,
    repair_campaign_days,
    deduplicated_sum,
)
from funnelworks.operators.series import explode_dimensions
from funnelworks.rules import ADDITIVE_PLATFORMS

CATCH_ALL_AREA = "otros"
_MONTH_KEY = ("mes", "plataforma")


def _aggregate_monthly(spend: DataFrame, /, **measures: Expr) -> DataFrame:
    return aggregate(
        with_columns(spend, mes=month_start("fecha")), _MONTH_KEY, **measures
    )


def _join_monthly_totals(trusted: DataFrame, candidate: DataFrame) -> DataFrame:
    return with_columns(
        outer_join_aggregates(trusted, candidate, _MONTH_KEY), mes=month_label("mes")
    )


def _rounded_sum(amount: str, places: int = 2) -> Column:
    return round_half_up(exact_sum(amount), places)


def _relative_difference(candidate_col: str, trusted_col: str) -> Column:
    return round_half_up(f"try_divide({candidate_col}, {trusted_col}) - 1", 4)


def compare_raw(trusted: DataFrame, regional: DataFrame) -> DataFrame:
    """Compare raw monthly totals, including the relative difference and the implied exchange rate."""
    baseline = _aggregate_monthly(
        trusted,
        usd_actual=exact_sum("spend"),
        clk_actual="sum(clics)",
        imp_actual="sum(impresiones)",
    )
    source_cols = {
        "usd_nueva": "spend",
        "mxn_nueva": "conversion_mxn",
        "orig": "valor_original",
        "clk_nueva": "clics",
        "imp_nueva": "impresiones",
    }
    # Pre-aggregate by currency so the raw scan needs no collection aggregates and stays in whole-stage codegen.
    by_currency = aggregate(
        with_columns(regional, fecha=month_start("fecha")),
        ["fecha", "plataforma", "moneda"],
        **{name: exact_sum(column) for name, column in source_cols.items()},
    )
    candidate = _aggregate_monthly(
        by_currency,
        monedas=concat_distinct("moneda"),
        **{name: exact_sum(name) for name in source_cols},
    )
    compared = with_columns(
        _join_monthly_totals(baseline, candidate),
        dif=_relative_difference("usd_nueva", "usd_actual"),
        tc=round_half_up("try_divide(mxn_nueva, usd_nueva)", 2),
    )
    spend_cols = (
        "usd_actual",
        "usd_nueva",
        "dif",
        "mxn_nueva",
        "tc",
        "orig",
        "monedas",
    )
    return project(
        compared,
        *_MONTH_KEY,
        "lado",
        *spend_cols,
        "clk_actual",
        "clk_nueva",
        "imp_actual",
        "imp_nueva",
    )


def compare_three_way(
    trusted: DataFrame, regional: DataFrame, currencies: bool = False
) -> DataFrame:
    """Compare monthly trusted (``act_``), raw (``cruda_``) and repaired (``corr_``) totals.

    ``currencies`` adds totals in the account currency and Colombian pesos, and lists the reported currencies.
    """
    baseline = _aggregate_monthly(
        trusted,
        act_spend=_rounded_sum("spend"),
        act_clk="sum(clics)",
        act_imp="sum(impresiones)",
    )
    amount_cols = (
        ("conversion_mxn", "valor_original", "conversion_cop")
        if currencies
        else ("conversion_mxn",)
    )
    campaign_days = repair_campaign_days(
        regional,
        raw_spend=exact_sum("spend"),
        raw_clics="sum(clics)",
        raw_impresiones="sum(impresiones)",
        **{name: exact_sum(name) for name in amount_cols},
    )
    currency_measures = {}
    if currencies:
        # Read currencies in a second, column-pruned scan to keep collection aggregates out of the large aggregation.
        campaign_days = union_all(
            [
                campaign_days,
                project(regional, "fecha", "plataforma", "moneda").distinct(),
            ]
        )
        currency_measures = {
            "cruda_orig": _rounded_sum("valor_original"),
            "cruda_cop": _rounded_sum("conversion_cop", places=0),
            "monedas": concat_distinct("moneda"),
        }
    candidate = _aggregate_monthly(
        campaign_days,
        cruda_spend=_rounded_sum("raw_spend"),
        cruda_clk="sum(raw_clics)",
        cruda_imp="sum(raw_impresiones)",
        cruda_mxn=_rounded_sum("conversion_mxn"),
        **currency_measures,
        filas="sum(filas)",
        corr_spend=_rounded_sum("spend"),
        corr_clk="sum(clics)",
        corr_imp="sum(impresiones)",
        spend_duplicado=_rounded_sum("spend_duplicado"),
    )
    return project(
        _join_monthly_totals(baseline, candidate),
        *_MONTH_KEY,
        "lado",
        "* EXCEPT (mes, plataforma, lado)",
    )


def compare_repaired(trusted: DataFrame, regional: DataFrame) -> DataFrame:
    """Compute the monthly difference that remains after dropping unallocated duplicates."""
    campaign_days = repair_campaign_days(
        regional.where("plataforma IS NOT NULL AND campana_original IS NOT NULL"),
        **{
            f"kept_{name}": deduplicated_sum(name)
            for name in ("spend", "conversion_mxn", "clics")
        },
    )
    clicks = F.when(
        F.col("plataforma").isin(*ADDITIVE_PLATFORMS), F.col("kept_clics")
    ).otherwise(F.col("clics"))
    candidate = _aggregate_monthly(
        campaign_days,
        usd_corregida=exact_sum("kept_spend"),
        mxn_corregida=exact_sum("kept_conversion_mxn"),
        clk_corregida=F.sum(clicks),
    )
    baseline = _aggregate_monthly(
        trusted, usd_actual=exact_sum("spend"), clk_actual="sum(clics)"
    )
    compared = with_columns(
        _join_monthly_totals(baseline, candidate),
        dif=_relative_difference("usd_corregida", "usd_actual"),
    )
    spend_cols = ("usd_actual", "usd_corregida", "dif", "mxn_corregida")
    return project(compared, *_MONTH_KEY, *spend_cols, "clk_actual", "clk_corregida")


def compare_campaigns(trusted: DataFrame, regional: DataFrame) -> DataFrame:
    """Compare totals per campaign. Regional totals are also split by product; the trusted total repeats for each."""
    campaign_keys = ["plataforma", "campana_original AS campana"]
    baseline = aggregate(
        trusted,
        campaign_keys,
        usd_actual="sum(spend)",
        clk_actual="sum(clics)",
        filas_actual="count(*)",
    )
    candidate = aggregate(
        regional,
        [*campaign_keys, "producto"],
        usd_nueva="sum(spend)",
        clk_nueva="sum(clics)",
        filas_nueva="count(*)",
        regiones="count(DISTINCT region)",
    )
    return project(
        outer_join_aggregates(baseline, candidate, ["plataforma", "campana"]),
        *("plataforma", "campana", "producto", "lado"),
        *(
            "usd_actual",
            "usd_nueva",
            "clk_actual",
            "clk_nueva",
            "filas_actual",
            "filas_nueva",
            "regiones",
        ),
        usd_mayor="greatest(coalesce(usd_actual, 0), coalesce(usd_nueva, 0))",
    )


def find_campaign_discrepancies(
    trusted: DataFrame,
    regional: DataFrame,
    min_total_diff: float,
    min_monthly_diff: float,
) -> DataFrame:
    """Find campaigns whose repaired spend differs from trusted spend by at least ``min_total_diff`` USD.

    Months that differ by at least ``min_monthly_diff`` are listed in ``meses``.
    """
    keys = [
        "plataforma",
        "campana_original AS campana",
        month_start("fecha").alias("mes"),
    ]
    baseline = aggregate(trusted, keys, actual=exact_sum("spend"))
    repaired = aggregate(
        repair_campaign_days(regional), keys, corregido=exact_sum("spend")
    )
    joined = outer_join_aggregates(
        baseline, repaired, ["plataforma", "campana", "mes"]
    ).fillna(0.0)
    monthly_diffs = with_columns(joined, gap=remove_float_noise("corregido - actual"))
    label = F.format_string("%02d:%d", F.month("mes"), whole("gap")).alias("label")
    flagged_months = F.sort_array(
        F.collect_list(
            F.when(F.abs("gap") >= min_monthly_diff, F.struct("mes", "gap", label))
        )
    )
    totals = aggregate(
        monthly_diffs,
        ["plataforma", "campana"],
        total_actual=exact_sum("actual"),
        total_corregido=exact_sum("corregido"),
        dif=exact_sum("gap"),
        meses=F.when(
            F.size(flagged_months) > 0, F.array_join(flagged_months["label"], " ")
        ),
    )
    return totals.where(remove_float_noise("abs(dif)") >= min_total_diff)


def compare_campaign_days(trusted: DataFrame, regional: DataFrame) -> DataFrame:
    """Compare daily spend per campaign, breaking out regional spend that is unallocated or in the catch-all area."""
    keys = ["campana_original", "fecha"]
    by_source = aggregate(
        with_columns(
            regional.dropna(subset=keys),
            catch_all=F.col("area_metropolitana") == CATCH_ALL_AREA,
        ),
        [*keys, "fuente"],
        spend=exact_sum("spend"),
        otros=exact_sum("IF(catch_all, spend, NULL)"),
        filas="count(*)",
    )
    candidate = aggregate(
        by_source,
        keys,
        nueva=exact_sum("spend"),
        filas="sum(filas)",
        filas_sin_fuente="sum(IF(fuente IS NULL, filas, 0))",
        spend_sin_fuente=exact_sum("IF(fuente IS NULL, spend, NULL)", default=0),
        spend_otros=exact_sum("otros", default=0),
        fuentes=concat_distinct("coalesce(fuente, 'NULL')"),
    )
    baseline = aggregate(trusted.dropna(subset=keys), keys, actual=exact_sum("spend"))
    return project(
        outer_join_aggregates(baseline, candidate, keys),
        *keys,
        *("actual", "nueva", "try_divide(nueva, actual) AS ratio"),
        *("filas", "filas_sin_fuente", "spend_sin_fuente", "spend_otros"),
        spend_sin_otros="nueva - spend_otros",
        fuentes="fuentes",
    )


def estimate_missing_spend(trusted: DataFrame, regional: DataFrame) -> DataFrame:
    """Sum trusted spend for regional campaign-days whose spend is all null, per country, platform and month."""
    null_spend_days = repair_campaign_days(regional, amounts="count(spend)").where(
        "amounts = 0"
    )
    baseline = aggregate(trusted, CAMPAIGN_DAY, actual=exact_sum("spend"))
    monthly_totals = aggregate(
        with_columns(
            null_spend_days.join(baseline, list(CAMPAIGN_DAY), "left"),
            mes=month_start("fecha"),
        ),
        ["pais", "plataforma", "mes"],
        dias_campana="count(*)",
        con_respaldo="count(actual)",
        spend_actual=exact_sum("actual"),
        desde="min(fecha)",
        hasta="max(fecha)",
    )
    return with_columns(monthly_totals, mes=month_label("mes"))


def check_control_totals(
    candidates: Mapping[str, DataFrame], controls: DataFrame, tolerance: float
) -> DataFrame:
    """Validate each candidate table's monthly totals against platform control totals; ``estado`` holds the status."""
    keys = ["tabla", "plataforma", "mes"]
    measures = ("spend", "clics", "impresiones")
    candidate_rows = union_tagged(candidates, "tabla")
    totals = aggregate(
        with_columns(candidate_rows, mes=month_start("fecha")),
        keys,
        **{name: exact_sum(name) for name in measures},
    )
    expected = aggregate(
        explode_dimensions(controls, tabla=list(candidates)),
        keys,
        control_spend=exact_sum("spend_usd"),
        control_clics="sum(clics)",
        control_impresiones="sum(impresiones)",
    )
    joined = outer_join_aggregates(
        expected, with_columns(totals, mes=month_label("mes")), keys
    ).dropna(subset=keys)
    checks = {
        f"{name}_ok": within_tolerance(name, f"control_{name}", tolerance)
        for name in measures
    }
    return project(
        with_columns(joined, **checks),
        *keys,
        *measures,
        *(f"control_{name}" for name in measures),
        *checks,
        estado=f"""CASE WHEN lado = 'regional' THEN 'sin control' WHEN lado = 'actual' THEN 'sin datos'
                        WHEN {" AND ".join(checks)} THEN 'ok' ELSE 'falla' END""",
    )
