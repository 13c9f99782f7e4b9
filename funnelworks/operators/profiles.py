"""Data profiling for table coverage, completeness and anomalies."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.amounts import exact_sum, round_half_up
from funnelworks.functions.dates import is_stale, month_label, month_start
from funnelworks.functions.text import concat_distinct
from funnelworks.operators.ranking import prefilter_top_k, sort_report, top_k
from funnelworks.operators.relational import (
    aggregate,
    with_columns,
    project,
    sums,
    union_tagged,
)
from funnelworks.periods import Period

# Spanish month abbreviations, used as column names.
MONTH_NAMES = (
    "ene",
    "feb",
    "mar",
    "abr",
    "may",
    "jun",
    "jul",
    "ago",
    "sep",
    "oct",
    "nov",
    "dic",
)

# Below this USD amount, rounding to cents makes an implied exchange rate meaningless.
MIN_AUDITED_USD = 0.05


def profile_freshness(feeds: Mapping[str, DataFrame], today: date) -> DataFrame:
    """Report the row count, latest date and lag of each feed. Every feed must have a ``fecha`` column."""
    metrics = {
        "filas": "count(*)",
        "sin_fecha": "count(*) - count(fecha)",
        "ultimo_dia": "date(max(fecha))",
    }
    return with_columns(
        union_tagged(
            {name: aggregate(feed, [], **metrics) for name, feed in feeds.items()},
            "tabla",
        ),
        dias_atraso=F.datediff(F.lit(today), "ultimo_dia"),
        desactualizado=is_stale("ultimo_dia", F.lit(today)),
    )


def profile_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report row count, date range and spend per table, country and platform."""
    projected = {
        name: project(df, "pais", "plataforma", "fecha", "spend")
        for name, df in tables.items()
    }
    return aggregate(
        union_tagged(projected, "tabla"),
        ["tabla", "pais", "plataforma"],
        filas="count(*)",
        desde="min(fecha)",
        hasta="max(fecha)",
        spend=exact_sum("spend"),
    )


def profile_dimensions(regional: DataFrame) -> DataFrame:
    """Profile the completeness of region, area and allocation source per country and platform.

    Rows are pre-aggregated by dimension combination, since two distinct counts would expand them threefold.
    """
    keys = ["pais", "plataforma"]
    return aggregate(
        aggregate(
            regional, [*keys, "region", "area_metropolitana", "fuente"], n="count(*)"
        ),
        keys,
        filas="sum(n)",
        sin_region="sum(IF(region <> 'desconocida', 0, n))",
        regiones="count(DISTINCT region)",
        areas="count(DISTINCT area_metropolitana)",
        fuentes=concat_distinct("coalesce(fuente, 'NULL')"),
    )


def compute_implied_rates(regional: DataFrame) -> DataFrame:
    """Count amount mismatches and compute implied exchange rates per month and platform."""
    by_currency = aggregate(
        with_columns(
            regional.where(F.col("conversion_usd") > MIN_AUDITED_USD),
            mes=month_start("fecha"),
        ),
        ["mes", "plataforma", "moneda"],
        spend_ne_usd="count_if(abs(spend - conversion_usd) > 0.01D)",
        orig_ne_spend="count_if(abs(valor_original - spend) > 0.01D)",
        lowest="min(conversion_mxn / conversion_usd)",
        highest="max(conversion_mxn / conversion_usd)",
        **{
            name: exact_sum(name)
            for name in (
                "valor_original",
                "conversion_usd",
                "conversion_mxn",
                "conversion_cop",
            )
        },
    )
    usd = exact_sum("conversion_usd")
    mxn = exact_sum("conversion_mxn")
    audit = aggregate(
        by_currency,
        ["mes", "plataforma"],
        monedas=concat_distinct("moneda"),
        **sums("spend_ne_usd", "orig_ne_spend"),
        tc_mxn_min=round_half_up("min(lowest)", 2),
        tc_mxn_max=round_half_up("max(highest)", 2),
        tc_mxn_prom=round_half_up(F.try_divide(mxn, usd), 2),
        tc_cop_prom=round_half_up(F.try_divide(exact_sum("conversion_cop"), usd)),
        orig_sobre_mxn=round_half_up(F.try_divide(exact_sum("valor_original"), mxn), 3),
    )
    return with_columns(audit, mes=month_label("mes"))


def audit_nulls(regional: DataFrame) -> DataFrame:
    """Count null amounts per country, platform and month, with the USD spend and date range missing an MXN value."""
    audit = aggregate(
        with_columns(
            regional, mes=month_start("fecha"), unconverted="conversion_mxn IS NULL"
        ),
        ["pais", "plataforma", "mes"],
        filas="count(*)",
        spend_null="count_if(spend IS NULL)",
        mxn_null="count_if(unconverted)",
        cop_null="count_if(conversion_cop IS NULL)",
        usd_sin_mxn=exact_sum("IF(unconverted, spend, NULL)", default=0),
        desde="min(IF(unconverted, fecha, NULL))",
        hasta="max(IF(unconverted, fecha, NULL))",
    )
    return with_columns(audit, mes=month_label("mes"))


def summarize_unallocated_spend(regional: DataFrame) -> DataFrame:
    """Sum spend and count rows that have no allocation source, per country, platform and day."""
    return aggregate(
        regional.where("fuente IS NULL"),
        ["pais", "plataforma", "fecha"],
        spend=round_half_up(exact_sum("spend"), 2),
        filas="count(*)",
    )


def pivot_monthly_spend(spend: DataFrame, period: Period) -> DataFrame:
    """Pivot campaign spend by month. Column names include the year only if the period spans multiple years."""
    start, end = period.bounds()
    months = {
        MONTH_NAMES[month - 1]
        + ("" if start.year == end.year else f"_{year}"): date(year, month, 1)
        for year, month in ((day.year, day.month) for day in period.days())
    }
    return aggregate(
        with_columns(spend.where(period.contains("fecha")), mes=month_start("fecha")),
        ["campana_original"],
        **{
            name: exact_sum(f"IF(mes = DATE '{first_day}', spend, 0)", default=0)
            for name, first_day in months.items()
        },
        desde="min(fecha)",
        hasta="max(fecha)",
    )


def sum_spend_at_cutoffs(spend: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Sum month-to-date spend per platform at each cutoff of one month, as ``al<day>`` columns, in a single pass."""
    if len({day.replace(day=1) for day in cutoffs}) != 1:
        raise ValueError("give one or more cutoffs, all in the same month")
    month_to_date = spend.where(
        Period(cutoffs[0].replace(day=1), max(cutoffs)).contains("fecha")
    )
    totals = {
        f"al{day.day}": exact_sum(f"IF(fecha <= DATE '{day}', spend, 0)", default=0)
        for day in cutoffs
    }
    return aggregate(month_to_date, ["plataforma"], **totals)


def get_top_spend_rows(regional: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows by account-currency amount per country and platform; other columns break ties."""
    keys = ["pais", "plataforma"]
    dimensions = ["fecha", "campana_original", "area_metropolitana"]
    amounts = ["spend", "conversion_mxn", "conversion_cop", "moneda"]
    order_by = [F.desc("valor_original"), *map(F.asc_nulls_last, dimensions + amounts)]
    ranked = top_k(
        prefilter_top_k(regional, keys, "valor_original", k),
        keys,
        order_by,
        k,
        "puesto",
    )
    return project(ranked, *keys, "puesto", *dimensions, "valor_original", *amounts)


def get_latest_rows(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows with the latest ``fecha``; the other columns break ties.

    The cutoff date is computed from the date column alone, which avoids a full scan of older files.
    """
    cutoff = (
        sort_report(df.select("fecha"), ["-fecha"])
        .limit(k)
        .selectExpr("min(fecha)")
        .scalar()
    )
    latest = df.where((F.col("fecha") >= cutoff) | F.isnull("fecha"))
    return sort_report(
        latest, ["-fecha", *(name for name in df.columns if name != "fecha")]
    ).limit(k)
