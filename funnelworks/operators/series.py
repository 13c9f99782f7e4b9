"""Zero-filled time series, so days with no activity appear as zeros rather than missing rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators.relational import aggregate, project, sums, union_all
from funnelworks.periods import Period


def explode_dimensions(df: DataFrame, /, **dimensions: Sequence[object]) -> DataFrame:
    """Repeat each row for every combination of dimension values. Intended for short, fixed lists."""
    for name, values in dimensions.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def build_date_spine(
    spark: SparkSession, period: Period, date_col: str = "fecha"
) -> DataFrame:
    """Return one row per day in the period."""
    offsets = spark.range(0, len(period.days()), numPartitions=1)
    return project(
        offsets, **{date_col: f"date_add(DATE '{period.start}', CAST(id AS INT))"}
    )


def densify_daily(
    facts: DataFrame,
    period: Period,
    counts: Sequence[str],
    amounts: Sequence[str] = (),
    **dimensions: Sequence[object],
) -> DataFrame:
    """Sum the facts by ``fecha`` and ``dimensions``, filling missing combinations with zeros.

    The empty date-dimension grid is unioned with the facts before aggregating, which avoids a join.
    """
    grid = explode_dimensions(
        build_date_spine(facts.sparkSession, period), **dimensions
    )
    padded_facts = union_all([facts.where(period.contains("fecha")), grid])
    return aggregate(
        padded_facts, ["fecha", *dimensions], **sums(*counts, amounts=amounts)
    )
