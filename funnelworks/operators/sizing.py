"""Size-based broadcast and partitioning decisions. Estimates use file statistics, so no Spark job is run."""

from pyspark.sql import DataFrame


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return _get_sql_conf(df).numShufflePartitions()


def ensure_min_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition across all cores if the input files are too small to use them; larger inputs are unchanged.

    Intended for compute-heavy steps on small inputs, such as parsing highly compressed pages.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if _estimated_bytes(df) >= parallelism * _get_sql_conf(df).filesOpenCostInBytes():
        return df
    return df.repartition(parallelism, *unique_key)
