"""Running array code inside Spark's tasks, on Arrow batches of bounded size."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import funnelworks
from funnelworks.storage import create_scratch_folder

# Array code needs some tens of bytes per byte of text, so a task's memory follows this size or its longest row.
BATCH_BYTES = 2 << 20

_PACKAGE_DIR = Path(funnelworks.__file__).resolve().parent
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Let the session's Python workers import this library, and limit their batches to ``BATCH_BYTES``."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    context = spark.sparkContext
    # A package that is no folder was imported from an archive, which the executors were given too.
    if context in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    if context.master.partition("[")[0] == "local":
        folders = [context.environment.get("PYTHONPATH"), str(_PACKAGE_DIR.parent)]
        context.environment["PYTHONPATH"] = os.pathsep.join(filter(None, folders))
    else:
        archive = (
            create_scratch_folder(spark, "code") / f"{_PACKAGE_DIR.name}-modules.zip"
        )
        archive.write_bytes(_zip_package())
        context.addPyFile(archive.uri())
    _prepared_contexts.add(context)


def _zip_package() -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return content.getvalue()


def make_arrow_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that calls ``compute`` with one Arrow array per argument. Other columns stay in the JVM."""
    prepare_workers(spark)

    def on_arrays(*arrays: pa.Array) -> pa.Array:
        return compute(*arrays)

    on_arrays.__name__ = compute.__name__
    return F.arrow_udf(on_arrays, returns)


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` on prepared workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(compute, schema)
