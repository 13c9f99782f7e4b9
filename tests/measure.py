"""Collect input, output and shuffle metrics from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_METRICS = {
    "read": ("Input Metrics", "Records Read"),
    "written": ("Output Metrics", "Records Written"),
    "shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "shuffled_bytes": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
}


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter[str]]:
    """Yield a counter of the rows ``read``, ``written`` and ``shuffled`` in the block, plus ``shuffled_bytes``.

    The counter is populated only when the ``with`` block exits.
    """
    folder.mkdir()
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    totals = Counter()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield totals
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            totals.update(
                {
                    name: event["Task Metrics"][group][metric]
                    for name, (group, metric) in _METRICS.items()
                }
            )
