"""Run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelworks.sinks.partitioned import Batch
from funnelworks.storage import Location


def drain(
    stream: DataFrame,
    output: Location,
    batch_handler: Callable[[DataFrame, Batch], None],
) -> None:
    """Process all available data with ``batch_handler``, then stop.

    The checkpoint is stored under ``output``. After an interruption, the last micro-batch is replayed
    with the same batch ID, so the handler must be idempotent.
    """
    checkpoint = output / "checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            batch_df, Batch((checkpoint / "metadata").read_record()["id"], batch_id)
        )

    writer = stream.writeStream.option("checkpointLocation", checkpoint.path)
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
