"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

BatchSink = Callable[[DataFrame, int], None]


def drain(stream: DataFrame, progress: str, sink: BatchSink) -> None:
    """Pass all new rows to ``sink`` and stop, using ``progress`` as the checkpoint location."""
    writer = stream.writeStream.foreachBatch(sink).option(
        "checkpointLocation", progress
    )
    writer.trigger(availableNow=True).start().awaitTermination()
