"""Start streaming queries that process each micro-batch with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from inkmill.constants import BATCH_SECONDS
from inkmill.sources.workspace import Workspace


def start(
    stream: DataFrame,
    out: Workspace,
    on_trigger: Callable[[DataFrame, int], None],
    live: bool = False,
    every_seconds: float = BATCH_SECONDS,
) -> StreamingQuery:
    """Call ``on_trigger(batch_df, trigger)`` for each micro-batch of ``stream``.

    A ``live`` query triggers at the given interval until stopped. Otherwise the query processes
    the available input and terminates. The checkpoint is stored in ``out``. After a crash Spark
    replays the last trigger with the same rows and number, so ``on_trigger`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(on_trigger)
    if live:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", out.path("checkpoint")).start()
