"""Stream messages from a live sender over a TCP socket."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default address that a sender listens on.
DEFAULT_HOST = "localhost"
DEFAULT_PORT = 6100

# A valid message with no records.
EMPTY_MESSAGE = "{}"


def stream_socket_lines(
    spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT
) -> DataFrame:
    """Stream a TCP socket as ``payload`` and ``received_at``, connecting when the query starts.

    The socket source is not replayable: lines received but not yet stored are lost in a crash.
    If that matters, have the sender write to files or a table instead.
    """
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return reader.load().toDF("payload", "received_at")


def with_heartbeat(lines: DataFrame, batch_seconds: float) -> DataFrame:
    """Add an empty message every second, so that intervals are reported while the sender is idle.

    Heartbeats are backdated by one interval, so they only affect batches that have already ended.
    """
    heartbeats = (
        lines.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
        .select(
            F.lit(EMPTY_MESSAGE).alias("payload"),
            (F.col("timestamp") - timedelta(seconds=batch_seconds)).alias(
                "received_at"
            ),
        )
    )
    return lines.unionByName(heartbeats)
