"""Running counts of the message stream, per batch and per sender."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkmill.constants import BATCH_SECONDS
from inkmill.functions.splits import explode_splits, normalize_split
from inkmill.session import cached
from inkmill.sources import messages
from inkmill.sources.keyed_table import KeyedTable
from inkmill.sources.workspace import Workspace
from inkmill.streaming import runner
from inkmill.streaming.arrivals import ArrivalLog, get_period_index
from inkmill.streaming.progress import Progress

# Batches per partition of the batch counts table: one hour at the default interval.
BATCHES_PER_PARTITION = 1800

_BATCH_COUNT_COLUMNS = ("n_messages", "n_bad_messages", "n_rows", "n_bad_records")
_SENDER_COUNT_COLUMNS = ("n_messages", "n_bad_messages", "n_rows", "payload_bytes")


def count_batches(
    lines_df: DataFrame,
    out: Workspace,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False,
) -> StreamingQuery:
    """Maintain line and record counts per split and batch, including empty batches."""
    table = _get_batch_counts_table(out)

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("split", "batch_id").agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _BATCH_COUNT_COLUMNS
            ]
        )

    def update_counts(line_counts_df: DataFrame, trigger: int) -> None:
        bounds = line_counts_df.agg(F.min("batch_id"), F.max("batch_id")).first()
        previous = Progress.before(out, trigger)
        current = previous.advance(
            out, trigger, [bound for bound in bounds if bound is not None]
        )
        new_batches_df = current.passed_since(previous, out.spark).withColumn(
            "split", explode_splits()
        )
        counts_df = aggregate_counts(line_counts_df).unionByName(
            new_batches_df, allowMissingColumns=True
        )
        table.accumulate(counts_df, aggregate_counts, trigger)

    return _start_line_count_stream(lines_df, out, update_counts, batch_seconds, live)


def read_batch_counts(out: Workspace) -> DataFrame:
    """Read the running batch counts. A batch is ``skipped`` if it has no samples to train on."""
    counts_ddl = ", ".join(f"{name} BIGINT" for name in _BATCH_COUNT_COLUMNS)
    counts_df = _get_batch_counts_table(out).read(
        f"split STRING, batch_id BIGINT, {counts_ddl}"
    )
    return counts_df.withColumn("skipped", F.expr("n_rows = 0"))


def count_senders(
    lines_df: DataFrame, out: Workspace, live: bool = False
) -> StreamingQuery:
    """Maintain line, sample and byte counts and the first and last timestamps per sender."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("sender_id").agg(
            *[F.sum(name).alias(name) for name in _SENDER_COUNT_COLUMNS],
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )

    def update_totals(line_counts_df: DataFrame, trigger: int) -> None:
        timestamped_df = line_counts_df.selectExpr(
            "*", "received_at AS first_at", "received_at AS last_at"
        )
        _get_sender_totals_table(out).accumulate(
            aggregate_totals(timestamped_df), aggregate_totals, trigger
        )

    return _start_line_count_stream(lines_df, out, update_totals, BATCH_SECONDS, live)


def read_sender_totals(out: Workspace) -> DataFrame:
    """Read the running totals per sender, adding ``span_seconds`` and ``rows_per_second``."""
    counts_ddl = ", ".join(f"{name} BIGINT" for name in _SENDER_COUNT_COLUMNS)
    return (
        _get_sender_totals_table(out)
        .read(f"sender_id BIGINT, {counts_ddl}, first_at TIMESTAMP, last_at TIMESTAMP")
        .withColumn(
            "span_seconds",
            F.expr("(unix_micros(last_at) - unix_micros(first_at)) / 1e6"),
        )
        .withColumn("rows_per_second", F.try_divide("n_rows", "span_seconds"))
        .drop("first_at", "last_at")
    )


def _start_line_count_stream(
    lines_df: DataFrame,
    out: Workspace,
    on_counts: Callable[[DataFrame, int], None],
    batch_seconds: float,
    live: bool,
) -> StreamingQuery:
    """Deduplicate lines across triggers and call ``on_counts`` with the counts of new lines."""
    arrival_log = ArrivalLog(out, "lines", "batch_id", ["message_id", "sender_id"])

    def on_trigger(batch_df: DataFrame, trigger: int) -> None:
        with cached(messages.count_records(batch_df)) as line_counts_df:
            new_df = arrival_log.admit(line_counts_df, trigger).withColumn(
                "n_messages", F.lit(1)
            )
        on_counts(
            new_df.withColumn("n_bad_messages", F.expr("int(NOT readable)")), trigger
        )

    batched_df = lines_df.withColumns(
        {
            "split": normalize_split(),
            "batch_id": get_period_index("received_at", batch_seconds),
        }
    )
    return runner.start(batched_df, out, on_trigger, live)


def _get_batch_counts_table(out: Workspace) -> KeyedTable:
    return KeyedTable(out, "batch_counts", "batch_id", BATCHES_PER_PARTITION)


def _get_sender_totals_table(out: Workspace) -> KeyedTable:
    return KeyedTable(out, "sender_totals", "sender_id", 100_000)
