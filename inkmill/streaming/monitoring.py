"""Incrementally maintained views of the prediction log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkmill.operators import metrics
from inkmill.sources.keyed_table import KeyedTable
from inkmill.sources.workspace import Workspace
from inkmill.streaming import runner
from inkmill.streaming.arrivals import ArrivalLog, get_period_index

# Deduplication period: each trigger checks its entries against those logged in the same period.
LOOKUP_SECONDS = 12 * 3600
# Trigger interval at which a live job rewrites the changed partitions of its table.
REFRESH_SECONDS = 60


def count_confusion(
    entries: DataFrame,
    read_runs: Callable[[], DataFrame],
    out: Workspace,
    live: bool = False,
) -> StreamingQuery:
    """Maintain running entry counts by model kind, label and prediction.

    Runs are reloaded on every trigger. Entries with no matching run are counted as ``unknown``.
    """

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("model_kind", "label", "prediction").agg(
            F.sum("n_rows").alias("n_rows")
        )

    def upsert_counts(new_entries: DataFrame, trigger: int) -> None:
        counts = (
            metrics.confusion_counts(new_entries, ["run_id"])
            .join(read_runs().select("run_id", "model_kind"), "run_id", "left")
            .fillna("unknown", ["model_kind"])
            .drop("run_id")
        )
        _get_confusion_table(out).accumulate(counts, merge_counts, trigger)

    scored_entries = metrics.filter_scored_rows(entries).select(
        "entry_id", "logged_at", "run_id", "label", "prediction"
    )
    return _start_entry_stream(scored_entries, out, upsert_counts, live)


def read_confusion_counts(out: Workspace) -> DataFrame:
    """Read the current counts and add each one's ``label_share`` within its model kind and label."""
    schema = "model_kind STRING, label INT, prediction INT, n_rows BIGINT"
    label_window = Window.partitionBy("model_kind", "label")
    counts = _get_confusion_table(out).read(schema)
    return counts.withColumn(
        "label_share", F.col("n_rows") / F.sum("n_rows").over(label_window)
    )


def upsert_latest_predictions(
    entries: DataFrame, out: Workspace, live: bool = False
) -> StreamingQuery:
    """For each run and sample, upsert the entry with the highest batch ID and the entry count."""

    def merge_predictions(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("run_id", "sample_id")
            .agg(
                F.expr("max(struct(batch_id, entry_id, label, prediction)) AS newest"),
                F.sum("n_scorings").alias("n_scorings"),
            )
            .select("run_id", "sample_id", "newest.*", "n_scorings")
        )

    def upsert_predictions(new_entries: DataFrame, trigger: int) -> None:
        updates = new_entries.withColumn("n_scorings", F.expr("1L"))
        _get_latest_predictions_table(out).accumulate(
            updates, merge_predictions, trigger
        )

    predictions = entries.filter(
        "sample_id IS NOT NULL AND prediction IS NOT NULL"
    ).drop("cluster_no")
    return _start_entry_stream(predictions, out, upsert_predictions, live)


def read_latest_predictions(out: Workspace) -> DataFrame:
    """Read the latest prediction for each run and sample."""
    return _get_latest_predictions_table(out).read(
        "run_id BIGINT, sample_id BIGINT, batch_id BIGINT, label INT, prediction INT, "
        "n_scorings BIGINT"
    )


def _start_entry_stream(
    entries: DataFrame,
    out: Workspace,
    on_new_entries: Callable[[DataFrame, int], None],
    live: bool,
) -> StreamingQuery:
    """Start a query that deduplicates entries and passes the new ones to ``on_new_entries``."""
    entry_log = ArrivalLog(out, "entries", "period", ["entry_id"])

    def on_trigger(micro_batch: DataFrame, trigger: int) -> None:
        on_new_entries(entry_log.admit(micro_batch, trigger).drop("period"), trigger)

    entries_with_period = entries.withColumn(
        "period", get_period_index("logged_at", LOOKUP_SECONDS)
    ).drop("logged_at")
    return runner.start(entries_with_period, out, on_trigger, live, REFRESH_SECONDS)


def _get_confusion_table(out: Workspace) -> KeyedTable:
    return KeyedTable(out, "confusion_counts", "label", 1024)


def _get_latest_predictions_table(out: Workspace) -> KeyedTable:
    return KeyedTable(out, "latest_predictions", "run_id", 16)
