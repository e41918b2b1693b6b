"""Ingestion shared by all trainers: turn a stream of lines into batches of samples.

A batch holds the samples received in one time interval. It is not the same as a Spark trigger: a
trigger may contain lines from many batches, and a late line reopens an old batch. Each trigger
decodes its lines, appends new samples to the ``samples`` table and invalid records to
``quarantine``, and passes the changed batches to the job's callback. The callback overwrites those
batches' results, so the output does not depend on trigger boundaries, arrival order or restarts.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from inkmill.constants import BATCH_SECONDS, TRAIN
from inkmill.functions.splits import in_split, normalize_split
from inkmill.functions.transforms import DEFAULT_TRANSFORMS, Step, preprocess_images
from inkmill.session import cached, run_concurrently
from inkmill.sources import messages
from inkmill.sources.workspace import Workspace, create_empty_df
from inkmill.streaming import runner
from inkmill.streaming.arrivals import ArrivalLog, rebalance_by_period, get_period_index
from inkmill.streaming.progress import RECENT_BATCHES, Progress

# Unique key of a sample within its batch. Also defines the sort order of samples.
SAMPLE_KEYS = ("message_id", "sender_id", "record_no")


@dataclass(frozen=True)
class IntakeConfig:
    """Settings for how a job filters, batches and preprocesses its input lines.

    A ``split`` of None selects both splits. Lines have the columns of the ``stream_messages``
    table; without IDs, every line is treated as new. With ``by_trigger``, only ``payload`` is
    required: each trigger forms one batch, which is never reopened. A ``live`` job triggers every
    ``batch_seconds`` until it is stopped; other jobs stop once their input is exhausted.
    """

    split: str | None = TRAIN
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS
    batch_seconds: float = BATCH_SECONDS
    by_trigger: bool = False
    live: bool = False


@dataclass(frozen=True)
class Arrival:
    """Per-trigger context passed to a job's callback."""

    out: Workspace
    log: ArrivalLog
    trigger: int
    # IDs of the batches that received samples, in ascending order.
    changed: list[int]
    before: Progress
    after: Progress
    intake: IntakeConfig
    sample_schema: StructType
    report_schema: str | None

    def narrowed(
        self, subdir: str, split: str, report_schema: str | None = None
    ) -> "Arrival":
        """Return a copy that is restricted to one split and writes its results to ``subdir``."""
        intake = replace(self.intake, split=split)
        return replace(
            self, out=self.out.child(subdir), intake=intake, report_schema=report_schema
        )

    def received(
        self, batch_ids: Sequence[int] | None = None, trigger: int | None = None
    ) -> DataFrame:
        """Read the raw samples of ``batch_ids``, which defaults to the changed batches.

        If ``trigger`` is given, return only the samples first seen in that trigger.
        """
        batch_ids = self.changed if batch_ids is None else batch_ids
        df = self.log.read(batch_ids, self.sample_schema, trigger)
        return (
            df if self.intake.split is None else df.filter(in_split(self.intake.split))
        )

    def samples(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Return the ``received`` samples with the configured transforms applied."""
        return preprocess_images(self.received(batch_ids), self.intake.transforms)

    def held_samples(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager for the changed batches' ``samples``.

        With non-default transforms, the samples are cached so that they are transformed only once.
        """
        samples = self.samples()
        uses_default_transforms = tuple(self.intake.transforms) == DEFAULT_TRANSFORMS
        return nullcontext(samples) if uses_default_transforms else cached(samples)

    def new_samples(self) -> DataFrame:
        """Return the preprocessed samples first seen in this trigger."""
        return preprocess_images(
            self.received(trigger=self.trigger), self.intake.transforms
        )

    def filled_from(self, batch_id: int) -> list[int]:
        """List the IDs of non-empty batches from ``batch_id`` onwards, in ascending order."""
        return sorted(
            takewhile(lambda other_id: other_id >= batch_id, self._filled_backwards())
        )

    def filled_before(self, batch_id: int) -> Iterator[int]:
        """Iterate over the IDs of non-empty batches before ``batch_id``, in descending order."""
        return (
            other_id for other_id in self._filled_backwards() if other_id < batch_id
        )

    def save(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's ``batch_id`` partitions that are present in ``df``."""
        self.out.replace_partitions(
            name, rebalance_by_period(df, "batch_id", self.changed), ["batch_id"]
        )

    def write(
        self, name: str, df: DataFrame, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """``save`` the rows and read back ``batch_ids``, which defaults to the changed batches."""
        self.save(name, df)
        batch_ids = self.changed if batch_ids is None else batch_ids
        return self.out.read_partitions(name, "batch_id", batch_ids, df.schema)

    def report(self, scores: DataFrame) -> None:
        """Write one row of ``scores`` per batch to ``reports``, superseding earlier rows.

        Empty batches that the stream has now advanced past get a row with a count of 0. A live
        job also prints the new rows, since it runs indefinitely and never returns them.
        """
        elapsed_batches = self.after.passed_since(self.before, self.out.spark)
        report_df = elapsed_batches.join(scores, "batch_id", "full").fillna(
            0, ["n_rows"]
        )
        saved_df = self.out.write(
            f"reports/trigger_no={self.trigger}",
            report_df.to(StructType.fromDDL(self.report_schema)),
        )
        if self.intake.live:
            saved_df.orderBy("batch_id").show()

    def _filled_backwards(self) -> Iterator[int]:
        """Yield the IDs of non-empty batches in descending order.

        The full log is listed only when a late line predates all recently tracked batches.
        """
        recent_ids = self.after.recent
        yield from reversed(recent_ids)
        if len(recent_ids) == RECENT_BATCHES:
            yield from (
                batch_id
                for batch_id in reversed(self.log.periods())
                if batch_id < recent_ids[0]
            )


def start_batch_stream(
    lines: DataFrame,
    out: Workspace,
    intake: IntakeConfig,
    on_arrival: Callable[[Arrival], None],
    report_schema: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``on_arrival`` whenever batches receive samples."""
    if "split" not in lines.columns:
        lines = lines.withColumn("split", F.lit(intake.split).cast("string"))
    if intake.split is not None:
        lines = lines.filter(in_split(intake.split))
    sample_log, quarantine = (
        ArrivalLog(out, name, "batch_id", SAMPLE_KEYS)
        for name in ("samples", "quarantine")
    )

    def on_trigger(micro_batch: DataFrame, trigger: int) -> None:
        with cached(
            messages.decode_records(_assign_ids(micro_batch, intake, trigger))
        ) as records:
            batch_counts = (
                records.groupBy("batch_id")
                .agg(F.count("label"), F.count("reason"))
                .collect()
            )
            changed_batch_ids = sorted(
                batch_id for batch_id, n_valid, _ in batch_counts if n_valid
            )
            error_batch_ids = [
                batch_id for batch_id, _, n_rejected in batch_counts if n_rejected
            ]
            prev_progress = Progress.before(out, trigger)
            progress = prev_progress.advance(
                out, trigger, [row.batch_id for row in batch_counts], changed_batch_ids
            )
            samples = messages.get_valid_samples(records)
            arrival = Arrival(
                out,
                sample_log,
                trigger,
                changed_batch_ids,
                prev_progress,
                progress,
                intake,
                samples.schema,
                report_schema,
            )

            def process_samples() -> None:
                if changed_batch_ids:
                    sample_log.append(samples, trigger, changed_batch_ids)
                    on_arrival(arrival)
                elif (
                    report_schema
                    and batch_counts
                    and progress.span != prev_progress.span
                ):
                    arrival.report(create_empty_df(out.spark, report_schema))

            rejected_df = messages.get_rejected_records(records)
            run_concurrently(
                out.spark,
                process_samples,
                lambda: quarantine.append(rejected_df, trigger, error_batch_ids),
            )

    lines = lines.withColumn("split", normalize_split())
    return runner.start(lines, out, on_trigger, intake.live, intake.batch_seconds)


def read_reports(out: Workspace, schema: str) -> DataFrame:
    """Return the latest report for each batch that a job has logged in ``out``."""
    recency_rank = F.row_number().over(
        Window.partitionBy("batch_id").orderBy(F.desc("trigger_no"))
    )
    reports = out.read("reports", f"{schema}, trigger_no BIGINT")
    return (
        reports.withColumn("age", recency_rank)
        .filter("age = 1")
        .drop("age", "trigger_no")
    )


def _assign_ids(lines: DataFrame, intake: IntakeConfig, trigger: int) -> DataFrame:
    """Add ``batch_id``, and generate per-trigger sender and message IDs if they are missing."""
    trigger_no = F.lit(trigger).cast("bigint")
    batch_id = (
        trigger_no
        if intake.by_trigger
        else get_period_index("received_at", intake.batch_seconds)
    )
    defaults = {"sender_id": trigger_no, "message_id": F.monotonically_increasing_id()}
    lines = lines.withColumns(
        {k: v for k, v in defaults.items() if k not in lines.columns}
    )
    return lines.select(
        batch_id.alias("batch_id"), "split", "sender_id", "message_id", "payload"
    )
