"""Stream progress, persisted in a small state file so that triggers need not scan the history."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from inkmill.sources.workspace import Workspace

# Number of recent non-empty batches to track: over half an hour at the default interval.
RECENT_BATCHES = 1024

BATCHES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Progress:
    """The first and last batch IDs seen (``span``) and the latest with samples (``recent``)."""

    span: Sequence[int] = ()
    recent: Sequence[int] = ()

    @classmethod
    def before(cls, out: Workspace, trigger: int) -> "Progress":
        """Load the progress saved by the previous trigger."""
        return (
            cls(**json.loads(out.read_text(_get_state_file_name(trigger - 1))))
            if trigger
            else cls()
        )

    def advance(
        self,
        out: Workspace,
        trigger: int,
        seen_batch_ids: Sequence[int],
        non_empty_batch_ids: Sequence[int] = (),
    ) -> "Progress":
        """Save and return the progress updated with this trigger's batch IDs."""
        batch_ids = [*self.span, *seen_batch_ids]
        updated = Progress(
            [min(batch_ids), max(batch_ids)] if batch_ids else [],
            sorted({*self.recent, *non_empty_batch_ids})[-RECENT_BATCHES:],
        )
        out.write_text(_get_state_file_name(trigger), json.dumps(vars(updated)))
        return updated

    def passed_since(self, earlier: "Progress", spark: SparkSession) -> DataFrame:
        """Return each ``batch_id`` in the current span that is not in the ``earlier`` span."""
        first, last = self.span or (0, -1)
        prev_first, prev_last = earlier.span or (first, first - 1)
        lower_df, upper_df = (
            spark.range(start, end, 1, 1 + (end - start) // BATCHES_PER_TASK)
            for start, end in ((first, prev_first), (prev_last + 1, last + 1))
        )
        return (lower_df.union(upper_df) if first < prev_first else upper_df).toDF(
            "batch_id"
        )


def _get_state_file_name(trigger: int) -> str:
    """Alternate between two state files so that a retried trigger can read its starting state."""
    return f"progress-{trigger % 2}.json"
