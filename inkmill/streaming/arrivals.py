"""Deduplicate a stream, no matter how late rows or their duplicates arrive."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from inkmill.sources.workspace import Workspace

# Skip rebalancing for up to this many periods; each task may then write its own file per period.
REBALANCE_PERIOD_THRESHOLD = 16


def get_period_index(timestamp_col: str, period_seconds: float) -> Column:
    """Return the index of the tumbling window containing a timestamp (start inclusive)."""
    period_micros = int(period_seconds * 1_000_000)
    if period_micros < 1:
        raise ValueError(
            f"a period must be longer than 0 seconds, not {period_seconds!r}"
        )
    micros_expr = f"unix_micros({timestamp_col})"
    return F.expr(
        f"({micros_expr} - pmod({micros_expr}, {period_micros}L)) div {period_micros}L"
    )


def rebalance_by_period(
    df: DataFrame, period_col: str, periods: Sequence[int]
) -> DataFrame:
    """Rebalance by ``period_col`` before a write that spans many periods, to avoid small files.

    This matters when a trigger catches up on a backlog. Spark still splits large partitions.
    """
    return (
        df.hint("rebalance", period_col)
        if len(periods) > REBALANCE_PERIOD_THRESHOLD
        else df
    )


@dataclass(frozen=True)
class ArrivalLog:
    """A table of deduplicated stream rows, partitioned by ``period`` and then by trigger.

    A watermark would drop late rows, and ``dropDuplicates`` without one keeps unbounded state on
    the executors and shuffles all duplicates of a row to one task. Duplicates share a timestamp,
    so each trigger only needs to check the periods that it has rows for.
    """

    out: Workspace
    name: str
    period: str
    keys: Sequence[str]

    def append(self, df: DataFrame, trigger: int, periods: Sequence[int]) -> None:
        """Store the rows not seen in an earlier trigger. All rows must fall within ``periods``."""
        if not periods:
            return
        dedup_keys = [self.period, *self.keys]
        new_df = df.dropDuplicates(dedup_keys)
        partition_dirs = (f"{self.name}/{self.period}={period}" for period in periods)
        if trigger and any(map(self.out.exists, partition_dirs)):
            # IDs tend to increase over time, so a range filter lets the scan skip most of a period.
            min_key, max_key = df.agg(F.min(self.keys[0]), F.max(self.keys[0])).first()
            candidates = self._read(periods, df.schema).filter(
                F.col(self.keys[0]).between(min_key, max_key)
            )
            existing_df = candidates.filter(F.col("trigger_no") < trigger)
            new_df = new_df.join(existing_df, dedup_keys, "left_anti")
        output_df = rebalance_by_period(new_df, self.period, periods).withColumn(
            "trigger_no", F.lit(trigger)
        )
        self.out.replace_partitions(self.name, output_df, [self.period, "trigger_no"])

    def admit(self, df: DataFrame, trigger: int) -> DataFrame:
        """``append`` a trigger's rows and return the new ones."""
        periods = [period for (period,) in df.select(self.period).distinct().collect()]
        self.append(df, trigger, periods)
        return self.read(periods, df.schema, trigger)

    def read(
        self, periods: Iterable[int], schema: StructType, trigger: int | None = None
    ) -> DataFrame:
        """Read the rows in ``periods``, optionally only those first seen in ``trigger``."""
        df = self._read(periods, schema)
        if trigger is not None:
            df = df.filter(F.col("trigger_no") == trigger)
        return df.drop("trigger_no")

    def periods(self) -> list[int]:
        """List the non-empty periods in ascending order."""
        return self.out.partitions(self.name, self.period)

    def _read(self, periods: Iterable[int], schema: StructType) -> DataFrame:
        log_schema = StructType([*schema.fields, StructField("trigger_no", LongType())])
        return self.out.read_partitions(self.name, self.period, periods, log_schema)
