"""Upserts into a plain Parquet table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkmill.sources.workspace import Workspace

MAX_PARTITIONS = 1024


@dataclass(frozen=True)
class KeyedTable:
    """A table range-partitioned by an integer key, where updates rewrite only affected partitions.

    IDs are assigned over time, so an update usually affects few ranges. The new partition data is
    staged before it overwrites the old. If the job fails between these steps, a retry publishes
    the staged data instead of applying the update twice.

    ``version`` numbers the updates from 0, like streaming batch IDs. It may be omitted for
    idempotent updates.
    """

    out: Workspace
    name: str
    range_key: str
    range_size: int
    # Whether incoming rows are already ordered by ``range_key``, which avoids a shuffle.
    ordered: bool = False

    def read(self, schema: str | StructType) -> DataFrame:
        """Read the table's current rows."""
        return self.out.read(self.name, schema)

    def matching(self, keys: DataFrame, schema: str | StructType) -> DataFrame:
        """Return the rows that match ``keys``, reading only the relevant partitions."""
        existing = self.out.read_partitions(
            self.name, "part", self._parts_of(keys), schema
        )
        return existing.join(keys, keys.columns, "left_semi")

    def upsert(
        self, rows: DataFrame, key_cols: Sequence[str], version: int | None = None
    ) -> None:
        """Insert ``rows``, replacing existing rows that match on ``key_cols``."""
        self.replace(rows.select(*key_cols), rows, version)

    def replace(
        self, keys: DataFrame, rows: DataFrame, version: int | None = None
    ) -> None:
        """Delete the rows matching ``keys`` and insert ``rows``, which need not cover every key."""

        def merge(existing: DataFrame) -> DataFrame:
            return existing.join(keys, keys.columns, "left_anti").unionByName(rows)

        self._change(keys, rows, merge, version)

    def accumulate(
        self, rows: DataFrame, agg_fn: Callable[[DataFrame], DataFrame], version: int
    ) -> None:
        """Aggregate ``rows`` into the table with ``agg_fn``, which must preserve the columns."""
        self._change(
            rows,
            agg_fn(rows),
            lambda existing: agg_fn(existing.unionByName(rows)),
            version,
        )

    def _change(
        self,
        affected_rows: DataFrame,
        initial_rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None,
    ) -> None:
        """Initialize the table with ``initial_rows``, or run ``merge_fn`` on affected partitions."""
        if version == 0 or not self.out.is_complete(self.name):
            self.out.save(self.name, self._with_part(initial_rows), ["part"])
            return
        schema = initial_rows.schema
        empty_df = initial_rows.limit(0)
        staging_table = f"{self.name}_staged"
        staged_path = f"{staging_table}/version={version or 0}"
        already_staged = self.out.is_complete(staging_table) and self.out.exists(
            staged_path
        )
        if already_staged:
            self._publish(staged_path, schema)
        partition_ids = self._parts_of(affected_rows)
        # Without a version, the staged data may belong to a different update.
        if version is None or not already_staged:
            merged = merge_fn(
                self.out.read_partitions(self.name, "part", partition_ids, schema)
            )
            merged = self._with_part(merged).withColumn("version", F.lit(version or 0))
            self.out.save(staging_table, merged, ["version", "part"])
            self._publish(staged_path, schema)
        for empty_partition in set(partition_ids) - set(
            self.out.partitions(staged_path, "part")
        ):
            self.out.save(f"{self.name}/part={empty_partition}", empty_df)
        if version is None:
            self.out.save(staging_table, empty_df)

    def _publish(self, staged_path: str, schema: StructType) -> None:
        rows = self.out.read(staged_path, schema).withColumn("part", self._part())
        self.out.replace_partitions(self.name, rows, ["part"])

    def _part(self) -> Column:
        return F.expr(f"pmod({self.range_key} div {self.range_size}, {MAX_PARTITIONS})")

    def _parts_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct partition IDs of ``rows`` (at most ``MAX_PARTITIONS`` values)."""
        return [part for (part,) in rows.select(self._part()).distinct().collect()]

    def _with_part(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("part", self._part())
        return rows if self.ordered else rows.hint("rebalance", "part")
