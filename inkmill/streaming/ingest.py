"""Incrementally ingest a stream of IDX file deliveries into a sample table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkmill.functions.features import with_pixel_arrays
from inkmill.session import run_concurrently
from inkmill.sources import idx
from inkmill.sources.keyed_table import KeyedTable
from inkmill.sources.workspace import Workspace
from inkmill.streaming import runner

SAMPLE_SCHEMA = (
    "folder_id BIGINT, split STRING, ordinal BIGINT, pixels ARRAY<INT>, label INT, "
    "image_file_id BIGINT, label_file_id BIGINT"
)

FOLDERS_PER_PARTITION = 256
FOLDERS_PER_FILE = 32
# Trigger interval at which a live job rewrites the changed partitions of its tables.
REFRESH_SECONDS = 60


def ingest_deliveries(
    deliveries: DataFrame, out: Workspace, live: bool = False
) -> StreamingQuery:
    """Keep the ``samples`` table in sync with the valid IDX pairs delivered so far.

    The ``files`` table holds each folder's current files, including those still missing their
    counterpart. Each delivery revalidates its pair, writes the result to ``pairs`` and replaces
    the pair's samples, or deletes them if the pair is no longer valid.
    """
    files_table, pairs_table, samples_table = (
        _get_table(out, name) for name in ("files", "pairs", "samples")
    )

    def on_trigger(micro_batch: DataFrame, trigger: int) -> None:
        file_updates = idx.current_files(micro_batch)
        files_table.accumulate(file_updates, idx.current_files, trigger)
        current_files = files_table.matching(
            file_updates.select("folder_id", "split"), file_updates.schema
        )
        current_files = current_files.withColumn("copy_id", F.col("file_id"))
        pairs = out.write("last_checked", idx.validate_pairs(current_files))
        pair_keys = pairs.select("folder_id", "split")
        valid_pairs = pairs.filter(F.col("status") == idx.OK)
        samples = idx.scan(
            valid_pairs, current_files, carried=["image_file_id", "label_file_id"]
        )
        # Co-locate adjacent folders to limit the file count, but split large folders across tasks.
        samples = samples.repartition(
            F.expr(f"folder_id div {FOLDERS_PER_FILE}"),
            F.expr(f"ordinal div {idx.ITEMS_PER_CHUNK}"),
        )
        run_concurrently(
            out.spark,
            lambda: samples_table.replace(
                pair_keys, with_pixel_arrays(samples), trigger
            ),
            lambda: pairs_table.replace(pair_keys, pairs, trigger),
        )

    return runner.start(deliveries, out, on_trigger, live, REFRESH_SECONDS)


def read_samples(out: Workspace) -> DataFrame:
    """Read the current contents of the ``samples`` table."""
    return _get_table(out, "samples").read(SAMPLE_SCHEMA)


def _get_table(out: Workspace, name: str) -> KeyedTable:
    return KeyedTable(
        out, name, "folder_id", FOLDERS_PER_PARTITION, ordered=name == "samples"
    )
