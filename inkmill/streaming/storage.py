"""Write samples from the message stream to a training table or an archive of IDX files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkmill.functions.features import with_feature_arrays
from inkmill.operators.numbering import number_rows
from inkmill.sources.files import MANIFEST
from inkmill.sources.idx_folders import write_shards
from inkmill.sources.workspace import Workspace
from inkmill.streaming.batches import (
    SAMPLE_KEYS,
    Arrival,
    IntakeConfig,
    start_batch_stream,
)

TRAINING_TABLE_SCHEMA = (
    "message_id BIGINT, record_no INT, batch_id BIGINT, split STRING, image ARRAY<DOUBLE>, "
    "label INT"
)
ARCHIVE_MANIFEST_SCHEMA = (
    "split STRING, batch_id BIGINT, shard_no BIGINT, n_items BIGINT, images_sha256 STRING, "
    "labels_sha256 STRING"
)


def append_training_table(
    lines_df: DataFrame, out: Workspace, config: IntakeConfig = IntakeConfig(split=None)
) -> StreamingQuery:
    """Append each sample's features exactly once to ``training_table``, partitioned by split."""

    def append_samples(arrival: Arrival) -> None:
        features_df = with_feature_arrays(arrival.new_samples())
        output_df = features_df.withColumn("trigger_no", F.lit(arrival.trigger))
        out.replace_partitions("training_table", output_df, ["split", "trigger_no"])

    return start_batch_stream(lines_df, out, config, append_samples)


def read_training_table(out: Workspace) -> DataFrame:
    """Read the samples written by ``append_training_table``."""
    return out.read("training_table", TRAINING_TABLE_SCHEMA)


def archive(
    lines_df: DataFrame, out: Workspace, shard_size: int, live: bool = False
) -> StreamingQuery:
    """Write each batch's samples as IDX shards under ``shards/<split>/<batch>``.

    Late-arriving samples are sorted into their batch, so that batch's shards are rewritten.
    """

    def rewrite_shards(arrival: Arrival) -> None:
        numbered = number_rows(arrival.samples(), ["split", "batch_id"], SAMPLE_KEYS)
        shards = write_shards(numbered, out.child("shards"), shard_size, ["batch_id"])
        arrival.save(f"shards/{MANIFEST}", shards.listing)

    return start_batch_stream(
        lines_df, out, IntakeConfig(split=None, live=live), rewrite_shards
    )


def read_archive_manifest(out: Workspace) -> DataFrame:
    """Read the manifest, which has one row per shard written by ``archive``."""
    return out.read(f"shards/{MANIFEST}", ARCHIVE_MANIFEST_SCHEMA)
