"""Write folders of gzipped IDX files as shards, and read them as deliveries."""

import gzip
import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.constants import TEST, TRAIN
from inkmill.functions.arrow import OutputSchema, to_matrix
from inkmill.operators.batching import assign_chunks
from inkmill.sources.files import MANIFEST, PlannedFiles, list_files, put_file
from inkmill.sources.idx import IMAGES, KIND_BY_FILE_NAME, FILE_KINDS, LABELS
from inkmill.sources.tables import read_table
from inkmill.sources.workspace import Workspace

# Each shard is built in a single task; this many images take about 200 MB.
MAX_SHARD_SIZE = 250_000


def write_shards(
    samples: DataFrame,
    target: Workspace,
    shard_size: int,
    group_cols: Sequence[str] = (),
    origin: str | None = None,
) -> PlannedFiles:
    """Plan one folder with an image file and a label file for every ``shard_size`` samples.

    ``samples`` must contain ``split``, the ``group_cols``, an ``ordinal`` within each such group,
    ``image`` as bytes and ``label``, which is stored modulo 256. The listing has one row per shard:
    ``shard_no``, ``folder`` (relative to ``target``), ``n_items``, the SHA-256 of each file's
    uncompressed bytes, and the first and last values of the column named by ``origin``.
    """
    if shard_size > MAX_SHARD_SIZE:
        raise ValueError(
            f"a shard holds at most {MAX_SHARD_SIZE} samples, not {shard_size}"
        )
    keys = ["split", *group_cols, "shard_no", "folder"]
    origin_cols = [origin] if origin else []
    folder = F.concat_ws(
        "/", "split", *group_cols, F.format_string("shard-%010d", "shard_no")
    )
    shards = assign_chunks(samples, shard_size, "shard_no").withColumn("folder", folder)
    shards = shards.select(*keys, *origin_cols, "slot", "image", "label")
    fields = "n_items BIGINT, images_sha256 STRING, labels_sha256 STRING"
    fields += "".join(
        f", first_{name} BIGINT, last_{name} BIGINT" for name in origin_cols
    )
    output_schema = OutputSchema(shards, keys, fields)
    root = target.root

    def write_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("slot")
        split, folder = (shard[key][0].as_py() for key in ("split", "folder"))
        summary = {"n_items": [shard.num_rows]}
        payloads = (
            (IMAGES, to_matrix(shard["image"])),
            (LABELS, shard["label"].to_numpy()),
        )
        for kind, items in payloads:
            content = kind.header(shard.num_rows) + items.astype(np.uint8).tobytes()
            compressed = gzip.compress(content, compresslevel=3, mtime=0)
            put_file(f"{root}/{folder}/{kind.names[split]}", compressed)
            summary[f"{kind.item}s_sha256"] = [hashlib.sha256(content).hexdigest()]
        for name in origin_cols:
            summary[f"first_{name}"] = [shard[name][0].as_py()]
            summary[f"last_{name}"] = [shard[name][-1].as_py()]
        return output_schema.summarize(shard, summary)

    paths = F.explode(
        F.array(
            *[F.concat_ws("/", "folder", kind.name_of_split()) for kind in FILE_KINDS]
        )
    )
    path_pattern = (
        rf"({TRAIN}|{TEST})/(-?\d+/)*shard-\d+/({'|'.join(KIND_BY_FILE_NAME)})"
    )
    listing = shards.groupBy(*keys).applyInArrow(write_shard, output_schema.schema)
    return PlannedFiles(target, path_pattern, shards.select(paths), listing)


def read_folders(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the files under ``root`` as deliveries, including their ``folder`` path.

    IDs are path hashes, so they are stable when other folders are added or removed. If ``root``
    was written by an export, only the shards in its manifest are read.
    """
    source = Workspace(spark, root)
    files = list_files(source).withColumn(
        "folder", F.regexp_replace("relative", "/?[^/]*$", "")
    )
    if source.exists(MANIFEST):
        files = files.join(
            source.read(MANIFEST, "folder STRING"), "folder", "left_semi"
        )
    return files.selectExpr(
        "xxhash64(relative) AS file_id",
        "xxhash64(relative) AS copy_id",
        "shiftrightunsigned(xxhash64(folder), 1) AS folder_id",
        "folder",
        "substring_index(relative, '/', -1) AS file_name",
        "modificationTime AS modified_at",
        "content AS file_bytes",
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``idx_files`` table in ``data_dir``, falling back to the files under that folder."""
    if Workspace(spark, data_dir).exists("idx_files.parquet"):
        row_location = F.struct("_metadata.file_path", "_metadata.row_index")
        return read_table(spark, data_dir, "idx_files").withColumn(
            "copy_id", row_location
        )
    return read_folders(spark, data_dir)
