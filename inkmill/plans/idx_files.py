"""Jobs that validate, load and write gzipped IDX files.

``data_dir`` contains either the ``idx_files`` table or folders of raw IDX files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.functions.features import with_pixel_arrays
from inkmill.functions.splits import explode_splits
from inkmill.operators.numbering import number_rows, running_totals
from inkmill.operators.screening import screened
from inkmill.plans import inputs
from inkmill.sources import idx
from inkmill.sources.idx_folders import read_deliveries, write_shards
from inkmill.sources.workspace import Workspace


def idx_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each file's name, compression, header and length; write failures to ``refused``."""
    out = Workspace.for_job(spark, "idx_file_audit", output_dir)
    audit = out.write("audit", idx.audit_files(read_deliveries(spark, data_dir)))
    out.save("refused", audit.filter(F.col("status") != idx.OK).drop("n_items"))
    return audit


def idx_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each folder and split has valid image and label files with matching counts."""
    input_files = read_deliveries(spark, data_dir)
    expected_pairs = (
        input_files.select("folder_id").distinct().withColumn("split", explode_splits())
    )
    pairs = idx.validate_pairs(input_files)
    return expected_pairs.join(pairs, ["folder_id", "split"], "left").selectExpr(
        "folder_id",
        "split",
        "n_images",
        "n_labels",
        "coalesce(status, 'missing') AS status",
    )


def idx_image_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the current valid image files, one row per image, whether or not they have labels."""
    out = Workspace.for_job(spark, "idx_image_scan", output_dir)
    return with_pixel_arrays(
        idx.rebalance_samples(_read_items(spark, data_dir, idx.IMAGES, out))
    )


def idx_label_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the current valid label files, one row per label."""
    out = Workspace.for_job(spark, "idx_label_scan", output_dir)
    return _read_items(spark, data_dir, idx.LABELS, out)


def idx_load_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the samples from all valid file pairs to a table, numbered sequentially per split."""
    out = Workspace.for_job(spark, "idx_load_samples", output_dir)
    samples = with_pixel_arrays(
        idx.rebalance_samples(_read_numbered_samples(spark, data_dir, out))
    )
    columns = ["folder_id", "split", "ordinal", "sample_no", "pixels", "label"]
    return out.write("samples", samples.select(*columns), ["split"])


def idx_reshard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shard_size: int = 500,
) -> DataFrame:
    """Rewrite folders as evenly sized ``shards`` in sample order. Return one row per shard."""
    out = Workspace.for_job(spark, "idx_reshard", output_dir)
    target = out.child("shards")
    numbered = _read_numbered_samples(spark, data_dir, out).withColumn(
        "ordinal", F.col("sample_no")
    )
    shards = write_shards(numbered, target, shard_size, origin="folder_id")
    return shards.write(target).select(
        "split",
        "shard_no",
        "n_items",
        "first_folder_id",
        "last_folder_id",
        "images_sha256",
        "labels_sha256",
    )


def export_idx_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shard_size: int = 1000,
) -> DataFrame:
    """Export ``digit_samples`` as IDX ``shards`` in ascending ID order. Return one row per file."""
    out = Workspace.for_job(spark, "export_idx_dataset", output_dir)
    target = out.child("shards")
    with screened(inputs.digit_samples(spark, data_dir), out) as samples:
        numbered = number_rows(samples, ["split"], ["sample_id"])
        shards = write_shards(numbered, target, shard_size).write(target)
    file_structs = [
        F.struct(
            kind.name_of_split().alias("file_name"),
            "n_items",
            F.expr(f"{kind.header_bytes} + n_items * {kind.item_bytes}").alias(
                "raw_bytes"
            ),
            F.col(f"{kind.item}s_sha256").alias("raw_sha256"),
        )
        for kind in idx.FILE_KINDS
    ]
    return shards.select("split", "shard_no", F.inline(F.array(*file_structs)))


def _read_items(
    spark: SparkSession, data_dir: str, kind: idx.FileKind, out: Workspace
) -> DataFrame:
    input_files = read_deliveries(spark, data_dir)
    return idx.scan(
        idx.quarantine_invalid(idx.validate_files(input_files, kind), out),
        input_files,
        [kind],
    )


def _read_numbered_samples(
    spark: SparkSession, data_dir: str, out: Workspace
) -> DataFrame:
    """Read samples from valid file pairs, assigning ``sample_no`` by folder, then file position.

    Folders are ordered by path when read from storage, and by ID when read from a table.
    Offsets are computed per pair from the header counts, which avoids sorting the images.
    """
    input_files = read_deliveries(spark, data_dir)
    validated_pairs = idx.validate_pairs(input_files).withColumn(
        "place", F.col("folder_id")
    )
    if "folder" in validated_pairs.columns:
        validated_pairs = validated_pairs.orderBy("folder").withColumn(
            "place", F.monotonically_increasing_id()
        )
    pair_offsets = running_totals(
        idx.quarantine_invalid(validated_pairs, out), ["split"], ["place"], ["n_images"]
    )
    samples = idx.scan(
        out.write("offsets", pair_offsets), input_files, carried=["n_images_before"]
    )
    return samples.withColumn("sample_no", F.expr("n_images_before + ordinal"))
