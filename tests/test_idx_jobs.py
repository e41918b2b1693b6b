"""Tests for the jobs that validate, load and write IDX files."""

import gzip

import pytest

from inkmill.plans import idx_files
from inkmill.sources import idx
from tests import brute_force as plain
from tests.odd_tables import (
    START_TIME,
    make_digits,
    encode_image_file,
    encode_label_file,
)
from tests.support import assert_rows, collect_rows, write_table

SAMPLE_COLUMNS = ("folder_id", "split", "ordinal", "pixels", "label")


def test_file_audit(spark, tables, out):
    current_file_ids = {row["file_id"] for row in plain.current_files(tables).values()}
    expected = []
    for row in plain.deduplicate(tables["idx_files"], "file_id"):
        status, items = plain.read_idx(row)
        expected.append(
            {
                "file_id": row["file_id"],
                "folder_id": row["folder_id"],
                "file_name": row["file_name"],
                "is_current": row["file_id"] in current_file_ids,
                "status": status,
                "n_items": None if items is None else len(items),
            }
        )

    assert_rows(idx_files.idx_file_audit(spark, tables.path, out.root), expected)
    rejected = [row for row in expected if row["status"] != "ok"]
    assert_rows(
        out.read("refused"), plain.select_columns(rejected, "file_id", "status")
    )


def test_pair_audit(spark, tables):
    contents = plain.idx_contents(tables)
    expected = []
    for folder_id in {row["folder_id"] for row in tables["idx_files"]}:
        for split in ("train", "test"):
            files = [
                contents.get((folder_id, split, kind)) for kind in ("images", "labels")
            ]
            counts = [
                len(file[1]) if file and file[1] is not None else None for file in files
            ]
            status = (
                "missing"
                if None in files
                else (
                    "bad_file"
                    if None in counts
                    else "ok" if counts[0] == counts[1] else "count_mismatch"
                )
            )
            expected.append(
                {
                    "folder_id": folder_id,
                    "split": split,
                    "n_images": counts[0],
                    "n_labels": counts[1],
                    "status": status,
                }
            )

    assert_rows(idx_files.idx_pair_audit(spark, tables.path), expected)


@pytest.mark.parametrize(
    "job, kind, column",
    [
        (idx_files.idx_image_scan, "images", "pixels"),
        (idx_files.idx_label_scan, "labels", "label"),
    ],
)
def test_image_and_label_scans(spark, tables, out, job, kind, column):
    files = {
        key[:2]: file
        for key, file in plain.idx_contents(tables).items()
        if key[2] == kind
    }
    expected = [
        {"folder_id": folder_id, "split": split, "ordinal": ordinal, column: item}
        for (folder_id, split), (_, items) in files.items()
        for ordinal, item in enumerate(items or [])
    ]

    assert_rows(job(spark, tables.path, out.root), expected)
    rejected = [
        {"file_id": file_id} for file_id, items in files.values() if items is None
    ]
    assert_rows(out.read("refused"), rejected)


def test_load_samples(spark, tables, out):
    expected = [
        {**sample, "sample_no": sample_no}
        for split in ("train", "test")
        for sample_no, sample in enumerate(
            plain.select_columns(
                plain.filter_samples(plain.idx_samples(tables), split), *SAMPLE_COLUMNS
            )
        )
    ]

    assert_rows(idx_files.idx_load_samples(spark, tables.path, out.root), expected)
    assert out.exists("samples/split=train")


def test_reshard(spark, tables, out):
    expected = [
        {
            "split": split,
            "shard_no": shard_no,
            "first_folder_id": shard[0]["folder_id"],
            "last_folder_id": shard[-1]["folder_id"],
            **plain.summarize_shard(shard),
        }
        for split in ("train", "test")
        for shard_no, shard in enumerate(
            plain.chunk_rows(
                plain.filter_samples(plain.idx_samples(tables), split), 500
            )
        )
    ]

    assert_rows(idx_files.idx_reshard(spark, tables.path, out.root), expected)


def test_export_writes_expected_idx_bytes(spark, tmp_path):
    write_table(
        tmp_path,
        "digit_samples",
        [
            (9, None, [200] * 784, 258),
            (4, "test", [-1, 256, 300] + [0] * 781, 7),
            (5, "test", [1, 2], 7),
            (6, "train", [0] * 784, None),
        ],
    )

    idx_files.export_idx_dataset(spark, str(tmp_path), str(tmp_path / "new folder"))

    shards_dir = tmp_path / "new folder" / "shards"
    files = {
        file.name: gzip.decompress(file.read_bytes())
        for file in shards_dir.glob("*/shard-*/*")
    }
    assert files == {
        "t10k-images-idx3-ubyte.gz": (
            bytes.fromhex("00000803 00000002 0000001c 0000001c ff002c")
            + bytes(781)
            + b"\xc8" * 784
        ),
        "t10k-labels-idx1-ubyte.gz": bytes.fromhex("00000801 00000002 0702"),
    }
    assert_rows(
        spark.read.parquet(str(tmp_path / "new folder" / "set_aside")),
        [
            {"sample_id": 5, "reason": "wrong_length"},
            {"sample_id": 6, "reason": "no_label"},
        ],
    )


def test_exported_shards_match_manifest_after_reruns(spark, built, out, tmp_path):
    shards_dir = tmp_path / "out" / "shards"
    idx_files.export_idx_dataset(spark, built.path, out.root, shard_size=40)
    (shards_dir / "train" / "notes.txt").write_text("someone else's file")

    idx_files.export_idx_dataset(spark, built.path, out.root, shard_size=9)
    with pytest.raises(FileExistsError, match="earlier run"):
        idx_files.export_idx_dataset(spark, built.path, out.root, shard_size=40)

    manifest_folders = {
        row["folder"] for row in collect_rows(out.read("shards/manifest"))
    }
    assert {
        str(file.parent.relative_to(shards_dir)) for file in shards_dir.rglob("*.gz")
    } == manifest_folders
    assert (shards_dir / "train" / "notes.txt").exists()
    loaded_df = idx_files.idx_load_samples(spark, out.path("shards"))

    assert_rows(
        loaded_df,
        [
            {
                "split": split,
                "sample_no": sample_no,
                "label": sample["label"] % 256,
                "pixels": [pixel % 256 for pixel in sample["pixels"]],
            }
            for split in ("train", "test")
            for sample_no, sample in enumerate(
                plain.filter_samples(plain.digit_samples(built), split, True)
            )
        ],
    )


def test_images_and_labels_stay_aligned_across_chunks(spark, tmp_path):
    pixels, labels = make_digits(idx.ITEMS_PER_CHUNK + 50)
    write_table(
        tmp_path,
        "idx_files",
        [
            (
                1,
                1,
                idx.IMAGES.names["train"],
                START_TIME,
                gzip.compress(encode_image_file(pixels), 1),
            ),
            (
                2,
                1,
                idx.LABELS.names["train"],
                START_TIME,
                gzip.compress(encode_label_file(labels)),
            ),
        ],
    )

    loaded_rows = collect_rows(
        idx_files.idx_load_samples(spark, str(tmp_path)).orderBy("ordinal")
    )

    assert [row["pixels"] for row in loaded_rows] == pixels.tolist()
    assert [row["label"] for row in loaded_rows] == labels.tolist()
