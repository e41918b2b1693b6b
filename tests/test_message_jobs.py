"""Tests for the jobs that write, decode and validate JSON Lines messages."""

import random

import pytest
from pyspark.sql import functions as F

from inkmill.plans import messages
from inkmill.sources import message_files
from inkmill.sources.messages import decode_records
from tests import brute_force as plain
from tests.odd_tables import (
    RECORD_KEYS,
    START_TIME,
    make_digits,
    encode_message,
    make_record,
)
from tests.support import Tables, assert_rows, write_table


def test_decode(spark, tables):
    samples = plain.stream_samples(tables)
    expected = plain.select_columns(
        samples, "message_id", "record_no", "pixels", "label"
    )

    assert_rows(messages.message_decode(spark, tables.path), expected)


def test_rejects(spark, tables, out):
    expected = []
    for line in plain.lines(tables):
        reasons = enumerate(reason for _, reason in line["records"] or [])
        for record_no, reason in (
            [(-1, "bad_message")] if line["records"] is None else reasons
        ):
            if reason:
                expected.append(
                    {
                        "message_id": line["message_id"],
                        "record_no": record_no,
                        "sender_id": line["sender_id"],
                        "reason": reason,
                    }
                )

    assert_rows(messages.message_rejects(spark, tables.path, out.root), expected)
    assert_rows(
        out.read("quarantine").filter("record_no = -1"),
        [
            {"message_id": line["message_id"], "text": line["payload"]}
            for line in plain.lines(tables)
            if line["records"] is None
        ],
    )


def test_key_check(spark, tables):
    expected = []
    for sample in plain.stream_samples(tables):
        mismatch_indices = [
            index
            for index, key in enumerate(sample["keys"])
            if key != RECORD_KEYS[index]
        ]
        if mismatch_indices:
            expected.append(
                {
                    "message_id": sample["message_id"],
                    "record_no": sample["record_no"],
                    "sender_id": sample["sender_id"],
                    "problem": (
                        "reordered"
                        if set(sample["keys"]) == set(RECORD_KEYS)
                        else "renamed"
                    ),
                    "n_misplaced": len(mismatch_indices),
                    "first_place": mismatch_indices[0],
                    "found_key": sample["keys"][mismatch_indices[0]],
                }
            )

    assert_rows(messages.message_key_check(spark, tables.path), expected)


def test_decode_handles_single_character_corruption(spark, tmp_path):
    # Synthetic input: a valid message corrupted near its start, middle or end.
    line = encode_message(
        [make_record(image, int(label)) for image, label in zip(*make_digits(2))]
    )
    rng = random.Random(0)
    offsets = [0, line.index('}, "1"') - 12, len(line) - 25]
    rows = []
    for message_id in range(400):
        index = rng.choice(offsets) + rng.randrange(26)
        replacement = rng.choice(["", *'0099-.e ,:"{}'])
        rows.append(
            (
                message_id,
                1,
                "train",
                START_TIME,
                line[:index] + replacement + line[index + rng.randrange(2) :],
            )
        )
    write_table(
        tmp_path, "stream_messages", [row for row in rows if row[-1].count('"0"') < 2]
    )

    samples = plain.stream_samples(Tables(tmp_path))

    assert 50 < len(samples) < 700
    assert_rows(
        messages.message_decode(spark, str(tmp_path)),
        plain.select_columns(samples, "message_id", "record_no", "pixels", "label"),
    )


def test_invalid_utf8_is_flagged_as_bad_message(spark):
    # Synthetic input: a JSON object containing a byte that is invalid in UTF-8.
    lines_df = spark.range(1).withColumn(
        "payload", F.lit(b'{"\xff": 1}').cast("string")
    )

    assert_rows(decode_records(lines_df), [{"record_no": -1, "reason": "bad_message"}])


def test_replay_is_idempotent_and_preserves_order(spark, tables, tmp_path):
    expected, expected_lines = [], []
    train_samples = plain.filter_samples(plain.idx_samples(tables), "train")
    for folder_id, samples in plain.group_rows(
        train_samples, lambda sample: sample["folder_id"]
    ).items():
        batches = plain.chunk_rows(samples, 16, keep_rest=False)
        for message_no, batch in enumerate(batches * 2):
            expected_lines.append(
                encode_message(
                    [make_record(sample["pixels"], sample["label"]) for sample in batch]
                )
            )
            expected.append(
                {
                    "folder_id": folder_id,
                    "epoch": message_no // len(batches),
                    "message_no": message_no,
                    "line_bytes": len(expected_lines[-1]),
                    "line_sha256": plain.sha256(expected_lines[-1]),
                }
            )

    for _ in range(2):
        result_df = messages.replay_idx_to_messages(spark, tables.path, str(tmp_path))

    assert_rows(result_df, expected)
    output_text = "".join(
        file.read_text() for file in sorted((tmp_path / "lines").glob("train/*"))
    )
    assert plain.sha256(output_text) == plain.sha256(
        "".join(f"{line}\n" for line in expected_lines)
    )


@pytest.mark.parametrize("change", [{"batch_size": 8}, {"epochs": 1}])
def test_replay_raises_on_conflicting_existing_output(
    spark, built, tmp_path, monkeypatch, change
):
    monkeypatch.setattr(message_files, "SAMPLES_PER_FILE", 32)
    messages.replay_idx_to_messages(spark, built.path, str(tmp_path))
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.jsonl")}

    with pytest.raises(FileExistsError, match="earlier run"):
        messages.replay_idx_to_messages(spark, built.path, str(tmp_path), **change)

    assert {
        file: file.read_bytes() for file in tmp_path.rglob("*.jsonl")
    } == original_files


def test_invalid_records_preserve_raw_text(spark):
    # Synthetic input: records whose text would change if parsed and re-serialized.
    raw_records = ['{"a":1e999 }', '[1.50,"}\\" é"]', "-0"]
    line = ' {"0" :%s, "\\":":\t%s ,"2": %s }' % tuple(raw_records)

    records_df = decode_records(spark.range(1).withColumn("payload", F.lit(line)))

    assert_rows(
        records_df,
        [{"record_no": n, "text": text} for n, text in enumerate(raw_records)],
    )


def test_encode_decode_round_trip(spark, built, out):
    messages.message_encode(spark, built.path, out.root, batch_size=7)

    lines_df = spark.read.text(out.path("lines/test")).toDF("payload")

    batches = plain.chunk_rows(
        plain.filter_samples(plain.digit_samples(built), "test", True),
        7,
        keep_rest=False,
    )
    assert_rows(
        decode_records(lines_df),
        [
            {
                "record_no": record_no,
                "label": sample["label"],
                "image": bytes(pixel % 256 for pixel in sample["pixels"]),
            }
            for batch in batches
            for record_no, sample in enumerate(batch)
        ],
    )
