"""Small input tables covering edge cases and malformed rows.

All data is synthetic, including the deliberately corrupted files and messages.
"""

import gzip
import json
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np

from tests.support import write_table

START_TIME = datetime(2024, 5, 1, tzinfo=UTC)
SPLITS = ["train"] * 9 + ["test", "t10k", "Train", "train ", "", None, "prüfung"]
EXTREME_IDS = [-(2**63), -(2**40), -1, 2**31, 2**47, 2**63 - 1]
NAN, INF = float("nan"), float("inf")
RECORD_KEYS = [f"feature-{index}" for index in range(784)] + ["label"]

_DIGIT_MASKS = np.random.default_rng(7).random((10, 784)) < 0.15


def make_digits(count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate uint8 images and labels, with noise so the classes are not perfectly separable."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 10, count)
    foreground = _DIGIT_MASKS[labels] & (rng.random((count, 784)) < 0.6)
    foreground |= rng.random((count, 784)) < 0.05
    mislabelled = rng.random(count) < 0.02
    pixels = foreground * rng.integers(1, 256, (count, 784))
    return pixels.astype(np.uint8), np.where(mislabelled, (labels + 1) % 10, labels)


def normalize_pixels(pixels) -> np.ndarray:
    """Scale pixels to [0, 1] and standardize them with the MNIST mean and standard deviation."""
    return (np.asarray(pixels) / 255 - 0.1307) / 0.3081


def make_record(pixels, label) -> dict:
    """Build the message record for one sample."""
    return dict(zip(RECORD_KEYS, [*np.asarray(pixels).tolist(), label]))


def encode_message(records: list) -> str:
    """Serialize records as one JSON line, keyed by record index."""
    return json.dumps(dict(enumerate(records)))


def encode_image_file(pixels) -> bytes:
    """Encode images as an uncompressed IDX file."""
    return (
        struct.pack(">4i", 2051, len(pixels), 28, 28)
        + np.asarray(pixels, np.uint8).tobytes()
    )


def encode_label_file(labels) -> bytes:
    """Encode labels as an uncompressed IDX file."""
    return struct.pack(">2i", 2049, len(labels)) + bytes(
        int(label) % 256 for label in labels
    )


def build(folder: Path) -> Path:
    """Write every input table to ``folder``, each as three Parquet files."""
    for name, rows in {
        "digit_samples": _make_digit_samples(),
        "image_grids": _make_image_grids(),
        "training_rows": _make_training_rows(),
        "idx_files": _make_idx_files(),
        "stream_messages": _make_stream_messages(),
        "prediction_log": _make_prediction_log(),
        "trainer_runs": _make_trainer_runs(),
        "linear_models": _make_linear_models(),
        "cluster_centers": _make_cluster_centers(),
    }.items():
        for part in range(3):
            write_table(folder, name, rows[part::3], part)
    return folder


def _make_ids(count: int) -> list[int]:
    small_ids = np.random.default_rng(count).choice(
        20_000, count - len(EXTREME_IDS), replace=False
    )
    return EXTREME_IDS + small_ids.tolist()


def _make_labelled_samples(count: int, seed: int) -> list[tuple[list, int | None]]:
    """Generate samples with invalid labels, many duplicates and conflicting labels for an image."""
    pixels, labels = make_digits(count, seed)
    samples = list(zip(pixels.tolist(), labels.tolist()))
    for index, label in zip(range(0, count, 16), [None, 10, 255, -1, 300, None]):
        samples[index] = samples[index + 9] = (samples[index][0], label)
    return (
        samples
        + [samples[1]] * (count // 2)
        + [([0] * 784, label) for label in (3, 3, 4)]
    )


def _make_digit_samples() -> list[tuple]:
    samples = _make_labelled_samples(120, 1)
    valid = samples[2][0]
    out_of_range = [-1, 256, 300, -(2**31), 2**31 - 1] + valid[5:]
    edge_cases = [
        None,
        [],
        valid[:783],
        valid + [0],
        valid * 16,
        [None] + valid[1:],
        out_of_range,
        out_of_range[:-1] + [None],
        [None] * 784,
    ]
    samples += [(pixels, label) for pixels in edge_cases for label in (5, None)]
    ids = _make_ids(len(samples))
    return [
        (ids[n], SPLITS[n % len(SPLITS)], *sample) for n, sample in enumerate(samples)
    ]


def _make_image_grids() -> list[tuple]:
    valid_grids = [
        grid.reshape(28, 28).astype(float).tolist() for grid in make_digits(4, 2)[0]
    ]
    first = valid_grids[0]
    values = [
        -1.0,
        256.0,
        300.0,
        1.5,
        -2.75,
        -0.0,
        -0.5,
        255.9,
        2.0**31 - 0.5,
        0.5 - 2.0**31,
        2.0**31,
        -(2.0**31),
        3e38,
        NAN,
        INF,
        -INF,
        None,
    ]
    grids = (
        valid_grids
        + [[[value] + first[0][1:]] + first[1:] for value in values]
        + [
            None,
            [],
            [[]],
            [None],
            [None] + first[1:],
            first[:27],
            first + first[:1],
            [first[0] + [1.0], first[1][1:]] + first[2:],
            np.reshape(first, (14, 56)).tolist(),
            first,
        ]
    )
    ids = _make_ids(len(grids))
    return [(ids[n], grid, n % 11 or None) for n, grid in enumerate(grids)]


def _make_training_rows() -> list[tuple]:
    samples = [
        (normalize_pixels(pixels).tolist(), label)
        for pixels, label in _make_labelled_samples(120, 3)
    ]
    valid = samples[2][0]
    unquantized = [-0.43, 2.83, 0.123456, -0.4261] + valid[4:]
    edge_cases = [
        None,
        [],
        valid[:783],
        valid * 2,
        unquantized,
        [INF, None] + valid[2:],
    ]
    edge_cases += [valid[:-1] + [value] for value in (None, NAN, INF, -INF)]
    samples += [(image, label) for image in edge_cases for label in (5, None, 6)]
    ids = _make_ids(len(samples))
    return [
        (ids[n], (-2, 0, 3, 3, 9)[n % 5], SPLITS[n % len(SPLITS)], *sample)
        for n, sample in enumerate(samples)
    ]


def _make_idx_files() -> list[tuple]:
    pixels, labels = make_digits(620, 4)
    labels[3] = 255
    image_bytes = encode_image_file(pixels[:40])
    label_bytes = encode_label_file(labels[:40])
    compress = gzip.compress
    bad_checksum = bytearray(compress(image_bytes))
    bad_checksum[-6] ^= 1
    invalid_contents = [
        None,
        b"",
        image_bytes,
        compress(image_bytes)[:-30],
        bytes(bad_checksum),
        compress(image_bytes) + b"trailing",
        compress(b""),
        compress(image_bytes[:15]),
        compress(label_bytes),
        compress(image_bytes[:-1]),
        compress(image_bytes + b"\0"),
        compress(struct.pack(">4i", 2051, 40, 14, 56) + image_bytes[16:]),
        compress(struct.pack(">4i", 2051, -1, 28, 28)),
    ]
    rows = []

    def add_file(folder_id, prefix, kind, content, hour=0):
        name = f"{prefix}-{kind}-idx{3 if kind == 'images' else 1}-ubyte.gz"
        rows.append(
            (len(rows), folder_id, name, START_TIME + timedelta(hours=hour), content)
        )

    def add_file_pair(folder_id, prefix, start, end, hour=0):
        add_file(
            folder_id,
            prefix,
            "images",
            compress(encode_image_file(pixels[start:end])),
            hour,
        )
        add_file(
            folder_id,
            prefix,
            "labels",
            compress(encode_label_file(labels[start:end])),
            hour,
        )

    for folder_id, content in enumerate(invalid_contents, 100):
        add_file_pair(folder_id, "train", 0, 40)
        add_file(folder_id, "train", "images", content, hour=1)
    add_file_pair(-5, "train", 0, 70)
    add_file_pair(-5, "t10k", 70, 600)
    add_file_pair(2**50, "t10k", 600, 620)
    add_file_pair(1, "train", 0, 0)
    add_file_pair(2, "train", 100, 115)
    # Two versions with the same timestamp, then an older version with a higher file ID.
    add_file_pair(3, "train", 0, 33, hour=2)
    add_file_pair(3, "train", 33, 66, hour=2)
    add_file_pair(3, "train", 66, 90, hour=1)
    add_file(
        4, "train", "images", compress(image_bytes[:999]) + compress(image_bytes[999:])
    )
    add_file(4, "train", "labels", compress(encode_label_file([7] * 40)), hour=30)
    add_file(5, "train", "images", compress(image_bytes))
    add_file(5, "t10k", "labels", compress(label_bytes))
    add_file(6, "t10k", "images", compress(image_bytes))
    add_file(6, "t10k", "labels", compress(encode_label_file(labels[:39])))
    add_file(7, "Train", "images", compress(image_bytes))
    add_file(7, " train", "labels", None)
    return rows + rows[::5]


def _make_stream_messages() -> list[tuple]:
    records = [
        make_record(image, int(label)) for image, label in zip(*make_digits(190, 5))
    ]
    valid = records[0]
    line = encode_message(records[:2])
    pixel_values = [
        -1,
        256,
        300,
        1.5,
        -2.75,
        2**31 - 1,
        2**31,
        -(2**31),
        1e30,
        None,
        "17",
        "NaN",
        True,
        [1],
        {},
    ]
    edge_case_records = [
        *({**valid, "feature-5": value} for value in pixel_values),
        *(
            {**records[n], "label": value}
            for n, value in enumerate((7.0, 0.5, -3, 300, 2**31, None, "7", False), 1)
        ),
        {**valid, "feature-0": None, "label": 0.5},
        {**valid, "extra": 0},
        dict(list(valid.items())[1:]),
        dict(sorted(valid.items())),
        {"label": 1, **records[9]},
        {},
        None,
        4,
        [0, 1],
        json.dumps(valid),
        {key.title(): value for key, value in valid.items()},
    ]
    edge_case_lines = [
        None,
        "",
        " ",
        "{}",
        "[]",
        "null",
        "7",
        line[:-1],
        line[:500],
        line + line,
        line + " x",
        line.replace('"', "'"),
        line.replace(": 0,", ": NaN,", 1),
        line.replace(": 0,", ": 00,", 1),
        line.replace(": 0,", ": 1e999,", 1),
        line.replace(": 0,", ": 1E2,", 1),
        line.replace(": 0,", f": {'9' * 5000},", 1),
        line.replace(" ", ""),
        f" \t{line} ",
        line.replace("label", r"label"),
        line.replace('"0"', '"9"'),
        line[:-1] + ", }",
        encode_message(edge_case_records),
    ]
    lines = [("train", 0.5, encode_message(records[:3]))]
    for n in range(36):
        offset_seconds = (2.0, 3.999999, 4.0, 5.1, 10.2, 11.0)[n % 6]
        lines.append(
            (
                SPLITS[n * 3 % len(SPLITS)],
                offset_seconds,
                encode_message(records[5 * n : 5 * n + 5]),
            )
        )
    lines += [
        (("train", None)[n % 2], 2.5 + 2 * (n % 3), text)
        for n, text in enumerate(edge_case_lines)
    ]
    lines += [
        (
            "train",
            12.0,
            encode_message([{**record, "label": 7} for record in records[180:]]),
        ),
        ("train", 17.0, "{}"),
        ("test", -3.0, "cut"),
    ]
    ids = _make_ids(len(lines))
    sender_ids = (1, 1, 2, -7, 2**40)
    rows = [
        (
            ids[n],
            sender_ids[n % 5] if n else 9,
            split,
            START_TIME + timedelta(seconds=offset_seconds),
            text,
        )
        for n, (split, offset_seconds, text) in enumerate(lines)
    ]
    return rows + rows[::4] + [rows[1]] * 20


def _make_prediction_log() -> list[tuple]:
    rng = np.random.default_rng(6)
    classes = [*range(10), *range(10), 10, 255, -(2**31), None]

    def choose(values):
        return values[rng.integers(len(values))]

    rows = []
    for entry_id in [n * 37 for n in _make_ids(900)[6:]] + EXTREME_IDS:
        run_id = choose([1, 1, 1, 2, 3, 4, 5, 6, -40, 99])
        label = choose(classes)
        prediction = choose([label, label, choose(classes)])
        cluster_no = None
        if run_id in (2, 6):
            label = prediction = choose([0, 1, 2])
        elif run_id == 3:
            label, prediction = choose([(1, 2), (2, 1)])
        elif run_id in (4, 5):
            prediction = choose([None] * 5 + [3])
            cluster_no = choose([0, 2, 5, 11, None])
            label = None if cluster_no == 11 else label
        batch_id = choose([*range(0, 90, 10), *EXTREME_IDS])
        logged_at = START_TIME + timedelta(hours=int(rng.integers(30)))
        rows.append(
            (
                entry_id,
                run_id,
                batch_id,
                choose([*range(25), None]),
                label,
                prediction,
                cluster_no,
                logged_at,
            )
        )
    return rows + rows[::7] + [rows[0]] * 400


def _make_trainer_runs() -> list[tuple]:
    return [
        (run_id, kind, None, 32, params, START_TIME)
        for run_id, kind, params in [
            (1, "svm", {"loss": "hinge", "penalty": "l2"}),
            (2, "svm", None),
            (3, "svm", {}),
            (4, "kmeans", {"n_clusters": 12}),
            (5, "KMeans", None),
            (6, "svm", None),
            (7, "svm", None),
            (-40, "forest", {"n_estimators": 100, "max_depth": 8}),
        ]
    ]


def _make_linear_models() -> list[tuple]:
    weights = (_DIGIT_MASKS / 100).tolist()
    return (
        [("live", digit, weights[digit], digit / 100) for digit in range(9, -1, -1)]
        + [("live", 12, weights[4], 0.04)]
        + [("Live", digit, weights[digit], 0.0) for digit in (7, 1)]
        + [("blank", digit, [0.0] * 784, 0.0) for digit in (5, 2, 8)]
    )


def _make_cluster_centers() -> list[tuple]:
    centers = normalize_pixels(_DIGIT_MASKS * 80).tolist()
    outliers = [[50.0 + n] * 784 for n in range(2)]
    return (
        [
            ("live", 2 * n, center, 50)
            for n, center in enumerate(centers[:6] + [centers[1], outliers[0]])
        ]
        + [
            ("cold", n, center, 0)
            for n, center in enumerate(centers[:4] + outliers[:1])
        ]
        + [("wide", n, center, 300 + n) for n, center in enumerate(centers)]
        + [("wide", 20 + n, center, 1) for n, center in enumerate(outliers)]
    )[::-1]
