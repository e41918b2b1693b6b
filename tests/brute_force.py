"""Brute-force reference implementations of the jobs. They share no code with the library."""

import gzip
import hashlib
import json
import math
import struct
import zlib
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache

import numpy as np

from tests.odd_tables import encode_image_file, encode_label_file, normalize_pixels
from tests.support import Tables

FILE_NAMES = {
    f"{prefix}-{kind}-idx{rank}-ubyte.gz": (split, kind)
    for split, prefix in (("train", "train"), ("test", "t10k"))
    for kind, rank in (("images", 3), ("labels", 1))
}
NULL_SCORES = dict.fromkeys(["accuracy", "macro_precision", "macro_recall", "f1"])


def normalize_split(split):
    return "train" if split == "train" else "test"


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(sorted(groups.items()))


def deduplicate(rows, column) -> list[dict]:
    return sorted(
        {row[column]: row for row in rows}.values(), key=lambda row: row[column]
    )


def sha256(content) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def to_feature_matrix(samples) -> np.ndarray:
    return (
        np.array([sample["x"] for sample in samples]) if samples else np.empty((0, 784))
    )


def to_label_array(samples) -> np.ndarray:
    return np.array([sample["label"] for sample in samples])


def filter_samples(samples, split=None, labelled_only=False) -> list[dict]:
    return [
        sample
        for sample in samples
        if split in (None, sample["split"])
        and not (labelled_only and sample["label"] is None)
    ]


@cache
def digit_samples(tables: Tables) -> list[dict]:
    return [
        {
            **row,
            "split": normalize_split(row["split"]),
            "x": normalize_pixels(np.array(row["pixels"]) % 256),
        }
        for row in deduplicate(tables["digit_samples"], "sample_id")
        if len(row["pixels"] or []) == 784 and None not in row["pixels"]
    ]


@cache
def training_rows(tables: Tables) -> list[dict]:
    return [
        {**row, "split": normalize_split(row["split"]), "x": np.array(row["image"])}
        for row in deduplicate(tables["training_rows"], "row_id")
        if len(row["image"] or []) == 784
        and np.isfinite(np.array(row["image"], float)).all()
    ]


def compute_scores(labels, predictions, prefix="macro") -> dict:
    labels, predictions = np.asarray(labels), np.asarray(predictions)
    if not len(labels):
        return NULL_SCORES

    def macro_average(classes):
        scores = [
            (labels == predictions)[classes == c].mean()
            for c in range(10)
            if c in classes
        ]
        return float(sum(scores) / 10)

    precision = macro_average(predictions)
    recall = macro_average(labels)
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else None
    if prefix == "raw":
        return {"raw_precision": precision, "raw_recall": recall, "raw_f1": f1}
    return dict(
        zip(NULL_SCORES, [float(np.mean(labels == predictions)), precision, recall, f1])
    )


def compute_confusion_counts(labels, predictions, **keys) -> list[dict]:
    counts = Counter(zip(labels, predictions))
    classes = {*labels, *predictions}
    return [
        {
            **keys,
            "label": label,
            "prediction": prediction,
            "n_rows": counts[label, prediction],
        }
        for label in classes
        for prediction in classes
    ]


def get_majority_labels(clusters, labels) -> dict:
    votes = Counter(pair for pair in zip(clusters, labels) if pair[1] is not None)
    return dict(sorted(votes, key=lambda pair: (votes[pair], -pair[1])))


def nearest(x, centers) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array([np.square(x - center).sum(axis=1) for center in centers])
    return distances.argmin(axis=0), distances.min(axis=0)


def read_stored_centers(
    tables: Tables, name: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = deduplicate(
        [r for r in tables["cluster_centers"] if r["model_name"] == name], "cluster_no"
    )
    return tuple(
        np.array([row[key] for row in rows])
        for key in ("cluster_no", "center", "n_seen")
    )


def fold(centers, counts, x) -> tuple[np.ndarray, np.ndarray]:
    assignments = nearest(x, centers)[0]
    centers = centers.copy()
    counts = counts.copy()
    for cluster in set(assignments):
        members = x[assignments == cluster]
        total = counts[cluster] * centers[cluster] + members.sum(axis=0)
        counts[cluster] += len(members)
        centers[cluster] = total / counts[cluster]
    return centers, counts


def compute_best_inertia(x, n_clusters) -> float:
    """Return the lowest inertia of ten converged k-means runs with k-means++ initialization."""
    rng = np.random.default_rng(0)
    norms = np.square(x).sum(axis=1)
    inertias = []

    def squared_distances(centers):
        return np.maximum(
            norms[:, None] - 2 * x @ centers.T + np.square(centers).sum(axis=1), 0
        )

    for _ in range(10):
        centers = x[[rng.integers(len(x))]]
        while len(centers) < n_clusters:
            weights = squared_distances(centers).min(axis=1)
            centers = np.vstack(
                [centers, x[rng.choice(len(x), p=weights / weights.sum())]]
            )
        assignments = None
        while not np.array_equal(
            assignments, assignments := squared_distances(centers).argmin(axis=1)
        ):
            for cluster in set(assignments):
                centers[cluster] = x[assignments == cluster].mean(axis=0)
        inertias.append(squared_distances(centers).min(axis=1).sum())
    return min(inertias)


def predict_nearest_centroid(train, x) -> np.ndarray:
    features = to_feature_matrix(train)
    labels = to_label_array(train)
    classes = np.unique(labels)
    return classes[nearest(x, [features[labels == c].mean(axis=0) for c in classes])[0]]


def compute_baseline_accuracy(train, test) -> float:
    return np.mean(
        predict_nearest_centroid(train, to_feature_matrix(test)) == to_label_array(test)
    )


def predict_stored_linear(tables: Tables, name: str, x) -> np.ndarray:
    rows = deduplicate(
        [r for r in tables["linear_models"] if r["model_name"] == name], "class_no"
    )
    margins = [(x * row["weights"]).sum(axis=1) + row["intercept"] for row in rows]
    return np.array([row["class_no"] for row in rows])[np.argmax(margins, axis=0)]


def compute_svm_objective(weights, x, signs, power) -> float:
    slack = np.maximum(1 - signs * (x @ weights[:-1] + weights[-1]), 0)
    return float(weights @ weights / 2 + (slack**power).sum())


def solve_svm_weights(x, signs, power) -> np.ndarray:
    """Solve for the optimal SVM weights using an interior-point method on the dual problem."""
    rows = signs[:, None] * np.hstack([x, np.ones((len(x), 1))])
    ridge, cap = (0.5, 1e3) if power == 2 else (0.0, 1.0)
    kernel = rows @ rows.T if len(rows) <= 1200 else None
    alpha = np.full(len(rows), 0.5)
    low = np.ones(len(rows))
    high = np.full(len(rows), 1 / cap)
    while (duality_gap := alpha @ low + (cap - alpha) @ high) > 1e-9 * alpha.sum():
        barrier = 0.05 * duality_gap / len(rows)
        diagonal = ridge + low / alpha + high / (cap - alpha)
        residual = 1 - rows @ (alpha @ rows) - ridge * alpha
        residual += barrier / alpha - barrier / (cap - alpha)
        if kernel is None:
            scaled = rows / diagonal[:, None]
            inner = np.linalg.solve(
                np.eye(rows.shape[1]) + rows.T @ scaled, residual @ scaled
            )
            step = residual / diagonal - scaled @ inner
        else:
            step = np.linalg.solve(kernel + np.diag(diagonal), residual)
        low_step = (barrier - low * step) / alpha - low
        high_step = (barrier + high * step) / (cap - alpha) - high
        max_ratio = max(
            (-step / alpha).max(),
            (step / (cap - alpha)).max(),
            (-low_step / low).max(),
            (-high_step / high).max(),
        )
        step_size = 1 / max(1, 1.01 * max_ratio)
        alpha = alpha + step_size * step
        low = low + step_size * low_step
        high = high + step_size * high_step
    return alpha @ rows


def fit_exact_svm(train):
    """Fit one-vs-rest squared-hinge SVMs and return the summed objective and a predict function."""
    x = to_feature_matrix(train)
    labels = to_label_array(train)
    classes = np.unique(labels)
    signs = [np.where(labels == c, 1.0, -1.0) for c in classes]
    weights = np.array([solve_svm_weights(x, y, 2) for y in signs])
    objective = sum(compute_svm_objective(w, x, y, 2) for w, y in zip(weights, signs))
    return (
        objective,
        lambda rows: classes[(rows @ weights[:, :-1].T + weights[:, -1]).argmax(1)],
    )


def compute_principal_components(x) -> tuple[np.ndarray, np.ndarray]:
    """Return all explained variances and the top ten principal components."""
    _, singular_values, components = np.linalg.svd(
        x - x.mean(axis=0), full_matrices=False
    )
    sign_normalized = [
        row * np.sign(row[np.abs(row).argmax()]) for row in components[:10]
    ]
    return singular_values**2 / (len(x) - 1), np.array(sign_normalized)


def build_contact_sheets(x, **keys) -> list[dict]:
    pixels = ((x * 0.3081 + 0.1307) * 255).astype(int)
    pages = []
    for page_no, start in enumerate(range(0, len(x), 100)):
        tiles = [
            np.pad(row.reshape(28, 28), (0, 2)) for row in pixels[start : start + 100]
        ]
        count = len(tiles)
        tiles += [np.zeros((30, 30), int)] * (-count % 10 if count > 10 else 0)
        sheet = np.pad(
            np.block([tiles[i : i + 10] for i in range(0, count, 10)]), (2, 0)
        )
        pages.append(
            {
                **keys,
                "page_no": page_no,
                "n_images": count,
                "height": sheet.shape[0],
                "width": sheet.shape[1],
                "sheet": sheet.reshape(-1),
            }
        )
    return pages


def read_idx(file_row: dict) -> tuple[str, list | None]:
    """Parse an IDX file and return its status and, if it is valid, its images or labels."""
    if file_row["file_name"] not in FILE_NAMES:
        return "unknown_name", None
    try:
        content = gzip.decompress(file_row["file_bytes"] or b"not gzip")
    except (OSError, EOFError, zlib.error):
        return "unreadable", None
    is_images = FILE_NAMES[file_row["file_name"]][1] == "images"
    magic, header_size, item_size = (2051, 16, 784) if is_images else (2049, 8, 1)
    if len(content) < header_size or content[:4] != struct.pack(">i", magic):
        return "bad_header", None
    if is_images and content[8:16] != struct.pack(">2i", 28, 28):
        return "bad_shape", None
    if len(content) != header_size + item_size * struct.unpack(">i", content[4:8])[0]:
        return "bad_length", None
    items = [
        list(content[i : i + item_size])
        for i in range(header_size, len(content), item_size)
    ]
    return "ok", items if is_images else [label for (label,) in items]


@cache
def current_files(tables: Tables) -> dict:
    ordered = sorted(
        tables["idx_files"], key=lambda row: (row["modified_at"], row["file_id"])
    )
    return {(row["folder_id"], row["file_name"]): row for row in ordered}


@cache
def idx_contents(tables: Tables) -> dict:
    """Map ``(folder, split, kind)`` to the latest file's ID and items."""
    return {
        (folder, *FILE_NAMES[name]): (row["file_id"], read_idx(row)[1])
        for (folder, name), row in sorted(current_files(tables).items())
        if name in FILE_NAMES
    }


@cache
def idx_samples(tables: Tables) -> list[dict]:
    contents, samples = idx_contents(tables), []
    for (folder, split, kind), (image_file_id, images) in contents.items():
        label_file_id, labels = contents.get((folder, split, "labels"), (None, None))
        if (
            kind == "images"
            and None not in (images, labels)
            and len(images) == len(labels)
        ):
            samples += [
                {
                    "folder_id": folder,
                    "split": split,
                    "ordinal": ordinal,
                    "pixels": pixels,
                    "label": label,
                    "image_file_id": image_file_id,
                    "label_file_id": label_file_id,
                    "x": normalize_pixels(pixels),
                }
                for ordinal, (pixels, label) in enumerate(zip(images, labels))
            ]
    return samples


def chunk_rows(rows: list, size: int, keep_rest: bool = True) -> list[list]:
    chunks = [rows[start : start + size] for start in range(0, len(rows), size)]
    return [chunk for chunk in chunks if keep_rest or len(chunk) == size]


def summarize_shard(shard: list[dict]) -> dict:
    return {
        "n_items": len(shard),
        "images_sha256": sha256(
            encode_image_file([sample["pixels"] for sample in shard])
        ),
        "labels_sha256": sha256(encode_label_file(to_label_array(shard))),
    }


def select_columns(rows, *names) -> list[dict]:
    return [{name: row[name] for name in names} for row in rows]


def _get_rejection_reason(record) -> str | None:
    if not isinstance(record, dict):
        return "not_object"
    values = list(record.values())
    if len(values) != 785:
        return "wrong_count"
    if not all(
        isinstance(value, Decimal) and -(2**31) < value < 2**31 for value in values
    ):
        return "bad_value"
    return "bad_label" if values[-1] % 1 else None


@cache
def lines(tables: Tables) -> list[dict]:
    """Deduplicate and parse the stored lines.

    ``records`` holds ``(record, rejection reason)`` pairs, or is None if the payload is malformed.
    """
    result = []
    for row in deduplicate(tables["stream_messages"], "message_id"):
        try:
            parsed = json.loads(
                row["payload"] or "",
                parse_int=Decimal,
                parse_float=Decimal,
                parse_constant=int,
            )
            records = [
                (record, _get_rejection_reason(record)) for record in parsed.values()
            ]
        except (ValueError, AttributeError):
            records = None
        batch_id = math.floor(row["received_at"].timestamp() / 2)
        result.append(
            dict(
                row,
                split=normalize_split(row["split"]),
                batch_id=batch_id,
                records=records,
            )
        )
    return result


@cache
def stream_samples(tables: Tables) -> list[dict]:
    samples = []
    for line in lines(tables):
        for record_no, (record, reason) in enumerate(line["records"] or []):
            if reason is None:
                *values, label = map(int, record.values())
                pixels = [value % 256 for value in values]
                samples.append(
                    {
                        **line,
                        "record_no": record_no,
                        "keys": list(record),
                        "pixels": pixels,
                        "label": label,
                        "x": normalize_pixels(pixels),
                    }
                )
    return samples


def build_stream_batches(tables: Tables, split: str) -> dict[int, list[dict]]:
    """Group a split's samples by batch, including empty batches, from its first to last line."""
    ids = [line["batch_id"] for line in filter_samples(lines(tables), split)]
    by_batch = group_rows(
        filter_samples(stream_samples(tables), split), lambda sample: sample["batch_id"]
    )
    return {
        batch_id: by_batch.get(batch_id, [])
        for batch_id in range(min(ids), max(ids) + 1)
    }
