"""Helpers for building small test corpora. All text is synthetic, generated from syllables."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SYLLABLES = {
    "north": ["sk", "ra", "vik", "stor", "en", "ø", "fj", "ald"],
    "south": ["ma", "lo", "ción", "ti", "que", "ña", "re", "su"],
    "east": ["да", "ко", "ли", "ств", "ом", "при", "ж", "ни"],
}

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
    "labels": LABELS_SCHEMA,
}

# Extra columns added to every generated table: names that collide with the operators' internal
# or output columns, and names with special characters.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "hash",
    "size",
    "score",
    "keep",
    "kept",
    "shard",
    "node",
    "secrets",
    "length",
    "id",
    "vector",
    "held_out",
    "grade",
    "a.b",
    "_",
]


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 11 == 10) for index, word in enumerate(words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(texts, first_id: int = 0, **columns) -> list[dict]:
    """Build document rows with consecutive IDs."""
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents() -> list[dict]:
    """Build documents that cover edge cases.

    Includes nulls in every column, blank and very long texts, and duplicate texts, rows and IDs.
    """
    base_docs = [
        {
            "doc_id": doc_id,
            "text": generate_text(doc_id, 20 + 7 * doc_id, lang),
            "lang": lang,
            "source": ["web", "Books", "été", None][doc_id % 4],
        }
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "one",
        "1234 !?",
        "a b c \x00 😀 İΣ",
        "ab " * 3000,
        "ab " * 2000,
        generate_text(99, 30_000),
        base_docs[9]["text"],
        base_docs[9]["text"].upper(),
    ]
    return [
        *base_docs,
        *documents(edge_cases, 100, source="web"),
        base_docs[5],
        {**base_docs[6], "text": generate_text(98, 40)},
        {"doc_id": None, "text": base_docs[7]["text"], "lang": "south"},
        {"doc_id": -3, "text": generate_text(97, 15), "source": "tiny"},
        {"doc_id": 200, "text": None, "source": "silent"},
        {},
    ]


def make_labelled_documents(
    count: int, first_id: int = 0
) -> tuple[list[dict], list[dict]]:
    """Documents and their labels. The junk and the insult are made up for the tests."""
    rows, labels = [], []
    for doc_id in range(first_id, first_id + count):
        text = generate_text(doc_id, 60 + doc_id % 90)
        kind = doc_id % 8
        bad_texts = [
            text.upper().replace(" ", "!! "),
            f"{text.split()[0]} " * 80,
            f"{text} Dolt, you.",
        ]
        rows.append(
            {
                "doc_id": doc_id,
                "text": bad_texts[kind] if kind < 3 else text,
                "source": "abc"[doc_id % 3],
            }
        )
        labels.append(
            {"doc_id": doc_id, "quality": int(kind > 1), "toxic": int(kind == 2)}
        )
    return rows, labels


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write each table as two Parquet files, with ``CONFLICTING_COLUMNS`` added."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, SCHEMAS[name])
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part, half in enumerate((table[: len(rows) // 2], table[len(rows) // 2 :])):
            pq.write_table(half, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def require_external_corpus(scale: str) -> str:
    """Return the corpus path under ``TEST_DATA_DIR``, or skip the test if that is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_rows(folder: str, name: str = "documents") -> list[dict]:
    """Read all rows of a Parquet table as dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the tokenizer files",
)
