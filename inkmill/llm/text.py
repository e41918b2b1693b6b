"""Utilities for processing texts in Python in size-bounded slices and splitting them into words."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkmill.functions.arrays import chunk_by_size, lengths_to_parent_indices
from inkmill.functions.arrow import ArrowColumn, OutputSchema, as_array, map_tables

# ASCII whitespace, for use in a regex character class. A word is a run of any other characters.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Bytes of text processed per slice. A longer text is never split across slices.
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of several texts, so expensive work runs once per distinct word."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> "Words":
        """Split texts into words. ``codes`` indexes ``distinct``; ``counts`` is words per text."""
        word_lists = pc.ascii_split_whitespace(as_array(texts))
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_nonempty).dictionary_encode()
        text_indices = lengths_to_parent_indices(
            np.diff(word_lists.offsets.to_numpy())
        )[is_nonempty]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def hash_strings(strings: Sequence[bytes] | pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    if isinstance(strings, pa.Array):
        strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def iter_text_slices(
    texts: ArrowColumn, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of a non-null column, each about ``max_bytes`` in size."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    output_schema: OutputSchema,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``df`` that each hold about ``max_bytes`` of ``text``."""

    def process_batch(batch: pa.Table) -> Iterator[pa.Table]:
        return (
            func(batch[chunk]) for chunk in iter_text_slices(batch["text"], max_bytes)
        )

    return map_tables(df, process_batch, output_schema)


def annotate(
    docs: DataFrame,
    compute_columns: Callable[[pa.Array], Mapping[str, object]],
    columns_ddl: str,
) -> DataFrame:
    """Add the columns in ``columns_ddl`` by calling ``compute_columns`` on slices of whole texts.

    Only the text column is sent to Python. Input columns with the same names are replaced.
    """
    schema = StructType.fromDDL(columns_ddl)
    arrow_schema = to_arrow_schema(schema)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        tables = [
            pa.table(compute_columns(texts[chunk]), arrow_schema)
            for chunk in iter_text_slices(texts)
        ]
        return as_array(pa.concat_tables(tables).to_struct_array())

    # Mark the UDF nondeterministic, or the optimizer copies it into filters and it runs twice.
    annotate_udf = F.arrow_udf(annotate_batch, schema).asNondeterministic()
    temp_column = "_" * (1 + max(map(len, docs.columns)))
    return (
        docs.withColumn(temp_column, annotate_udf(sanitize_text()))
        .withColumns({name: F.col(temp_column)[name] for name in schema.names})
        .drop(temp_column)
    )
