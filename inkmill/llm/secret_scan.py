"""Secret detection and redaction using known patterns and the characters-per-token ratio.

A BPE vocabulary encodes human-written text in few tokens, but needs about one token per 1.5
characters of a random string. A long run of key-like characters with a low characters-per-token
ratio is therefore reported as ``random``, unless it matches a digest or identifier pattern. Stricter
thresholds apply to runs that could be words or code: single-case runs and runs with symbols.
"""

import base64
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.functions.arrays import merge_spans
from inkmill.llm.rows import unwrap_rows, wrap_rows
from inkmill.llm.text import annotate
from inkmill.llm.vocabulary import read_vocabulary

FINDINGS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"

# Variable names that indicate a secret in an assignment.
SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"

# Known secret formats: (kind, regex that captures the secret, minimum length of the capture).
SECRET_PATTERNS = (
    (
        "assign",
        rf"""(?i)(?:{SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
RANDOM = "random"
KINDS = (*(kind for kind, _, _ in SECRET_PATTERNS), RANDOM)

# The standard and URL-safe base64 alphabets, which most keys use.
KEY_CHARACTERS = "[A-Za-z0-9+/_-]"

# Key characters plus the symbols common in generated passwords. Some use all of printable ASCII.
PASSWORD_CHARACTERS = "[A-Za-z0-9!@#$%^&*?~+/_-]"
PRINTABLE = "[!-~]"

# The left-hand side of an assignment.
LABEL_PATTERN = r"""["']?[A-Za-z_]{3,32}["']?[:=]"""

# Percent-encoded non-ASCII text in a URL.
URL_ESCAPE_PATTERN = "(?:%[0-9A-Fa-f]{2}){2,}"

# Random-looking strings that are not secrets, matched anywhere within a candidate: UUIDs, MD5
# and SHA digests, integrity hashes, ULIDs, account numbers and timestamps.
DIGEST_OR_ID_PATTERN = "|".join(
    (
        r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
        *(f"(?i:(?:0x)?[0-9a-f]{{{length}}})" for length in (32, 40, 56, 64, 96, 128)),
        r"sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*",
        r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
        r"[A-Z]{2}\d\d[A-Z]{0,4}\d{8,26}",
        r"\d{4}-?\d\d-?\d\dT[\d-]+Z?",
    )
)

# Whole candidates that are numbers, or names and paths made of short parts such as ``x86_64-gnu``.
IDENTIFIER_PART_PATTERN = r"(?:(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})\d{0,4}|\d+[a-z]{0,2})"
IDENTIFIER_PATTERN = rf"[+/_-]*(?:{IDENTIFIER_PART_PATTERN}(?:[+/_-]+|$))*=*"

# A single word in a low-resource language can tokenize almost as inefficiently as a short key.
WORD_PATTERN = r"[A-Z]?[a-z]{1,31}|[A-Z]{1,31}"

# A run with fewer distinct characters is a separator or repeating pattern, however it tokenizes.
MIN_DISTINCT_CHARACTERS = 7

# The pre-tokenization regex that the BPE rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class SecretScanner:
    """Reports runs of at least ``min_length`` key characters with at most ``max_chars_per_token``.

    Word-like runs use the ``max_word_chars_per_token`` threshold instead, and runs with other
    symbols use ``max_symbol_chars_per_token``.

    Null or empty text has no secrets. Each row is scanned in full and independently, with no
    shuffle, so duplicate rows, other columns and empty tables pass through unchanged.
    """

    vocabulary: str = "byte_bpe_multi_50k.tiktoken"
    tokenizer_dir: str | None = None
    min_length: int = 16
    max_chars_per_token: float = 1.8
    max_word_chars_per_token: float = 1.7
    max_symbol_chars_per_token: float = 1.5

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``secrets``: code point spans sorted by start, then in ``KINDS`` order.

        Spans of the same kind never overlap, but spans of different kinds can. A string contained
        in a known-pattern match is not reported again as random. The span of an assignment runs
        from its name to the end of its value.
        """
        finder = self._finder(docs)
        return annotate(
            docs,
            lambda texts: {"secrets": finder.find_all(texts)},
            f"secrets {FINDINGS_TYPE}",
        )

    def redact(self, docs: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
        """Replace each run of overlapping secrets in ``text`` with ``replacement``.

        Nulls are preserved. In an assignment, only the value is redacted.
        """
        finder = self._finder(docs)

        def redact_batch(texts: pa.Array) -> dict[str, list]:
            text_spans = zip(texts, finder.find_all(texts, with_names=False))
            return {
                "redacted": [
                    _redact_spans(text.as_py(), spans, replacement) if spans else None
                    for text, spans in text_spans
                ]
            }

        redacted_df = annotate(
            wrap_rows(docs, F.col("text")), redact_batch, "redacted STRING"
        )
        return unwrap_rows(redacted_df, text=F.coalesce("redacted", "text"))

    def _finder(self, docs: DataFrame) -> "_Finder":
        lines = map(
            bytes.split,
            read_vocabulary(self.vocabulary, self.tokenizer_dir).splitlines(),
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return _Finder(self, docs.sparkSession.sparkContext.broadcast(ranks))


@dataclass(frozen=True)
class _Finder:
    """Executor-side implementation of ``SecretScanner``."""

    settings: SecretScanner
    ranks: Broadcast

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "secrets",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks.value,
            special_tokens={},
        )

    def find_all(
        self, texts: pa.Array, with_names: bool = True
    ) -> list[list[tuple[str, int, int]]]:
        findings = [[] for _ in range(len(texts))]
        full_matches = defaultdict(list)
        for kind, pattern, min_length in SECRET_PATTERNS:
            for row, match in _iter_matches(texts, pattern):
                if len(match[1]) >= min_length:
                    findings[row].append((kind, *match.span(1)))
                    full_matches[row].append((kind, *match.span()))

        quantifier = f"{{{self.settings.min_length},}}"
        for pattern, is_secret in (
            (
                f"({KEY_CHARACTERS}{quantifier}={{0,2}})",
                lambda run, _: self._is_key(run),
            ),
            (
                f"({PASSWORD_CHARACTERS}{quantifier})",
                lambda run, _: self._is_password(run),
            ),
            # Exclude secrets already found, or the code around a key would be flagged as well.
            (
                f"(?:{LABEL_PATTERN})?({PRINTABLE}{quantifier})",
                lambda _, remainder: self._is_password(remainder),
            ),
        ):
            masks = {
                row: _coverage(spans) for row, spans in enumerate(findings) if spans
            }
            for row, match in _iter_matches(texts, pattern):
                covered = masks[row][slice(*match.span(1))] if row in masks else ()
                remainder = "".join(
                    char for char, hit in zip_longest(match[1], covered) if not hit
                )
                if remainder and is_secret(match[1], remainder):
                    findings[row].append((RANDOM, *match.span(1)))
        if with_names:
            for row, spans in full_matches.items():
                findings[row][: len(spans)] = spans
        return [
            sorted(_merge_random_spans(spans), key=lambda span: span[1])
            for spans in findings
        ]

    def _is_key(self, candidate: str) -> bool:
        remainder = _strip_ids(candidate)
        if re.fullmatch(IDENTIFIER_PATTERN, remainder):
            return False
        if re.fullmatch(f"(?:{WORD_PATTERN})=*", remainder):
            # Lowercase first: uppercase words tokenize as inefficiently as random strings.
            word = remainder.rstrip("=").lower()
            return self._looks_random(word, self.settings.max_word_chars_per_token)
        return self._looks_random(remainder, self.settings.max_chars_per_token)

    def _is_password(self, candidate: str) -> bool:
        """Return whether a run with symbols is random, not just punctuated names or numbers."""
        remainder = _strip_ids(re.sub(URL_ESCAPE_PATTERN, "", candidate))
        trimmed = remainder.strip(string.punctuation)
        if not re.search("[A-Za-z]", trimmed) or re.fullmatch(
            f"{KEY_CHARACTERS}*", remainder
        ):
            return False
        only_key_chars = re.fullmatch(f"{KEY_CHARACTERS}*", trimmed)
        if only_key_chars and len(trimmed) >= self.settings.min_length:
            return False
        could_be_text = only_key_chars or not re.fullmatch(
            f"{PASSWORD_CHARACTERS}*", trimmed
        )
        parts = re.findall("[A-Za-z0-9]+", trimmed)
        if could_be_text and all(
            re.fullmatch(IDENTIFIER_PART_PATTERN, part) for part in parts
        ):
            return False
        return self._looks_random(remainder, self.settings.max_symbol_chars_per_token)

    def _looks_random(self, run: str, max_chars_per_token: float) -> bool:
        if (
            len(run) < self.settings.min_length
            or len(set(run)) < MIN_DISTINCT_CHARACTERS
        ):
            return False
        return len(run) <= max_chars_per_token * self._count_tokens(run)

    def _count_tokens(self, text: str) -> int:
        """Count tokens in chunks, because BPE takes quadratic time on a long run of letters."""
        chunks = (text[start : start + 1024] for start in range(0, len(text), 1024))
        return sum(len(self.encoding.encode_ordinary(chunk)) for chunk in chunks)


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering with Arrow because few texts match."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield from ((row, match) for match in compiled.finditer(texts[row].as_py()))


def _strip_ids(candidate: str) -> str:
    return re.sub(
        f"(?<![A-Za-z0-9])(?:{DIGEST_OR_ID_PATTERN})(?![A-Za-z0-9])", "", candidate
    )


def _merge_random_spans(
    spans: list[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    intervals = [span[1:] for span in spans if span[0] == RANDOM]
    if len(intervals) < 2:
        return spans
    merged = np.transpose(merge_spans(*np.transpose(intervals))).tolist()
    return [span for span in spans if span[0] != RANDOM] + [
        (RANDOM, *bounds) for bounds in merged
    ]


def _coverage(spans: list[tuple[str, int, int]]) -> np.ndarray:
    covered = np.zeros(max(end for _, _, end in spans), bool)
    for _, start, end in spans:
        covered[start:end] = True
    return covered


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], replacement: str
) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
