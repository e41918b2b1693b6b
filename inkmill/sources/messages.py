"""Decode the trainer's JSON messages.

A message is one JSON line, ``{"0": {"feature-0": 0, ..., "label": 7}, "1": {...}}``. Its values
are *records*. A record's values are read by position, regardless of their keys: the last is the
label and the rest are pixels.

Lines are parsed in Arrow batches in the task that reads them, which makes the data 18x smaller
before any shuffle. ``from_json`` is too lenient here: it accepts text after the closing brace, and
it cannot distinguish ``"17"`` from ``17`` without letting one bad value invalidate the whole line.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.constants import N_PIXELS
from inkmill.functions.arrow import OutputSchema, map_tables
from inkmill.functions.images import CAST_LIMIT

# Expected record keys, in the order senders write them.
RECORD_KEYS = [f"feature-{i}" for i in range(N_PIXELS)] + ["label"]

BAD_MESSAGE = "bad_message"

# Matches a line in the exact sender format, with values of up to three digits.
_PLAIN_RECORD_PATTERN = ", ".join(
    f'"{key}": (?:0|[1-9][0-9]?+[0-9]?+)' for key in RECORD_KEYS
)
_PLAIN_LINE_PATTERN = (
    r'\{(?:"[0-9]++": \{' + _PLAIN_RECORD_PATTERN + r'\}(?:, (?=")|(?=\})))++\}'
).encode()

# Matches the delimiter, key and colon before each value of a JSON object.
_JSON_KEY_PATTERN = r'\s*[{,]\s*"(?:[^"\\]|\\.)*+"\s*:\s*'

_RECORDS_SCHEMA = (
    "records ARRAY<STRUCT<record_no: INT, image: BINARY, label: INT, reason: STRING, "
    "text: STRING, keys: ARRAY<STRING>>>"
)


def decode_records(lines: DataFrame, with_keys: bool = False) -> DataFrame:
    """Parse and explode each line's ``payload`` into one row per record, indexed by ``record_no``.

    Valid records have ``image`` (pixels as bytes) and ``label``. Invalid records have a ``reason``
    and their raw ``text``. A line that is not exactly one JSON object yields one invalid row with
    index -1, and the line ``{}`` yields one row of nulls. If ``with_keys`` is set, ``keys`` is
    populated for valid records whose keys differ from ``RECORD_KEYS``.
    """
    parsed_df = _parse_lines(lines, with_keys)
    return parsed_df.select("*", F.inline_outer("records")).drop("records")


def get_valid_samples(records: DataFrame) -> DataFrame:
    """Return the records that were successfully decoded into samples."""
    return records.filter("label IS NOT NULL").drop("reason", "text", "keys")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the lines and records that could not be decoded."""
    return records.filter("reason IS NOT NULL").drop("image", "label", "keys")


def count_records(lines: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``payload_bytes``, ``readable``, ``n_rows`` and ``n_bad_records``."""
    lines_with_size = lines.withColumn(
        "payload_bytes", F.expr("coalesce(octet_length(payload), 0)")
    )
    return (
        _parse_lines(lines_with_size)
        .withColumns(
            {
                "readable": F.expr(
                    f"NOT exists(records, r -> r.reason <=> '{BAD_MESSAGE}')"
                ),
                "n_rows": F.expr("size(filter(records, r -> r.reason IS NULL))"),
                "n_bad_records": F.expr(
                    f"size(filter(records, r -> r.reason != '{BAD_MESSAGE}'))"
                ),
            }
        )
        .drop("records")
    )


def find_key_mismatches(lines: DataFrame) -> DataFrame:
    """Return valid records with unexpected keys, which positional parsing may have misread.

    ``problem`` is ``reordered`` or ``renamed``. ``n_misplaced`` counts the positions with an
    unexpected key, ``first_place`` is the first such position and ``found_key`` is the key there.
    """
    expected_keys = F.split(F.lit(",".join(RECORD_KEYS)), ",")
    return (
        decode_records(lines, with_keys=True)
        .filter("keys IS NOT NULL")
        .withColumn("expected", expected_keys)
        .withColumn(
            "misplaced",
            F.expr("zip_with(keys, expected, (found, due) -> found != due)"),
        )
        .withColumns(
            {
                "problem": F.expr(
                    "if(size(array_except(expected, keys)) = 0, 'reordered', 'renamed')"
                ),
                "n_misplaced": F.expr("size(filter(misplaced, wrong -> wrong))"),
                "first_place": F.expr("int(array_position(misplaced, true) - 1)"),
            }
        )
        .withColumn("found_key", F.expr("keys[first_place]"))
        .drop("image", "label", "reason", "text", "keys", "expected", "misplaced")
    )


def _parse_lines(lines: DataFrame, with_keys: bool = False) -> DataFrame:
    output_schema = OutputSchema(
        lines, [name for name in lines.columns if name != "payload"], _RECORDS_SCHEMA
    )

    def parse_batch(table: pa.Table) -> Iterator[pa.Table]:
        records = [_parse_line(line.as_py(), with_keys) for line in table["payload"]]
        yield output_schema.extend(table, {"records": records})

    # Cast to binary so that invalid UTF-8 is rejected as a bad message instead of failing the task.
    return map_tables(
        lines.withColumn("payload", F.col("payload").cast("binary")),
        parse_batch,
        output_schema,
    )


def _parse_line(line: bytes | None, with_keys: bool) -> list[dict]:
    if line and re.fullmatch(_PLAIN_LINE_PATTERN, line):
        return _parse_plain_line(line)
    message = _try_parse_json(line) if line else None
    if not isinstance(message, dict):
        text = None if line is None else line.decode(errors="replace")
        return [{"record_no": -1, "reason": BAD_MESSAGE, "text": text}]
    records = [
        {"record_no": record_no, **_parse_record(record, with_keys)}
        for record_no, record in enumerate(message.values())
    ]
    n_to_scan = max(
        (record["record_no"] + 1 for record in records if "reason" in record), default=0
    )
    for record, text in zip(records[:n_to_scan], _iter_raw_records(line)):
        if "reason" in record:
            record["text"] = text
    return records


def _iter_raw_records(line: bytes) -> Iterator[str]:
    """Yield the raw JSON text of each record in a valid message."""
    text = line.decode()
    end = 0
    decoder = json.JSONDecoder(parse_int=float)
    while key_match := re.compile(_JSON_KEY_PATTERN).match(text, end):
        _, end = decoder.raw_decode(text, key_match.end())
        yield text[key_match.end() : end]


def _parse_plain_line(line: bytes) -> list[dict]:
    """Parse the digits after each colon, which is several times faster than building objects."""
    line_bytes = np.frombuffer(line, np.uint8)
    colon_positions = np.flatnonzero(line_bytes == ord(":")).reshape(
        -1, 1 + len(RECORD_KEYS)
    )[:, 1:]
    values = np.zeros(colon_positions.shape, np.int16)
    in_number = True
    for offset in (2, 3, 4):
        digits = line_bytes[offset:].take(colon_positions) - ord("0")
        in_number &= digits < 10
        values = np.where(in_number, 10 * values + digits, values)
    samples = zip(values[:, :-1].astype(np.uint8), values[:, -1].tolist())
    return [
        {"record_no": record_no, "image": pixels.tobytes(), "label": label}
        for record_no, (pixels, label) in enumerate(samples)
    ]


def _try_parse_json(line: bytes) -> object:
    """Parse a line as strict JSON, returning None on failure."""

    def reject_constant(constant: str) -> None:
        raise json.JSONDecodeError("not a JSON number", constant, 0)

    for parse_int in (int, float):
        try:
            return json.loads(
                line.decode(), parse_constant=reject_constant, parse_int=parse_int
            )
        except (json.JSONDecodeError, UnicodeDecodeError, RecursionError):
            return None
        except ValueError:
            # An integer with too many digits for ``int`` is still valid JSON. Retry with ``float``
            # so that only its record is rejected.
            continue
    return None


def _parse_record(record: object, with_keys: bool) -> dict:
    def reject(reason: str) -> dict:
        return {"reason": reason}

    if not isinstance(record, dict):
        return reject("not_object")
    if len(record) != len(RECORD_KEYS):
        return reject("wrong_count")
    if not set(map(type, record.values())) <= {int, float}:
        return reject("bad_value")
    *pixels, label = record.values()
    try:
        image = bytes(pixels)
    except (TypeError, ValueError):
        if max(map(abs, pixels)) >= CAST_LIMIT:
            return reject("bad_value")
        image = bytes(int(pixel) % 256 for pixel in pixels)
    if abs(label) >= CAST_LIMIT:
        return reject("bad_value")
    if label != int(label):
        return reject("bad_label")
    sample = {"image": image, "label": int(label)}
    if with_keys and list(record) != RECORD_KEYS:
        sample["keys"] = [key.encode(errors="replace") for key in record]
    return sample
