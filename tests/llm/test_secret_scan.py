"""Tests for secret detection and redaction. All keys and passwords here are fake test data."""

import hashlib
import random
import re
import string
import uuid
from collections import Counter

import pytest

from inkmill.llm import jobs
from inkmill.llm.secret_scan import SecretScanner
from tests.llm.support import (
    documents,
    needs_tokenizers,
    generate_text,
    read_rows,
    write_corpus,
)

pytestmark = needs_tokenizers

FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_API_KEY = "".join(
    random.Random(0).choices(string.ascii_letters + string.digits, k=32)
)


def expected_secret_spans(text):
    keyword_pattern = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keyword_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def expected_findings(rows):
    for row in rows:
        spans = expected_secret_spans(row["text"] or "")
        kind_counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join("%s:%d:%d" % s for s in spans)
        yield (
            row["doc_id"],
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )


def detect_secret_kinds(frame, texts):
    rows = (
        SecretScanner()
        .scan(frame(documents(texts)))
        .select("doc_id", "secrets")
        .collect()
    )
    return [[span.kind for span in row.secrets] for row in sorted(rows)]


def test_secret_findings_job_reports_only_pattern_matches_in_prose(spark, corpus):
    actual = jobs.secret_findings(spark, corpus).collect()

    assert Counter(map(tuple, actual)) == Counter(expected_findings(read_rows(corpus)))


def test_secret_pattern_edge_cases(spark, tmp_path):
    rows = documents(
        [
            f"😀é Token = \"{FAKE_HEX_SECRET}\" and API_KEY:'{FAKE_AWS_ACCESS_KEY}'",
            "password=short passwd=longer",
            FAKE_HEX_SECRET[:23],
            FAKE_HEX_SECRET[:24],
            FAKE_AWS_ACCESS_KEY[:19],
            "token=token=abcdef",
            "token=x token=abcdef",
            "ſecret=abcdef",
            "toKen=abcdef",
            "secret\t=abcdef",
            f"{generate_text(1, 50_000)} apikey  :  a.b.c.d",
        ]
    )

    actual = jobs.secret_findings(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()

    expected = list(expected_findings(rows))
    # One digit too short for the hex pattern, but still detected as a random string.
    expected[2] = (*expected[2][:5], "random:0:23", 1)
    assert sorted(map(tuple, actual)) == expected
    assert min(actual).spans == "assign:3:44,hex:12:44,assign:50:79,access:59:79"


def test_assignment_span_includes_name_but_only_value_is_redacted(frame):
    docs = frame(documents(["my passwd: 'abcdef'"]))

    assert list(map(tuple, SecretScanner().scan(docs).first().secrets)) == [
        ("assign", 3, 18)
    ]
    assert SecretScanner().redact(docs, "#").first().text == "my passwd: '#'"


def test_detects_random_strings(frame):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 60)))
        for alphabet in alphabets * 100
    ]

    detected_kinds = detect_secret_kinds(
        frame, [f"send it with {key}, please" for key in keys]
    )

    assert detected_kinds.count(["random"]) >= 0.96 * len(keys)


@pytest.mark.parametrize(
    "alphabet, share",
    [
        (string.ascii_lowercase, 0.75),
        (string.ascii_uppercase, 0.75),
        (string.ascii_letters + string.digits + "!@#$%^&*", 0.95),
        (string.ascii_letters + string.digits + string.punctuation, 0.85),
    ],
    ids=["lower case", "upper case", "common symbols", "all symbols"],
)
def test_generated_passwords_are_fully_redacted(frame, alphabet, share):
    # The passwords are fake test data.
    rng = random.Random(3)
    texts = [
        f"use {''.join(rng.choices(alphabet, k=rng.randint(16, 20)))} now"
        for _ in range(300)
    ]

    redacted_df = SecretScanner().redact(frame(documents(texts)), "#")

    assert redacted_df.filter("text = 'use # now'").count() >= share * len(texts)


def test_long_words_addresses_and_code_are_not_flagged(frame):
    # The addresses are fake test data.
    non_secrets = [
        "najprawdopodobniej",
        "NAJPRAWDOPODOBNIEJ",
        "r.23@mail3.example.com",
        "192.0.2.17:8080/v1",
        "a[i]=b[j]+c[k]*d[l];",
        "https://example.com/?q=%E4%B8%AD%E6%96%87%E4%B8%AD%E6%96%87",
    ]

    assert detect_secret_kinds(frame, non_secrets) == [[]] * len(non_secrets)


def test_digests_and_identifiers_are_not_flagged(frame):
    non_secrets = [
        str(uuid.UUID(int=random.Random(2).getrandbits(128))),
        f"build/{uuid.uuid5(uuid.NAMESPACE_URL, 'a')}",
        hashlib.sha256(b"a").hexdigest().upper(),
        f"sha384-{FAKE_API_KEY}{FAKE_API_KEY}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "x86_64-pc-linux-gnu-v2-rc1",
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagName",
        "/usr/lib64/gcc/x86/12/cc1",
        "4929181726354019283746",
        "Donaudampfschifffahrtsgesellschaft",
        "XX00123456789012345678",
        "-" * 100_000,
        "ab-" * 30_000 + "xY",
        "z" * 100_000,
    ]

    assert detect_secret_kinds(frame, non_secrets) == [[]] * len(non_secrets)


def test_redaction_covers_overlapping_secrets_and_preserves_other_text(frame):
    docs = frame(
        documents(
            [f"é token={FAKE_HEX_SECRET}, {FAKE_API_KEY}!", "nothing to hide", None, ""]
        )
    )

    redacted_df = SecretScanner().redact(docs, "#")

    assert redacted_df.columns == docs.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        "é token=#, #!",
        "nothing to hide",
        None,
        "",
    ]
