"""Test secret detection against Python regexes and a non-incremental entropy calculation."""

import re
from collections import Counter
from hashlib import sha256
from math import log2
from random import Random

import pytest

from ledgermatch.llm import queries
from ledgermatch.llm.secret_scan import (
    ALLOWED_PATTERNS,
    CHARACTER_CLASSES,
    SecretRules,
    max_window_entropy,
    scan_secrets,
)
from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    read_parquet_rows,
)
from tests.support import collect_dicts, tuples

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

# All keys and passwords in this file are synthetic test data.
RANDOM_KEY = "q7Zp0XwK3mVb9TfL2sYh6RdC"
FRAGMENTS = [
    *(
        "PassWord = 'hunter22'",
        "token=token:abcdefg",
        'api_key":"x.y-z_9',
        "secret: tiny",
        "ſecret=",
    ),
    *(
        "AKIA" + "Q7" * 8,
        "AKIAAKIA1",
        "0f" * 12,
        "9c1b" * 5,
        "9C1B77E0A4D25F3386AB",
        RANDOM_KEY,
    ),
    *(
        "123e4567-e89b-12d3-a456-426614174000",
        "AbstractSingletonProxyFactory",
        "usr/lib/python3/site",
    ),
    *(" ", " ", " ", "\n", "é🦀", "=", "plain words"),
]


def entropy(text, window):
    counts = (
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    )
    return max(
        (-sum(n / window * log2(n / window) for n in ns) for ns in counts), default=None
    )


def base_spans(text):
    spans = (
        (kind, match.start(), match.end())
        for kind, pattern, group, min_length in BASE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def all_spans(text):
    regex_spans, entropy_spans = base_spans(text), []
    for match in re.finditer("[A-Za-z0-9+/_-]{20,}", text):
        kind = next(
            kind for kind in CHARACTER_CLASSES if set(match[0]) <= set(kind.alphabet)
        )
        is_allowed = any(re.search(pattern, match[0]) for pattern in ALLOWED_PATTERNS)
        is_covered = any(
            start <= match.start() and match.end() <= end
            for _, start, end in regex_spans
        )
        if entropy(match[0], kind.window) >= kind.min_bits and not (
            is_allowed or is_covered
        ):
            entropy_spans.append((f"entropy_{kind.name}", *match.span()))
    return sorted(regex_spans + entropy_spans, key=lambda span: span[1])


def test_spans_and_redaction_match_reference_on_random_fragments(spark):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(300)]
    kinds = set()
    for row in collect_dicts(scan_secrets(documents(spark, texts))):
        expected = all_spans(row["text"])
        characters = list(row["text"])
        assert [tuple(span.values()) for span in row["secrets"]] == expected
        for kind, start, end in expected:
            characters[start:end] = "\0" * (end - start)
            kinds.add(kind)
        assert row["redacted"] == re.sub("\0+", "[SECRET]", "".join(characters))
    assert len(kinds) == 6


@pytest.mark.parametrize("kind", CHARACTER_CLASSES, ids=lambda kind: kind.name)
def test_incremental_max_window_entropy_matches_reference(spark, kind):
    rng = Random(2)
    texts = [
        "".join(rng.choices(kind.alphabet[: 1 + n % 23], k=n)) for n in range(15, 120)
    ]
    actual = tuples(documents(spark, texts), "text", max_window_entropy("text", kind))
    assert dict(actual.keys()) == pytest.approx(
        {t: entropy(t, kind.window) for t in texts}, abs=1e-9
    )


def test_detects_random_keys_unless_allowlisted(spark):
    rng = Random(3)
    keys = [
        "".join(rng.choices(k.alphabet, k=32))
        for k in CHARACTER_CLASSES
        for _ in range(100)
    ]
    docs_df = documents(spark, [RANDOM_KEY, f"token={RANDOM_KEY}", *keys])
    scanned_df = scan_secrets(docs_df, SecretRules(allowed_values=[RANDOM_KEY]))
    unflagged_ids = {
        doc_id for (doc_id,) in tuples(scanned_df.filter("size(secrets) = 0"), "doc_id")
    }
    assert 0 in unflagged_ids and 1 not in unflagged_ids and len(unflagged_ids) <= 4


def test_detects_all_secrets_in_long_text(spark):
    text = "é token=abcdef123 " * 20_000 + "Word" * 20_000
    (row,) = collect_dicts(scan_secrets(documents(spark, [text])))
    assert [tuple(span.values()) for span in row["secrets"]] == base_spans(text)
    assert row["redacted"] == "é [SECRET] " * 20_000 + "Word" * 20_000


def test_edge_case_rows_are_unchanged(spark):
    docs_df = edge_case_documents(spark)
    scanned_df = scan_secrets(docs_df.selectExpr("*", "1 AS secrets"))
    assert scanned_df.columns == [*docs_df.columns, "secrets", "redacted"]
    assert tuples(
        scanned_df.filter("size(secrets) = 0"), "doc_id", "redacted"
    ) == Counter(edge_case_rows())
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_sample_document_spans_and_digests_match_reference(spark, large_book):
    result_df = queries.secret_spans(spark, large_book)
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(result_df)}
    for doc in read_parquet_rows(large_book):
        spans, row = base_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == serialized.count(kind) for kind, *_ in BASE_RULES
        )
    assert not re.search(
        "Exchange|Python", result_df._jdf.queryExecution().executedPlan().toString()
    )
