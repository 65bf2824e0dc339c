"""Test corpus builders and pure-Python reference implementations shared by operator tests."""

import re
from random import Random

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Synthetic test data: null, blank, very short, unusual Unicode and repetitive texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "Émile's naïve café, ÉCOLE!! 12,345 #tags <|endoftext|> e\u0301 \u0301x İstanbul ΟΔΟΣ",
    "no\u00a0break\u2003em\u2028line \x1c\x85 \x00 nul ▁mark \ufffd",
    "同じ行\n同じ行\n\n \n \n同じ行 \n🦀🦀 ᚠᚢᚦ",
    "a b c d e a b c d e f",
    "x" * 3000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "position",
    "arc",
    "rank",
    "spans",
    "reach",
    "fit",
    "root",
    "salt",
    "a.b `c`",
)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=120):
    """Generate synthetic text from random syllables."""
    rng = Random(seed)
    syllables = [
        "the",
        "an",
        "re",
        "tion",
        "ing",
        "er",
        "ly",
        "st",
        "ou",
        "ble",
        "in",
        "sh",
        "ed",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, texts, ids=None):
    """Build a documents DataFrame from `texts`, numbered from 0 unless `ids` is given."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "test",
            "n_chars": len(text or ""),
        }
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def edge_case_rows():
    """Return edge-case (id, text) pairs, with a long text, a duplicate row and id, and a null id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(1), generate_text(2, 30_000)])
    )
    return [*rows, rows[10], (10, generate_text(3)), (None, generate_text(4))]


def edge_case_documents(spark):
    """Build documents from `edge_case_rows`, with some null metadata and conflicting columns."""
    ids, texts = zip(*edge_case_rows())
    inject_nulls = "if(doc_id % 3 = 0, NULL, {0}) AS {0}".format
    docs_df = documents(spark, texts, ids)
    return with_conflicting_columns(
        docs_df.selectExpr("doc_id", "text", *map(inject_nulls, docs_df.columns[2:]))
    )


def with_conflicting_columns(df):
    extra_exprs = (
        f"map('own', 1) AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    )
    return df.selectExpr("*", *extra_exprs)


def read_parquet_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def expected_components(ids, edges):
    """Return each row's id, its degree and the minimum id in its connected component."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    min_ids = (
        min((ids[node] for node in nodes if ids[node] is not None), default=None)
        for nodes in components
    )
    return list(zip(ids, degrees, min_ids))
