"""Test the Jaccard join against brute force, including skewed buckets that are split into tiles."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgermatch.llm import linking, queries
from ledgermatch.llm.jaccard import (
    JaccardSimilarity,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from ledgermatch.llm.words import Ragged
from tests.llm.support import (
    documents,
    expected_components,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import tuples

RESULT_COLUMNS = ("doc_id", "n_links", "class_id")


def brute_force_classes(ids, texts):
    def get_shingles(words):
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = list(
        enumerate(get_shingles(split_on_whitespace(text)) for text in texts)
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if 5 * len(a & b) >= 4 * len(a | b) > 0
    ]
    return Counter(expected_components(ids, edges))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def edge_case_corpus():
    """Return ids and texts: edge cases, a transitive chain, and pairs at and just below threshold."""
    texts = [numbered_words(start, start + 104) for start in range(0, 100, 10)]
    texts += [
        numbered_words(1000, 1084),
        numbered_words(1000, 1104),
        numbered_words(2000, 2083),
        numbered_words(2000, 2104),
    ]
    texts += [
        "",
        None,
        "one",
        " one\n",
        "two words too",
        generate_text(4),
        generate_text(2, 30_000) + " more",
    ]
    return zip(*edge_case_rows(), *enumerate(texts, start=100))


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    assert JaccardSimilarity().posterior(20, 32) == pytest.approx(
        density[grid > 0.8].sum() / density.sum()
    )


@pytest.mark.parametrize(("shared", "survivors"), [(80, 500), (30, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    starts = range(0, 500_000, 1000)
    texts = [
        numbered_words(start, start + size + 4)
        for size in (100, shared)
        for start in starts
    ]
    sketches = Ragged.of_bytes(
        JaccardSimilarity().signatures(pa.array(texts)), "u1"
    ).values.reshape(1000, -1)
    hashes = sketches.view("<u2")
    assert (hashes[:500] == hashes[500:]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    assert (
        len(
            JaccardSimilarity().may_link(sketches, np.arange(500), np.arange(500, 1000))
        )
        == survivors
    )


def test_edge_case_clusters_match_brute_force(spark):
    ids, texts = edge_case_corpus()
    clusters_df = cluster_by_jaccard(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    assert tuples(clusters_df, *RESULT_COLUMNS) == brute_force_classes(ids, texts)


def test_skewed_buckets_count_each_link_exactly_once(spark, monkeypatch):
    for name, size in (
        ("CROWDED_BUCKET", 20),
        ("SKETCHES_PER_LINE", 40),
        ("CONTENTS_PER_LINE", 30),
    ):
        monkeypatch.setattr(linking, name, size)
    rng = Random(1)
    texts = [
        apply_random_edits(
            generate_text(seed, 300), rng.choice([0, 1, 1, 2, 5, 9]), rng
        )
        for seed in [1, 1, 2] * 110
    ]
    texts += [
        generate_text(3, 100) + " " + generate_text(seed, 25) for seed in range(10, 110)
    ]
    clusters_df = cluster_by_jaccard(documents(spark, texts))
    assert tuples(clusters_df, *RESULT_COLUMNS) == brute_force_classes(
        range(len(texts)), texts
    )


def test_deduplication_keeps_min_id_per_cluster(spark):
    ids, texts = edge_case_corpus()
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = Counter(
        (doc_id,)
        for doc_id, _, min_id in brute_force_classes(ids, texts)
        if doc_id == min_id
    )
    assert (
        deduplicated_df.columns == docs_df.columns
        and tuples(deduplicated_df, "doc_id") == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, [])).isEmpty()


def test_sample_document_clusters_match_brute_force(spark, small_book):
    ids, texts = zip(
        *((doc["doc_id"], doc["text"]) for doc in read_parquet_rows(small_book))
    )
    assert tuples(
        queries.near_copy_classes(spark, small_book), *RESULT_COLUMNS
    ) == brute_force_classes(ids, texts)
