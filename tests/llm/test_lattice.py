"""Test the E8 decoder's geometric properties, and embedding clustering against brute force."""

from collections import Counter
from math import inf, nan, sqrt

import numpy as np
import pyarrow as pa
import pytest

from ledgermatch.llm import linking, queries
from ledgermatch.llm.lattice import (
    LatticeHash,
    e8_roots,
    cluster_embeddings,
    nearest_e8,
)
from tests.llm.support import (
    expected_components,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import make_df, tuples

RESULT_COLUMNS = ("vec_id", "n_links", "component_id")


def make_embeddings(spark, vectors, ids=None):
    schema = {"vec_id": "bigint", "embedding": "array<double>"}
    return make_df(
        spark,
        [dict(zip(schema, row)) for row in zip(ids or range(len(vectors)), vectors)],
        schema,
    )


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(cosine, num_pairs, seed, dim=64):
    """Return random unit vectors where rows i and i + num_pairs have the given cosine similarity."""
    base, noise = map(
        units, np.random.default_rng(seed).standard_normal((2, num_pairs, dim))
    )
    orthogonal = units(noise - base * (noise * base).sum(axis=1, keepdims=True))
    return np.vstack([base, cosine * base + sqrt(1 - cosine**2) * orthogonal])


def brute_force_components(vectors):
    edges = np.argwhere(np.triu(units(vectors) @ units(vectors).T >= 0.9, 1))
    return Counter(expected_components(range(len(vectors)), edges.tolist()))


def test_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(1).uniform(-4, 4, (5000, 8))
    nearest = nearest_e8(points)
    assert e8_roots().shape == (240, 8) and (nearest.sum(axis=1) % 2 == 0).all()
    assert set(map(frozenset, nearest % 1)) == {frozenset([0]), frozenset([0.5])}
    assert ((points - nearest) @ e8_roots().T).max() <= 1


@pytest.mark.parametrize("corpus_size", [1000, 10**5, 10**9])
def test_recall_at_threshold_holds_across_corpus_sizes(corpus_size):
    lattice = LatticeHash.tuned(corpus_size, 0.9, 0.98)
    cells = lattice.index(
        pa.array(make_pairs_with_cosine(0.9, 1000, 2).tolist())
    ).to_pylist()
    collisions = [
        {*a["homes"]} & {*b["homes"], *b["probed"]} or {*a["probed"]} & {*b["homes"]}
        for a, b in zip(cells[:1000], cells[1000:])
    ]
    assert sum(map(bool, collisions)) >= 950


def test_links_pairs_just_above_threshold_and_none_below(spark):
    vectors = np.vstack(
        [
            make_pairs_with_cosine(0.9 + 1e-9, 1000, 3),
            make_pairs_with_cosine(0.9 - 1e-9, 1000, 4),
        ]
    )
    linked_rows = tuples(
        cluster_embeddings(make_embeddings(spark, vectors.tolist())).filter(
            "n_links > 0"
        ),
        *RESULT_COLUMNS
    )
    assert (
        linked_rows <= brute_force_components(vectors)
        and len(linked_rows) >= 0.95 * 2000
    )


def test_large_near_duplicate_clusters_match_brute_force(spark, monkeypatch):
    for name, size in (
        ("CROWDED_BUCKET", 40),
        ("SKETCHES_PER_LINE", 100),
        ("CONTENTS_PER_LINE", 60),
    ):
        monkeypatch.setattr(linking, name, size)
    rng = np.random.default_rng(5)
    centres = units(rng.standard_normal((3, 64))).repeat([500, 200, 5], axis=0)
    noise = rng.choice([0, 0.1, 0.1, 0.3], (705, 1)) * units(
        rng.standard_normal((705, 64))
    )
    vectors = rng.permutation(
        np.vstack([centres + noise, rng.standard_normal((800, 64))])
    )
    components_df = cluster_embeddings(
        make_embeddings(spark, vectors.tolist()), recall=0.99999
    )
    assert tuples(components_df, *RESULT_COLUMNS) == brute_force_components(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    valid_vectors = [
        [1.0, 2.0],
        [1.0, 2.0],
        [1e200, 2e200],
        [1e-200, 2e-200],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings(
            spark,
            invalid_vectors + valid_vectors,
            [*range(12), 20, 20, 21, None, 22, 23],
        )
    )
    assert tuples(cluster_embeddings(embeddings_df)) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)]
        + [
            (20, 3, 20, True),
            (20, 3, 20, True),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(make_embeddings(spark, [])).isEmpty()


def test_sample_embedding_components_match_brute_force(spark, small_book):
    rows = sorted(
        read_parquet_rows(small_book, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_components(np.array([row["embedding"] for row in rows]))
    assert (
        tuples(queries.embedding_duplicates(spark, small_book), *RESULT_COLUMNS)
        == expected
    )
