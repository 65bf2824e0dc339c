"""Similarity self-join on the Jaccard similarity of word shingles, with Bayesian pruning.

Texts that match in a MinHash band become candidate pairs. As in BayesLSH-Lite (Satuluri and
Parthasarathy, 2012), each pair's signatures are then compared incrementally, and the pair is pruned
once the posterior probability of meeting the threshold falls below a tolerance. The remaining pairs
are verified on their full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import join_lookup
from ledgermatch.functions.expressions import aggregate, quote_identifier, row_hash
from ledgermatch.llm.linking import cluster_by_similarity
from ledgermatch.llm.rows import pack_rows, unpack_rows
from ledgermatch.llm.words import (
    Ragged,
    Words,
    mix64,
    concat_ranges,
    count_pairs,
    window_hashes,
)
from ledgermatch.llm.workers import apply_text_kernel

SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over case-sensitive shingles of `words` consecutive words.

    A pair exactly at the threshold shares no band with probability (1 - threshold ** band_size) **
    bands, and is pruned with probability at most about `tolerance`. With the defaults, each false
    negative rate is a few in a million.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 32
    band_size: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.words, self.bands, self.band_size) < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and the sizes positive")

    @property
    def halfway(self) -> float:
        return (1 + self.threshold) / 2

    @property
    def buckets(self) -> str:
        band = (
            f"substring(sketch, {2 * self.band_size} * band + 1, {2 * self.band_size})"
        )
        return f"transform(sequence(0, {self.bands - 1}), band -> (xxhash64(band, {band}), true))"

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return the posterior probability that a pair meets the threshold (uniform prior)."""
        trials, p = num_compared + 1, self.threshold
        return sum(
            comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(matches + 1)
        )

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """Minimum matches to avoid pruning, keyed by the total values compared after each step."""
        num_hashes = self.bands * self.band_size
        return {
            n: next((m for m in range(n) if self.posterior(m, n) >= self.tolerance), n)
            for n in (
                *range(self.values_per_step, num_hashes, self.values_per_step),
                num_hashes,
            )
        }

    def signatures(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Compute MinHash signatures (low 16 bits per value); empty for texts without words."""
        words = Words.of_texts(texts)
        shingles = self._shingles(Ragged(words.codes.offsets, words.hashes()))
        hashes = shingles.values.astype(np.uint32)
        starts = shingles.offsets[:-1][shingles.lengths > 0]
        seeds = np.arange(1, self.bands * self.band_size + 1, dtype=np.uint64)
        min_hashes = np.empty((len(seeds), len(starts)), np.uint16)
        permuted = np.empty_like(hashes)
        for row, multiplier in enumerate(mix64(seeds).astype(np.uint32) | 1):
            min_hashes[row] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, permuted), starts
            )
        return Ragged.of_lengths(
            (shingles.lengths > 0) * len(seeds), min_hashes.T.ravel()
        ).to_bytes("<u2")

    def may_link(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        min_hashes, offset = sketches.view("<u2"), 0
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for num_compared, min_matches in self.fewest_matches.items():
            chunk = min_hashes[:, offset:num_compared]
            offset = num_compared
            matches += np.count_nonzero(
                chunk[left[candidates]] == chunk[right[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def reach(
        self, contents: pa.Array, left: slice, right: slice, threshold: float
    ) -> np.ndarray:
        codes = Words.of_texts(contents).codes
        shingles = self._shingles(
            Ragged(codes.offsets, mix64(codes.values.astype(np.uint64) + 1))
        )
        shingle_ids = pa.array(shingles.values).dictionary_encode().indices.to_numpy()
        shingle_ids, text_indices, _ = count_pairs(shingle_ids, shingles.owners)
        set_sizes = np.bincount(text_indices, minlength=len(contents))

        # Compute intersection sizes by multiplying indicator matrices over the shared shingles.
        is_shared = np.bincount(shingle_ids) > 1
        columns = (np.cumsum(is_shared) - 1)[shingle_ids][is_shared[shingle_ids]]
        text_indices = text_indices[is_shared[shingle_ids]]
        num_shared = is_shared.sum()
        intersection = np.zeros((len(set_sizes[left]), len(set_sizes[right])), np.int64)
        for start in range(0, num_shared, SHINGLES_PER_PRODUCT):
            chunk = slice(
                *np.searchsorted(columns, [start, start + SHINGLES_PER_PRODUCT])
            )
            indicators = np.zeros(
                (len(contents), min(num_shared - start, SHINGLES_PER_PRODUCT)),
                np.float32,
            )
            indicators[text_indices[chunk], columns[chunk] - start] = 1
            intersection += (indicators[left] @ indicators[right].T).astype(np.int64)
        ratio = Fraction(threshold).limit_denominator()
        union = set_sizes[left, None] + set_sizes[right] - intersection
        return intersection * ratio.denominator >= union * ratio.numerator

    def _shingles(self, hashes: Ragged) -> Ragged:
        """Return a 64-bit hash per shingle, padding non-empty texts shorter than one shingle."""
        padding = np.where(
            hashes.lengths > 0, np.maximum(self.words - hashes.lengths, 0), 0
        )
        values = np.insert(hashes.values, np.repeat(hashes.offsets[1:], padding), 0)
        padded = Ragged.of_lengths(hashes.lengths + padding, values)
        counts = np.maximum(padded.lengths - self.words + 1, 0)
        starts = concat_ranges(padded.offsets[:-1], counts)
        return Ragged.of_lengths(counts, window_hashes(values, self.words)[starts])


def cluster_by_jaccard(
    docs: DataFrame,
    jaccard: JaccardSimilarity = JaccardSimilarity(),
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `class_id` and `n_links` per row.

    `n_links` counts the other rows that meet the threshold (inclusive). `class_id` is the minimum
    id in the row's connected component. A text shorter than a shingle counts as one shingle; a text
    that is null or has no words matches nothing. Long texts are not truncated. Duplicate rows are
    treated like any other exact match. A row with a null id is linked as usual, but never supplies
    the cluster id. Empty input returns an empty result. Other columns are dropped.
    """
    rows = docs.selectExpr("doc_id", f"{_fingerprint(text)} AS fingerprint")
    return join_lookup(
        rows, _build_clusters(docs, jaccard, text), ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    jaccard: JaccardSimilarity = JaccardSimilarity(),
    text: str = "text",
) -> DataFrame:
    """Deduplicate each `cluster_by_jaccard` cluster, keeping one full row with the minimum id."""
    rows = pack_rows(
        docs, id="doc_id", fingerprint=_fingerprint(text), tie=row_hash(docs)
    )
    clusters = _build_clusters(docs, jaccard, text).drop("n_links")
    clustered = join_lookup(rows, clusters, ["fingerprint"], "left")
    min_id_rows = clustered.filter("root IS NOT NULL AND id <=> class_id")
    representatives = aggregate(min_id_rows, ["root"], "min_by(row, tie) AS row")
    return unpack_rows(clustered.filter("root IS NULL")).union(
        unpack_rows(representatives)
    )


def _build_clusters(
    docs: DataFrame, jaccard: JaccardSimilarity, text: str
) -> DataFrame:
    contents = docs.selectExpr(
        "doc_id AS id",
        f"{_fingerprint(text)} AS fingerprint",
        f"{quote_identifier(text)} AS content",
    ).filter(r"content RLIKE '[^\\x20\\x09-\\x0D]'")
    with_sketches = contents.withColumn(
        "sketch", apply_text_kernel(contents, "content", jaccard.signatures, "binary")
    )
    items = with_sketches.selectExpr(
        "id", "fingerprint", "sketch", "octet_length(content) AS bytes"
    )
    return cluster_by_similarity(items, contents, jaccard)


def _fingerprint(text: str) -> str:
    return f"unhex(left(sha2({quote_identifier(text)}, 256), 32))"
