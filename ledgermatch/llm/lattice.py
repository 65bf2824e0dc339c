"""Near-duplicate detection for embeddings using E8 lattice locality-sensitive hashing (LSH).

Each hash table randomly projects the unit vectors and quantizes each block of eight coordinates to
the nearest point of the E8 lattice, whose cells are more spherical than cubes (Jégou et al.,
"Query-Adaptative Locality Sensitive Hashing", 2008). Each vector is indexed in its home cell and
probes the nearest neighbouring cells. Candidate pairs are filtered by the Hamming distance of their
sign bits and verified by cosine similarity in double precision.
"""

from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import product
from math import acos, ceil, cos, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.distributed.skew import join_lookup
from ledgermatch.functions.expressions import quote_identifier
from ledgermatch.llm.linking import cluster_by_similarity
from ledgermatch.llm.words import Ragged, mix64, concat_ranges
from ledgermatch.llm.workers import configure_workers

# Mean squared quantization error of E8, per coordinate.
E8_SECOND_MOMENT = 929 / 12960

RANDOM_COLLISIONS_PER_CELL = 32
SIGN_BITS = 256
TRIAL_PAIRS = 4000
VECTORS_PER_BATCH = 1024


@cache
def e8_roots() -> np.ndarray:
    """Return the 240 shortest E8 vectors: the offsets from a cell to its face-adjacent cells."""
    integer_points = product((-1, 0, 1), repeat=8)
    half_integer_points = product((-0.5, 0.5), repeat=8)
    points = np.array([*integer_points, *half_integer_points])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: all integers or all half-integers, with an even sum."""

    def round_to_even_sum(shift: float) -> np.ndarray:
        rounded = np.rint(points - shift)
        errors = points - shift - rounded
        odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
        max_error_dims = np.abs(errors[odd_rows]).argmax(axis=1)
        rounded[odd_rows, max_error_dims] += np.where(
            errors[odd_rows, max_error_dims] < 0, -1, 1
        )
        return rounded + shift

    integer_points = round_to_even_sum(0)
    half_integer_points = round_to_even_sum(0.5)
    is_integer_nearest = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(is_integer_nearest[:, None], integer_points, half_integer_points)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` hash tables, each keyed by `blocks` lattice points.

    `scale` is the standard deviation of the random projections.
    """

    threshold: float
    tables: int
    blocks: int
    scale: float
    probes: int = 3
    seed: int = 0

    buckets = "concat(transform(homes, cell -> (cell, true)), transform(probed, cell -> (cell, false)))"

    @classmethod
    def tuned(cls, num_vectors: int, threshold: float, recall: float) -> "LatticeHash":
        """Return the configuration with the fewest tables that achieves `recall` at the threshold.

        Cells shrink as `num_vectors` grows, so each holds about `RANDOM_COLLISIONS_PER_CELL`
        unrelated vectors. Additional tables compensate, keeping recall constant at any input size.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")
        num_cells = max(num_vectors / RANDOM_COLLISIONS_PER_CELL, 64)
        configs = []
        for blocks in range(1, ceil(log(num_cells) / 3) + 1):
            variance = num_cells ** (1 / (4 * blocks)) / (4 * pi) - E8_SECOND_MOMENT
            config = cls(threshold, 1, blocks, sqrt(variance))
            configs.append(
                replace(
                    config, tables=ceil(log(1 - recall) / log(1 - config._hit_rate()))
                )
            )
        return min(configs, key=lambda config: config.tables)

    @property
    def halfway(self) -> float:
        return cos(acos(self.threshold) / 2) + 1e-12

    def index(self, vectors: pa.ListArray) -> pa.StructArray:
        """Compute each vector's sign-bit `sketch` and its home and probed cells in every table."""
        ragged = Ragged.of_lists(vectors)
        num_vectors = len(vectors)
        signs = np.empty((num_vectors, SIGN_BITS // 8), np.uint8)
        cells = np.empty((num_vectors, self.tables, 1 + self.probes), np.int64)
        for dim in np.unique(ragged.lengths):
            rng = np.random.RandomState([self.seed, dim])
            hyperplanes = rng.standard_normal((dim, SIGN_BITS))
            projections = self.scale * rng.standard_normal(
                (self.tables, dim, 8 * self.blocks)
            )
            shifts = rng.uniform(0, 2, (self.tables, 8 * self.blocks))
            same_dim_rows = np.flatnonzero(ragged.lengths == dim)
            for rows in np.array_split(
                same_dim_rows, ceil(len(same_dim_rows) / VECTORS_PER_BATCH)
            ):
                unit_vectors = _to_scaled_matrix(ragged.take(rows))
                unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
                signs[rows] = np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
                for table, (projection, shift) in enumerate(zip(projections, shifts)):
                    keys = self._cells(unit_vectors @ projection + shift) + np.uint64(
                        dim << 32 | table
                    )
                    cells[rows, table] = mix64(keys).view(np.int64)
        sketch, home_cells, probed_cells = (
            Ragged.of_lengths(
                np.full(num_vectors, np.prod(part.shape[1:])), part.ravel()
            )
            for part in (signs, cells[:, :, :1], cells[:, :, 1:])
        )
        columns = [
            sketch.to_bytes("u1"),
            home_cells.to_lists(),
            probed_cells.to_lists(),
        ]
        return pa.StructArray.from_arrays(columns, ["sketch", "homes", "probed"])

    def may_link(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        words = sketches.view(np.uint64)
        differing_bits = np.bitwise_count(
            words.take(left, axis=0) ^ words.take(right, axis=0)
        )
        return np.flatnonzero(
            sum(differing_bits.T, np.uint16(0)) <= self._most_differing_signs
        )

    def reach(
        self, contents: pa.Array, left: slice, right: slice, threshold: float
    ) -> np.ndarray:
        ragged = Ragged.of_lists(contents)
        vectors = _to_scaled_matrix(ragged)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        return (cosines >= threshold) & (
            ragged.lengths[left, None] == ragged.lengths[right]
        )

    @cached_property
    def _most_differing_signs(self) -> int:
        """Maximum Hamming distance: four standard deviations above the mean at the threshold."""
        mismatch_prob = acos(self.threshold) / pi
        return ceil(
            SIGN_BITS * mismatch_prob
            + 4 * sqrt(SIGN_BITS * mismatch_prob * (1 - mismatch_prob))
        )

    def _cells(self, points: np.ndarray) -> np.ndarray:
        """Return the keys of each point's home cell, then its `probes` nearest neighbouring cells.

        Keys are linear in the lattice point, so a neighbour's key is the home key plus a root's key.
        """
        multipliers = mix64(np.arange(1, 8 * self.blocks + 1, dtype=np.uint64)).view(
            np.int64
        )
        nearest = nearest_e8(points.reshape(-1, 8))
        home_keys = (2 * nearest).astype(np.int64).reshape(points.shape) @ multipliers
        key_offsets = (
            multipliers.reshape(-1, 8) @ (2 * e8_roots()).astype(np.int64).T
        ).ravel()
        probe_scores = ((points.reshape(-1, 8) - nearest) @ e8_roots().T).reshape(
            len(points), -1
        )
        keys = [home_keys]
        for _ in range(self.probes):
            best_probe = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), best_probe] = -np.inf
            keys.append(home_keys + key_offsets[best_probe])
        return np.stack(keys, axis=1).view(np.uint64)

    def _hit_rate(self) -> float:
        """Estimate the single-table collision probability for a pair at the threshold.

        In any dimension, the pair's random projections are normal with correlation `threshold`.
        """
        rng = np.random.RandomState(self.seed)
        shape = (TRIAL_PAIRS, 8 * self.blocks)
        left, noise, shift = (
            rng.randn(*shape),
            rng.randn(*shape),
            rng.uniform(0, 2, shape),
        )
        right = self.threshold * left + sqrt(1 - self.threshold**2) * noise
        left, right = (
            self._cells(self.scale * points + shift) for points in (left, right)
        )
        collisions = ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1)
        return (collisions.sum() + 1) / (TRIAL_PAIRS + 2)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns `vec_id`, `n_links`, `component_id` (the minimum id in the connected component) and
    `kept` for each row.

    Pairs below `threshold` are never linked. A pair exactly at the threshold is found with
    probability `recall`, closer pairs with higher probability, and identical vectors always. A
    vector that is null, empty or zero, or has a null or non-finite element, matches nothing, and
    vectors of different lengths never match. Duplicate rows are treated like any other exact match.
    A row with a null id is linked as usual, but never supplies the component id. Empty input
    returns an empty result. Other columns are dropped.
    """
    configure_workers(embeddings.sparkSession)
    is_valid = (
        "forall(content, x -> abs(x) < double('inf')) AND exists(content, x -> x <> 0)"
    )
    fingerprint = (
        "unhex(format_string('%016x%016x', xxhash64(content), xxhash64(1L, content)))"
    )
    rows = embeddings.selectExpr(
        "vec_id AS id", f"{quote_identifier(vector)} AS content"
    ).selectExpr("*", f"if({is_valid}, {fingerprint}, NULL) AS fingerprint")
    contents = rows.filter(is_valid)
    lattice = LatticeHash.tuned(embeddings.count(), threshold, recall)

    def index_vectors(vectors: pa.Array) -> pa.Array:
        return lattice.index(vectors)

    index_udf = F.arrow_udf(
        index_vectors, "sketch binary, homes array<bigint>, probed array<bigint>"
    )
    items = contents.withColumn("entry", index_udf("content")).selectExpr(
        "id", "fingerprint", "8 * size(content) AS bytes", "entry.*"
    )
    clusters = cluster_by_similarity(items, contents, lattice)
    return join_lookup(
        rows.drop("content"), clusters, ["fingerprint"], "left"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_id, id) AS component_id",
        "coalesce(class_id, id) <=> id AS kept",
    )


def _to_scaled_matrix(vectors: Ragged) -> np.ndarray:
    """Stack vectors as float64 rows, each scaled by a power of two so squaring cannot overflow."""
    matrix = np.zeros((len(vectors), vectors.lengths.max()))
    matrix.flat[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], vectors.lengths)
    ] = vectors.values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
