"""Best-fit vector bin packing of training sequences under token, document and attention limits.

Documents are split only if they exceed the sequence length, as in Ding et al., "Fewer Truncations
Improve Language Modeling" (2024). Bins are chosen by the norm and dot-product heuristics of
Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).

    sequences = assemble_sequences(pack_pieces(split_into_pieces(docs, vocab_path)))
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermatch.distributed.ordered import with_row_number
from ledgermatch.functions.expressions import aggregate, quote_identifier
from ledgermatch.llm.rows import stage_packed_rows, unpack_rows
from ledgermatch.llm.vocabularies import load_wordwise_vocabulary
from ledgermatch.llm.words import Ragged, Words, concat_ranges
from ledgermatch.llm.workers import configure_workers

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the bin selection heuristic.

    A piece attends only to itself, so its attention cost is its length squared. `attention` limits
    the total cost, as a fraction of the cost of one full-length piece. `weights` apply to tokens,
    documents and attention, each normalized by its capacity. Among the bins that fit a piece, the
    "norm" rule selects the one with the smallest weighted residual norm after placement. The "dot"
    rule selects the one whose load has the largest weighted dot product with the piece's demand.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.capacity) < 1 or self.rule not in ("norm", "dot"):
            raise ValueError(
                "capacities must be positive, and the rule 'norm' or 'dot'"
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        return self.tokens, self.documents, int(self.attention * self.tokens**2)


def split_into_pieces(
    docs: DataFrame,
    vocab_path: str,
    tokens: int = 2048,
    eos_id: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split the ids into pieces of length `tokens`.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and `ids` (little-endian uint32). Only a
    document's last piece can be shorter. Null or empty text yields one piece containing only
    `eos_id`. Rows with a null or duplicate id are split like any other. Empty input returns an
    empty result. Other columns are dropped.
    """
    configure_workers(docs.sparkSession)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"coalesce({quote_identifier(text_col)}, '') AS text",
    )
    return texts.mapInArrow(
        partial(_split_batches, vocab_path, tokens, eos_id), PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    pieces_per_task: int = 16_384,
) -> DataFrame:
    """Bin-pack pieces by `length`, adding `sequence_id` and `offset` (contiguous from 0).

    Pieces are assigned round-robin, longest first, to groups of at most `pieces_per_task`. This
    keeps each group small and representative of the overall length distribution, regardless of
    sources and duplicates. Groups are packed independently. Length ties are broken by row hash,
    and duplicate rows are packed individually. A piece with a null length, or too large for an
    empty bin, fails the job. Empty input returns an empty result. Other columns are preserved
    unless they share a name with an output column.
    """
    configure_workers(pieces.sparkSession)
    staged = stage_packed_rows(pieces, shortness="-bigint(length)")
    num_groups = max(ceil(staged.count() / pieces_per_task), 1)
    ranked = with_row_number(
        staged.drop("row"), [], ["shortness", "tie", "row_no"], "rank"
    )
    assigned = ranked.selectExpr(
        "row_no", "-shortness AS length", "rank", f"rank % {num_groups} AS lot"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        bin_ids, offsets = pack_best_fit(group["length"].to_numpy(), config)
        sequence_ids = bin_ids * num_groups + group["lot"].to_numpy()
        return pa.table(
            {"row_no": group["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    placements = assigned.groupBy("lot").applyInArrow(
        pack_group, "row_no long, sequence_id long, offset long"
    )
    return unpack_rows(staged.join(placements, "row_no"), "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return aggregate(packed_pieces, ["sequence_id"], sorted_pieces_expr).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, binary(''), (whole, part) -> concat(whole, part)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their bins and offsets. Ties go to the earliest bin."""
    capacity = np.array(config.capacity, np.float64)
    demands = np.stack(
        [lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1
    )
    if not ((demands >= 0) & (demands <= capacity)).all():
        raise ValueError("a piece has no length, or does not fit an empty sequence")
    weights = np.array(config.weights) / capacity**2
    residual = np.repeat(capacity[:, None], len(lengths), axis=1)
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    num_bins = 0
    for piece, demand in enumerate(demands):
        candidate_bins = np.flatnonzero(residual[0, :num_bins] >= demand[0])
        remaining = residual.take(candidate_bins, axis=1) - demand[:, None]
        costs = (
            weights @ remaining**2
            if config.rule == "norm"
            else (weights * demand) @ remaining
        )
        fits = (remaining[1] >= 0) & (remaining[2] >= 0)
        best_bin = (
            candidate_bins[np.where(fits, costs, np.inf).argmin()]
            if fits.any()
            else num_bins
        )
        num_bins = max(num_bins, best_bin + 1)
        bin_ids[piece], offsets[piece] = best_bin, config.tokens - residual[0, best_bin]
        residual[:, best_bin] -= demand
    return bin_ids, offsets


def _split_batches(
    vocab_path: str, tokens: int, eos_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = (
            load_wordwise_vocabulary(vocab_path)
            .encode(Words.of_texts(batch["text"]))
            .ended_by(eos_id)
        )
        piece_counts = -(-ids.lengths // tokens)
        doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(ids.lengths[doc_indices] - piece_indices * tokens, tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * tokens,
                "length": lengths,
                "ids": Ragged.of_lengths(lengths, ids.values).to_bytes("<u4"),
            }
        )
