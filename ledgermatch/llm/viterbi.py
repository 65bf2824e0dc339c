"""SentencePiece encoding and decoding, with a streaming Viterbi encoder.

The encoder makes a single pass over the text and tracks only the boundaries where an unfinished
piece may start, so its window is bounded by the longest piece's length. Once their best paths
converge on one boundary, the ids before it are final and are emitted
(Šrámek et al., "On-line Viterbi Algorithm", 2007).

The ids are the most probable segmentation under the model's piece scores. A unigram model stores
log probabilities. A BPE model stores merge ranks, which are converted to probabilities using Zipf's
law: the ids are valid for the model and decode to the same text, but may differ from those produced
by BPE merging. Text is never normalised, so with byte fallback the round trip is lossless.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.expressions import quote_identifier
from ledgermatch.llm.rows import pack_rows, unpack_rows
from ledgermatch.llm.vocabularies import WordMemo, make_batched_encoder
from ledgermatch.llm.words import Ragged, Words
from ledgermatch.llm.workers import apply_text_kernel, configure_workers

SPACE_MARK = "▁"
REPLACEMENT_BYTES = "�".encode()
FALLBACK_PENALTY = 10.0


def encode(
    docs: DataFrame, model_path: str, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Add `ids`, the text's piece ids under the SentencePiece model at `model_path`.

    With `verify`, the ids are decoded in the same pass, and `round_trip` indicates whether the
    result matches the original text.

    Null text gives null and empty text gives an empty array. Long texts are not truncated. Ties
    between equally probable paths go to the one with the longer last piece. Out-of-vocabulary
    characters fall back to their UTF-8 bytes, or to the unknown id if the model has no byte pieces.
    All rows are preserved, including duplicates, and empty input gives an empty result. Existing
    columns that share an output column's name are replaced.
    """
    kernel = partial(_encode_batch, model_path, verify)
    encoded = apply_text_kernel(
        docs, text_col, kernel, "ids array<int>, round_trip boolean"
    )
    result = pack_rows(
        docs, coded=encoded, is_text=f"{quote_identifier(text_col)} IS NOT NULL"
    ).selectExpr("row", "if(is_text, coded.ids, NULL) AS ids", "coded.round_trip")
    return (
        unpack_rows(result, "ids", "round_trip")
        if verify
        else unpack_rows(result, "ids")
    )


def decode(docs: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add `decoded`, the text decoded from the `ids` column.

    A null array gives null, and control ids produce no text. Null, unknown or out-of-range ids
    decode to U+FFFD, as does invalid UTF-8. Rows and columns are preserved as in `encode`.
    """
    configure_workers(docs.sparkSession)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return load_model(model_path).decode(batch)

    decoded = F.make_valid_utf8(
        F.arrow_udf(decode_batch, "binary")(quote_identifier(ids)).cast("string")
    )
    return docs.withColumn(
        "decoded", F.when(F.col(quote_identifier(ids)).isNotNull(), decoded)
    )


class Boundary:
    """A Viterbi lattice node between two characters, with a backpointer along its best path.

    It is retained while it is open (a piece may still start there) or on the path to an open node.
    """

    __slots__ = ("followers", "ids", "is_open", "previous", "score")

    def __init__(
        self, score: float, previous: "Boundary | None", ids: Sequence[int]
    ) -> None:
        self.score = score
        self.previous = previous
        self.ids = ids
        self.followers, self.is_open = [], True
        if previous:
            previous.followers.append(self)

    def close(self) -> None:
        """Mark that no more pieces start here, and prune the part of the path no longer needed."""
        self.is_open, boundary = False, self
        while not (boundary.is_open or boundary.followers):
            boundary.previous.followers.remove(boundary)
            boundary = boundary.previous


class PieceModel:
    """A SentencePiece model loaded from a file. `scores` maps each piece to its log probability."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(i).replace(SPACE_MARK, " ") for i in range(len(model))
        ]
        piece_bytes = [piece.encode() for piece in pieces]
        self._prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""
        self._unknown = model.unk_id()
        self._byte_ids = {}
        self.ids = {}
        for piece_id, piece in enumerate(pieces):
            if model.is_byte(piece_id):
                piece_bytes[piece_id] = bytes.fromhex(piece[3:5])
                self._byte_ids[piece_bytes[piece_id][0]] = piece_id
            elif model.is_unknown(piece_id):
                piece_bytes[piece_id] = REPLACEMENT_BYTES
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                piece_bytes[piece_id] = b""
            else:
                self.ids[piece] = piece_id
        scores = _log_probabilities(np.array(model.get_score(list(self.ids.values()))))
        self.scores = dict(zip(self.ids, scores.tolist()))
        self.fallback_score = min(self.scores.values()) - FALLBACK_PENALTY
        self._spellings = Ragged.of_bytes(pa.array(piece_bytes), "u1")
        self._trie = self._build_trie()
        self._may_join = self._joining_bytes()
        self._memo = WordMemo(
            make_batched_encoder(
                lambda parts: [list(self.stream(part)) for part in parts]
            )
        )

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield each id of the best segmentation as soon as later input can no longer change it."""
        committed = latest = Boundary(0.0, None, ())
        window = []
        for character in characters:
            window.append((self._trie, latest))
            best_score = -inf
            best_start = latest
            best_ids = ()
            next_window = []
            to_close = []
            for branches, start in window:
                children, score, ids = branches.get(character, _NO_PIECE)
                if not ids and start is latest:
                    score = self.fallback_score
                    ids = self._fallback(character)
                if ids and start.score + score > best_score:
                    best_score = start.score + score
                    best_start = start
                    best_ids = ids
                if children:
                    next_window.append((children, start))
                else:
                    to_close.append(start)
            window = next_window
            latest = Boundary(best_score, best_start, best_ids)
            for start in to_close:
                start.close()
            while not committed.is_open and len(committed.followers) == 1:
                committed = committed.followers.pop()
                committed.previous = None
                yield from committed.ids
        for _, start in window:
            start.close()
        while committed.followers:
            committed = committed.followers.pop()
            committed.previous = None
            yield from committed.ids

    def encode(self, texts: pa.StringArray) -> Ragged:
        """Encode each text as piece ids.

        All paths converge between two bytes that are never adjacent within a piece. Texts are split
        at those positions so that a repeated part, typically a word, is encoded only once.
        """
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        data = Ragged.of_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed), "u1")
        is_split = np.ones(len(data.values) + 1, bool)
        is_split[1:-1] = ~self._may_join.take(
            data.values[:-1].astype(np.uint16) << 8 | data.values[1:]
        )
        is_split[data.offsets] = True
        split_offsets = np.flatnonzero(is_split)
        parts = Ragged(split_offsets, data.values).to_bytes("u1").view(pa.string())
        text_parts = pa.ListArray.from_arrays(
            np.searchsorted(split_offsets, data.offsets), parts
        )
        return self._memo.encode(Words.of_lists(text_parts))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added by `encode`."""
        values = ids.flatten().fill_null(self._unknown).to_numpy()
        values = np.where(
            (values >= 0) & (values < len(self._spellings)), values, self._unknown
        )
        valid_ids = Ragged.of_lengths(
            pc.list_value_length(ids).fill_null(0).to_numpy(), values
        )
        decoded = valid_ids.expand(self._spellings).to_bytes("u1")
        stripped = pc.binary_replace_slice(decoded, 0, len(self._prefix), "")
        return pc.if_else(pc.starts_with(decoded, self._prefix), stripped, decoded)

    def _fallback(self, character: str) -> list[int]:
        if not self._byte_ids:
            return [self._unknown]
        return [self._byte_ids[byte] for byte in character.encode()]

    def _build_trie(self) -> dict:
        """Build a character trie whose nodes are [children, score, ids of any completed piece]."""
        root = {}
        for piece, piece_id in self.ids.items():
            node = [root]
            for character in piece:
                node = node[0].setdefault(character, [{}, 0.0, ()])
            node[1:] = self.scores[piece], (piece_id,)
        return root

    def _joining_bytes(self) -> np.ndarray:
        """Return a mask of the byte pairs that can be adjacent within a piece or a character."""
        may_join = np.zeros((256, 256), bool)
        may_join[:, 0x80:0xC0] = True
        data = self._spellings.values
        piece_ids = self._spellings.owners
        pair_starts = np.flatnonzero(piece_ids[:-1] == piece_ids[1:])
        may_join[data[pair_starts], data[pair_starts + 1]] = True
        return may_join.ravel()


_NO_PIECE = ({}, 0.0, ())


@cache
def load_model(path: str) -> PieceModel:
    """Load a model file, cached per process."""
    return PieceModel(path)


def _encode_batch(path: str, verify: bool, texts: pa.StringArray) -> pa.StructArray:
    model = load_model(path)
    is_lossless = pa.nulls(len(texts), pa.bool_())
    ids = model.encode(texts).to_lists()
    if verify:
        is_lossless = pc.equal(model.decode(ids), texts.cast(pa.binary()))
    return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "round_trip"])


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert scores to log probabilities, quantised so that sums and ties are exact."""
    if (scores == np.rint(scores)).all():
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return np.rint(scores * 2**20) / 2**20
