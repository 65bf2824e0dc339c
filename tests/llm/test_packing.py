"""Test sequence packing: token ids, all three capacity limits, efficiency and bin selection."""

from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from ledgermatch.llm import queries, vocabularies
from ledgermatch.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from ledgermatch.llm.vocabularies import (
    WORD_BPE,
    load_wordwise_vocabulary,
    vocabulary_path,
)
from ledgermatch.llm.words import Words
from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_ids(texts):
    words = Words.of_texts(pa.array(texts, pa.string()))
    return (
        load_wordwise_vocabulary(vocabulary_path(WORD_BPE))
        .encode(words)
        .to_lists()
        .to_pylist()
    )


def expected_pieces(ids, max_length):
    for index, start in enumerate(range(0, len(ids) + 1, max_length)):
        piece = np.array([*ids, 0][start : start + max_length], "<u4")
        yield index, start, len(piece), piece.tobytes()


def validate_sequences(pieces, config):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequence = sequences[piece["sequence_id"]]
        assert piece["offset"] == sum(previous["length"] for previous in sequence)
        sequence.append(piece)
    for sequence in sequences.values():
        loads = (
            sum(piece["length"] ** power for piece in sequence) for power in (1, 0, 2)
        )
        assert all(load <= capacity for load, capacity in zip(loads, config.capacity))
    return sequences


@settings(database=None, deadline=None, max_examples=300)
@given(
    some.lists(
        some.text() | some.text("aZéÉßÿ'sltd1.,!?*) \n\u0301\u00a0<|>"), max_size=5
    )
)
def test_wordwise_encoding_matches_full_text_encoding(ids_of, texts):
    assert encode_to_ids(texts) == list(map(ids_of, texts))


def test_full_cache_does_not_change_encoding(ids_of, monkeypatch):
    monkeypatch.setattr(vocabularies, "MEMO_BYTES", 5000)
    assert all(
        encode_to_ids([generate_text(seed)]) == [ids_of(generate_text(seed))]
        for seed in range(10)
    )


def test_rejects_vocabulary_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        load_wordwise_vocabulary(vocabulary_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_selects_lowest_cost_feasible_bin(rule):
    config = PackingConfig(
        tokens=64, documents=4, attention=0.5, weights=(1, 0.5, 0.25), rule=rule
    )
    lengths = np.random.default_rng(1).integers(1, 45, 300)
    residuals = []
    for length, bin_index, offset in zip(lengths, *pack_best_fit(lengths, config)):
        demand = np.array([length, 1, length**2]) / config.capacity
        remaining = {
            i: residual - demand
            for i, residual in enumerate(residuals)
            if (residual >= demand).all()
        }
        costs = {
            i: (x * (x if rule == "norm" else demand)) @ config.weights
            for i, x in remaining.items()
        }
        assert bin_index == min(costs, key=costs.get, default=len(residuals))
        if bin_index == len(residuals):
            residuals.append(np.ones(3))
        assert offset == 64 * (1 - residuals[bin_index][0])
        residuals[bin_index] -= demand


def test_rejects_piece_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        pack_best_fit(np.array([60]), PackingConfig(tokens=64, attention=0.5))


def test_splits_packs_and_assembles_edge_case_rows(spark, ids_of):
    config = PackingConfig(tokens=256, documents=3)
    pieces_df = with_conflicting_columns(
        split_into_pieces(
            edge_case_documents(spark), vocabulary_path(WORD_BPE), config.tokens
        )
    )
    packed_df = pack_pieces(pieces_df, config, pieces_per_task=50)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert tuples(packed_df, "doc_id", "piece", "start", "length", "ids") == Counter(
        (doc_id, *piece)
        for doc_id, text in edge_case_rows()
        for piece in expected_pieces(ids_of(text), 256)
    )
    assert dict(tuples(assemble_sequences(packed_df), "sequence_id", "ids").keys()) == {
        sequence_id: b"".join(piece["ids"] for piece in sequence)
        for sequence_id, sequence in validate_sequences(
            collect_dicts(packed_df), config
        ).items()
    }
    assert pack_pieces(
        split_into_pieces(documents(spark, []), vocabulary_path(WORD_BPE))
    ).isEmpty()


def test_small_tasks_pack_efficiently_with_skewed_lengths(spark):
    pieces_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 300, pmod(hash(id), 1500) + 1) AS length"
    )
    packed_rows = collect_dicts(pack_pieces(pieces_df, pieces_per_task=1000))
    min_sequences = sum(piece["length"] for piece in packed_rows) / 2048
    assert (
        len(packed_rows) == 9000
        and len(validate_sequences(packed_rows, PackingConfig()))
        <= 1.02 * min_sequences
    )


def test_sample_documents_pack_into_near_minimum_sequence_count(
    spark, small_book, ids_of
):
    packed_df = queries.packed_pieces(spark, small_book)
    assert tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(
        (doc["doc_id"], *piece_metadata, crc32(ids))
        for doc in read_parquet_rows(small_book)
        for *piece_metadata, ids in expected_pieces(ids_of(doc["text"]), 2048)
    )
    packed_rows = collect_dicts(packed_df)
    min_sequences = ceil(sum(piece["length"] for piece in packed_rows) / 2048)
    assert len(validate_sequences(packed_rows, PackingConfig())) <= min_sequences + 1
