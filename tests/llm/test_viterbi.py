"""Tests that streaming Viterbi matches a non-streaming search and round-trips losslessly."""

from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as some

from ledgermatch.llm import queries, viterbi
from ledgermatch.llm.vocabularies import PIECE_BPE, vocabulary_path
from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_dicts, tuples


@pytest.fixture(scope="module")
def model():
    return viterbi.load_model(vocabulary_path(PIECE_BPE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(PIECE_BPE))


def best_segmentation(model, processor, text):
    best_paths = [(0.0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (
                best_paths[start][0] + model.scores[piece],
                [*best_paths[start][1], model.ids[piece]],
            )
            for start in range(end)
            if (piece := text[start:end]) in model.ids
        ]
        if text[end - 1] not in model.ids:
            byte_ids = [
                processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in text[end - 1].encode()
            ]
            candidates.append(
                (best_paths[-1][0] + model.fallback_score, best_paths[-1][1] + byte_ids)
            )
        best_paths.append(max(candidates, key=lambda candidate: candidate[0]))
    return best_paths[-1][1]


@settings(database=None, deadline=None, max_examples=200)
@given(some.lists(some.text() | some.text("the ainor=-é\n▁", max_size=60), max_size=4))
def test_encoding_matches_best_segmentation_and_round_trips(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string())).to_lists()
    assert ids.to_pylist() == [
        best_segmentation(model, library, text and " " + text) for text in texts
    ]
    assert model.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "text", ["=" * 301, "ab" * 150, " " * 77, generate_text(1, 60).replace(" ", "")]
)
def test_stream_handles_slowly_converging_paths(model, library, text):
    assert list(model.stream(text)) == best_segmentation(model, library, text)


def test_stream_emits_ids_with_bounded_lookahead(model, library):
    text = generate_text(2, 3000).replace(" ", "")
    consumed_chars = []
    emitted_length = 0
    max_piece_length = max(map(len, model.ids))
    for piece_id in model.stream(consumed_chars.append(char) or char for char in text):
        emitted_length += len(library.id_to_piece(piece_id))
        assert len(consumed_chars) - emitted_length <= 3 * max_piece_length
    assert emitted_length == len(text)


def test_edge_case_documents_round_trip(spark):
    path = vocabulary_path(PIECE_BPE)
    docs_df = edge_case_documents(spark)
    decoded_df = viterbi.decode(
        viterbi.encode(docs_df.selectExpr("*", "'own' AS ids"), path), path
    )
    assert decoded_df.columns == [*docs_df.columns, "ids", "decoded"]
    assert tuples(decoded_df, "doc_id", "decoded") == Counter(edge_case_rows())
    assert viterbi.encode(documents(spark, []), path).isEmpty()


def test_decode_handles_special_and_invalid_ids(spark, library):
    lead_byte_id = library.piece_to_id("<0xC3>")
    word_id = library.piece_to_id("▁the")
    ids_df = spark.sql(
        f"SELECT array(1, {word_id}, NULL, -5, 99999, 0, {lead_byte_id}, 2) AS ids"
    )
    assert (
        viterbi.decode(ids_df, vocabulary_path(PIECE_BPE)).first().decoded
        == "the" + "\ufffd" * 5
    )


def test_sentencepiece_decodes_ids_and_yields_similar_token_count(
    spark, small_book, library
):
    rows = {
        row["doc_id"]: row
        for row in collect_dicts(queries.piece_encodings(spark, small_book))
    }
    texts = {doc["doc_id"]: doc["text"] for doc in read_parquet_rows(small_book)}
    assert {doc_id: library.decode(row["ids"]) for doc_id, row in rows.items()} == texts
    assert all(row["round_trip"] for row in rows.values())
    bpe_token_count = sum(map(len, library.encode(list(texts.values()))))
    assert sum(row["n_tokens"] for row in rows.values()) == pytest.approx(
        bpe_token_count, rel=0.05
    )
