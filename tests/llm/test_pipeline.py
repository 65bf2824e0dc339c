"""Test the pipeline on sample documents with injected defects, edge cases and empty input."""

import pytest

import corpus_pipeline
from ledgermatch.sources.workspace import stage
from tests.llm.support import (
    documents,
    edge_case_documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, tuples


def test_each_stage_handles_injected_defects_and_preserves_clean_documents(
    spark, small_book
):
    labels = read_parquet_rows(small_book, "labels")
    clean_ids = {
        label["doc_id"]
        for label in labels
        if (label["quality"], label["toxic"]) == (1, 0)
    }
    clean_docs = (
        doc for doc in read_parquet_rows(small_book) if doc["doc_id"] in clean_ids
    )
    texts = (
        doc["text"]
        for doc in clean_docs
        if doc["lang"] == "en" and doc["n_chars"] > 1500
    )
    first, second, third, fourth, fifth, *_ = dict.fromkeys(texts)
    # The noise, insults and password are synthetic test data.
    texts_by_id = {
        100: first,
        101: second,
        102: third.replace(" ", "&&& "),
        103: fourth + " You stupid, worthless idiot, pathetic loser, disgusting trash!",
        104: first,
        105: second + " One more line.",
        106: fifth + " password = made-up-for-the-test",
    }
    docs_df = with_conflicting_columns(
        documents(spark, list(texts_by_id.values()), list(texts_by_id))
    )
    docs_df, columns, stage_outputs = (
        docs_df.unionByName(edge_case_documents(spark)),
        docs_df.columns,
        [],
    )
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(apply(spark, docs_df, small_book))
        assert docs_df.columns == columns
        stage_outputs.append(
            {
                row["doc_id"]: row
                for row in collect_dicts(docs_df.filter("doc_id >= 100"))
            }
        )

    assert [texts_by_id.keys() - rows for rows in stage_outputs] == [
        {102},
        {102, 103},
        {102, 103, 104, 105},
        {102, 103, 104, 105},
    ]
    actual = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in stage_outputs[-1].items()
    }
    expected_texts = {100: first, 101: second, 106: fifth + " [SECRET]"}
    assert actual == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, small_book)
    assert tuples(packed_df.filter("piece = 0"), "doc_id") == tuples(docs_df, "doc_id")


@pytest.mark.parametrize("apply", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, small_book, apply):
    docs_df = edge_case_documents(spark)
    assert set(tuples(apply(spark, docs_df, small_book), "doc_id")) <= set(
        tuples(docs_df, "doc_id")
    )
    assert apply(spark, documents(spark, []), small_book).isEmpty()


def test_end_to_end_run_packs_most_documents(spark, small_book):
    doc_id_counts = tuples(
        corpus_pipeline.run(spark, small_book).filter("piece = 0"), "doc_id"
    )
    assert (
        set(doc_id_counts.values()) == {1}
        and 0.6 < len(doc_id_counts) / len(read_parquet_rows(small_book)) < 0.9
    )
