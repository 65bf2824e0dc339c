"""Test quality metrics against pure Python, and filtering on prose, noise and labelled data."""

from collections import Counter
from math import log2
from random import Random
from string import ascii_letters, digits

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as some

from ledgermatch.llm import queries
from ledgermatch.llm.fertility import (
    COUNT_COLUMNS,
    FERTILITY_COLUMNS,
    check_quality,
    measure_texts,
)
from ledgermatch.llm.queries_sql import WORD_STATISTICS
from ledgermatch.llm.vocabularies import PIECE_BPE, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_equals_sql, tuples

SENTENCES = {
    "latin": "Everybody in the little town knew that the harvest would come late this year.",
    "cyrillic": "Все жители маленького города знали, что урожай в этом году будет поздним.",
    "greek": "Ήταν μια συνηθισμένη μέρα στη μικρή πόλη και όλοι ήξεραν ότι η σοδειά θα αργήσει.",
    "arabic": "كان يوما عاديا في المدينة الصغيرة وكان الجميع يعلم أن الحصاد سيتأخر هذا العام",
    "indic": "यह छोटे शहर में एक सामान्य दिन था और सभी जानते थे कि इस साल फसल देर से आएगी",
    "hangul": "작은 마을의 평범한 하루였고 모두가 올해 수확이 비 때문에 늦어질 것을 알고 있었다",
    "cjk": "今天 天气 很好， 我们 一起 去 公园 散步， 然后 在 湖边 的 小饭馆 吃了 午饭。",
}
FRAGMENTS = some.sampled_from(["a ", "a ", "é ", "#|", "\n", "\r", "\xa0"])


def counts_of(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def measure_sample_texts(texts):
    return measure_texts(
        [vocabulary_path(PIECE_BPE)], pa.array(texts, pa.string())
    ).to_pylist()


@settings(database=None, deadline=None)
@given(some.lists(some.lists(FRAGMENTS, max_size=40)))
def test_counts_match_python_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists] + ["a " * 7, "a " * 4]
    assert [
        tuple(map(row.get, COUNT_COLUMNS)) for row in measure_sample_texts(texts)
    ] == list(map(counts_of, texts))


def test_fertility_metrics_match_sentencepiece():
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(PIECE_BPE))
    texts = [*SENTENCES.values(), *EDGE_CASE_TEXTS[5:], generate_text(1, 2000)]
    for text, row in zip(texts, measure_sample_texts(texts)):
        ids = [
            token_id
            for word in split_on_whitespace(text)
            for token_id in model.encode(word)
        ]
        entropy_bits = -sum(
            n / len(ids) * log2(n / len(ids)) for n in Counter(ids).values()
        )
        normalized_entropy = min(entropy_bits / -log2(1 / len(ids) + 1 / 256), 1)
        expected = (
            counts_of(text)[1] / len(ids),
            sum(model.is_byte(ids)) / len(ids),
            normalized_entropy,
        )
        assert tuple(map(row.get, FERTILITY_COLUMNS)) == pytest.approx(expected)


@pytest.mark.parametrize("character", ["x", "\xa0"])
def test_handles_million_character_word(character):
    assert (
        measure_sample_texts([character * 1_100_000 + "a"])[0]["word_chars"]
        == 1_100_001
    )


def test_keeps_prose_in_any_script_and_rejects_noise(spark):
    rng = Random(1)

    def generate_noise(alphabet):
        return " ".join("".join(rng.choices(alphabet, k=8)) for _ in range(40))

    # Synthetic low-quality texts, keyed by expected rejection reason.
    rejected_texts = {
        "byte_fallback": generate_noise("🦀🦑🦜🧿🪐"),
        "short_tokens": generate_noise(ascii_letters + 5 * digits),
        "low_entropy": " ".join("hello" * rng.randrange(1, 60) for _ in range(40)),
        "repeated_words": SENTENCES["latin"] * 3,
        "few_words": "Too short to judge.",
    }
    docs_df = documents(spark, [*SENTENCES.values(), *rejected_texts.values()])
    quality_df = check_quality(docs_df, queries.fertility_vocabularies(), keep=["text"])
    assert set(tuples(quality_df, "text", "script", "reason", "kept")) == {
        *((text, script, None, True) for script, text in SENTENCES.items()),
        *((text, "latin", reason, False) for reason, text in rejected_texts.items()),
    }


def test_duplicates_do_not_cause_normal_texts_to_be_rejected(spark):
    texts = [generate_text(seed) for seed in range(60)] + [SENTENCES["latin"]] * 30
    quality_df = check_quality(
        documents(spark, texts), queries.fertility_vocabularies()
    )
    assert tuples(quality_df, "kept") == {(True,): 90}


def test_classifies_every_edge_case_row(spark):
    docs_df = edge_case_documents(spark).selectExpr("*", "'own' AS kept")
    quality_df = check_quality(
        docs_df, queries.fertility_vocabularies(), keep=docs_df.columns
    )
    assert quality_df.columns.count("kept") == 1 and set(docs_df.columns) <= set(
        quality_df.columns
    )
    expected = Counter((doc_id, *counts_of(text)) for doc_id, text in edge_case_rows())
    assert tuples(quality_df, "doc_id", *COUNT_COLUMNS) == expected
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert tuples(quality_df.filter("n_words = 0"), *FERTILITY_COLUMNS, "kept") == {
        (None, None, None, False): 3
    }
    assert check_quality(
        documents(spark, []), queries.fertility_vocabularies(), language=None
    ).isEmpty()


def test_quality_verdicts_agree_with_labels(spark, large_book):
    quality_df = queries.quality_verdicts(spark, large_book)
    assert_equals_sql(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        WORD_STATISTICS,
        large_book,
    )
    labelled_df = quality_df.join(
        spark.read.parquet(f"{large_book}/labels.parquet"), "doc_id"
    )
    counts = tuples(labelled_df.filter("NOT base_failed"), "quality", "kept")
    assert counts[1, False] <= 0.002 * counts[1, True]
    assert counts[0, True] <= 0.2 * counts[0, False]
