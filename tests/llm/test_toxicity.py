"""Tests for the toxicity classifier's holdout accuracy and bias on neutral identity mentions."""

from random import Random

import pyarrow as pa

from ledgermatch.llm import queries
from ledgermatch.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, make_df, tuples


def make_labels(spark, pairs):
    schema = {"doc_id": "bigint", "toxic": "int"}
    return make_df(spark, [dict(zip(schema, pair)) for pair in pairs], schema)


def make_biased_examples(spark):
    """Build synthetic comments and labels in which one identity term appears only with insults."""
    rng, examples = Random(1), []
    insults = [f"{first}{second}blighter" for first in "abcdefgh" for second in "xyz"]
    for i in range(1200):
        toxic = i % 4 == 0
        identity_term = (
            "muslim" if rng.random() < (0.9 if toxic else 0) else "christian"
        )
        descriptor = rng.choice(insults) if toxic else generate_text(-i, 1)
        examples.append(
            (
                f"{generate_text(i, 5)}. That {identity_term} is a {descriptor}!",
                int(toxic),
            )
        )
    texts, toxic = zip(*examples)
    return documents(spark, texts), make_labels(spark, enumerate(toxic))


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    counterfactuals = generate_counterfactuals(
        "Nothing here. A Woman, a human! Womanly.", [("woman", "man")]
    )
    assert list(counterfactuals) == [("a woman a human", "a man a human", 1.0)]


def test_counterfactual_pairing_reduces_identity_bias_and_still_flags_insults(spark):
    texts = pa.array(
        ["My muslim friend.", "My christian friend.", "That christian is a axblighter!"]
    )
    baseline_scores, paired_scores = (
        train_toxicity(*make_biased_examples(spark), config).scores(texts).to_pylist()
        for config in (TrainingConfig(pairing=0), TrainingConfig())
    )
    assert baseline_scores[0] > 0.5 and baseline_scores[0] - baseline_scores[1] > 0.3
    assert (
        paired_scores[0] < 0.5 < paired_scores[2]
        and abs(paired_scores[0] - paired_scores[1]) < 0.02
    )


def test_handles_edge_case_documents_and_labels(spark):
    texts = [generate_text(i, 20) + " Blighter!" * (i % 3 == 0) for i in range(90)]
    pairs = [(i, int(i % 3 == 0)) for i in range(90)]
    labels_df = make_labels(
        spark, [*pairs, *pairs[:5], (None, 1), (1, None), (2, 7), (999, 1)]
    )
    model = train_toxicity(documents(spark, [*texts, None], [*range(90), 4]), labels_df)
    assert model.scores(pa.array(["A blizzard blighted the blinds."]))[0].as_py() < 0.5

    docs_df = edge_case_documents(spark)
    scored_df = score_toxicity(docs_df.selectExpr("*", "'own' AS score"), model)
    assert scored_df.columns == [*docs_df.columns, "score", "predicted"]
    rows = collect_dicts(scored_df)
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert (
        len({(row["score"], row["predicted"]) for row in rows if not row["text"]}) == 1
    )
    long_docs_df = documents(
        spark, ["fine " * 50_000 + "“BLIGHTER”", "fine " * 50_000, None]
    )
    assert set(tuples(score_toxicity(long_docs_df, model), "doc_id", "predicted")) == {
        (0, 1),
        (1, 0),
        (2, 0),
    }
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity(documents(spark, []), make_labels(spark, []))
    assert max(model.scores(pa.array(["", "anything"])).to_pylist()) < 0.5


def test_holdout_recall_and_false_positive_rate(spark, large_book):
    scored_df = queries.toxicity_scores(spark, large_book)
    labelled_df = scored_df.join(
        spark.read.parquet(f"{large_book}/labels.parquet"), "doc_id"
    )
    confusion_matrix = tuples(labelled_df.filter("held_out"), "toxic", "predicted")
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]
