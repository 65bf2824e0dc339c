"""A toxicity classifier trained with a counterfactual fairness penalty on identity terms.

The model is a sparse logistic regression on binary word and stem features. Abusive text often
mentions a group, so an unconstrained model learns to flag the identity term itself. Counterfactual
logit pairing (Garg et al., "Counterfactual Fairness in Text Classification through Robustness",
2019) prevents this: each labelled sentence with an identity term is paired with copies in which the
term is swapped, and the squared logit difference is added to the loss.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.expressions import aggregate, quote_identifier
from ledgermatch.llm.words import Ragged, Words, count_pairs
from ledgermatch.llm.workers import apply_text_kernel, configure_workers

# Terms for demographic groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "heterosexual"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "spanish",
        "turkish",
    ),
    ("woman", "man"),
    ("women", "men"),
    ("immigrants", "refugees", "citizens"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

STEM_LENGTHS = (3, 5, 7)
SENTENCES_PER_CALL = 256
MAX_SWEEPS = 200

_TERM_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training samples at most `max_examples` labelled documents by id hash and selects the
    `max_features` most informative words and stems. Together these bound the data collected to the
    driver: one bit per example per feature. `pairing` is the weight of one sentence's
    counterfactual penalty relative to one document's log loss.
    """

    max_examples: int = 100_000
    max_features: int = 2048
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    pairing: float = 5.0
    lasso: float = 0.5
    ridge: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model: a text's logit is `bias` plus its distinct features' weights."""

    features: Sequence[str]
    weights: Sequence[float]
    bias: float

    def scores(self, texts: pa.StringArray) -> pa.DoubleArray:
        text_indices, feature_indices = _text_feature_pairs(texts, self.features)
        logits = self.bias + np.bincount(
            text_indices, np.array(self.weights)[feature_indices], len(texts)
        )
        return pa.array(_sigmoid(logits))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1, higher is more likely toxic) and `predicted` (1 if `score` >= 0.5).

    The score depends only on the text, which is never truncated. Null or empty text scores the same
    as text with no model features. All rows are preserved, including duplicates, and empty input
    gives an empty result. Other columns are preserved unless they share an output column's name.
    """
    scored = docs.withColumn(
        "score", apply_text_kernel(docs, text_col, model.scores, "double")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Null ids and other label values are ignored. Duplicate ids count as one example, which is toxic
    if any of its labels is. With no examples, the model predicts non-toxic for every text.
    """
    configure_workers(docs.sparkSession)
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = aggregate(valid_labels, ["doc_id"], "max(int(toxic)) AS toxic")
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    texts = docs.selectExpr(
        "doc_id", f"coalesce({quote_identifier(text_col)}, '') AS text"
    )
    examples = texts.join(F.broadcast(sample), "doc_id")

    terms = pa.array(
        [term for group in config.identity_terms for term in group], pa.string()
    )
    identity_features = _extract_features(terms)[1].to_pylist()
    features = list(
        dict.fromkeys(
            identity_features + _select_features(examples, config.max_features)
        )
    )
    penalty = config.pairing * _counterfactual_penalty(
        examples, config.identity_terms, identity_features
    )
    l1_penalties = [
        config.lasso * _feature_penalty_factor(feature) for feature in features
    ]
    weights, bias = _fit(
        *_collect_training_data(examples, features), penalty, l1_penalties, config.ridge
    )
    pa.default_memory_pool().release_unused()
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        [features[i] for i in nonzero], weights[nonzero].tolist(), bias
    )


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str, float]]:
    """Yield (sentence, counterfactual, weight) for each identity term swap in the text."""
    group_by_term = {term: group for group in groups for term in group}
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        words = _TERM_PATTERN.findall(sentence)
        for term in group_by_term.keys() & words:
            for replacement in set(group_by_term[term]) - {term}:
                swapped = (replacement if word == term else word for word in words)
                yield " ".join(words), " ".join(swapped), 1 / (
                    len(group_by_term[term]) - 1
                )


def _extract_features(texts: pa.StringArray) -> tuple[Ragged, pa.StringArray, Ragged]:
    """Return term indices per text, the batch's distinct features, and feature indices per term.

    A term is a lowercased alphanumeric sequence. Its features are the term itself and its stems.
    """
    words = Words.of_texts(texts)
    terms = Words.of_lists(
        pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    )
    lengths = pc.utf8_length(terms.distinct).to_numpy()
    term_indices = [np.flatnonzero(lengths)]
    names = [terms.distinct.filter(lengths > 0)]
    for length in STEM_LENGTHS:
        term_indices.append(np.flatnonzero(lengths > length))
        stems = pc.utf8_slice_codeunits(
            terms.distinct.take(term_indices[-1]), 0, length
        )
        names.append(pc.binary_join_element_wise(stems, "*", ""))
    term_indices = np.concatenate(term_indices)
    names = pa.concat_arrays(names).dictionary_encode()
    feature_indices = names.indices.to_numpy()[np.argsort(term_indices, kind="stable")]
    term_features = Ragged.of_lengths(
        np.bincount(term_indices, minlength=len(lengths)), feature_indices
    )
    return words.codes.expand(terms.codes), names.dictionary, term_features


def _text_feature_pairs(
    texts: pa.StringArray, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs where the text contains the feature."""
    terms, names, term_features = _extract_features(texts)
    indices = (
        pc.index_in(names, value_set=pa.array(features, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    indices = indices[term_features.values]
    text_features = terms.expand(
        Ragged.of_lengths(term_features.sums(indices >= 0), indices[indices >= 0])
    )
    return count_pairs(text_features.owners, text_features.values)[:2]


def _build_feature_matrix(texts: pa.StringArray, features: Sequence[str]) -> np.ndarray:
    matrix = np.zeros((len(texts), len(features)), np.int8)
    matrix[_text_feature_pairs(texts, features)] = 1
    return matrix


def _encode_feature_bitmaps(
    features: Sequence[str], texts: pa.StringArray
) -> pa.BinaryArray:
    return pa.array(
        map(bytes, np.packbits(_build_feature_matrix(texts, features), axis=1)),
        pa.binary(),
    )


def _collect_training_data(
    examples: DataFrame, features: Sequence[str]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the row indices containing each feature, and the labels, in `doc_id` order."""
    bits = apply_text_kernel(
        examples, "text", partial(_encode_feature_bitmaps, features), "binary"
    )
    table = aggregate(
        examples.withColumn("bits", bits), ["doc_id", "toxic"], "max(bits)"
    ).toArrow()
    ids, labels, bitmaps = (column.combine_chunks() for column in table.columns)
    packed_rows = Ragged.of_bytes(bitmaps, "u1").values.reshape(
        len(ids), -(-len(features) // 8)
    )
    order = np.argsort(ids.to_numpy())
    rows_by_feature = [
        np.flatnonzero(has_feature).astype(np.int32)
        for byte_column in packed_rows.T
        for has_feature in np.unpackbits(byte_column[order][None], axis=0)
    ]
    return rows_by_feature[: len(features)], labels.to_numpy()[order]


def _select_features(examples: DataFrame, limit: int) -> list[str]:
    """Select up to `limit` features most associated with the label, ranked by a G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, names, term_features = _extract_features(batch["text"])
            text_features = terms.expand(term_features)
            text_indices, codes, _ = count_pairs(
                text_features.owners, text_features.values
            )
            n_toxic = np.bincount(
                codes[batch["toxic"].to_numpy()[text_indices] == 1],
                minlength=len(names),
            )
            n_texts = np.bincount(codes, minlength=len(names))
            yield pa.record_batch(
                {"feature": names, "toxic": n_toxic, "clean": n_texts - n_toxic}
            )

    toxic_rate = examples.selectExpr(
        "(count_if(toxic = 1) + 0.5D) / (count(*) + 1)"
    ).first()[0]
    partial_counts = examples.mapInArrow(
        count_features, "feature string, toxic bigint, clean bigint"
    )
    counts = aggregate(
        partial_counts, ["feature"], "sum(toxic) AS toxic", "sum(clean) AS clean"
    )
    g_term = "{0} * ln(greatest({0}, 1) / ((toxic + clean) * {1!r}D))".format
    g_score = F.expr(
        f"{g_term('toxic', toxic_rate)} + {g_term('clean', 1 - toxic_rate)}"
    )
    top_features = (
        counts.filter("toxic + clean > 1")
        .orderBy(g_score.desc(), "feature")
        .limit(limit)
    )
    return sorted(
        (row.feature for row in top_features.collect()), key=_feature_penalty_factor
    )


def _feature_penalty_factor(feature: str) -> float:
    """Return the L1 penalty multiplier, higher for stems because they also match unseen words."""
    return 1 + 2 / len(feature) if feature.endswith("*") else 1.0


def _counterfactual_penalty(
    examples: DataFrame,
    groups: Sequence[Sequence[str]],
    identity_features: Sequence[str],
) -> np.ndarray:
    """Compute the matrix P such that w'Pw sums the squared logit differences over all swaps.

    A swap changes only identity features, so P needs just one row and column for each of those.
    """
    identity_pattern = "|".join(re.escape(term) for group in groups for term in group)

    def compute_partition_penalty(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(identity_features), len(identity_features)))
        for batch in batches:
            has_identity = pc.match_substring_regex(
                batch["text"], identity_pattern, ignore_case=True
            )
            for text, count in Counter(
                batch["text"].filter(has_identity).to_pylist()
            ).items():
                for pairs in batched(
                    generate_counterfactuals(text, groups), SENTENCES_PER_CALL
                ):
                    *sentences, pair_weights = zip(*pairs)
                    before, after = (
                        _build_feature_matrix(pa.array(side), identity_features)
                        for side in sentences
                    )
                    total += (
                        count * ((after - before).T * pair_weights) @ (after - before)
                    )
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.flat[cells]})

    penalty = np.zeros((len(identity_features), len(identity_features)))
    partial_sums = examples.select("text").mapInArrow(
        compute_partition_penalty, "cell bigint, value double"
    )
    for cell, value in aggregate(
        partial_sums, ["cell"], "round(sum(value), 6)"
    ).collect():
        penalty.flat[cell] = value
    return penalty


def _fit(
    rows_by_feature: Sequence[np.ndarray],
    labels: np.ndarray,
    penalty: np.ndarray,
    l1_penalties: Sequence[float],
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimise log loss + w'Pw + the elastic net penalty by coordinate descent with Newton steps.

    `rows_by_feature` lists the examples containing each feature. Features covered by P come first.
    """
    weights = np.zeros(len(rows_by_feature))
    logits = np.zeros(len(labels))
    bias = 0.0
    for sweep in range(MAX_SWEEPS):
        # Add one pseudo-observation with label 0.25 to keep the bias finite.
        scores = _sigmoid(np.append(logits, 0) + bias)
        gradient = scores.sum() - labels.sum() - 0.25
        hessian = scores @ (1 - scores)
        step = float(np.clip(gradient / hessian, -1, 1))
        bias = bias - step
        max_change = abs(step)
        is_full_sweep = sweep % 10 == 0
        for index in (
            range(len(rows_by_feature)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows = rows_by_feature[index]
            weight = weights[index]
            scores = _sigmoid(logits[rows] + bias)
            gradient = (scores - labels[rows]).sum() + l2_penalty * weight
            hessian = scores @ (1 - scores) + l2_penalty
            if index < len(penalty):
                gradient += 2 * penalty[index] @ weights[: len(penalty)]
                hessian += 2 * penalty[index, index]
            proposed = weight - gradient / hessian
            thresholded = np.sign(proposed) * max(
                abs(proposed) - l1_penalties[index] / hessian, 0
            )
            weights[index] = np.clip(thresholded, weight - 1, weight + 1)
            logits[rows] += weights[index] - weight
            max_change = max(max_change, abs(weights[index] - weight))
        if is_full_sweep and max_change < 1e-3:
            break
    return weights, bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
