"""Text quality rules based on tokenizer fertility: how finely public vocabularies split a text.

Vocabularies are trained on prose, so prose encodes to few, diverse tokens. Noisy text produces many
tokens, falls back to raw bytes, or repeats the same few tokens. Three metrics, each averaged over
the vocabularies, capture this:

- `chars_per_token`: code points in words, per token;
- `fallback_share`: the fraction of tokens that are raw bytes;
- `token_entropy`: Shannon entropy of the tokens, relative to diverse text of the same length.

Each metric must be within broad per-script thresholds and near the corpus median for the language.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import join_lookup
from ledgermatch.functions.expressions import aggregate, quote_identifier
from ledgermatch.llm import text_statistics
from ledgermatch.llm.rows import pack_rows, unpack_rows
from ledgermatch.llm.vocabularies import TokenizerVocabulary, load_vocabulary
from ledgermatch.llm.words import Words, count_pairs
from ledgermatch.llm.workers import apply_text_kernel
from ledgermatch.schema import to_ddl
from ledgermatch.sources.workspace import stage

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FERTILITY_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")
METRICS_SCHEMA = {
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    "script": "string",
    **dict.fromkeys(FERTILITY_COLUMNS, "double"),
}

# A text counts as fully diverse once its entropy matches that of this many equally likely tokens.
ENTROPY_TOKEN_CAP = 256


class ScriptThresholds(NamedTuple):
    """Metric thresholds that any prose in a given script is expected to meet."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_token_entropy: float


SCRIPT_THRESHOLDS = {
    "latin": ScriptThresholds(1.2, 8.0, 0.2, 0.6),
    "cyrillic": ScriptThresholds(1.1, 6.0, 0.2, 0.6),
    "greek": ScriptThresholds(0.8, 5.0, 0.3, 0.55),
    "arabic": ScriptThresholds(0.8, 5.0, 0.3, 0.55),
    "hebrew": ScriptThresholds(0.7, 5.0, 0.3, 0.55),
    "hangul": ScriptThresholds(0.5, 4.0, 0.5, 0.6),
    "cjk": ScriptThresholds(0.5, 4.0, 0.6, 0.6),
    "indic": ScriptThresholds(0.3, 4.0, 0.9, 0.4),
    "other": ScriptThresholds(0.25, 6.0, 1.0, 0.35),
}


@dataclass(frozen=True)
class QualityRules:
    """Base checks, per-script thresholds, and allowed deviations from the language median.

    `chars_shortfall` and `entropy_shortfall` are fractions of the language median;
    `fallback_excess` is added to it. Short texts have higher sampling variance, so each tolerance
    is scaled by 1 + `chance` / sqrt(words).
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Mapping[str, ScriptThresholds] = field(
        default_factory=SCRIPT_THRESHOLDS.copy
    )
    chars_shortfall: float = 0.25
    fallback_excess: float = 0.1
    entropy_shortfall: float = 0.065
    chance: float = 2.0


def check_quality(
    docs: DataFrame,
    vocabulary_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
    text: str = "text",
    language: str | None = "lang",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns the `keep` and `METRICS_SCHEMA` columns, plus `base_failed`, `reason` (the first failed
    rule) and `kept`.

    Medians are exact to three decimals and computed per language and script over all texts that
    pass the base checks. They stay representative even if a third of the texts are duplicates of
    an outlier. Texts with a null language, or all texts if `language` is None, are grouped by
    script alone.

    A null or empty text has no words and null fertility, and fails the base checks. Long texts are
    not truncated. Every row is evaluated, including duplicates, and thresholds are inclusive. Empty
    input returns an empty result. An output column overwrites a `keep` column of the same name.
    """
    metrics_col = apply_text_kernel(
        docs, text, partial(measure_texts, vocabulary_paths), to_ddl(METRICS_SCHEMA)
    )
    metrics = pack_rows(
        docs,
        measures=metrics_col,
        language=quote_identifier(language) if language else "''",
    )
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    passthrough_columns = ", ".join(f"row.{quote_identifier(name)}" for name in keep)
    metrics = stage(
        metrics.selectExpr(
            f"struct({passthrough_columns}) AS row", "language", "measures.*"
        )
    ).selectExpr("*", f"n_words < {rules.min_words} OR {is_repetitive} AS base_failed")

    median_expr = (
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY round({0}, 3)) AS usual_{0}".format
    )
    group_keys = ["language", "script"]
    medians = aggregate(
        metrics.filter("NOT base_failed"),
        group_keys,
        *map(median_expr, FERTILITY_COLUMNS),
    )
    evaluated = join_lookup(metrics, medians, group_keys, "left").selectExpr(
        "*", f"{_rejection_reason(rules)} AS reason"
    )
    evaluated = evaluated.selectExpr("*", "reason IS NULL AS kept")
    return unpack_rows(evaluated, *METRICS_SCHEMA, "base_failed", "reason", "kept")


def measure_texts(
    vocabulary_paths: Sequence[str], texts: pa.StringArray
) -> pa.StructArray:
    """Compute `METRICS_SCHEMA` per text. Words are encoded individually to ignore whitespace."""
    words = Words.of_texts(texts)
    word_chars = words.codes.sums(
        pc.utf8_length(words.distinct).to_numpy()[words.codes.values]
    )
    fertility = [
        _compute_fertility(load_vocabulary(path), words, word_chars)
        for path in vocabulary_paths
    ]
    columns = [
        words.codes.lengths,
        word_chars,
        text_statistics.count_symbols(texts),
        text_statistics.count_duplicate_lines(texts),
        text_statistics.count_repeated_words(words.codes),
        text_statistics.detect_dominant_scripts(texts, word_chars),
        *(pa.array(mean, mask=word_chars == 0) for mean in np.mean(fertility, axis=0)),
    ]
    return pa.StructArray.from_arrays(columns, list(METRICS_SCHEMA))


def _compute_fertility(
    vocabulary: TokenizerVocabulary, words: Words, word_chars: np.ndarray
) -> list[np.ndarray]:
    token_ids = vocabulary.encode(words)
    num_tokens = np.maximum(token_ids.lengths, 1)
    text_indices, distinct_ids, counts = count_pairs(token_ids.owners, token_ids.values)
    fallback_counts = np.bincount(
        text_indices, counts * vocabulary.is_fallback[distinct_ids], len(token_ids)
    )
    entropy = (
        np.log2(num_tokens)
        - np.bincount(text_indices, counts * np.log2(counts), len(token_ids))
        / num_tokens
    )
    reference_entropy = np.maximum(-np.log2(1 / num_tokens + 1 / ENTROPY_TOKEN_CAP), 1)
    return [
        word_chars / num_tokens,
        fallback_counts / num_tokens,
        np.clip(entropy / reference_entropy, 0, 1),
    ]


def _rejection_reason(rules: QualityRules) -> str:
    def script_threshold_expr(name: str) -> str:
        when_clauses = (
            f"WHEN '{script}' THEN {getattr(thresholds, name)}D"
            for script, thresholds in rules.bands.items()
        )
        return f"CASE script {' '.join(when_clauses)} END"

    tolerance_factor = f"(1 + {rules.chance} / sqrt(greatest(n_words, 1)))"

    def lower_bound_expr(metric: str, shortfall: float) -> str:
        median_bound = f"usual_{metric} * (1 - {shortfall} * {tolerance_factor})"
        return f"greatest({script_threshold_expr(f'min_{metric}')}, {median_bound})"

    fallback_bound = (
        f"usual_fallback_share + {rules.fallback_excess} * {tolerance_factor}"
    )
    return f"""CASE
        WHEN n_words < {rules.min_words} THEN 'few_words'
        WHEN base_failed THEN 'repeated_words'
        WHEN fallback_share > least({script_threshold_expr("max_fallback_share")}, {fallback_bound})
            THEN 'byte_fallback'
        WHEN chars_per_token < {lower_bound_expr("chars_per_token", rules.chars_shortfall)} THEN 'short_tokens'
        WHEN chars_per_token > {script_threshold_expr("max_chars_per_token")} THEN 'long_tokens'
        WHEN token_entropy < {lower_bound_expr("token_entropy", rules.entropy_shortfall)} THEN 'low_entropy'
    END"""
