"""Unigram baseline for language model scores, using exact word counts over all training documents.

A token is either an ASCII-lowercased word or the end-of-text marker, represented by the empty
string. Tasks look up the most frequent words in a size-bounded broadcast table. The remaining words
include no hot keys and are joined against the full counts table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.expressions import aggregate
from ledgermatch.llm.words import Ragged, Words
from ledgermatch.sources.workspace import stage

SMOOTHING = 0.1
MAX_FREQUENT_WORD_BYTES = 48
LOOKUP_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, rare_words array<string>"
)


@dataclass(frozen=True)
class WordCounts:
    """Word frequencies: `table` has each `word`'s total (`seen`) and training (`trained`) count."""

    table: DataFrame
    train_tokens: int
    train_words: int

    @classmethod
    def of_texts(cls, texts: DataFrame) -> "WordCounts":
        """Count tokens in `text`, pre-aggregating per batch. `trained` excludes `held_out` rows."""
        partial_counts = texts.mapInArrow(
            _count_tokens, "word string, seen bigint, trained bigint"
        )
        table = stage(
            aggregate(
                partial_counts, ["word"], "sum(seen) AS seen", "sum(trained) AS trained"
            )
        )
        return cls(
            table,
            *table.selectExpr(
                "coalesce(sum(trained), 0)", "count_if(trained > 0)"
            ).first(),
        )

    def frequent(self, limit: int) -> pa.Table:
        """Return training counts for up to `limit` short words with the highest total counts."""
        short_words = self.table.filter(
            f"seen > 1 AND octet_length(word) <= {MAX_FREQUENT_WORD_BYTES}"
        )
        histogram = short_words.groupBy("seen").count().orderBy(F.desc("seen"))
        min_count = "NULL"
        # There are at most sqrt(2 * tokens) distinct counts.
        for frequency, n_words in histogram.toLocalIterator():
            if (limit := limit - n_words) < 0:
                break
            min_count = frequency
        return (
            short_words.filter(f"seen >= {min_count}")
            .select("word", "trained")
            .toArrow()
            .combine_chunks()
        )

    def of_rare_words(self, lookup_results: DataFrame, key: str) -> DataFrame:
        """Return each `rare_words` entry's contribution to its row's `n_known` and `log_counts`."""
        words = lookup_results.selectExpr(key, "explode(rare_words) AS word")
        return words.join(self.table.hint("shuffle_hash"), "word").selectExpr(
            key,
            "bigint(trained > 0) AS n_known",
            f"log10(trained + {SMOOTHING}D) AS log_counts",
        )

    def base_score(self) -> str:
        """Return SQL for a text's log10 probability from its `n_tokens` and total `log_counts`."""
        total = self.train_tokens + SMOOTHING * (self.train_words + 1)
        return f"log_counts - n_tokens * log10({total!r}D)"


def tokenize(texts: pa.StringArray) -> Words:
    """Split each text into ASCII-lowercased words and append the end-of-text token."""
    words = Words.of_texts(pc.ascii_lower(texts))
    if (end_code := pc.index(words.distinct, "").as_py()) >= 0:
        return Words(words.codes.ended_by(end_code), words.distinct)
    distinct = pa.concat_arrays([words.distinct, pa.array([""])])
    return Words(words.codes.ended_by(len(words.distinct)), distinct)


def look_up_tokens(
    tokens: Words, frequent_words: pa.Table
) -> dict[str, pa.Array | np.ndarray]:
    """Return the `LOOKUP_SCHEMA` columns: each text's frequent-token totals and its rare tokens."""
    codes = tokens.codes
    indices = tokens.find_in(frequent_words["word"].combine_chunks())
    counts = np.append(frequent_words["trained"].to_numpy(), 0)[indices]
    is_rare = (indices < 0)[codes.values]
    rare = Ragged.of_lengths(codes.sums(is_rare), codes.values[is_rare])
    return {
        "n_tokens": codes.lengths,
        "n_known": codes.sums((counts > 0)[codes.values]),
        "log_counts": codes.sums(
            (np.log10(counts + SMOOTHING) * (indices >= 0))[codes.values]
        ),
        "rare_words": pa.ListArray.from_arrays(
            rare.offsets, tokens.distinct.take(rare.values)
        ),
    }


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = tokenize(batch["text"])
        is_held_out = np.repeat(
            batch["held_out"].to_numpy(zero_copy_only=False), tokens.codes.lengths
        )
        counts = np.bincount(tokens.codes.values, minlength=len(tokens.distinct))
        holdout_counts = np.bincount(
            tokens.codes.values[is_held_out], minlength=len(counts)
        )
        yield pa.record_batch(
            {
                "word": tokens.distinct,
                "seen": counts,
                "trained": counts - holdout_counts,
            }
        )
