"""Score a corpus with a causal self-attention model trained on the same corpus.

The model trains for one epoch over all training tokens using local SGD: in each phase, every task
trains a replica on its own documents and Spark averages the updates. Documents are encoded once,
and their subword ids are partitioned by phase, so each phase reads only its own partition.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import aggregate, quote_identifier, union_all
from ledgermatch.llm import unigram
from ledgermatch.llm.attention import ModelConfig, AttentionModel
from ledgermatch.llm.vocabularies import (
    WORD_BPE,
    load_wordwise_vocabulary,
    vocabulary_path,
)
from ledgermatch.llm.words import Ragged
from ledgermatch.llm.workers import configure_workers
from ledgermatch.sources.files import parquet_writer
from ledgermatch.sources.workspace import new_work_folder


def score_documents(
    docs: DataFrame,
    held_out: str = "false",
    vocab_path: str | None = None,
    config: ModelConfig = ModelConfig(),
    phase_weights: Sequence[int] = (1, 2, 5),
    frequent_words: int = 1 << 19,
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where the SQL condition `held_out` is false, then score all rows.

    Returns `doc_id`, `held_out`, `score` (the model's log10 probability of the text's `n_subwords`
    ids, including EOS) and the unigram baseline: `n_tokens`, `n_known`, `train_tokens` and
    `base_score`. Early phases are short so that replicas synchronize before the longer phases. The
    baseline is exact; the trained model varies slightly with the input partitioning.

    Null or empty text is encoded as a single EOS token. Long texts are not truncated. Duplicate
    rows and rows with a null id are scored and used in training like any other. With no training
    rows, all token ids are equally likely. Empty input returns an empty result. Other columns are
    dropped.
    """
    spark = docs.sparkSession
    vocab_path = vocab_path or vocabulary_path(WORD_BPE)
    configure_workers(spark)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"({held_out}) IS NOT FALSE AS held_out",
        f"coalesce({quote_identifier(text_col)}, '') AS text",
    )
    word_counts = unigram.WordCounts.of_texts(texts.drop("doc_id"))
    frequent_words_bc = spark.sparkContext.broadcast(
        word_counts.frequent(frequent_words)
    )
    encoded = _encode(texts, vocab_path, frequent_words_bc, phase_weights)
    frequent_words_bc.destroy()

    vocab_size = load_wordwise_vocabulary(vocab_path).size + 1
    model = AttentionModel.untrained(
        config, _count_token_ids(encoded.filter("phase >= 0"), vocab_size)
    )
    for phase in range(len(phase_weights)):
        model = train_phase(model, encoded.filter(f"phase = {phase}"))

    scored = encoded.drop("rare_words", "phase")
    schema = scored.selectExpr(
        "* EXCEPT (ids)", "double(n_tokens) score", "n_tokens n_subwords"
    ).schema
    scored = scored.mapInArrow(
        partial(_score_batches, spark.sparkContext.broadcast(model)), schema
    )
    totals = aggregate(
        union_all(scored, word_counts.of_rare_words(encoded, "row_no")),
        ["row_no"],
        *(
            f"max({name}) AS {name}"
            for name in ("doc_id", "held_out", "n_tokens", "n_subwords")
        ),
        *(f"sum({name}) AS {name}" for name in ("n_known", "log_counts", "score")),
    )
    return totals.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{word_counts.train_tokens}L AS train_tokens",
        f"{word_counts.base_score()} AS base_score",
        "score",
        "n_subwords",
    )


def train_phase(model: AttentionModel, docs: DataFrame) -> AttentionModel:
    """Return a copy of the model trained for one pass over the documents' packed `ids`.

    Each weight row is updated by the token-weighted mean delta of the tasks that used it.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    delta_cols = [f"change_{index}" for index in range(model.shape.width + 1)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = model_bc.value
        replica = model_bc.value.copy()
        num_tokens = 0
        for batch in batches:
            replica.learn(
                ids := _unpack_token_ids(batch["ids"], len(replica.tree.leaves))
            )
            num_tokens += len(ids.values)
        deltas = np.column_stack(
            [replica.weights - initial.weights, replica.energy - initial.energy]
        )
        updated_rows = np.flatnonzero(deltas.any(axis=1))
        columns = [
            updated_rows,
            np.full(len(updated_rows), num_tokens),
            *deltas[updated_rows].T,
        ]
        yield pa.record_batch(columns, ["row", "tokens", *delta_cols])

    schema = ", ".join(
        ["row bigint", "tokens bigint", *(f"{name} float" for name in delta_cols)]
    )
    mean_exprs = (
        f"float(sum(double({name}) * tokens) / sum(tokens))" for name in delta_cols
    )
    table = aggregate(
        docs.select("ids").mapInArrow(train_partition, schema), ["row"], *mean_exprs
    ).toArrow()
    model_bc.destroy()
    updated_rows, *weight_deltas, energy_deltas = (
        column.to_numpy() for column in table.columns
    )
    trained = model.copy()
    trained.weights[updated_rows] += np.column_stack(weight_deltas)
    trained.energy[updated_rows] += energy_deltas
    return trained


def _encode(
    texts: DataFrame,
    vocab_path: str,
    frequent_words_bc: Broadcast,
    phase_weights: Sequence[int],
) -> DataFrame:
    """Stage each row's token ids and baseline lookups with `row_no` and `phase` (-1 if held out)."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocab = load_wordwise_vocabulary(vocab_path)
            tokens = unigram.tokenize(batch["text"])
            ids = vocab.encode(tokens).ended_by(vocab.size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "ids": ids.to_bytes(_token_id_dtype(vocab.size + 1)),
                    **unigram.look_up_tokens(tokens, frequent_words_bc.value),
                }
            )

    bucket_expr = f"pmod(xxhash64(doc_id, n_tokens), {sum(phase_weights)})"
    phase_expr = " + ".join(
        f"int({bucket_expr} >= {end})" for end in accumulate(phase_weights)
    )
    encoded = texts.mapInArrow(
        encode_partition,
        f"doc_id bigint, held_out boolean, ids binary, {unigram.LOOKUP_SCHEMA}",
    ).selectExpr(
        "*",
        "monotonically_increasing_id() AS row_no",
        f"if(held_out, -1, {phase_expr}) phase",
    )
    staging_dir = new_work_folder(texts.sparkSession, "encoded")
    parquet_writer(encoded).option("parquet.enable.dictionary", False).partitionBy(
        "phase"
    ).parquet(staging_dir)
    return texts.sparkSession.read.schema(encoded.schema).parquet(staging_dir)


def _count_token_ids(docs: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                _unpack_token_ids(batch["ids"], vocab_size).values, minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = docs.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    table = aggregate(partial_counts, ["id"], "sum(n) AS n").toArrow()
    totals = np.zeros(vocab_size, np.int64)
    totals[table["id"].to_numpy()] = table["n"].to_numpy()
    return totals


def _score_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = _unpack_token_ids(batch["ids"], len(model.value.tree.leaves))
        scored = batch.drop_columns("ids").append_column(
            "score", pa.array(model.value.score(ids))
        )
        yield scored.append_column("n_subwords", pa.array(ids.lengths, pa.int64()))


def _unpack_token_ids(packed_ids: pa.BinaryArray, vocab_size: int) -> Ragged:
    return Ragged.of_bytes(packed_ids, _token_id_dtype(vocab_size))


def _token_id_dtype(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 1 << 16 else "<u4"
