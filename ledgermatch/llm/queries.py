"""Queries that run each corpus operator over its full input table with production parameters."""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.functions.expressions import literal, is_in
from ledgermatch.llm import (
    fertility,
    jaccard,
    lattice,
    lm_scoring,
    packing,
    secret_scan,
    sharding,
    toxicity,
    url_filter,
    viterbi,
)
from ledgermatch.llm.vocabularies import BYTE_BPE, PIECE_BPE, WORD_BPE, vocabulary_path
from ledgermatch.sources.ledgers import read_table

NUM_SHARDS = 24

# URL rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def held_out(num_folds: int) -> str:
    """Return a SQL predicate that selects one of `num_folds` folds as the holdout set."""
    return f"coalesce(crc32(binary(string(doc_id))) % {num_folds} = 0, true)"


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents in `data_dir`, holding out 20%."""
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT {held_out(5)}")
    return toxicity.train_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    )


def fertility_vocabularies() -> list[str]:
    """Return paths to the SentencePiece (byte fallback) and multilingual byte-level vocabularies."""
    return [vocabulary_path(PIECE_BPE), vocabulary_path(BYTE_BPE)]


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine similarity >= 0.9), component and keep flag."""
    return lattice.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links (5-word shingle Jaccard >= 0.8) and cluster."""
    return jaccard.cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with a 10% holdout."""
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), held_out(10)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.selectExpr(
        "doc_id", f"{held_out(5)} AS held_out", "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokenizer fertility and quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    return fertility.check_quality(docs, fertility_vocabularies()).select(
        "doc_id",
        *fertility.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "script",
        *fertility.FERTILITY_COLUMNS,
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the exact text."""
    docs = read_table(spark, data_dir, "documents")
    return viterbi.encode(docs, vocabulary_path(PIECE_BPE), verify=True).selectExpr(
        "doc_id",
        "ids",
        "bigint(coalesce(array_size(ids), 0)) AS n_tokens",
        "round_trip",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one."""
    digests = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    return sharding.assign_shards(digests, sharding.HashRing(NUM_SHARDS)).selectExpr(
        *digests.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into pieces and assign each a position in a sequence of up to 2048 tokens."""
    pieces = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"), vocabulary_path(WORD_BPE)
    )
    return packing.pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict."""
    values_sql = ", ".join(f"({', '.join(map(literal, rule))})" for rule in URL_RULES)
    rules = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS rules(verdict, host, path)"
    )
    verdicts = url_filter.filter_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, plus counts and a hash of regex matches."""
    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    pattern_matches = f"filter(secrets, s -> {is_in('s.kind', kinds)})"
    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(pattern_matches)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )
