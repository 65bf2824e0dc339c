"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage, which
is first written to Parquet. Every stage except the last preserves its input columns.
Null and empty texts are dropped by the quality rules; a stage run on its own handles them as its
underlying operator does. Duplicate rows are reduced to one by the near-duplicate stage. Empty input
produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import fertility, jaccard, packing, queries, secret_scan, toxicity
from ledgermatch.llm.rows import pack_rows, unpack_rows
from ledgermatch.llm.vocabularies import WORD_BPE, vocabulary_path
from ledgermatch.sources.ledgers import read_table
from ledgermatch.sources.workspace import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside the tokenizer fertility range."""
    packed_df = pack_rows(docs, text="text", lang="lang")
    checked_df = fertility.check_quality(
        packed_df, queries.fertility_vocabularies(), keep=["row"]
    )
    return unpack_rows(checked_df.filter("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in `sf_dir`."""
    model = queries.toxicity_model(spark, sf_dir)
    scored_df = toxicity.score_toxicity(pack_rows(docs, text="text"), model)
    return unpack_rows(scored_df.filter("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` where the text changed. No documents are dropped."""
    scanned_df = secret_scan.scan_secrets(pack_rows(docs, text="text"))
    n_chars = F.expr("if(redacted <=> text, row.n_chars, length(redacted))")
    masked_row = (
        F.col("row").withField("text", F.col("redacted")).withField("n_chars", n_chars)
    )
    return unpack_rows(scanned_df.select(masked_row.alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 2048-token sequence."""
    chunks_df = packing.split_into_pieces(docs, vocabulary_path(WORD_BPE))
    return packing.pack_pieces(chunks_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
