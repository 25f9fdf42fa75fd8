"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset directory containing
`documents`, `labels` and `benchmark`. All stages except the last preserve the schema of `docs`.
Every stage treats null text as empty, returns an empty table for empty input, and passes extra
columns through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import byte_bpe, decontamination, line_dedup, simhash, toxicity
from fleetgauge.llm.documents import sanitize_text
from fleetgauge.llm.encoding import tokenizer_path
from fleetgauge.llm.queries import BYTE_VOCABULARY, read_table, toxicity_training_labels
from fleetgauge.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. No-op without labels."""
    return toxicity.drop_toxic(docs, toxicity_training_labels(spark, sf_dir))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated line sequences and recompute `n_chars`. No rows are dropped."""
    deduped = line_dedup.dedupe_lines(docs, count_column=None)
    return deduped.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each SimHash cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact, partial or fuzzy match of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token ids, token count and round-trip check result.

    `n_chars_spanned` is the last token's end offset minus the first token's start offset.
    """
    codec = byte_bpe.ByteCodec.from_file(tokenizer_path(BYTE_VOCABULARY))
    span_length = F.try_element_at("token_ends", F.lit(-1)) - F.get("token_starts", 0)
    return byte_bpe.round_trip_documents(docs, codec).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_bytes") == sanitize_text().cast("binary")).alias("round_trip"),
        F.coalesce(span_length, F.lit(0)).cast("long").alias("n_chars_spanned"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
