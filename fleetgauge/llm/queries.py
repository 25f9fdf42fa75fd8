"""Queries that run each corpus operator on a full dataset and return easily comparable results.

The dataset directory contains `documents`, `labels` and `benchmark`, each as `<name>.parquet`.
Vocabulary files are loaded from $TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import (
    byte_bpe,
    decontamination,
    language,
    line_dedup,
    quality,
    secret_scan,
    simhash,
    token_files,
    toxicity,
)
from fleetgauge.llm.encoding import tokenizer_path
from fleetgauge.session import configure, scratch_folder

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the dataset directory."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the third held out to evaluate the toxicity classifier."""
    return read_table(spark, data_dir, "labels").filter(_doc_id_hash_bucket(3) != 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and classify it at 0.7 (`predicted`) and at its language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.detect_toxicity(
        docs, toxicity_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        (_doc_id_hash_bucket(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and hashes of its ids, bytes and offsets."""
    codec = byte_bpe.ByteCodec.from_file(tokenizer_path(BYTE_VOCABULARY))
    return byte_bpe.round_trip_documents(
        read_table(spark, data_dir, "documents"), codec
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.xxhash64("token_starts", "token_ends").alias("offsets_xxhash64"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and language cutoffs."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.evaluate_quality(docs, labels)
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% `held_out` split from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _doc_id_hash_bucket(5) == 0
    predictions = language.identify_language(
        docs, language.fit_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def packed_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow shards and read back each one's offset, length and CRC-32."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark, "tokens")
    config = token_files.PackingConfig(end_id=2)
    token_files.write_token_files(
        docs, tokenizer_path(WORD_VOCABULARY), output_dir, config
    )
    stored = token_files.read_documents(spark, output_dir, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines and return each document's text and number of lines removed."""
    deduped = line_dedup.dedupe_lines(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "text", "n_lines_removed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a hash of those spans, and all spans."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _doc_id_hash_bucket(num_buckets: int) -> Column:
    """Bucket rows by the CRC-32 of doc_id as a string, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_buckets
