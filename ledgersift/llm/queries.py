"""Corpus operators with production settings, run on a directory containing one `<table>.parquet` per table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, crc32, get, lit, row_number

from ledgersift.llm import mixing, quality, toxicity, warc
from ledgersift.llm.crf import LinearChainCRF
from ledgersift.llm.embedding_dedup import find_embedding_duplicates
from ledgersift.llm.exact_dedup import find_exact_duplicates
from ledgersift.llm.line_dedup import deduplicate_lines
from ledgersift.llm.near_dedup import find_near_duplicates
from ledgersift.llm.packing import pack_documents
from ledgersift.llm.token_store import TokenStore
from ledgersift.sources.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [5, 2, 1]


def exact_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, corpus_dir, "documents"))


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, corpus_dir, "documents")
    return _classify_scores(
        quality.score_quality(docs, quality_model(docs, corpus_dir)), QUALITY_THRESHOLD
    )


def packed_sequences(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = training_sequences(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, corpus_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, corpus_dir, "toxic")
    )
    return _classify_scores(toxicity.score_toxicity(docs, model), TOXICITY_THRESHOLD)


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, based on 75% overlap of five-word shingles."""
    return find_near_duplicates(read_table(spark, corpus_dir, "documents"))


def archived_pages(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC archives to `output_dir` (default: a scratch directory) and read the records back."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, corpus_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's links and cluster, matching same-label vectors with cosine similarity >= 0.93."""
    return find_embedding_duplicates(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.93
    )


def stored_token_ids(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to `output_dir` (default: a scratch directory) and read the documents back."""
    docs = read_table(spark, corpus_dir, "documents")
    tokenizer_file = _tokenizer(tokenizer_dir, "word_bpe_49k.json")
    store = TokenStore.write(
        docs, output_dir or new_scratch_path(spark, "tokens"), tokenizer_file, end_id=2
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    usage = training_mix(read_table(spark, corpus_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines from each document that duplicate an earlier line or differ from it by one word."""
    return deduplicate_lines(read_table(spark, corpus_dir, "documents"))


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def quality_model(docs: DataFrame, corpus_dir: str) -> LinearChainCRF:
    """Fit the quality model on the rows of `docs` that have training labels in `corpus_dir`."""
    return quality.fit_quality_model(
        docs, _read_training_labels(docs.sparkSession, corpus_dir, "quality")
    )


def training_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix targeting 1.5x the corpus size, weighted by `SOURCE_WEIGHTS`, with at most two epochs per source."""
    sizes = mixing.compute_document_sizes(docs)
    weight_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    weights = (
        sizes.select("source")
        .distinct()
        .withColumn("weight", get(lit(SOURCE_WEIGHTS), weight_index))
    )
    return mixing.mix_sources(sizes, weights, volume=1.5, max_epochs=2)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into sequences of 2,048 byte-level BPE tokens."""
    return pack_documents(
        docs, _tokenizer(tokenizer_dir, "byte_bpe_50k.json"), end_id=1, window=2048
    )


def _tokenizer(tokenizer_dir: str | None, filename: str) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _read_training_labels(
    spark: SparkSession, corpus_dir: str, label_column: str
) -> DataFrame:
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_column).alias("label"))
    )


def _classify_scores(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
