"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve the input columns. In every stage, null text is treated as empty, text is never truncated, rows
without a `doc_id` are dropped, other columns may have any name and contain nulls, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from ledgersift.llm import queries
from ledgersift.llm.line_dedup import drop_repeated_lines
from ledgersift.llm.near_dedup import drop_near_duplicates
from ledgersift.llm.quality import drop_low_quality
from ledgersift.sources.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled documents in `sf_dir`.

    Duplicate rows are either all kept or all dropped.
    """
    model = queries.quality_model(
        queries.read_table(spark, sf_dir, "documents"), sf_dir
    )
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that lose all their words, and recompute `n_chars` if present.

    Duplicate rows are transformed identically.
    """
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of near copies, and one of any repeated rows."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source meets its target, in schedule order.

    Duplicate rows count as one document, and documents without words are dropped.
    """
    return queries.training_mix(docs).rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences with their token ids. Duplicate rows are each packed."""
    return queries.training_sequences(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to Parquet for the next stage to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(STAGES[-1][1](spark, docs, sf_dir))
