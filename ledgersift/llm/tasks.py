"""Helpers for running NumPy code inside Spark tasks on bounded-size batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from ledgersift.llm.arrays import slice_by_weight
from ledgersift.operators.joins import shuffle_partitions
from ledgersift.sources import files
from ledgersift.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 1 << 20
_GROUPS_PER_BATCH = 256
_shipped_to = WeakSet()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def hint_shuffle_hash(narrow_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the side with one narrow row per document, to avoid sorting the texts.

    That side grows with the corpus, so it is hashed per partition rather than broadcast.
    """
    return narrow_df.hint("shuffle_hash")


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, after making this package available on the executors."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to batches with about 1 MiB of `text` each. It must return the columns of `schema`."""
    return map_partitions(
        df,
        lambda batches: (
            pa.record_batch(func(batch)) for batch in slice_text_batches(batches)
        ),
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[[str], Column]:
    """Create a scalar Arrow UDF over a text column, so that the other columns stay in the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([func(batch["text"]) for batch in batches]))

    _ship_package(spark)
    return lambda column: arrow_udf(apply, return_type)(null_to_empty(column))


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `func` to each group to produce the columns of `schema`. The caller must bound the group size.

    Groups are distributed across all shuffle partitions because their compute cost isn't proportional to byte size.
    """
    _ship_package(df.sparkSession)
    repartitioned_df = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group)), schema
    )


def map_small_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Like `map_groups`, but for many small groups, which share Arrow batches to avoid a round trip per group."""

    def iter_groups(batches: Batches) -> Iterator[pa.Table]:
        def split_by_key(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[list, pa.RecordBatch]]:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            offsets = [
                0,
                *np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1,
                batch.num_rows,
            ]
            return (
                (key_values[start].tolist(), batch[start:end])
                for start, end in pairwise(offsets)
            )

        for _, group in groupby(
            chain.from_iterable(map(split_by_key, batches)), key=itemgetter(0)
        ):
            yield pa.Table.from_batches(chunk for _, chunk in group)

    def process_partition(batches: Batches) -> Batches:
        for results in batched(map(func, iter_groups(batches)), _GROUPS_PER_BATCH):
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )

    repartitioned_df = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    return map_partitions(
        repartitioned_df.sortWithinPartitions(*keys), process_partition, schema
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = _SLICE_BYTES,
    column: str = "text",
) -> Batches:
    """Split batches at row boundaries into slices with about `target_bytes` bytes of text."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and a path within it, for use inside a task."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they don't need it installed."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = files.qualify_path(spark, f"{new_scratch_path(spark, 'code')}.zip")
        files.write_new_file(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)
