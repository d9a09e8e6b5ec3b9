"""Shared streaming utilities: the file source, checkpointing and a transaction log for deduplication."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgersift.operators.frames import literal_frame
from ledgersift.operators.ids import with_packed_ids
from ledgersift.operators.joins import semi_join, is_small
from ledgersift.operators.sieves import bloom_anti_join
from ledgersift.sources import files, schemas
from ledgersift.sources.scratch import Workspace
from ledgersift.sources.warehouse import Warehouse


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the declared schema of `table`."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.COLUMNS[table]))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. "1 minute"), or an `availableNow` trigger if unset.

    The checkpoint is stored in the warehouse, alongside the tables that the query writes.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{warehouse.root}/progress/{job_name}")
        .trigger(**trigger)
        .start()
    )


def get_batch_periods(batch: DataFrame, period: Column) -> list:
    """Collect the distinct dates or other time periods in a batch."""
    return [value for (value,) in batch.select(period).distinct().collect()]


class TransactionLog:
    """An append-only Parquet dataset of transactions.

    Duplicates can arrive arbitrarily late, so streaming state would have to retain every ID indefinitely.
    Batches are deduplicated against the stored rows instead. The partition column is derived from the
    transaction's event time, so a duplicate lands in the same partition as the original and each batch
    only lists and reads the partitions that it has rows for.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = partition_col

    def append_new(
        self,
        txns: DataFrame,
        partitions: Iterable,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append the `txns` that are not already stored. Rows must be distinct and fall within `partitions`.

        This is idempotent: replaying a batch, even after a partial commit, only adds the missing rows.
        Stored IDs are first filtered to those in the batch, so they aren't shuffled if the batch can be broadcast.

        With `transform`, `txns` are raw rows that are cheap to re-read. It deduplicates and enriches only the
        new rows, so wide rows are neither materialized nor shuffled during the duplicate check.
        """
        with Workspace(self._spark, drop_shuffles=False) as workspace:
            txns = txns if transform else workspace.store(txns)
            id_dfs = (df.select("txn_id") for df in (self.read(partitions), txns))
            existing_ids = with_packed_ids(
                lambda stored, incoming: semi_join(stored, "txn_id", incoming), *id_dfs
            )
            new_txns = (
                txns.join(existing_ids, "txn_id", "left_anti")
                if is_small(txns)
                else bloom_anti_join(txns, workspace.store(existing_ids))
            )
            self.append(transform(new_txns) if transform else new_txns)

    def append(self, txns: DataFrame) -> None:
        """Append rows without deduplicating, for readers that count distinct IDs anyway."""
        rebalanced = with_packed_ids(
            lambda df: df.hint("rebalance", self._partition), txns
        )
        files.compressed_writer(rebalanced).partitionBy(self._partition).parquet(
            self._path, mode="append"
        )

    def read(self, partitions: Iterable) -> DataFrame:
        """Read the stored rows for the given partition values."""
        partition_dirs = {f"{self._partition}={value}" for value in partitions}
        paths = [
            f"{self._path}/{name}"
            for name in files.list_folder(self._spark, self._path)
            if name in partition_dirs
        ]
        if not paths:
            return literal_frame(self._spark, [], self._schema.toDDL())
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )
