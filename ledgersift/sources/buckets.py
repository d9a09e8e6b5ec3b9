"""Read and write Parquet directories bucketed by join key to avoid shuffling them in joins.

Spark stores bucketing metadata in its catalog, so each directory is temporarily registered as an
external table to write it or plan a read. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift.sources import files


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket to a new directory at `path`."""
    location = files.qualify_path(df.sparkSession, path)
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = files.compressed_writer(df.repartition(num_buckets, *keys))
        writer.bucketBy(num_buckets, *keys).saveAsTable(
            table_name, "parquet", path=location
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by `write_bucketed`. `keys` and `num_buckets` must match those used to write it."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledgersift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
