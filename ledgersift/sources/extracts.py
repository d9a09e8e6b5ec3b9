"""Read source extracts from a folder with one `<table>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.sources import schemas


def read_extract(
    spark: SparkSession, folder: str, table: str, *, declared: bool = True
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if `declared` is False."""
    reader = (
        spark.read.schema(schemas.to_ddl(schemas.COLUMNS[table]))
        if declared
        else spark.read
    )
    return reader.parquet(f"{folder}/{table}.parquet")


def read_core_extracts(
    spark: SparkSession, folder: str, *, declared: bool = True
) -> dict[str, DataFrame]:
    """Read customers, merchants, accounts and transactions, keyed by table name."""
    return {
        table: read_extract(spark, folder, table, declared=declared)
        for table in schemas.CORE_TABLES
    }
