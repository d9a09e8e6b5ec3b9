"""Helpers to create, union, count and rank DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one built from a list, it has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames with `union_by_name`, prepending `source_col` with each input's name."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def row_counts(
    tables: Mapping[str, DataFrame],
    name_col: str = "table_name",
    count_col: str = "row_count",
) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    return union_with_source(
        {name: df.agg(count("*").alias(count_col)) for name, df in tables.items()},
        name_col,
    )


def top(
    df: DataFrame, order_by: Sequence[Column | str], limit: int | None
) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, or all rows unsorted if `limit` is None."""
    return df if limit is None else df.orderBy(*order_by).limit(limit)
