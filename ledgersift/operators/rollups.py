"""Multi-stage aggregation of stored data with a single shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersift.operators.ids import with_packed_ids
from ledgersift.operators.joins import is_small, shuffle_partitions, salt_count_per_key


def aggregate_by_key(
    aggregate: Callable[..., DataFrame], key: str, df: DataFrame, *tables: DataFrame
) -> DataFrame:
    """Apply `aggregate(df, *tables)`, which must process each value of `key` independently and ignore null keys.

    Keys with few rows don't benefit from map-side aggregation: their partial aggregates are wider than the raw
    rows and are reshuffled at every stage. Those rows are repartitioned by key once instead. Hot keys are still
    pre-aggregated, so that no single task receives all their rows. `df` is read three times.
    """
    if is_small(df):
        return aggregate(df, *tables)
    df = df.filter(col(key).isNotNull())
    is_hot = salt_count_per_key(df, key) > 1
    num_partitions = shuffle_partitions(df.sparkSession)

    def repartition_and_aggregate(
        non_hot_df: DataFrame, *other_dfs: DataFrame
    ) -> DataFrame:
        return aggregate(non_hot_df.repartition(num_partitions, key), *other_dfs)

    hot_agg_df = with_packed_ids(aggregate, df.filter(is_hot), *tables)
    return with_packed_ids(
        repartition_and_aggregate, df.filter(~is_hot), *tables
    ).unionByName(hot_agg_df)
