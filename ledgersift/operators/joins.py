"""Salted joins that keep partitions balanced when join keys are skewed.

Rows with a hot key are salted by hashing the `spread_by` column, with a salt count proportional to the
key's share of the rows. The other side's rows for that key are replicated once per salt value. Hot keys
are detected in `profile`, a cheap DataFrame with roughly the same key distribution, which defaults to
the input itself. The profile only affects partition balance, never the join result.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

_BUCKETS_PER_PARTITION = 8
# Salted groups hash to arbitrary partitions, so each must be much smaller than a partition to balance the load.
_SLICES_PER_PARTITION = 8


class SkewProfile:
    """Hot key statistics for several key columns of a DataFrame, computed lazily in one scan.

    Keys are counted in a fixed number of hash buckets so that map-side aggregation is effective. Only buckets
    larger than half an average partition are collected. Small DataFrames are not scanned.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self._rows, self._keys = rows, keys

    def slices(self, key: str) -> Column:
        """Return an expression for the salt count of each value of `key`."""
        return _lookup_by_bucket(
            self._rows.sparkSession, key, self._hot[self._keys.index(key)]
        )

    @cached_property
    def _hot(self) -> list[dict[int, int]]:
        hot_buckets = [{} for _ in self._keys]
        if not is_small(self._rows):
            buckets = array(
                *(_hash_bucket(self._rows.sparkSession, key) for key in self._keys)
            )
            count_exprs = [
                count_if(col("pos") == index).alias(f"load_{index}")
                for index in range(len(hot_buckets))
            ]
            counts = (
                self._rows.select(posexplode(buckets).alias("pos", "bucket"))
                .groupBy("bucket")
                .agg(*count_exprs)
            )
            for bucket, *salt_counts in _overloaded(
                counts, counts.columns[1:]
            ).collect():
                for key_buckets, salt_count in zip(
                    hot_buckets, salt_counts, strict=True
                ):
                    if salt_count > 1:
                        key_buckets[bucket] = salt_count
        return hot_buckets


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    profile: DataFrame | SkewProfile | None = None,
    once_per: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to `lookup_df`, which must be unique on `key`; `how` is "inner", "left" or "left_semi".

    Uses a broadcast join if `lookup_df` is known to be small, and a salted join otherwise. If given, `once_per`
    must include `key` and `spread_by`; `rows` is deduplicated on those columns, reusing the salted join's shuffle.
    """
    if is_small(lookup_df):
        return (rows.dropDuplicates(list(once_per)) if once_per else rows).join(
            broadcast(lookup_df), key, how
        )
    salt_count = salt_count_per_key(rows if profile is None else profile, key)
    salted_df = add_salt(rows, key, spread_by, salt_count)
    replicated_df = replicate_per_salt(lookup_df, salt_count)
    if once_per:
        salted_df = salted_df.repartition(key, "_slice").dropDuplicates(
            [*once_per, "_slice"]
        )
    if how == "left":
        # Deduplicating reuses the join's shuffle and lets Spark eliminate the join if no lookup column is used.
        replicated_df = replicated_df.dropDuplicates([key, "_slice"])
    return salted_df.join(replicated_df, [key, "_slice"], how).drop("_slice")


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted inner or left join. `other` may be larger than its inputs, so it gets no broadcast hint."""
    profile = rows if profile is None else profile
    if is_small(profile):
        return rows.join(other, key, how)
    salt_count = salt_count_per_key(profile, key)
    salted_df = add_salt(rows, key, spread_by, salt_count)
    return salted_df.join(
        replicate_per_salt(other, salt_count), [key, "_slice"], how
    ).drop("_slice")


def blocked_join(
    left: DataFrame, right: DataFrame, key: str, *, spread_by: tuple[str, str]
) -> DataFrame:
    """Perform a many-to-many inner join that handles skew on both sides. Both inputs are read twice.

    A key whose output exceeds half an average partition is split into a grid of near-square blocks. Left rows are
    replicated once per grid column, and right rows once per grid row (Okcan and Riedewald, SIGMOD 2011).
    """
    spark = left.sparkSession
    bucket = _hash_bucket(spark, key).alias("bucket")
    left_count, right_count = (
        count_if(col("side") == side).cast("double") for side in (0, 1)
    )
    counts = (
        left.select(bucket, lit(0).alias("side"))
        .union(right.select(bucket, lit(1)))
        .groupBy("bucket")
    )
    counts = counts.agg(
        (left_count * right_count).alias("pairs"),
        try_divide(left_count, right_count).alias("shape"),
    )
    grid_rows, grid_cols = {}, {}
    for hot_bucket, num_blocks, aspect_ratio in _overloaded(
        counts, ["pairs"]
    ).collect():
        grid_rows[hot_bucket] = min(
            num_blocks, math.ceil(math.sqrt(num_blocks * aspect_ratio))
        )
        grid_cols[hot_bucket] = math.ceil(num_blocks / grid_rows[hot_bucket])
    grid = {
        "_row": _lookup_by_bucket(spark, key, grid_rows),
        "_column": _lookup_by_bucket(spark, key, grid_cols),
    }

    def assign_blocks(
        df: DataFrame, hash_col: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salted_df = add_salt(df, key, hash_col, grid[salt_axis]).withColumnRenamed(
            "_slice", salt_axis
        )
        return replicate_per_salt(salted_df, grid[replica_axis]).withColumnRenamed(
            "_slice", replica_axis
        )

    # The output is much larger than the input, so fix the partition count to stop AQE coalescing small partitions.
    left_blocks = assign_blocks(left, spread_by[0], "_row", "_column").repartition(
        shuffle_partitions(spark), key, *grid
    )
    return left_blocks.join(
        assign_blocks(right, spread_by[1], "_column", "_row"), [key, *grid]
    ).drop(*grid)


def semi_join(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Keep the rows whose `column` is in the single-column DataFrame `keys`. Unsalted, so aggregate `rows` first."""
    keys_df = keys.toDF("_wanted")
    return rows.join(
        broadcast(keys_df) if is_small(keys) else keys_df,
        col(column) == col("_wanted"),
        "left_semi",
    )


def salted_semi_join(rows: DataFrame, keys: DataFrame, *, spread_by: str) -> DataFrame:
    """Perform a skew-tolerant semi-join on all columns of `keys`, whose rows must be distinct."""
    join_key = struct(*keys.columns).alias("_key")
    return lookup(
        rows.select("*", join_key),
        keys.select(join_key),
        "_key",
        "left_semi",
        spread_by=spread_by,
    ).drop("_key")


def hint_hash_join(build_df: DataFrame) -> DataFrame:
    """Hint the narrow side of a unique-key join as the hash build side, to avoid sorting the wide side.

    Uses a broadcast hint if `build_df` is known to be small, and a shuffle hash hint otherwise.
    """
    return broadcast(build_df) if is_small(build_df) else build_df.hint("shuffle_hash")


def salt_count_per_key(rows: DataFrame | SkewProfile, key: str) -> Column:
    """Return an expression for each key's salt count: 1 unless its hash bucket exceeds half an average partition."""
    return (rows if isinstance(rows, SkewProfile) else SkewProfile(rows, key)).slices(
        key
    )


def add_salt(
    rows: DataFrame, key: str, spread_by: str, salt_count: Column
) -> DataFrame:
    """Add the salt column `_slice` by hashing `spread_by`. Null keys never match, so their salt is unbounded."""
    salt_hash = xxhash64(spread_by)
    return rows.withColumn(
        "_slice",
        when(col(key).isNull(), salt_hash).otherwise(pmod(salt_hash, salt_count)),
    )


def replicate_per_salt(df: DataFrame, salt_count: Column) -> DataFrame:
    """Replicate each row once per salt value, storing the zero-based salt in `_slice`."""
    return df.withColumn(
        "_slice", explode(sequence(lit(0).cast("long"), salt_count.cast("long") - 1))
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast_threshold(df: DataFrame, rows: int) -> bool:
    """Check whether a DataFrame of fixed-width columns fits the broadcast threshold, given its row count `rows`."""
    return rows * 8 * (len(df.columns) + 1) <= _broadcast_threshold(df.sparkSession)


def is_small(df: DataFrame) -> bool:
    """Check whether the total input size of `df` fits the broadcast threshold. Unknown sizes count as too large.

    Input size is an upper bound for plans made of filters, aggregates and unique-key joins. Spark's own
    estimate for such a join is the product of both sides, which would rule out a broadcast.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )
    return input_bytes <= _broadcast_threshold(df.sparkSession)


def _hash_bucket(spark: SparkSession, key: str) -> Column:
    num_buckets = shuffle_partitions(spark) * _BUCKETS_PER_PARTITION
    return when(col(key).isNotNull(), pmod(xxhash64(key), lit(num_buckets)).cast("int"))


def _lookup_by_bucket(
    spark: SparkSession, key: str, counts: Mapping[int, int]
) -> Column:
    if not counts:
        return lit(1)
    count_map = create_map(*map(lit, chain(*counts.items())))
    return coalesce(try_element_at(count_map, _hash_bucket(spark, key)), lit(1))


def _overloaded(buckets: DataFrame, load_cols: Sequence[str]) -> DataFrame:
    """Replace each of `load_cols` with its required salt count, and keep the buckets where any count exceeds 1."""
    buckets, num_partitions = buckets.dropna(subset="bucket"), shuffle_partitions(
        buckets.sparkSession
    )
    fill_ratios = {
        name: try_divide(name, F.sum(name).over(Window.partitionBy())) * num_partitions
        for name in load_cols
    }
    salt_counts = {
        name: when(x > 0.5, ceil(x * _SLICES_PER_PARTITION)).otherwise(1)
        for name, x in fill_ratios.items()
    }
    return buckets.withColumns(salt_counts).filter(greatest(lit(1), *load_cols) > 1)


def _broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
