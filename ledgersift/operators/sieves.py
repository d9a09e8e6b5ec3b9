"""Broadcast and Bloom filtering of a large table by a batch of keys, to avoid shuffling non-matching rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

from ledgersift.operators.joins import is_small

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 3% with four million keys.
_WORDS = 1 << 19
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 38, 44, 50)
)


def sieved(rows: DataFrame, keys: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Keep the rows whose `columns` match one of `keys`, plus all rows of any false positive keys.

    `columns` defaults to the columns of `keys`. If `keys` is too large to broadcast, a Bloom filter is used instead.
    """
    key_cols = list(columns or keys.columns)
    if is_small(keys):
        return rows.join(broadcast(keys.toDF(*key_cols)), key_cols, "left_semi").select(
            rows.columns
        )
    return _with_bloom_match(rows, keys, key_cols).filter("_passes").drop("_passes")


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform an exact anti-join, shuffling only rows that match a Bloom filter of `keys`. `rows` may be read twice."""
    if is_small(keys) or is_small(rows):
        return rows.join(
            broadcast(keys) if is_small(keys) else keys, keys.columns, "left_anti"
        ).select(rows.columns)
    probed_df = _with_bloom_match(rows, keys, keys.columns)
    false_positives_df = probed_df.filter("_passes").join(
        keys, keys.columns, "left_anti"
    )
    return (
        probed_df.filter("NOT _passes").unionByName(false_positives_df).drop("_passes")
    )


def _with_bloom_match(
    rows: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `_passes`, which is true for every row that matches `keys` and for Bloom filter false positives."""

    def with_bloom_hash(df: DataFrame, key_cols: Sequence[Column | str]) -> DataFrame:
        bit_positions = {
            "_word": col("_hash").bitwiseAND(_WORDS - 1),
            "_mask": expr(_MASK),
        }
        return df.withColumn("_hash", xxhash64(*key_cols)).withColumns(bit_positions)

    bloom_df = (
        with_bloom_hash(keys, keys.columns)
        .groupBy("_word")
        .agg(bit_or("_mask").alias("_bits"))
    )
    cast_key_cols = [
        col(name).try_cast(field.dataType)
        for name, field in zip(columns, keys.schema, strict=True)
    ]
    joined_df = with_bloom_hash(rows, cast_key_cols).join(
        broadcast(bloom_df), "_word", "left"
    )
    return joined_df.select(*rows.columns, expr("(_bits & _mask) <=> _mask AS _passes"))
