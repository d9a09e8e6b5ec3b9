"""Key-based upserts and change detection for merging a batch into existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, struct, when

from ledgersift.operators.cleaning import top_n_per_key
from ledgersift.operators.frames import union_by_name


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys, fully replace matching rows and keep the rest. New columns are added to the schema."""
    unmatched_df = existing.join(incoming, list(keys), "left_anti").select(
        existing["*"]
    )
    return union_by_name([unmatched_df, incoming])


def get_newer_records(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest record per key in `batch`, if it is newer than every `existing` record for that key.

    Versions are compared column by column, with null as the oldest. Upserting the result is therefore
    independent of batch order and idempotent: a replayed batch returns no rows.
    """
    latest_df = top_n_per_key(
        batch, keys, [desc_nulls_last(name) for name in version_cols]
    ).alias("batch")
    stored_df = existing.select(*keys, *version_cols).alias("stored")
    key_conditions = [col(f"batch.{key}") == col(f"stored.{key}") for key in keys]
    batch_version, stored_version = (
        struct(*(f"{side}.{name}" for name in version_cols))
        for side in ("batch", "stored")
    )
    return latest_df.join(
        stored_df, [*key_conditions, stored_version >= batch_version], "left_anti"
    )


def differences(
    old: DataFrame, new: DataFrame, keys: Sequence[str], inexact: Sequence[str] = ()
) -> DataFrame:
    """Return the `new` values for each changed key, with `_change` set to "inserted", "updated" or "deleted".

    Value comparisons are null-safe. Rows that differ only in `inexact` columns are marked "restated" instead.
    """
    value_cols = [name for name in new.columns if name not in keys]
    exact_values = struct(*(name for name in value_cols if name not in inexact))
    before_df = old.select(
        *keys, struct(*value_cols).alias("old"), exact_values.alias("old_exact")
    )
    after_df = new.select(
        *keys, struct(*value_cols).alias("new"), exact_values.alias("new_exact")
    )
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("old_exact") != col("new_exact"), "updated")
        .otherwise("restated")
    )
    changed_df = before_df.join(after_df, list(keys), "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changed_df.select(*keys, "new.*", change_type.alias("_change"))
