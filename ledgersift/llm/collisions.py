"""Find rows with colliding hash keys in large datasets where most keys are unique."""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.llm.arrays import from_binary, run_start_mask, to_binary
from ledgersift.llm.tasks import Batches, map_groups, map_partitions
from ledgersift.operators.joins import shuffle_partitions

_ROWS_PER_BUCKET = 500_000
_BUCKETS_PER_PARTITION = 4
_SQL_TYPES = {np.dtype(np.int64): "long", np.dtype(np.int32): "int"}


def find_key_collisions(
    df: DataFrame,
    emit: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    record: np.dtype,
    expected_rows: float = 0,
) -> DataFrame:
    """Return the records that `emit` generates from `df` whose uniformly hashed `key` occurs more than once.

    This is the first half of a self-join on the key. Records are shuffled to bounded-size buckets in
    packed blocks, which is much cheaper than shuffling individual rows. Within each emitted array, only
    the first record per key goes to that key's bucket. The rest are known collisions and are distributed
    evenly, so hot keys don't cause skew. Pass `expected_rows` when the emitted data is larger than `df`.
    """
    min_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    num_buckets = max(min_buckets, int(expected_rows // _ROWS_PER_BUCKET))

    def pack_batches(batches: Batches) -> Batches:
        return (
            _pack_bucket_blocks(records, num_buckets)
            for batch in batches
            for records in emit(batch)
            if len(records)
        )

    blocks = map_partitions(
        df, pack_batches, "bucket long, records binary, shared binary"
    )
    schema = ", ".join(f"{name} {_SQL_TYPES[record[name]]}" for name in record.names)
    return map_groups(
        blocks, ["bucket"], partial(_extract_colliding_records, record=record), schema
    )


def _pack_bucket_blocks(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    key_order, is_first, is_duplicate = _sort_keys(records["key"])
    bucket_ids = (
        np.where(
            is_first,
            records["key"][key_order],
            key_order + records["key"][0] % num_buckets,
        )
        % num_buckets
    )
    bucket_order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(bucket_ids[bucket_order]))
    offsets = np.append(starts, len(records))
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_order[starts]],
            "records": to_binary(records.take(key_order[bucket_order]), offsets),
            "shared": to_binary(is_duplicate[bucket_order], offsets),
        }
    )


def _extract_colliding_records(blocks: pa.Table, record: np.dtype) -> dict:
    records = from_binary(blocks["records"], record)[0]
    is_known_duplicate = from_binary(blocks["shared"], bool)[0]
    key_order, _, is_duplicate = _sort_keys(records["key"])
    collisions = records.take(key_order[is_duplicate | is_known_duplicate[key_order]])
    return {name: np.ascontiguousarray(collisions[name]) for name in record.names}


def _sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices and two masks in sorted order: first occurrences, and keys that occur more than once."""
    order = np.argsort(np.ascontiguousarray(keys))
    is_first = run_start_mask(keys[order])
    return order, is_first, ~(is_first & np.roll(is_first, -1))
