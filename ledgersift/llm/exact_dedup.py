"""Exact deduplication using a tree merge of sorted runs of digests."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from ledgersift.llm.arrays import (
    from_binary,
    matrix_to_binary,
    run_start_mask,
    to_binary,
)
from ledgersift.llm.tasks import (
    Batches,
    hint_shuffle_hash,
    select_id_and_text,
    map_groups,
    map_partitions,
)
from ledgersift.operators.joins import lookup
from ledgersift.sources.scratch import Workspace

# Matches runs of ASCII whitespace, except a single space, which is already normalised.
_WHITE_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# A fingerprint is the text's SHA-256 followed by two collision checks: its XXH64 and its length in bytes.
_FINGERPRINT = np.dtype("S44")
_ENTRY = np.dtype(
    [("fingerprint", _FINGERPRINT), ("keep_id", np.int64), ("group_size", np.int64)]
)
_RUN_SCHEMA = "node long, shard long, run binary"


def find_exact_duplicates(
    docs: DataFrame, *, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
    The smallest id in each group is kept.

    Each partition sorts its digests into runs. Every round merges nodes in groups of `fan_in`, forming a
    binomial tree when `fan_in` is 2. A merge keeps one entry per text, holding the smallest id and the
    count, so a text costs one entry per run however many duplicates it has. Every round also splits the
    digest range into `fan_in` times as many shards, each with its own tree, so a task near the root holds
    no more data than a leaf task.

    At every level, entries are merged only if the digest, the length and a second hash all match. With
    `compare_texts`, a final step compares the members of each group byte for byte and raises an error on
    a mismatch. That is the only step that shuffles texts.

    Null and empty texts are equal, and texts are hashed in full. Duplicate rows count as one document,
    rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = select_id_and_text(docs).withColumn(
        "text", regexp_replace("text", _WHITE_SPACE, " ")
    )
    collision_checks = lpad(F.hex(xxhash64("text")), 16, "0"), lpad(
        F.hex(octet_length("text")), 8, "0"
    )
    fingerprint = unhex(concat(sha2("text", 256), *collision_checks)).alias(
        "fingerprint"
    )
    with Workspace(docs.sparkSession) as workspace:
        digests = workspace.store(texts.select("doc_id", fingerprint).distinct())
        duplicate_groups = workspace.store(tree_merge_fingerprints(digests, fan_in))
        keep_id = coalesce("keep_id", "doc_id")
        decisions = lookup(
            digests, duplicate_groups, "fingerprint", "left", spread_by="doc_id"
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (col("doc_id") == keep_id).alias("kept"),
            lower(F.hex(substring("fingerprint", 1, 32))).alias("text_sha256"),
        )
        decisions = workspace.keep(decisions)
        if (
            compare_texts
            and not workspace.store(_find_hash_collisions(texts, decisions)).isEmpty()
        ):
            raise RuntimeError("Different texts share a SHA-256 digest.")
        return decisions


def tree_merge_fingerprints(digests: DataFrame, fan_in: int) -> DataFrame:
    """Return each `fingerprint` that occurs more than once in `digests`, with its `keep_id` and `group_size`."""
    num_nodes = digests.rdd.getNumPartitions()
    shards = fan_in
    leaves = digests.withColumn("node", spark_partition_id())
    runs = map_partitions(leaves, partial(_sort_leaf, fan_in=fan_in), _RUN_SCHEMA)
    while shards < num_nodes:
        shards *= fan_in
        runs = map_groups(
            runs,
            ["node", "shard"],
            partial(_merge_node, fan_in=fan_in, shards=shards),
            _RUN_SCHEMA,
        )
    return map_groups(
        runs,
        ["shard"],
        _merge_root,
        "fingerprint binary, keep_id long, group_size long",
    )


def _sort_leaf(batches: Batches, fan_in: int) -> Batches:
    for batch in batches:
        entries = np.ones(batch.num_rows, _ENTRY)
        entries["fingerprint"] = from_binary(batch["fingerprint"], _FINGERPRINT)[0]
        entries["keep_id"] = batch["doc_id"].to_numpy()
        yield pa.record_batch(
            _partition_run(_merge(entries), batch["node"][0].as_py() // fan_in, fan_in)
        )


def _merge_node(runs: pa.Table, fan_in: int, shards: int) -> dict:
    return _partition_run(
        _merge(from_binary(runs["run"], _ENTRY)[0]),
        runs["node"][0].as_py() // fan_in,
        shards,
    )


def _merge_root(runs: pa.Table) -> dict:
    run = _merge(from_binary(runs["run"], _ENTRY)[0])
    run = run[run["group_size"] > 1]
    numeric_columns = {name: run[name].copy() for name in ("keep_id", "group_size")}
    return {"fingerprint": matrix_to_binary(_fingerprint_bytes(run)), **numeric_columns}


def _merge(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one sorted run with one entry per fingerprint.

    NumPy's stable string sort detects the existing runs and merges them.
    """
    entries = entries.take(np.argsort(entries["fingerprint"], kind="stable"))
    group_starts = np.flatnonzero(run_start_mask(entries["fingerprint"]))
    merged = entries.take(group_starts)
    merged["keep_id"] = np.minimum.reduceat(entries["keep_id"], group_starts)
    merged["group_size"] = np.add.reduceat(entries["group_size"], group_starts)
    return merged


def _partition_run(run: np.ndarray, parent_node: int, shards: int) -> dict:
    """Range-partition a sorted run into `shards` equal digest ranges."""
    prefixes = _fingerprint_bytes(run)[:, :4].copy().view(">u4").ravel()
    shard_ids = prefixes.astype(np.int64) * shards >> 32
    starts = np.flatnonzero(run_start_mask(shard_ids))
    shard_runs = to_binary(run, np.append(starts, len(run)))
    return {
        "node": np.full(len(starts), parent_node),
        "shard": shard_ids[starts],
        "run": shard_runs,
    }


def _fingerprint_bytes(run: np.ndarray) -> np.ndarray:
    return run["fingerprint"].copy().view(np.uint8).reshape(-1, _FINGERPRINT.itemsize)


def _find_hash_collisions(texts: DataFrame, decisions: DataFrame) -> DataFrame:
    duplicate_ids = decisions.filter(col("group_size") > 1).select("doc_id")
    distinct_texts = (
        texts.join(hint_shuffle_hash(duplicate_ids), "doc_id", "left_semi")
        .select("text")
        .distinct()
    )
    return (
        distinct_texts.groupBy(sha2("text", 256).alias("digest"))
        .count()
        .filter(col("count") > 1)
    )
