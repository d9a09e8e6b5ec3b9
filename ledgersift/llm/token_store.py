"""A tokenised corpus stored as wavelet-matrix shards, which serve as both its data and its index."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from ledgersift.llm.arrays import to_binary, slice_by_weight
from ledgersift.llm.tasks import (
    Batches,
    resolve_file_system,
    select_id_and_text,
    map_partitions,
)
from ledgersift.llm.tokens import encode_in_pools, broadcast_tokenizer
from ledgersift.llm.wavelet import Shard
from ledgersift.operators.joins import shuffle_partitions
from ledgersift.operators.windows import with_preceding_sum
from ledgersift.sources import files
from ledgersift.sources.scratch import Workspace

_TOKENS_PER_BATCH = 1 << 20
_LOOKUPS_PER_BATCH = 1 << 16
_TASKS_PER_RANGE = 1024


@dataclass(frozen=True)
class TokenStore:
    """A directory of shard files with a Parquet `manifest` listing each shard's `file`, `start` and `n_tokens`.

    Only files listed in the manifest belong to the store, so orphan files from failed tasks are ignored.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        *,
        end_id: int,
        shard_tokens: int = 1 << 22,
    ) -> Self:
        """Tokenise the texts, append `end_id` to each, and write them to a new `folder` in `doc_id` order.

        A shard is flushed at the first document boundary at or after `shard_tokens`, so documents are never split.
        Null or empty text is stored as just `end_id`. Duplicate rows are all stored, consecutively. Rows with a
        null `doc_id` are dropped, extra columns are ignored, and empty input produces an empty store.
        """
        spark = docs.sparkSession
        if files.exists(spark, folder):
            raise FileExistsError(folder)
        root = files.qualify_path(spark, folder)
        tokenizer = broadcast_tokenizer(spark, tokenizer_file)

        def write_shards(batches: Batches) -> Batches:
            (fs, path), partition_id = (
                resolve_file_system(root),
                TaskContext.get().partitionId(),
            )
            for shard_index, encoded_docs in enumerate(
                encode_in_pools(batches, tokenizer.value, end_id, shard_tokens)
            ):
                filename = f"tokens-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.wm.zst"
                fs.create_dir(path)
                with fs.open_output_stream(
                    f"{path}/{filename}", compression=None
                ) as stream:
                    stream.write(Shard.of(encoded_docs).to_bytes())
                entry = {
                    "task": partition_id,
                    "number": shard_index,
                    "file": filename,
                    "n_tokens": len(encoded_docs.tokens),
                }
                yield pa.RecordBatch.from_pylist([entry])

        partitioned_docs = select_id_and_text(docs).repartitionByRange(
            shuffle_partitions(spark), "doc_id"
        )
        manifest_entries = map_partitions(
            partitioned_docs.sortWithinPartitions("doc_id"),
            write_shards,
            "task long, number long, file string, n_tokens long",
        )
        with Workspace(spark) as workspace:
            task_block = floor(col("task") / _TASKS_PER_RANGE)
            shards = with_preceding_sum(
                workspace.store(manifest_entries),
                "start",
                col("n_tokens"),
                keys=[],
                block=task_block,
                order=["task", "number"],
            )
            shards.select("file", "start", "n_tokens").write.parquet(f"{root}/manifest")
        return cls(spark, root)

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard."""
        return self.spark.read.schema("file string, start long, n_tokens long").parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, global `start`, `n_tokens`, and `ids` as little-endian 32-bit integers."""

        def read_documents(shard: Shard, shard_start: int) -> Iterable[dict]:
            tokens = shard.tokens()
            for rows in slice_by_weight(shard.lengths, _TOKENS_PER_BATCH):
                offsets = shard.offsets[rows.start : rows.stop + 1]
                ids = to_binary(tokens[offsets[0] : offsets[-1]], offsets - offsets[0])
                starts = shard_start + offsets[:-1]
                yield {
                    "doc_id": shard.doc_ids[rows],
                    "start": starts,
                    "n_tokens": shard.lengths[rows],
                    "ids": ids,
                }

        return self._scan(
            self.manifest(),
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the `token` at each `position` in `[start, end)`, reading only the shards that overlap the range."""

        def read_tokens(shard: Shard, shard_start: int) -> Iterable[dict]:
            for positions in _iter_index_batches(
                max(start - shard_start, 0), min(end - shard_start, shard.offsets[-1])
            ):
                yield {
                    "position": shard_start + positions,
                    "token": shard.access(positions).astype(np.int64),
                }

        shards = self.manifest().filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._scan(shards, read_tokens, "position long, token long")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return each distinct `token` in `tokens` with its `count` across all shards."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard, _: int) -> Iterable[dict]:
            token_counts = [
                shard.rank(token, shard.offsets[-1:])[0] for token in unique_tokens
            ]
            yield {"token": unique_tokens, "count": np.array(token_counts, np.int64)}

        counts_by_shard = self._scan(
            self.manifest(), count_tokens, "token long, count long"
        )
        return counts_by_shard.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the `doc_id`, `offset` within the document and global `position` of each occurrence of `token`."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterable[dict]:
            for ranks in _iter_index_batches(
                0, shard.rank(token, shard.offsets[-1:])[0]
            ):
                positions = shard.select(token, ranks)
                doc_indices = (
                    np.searchsorted(shard.offsets, positions, side="right") - 1
                )
                yield {
                    "doc_id": shard.doc_ids[doc_indices],
                    "offset": positions - shard.offsets[doc_indices],
                    "position": shard_start + positions,
                }

        return self._scan(
            self.manifest(), find_occurrences, "doc_id long, offset long, position long"
        )

    def _scan(
        self,
        shards: DataFrame,
        process_shard: Callable[[Shard, int], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        root = files.qualify_path(self.spark, self.folder)

        def read_shards(batches: Batches) -> Batches:
            fs, path = resolve_file_system(root)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                    shard = Shard.from_bytes(stream.read())
                yield from map(pa.record_batch, process_shard(shard, entry["start"]))

        return map_partitions(
            shards.repartition(shuffle_partitions(self.spark)), read_shards, schema
        )


def _iter_index_batches(start: int, end: int) -> Iterable[np.ndarray]:
    return (
        np.arange(batch_start, min(batch_start + _LOOKUPS_PER_BATCH, end))
        for batch_start in range(start, end, _LOOKUPS_PER_BATCH)
    )
