"""Read and write web pages as Zstandard-compressed WARC 1.1 archives with deduplicated payloads.

An archive starts with a skippable frame containing its compression dictionary. Each record is a separate
frame, which allows random access by offset, while the dictionary compresses content shared across records.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.functions.times import as_utc
from ledgersift.llm.tasks import (
    Batches,
    resolve_file_system,
    map_partitions,
    null_to_empty,
    slice_text_batches,
)
from ledgersift.operators.joins import hint_hash_join, lookup, shuffle_partitions
from ledgersift.sources import files
from ledgersift.sources.scratch import Workspace

# Magic number of the skippable dictionary frame, and the WARC profile for revisit records.
_DICTIONARY_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters allowed in a URI, and the fallback URI for pages without a URL.
_URI_CHARACTERS = "-._~:/?#[]@!$&'()*+,;=%"
_FALLBACK_URI = "about:blank"

_FRAME_HEADER = struct.Struct("<II")
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 32
_MIN_SAMPLES = 32
_READ_BYTES = 1 << 14
_ROWS_PER_BATCH = 256
_INDEX_SCHEMA = "page_id long, file string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)


class _ArchiveConfig(NamedTuple):
    archive_bytes: int
    dictionary_bytes: int
    level: int


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    dictionary_bytes: int = 1 << 16,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` into archives of about `archive_bytes` in a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id gets the
    response record and the others get revisit records. Each archive's dictionary is trained on its first records.

    Returns the index, which is also saved in the folder: `page_id`, `file`, and the `offset` and `length`
    of the record's frame. Only indexed files are read, so orphan files from failed tasks are harmless.

    Null html is written as an empty payload, and payloads are never split across records. A null or empty URL
    is written as about:blank, and characters not allowed in a URI are percent-encoded. Duplicate rows each get
    a record of the same type. Rows with a null id are dropped, other columns are ignored, and empty input
    produces no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    root = files.qualify_path(spark, folder)
    config = _ArchiveConfig(archive_bytes, dictionary_bytes, level)
    date = as_utc(captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    crawl_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{root}#{date}")
    payloads = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        null_to_empty("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 used for WARC payload digests is not collision-resistant.
    payloads = payloads.withColumn("sha256", unhex(sha2("payload", 256)))

    def write_partition(batches: Batches) -> Batches:
        captures = (
            page
            for batch in slice_text_batches(batches, column="payload")
            for page in batch.to_pylist()
        )
        records = (
            (page["page_id"], _format_record(page, crawl_id, date)) for page in captures
        )
        for index_entries in batched(
            _write_files(records, root, config), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(index_entries))

    with Workspace(spark) as workspace:
        revisits = workspace.store(
            _find_revisits(payloads, min_revisit_bytes, workspace)
        )
        with_revisits = payloads.join(
            hint_hash_join(revisits), ["page_id", "sha256"], "left"
        ).drop("sha256")
        map_partitions(with_revisits, write_partition, _INDEX_SCHEMA).write.parquet(
            f"{root}/index"
        )
    return read_archive_index(spark, root)


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archives in `folder`, with each record's file, offset and length."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archives in `folder`, verify their payload digests and return one row per record.

    The columns are `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`, `payload_digest` and
    `payload`. A revisit record has a null payload, but reports the size and digest of the original.
    """
    root = files.qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        fs, path = resolve_file_system(root)
        for file_name in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            with fs.open_input_stream(
                f"{path}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                for records in batched(
                    map(_parse_record, read_frames(stream)), _ROWS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(list(records), schema)

    file_names = read_archive_index(spark, root).select("file").distinct()
    return map_partitions(
        file_names.repartition(shuffle_partitions(spark)),
        read_partition,
        _RECORD_SCHEMA,
    )


def read_frames(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress and yield the records of an archive one at a time."""
    magic, dictionary_size = _FRAME_HEADER.unpack(stream.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive doesn't start with a dictionary.")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(stream.read(dictionary_size))
    )
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(buffer)]
        while not frame.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError("The archive ends inside a record.")
            parts.append(frame.decompress(chunk))
        buffer = frame.unused_data
        yield b"".join(parts)


def _find_revisits(
    payloads: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    digests = workspace.store(
        payloads.where(F.length("payload") >= min_bytes).drop("payload")
    )
    groups = digests.groupBy("sha256").agg(
        F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")
    )
    originals = groups.where("n > 1").selectExpr(
        "sha256", "first.page_id AS refers_to", "first.url AS first_url"
    )
    duplicates = lookup(digests.drop("url"), originals, "sha256", spread_by="page_id")
    return duplicates.where(col("page_id") != col("refers_to")).distinct()


def _write_files(
    records: Iterator[tuple[int, bytes]], root: str, config: _ArchiveConfig
) -> Iterator[dict]:
    """Write (page id, record) pairs to archives, rolling over at the target size, and yield their index entries."""
    (fs, path), partition_id = (
        resolve_file_system(root),
        TaskContext.get().partitionId(),
    )
    for file_index in count():
        sample_bytes = min(
            config.archive_bytes,
            config.dictionary_bytes * _SAMPLE_BYTES_PER_DICTIONARY_BYTE,
        )
        if not (sample := list(_take_until_size(records, sample_bytes))):
            return
        dictionary = _train_dictionary([record for _, record in sample], config)
        compressor = zstandard.ZstdCompressor(
            config.level, dictionary, write_checksum=True
        )
        file_name = (
            f"pages-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.warc.zst"
        )
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            offset = stream.write(
                _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(dictionary))
                + dictionary.as_bytes()
            )
            for num_written, (page_id, record) in enumerate(chain(sample, records), 1):
                length = stream.write(compressor.compress(record))
                yield {
                    "page_id": page_id,
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= config.archive_bytes and num_written >= len(sample):
                    break


def _take_until_size(
    records: Iterator[tuple[int, bytes]], size: int
) -> Iterator[tuple[int, bytes]]:
    for entry in records:
        yield entry
        if (size := size - len(entry[1])) <= 0:
            return


def _train_dictionary(
    records: list[bytes], config: _ArchiveConfig
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary sized in proportion to the records, repeating samples to meet the trainer's minimum count."""
    size = min(
        config.dictionary_bytes,
        max(1024, sum(map(len, records)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE),
    )
    samples = [
        record[start : start + size]
        for record in records
        for start in range(0, len(record), size)
    ]
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(size, samples, k=256, d=8, level=config.level)


def _format_record(page: dict, crawl_id: uuid.UUID, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    warc_headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(crawl_id, page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    if original_id is None:
        block += payload
    else:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(crawl_id, original_id),
            "WARC-Refers-To-Target-URI": _encode_uri(page["first_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _split_header_and_body(record)
    http_headers, payload = _split_header_and_body(
        body[: int(warc_headers["Content-Length"])]
    )
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"The payload of {warc_headers['WARC-Record-ID']} doesn't match its digest."
        )
    return {
        "page_id": int(warc_headers["Page-ID"]),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": None if is_response else int(warc_headers["Refers-To-Page-ID"]),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _format_header(start_line: str, fields: dict) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()


def _split_header_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record_id(crawl_id: uuid.UUID, page_id: int) -> str:
    return f"<{uuid.uuid5(crawl_id, str(page_id)).urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, _URI_CHARACTERS) or _FALLBACK_URI


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
