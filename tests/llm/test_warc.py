import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from ledgersift.llm import queries
from ledgersift.llm.warc import (
    read_archive_index,
    read_archives,
    read_frames,
    write_archives,
)
from tests.llm.corpus import edge_case_rows, random_text, table
from tests.support import tuples, values

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("min_bytes", [0, 100])
def test_round_trip_with_revisits(spark, tmp_path, without_broadcast, min_bytes):
    rows = [
        (
            200 - n,
            f"http://example.org/{n}",
            f"<p>{random_text(n % 40, 5 * (n % 40))}</p>\r\n\r\n",
        )
        for n in range(200)
    ]
    rows += [(page_id, None, html) for page_id, html in edge_case_rows()]
    # Synthetic URL that attempts CRLF header injection.
    rows += [(0, "http://example.org/é \r\nWARC-Type: x", "WARC/1.1\r\n\r\n")]
    sanitized_urls = {
        None: "about:blank",
        rows[-1][1]: "http://example.org/%C3%A9%20%0D%0AWARC-Type:%20x",
    }
    archive_dir = str(tmp_path / "crawl")
    index = write_archives(
        table(spark, rows, PAGE_SCHEMA),
        archive_dir,
        min_revisit_bytes=min_bytes,
        archive_bytes=8000,
    )
    expected, seen = [], {}
    for page_id, url, html in sorted(row for row in rows if row[0] is not None):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = seen.setdefault(payload, page_id)
        is_revisit = first_id != page_id and len(payload) >= min_bytes
        record_type, refers_to, body = (
            ("revisit", first_id, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                sanitized_urls.get(url, url),
                record_type,
                refers_to,
                len(payload),
                digest,
                body,
            )
        )
    assert tuples(read_archives(spark, archive_dir)) == expected
    assert len(set(values(index, "file"))) > 3


def test_records_decompress_independently_with_embedded_dictionary(
    spark, small, tmp_path
):
    pages = queries.read_table(spark, small, "pages")
    archive_dir = tmp_path / "crawl"
    entries = tuples(
        write_archives(
            pages, str(archive_dir), captured_at=datetime(2024, 5, 1, tzinfo=UTC)
        )
    )
    archive = (archive_dir / entries[0][1]).read_bytes()
    html_by_id = dict(tuples(pages, "page_id", "html"))
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    assert magic == 0x184D2A5D and dictionary.dict_id() != 0
    size_without_dictionary = 0
    for page_id, _, offset, length in entries:
        frame = archive[offset : offset + length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"\r\nWARC-Date: 2024-05-01T00:00:00Z\r\n" in record
        )
        assert record.endswith(html_by_id[page_id].encode() + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert len(archive) < size_without_dictionary
    with pytest.raises(ValueError):
        list(read_frames(io.BytesIO(archive[:-5])))


def test_handles_empty_and_single_page_inputs(spark, tmp_path):
    for count in (0, 1):
        archive_dir = str(tmp_path / f"crawl{count}")
        write_archives(table(spark, [(1, "", None)] * count, PAGE_SCHEMA), archive_dir)
        assert (
            read_archives(spark, archive_dir).count()
            == read_archive_index(spark, archive_dir).count()
            == count
        )
