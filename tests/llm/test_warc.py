"""Tests for WARC archives: round trips, format compliance, corruption, and streaming large records."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import PAGES_SCHEMA, create_df, stored_rows
from zonetrail.llm.queries import query_archived_pages
from zonetrail.llm.warc import (
    summarise_archived_pages,
    extract_header,
    build_page_chunks,
    read_archives,
    write_archives,
)
from zonetrail.llm.warc_format import Chunk, read_chunks, write_record


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: int, block: bytes, *extra_headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-record-id: <{record_id}>",
        f"content-length: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def expected_records(pages: dict[int, str | None], min_bytes: int = 0) -> list[tuple]:
    rows, first_id_by_payload = [], {}
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), sha1(payload), *type_and_ref))
    return rows


def test_query_reads_back_every_page(spark, small_dir):
    pages = {row["page_id"]: row["html"] for row in stored_rows(small_dir, "pages")}
    assert_same_rows(query_archived_pages(spark, small_dir), expected_records(pages))


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, as_at_scale, min_bytes):
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [None, "", "four", "four", fake_header, "€" * 300_000, "x" * 1000] + [
        "a copy"
    ] * 30
    pages = dict(enumerate(htmls, start=-3))
    rows = [
        (n, None if n % 2 else "http://a.example/ \r\nWARC-Type: x", pages[n])
        for n in pages
    ]
    rows += [rows[2], (0, None, "later"), (None, None, "a copy")]
    colliding_columns = dict.fromkeys(
        ["payload", "content", "original", "data"], F.lit("mine")
    )
    chunks = build_page_chunks(
        create_df(spark, rows, PAGES_SCHEMA).withColumns(colliding_columns),
        min_bytes,
        chunk_bytes=1000,
    )
    output_dir = str(tmp_path / "a folder é")
    archives = write_archives(chunks, output_dir, archive_bytes=2000).collect()
    assert len(archives) > 4 and sum(row.records for row in archives) == len(pages) + 1
    assert_same_rows(
        summarise_archived_pages(read_archives(spark, output_dir, chunk_bytes=700)),
        [
            *expected_records(pages, min_bytes),
            (None, 6, sha1(b"a copy"), "response", None),
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(chunks, output_dir)


def test_files_follow_warc_format_and_chunks_have_running_digests(spark, tmp_path):
    pages = create_df(spark, [(1, "http://a.example/", "0123456789")], PAGES_SCHEMA)
    write_archives(
        build_page_chunks(pages, captured=datetime(2025, 1, 2, tzinfo=UTC)),
        f"{tmp_path}/a",
    )
    (archive_path,) = tmp_path.glob("a/*")
    header, block = (
        gzip.decompress(archive_path.read_bytes()).decode().split("\r\n\r\n", 1)
    )
    version, *lines = header.split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert version == "WARC/1.1" and fields["WARC-Date"] == "2025-01-02T00:00:00Z"
    assert fields["WARC-Payload-Digest"] == "sha1:" + sha1(b"0123456789")
    assert block[int(fields["Content-Length"]) - 14 :] == "\r\n\r\n0123456789\r\n\r\n"

    chunks = read_archives(spark, f"{tmp_path}/a", chunk_bytes=4)
    assert chunks.select("chunk_no", "data", "digest_so_far", "last").collect() == [
        (0, b"0123", sha1(b"0123"), False),
        (1, b"4567", sha1(b"01234567"), False),
        (2, b"89", sha1(b"0123456789"), True),
    ]
    write_archives(
        chunks.filter(extract_header("warc-type") == "response"), f"{tmp_path}/b"
    )
    (copy_path,) = tmp_path.glob("b/*")
    assert gzip.decompress(copy_path.read_bytes()) == gzip.decompress(
        archive_path.read_bytes()
    )


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    data, num_chunks = bytes(1 << 18), 256
    headers = f"WARC/1.1\r\nWARC-Record-ID: <1>\r\nContent-Length: {len(data) * num_chunks}\r\n\r\n"
    chunks = (
        Chunk("<1>", n, n == num_chunks - 1, headers, b"", data)
        for n in range(num_chunks)
    )
    tracemalloc.start()
    with open(tmp_path / "large", "wb") as file:
        write_record(file, next(chunks), chunks, level=1)
    with open(tmp_path / "large", "rb") as file:
        sizes = [chunk.bytes_so_far for chunk in read_chunks(file, len(data))]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes[-1] == len(data) * num_chunks and peak_bytes < sizes[-1] / 16


def test_corruption_is_reported_after_valid_records(spark, tmp_path):
    # Synthetic archives, deliberately corrupted after the first record.
    valid_record = record(1, b"sound")
    for archive, expected_error in [
        (valid_record + record(2, b"cut off here")[:-9], "ends within"),
        (valid_record + b"garbage\r\n", "no record starts"),
        (
            valid_record + record(2, b"x", "WARC-Payload-Digest: sha1:" + sha1(b"y")),
            "wrong payload",
        ),
        (
            gzip.compress(valid_record) + gzip.compress(record(2, b"x" * 99))[:-12],
            "ended before",
        ),
    ]:
        chunks = list(read_chunks(io.BytesIO(archive), 5))
        assert (chunks[0].data, chunks[0].fault) == (b"sound", None)
        assert chunks[-1].last and expected_error in chunks[-1].fault
    (tmp_path / "damaged.warc.gz").write_bytes(archive)
    with pytest.raises(ValueError, match="damaged.warc.gz"):
        summarise_archived_pages(read_archives(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="chunk 1"):
        write_record(
            io.BytesIO(), Chunk("<1>", 0, False, "", b"", b"x"), iter([]), level=1
        )


def test_no_archive_is_published_unless_all_tasks_succeed(spark, tmp_path):
    chunks = build_page_chunks(
        create_df(spark, [(n, None, f"page {n}") for n in range(9)], PAGES_SCHEMA), 0, 3
    )
    with pytest.raises(PythonException, match="missing or out of order"):
        write_archives(
            chunks.filter(F.col("data") != b"e 8"), str(tmp_path), archive_bytes=1
        )
    assert list(tmp_path.glob(".part-*")) and not list(tmp_path.glob("part-*"))


def test_empty_table(spark, tmp_path):
    assert (
        write_archives(
            build_page_chunks(create_df(spark, [], PAGES_SCHEMA)), f"{tmp_path}/a"
        ).count()
        == 0
    )
    assert (
        summarise_archived_pages(read_archives(spark, f"{tmp_path}/a")).collect() == []
    )
