"""Read and write a single WARC file as a stream of chunks, without buffering whole records."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 1 << 24

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 31


class Chunk(NamedTuple):
    """A slice of a record's payload. Every record has at least one, and each includes the headers.

    ``headers`` and ``http_head`` are stored verbatim, including the terminating blank line.
    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are cumulative over the payload up to the
    end of this chunk.
    """

    record_id: str | None = None
    chunk_no: int = 0
    last: bool = True
    headers: str | None = None
    http_head: bytes | None = None
    data: bytes | None = None
    bytes_so_far: int | None = None
    digest_so_far: str | None = None
    fault: str | None = None


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of a plain or gzipped archive, ending with a ``fault`` chunk if corrupt."""
    stream = io.BufferedReader(file)
    if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    chunk = Chunk()
    try:
        while line := stream.readline(MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                for chunk in _read_record(stream, line, chunk_bytes):
                    yield chunk
            elif line.strip():
                raise ValueError("no record starts where one should")
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        error_chunk = (
            Chunk() if chunk.last else Chunk(chunk.record_id, chunk.chunk_no + 1)
        )
        yield error_chunk._replace(fault=str(error))


def write_record(
    file: BinaryIO, first_chunk: Chunk, remaining_chunks: Iterator[Chunk], level: int
) -> None:
    """Write one record as a separate gzip member, consuming ``remaining_chunks`` until it ends."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW_BITS)
    file.write(
        compressor.compress(first_chunk.headers.encode() + first_chunk.http_head)
    )
    chunk = first_chunk
    for chunk_no in count():
        if chunk is None or (chunk.record_id, chunk.chunk_no) != (
            first_chunk.record_id,
            chunk_no,
        ):
            raise ValueError(
                f"chunk {chunk_no} of {first_chunk.record_id} is missing or out of order"
            )
        file.write(compressor.compress(chunk.data))
        if chunk.last:
            break
        chunk = next(remaining_chunks, None)
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def field_pattern(name: str) -> str:
    """Return a regex, valid in Python and Spark, that captures a header's value in group 1."""
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def _read_record(
    stream: BinaryIO, version_line: bytes, chunk_bytes: int
) -> Iterator[Chunk]:
    headers = (version_line + _read_head(stream, MAX_HEADER_BYTES)).decode(
        errors="replace"
    )

    def get_header(name: str) -> str:
        match = re.search(field_pattern(name), headers)
        return match[1].strip() if match else ""

    record_id = get_header("WARC-Record-ID")
    content_length = get_header("Content-Length")
    if not content_length.isdecimal():
        raise ValueError(f"record {record_id} has no valid length")
    is_http = get_header("Content-Type").lower().startswith("application/http")
    http_head = (
        _read_head(stream, min(int(content_length), MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    payload_size = int(content_length) - len(http_head)
    bytes_read = 0
    hasher = hashlib.sha1(usedforsecurity=False)
    # Skip digest validation for revisit records, whose payload is stored in another record.
    declared_digest = get_header("WARC-Type") != "revisit" and re.fullmatch(
        "SHA1:([A-Z2-7]{32})", get_header("WARC-Payload-Digest").upper()
    )
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_size - bytes_read)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise EOFError(f"the archive ends within record {record_id}")
        hasher.update(data)
        bytes_read += len(data)
        digest = base64.b32encode(hasher.digest()).decode()
        is_last = bytes_read == payload_size
        fault = (
            "wrong payload digest"
            if is_last and declared_digest and declared_digest[1] != digest
            else None
        )
        yield Chunk(
            record_id,
            chunk_no,
            is_last,
            headers,
            http_head,
            data,
            bytes_read,
            digest,
            fault,
        )
        if is_last:
            return


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, limited to ``max_bytes``."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)
