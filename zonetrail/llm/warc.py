"""Read and write web archives (WARC) as DataFrames with one row per record id and chunk number.

Chunking keeps row size bounded for payloads of any size. Page conversion, the writer and the reader
all use this representation, so an archive can also be read, filtered and rewritten.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonetrail.llm.tables import deduplicate_by_id
from zonetrail.llm.texts import pieces
from zonetrail.llm.warc_format import Chunk, field_pattern, read_chunks, write_record
from zonetrail.operators.skew import salted_join
from zonetrail.sources.files import Location
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
CHUNK_SCHEMA = (
    "record_id string, chunk_no int, last boolean, headers string, http_head binary, data binary, "
    "bytes_so_far long, digest_so_far string, fault string, archive string"
)

_WRITE_COLUMNS = ("record_id", "chunk_no", "last", "headers", "http_head", "data")
_ARCHIVE_FILES_SCHEMA = "archive string, records long, bytes long, hidden string"
_BATCH_BYTES = 1 << 22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# Spark's base-32 alphabet, followed by the RFC 4648 alphabet.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def build_page_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured: datetime | None = None,
) -> DataFrame:
    """Convert each page (``page_id``, ``url``, ``html``) into the chunks of one WARC record.

    ``captured`` defaults to the current time. The payload is the UTF-8 HTML, with null treated as
    empty. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    lowest id becomes a response record, and the rest become revisit records with no payload. A page
    with a null id is always a response. For duplicate ids, the first row ordered by HTML and URL is
    kept. Null URLs are written as ``about:blank``, and line breaks and spaces in URLs are
    percent-encoded. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    pages = pages.select("page_id", _target_uri(F.col("url")).alias("target"), payload)
    # Compare payloads by SHA-256, because the SHA-1 digest used by WARC is open to collisions.
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        pages.where(F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes))
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    pages = salted_join(pages, materialise(originals), ["content"], "left")

    is_revisit = F.col("page_id") != F.col("original")
    records = pages.select(
        "page_id",
        "target",
        _build_record_id("page_id").alias("record_id"),
        F.when(is_revisit, _build_record_id("original")).alias("refers_to"),
        F.sha1("payload").alias("sha1"),
        F.concat(F.lit(_HTTP_HEAD), F.length("payload"), F.lit("\r\n\r\n")).alias(
            "http_head"
        ),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    last_chunk_no = (F.greatest(F.length("payload") - 1, F.lit(0)) / chunk_bytes).cast(
        "int"
    )
    payload_chunks = F.transform(
        F.sequence(F.lit(0), last_chunk_no),
        lambda chunk_no: F.substring(
            "payload", chunk_no * chunk_bytes + 1, chunk_bytes
        ),
    )
    return (
        records.withColumns(
            {
                "headers": _build_warc_headers(captured or datetime.now(UTC)),
                "final": last_chunk_no,
            }
        )
        .select("*", F.posexplode(payload_chunks).alias("chunk_no", "data"))
        .withColumn("last", F.col("chunk_no") == F.col("final"))
        .withColumn("http_head", F.col("http_head").cast("binary"))
        .select(*_WRITE_COLUMNS)
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write gzipped archives to a new directory and return ``archive``, ``records`` and ``bytes``.

    Each record's chunks must be contiguous and in order, as produced by ``build_page_chunks`` and
    ``read_archives``. Files roll over at the first record boundary at or beyond ``archive_bytes``.
    Output is staged in hidden files and committed once all tasks succeed. Files from failed
    attempts stay hidden, so task retries do not duplicate records. ``output_dir`` must be
    accessible to PyArrow.
    """
    location = Location(chunks.sparkSession, output_dir)
    if location.exists() and location.first_data_file():
        raise FileExistsError(f"{output_dir} is not empty")
    uri = location.make_folder()
    manifest_schema = to_arrow_schema(StructType.fromDDL(_ARCHIVE_FILES_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        task, rows = TaskContext.get(), _rows(batches)
        for file_no, first_chunk in enumerate(rows):
            name = f"part-{task.partitionId():06d}-{file_no:05d}.warc.gz"
            staging_name = f".{name}.{task.taskAttemptId()}"
            with fs.open_output_stream(
                f"{path}/{staging_name}", None, _BATCH_BYTES
            ) as file:
                for num_records, chunk in enumerate(
                    chain([first_chunk], rows), start=1
                ):
                    write_record(file, chunk, rows, level)
                    if (size := file.tell()) >= archive_bytes:
                        break
            yield pa.record_batch(
                [[name], [num_records], [size], [staging_name]], schema=manifest_schema
            )

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            for file in batch.to_pylist():
                if not fs.get_file_info(f"{path}/{file['archive']}").is_file:
                    fs.move(f"{path}/{file['hidden']}", f"{path}/{file['archive']}")
            yield batch

    staged_files = materialise(
        chunks.select(*_WRITE_COLUMNS).mapInArrow(
            write_partition, _ARCHIVE_FILES_SCHEMA
        )
    )
    return materialise(
        staged_files.mapInArrow(commit_files, _ARCHIVE_FILES_SCHEMA)
    ).drop("hidden")


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all plain or gzipped archives in a directory into a DataFrame with ``CHUNK_SCHEMA``.

    Each file is streamed by a single task. A record's ``last`` chunk holds the size and digest of
    its full payload. ``fault`` is null unless that digest differs from the declared one or the file
    is corrupt. A corrupt file yields the records before the corruption, then one row with the error.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                fs, path = FileSystem.from_uri(quote(uri, safe=":/@"))
                with fs.open_input_stream(path, None) as file:
                    for chunks in _batch_chunks(read_chunks(file, chunk_bytes)):
                        yield pa.record_batch(
                            [*zip(*chunks), [uri] * len(chunks)], schema=schema
                        )

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(input_dir).select("path").mapInArrow(read_partition, CHUNK_SCHEMA)
    )


def extract_header(name: str) -> Column:
    """Return the value of the named field in the ``headers`` column, or null if it is missing."""
    return F.nullif(F.regexp_extract("headers", field_pattern(name), 1), F.lit(""))


def summarise_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per ``build_page_chunks`` record read back from an archive.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload. A revisit takes
    them from the response it ``refers_to``. Raises ``ValueError`` if any record has a ``fault``.
    """
    last_chunks = chunks.where("last").select(
        "record_id",
        extract_header("WARC-Page-ID").cast("long").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        extract_header("WARC-Type").alias("record_type"),
        extract_header("WARC-Refers-To").alias("original"),
        F.concat("archive", F.lit(": "), "fault").alias("fault"),
    )
    records, fault = materialise_and_aggregate(last_chunks, F.min("fault"))
    if fault:
        raise ValueError(fault)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id as original", "page_id as refers_to", *columns[1:3]
    )
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "record_type", "original"
    )
    resolved = salted_join(revisits, originals, ["original"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(*columns)


def _build_warc_headers(captured: datetime) -> Column:
    is_revisit = F.isnotnull("refers_to")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("target"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _encode_base32(F.col("sha1"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head").cast("long") + F.length("payload"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def _build_record_id(id_col: str) -> Column:
    """Build a deterministic UUID from the page id (or URL, if it is null) and the content hash."""
    name = F.concat_ws(
        " ", F.coalesce(F.col(id_col).cast("string"), "target"), F.hex("content")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri(url: Column) -> Column:
    for character in "\r\n ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _encode_base32(sha1: Column) -> Column:
    groups = (
        F.conv(F.substring(sha1, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*(F.lpad(group, 8, "0") for group in groups)), *_BASE32_ALPHABETS
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for row_slice in pieces(batch["data"], _BATCH_BYTES):
            yield from map(Chunk, *batch[row_slice].to_pydict().values())


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
    batch, size = [], 0
    for chunk in chunks:
        batch.append(chunk)
        size += sum(
            len(part or "") for part in (chunk.headers, chunk.http_head, chunk.data)
        )
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
