"""Deduplicating writer and sequential, validating reader for WARC 1.1 archives with one gzip member per record.

Tasks stream the archives directly through PyArrow file systems, so an archive is never fully loaded into memory.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from underwright.errors import DataError
from underwright.llm.tables import skew_safe_left_join, column, steps, string_column
from underwright.sources import files

# Constants defined by the gzip and WARC formats.
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_READ_BYTES = 1 << 13
_INFLATE_BYTES = 1 << 16
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 4 << 20
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def _resolve_path(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize_record(page: Mapping[str, Any], date: str) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    is_revisit = page["first_id"] is not None and page["first_id"] != page["id"]
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = http_head.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(page["first_id"])
        headers["Refers-To-Page-ID"] = page["first_id"]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temporary file, then rename it so that a retried task replaces its archive atomically."""
    pages = (page for batch in batches for page in batch.to_pylist())
    first_page, count = next(pages, None), 0
    if first_page is not None:
        fs, path = _resolve_path(folder)
        task = TaskContext.get()
        temp_path = f"{path}/.attempt-{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for count, page in enumerate(chain([first_page], pages), 1):
                archive.write(
                    zlib.compress(_serialize_record(page, date), level, _GZIP_WINDOW)
                )
        fs.move(temp_path, f"{path}/pages-{task.partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [count]})


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    compression_level: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> int:
    """Write one record per row to a new or empty folder, one archive per task, and return the record count.

    Among rows with identical HTML, the one with the smallest id is stored as a ``response``; the others are ``revisit``
    records that refer to it. The ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers.

    Null HTML becomes an empty payload, and HTML is never truncated. The header for a null id or URL is omitted, and
    null ids sort last. Duplicate rows that tie for the smallest id are all responses. Spaces and control characters in
    a URL are percent-encoded. Other columns are ignored, and empty input writes no archive.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise DataError(
            f"{folder} is not empty; archives are only written to a new or empty folder"
        )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive,
        folder=files.make_folder(spark, folder),
        date=date,
        level=compression_level,
    )
    rows = pages.select(
        column(id_column).cast("long").alias("id"),
        string_column(url_column).alias("url"),
        F.coalesce(string_column(html_column), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    with steps(spark) as store:
        digest_stats = rows.groupBy("digest").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
        duplicates = store(digest_stats.where("copies > 1").drop("copies"))
        partition_counts = skew_safe_left_join(
            rows, duplicates, duplicates.count(), "digest", ["id", "url"]
        ).mapInArrow(write_partition, "records bigint")
        count = partition_counts.agg(F.sum("records")).first()[0] or 0
    files.write_text(spark, f"{folder}/_SUCCESS", "")
    return count


def _decompress_member(archive: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the gzip member at the current offset, then seek to the next member."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or archive.read(_READ_BYTES)
        if not compressed:
            raise DataError("truncated gzip member")
        try:
            yield decompressor.decompress(compressed, _INFLATE_BYTES)
        except zlib.error as error:
            raise DataError("corrupt gzip member") from error
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers after the first line, keyed by lowercase name. Duplicate names keep the last value."""
    lines = _HEADER_CONTINUATION.sub(" ", head.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _read_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Read a record's headers and content block. Decompression stops once the declared length is exceeded."""
    content = bytearray()
    while (header_end := content.find(_BLANK_LINE)) < 0:
        chunk = next(chunks, None)
        if chunk is None or len(content) > _MAX_HEADER_BYTES:
            raise DataError("no WARC header")
        content += chunk
    headers = _parse_headers(content[:header_end])
    if not content.startswith(b"WARC/") or not re.fullmatch(
        r"[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise DataError("no WARC header")
    start = header_end + len(_BLANK_LINE)
    stop = start + int(headers["content-length"])
    for chunk in chunks:
        content += chunk
        if len(content) > stop + len(_BLANK_LINE):
            break
    if content[stop:] != _BLANK_LINE:
        raise DataError("content length does not frame the record")
    return headers, bytes(memoryview(content)[start:stop])


def _has_digest_mismatch(declared_digest: str | None, content: bytes) -> bool:
    """Return whether an ``algorithm:value`` digest (Base32 or hex) differs from the content's digest.

    A missing digest or unknown algorithm is not treated as a mismatch.
    """
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value != actual.hex() and value.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _validate_and_parse_record(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    http_head, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    declared_digest = headers.get("warc-payload-digest")
    error = None
    if headers.get("warc-type") == "revisit":
        digest = declared_digest and declared_digest.partition(":")[2]
    else:
        digest = _sha1(payload)
        if declared_digest != f"sha1:{digest}" and _has_digest_mismatch(
            declared_digest, payload
        ):
            error = "payload digest differs"
    if _has_digest_mismatch(headers.get("warc-block-digest"), block):
        error = "block digest differs"
    return {
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": list(headers.items()),
        "http_headers": list(_parse_headers(http_head).items()),
        "payload": payload,
        "payload_digest": digest,
        "error": error,
    }


def _seek_next_member(archive: BinaryIO, position: int) -> None:
    """Seek to the next gzip magic number at or after ``position``, or to EOF if there is none."""
    while True:
        archive.seek(position)
        chunk = archive.read(_READ_BYTES)
        if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
            archive.seek(position + magic_offset)
            return
        if len(chunk) < _READ_BYTES:
            return
        position += len(chunk) - len(_GZIP_MAGIC) + 1


def _records(archive: BinaryIO) -> Iterator[dict[str, Any]]:
    size = archive.seek(0, io.SEEK_END)
    is_resyncing = False
    archive.seek(0)
    while (offset := archive.tell()) < size:
        try:
            record, is_resyncing = (
                _validate_and_parse_record(*_read_record(_decompress_member(archive))),
                False,
            )
        except DataError as error:
            _seek_next_member(archive, offset + 1)
            if is_resyncing:
                continue
            record, is_resyncing = {"error": str(error)}, True
        yield {"offset": offset, **record}


def _read_archives(
    batches: Iterable[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = _resolve_path(uri)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
            for record in _records(archive):
                if strict and record["error"]:
                    raise DataError(
                        f"{uri} at byte {record['offset']}: {record['error']}"
                    )
                rows.append({"archive": uri, **record})
                buffered_bytes += len(record.get("payload", b"")) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str, *, strict: bool = False) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path``, one row per record. Each file is streamed by a single task.

    The columns are ``archive``, the gzip member's ``offset``, ``record_type``, ``url``, the maps ``headers`` and
    ``http_headers``, the raw ``payload`` as transferred, ``payload_digest`` (its Base32 SHA-1, or the declared digest
    for a revisit record) and ``error``.

    A record with a block or payload digest mismatch is returned with an error. A byte range that cannot be decompressed
    or parsed produces one row with only its location and an error, and reading resumes at the next valid record. With
    ``strict``, either case fails the job instead. An empty file or folder produces no rows.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")
    return listing.mapInArrow(
        partial(_read_archives, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )
