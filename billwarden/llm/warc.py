"""Read and write web archives (WARC 1.1) as chunks, so that no record has to fit in memory.

A chunk is a row with the columns below. The reader and writer share them, so archives can be
filtered and rewritten without reassembling any payload.

``record_id``, ``chunk_number``, ``is_last``
    The record that the chunk belongs to, and its zero-based position in that record.
``warc_head``, ``http_head``
    The record's WARC headers, and its HTTP headers if it has any. Both are repeated on every chunk.
``data``
    The chunk's slice of the payload, as archived. An empty payload is one empty chunk.

Executors open the files with PyArrow, so any file system that PyArrow supports can be used.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    greatest,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from billwarden.llm.batches import Batches, split_batches_by_text_size
from billwarden.scaling.joins import salted_lookup
from billwarden.scaling.partitions import get_shuffle_partitions
from billwarden.services.shipping import register_pickle_by_value
from billwarden.sources.storage import (
    escape_glob,
    make_folder,
    materialize_with_stats,
    qualify_path,
)
from billwarden.sources.task_files import resolve_filesystem
from billwarden.sources.versions import publish

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 20

_MAX_HEAD_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_READ_CHUNKS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "error": pa.string(),
    }
)


class _Chunk(NamedTuple):
    record_id: str
    chunk_number: int
    is_last: bool
    warc_head: str
    http_head: bytes
    data: bytes


def header(name: str) -> Column:
    """Return the first value of a WARC header (case-insensitive), or null if it is missing."""
    value = regexp_extract("warc_head", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row to the ordered chunks of one WARC record.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the highest id
    becomes the response record, and the others become revisit records without a payload. A null id
    sorts lowest, null HTML is treated as empty, and a null URL becomes ``about:blank``. Exact
    duplicate rows produce duplicate records. Other columns are ignored. The id is stored in the
    ``Page-Id`` header.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        _sanitize_uri("url").alias("uri"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    ).withColumn(
        "record_id", _build_record_id(concat_ws(" ", "page_id", "uri", "content"))
    )
    latest = F.max(struct("page_id", "record_id", "uri"))
    originals = materialize_with_stats(
        captures.where(F.length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(latest.alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-Id": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(stored_payload),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    records = salted_lookup(captures, originals, ["content"]).select(
        "record_id",
        concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n")).alias("warc_head"),
        http_head.cast("binary").alias("http_head"),
        stored_payload.alias("payload"),
    )
    last_chunk = greatest(ceil(F.length("payload") / chunk_bytes) - 1, lit(0))
    chunk_number = col("chunk_number")
    data = substring(
        "payload", (chunk_number * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    return (
        records.withColumn("chunk_number", explode(sequence(lit(0), last_chunk)))
        .withColumns({"is_last": chunk_number == last_chunk, "data": data})
        .select(*_Chunk._fields)
    )


def write_archives(
    chunks: DataFrame, folder: str, in_order: bool = False, level: int = 3
) -> DataFrame:
    """Write chunks to a new version in ``folder`` and return a ``(path, records, bytes)`` manifest.

    Each task streams one ``.warc.gz`` with a gzip member per record, validating every record's
    length and digest as it writes. A file is renamed to its final name only once it is complete,
    so task retries do not duplicate records. Empty input produces no archives.

    Chunks are first repartitioned by record, deduplicated and sorted. Set ``in_order`` to skip
    this for chunks that come directly from ``build_page_chunks`` or ``read_chunks``.
    """
    spark, chunks = chunks.sparkSession, chunks.select(*_Chunk._fields)
    if not in_order:
        chunk_key = ["record_id", "chunk_number"]
        chunks = (
            chunks.repartition("record_id")
            .dropDuplicates(chunk_key)
            .sortWithinPartitions(chunk_key)
        )
    manifest_schema = from_arrow_schema(_FILES_SCHEMA)

    def write_version(version_path: str) -> None:
        make_folder(spark, version_path)
        manifest = chunks.mapInArrow(
            partial(_write_file, folder=version_path, level=level), manifest_schema
        )
        manifest.write.parquet(f"{version_path}/manifest")

    version_path = publish(spark, qualify_path(spark, folder), write_version)
    return spark.read.schema(manifest_schema).parquet(
        escape_glob(f"{version_path}/manifest")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``folder``."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(escape_glob(folder), "binaryFile").select("path")


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the archive at each ``path`` as chunks, preserving the ``path`` column.

    ``bytes_so_far`` and ``digest_so_far`` are the cumulative length and hex SHA-1 of the payload,
    including the current chunk. A record's last chunk has an ``error`` if the payload does not
    match the declared digest. A truncated or corrupt file ends with a row in which only ``path``
    and ``error`` are set.
    """
    paths = files.select("path").dropna().repartition(get_shuffle_partitions(files))
    read_partition = partial(_read_files, chunk_bytes=chunk_bytes)
    return paths.mapInArrow(read_partition, from_arrow_schema(_READ_CHUNKS_SCHEMA))


def resolve_page_records(chunks: DataFrame) -> DataFrame:
    """Summarize the output of ``read_chunks`` as one row per record, with revisits resolved.

    ``payload_bytes`` and ``payload_digest`` are computed from the archived payload. A revisit takes
    them from the page that it ``refers_to``, and they are null if that page is missing.
    """
    records = materialize_with_stats(
        chunks.where("is_last OR error IS NOT NULL").select(
            header("Page-Id").try_cast("bigint").alias("page_id"),
            "record_id",
            header("WARC-Type").alias("record_type"),
            header("WARC-Refers-To").alias("original_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
            "error",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    ).dropDuplicates(["original_id"])
    revisits = salted_lookup(
        records.where(is_revisit).drop(*payload_cols), originals, ["original_id"]
    )
    resolved = revisits.unionByName(non_revisits, allowMissingColumns=True)
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "record_id", "error"
    )


def _sanitize_uri(url_col: str) -> Column:
    """Percent-encode whitespace in a URL to prevent header truncation or injection."""
    uri = coalesce(url_col, lit("about:blank"))
    for character in "\r\n\t ":
        uri = replace(uri, lit(character), lit(quote(character)))
    return uri


def _build_record_id(name: Column) -> Column:
    """Build a name-based UUID, so that record ids are stable across task retries."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _get_header_field(warc_head: str, name: str) -> str:
    match = re.search(rf"\n{name}:([^\r\n]*)", warc_head, re.IGNORECASE)
    return match[1].strip() if match else ""


def _has_digest_mismatch(warc_head: str, digest: bytes) -> bool:
    """Return whether a non-revisit record declares a payload SHA-1 that differs from ``digest``."""
    algorithm, _, declared = (
        _get_header_field(warc_head, "WARC-Payload-Digest").lower().partition(":")
    )
    if (
        algorithm != "sha1"
        or declared == digest.hex()
        or _get_header_field(warc_head, "WARC-Type") == "revisit"
    ):
        return False
    return declared != base64.b32encode(digest).decode().lower()


def _write_file(batches: Batches, folder: str, level: int) -> Batches:
    chunks = (
        _Chunk(*row)
        for batch in split_batches_by_text_size(batches, "data")
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    file_system, fs_path = resolve_filesystem(folder)
    temp_path = f"{fs_path}/_{uuid.uuid4().hex}.open"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, None, buffer_size=CHUNK_BYTES
    ) as file:
        for start_chunk in chain([first_chunk], chunks):
            compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
            for data in _serialize_record(start_chunk, chunks):
                file.write(compressor.compress(data))
            file.write(compressor.flush())
            record_count += 1
        size = file.tell()
    file_system.move(temp_path, f"{fs_path}/{file_name}")
    yield pa.record_batch(
        [[f"{folder}/{file_name}"], [record_count], [size]], _FILES_SCHEMA
    )


def _serialize_record(
    first_chunk: _Chunk, remaining_chunks: Iterator[_Chunk]
) -> Iterator[bytes]:
    """Yield the bytes of one record, consuming ``remaining_chunks`` through its last chunk."""
    http_head = first_chunk.http_head or b""
    yield first_chunk.warc_head.encode() + http_head
    digest = hashlib.sha1(usedforsecurity=False)
    size = len(http_head)
    for chunk_number, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk.record_id, chunk.chunk_number) != (
            first_chunk.record_id,
            chunk_number,
        ):
            raise ValueError(
                f"chunk {chunk_number} of {first_chunk.record_id} is missing or out of order"
            )
        yield (data := chunk.data or b"")
        digest.update(data)
        size += len(data)
        if chunk.is_last:
            break
    declared_size = int(_get_header_field(first_chunk.warc_head, "Content-Length"))
    if size != declared_size or _has_digest_mismatch(
        first_chunk.warc_head, digest.digest()
    ):
        raise ValueError(
            f"the chunks of {first_chunk.record_id} do not add up to its length and digest"
        )
    yield _RECORD_END


def _read_files(batches: Batches, chunk_bytes: int) -> Batches:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _read_file(path, chunk_bytes):
            rows.append(row | {"path": path})
            buffered_bytes += sum(
                len(row.get(name, "")) for name in ("data", "warc_head", "http_head")
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _READ_CHUNKS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _READ_CHUNKS_SCHEMA)


def _read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of one archive.

    Corrupt data is reported as an error row. Storage errors propagate so that Spark retries.
    """
    file_system, fs_path = resolve_filesystem(path)
    with file_system.open_input_stream(fs_path, None) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if path.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            while line := stream.readline(_MAX_HEAD_BYTES):
                if line.strip():
                    yield from _read_record(stream, line, chunk_bytes)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            yield {"error": str(exc)}


def _read_record(
    stream: BinaryIO, first_line: bytes, chunk_bytes: int
) -> Iterator[dict]:
    warc_head = (first_line + _read_headers(stream, _MAX_HEAD_BYTES)).decode(
        errors="replace"
    )
    length = _get_header_field(warc_head, "Content-Length")
    if not (
        warc_head.startswith("WARC/")
        and warc_head.endswith(("\n\r\n", "\n\n"))
        and length.isdigit()
    ):
        raise ValueError("expected the header of a WARC record")
    is_http = (
        _get_header_field(warc_head, "Content-Type")
        .lower()
        .startswith("application/http")
    )
    http_head = (
        _read_headers(stream, min(int(length), _MAX_HEAD_BYTES)) if is_http else b""
    )
    record_id = _get_header_field(warc_head, "WARC-Record-ID")
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    payload_size = int(length) - len(http_head)
    for chunk_number in count():
        data = stream.read(read_size := min(chunk_bytes, payload_size - bytes_read))
        if len(data) < read_size:
            raise EOFError(f"the file ends inside {record_id}")
        digest.update(data)
        bytes_read += read_size
        is_corrupt = bytes_read == payload_size and _has_digest_mismatch(
            warc_head, digest.digest()
        )
        yield {
            "record_id": record_id,
            "chunk_number": chunk_number,
            "is_last": bytes_read == payload_size,
            "warc_head": warc_head,
            "http_head": http_head,
            "data": data,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
            "error": "the payload does not match its digest" if is_corrupt else None,
        }
        if bytes_read == payload_size:
            return


def _read_headers(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines through the terminating blank line, up to ``max_bytes``."""
    headers = bytearray()
    while line := stream.readline(max_bytes - len(headers)):
        headers += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(headers)
