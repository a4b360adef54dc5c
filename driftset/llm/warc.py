"""Read and write web archives (WARC 1.1, ISO 28500) as DataFrames of payload chunks.

A record is one or more rows keyed by ``record_id`` and ``chunk_no``, each holding at most
``chunk_bytes`` of its payload. The writer streams these rows into gzip members, and the reader
streams members back into rows with a running SHA-1 of the payload. Neither buffers a whole
record, so a payload may exceed executor memory or Spark's size limit for a single value.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import secrets
import zlib
from base64 import b32encode
from collections import namedtuple
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from driftset.llm.steps import map_rows, materialize, text_bytes
from driftset.operators.joins import join_salted, broadcast_if_small
from driftset.runtime import repartition_if_small, task_count
from driftset.sources.folders import Folder

CHUNK_BYTES = 1 << 20

# Record-level columns, repeated on every chunk. ``payload_bytes`` and ``payload_digest`` are the
# declared values; for a revisit record they describe the omitted payload.
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "refers_to_record string, payload_bytes long, payload_digest string"
)
_RECORD_COLUMNS = [field.split()[0] for field in _RECORD_SCHEMA.split(", ")]
_CHUNK_SCHEMA = (
    f"{_RECORD_SCHEMA}, chunk_no long, is_last boolean, data binary, "
    "bytes_so_far long, digest_so_far string"
)
_Chunk = namedtuple("_Chunk", [*_RECORD_COLUMNS, "chunk_no", "is_last", "data"])

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to standard Base32, mapping every 10 hex digits to 8 Base32 digits."""
    segments = (
        conv(substring(sha1_hex, start, 10), 16, 32) for start in (1, 11, 21, 31)
    )
    digits = concat(*(lpad(segment, 8, "0") for segment in segments))
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def build_page_records(
    pages: DataFrame, revisit_from_bytes: int = 0, captured_at: datetime | None = None
) -> DataFrame:
    """Build a WARC record with a ``payload`` from each row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the highest
    id becomes the response record and the rest become revisit records. Null html becomes an empty
    payload, a null url becomes ``about:blank``, and a null id sorts lowest. Record ids are derived
    from the content, so duplicate rows produce duplicate records. Other columns are ignored.
    """
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    content_hash = md5(to_json(struct("page_id", "url", "sha256")))
    uuid = regexp_replace(
        content_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    records = (
        repartition_if_small(pages.select("page_id", "url", "html"))
        .select(
            col("page_id").cast("long"),
            coalesce("url", lit("about:blank")).alias("url"),
            text_bytes("html").alias("payload"),
        )
        # Deduplicate on SHA-256: archives declare SHA-1, but it is vulnerable to collision attacks.
        .withColumn("sha256", sha2("payload", 256))
        .withColumn("payload_bytes", octet_length("payload").cast("long"))
        .withColumn("record_id", concat(lit("<urn:uuid:"), uuid, lit(">")))
    )
    originals = (
        records.filter(col("payload_bytes") >= revisit_from_bytes)
        .groupBy("sha256")
        .agg(
            F.count("*").alias("count"),
            F.max(struct("page_id", "record_id"))["record_id"].alias("original"),
        )
    )
    originals = broadcast_if_small(originals.filter("count > 1"))
    records = join_salted(
        records, originals, ["sha256"], "left", "record_id", counts=originals
    )
    is_revisit = col("original") != col("record_id")
    return (
        records.withColumn("sha1", sha1("payload"))
        .withColumns(
            {
                "record_type": when(is_revisit, "revisit").otherwise("response"),
                "refers_to_record": when(is_revisit, col("original")),
                "captured_at": lit(capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")),
                "payload_digest": _hex_to_base32(col("sha1")),
                "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
            }
        )
        .select(*_RECORD_COLUMNS, "payload")
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each ``payload`` into one or more rows of ``chunk_no``, ``is_last`` and ``data``."""
    last_index = f"greatest(length(payload) - 1, 0) div {chunk_bytes}"
    chunk_sql = f"substring(payload, int(n * {chunk_bytes} + 1), {chunk_bytes})"
    return records.selectExpr(
        *_RECORD_COLUMNS,
        f"inline(transform(sequence(0L, {last_index}), "
        f"n -> struct(n as chunk_no, n = {last_index} as is_last, {chunk_sql} as data)))",
    )


def write_archives(
    chunks: DataFrame, folder: Folder, archive_bytes: int = 1 << 30
) -> DataFrame:
    """Stream chunks into ``.warc.gz`` files, with one gzip member per record.

    A record's chunks must be contiguous within one partition, as produced by :func:`chunk_records`
    and :func:`read_chunks`. The job fails if a record's chunks are out of order or do not match its
    declared length and digest. Empty input writes no files.

    Returns:
        A manifest of ``archive`` (file name), ``records`` and ``bytes``. Use it instead of a
        directory listing: a failed task may leave complete orphan files that its retry duplicates.
    """
    write_partition = partial(_write_archive_partition, folder, archive_bytes)
    manifest_schema = "archive string, records long, bytes long"
    return materialize(
        map_rows(chunks.select(*_Chunk._fields), write_partition, manifest_schema)
    )


def read_chunks(
    manifest: DataFrame, folder: Folder, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream the response and revisit records of each ``archive``, gzipped or not, into chunks.

    Each chunk has the record columns plus ``chunk_no``, ``is_last``, ``data``, and the cumulative
    payload size and digest in ``bytes_so_far`` and ``digest_so_far``. The job fails if a file is
    truncated or is not a valid WARC file.
    """
    archives = manifest.select("archive").repartition(task_count(manifest.sparkSession))
    return map_rows(
        archives, partial(_read_archive_partition, folder, chunk_bytes), _CHUNK_SCHEMA
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, resolving each revisit against the response it references.

    Returns:
        ``page_id``, ``payload_bytes`` and ``payload_digest`` (both computed from the stored
        payload), ``record_type``, ``refers_to`` (a page id), ``url``, ``record_id`` and ``intact``
        (whether the computed digest matches the declared one). If a revisit's response is missing
        from the input, the columns derived from it are null.
    """
    records = materialize(chunks.filter("is_last").drop("data"))
    records = records.withColumnsRenamed({"payload_digest": "declared"})
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id as refers_to_record",
        "page_id as refers_to",
        "bytes_so_far",
        "digest_so_far",
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "bytes_so_far", "digest_so_far"
    )
    revisits = join_salted(
        revisits, originals.distinct(), ["refers_to_record"], spread_by="record_id"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "bytes_so_far as payload_bytes",
        "digest_so_far as payload_digest",
        "record_type",
        "refers_to",
        "url",
        "record_id",
        "digest_so_far = declared as intact",
    )


def _build_record_headers(chunk: _Chunk) -> bytes:
    """Serialize the WARC and HTTP headers that precede a payload."""
    is_revisit = chunk.record_type == "revisit"
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {chunk.payload_bytes}\r\n\r\n"
    )
    warc_fields = {
        "WARC-Type": chunk.record_type,
        "WARC-Record-ID": chunk.record_id,
        "WARC-Date": chunk.captured_at,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), chunk.url
        ),
        "WARC-Payload-Digest": chunk.payload_digest and f"sha1:{chunk.payload_digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": chunk.refers_to_record,
        "X-Page-ID": chunk.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else chunk.payload_bytes),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in warc_fields.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def _write_record(
    first_chunk: _Chunk, remaining_chunks: Iterator[_Chunk], file: BinaryIO
) -> None:
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    digest = hashlib.sha1()
    size = 0
    file.write(compressor.compress(_build_record_headers(first_chunk)))
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk.record_id, chunk.chunk_no) != (first_chunk.record_id, chunk_no):
            raise ValueError(f"the chunks of {first_chunk.record_id} are out of order")
        digest.update(chunk.data)
        size += len(chunk.data)
        file.write(compressor.compress(chunk.data))
        if chunk.is_last:
            break
    digest_matches = first_chunk.payload_digest in (
        None,
        b32encode(digest.digest()).decode(),
    )
    if first_chunk.record_type == "response" and not (
        digest_matches and size == first_chunk.payload_bytes
    ):
        raise ValueError(
            f"the chunks of {first_chunk.record_id} are not its declared payload"
        )
    file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _write_archive_partition(
    folder: Folder, archive_bytes: int, rows: Iterable[tuple]
) -> Iterator[tuple]:
    chunks = map(_Chunk._make, rows)
    for first_archive_chunk in chunks:
        name = f"{secrets.token_hex(16)}.warc.gz"
        n_records = 0
        with folder.creating(name) as raw, io.BufferedWriter(raw, CHUNK_BYTES) as file:
            for first_record_chunk in chain([first_archive_chunk], chunks):
                _write_record(first_record_chunk, chunks, file)
                n_records, size = n_records + 1, file.tell()
                if size >= archive_bytes:
                    break
        yield name, n_records, size


def _read_header(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to a blank line; return them by lowercase name, with the byte count."""
    lines, bytes_read = [], 0
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        if lines and line[0] in b" \t":
            lines[-1] = lines[-1].rstrip() + b" " + line.lstrip()
        else:
            lines.append(line)
    if bytes_read >= _MAX_HEADER_BYTES:
        raise ValueError("a header does not end")
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}, bytes_read


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise EOFError("a record is cut off")
    return data


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        warc_fields, _ = _read_header(stream, _MAX_HEADER_BYTES)
        record_type = warc_fields.get("warc-type")
        body_bytes = int(warc_fields.get("content-length", ""))
        if record_type not in ("response", "revisit"):
            for remaining in range(body_bytes, 0, -chunk_bytes):
                _read_exactly(stream, min(remaining, chunk_bytes))
            continue
        has_http = warc_fields.get("content-type", "").startswith("application/http")
        http_fields, http_header_bytes = _read_header(
            stream, body_bytes if has_http else 0
        )
        body_bytes -= http_header_bytes
        declared_length = http_fields.get("content-length", "")
        algorithm, _, declared_digest = warc_fields.get(
            "warc-payload-digest", ""
        ).partition(":")
        record = (
            warc_fields.get("warc-record-id"),
            record_type,
            int(warc_fields["x-page-id"]) if "x-page-id" in warc_fields else None,
            warc_fields.get("warc-target-uri", ""),
            warc_fields.get("warc-date"),
            warc_fields.get("warc-refers-to"),
            (
                int(declared_length)
                if record_type == "revisit" and declared_length.isdecimal()
                else body_bytes
            ),
            declared_digest if algorithm.lower() == "sha1" else None,
        )
        digest, bytes_read = hashlib.sha1(), 0
        for chunk_no in count():
            data = _read_exactly(stream, min(body_bytes - bytes_read, chunk_bytes))
            digest.update(data)
            bytes_read += len(data)
            yield *record, chunk_no, bytes_read == body_bytes, data, bytes_read, b32encode(
                digest.digest()
            ).decode()
            if bytes_read == body_bytes:
                break


def _read_archive_partition(
    folder: Folder, chunk_bytes: int, names: Iterable[tuple]
) -> Iterator[tuple]:
    for (name,) in names:
        with folder.open(name) as raw, io.BufferedReader(raw, CHUNK_BYTES) as file:
            is_gzipped = file.peek(2)[:2] == b"\x1f\x8b"
            try:
                yield from _read_records(
                    gzip.open(file) if is_gzipped else file, chunk_bytes
                )
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{name} is damaged: {error}") from error
