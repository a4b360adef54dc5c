"""The pages and archives in this file are made up for the tests, some damaged on purpose."""

import gzip
import hashlib
import tracemalloc
import zlib
from base64 import b32encode
from datetime import UTC, datetime

import pytest

from driftset.llm import queries, warc
from tests.llm.corpora import LONG_TEXT, read_rows, with_conflicting_columns
from tests.support import read_file_tree, collect_sorted, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
WARC_LIKE_HTML = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
EDGE_CASE_PAGES = [
    (1, "http://a.invalid/", WARC_LIKE_HTML),
    (9, "http://a.invalid/x y\r\nWARC-Type: revisit", WARC_LIKE_HTML),
    (None, None, WARC_LIKE_HTML),
    (2, "", None),
    (3, "http://é.invalid/", ""),
    (4, "http://b.invalid/", LONG_TEXT),
    (4, "http://b.invalid/", LONG_TEXT),
]


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), digest(payload)


def written(
    spark, folder, pages, chunk_bytes=warc.CHUNK_BYTES, archive_bytes=1 << 30, **options
):
    records = warc.build_page_records(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, pages)), **options
    )
    return warc.write_archives(
        warc.chunk_records(records, chunk_bytes), folder, archive_bytes
    )


def test_archived_pages_query_round_trips_all_pages(spark, data_dir):
    pages = read_rows(data_dir / "sf0.01", "pages")
    max_id_by_html = {
        page["html"]: page["page_id"]
        for page in sorted(pages, key=lambda p: p["page_id"])
    }
    index = queries.archived_pages(spark, str(data_dir / "sf0.01"))
    assert collect_sorted(
        index, *SUMMARY_COLUMNS[:3], "coalesce(refers_to, page_id)", "intact"
    ) == sorted(
        (
            page["page_id"],
            *payload_length_and_digest(page["html"]),
            max_id_by_html[page["html"]],
            True,
        )
        for page in pages
    )


@pytest.mark.parametrize(
    ("least", "empty"), [(0, ("revisit", 3)), (1, ("response", None))]
)
def test_duplicate_payloads_become_revisits_of_max_page_id(spark, folder, least, empty):
    manifest = written(
        spark, folder, EDGE_CASE_PAGES, 1_000, 500, revisit_from_bytes=least
    )
    index = warc.index_records(warc.read_chunks(manifest, folder, 777))
    assert collect_sorted(index.filter("intact"), *SUMMARY_COLUMNS) == [
        (None, *payload_length_and_digest(WARC_LIKE_HTML), "revisit", 9),
        (1, *payload_length_and_digest(WARC_LIKE_HTML), "revisit", 9),
        (2, *payload_length_and_digest(""), *empty),
        (3, *payload_length_and_digest(""), "response", None),
        *[(4, *payload_length_and_digest(LONG_TEXT), "response", None)] * 2,
        (9, *payload_length_and_digest(WARC_LIKE_HTML), "response", None),
    ]
    sizes = {name: len(content) for name, content in read_file_tree(folder).items()}
    assert dict(collect_sorted(manifest, "archive", "bytes")) == sizes


def test_chunks_have_running_digest_and_round_trip(spark, folder, own_folder):
    chunks = warc.read_chunks(
        written(spark, folder, EDGE_CASE_PAGES[:2], chunk_bytes=5), folder, 8
    )
    payload = WARC_LIKE_HTML.encode()
    columns = ("chunk_no", "data", "digest_so_far", "is_last")
    assert collect_sorted(chunks.filter("page_id = 9"), *columns) == [
        (
            n,
            payload[offset : offset + 8],
            digest(payload[: offset + 8]),
            offset + 8 >= len(payload),
        )
        for n, offset in enumerate(range(0, len(payload), 8))
    ]
    rewritten_chunks = warc.read_chunks(
        warc.write_archives(chunks, own_folder), own_folder, 8
    )
    assert collect_sorted(rewritten_chunks) == collect_sorted(chunks)


def test_record_is_single_gzip_member_in_standard_warc_format(spark, folder):
    captured_at = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
    written(spark, folder, [(1, "http://a.invalid/", "<p>")], captured_at=captured_at)
    decompressor = zlib.decompressobj(wbits=31)
    header, block = decompressor.decompress(*read_file_tree(folder).values()).split(
        b"\r\n\r\n", 1
    )
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert decompressor.eof and version == "WARC/1.1"
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n<p>\r\n\r\n"
    )
    assert int(fields["Content-Length"]) == len(block) - 4
    assert fields["WARC-Date"] == "2025-03-04T05:06:07Z"
    assert fields["WARC-Payload-Digest"] == f"sha1:{digest(b'<p>')}"


def make_external_record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <a>\r\nContent-Type:\r\n"
    header += f" application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_reads_uncompressed_external_archive_and_rejects_truncated_archive(
    spark, folder
):
    content = make_external_record("request", b"GET /") + make_external_record(
        "response", b"HTTP/1.0\n\nbody"
    )
    folder.write("plain.warc", content)
    folder.write("cut.warc.gz", gzip.compress(content[:-6]))
    uncompressed, truncated = (
        table(spark, "archive string", [(n,)]) for n in ("plain.warc", "cut.warc.gz")
    )
    assert collect_sorted(
        warc.read_chunks(uncompressed, folder), "record_id", "data"
    ) == [("<a>", b"body")]
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        warc.read_chunks(truncated, folder).collect()


@pytest.mark.parametrize(
    ("lost", "message"), [(1, "out of order"), (2, "not its declared")]
)
def test_record_with_missing_chunk_is_not_written(spark, folder, lost, message):
    chunks = warc.chunk_records(
        warc.build_page_records(table(spark, PAGES_SCHEMA, [(1, "u", "abc")])), 1
    )
    with pytest.raises(Exception, match=message):
        warc.write_archives(chunks.filter(f"chunk_no != {lost}"), folder)
    assert list(folder.entries()) == []


def test_large_payload_is_streamed_with_bounded_memory(folder):
    num_chunks, data = 200, bytes(warc.CHUNK_BYTES)
    record = ("<a>", "response", 1, "u", "2025", None, num_chunks * len(data), None)
    chunks = ((*record, n, n == num_chunks - 1, data) for n in range(num_chunks))
    tracemalloc.start()
    ((name, *_),) = warc._write_archive_partition(folder, 1 << 30, chunks)
    size = max(
        row[-2]
        for row in warc._read_archive_partition(folder, warc.CHUNK_BYTES, [(name,)])
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == num_chunks * len(data) and peak < 10 * len(data)


def test_heavily_duplicated_payload_is_stored_once(spark, folder):
    pages = [(i, "u", str(i) if i % 3 else "same") for i in range(6_000)]
    index = warc.index_records(warc.read_chunks(written(spark, folder, pages), folder))
    expected = [(i, None if i % 3 or i == 5_997 else 5_997) for i in range(6_000)]
    assert collect_sorted(index, "page_id", "refers_to") == expected


def test_empty_input_writes_no_archives(spark, folder):
    assert (
        warc.index_records(
            warc.read_chunks(written(spark, folder, []), folder)
        ).collect()
        == []
    )
    assert not folder.exists()
