import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import isnotnull, substring_index, xxhash64

from billwarden.llm import warc
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import START, assert_rows_equal, records, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
LONG_HTML = "<p>é😀\r\n\r\nWARC/1.1\r\n" + generate_text(1, 3000)


def sha1(html: str | None) -> str:
    return hashlib.sha1((html or "").encode()).hexdigest()


def build_external_record(
    record_number: int, block: bytes, digest_input: bytes
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(digest_input).digest()).decode()
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_number}>\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_with_revisit_records(spark, as_if_large, tmp_path):
    at_limit = "é" * 500
    below_limit = "x" * 999
    large_html = "0123456789" * 300_000
    htmls = [
        LONG_HTML,
        LONG_HTML,
        LONG_HTML,
        at_limit,
        at_limit,
        below_limit,
        below_limit,
        None,
        "",
        large_html,
    ]
    pages = [(i, f"http://a.example/{i}", html) for i, html in enumerate(htmls)]
    pages += [
        (None, None, LONG_HTML),
        (20, "http://a.example/ x\r\nPage-Id: 5", "p"),
        *pages[0:3:2],
    ]
    chunks_df = warc.build_page_chunks(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA)), START
    )
    files_df = warc.write_archives(chunks_df, str(tmp_path / "a b%"), in_order=True)
    records_df = warc.resolve_page_records(warc.read_chunks(files_df)).drop("record_id")
    revisit_targets = {0: 2, 1: 2, None: 2, 3: 4}
    record_types = dict.fromkeys(revisit_targets, "revisit")
    assert_rows_equal(
        records_df,
        [
            (
                i,
                len((html or "").encode()),
                sha1(html),
                record_types.get(i, "response"),
                revisit_targets.get(i),
                None,
            )
            for i, _, html in pages
        ],
    )


def test_unordered_chunks_produce_valid_archive_with_running_digests(spark, tmp_path):
    pages_df = table(spark, [(1, "http://a.example/", LONG_HTML)], PAGE_SCHEMA)
    chunks_df = warc.build_page_chunks(pages_df, START, chunk_bytes=700)
    unordered_df = chunks_df.union(chunks_df).orderBy(xxhash64("chunk_number"))
    [(path, record_count, file_size)] = rows(
        warc.write_archives(unordered_df, str(tmp_path))
    )
    archive_bytes = Path(path.removeprefix("file:")).read_bytes()
    payload = LONG_HTML.encode()
    header, _, block = gzip.decompress(archive_bytes).partition(b"\r\n\r\n")
    assert (record_count, file_size) == (1, len(archive_bytes)) and header.startswith(
        b"WARC/1.1\r\nWARC-Type: response"
    )
    assert b"\r\nWARC-Date: 2023-06-01T00:00:00Z\r\n" in header
    assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(payload + b"\r\n\r\n")

    chunk_rows = records(
        warc.read_chunks(warc.list_archives(spark, str(tmp_path)), chunk_bytes=512)
    )
    assert b"".join(chunk["data"] for chunk in chunk_rows) == payload
    assert [chunk["is_last"] for chunk in chunk_rows] == [False] * (
        len(chunk_rows) - 1
    ) + [True]
    for i, chunk in enumerate(chunk_rows):
        prefix = payload[: 512 * (i + 1)]
        assert (chunk["chunk_number"], chunk["bytes_so_far"]) == (i, len(prefix))
        assert chunk["digest_so_far"] == hashlib.sha1(prefix).hexdigest()


@pytest.mark.parametrize("lost", ["chunk_number = 3", "is_last"])
def test_missing_chunk_raises_and_writes_no_archive(spark, tmp_path, lost):
    chunks_df = warc.build_page_chunks(
        table(spark, [(1, "u", LONG_HTML)], PAGE_SCHEMA), START, chunk_bytes=700
    )
    with pytest.raises(PythonException, match="chunk"):
        warc.write_archives(chunks_df.where(f"NOT ({lost})"), str(tmp_path))
    assert not list(tmp_path.rglob("*.warc.gz"))


def test_corrupt_records_are_reported_without_affecting_valid_records(spark, tmp_path):
    # These synthetic archives are intentionally corrupted.
    valid = build_external_record(1, b"hello", b"hello")
    bad_digest = build_external_record(2, b"jello", b"hello")
    (tmp_path / "plain.warc").write_bytes(valid + bad_digest + valid[:-7])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid) + gzip.compress(valid)[:40]
    )
    (tmp_path / "other.warc").write_bytes(b"no archive at all\n")
    chunks_df = warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    file_name = substring_index("path", "/", -1)
    assert_rows_equal(
        chunks_df.select(
            file_name, warc.header("WARC-Type"), "data", isnotnull("error")
        ),
        [
            ("plain.warc", "resource", b"hello", False),
            ("plain.warc", "resource", b"jello", True),
            ("plain.warc", None, None, True),
            ("cut.warc.gz", "resource", b"hello", False),
            ("cut.warc.gz", None, None, True),
            ("other.warc", None, None, True),
        ],
    )


def test_archives_can_be_filtered_and_rewritten_in_chunks(spark, tmp_path):
    included = build_external_record(1, LONG_HTML.encode(), LONG_HTML.encode())
    excluded = build_external_record(2, b"", b"")
    (tmp_path / "old.warc").write_bytes(excluded + included + excluded)
    chunks_df = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=100
    )
    filtered_df = chunks_df.where("record_id = '<urn:x:1>'")
    [(path, _, _)] = rows(
        warc.write_archives(filtered_df, f"{tmp_path}/new", in_order=True)
    )
    assert gzip.decompress(Path(path.removeprefix("file:")).read_bytes()) == included


def test_empty_table_writes_no_files(spark, tmp_path):
    files_df = warc.write_archives(
        warc.build_page_chunks(table(spark, [], PAGE_SCHEMA), START), str(tmp_path)
    )
    assert (
        rows(files_df)
        == rows(warc.resolve_page_records(warc.read_chunks(files_df)))
        == []
    )
