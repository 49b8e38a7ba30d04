import base64
import hashlib
import struct
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
import zstandard

from tallyhouse.llm import queries, warc, warc_format
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

# Synthetic page bodies; one of them mimics a WARC record boundary.
BODIES = [
    *EDGE_CASE_TEXTS,
    *(
        f"<html><body><p>{generate_text(seed, 200)}</p></body></html>"
        for seed in range(40)
    ),
    *["<p>the same on every page</p>"] * 30,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    "one",
    generate_text(99, 300_000),
]
PAGES = [
    (page_id, f"https://example.org/{page_id}", body)
    for page_id, body in enumerate(BODIES)
]


def build_expected_index(pages, min_revisit_bytes=0):
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    for page_id, payload in sorted(payloads.items()):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            len(payload) >= min_revisit_bytes and max_id_by_payload[payload] != page_id
        )
        type_and_ref = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_ref


def read_index_rows(spark, warc_dir):
    index_df = warc.index_pages(warc.read_warc(spark, str(warc_dir)))
    return list(map(tuple, index_df.select(*COLUMNS).orderBy("page_id").collect()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc") / "crawl"
    pages_df = add_conflicting_columns(table(spark, PAGES, SCHEMA))
    warc.write_warc(
        pages_df, str(warc_dir), compression=warc.CompressionConfig(file_bytes=4000)
    )
    return warc_dir


def test_round_trip_preserves_pages(spark, folder):
    assert read_index_rows(spark, folder) == list(build_expected_index(PAGES))
    for row in warc.read_warc(spark, str(folder)).collect():
        _, url, html = PAGES[row.page_id]
        assert row.url == url
        assert row.payload == (
            (html or "").encode() if row.record_type == "response" else b""
        )


def test_each_record_decompresses_independently_with_file_dictionary(spark, folder):
    records = warc.read_warc(spark, str(folder)).collect()
    assert len({row.file for row in records}) > 3
    for row in records:
        content = Path(urlparse(row.file).path).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert row.file.endswith(".warc.zst") and magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[row.offset : row.offset + row.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        if len(record) < 2000:
            assert len(frame) < len(zstandard.compress(record))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    warc.write_warc(
        table(spark, PAGES, SCHEMA), str(tmp_path / "crawl"), min_revisit_bytes=4
    )
    assert read_index_rows(spark, tmp_path / "crawl") == list(
        build_expected_index(PAGES, 4)
    )


def test_handles_null_ids_unsafe_urls_and_duplicate_rows(spark, tmp_path):
    pages = [(None, None, "x"), (1, "a", "x"), (1, "b", "x"), (1, "b", "x")]
    pages.append((2, "é \r\nX: y", None))
    warc.write_warc(table(spark, pages, SCHEMA), str(tmp_path / "crawl"))
    index_df = warc.index_pages(warc.read_warc(spark, str(tmp_path / "crawl")))
    assert Counter(
        map(tuple, index_df.select("page_id", "url", "refers_to").collect())
    ) == {
        (None, None, 1): 1,
        (1, "a", 1): 1,
        (1, "b", None): 2,
        (2, "%C3%A9%20%0D%0AX:%20y", None): 1,
    }


@pytest.mark.parametrize("pages", [[], [(1, "", None)]])
def test_handles_crawls_too_small_for_dictionary_training(spark, tmp_path, pages):
    warc.write_warc(table(spark, pages, SCHEMA), str(tmp_path / "crawl"))
    assert read_index_rows(spark, tmp_path / "crawl") == list(
        build_expected_index(pages)
    )


def test_write_fails_if_output_path_exists(spark, folder):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        warc.write_warc(table(spark, PAGES[:1], SCHEMA), str(folder))


def test_corrupt_archive_error_includes_file_name(spark, folder, tmp_path):
    # The archive is corrupted on purpose.
    content = max(map(Path.read_bytes, folder.glob("*.warc.zst")), key=len)
    for length in (5, 100, len(content) - 20):
        with pytest.raises(ValueError, match="ends within a frame"):
            list(warc_format.read_archive(memoryview(content[:length])))
    (tmp_path / "bad.warc.zst").write_bytes(content[:-50] + b"\0\0\0\0" + content[-46:])
    with pytest.raises(Exception, match="bad.warc.zst is damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_archived_pages_query_indexes_every_page(spark, small_dir):
    pages = queries.read(spark, small_dir, "pages").collect()
    assert sorted(
        map(tuple, queries.archived_pages(spark, small_dir).collect())
    ) == list(build_expected_index(pages))
