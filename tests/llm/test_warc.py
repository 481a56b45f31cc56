"""Archives follow the format and read back exactly. The pages and the damage here are made up for the tests."""

import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from siftwood.llm.warc import DICTIONARY_MAGIC, read_warc, write_warc
from tests.comparing import collect_tuples
from tests.llm.corpora import generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_TEMPLATE = f"<html><nav>{generate_text(0, 150)}</nav><p>{{}}</p></html>"
PAGES = [
    (i, f"http://example.com/{i}", HTML_TEMPLATE.format(generate_text(i % 150, 20)))
    for i in range(200)
]
PAGES += [
    (300, None, None),
    (301, "", ""),
    (302, "http://example.com/é \r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n"),
]
PAGES += [(303, "u", "x" * 3_000_000), (None, "u", "no id")]
PAGES += [(304, "u", "twice"), (304, "u", "twice"), (0, "u", "other")]


def generate_expected_records(pages, min_revisit_bytes=0):
    payloads = [
        (page_id, (html or "").encode())
        for page_id, _, html in pages
        if page_id is not None
    ]
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads)
        if len(payload) >= min_revisit_bytes
    }
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        canonical_id = canonical_ids.get(payload, page_id)
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        yield page_id, len(payload), digest, *record_fields


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_page_round_trip_is_lossless(spark, table, limits, tmp_path, min_revisit_bytes):
    archive_dir = f"{tmp_path}/an archive"
    write_warc(
        table(PAGES, PAGE_SCHEMA),
        archive_dir,
        min_revisit_bytes,
        file_bytes=30_000,
        dictionary_bytes=20_000,
    )
    df = read_warc(spark, archive_dir)
    actual = collect_tuples(
        df.select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "payload",
        )
    )
    assert sorted(actual) == sorted(generate_expected_records(PAGES, min_revisit_bytes))


def test_records_support_random_access_with_embedded_dictionary(table, tmp_path):
    index = write_warc(table(PAGES[:200], PAGE_SCHEMA), f"{tmp_path}/out").collect()
    size_without_dictionary, record_ids = 0, {}
    for entry in index:
        content = Path(tmp_path, "out", entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            content[8 : 8 + size], zstandard.DICT_TYPE_FULLDICT
        )
        frame = content[entry.offset : entry.offset + entry.length]
        assert (
            magic == DICTIONARY_MAGIC
            and zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and len(block) == int(fields["Content-Length"]) + 4
            and block.endswith(b"\r\n\r\n")
        )
        record_ids[entry.page_id] = fields["WARC-Record-ID"], fields.get(
            "WARC-Refers-To"
        )
        size_without_dictionary += len(zstandard.compress(record))
    assert (
        record_ids[7][1] == record_ids[157][0] and len(set(record_ids.values())) == 200
    )
    assert sum(entry.length for entry in index) < size_without_dictionary / 2


def test_handles_empty_table_and_single_page(spark, table, tmp_path):
    assert (
        write_warc(table([], PAGE_SCHEMA), f"{tmp_path}/none").count()
        == read_warc(spark, f"{tmp_path}/none").count()
        == 0
    )
    write_warc(table([(1, None, None)], PAGE_SCHEMA), f"{tmp_path}/one")
    assert collect_tuples(
        read_warc(spark, f"{tmp_path}/one").select("page_id", "url", "payload")
    ) == [(1, "urn:page:1", b"")]
    with pytest.raises(FileExistsError):
        write_warc(table([], PAGE_SCHEMA), f"{tmp_path}/one")


def test_skips_orphaned_files_and_raises_on_truncation(spark, table, tmp_path):
    write_warc(table(PAGES[:20], PAGE_SCHEMA), f"{tmp_path}/out")
    archive = next(Path(tmp_path, "out").glob("*.warc.zst"))
    archive.with_name("abandoned.warc.zst").write_bytes(archive.read_bytes())
    assert read_warc(spark, f"{tmp_path}/out").count() == 20
    archive.write_bytes(archive.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside"):
        read_warc(spark, f"{tmp_path}/out").collect()
