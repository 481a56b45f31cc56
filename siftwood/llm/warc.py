"""Read and write WARC archives with one Zstandard frame per record and a shared compression dictionary.

Individual pages are too small to compress well, and compressing them together prevents random access.
A dictionary trained on the records allows both. It is stored in a skippable frame at the start of each
``.warc.zst`` file, as specified in the IIPC's "Zstandard Compression for WARC Files".
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    sha1,
    sha2,
    substring,
    substring_index,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from siftwood.llm.frames import broadcast_if_small, salted_lookup, settle, utf8
from siftwood.operators.frames import spread
from siftwood.sources.files import Location
from siftwood.sources.workspace import ScratchScope, write_table

DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A skippable frame starts with its magic number and its size.
_FRAME_HEADER = "<II"
_INDEX_FOLDER = "index"
_INDEX_SCHEMA = (
    "page_id long, record_type string, file string, offset long, length long"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string,"
    " refers_to long, file string, offset long, length long"
)
# Characters exempt from percent-encoding, in addition to letters and digits.
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_SAMPLE_BYTES = 32 << 10
_ROWS_PER_BATCH = 500


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 110 << 10,
    dictionary_records: int = 1_000,
    level: int = 3,
    file_bytes: int = 32 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one WARC 1.1 record per page to a new directory shared by all executors, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID
    becomes a response record and the others become revisit records that refer to it. The dictionary is
    trained on a random sample of at most ``dictionary_records`` records. The index is stored alongside
    the archives and has ``page_id``, ``record_type``, ``file``, ``offset`` and ``length``. Files become
    visible only when complete and are named by content hash, so task retries create no duplicates.

    Null payloads are written as empty, and long payloads are not truncated. A missing URL is replaced
    by a URN of the ID, and invalid URI characters are percent-encoded. Rows with a null ID are dropped.
    Duplicate rows each get a record of the same type. Other columns are ignored. Empty input produces
    an empty index.
    """
    spark = pages.sparkSession
    if Location(spark, output_dir).exists():
        raise FileExistsError(output_dir)
    df = pages.select(
        col(id_col).cast("long").alias("page_id"),
        col(url_col).cast("string").alias("url"),
        utf8(payload_col).alias("payload"),
    ).where(col("page_id").isNotNull())
    df = df.withColumn("size", F.length("payload").cast("long"))
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with ScratchScope(spark):
        dictionary = _train_dictionary(df, date, dictionary_records, dictionary_bytes)
        writer = _ArchiveWriter(
            Location(spark, output_dir).uri(), dictionary, date, level, file_bytes
        )
        index = _plan_records(df, min_revisit_bytes).mapInArrow(
            writer.write, _INDEX_SCHEMA
        )
        return write_table(index, f"{output_dir}/{_INDEX_FOLDER}")


def read_warc(
    spark: SparkSession, input_dir: str, with_payload: bool = True
) -> DataFrame:
    """Read response and revisit records from a directory of ``.warc.zst`` files, one file per task at a time.

    Response payloads are verified against their digests, and corruption raises an error. A revisit has
    a null ``payload``, the size and digest of the original payload, and the original page's ID in
    ``refers_to``. If the directory has an index, unlisted files are skipped as output of abandoned
    task attempts.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_batches(batches):
        for name, content in (
            pair for batch in batches for pair in zip(batch["file"], batch["content"])
        ):
            records = _parse_archive(
                name.as_py(), memoryview(content.as_buffer()), with_payload
            )
            while chunk := list(islice(records, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(input_dir)
    )
    files = files.select(substring_index("path", "/", -1).alias("file"), "content")
    if (index_path := Location(spark, input_dir) / _INDEX_FOLDER).exists():
        indexed_files = settle(
            spark.read.schema(_INDEX_SCHEMA)
            .parquet(index_path.path)
            .select("file")
            .distinct()
        )
        files = files.join(broadcast_if_small(indexed_files), "file", "left_semi")
    return files.mapInArrow(parse_batches, _RECORD_SCHEMA)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return responses with payloads and revisits that reference them, grouping by digest rather than payload."""
    content_hash = unhex(sha2("payload", 256))
    digests = pages.where(col("size") >= min_revisit_bytes).withColumn(
        "identity", content_hash
    )
    digests = settle(digests.withColumn("sha1", unhex(sha1("payload"))).drop("payload"))
    original = F.max(F.struct("page_id", "url")).alias("original")
    groups = digests.groupBy("identity").agg(original, F.count("*").alias("n"))
    matched = salted_lookup(
        digests, groups.where("n > 1").drop("n"), "identity", "page_id"
    )
    revisits = settle(matched.where(col("page_id") != col("original.page_id")))
    revisit_keys = broadcast_if_small(
        revisits.select(col("page_id").alias("skipped_id"), "identity")
    )
    # Use a non-equi predicate so the digest is recomputed only for pages with a matching ID.
    is_revisit = (col("page_id") == col("skipped_id")) & col("identity").between(
        content_hash, content_hash
    )
    responses = spread(pages).join(revisit_keys, is_revisit, "left_anti")
    return responses.unionByName(revisits.drop("identity"), allowMissingColumns=True)


def _train_dictionary(
    pages: DataFrame, date: str, max_records: int, dictionary_bytes: int
) -> bytes:
    n_buckets = max(1, pages.count() // max_records)
    sample_df = pages.where(pmod(xxhash64("page_id"), lit(n_buckets)) == 0)
    sample_df = sample_df.withColumn("payload", substring("payload", 1, _SAMPLE_BYTES))
    samples = [
        _serialise_record(row, date)
        for row in sample_df.orderBy(F.hash("page_id"))
        .limit(max_records)
        .toArrow()
        .to_pylist()
    ]
    if not samples:
        return b""
    # Dictionary training fails with too few samples, so repeat them until there are at least 32.
    return zstandard.train_dictionary(
        dictionary_bytes, samples * -(-32 // len(samples)), k=1024, d=8
    ).as_bytes()


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    dictionary: bytes
    date: str
    level: int
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compress = zstandard.ZstdCompressor(
            self.level, dictionary, write_checksum=True
        ).compress
        dictionary_frame = (
            struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(self.dictionary))
            + self.dictionary
        )
        content = bytearray(dictionary_frame)
        entries = []
        file_counter = count()
        for page in _iter_rows(batches):
            frame = compress(_serialise_record(page, self.date))
            entries.append(
                (
                    page["page_id"],
                    "revisit" if page["original"] else "response",
                    len(content),
                    len(frame),
                )
            )
            content += frame
            if len(content) >= self.file_bytes:
                yield self._publish(next(file_counter), content, entries)
                content, entries = bytearray(dictionary_frame), []
        if entries:
            yield self._publish(next(file_counter), content, entries)

    def _publish(
        self, file_number: int, content: bytearray, entries: list[tuple]
    ) -> pa.RecordBatch:
        filesystem, root = fs.FileSystem.from_uri(self.folder)
        name = f"{TaskContext.get().partitionId():05}-{file_number:03}-{hashlib.sha256(content).hexdigest()[:16]}.warc.zst"
        staging_path = f"{root}/.staged-{uuid.uuid4().hex}"
        filesystem.create_dir(root)
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(staging_path, f"{root}/{name}")
        ids, record_types, offsets, lengths = map(list, zip(*entries))
        return pa.record_batch(
            {
                "page_id": ids,
                "record_type": record_types,
                "file": [name] * len(ids),
                "offset": offsets,
                "length": lengths,
            }
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _serialise_record(page: dict, date: str) -> bytes:
    original = page.get("original")
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["size"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_base32(page['sha1'] if original else hashlib.sha1(page['payload']).digest())}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, date)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = date
        fields["Refers-To-Page-ID"] = original["page_id"]
    else:
        block += page["payload"]
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _target_uri(page: dict) -> str:
    return (
        quote(page["url"], _URI_SAFE_CHARACTERS)
        if page["url"]
        else f"urn:page:{page['page_id']}"
    )


def _record_id(page: dict, date: str) -> str:
    name = f"{_target_uri(page)} {date} {page['page_id']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _iter_frames(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, length and decompressed bytes of each frame after the dictionary."""
    magic, size = struct.unpack_from(_FRAME_HEADER, content)
    position, dictionary = 0, None
    if magic == DICTIONARY_MAGIC:
        position = struct.calcsize(_FRAME_HEADER) + size
        dict_data = bytes(content[position - size : position])
        is_compressed = dict_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_data) if is_compressed else dict_data
        )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while position < len(content):
        decoder = decompressor.decompressobj()
        start = position
        decoded_chunks = []
        while not decoder.eof:
            if not len(chunk := content[position : position + 8192]):
                raise ValueError(f"The archive ends inside the record at byte {start}")
            decoded_chunks.append(decoder.decompress(chunk))
            position += len(chunk)
        position -= len(decoder.unused_data)
        yield start, position - start, b"".join(decoded_chunks)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_archive(
    name: str, content: memoryview, with_payload: bool
) -> Iterator[dict]:
    for offset, length, record in _iter_frames(content):
        warc_headers, body = _split_header(record)
        if (record_type := warc_headers.get("warc-type")) not in (
            "response",
            "revisit",
        ):
            continue
        http_headers, payload = _split_header(
            body[: int(warc_headers["content-length"])]
        )
        expected_digest = warc_headers.get("warc-payload-digest", "").partition(
            "sha1:"
        )[2]
        digest = (
            _base32(hashlib.sha1(payload).digest())
            if record_type == "response"
            else expected_digest
        )
        if expected_digest and digest != expected_digest:
            raise ValueError(
                f"The payload at byte {offset} of {name} does not match its digest"
            )
        yield {
            "page_id": _parse_optional_int(warc_headers.get("page-id")),
            "url": warc_headers["warc-target-uri"],
            "record_type": record_type,
            "payload": payload if with_payload and record_type == "response" else None,
            "payload_bytes": (
                len(payload)
                if record_type == "response"
                else _parse_optional_int(http_headers.get("content-length"))
            ),
            "payload_digest": digest,
            "refers_to": _parse_optional_int(warc_headers.get("refers-to-page-id")),
            "file": name,
            "offset": offset,
            "length": length,
        }


def _parse_optional_int(value: str | None) -> int | None:
    return int(value) if value else None
