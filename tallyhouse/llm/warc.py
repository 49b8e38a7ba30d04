"""Write web pages to dictionary-compressed WARC files and read them back.

Records are compressed individually to allow random access. Small records compress poorly on their
own, so a Zstandard dictionary is trained on a sample of them and embedded in every file.

Tasks build complete archives and pass them to Spark's file writer. Its commit protocol keeps output
from failed or retried tasks out of the folder, on any file system that Spark can write to.
"""

import string
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import warc_format
from tallyhouse.llm.batches import SLICE_BYTES, split_batch
from tallyhouse.llm.rows import join_lookup
from tallyhouse.llm.warc_format import Record, sha1_base32, build_skippable_frame
from tallyhouse.runtime import materialize_and_clean_shuffle, ship_library
from tallyhouse.sources.files import Files

EXTENSION = "warc.zst"
RECORD_SCHEMA = (
    "file string, offset long, length long, record_id string, record_type string, page_id long, "
    "url string, refers_to_record string, payload_digest string, payload binary"
)

# Placeholder for pages with a null URL, since every response requires a target URI.
UNKNOWN_URI = "about:invalid#unknown"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Dictionary training fails with too few samples, so small inputs are repeated to reach this count.
_MIN_SAMPLES = 16
_MAX_CONCURRENT_RENAMES = 16


@dataclass(frozen=True)
class CompressionConfig:
    """Compression and file size settings for WARC archives.

    The dictionary is trained on at most ``sample_records`` records sampled by hash, with payloads
    truncated to ``sample_bytes``. The writer rolls over to a new file on reaching ``file_bytes``.
    """

    level: int = 3
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 2_000
    sample_bytes: int = 16 * 2**10
    file_bytes: int = 32 * 2**20


DEFAULT_COMPRESSION = CompressionConfig()


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: CompressionConfig = DEFAULT_COMPRESSION,
) -> None:
    """Write one WARC record per row to ``folder``, which must not already exist.

    The payload is ``html`` encoded as UTF-8, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written as a
    response and the rest as revisits of it. Null IDs sort lowest, and the greater URL breaks ties.
    Rows with the same ID, URL and payload each produce a copy of the same record.

    Whitespace, control characters and non-ASCII characters in URLs are percent-encoded. Other
    columns are not archived, and empty input produces a folder with no records.
    """
    spark = pages.sparkSession
    ship_library(spark)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = pages.select(
        F.struct(F.col("page_id").cast("long").alias("id"), "url").alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha256", F.sha2("payload", 256))

    duplicates = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    with_originals = join_lookup(
        captures, materialize_and_clean_shuffle(duplicates), "sha256", F.col("page")
    )
    dictionary = _train_dictionary(captures, date, compression)

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(date, **capture)
            for batch in batches
            for rows in split_batch(batch, "payload")
            for capture in rows.to_pylist()
        )
        for archive in _build_archives(records, dictionary, compression):
            yield pa.record_batch({"archive": [archive]})

    archives = with_originals.mapInArrow(build_archives, "archive binary")
    _write_binary_files(archives, folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in ``folder`` into one row per record, using ``RECORD_SCHEMA``.

    ``offset`` and ``length`` locate the record's frame. A revisit has an empty ``payload`` and the
    digest of the original payload. A truncated file or a checksum or digest mismatch fails the job
    with the file path in the error. Each task holds one compressed file in memory at a time.
    """
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                try:
                    for rows in _read_file_rows(path, memoryview(content.as_buffer())):
                        yield pa.RecordBatch.from_pylist(rows, schema)
                except (ValueError, zstandard.ZstdError) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{EXTENSION}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(parse_files, RECORD_SCHEMA)


def index_pages(records: DataFrame) -> DataFrame:
    """Index the responses and revisits from ``read_warc``, resolving each revisit to its response.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, and ``refers_to`` is the
    ``page_id`` of the response that stores it. If that response is missing from ``records``,
    ``payload_bytes`` is null.
    """
    captures = records.where("record_type IN ('response', 'revisit')")
    metadata = materialize_and_clean_shuffle(
        captures.withColumn("size", F.length("payload").cast("long")).drop("payload")
    )
    responses = metadata.where("record_type = 'response'")
    referenced_ids = metadata.selectExpr("refers_to_record AS record_id").distinct()
    originals = responses.join(referenced_ids, "record_id", "semi").selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "size"
    )
    revisits = join_lookup(
        metadata.where("record_type = 'revisit'").drop("size"),
        materialize_and_clean_shuffle(originals.distinct()),
        "refers_to_record",
        F.struct("file", "offset"),
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "size AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "file",
        "offset",
        "length",
    )


def _build_record(
    date: str, page: dict, payload: bytes, sha256: str, original: dict | None = None
) -> bytes:
    is_revisit = original not in (None, page)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page, sha256),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original, sha256),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    block = _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    return warc_format.format_record(fields, block)


def _record_id(date: str, page: dict, sha256: str) -> str:
    """Build a deterministic ID, so a revisit can reference its response without reading it."""
    name = repr((date, page["id"], page["url"], sha256))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return (
        UNKNOWN_URI
        if page["url"] is None
        else quote(page["url"], safe=string.punctuation)
    )


def _train_dictionary(
    captures: DataFrame, date: str, compression: CompressionConfig
) -> bytes:
    sample_size = compression.sample_records
    sample_key = (
        F.shiftrightunsigned(F.xxhash64("page", F.crc32("payload")), 1) / 2.0**63
    )
    # Pre-filter so that each task does not return a full sample's worth of rows.
    candidates = captures.where(
        sample_key <= 2 * sample_size / max(captures.count(), 1)
    )
    prefix = F.substring("payload", 1, compression.sample_bytes)
    sample = (
        candidates.withColumn("draw", sample_key)
        .withColumn("payload", prefix)
        .orderBy("draw")
    )
    rows = sample.take(sample_size) or captures.withColumn("payload", prefix).take(1)
    if not rows:
        return b""
    records = [
        _build_record(date, row.page.asDict(), row.payload, row.sha256) for row in rows
    ]
    records *= -(-_MIN_SAMPLES // len(records))
    dictionary = zstandard.train_dictionary(
        compression.dictionary_bytes, records, k=256, d=8, level=compression.level
    )
    return dictionary.as_bytes()


def _build_archives(
    records: Iterator[bytes], dictionary: bytes, compression: CompressionConfig
) -> Iterator[bytes]:
    """Compress each record as a separate frame and yield the contents of each archive file."""
    compressor = zstandard.ZstdCompressor(
        compression.level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary
    )
    dictionary_frame = build_skippable_frame(
        warc_format.DICTIONARY_MAGIC, compressed_dictionary
    )
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= compression.file_bytes:
            yield dictionary_frame + frames
            frames = bytearray()
    if frames:
        yield dictionary_frame + frames


def _write_binary_files(archives: DataFrame, folder: str) -> None:
    """Write each row's bytes to a separate file.

    The text writer preserves the bytes but always appends a line separator. An empty skippable
    frame is used as the separator, since the format allows one after any record.
    """
    separator = build_skippable_frame(warc_format.SKIPPABLE_MAGICS[0]).decode("ascii")
    rows = archives.select(F.col("archive").cast("string"))
    rows.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep=separator
    )
    files = Files(archives.sparkSession)
    paths = [
        f"{folder}/{name}" for name in files.names_in(folder) if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                lambda path: files.rename(path, path[: -len("txt")] + EXTENSION), paths
            )
        )


def _read_file_rows(path: str, archive: memoryview) -> Iterator[list[dict]]:
    rows, batch_bytes = [], 0
    for offset, length, record in warc_format.read_archive(archive):
        rows.append(
            {"file": path, "offset": offset, "length": length, **_record_to_row(record)}
        )
        batch_bytes += len(record.block)
        if batch_bytes >= SLICE_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    yield rows


def _record_to_row(record: Record) -> dict:
    fields, payload = record.fields, record.payload
    record_type, page_id, url = (
        fields.get(f"warc-{name}") for name in ("type", "page-id", "target-uri")
    )
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = expected_digest if record_type == "revisit" else sha1_base32(payload)
    if algorithm == "sha1" and digest != expected_digest:
        raise ValueError(
            f"The payload of {fields.get('warc-record-id')} has the wrong digest"
        )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "page_id": None if page_id is None else int(page_id),
        "url": None if url == UNKNOWN_URI else url,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }
