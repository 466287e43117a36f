"""WARC 1.1 archives, compressed with a Zstandard dictionary (the IIPC's `.warc.zst` format).

Each record is compressed as a separate frame to allow random access by offset. Small frames
compress poorly on their own, so a shared dictionary is trained on the records and stored in a
skippable frame at the start of each file.

Tasks write their files through Arrow's file systems: local and shared mounts, S3, GCS or HDFS.
"""

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import accumulate, chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetdeed.operators.joins import skew_join
from fleetdeed.sources.files import Folder
from fleetdeed.sources.scratch import materialize

SUFFIX = ".warc.zst"

# The header format of a skippable frame, and the magic number of the dictionary frame.
_FRAME_HEADER_FORMAT = "<II"
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_FEWEST_SAMPLES = 32
_TRAINING_PIECE_BYTES = 128 << 10
# By default the trainer picks 50-byte segments, which fragment shared boilerplate.
_DICTIONARY_TRAINING_PARAMS = {"k": 2000, "d": 8}
_BATCH_BYTES = 4 << 20
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing archives.

    Attributes:
        revisit_bytes: Minimum payload size for deduplication. Duplicates become revisit records.
        file_bytes: Size at which to roll over to a new file. A reader holds one file in memory.
        sample_records, sample_bytes: Limits on the dictionary training sample. Records of any size
            are eligible. If their payloads exceed the byte limit in total, the largest are
            truncated to their head and tail.
    """

    revisit_bytes: int = 100
    file_bytes: int = 64 << 20
    level: int = 6
    dictionary_bytes: int = 110 << 10
    sample_records: int = 2000
    sample_bytes: int = 16 << 20


def write_archives(
    pages: DataFrame, folder: str, config: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) to a new folder.

    Returns the index, which is written last, to `_index`: each record's `page_id`, `file`, `offset`
    and `length`. Task retries are idempotent. Raises FileExistsError if the folder is not empty,
    to avoid overwriting or mixing with an existing archive.

    Among pages with identical payloads, the smallest page_id gets the response record and the rest
    get revisit records. Null html is an empty payload. A null URL is written as `about:blank`;
    spaces, control and non-ASCII characters in URLs are percent-encoded. Duplicate rows produce
    duplicate records. A page without an id is never the target of a revisit. Other columns are
    ignored, and empty input produces no archive files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.has(".") and target.names():
        raise FileExistsError(f"{folder} isn't empty.")

    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    ).withColumn("size", F.length("payload"))
    metadata = materialize(captures.drop("payload"))
    page = when(col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = materialize(
        metadata.where(col("size") >= config.revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = [
        _serialize_record(capture, date)
        for capture in _sample_captures(captures, metadata, config)
    ]
    writer = _ArchiveWriter(
        target.uri(), _train_dictionary(records, config), date, config
    )

    index = (
        skew_join(captures, originals, ["digest"], "left")
        .sortWithinPartitions("page_id", "digest", "url")
        .mapInArrow(writer.write, from_arrow_schema(_INDEX_SCHEMA))
    )
    index.write.parquet(f"{folder}/_index/records")
    return pages.sparkSession.read.parquet(f"{folder}/_index/records")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder of archives. A corrupt file fails the job.

    The columns are `page_id`, `url`, `record_type`, `record_id`, `refers_to_record` and `payload`,
    which is empty for a revisit.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _parse_records(content.as_buffer()):
                rows.append(record)
                buffered_bytes += len(record["payload"]) + len(record["record_id"])
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(folder, pathGlobFilter=f"*{SUFFIX}")
    return files.select("content").mapInArrow(
        parse_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_inventory(records: DataFrame) -> DataFrame:
    """Summarise the payload of each record, resolving revisits to their response records.

    Returns one row per record: `page_id`, `payload_bytes` and `payload_digest` (SHA-256) computed
    from the stored payload, `record_type`, and the page that a revisit `refers_to`. The resolved
    columns are null for a revisit whose response is missing.
    """
    payload_stats = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("long"))
        .withColumn("payload_digest", sha2("payload", 256))
        .drop("payload")
    )
    is_revisit = col("record_type") == "revisit"
    responses = payload_stats.where(~is_revisit).select(
        col("record_id").alias("holder"),
        col("page_id").alias("holder_page"),
        "payload_bytes",
        "payload_digest",
    )
    response_id = when(is_revisit, col("refers_to_record")).otherwise(col("record_id"))
    references = payload_stats.select(
        "page_id", "record_type", response_id.alias("holder")
    )
    return skew_join(references, responses.distinct(), ["holder"], "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("holder_page")).alias("refers_to"),
    )


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _make_record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['page_id']} {_encode_target_uri(page['url'])} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _serialize_record(capture: dict, date: str) -> bytes:
    """Serialize a capture as a response record, or a revisit if its `original` is another page."""
    payload = capture["payload"]
    digest = capture["digest"]
    original = capture.get("original")
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original and original["page_id"] != capture["page_id"]:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, digest, date)
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    fields["Content-Length"] = len(block)
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _sample_captures(
    captures: DataFrame, metadata: DataFrame, config: ArchiveConfig
) -> list[dict]:
    """Sample training captures by hash. `metadata` lists every capture without its payload."""
    sample_hash = xxhash64("page_id", "digest").alias("draw")
    sample_rows = (
        metadata.select(sample_hash, "size").orderBy("draw").take(config.sample_records)
    )
    if not sample_rows:
        return []
    # Keep the smallest payloads intact and split the remaining byte budget evenly among the rest.
    prefix_sums = accumulate(sorted(row["size"] for row in sample_rows)[:-1], initial=0)
    max_bytes = max(
        (config.sample_bytes - total) // (len(sample_rows) - n)
        for n, total in enumerate(prefix_sums)
    )
    head_and_tail = (
        substring("payload", start, max_bytes // 2) for start in (1, -(max_bytes // 2))
    )
    payload = when(col("size") > max_bytes, concat(*head_and_tail)).otherwise(
        col("payload")
    )
    sampled_captures = captures.where(
        sample_hash <= sample_rows[-1]["draw"]
    ).withColumn("payload", payload)
    return (
        sampled_captures.orderBy(sample_hash, "url")
        .limit(len(sample_rows))
        .toArrow()
        .to_pylist()
    )


def _train_dictionary(records: list[bytes], config: ArchiveConfig) -> bytes:
    """Train a Zstandard dictionary, or return empty bytes if there are no records.

    Small inputs are repeated because the trainer needs a minimum number of samples.
    """
    if not records:
        return b""
    size = _TRAINING_PIECE_BYTES
    chunks = [
        record[i : i + size] for record in records for i in range(0, len(record), size)
    ]
    samples = chunks * -(-_FEWEST_SAMPLES // len(chunks))
    options = _DICTIONARY_TRAINING_PARAMS | {"level": config.level}
    return zstandard.train_dictionary(
        config.dictionary_bytes, samples, **options
    ).as_bytes()


@dataclass(frozen=True)
class _ArchiveWriter:
    """Writes a partition's captures to archive files and yields their index rows."""

    uri: str
    dictionary: bytes
    date: str
    layout: ArchiveConfig

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (row.as_py() for batch in batches for row in batch.to_struct_array())
        partition_id = TaskContext.get().partitionId()
        for file_number, first in enumerate(captures):
            yield self._fill(
                f"part-{partition_id:05d}-{file_number:03d}{SUFFIX}",
                chain([first], captures),
            )

    def _fill(self, name: str, captures: Iterator[dict]) -> pa.RecordBatch:
        """Write captures to a temporary file until it reaches the size limit, then rename it."""
        compressor = zstandard.ZstdCompressor(
            self.layout.level,
            zstandard.ZstdCompressionDict(self.dictionary),
            write_checksum=True,
        )
        filesystem, folder = FileSystem.from_uri(self.uri)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_draft-{uuid4().hex}"
        index = []
        with filesystem.open_output_stream(temp_path) as file:
            file.write(
                struct.pack(
                    _FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(self.dictionary)
                )
            )
            file.write(self.dictionary)
            for capture in captures:
                offset = file.tell()
                length = file.write(
                    compressor.compress(_serialize_record(capture, self.date))
                )
                index.append(
                    dict(
                        zip(
                            _INDEX_SCHEMA.names,
                            (capture["page_id"], name, offset, length),
                        )
                    )
                )
                if offset + length >= self.layout.file_bytes:
                    break
        filesystem.move(temp_path, f"{folder}/{name}")
        return pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)


def _parse_records(content: pa.Buffer) -> Iterator[dict]:
    for frame in _decompress_frames(memoryview(content)):
        record = io.BytesIO(frame)
        fields = _read_header_fields(record)
        block = io.BytesIO(record.read(int(fields["content-length"])))
        if record.read() != b"\r\n\r\n":
            raise ValueError(
                f"Record {fields.get('warc-record-id')} doesn't end with its frame."
            )
        if fields.get("content-type", "").startswith("application/http"):
            _read_header_fields(block)
        page_id = fields.get("warc-page-id")
        yield {
            "page_id": page_id and int(page_id),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to_record": fields.get("warc-refers-to"),
            "payload": block.read(),
        }


def _decompress_frames(content: memoryview) -> Iterator[bytes]:
    """Decompress a file frame by frame, using its embedded dictionary if present."""
    magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, content)
    position, dictionary = 0, None
    if magic == _DICTIONARY_FRAME_MAGIC:
        position = struct.calcsize(_FRAME_HEADER_FORMAT) + size
        dictionary_data = bytes(content[position - size : position])
        if dictionary_data.startswith(zstandard.FRAME_HEADER):
            dictionary_data = zstandard.decompress(dictionary_data)
        dictionary = zstandard.ZstdCompressionDict(dictionary_data)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while position < len(content):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = content[position : position + io.DEFAULT_BUFFER_SIZE]
            if not chunk:
                raise ValueError("The archive is cut off inside a record.")
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        if any(parts):
            yield b"".join(parts)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Skip the start line and parse header fields up to the blank line. Names are lower-cased."""
    stream.readline()
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields
