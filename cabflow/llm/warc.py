"""Read and write web pages as WARC 1.1 archives, with one gzip member per record.

Tasks read and write files directly through PyArrow file systems. Each task attempt uses unique
file names, and only files that Spark commits to the manifest belong to the archive, so failed or
retried tasks do not affect the result.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cabflow.llm.documents import text_or_empty
from cabflow.operators.sizing import join_lookup
from cabflow.sources.filesystem import Folder, materialize

# Record metadata. Size and digest describe the full payload, even for revisit records.
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_MANIFEST_SCHEMA = pa.schema({"file": pa.string(), "records": pa.int64()})
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_READ_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or a payload does not match its digest."""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    revisit_bytes: int = 1000,
    target_file_bytes: int = 1 << 30,
    max_records_per_file: int = 100_000,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id
    is stored as a response record and the rest as revisit records that refer to it. Null ids sort
    lowest, and ties are broken by URL and capture time. Duplicate rows produce identical records.

    Null ``html`` defaults to an empty payload, a null URL to ``about:blank``, and a missing time
    to the Unix epoch. Invalid URL characters are percent-encoded. Payloads are never truncated,
    other columns are ignored, and empty input produces an archive with no files.
    """
    seconds = F.lit(None) if captured_at is None else F.unix_seconds(captured_at)
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce(seconds, F.lit(0)).alias("seconds"),
    )
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    originals = (
        captures.where(F.length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = join_lookup(
        captures, materialize(originals), ["digest"], "left", ["capture"]
    )
    target = Folder(pages.sparkSession, folder)
    uri = (target / "warc").create().uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        members = (_encode_gzip_member(**row) for row in iter_rows(batches))
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            bytes_written = 0
            with fs.open_output_stream(
                f"{path}/{name}", None, _BUFFER_BYTES
            ) as archive:
                for record_count, member in enumerate(
                    chain([first_member], members), 1
                ):
                    bytes_written += archive.write(member)
                    if (
                        bytes_written >= target_file_bytes
                        or record_count >= max_records_per_file
                    ):
                        break
            yield pa.record_batch([[name], [record_count]], schema=_MANIFEST_SCHEMA)

    manifest = records.mapInArrow(write_files, from_arrow_schema(_MANIFEST_SCHEMA))
    manifest.write.parquet((target / "manifest").path)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive file's ``uri`` and ``records`` count, about one file per partition."""
    source = Folder(spark, folder)
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        (source / "manifest").path
    )
    uri = F.concat_ws("/", F.lit((source / "warc").uri()), "file")
    repartitioned = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return repartitioned.select(uri.alias("uri"), "records")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as ``CAPTURE_SCHEMA`` columns plus ``payload`` (null for revisits)."""
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in iter_rows(batches):
            for records in batched(read_records(file["uri"]), 256):
                yield pa.RecordBatch.from_pylist(records, schema)

    return list_archive_files(spark, folder).mapInArrow(
        read_files, from_arrow_schema(schema)
    )


def read_records(uri: str) -> Iterator[dict]:
    """Stream the records of one archive file, verifying payloads against their digests."""
    fs, path = FileSystem.from_uri(uri)
    name, offset = path.rpartition("/")[2], 0
    with fs.open_input_stream(path, None, _BUFFER_BYTES) as archive:
        for length, record in _iter_gzip_members(archive):
            yield _parse_record(record) | {
                "file": name,
                "offset": offset,
                "length": length,
            }
            offset += length


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).to_pylist()


def _capture_identity(capture: dict, digest: str) -> tuple[str, str, str, int | None]:
    """Return the record id, target URI, date and page id that identify a capture."""
    target_uri = quote(capture["url"], safe=string.punctuation)
    date = (
        f"{(datetime(1970, 1, 1) + timedelta(seconds=capture['seconds'])).isoformat()}Z"
    )
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{target_uri} {date} {digest} {capture['page_id']}"
    )
    return f"<{record_id.urn}>", target_uri, date, capture["page_id"]


def _encode_gzip_member(
    capture: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    """Serialize a response or revisit record as one gzip member."""
    id_headers = ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "Page-ID")
    fields = {
        "WARC-Type": "response",
        **dict(zip(id_headers, _capture_identity(capture, digest))),
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers)
    if original in (None, capture):
        block += payload
    else:
        ref_headers = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= zip(
            (*ref_headers, "Refers-To-Page-ID"), _capture_identity(original, digest)
        )
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
    fields |= {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE, 3, _GZIP_WBITS
    )


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    buffer = b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := archive.read(_READ_BYTES)):
                raise CorruptArchiveError("the archive ends inside a record")
            length += len(chunk)
            parts.append(decompressor.decompress(chunk))
        buffer = decompressor.unused_data
        yield length - len(buffer), b"".join(parts)


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).digest() != digest:
        raise CorruptArchiveError(
            f"{fields['WARC-Record-ID']} does not match its digest"
        )
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest.hex(),
        "payload": None if is_revisit else payload,
    }
