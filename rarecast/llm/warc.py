"""Read and write WARC 1.1 archives with Spark's built-in file sources, which support any storage and are retry-safe.

A records DataFrame has the columns in ``HEADERS``, plus ``http_head`` (the HTTP status line and headers, including the
trailing blank line) and ``payload``. These two are binary, and together they form the record's content block.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    lpad,
    octet_length,
    replace,
    sha1,
    substring,
    substring_index,
    translate,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rarecast.sources import files

# Maps column names to WARC header fields. The last one is an extension field.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "capture_id": "Capture-ID",
}
HTTP_RESPONSE = "application/http; msgtype=response"

BATCH_BYTES = 8 * 2**20

_LINE_END = "\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# The RFC 4648 base32 alphabet and the corresponding base32hex digits.
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

_PARSED_SCHEMA = pa.schema(
    [
        *[(name, pa.string()) for name in HEADERS],
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)


def compute_sha1_digest(content: Column) -> Column:
    return concat(lit("sha1:"), sha1(content))


def normalize_digest(digest: Column) -> Column:
    """Normalize a digest header to the hex format of ``compute_sha1_digest``. Most crawlers write SHA-1 in base32."""
    digits = translate(
        upper(substring_index(digest, ":", -1)), _BASE32_ALPHABET, _BASE32HEX_ALPHABET
    )
    hex_chunks = [
        lpad(conv(substring(digits, start, 8), 32, 16), 10, "0")
        for start in range(1, 33, 8)
    ]
    is_base32 = digest.rlike("(?i)^sha1:[A-Z2-7]{32}$")
    return lower(when(is_base32, concat(lit("sha1:"), *hex_chunks)).otherwise(digest))


def write_records(
    records: DataFrame, path: str, records_per_file: int, compression: str = "gzip"
) -> None:
    """Write WARC archives to the new directory ``path``. ``compression`` must be ``gzip`` or ``none``.

    Null headers are omitted, and line breaks in headers are percent-encoded. Each record is gzipped separately,
    as the standard recommends, so that replay tools can index the archives and seek to a record.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(f"Archives cannot be compressed with {compression}.")
    block = concat("http_head", "payload")
    fields = {
        header: _escape_line_breaks(col(name).cast("string"))
        for name, header in HEADERS.items()
    }
    fields |= {
        "WARC-Block-Digest": compute_sha1_digest(block),
        "Content-Length": octet_length(block).cast("string"),
    }
    header_lines = [
        concat(lit(f"{header}: "), value) for header, value in fields.items()
    ]
    warc_header = concat_ws(_LINE_END, lit("WARC/1.1"), *header_lines, lit(_LINE_END))
    record = concat(warc_header.cast("binary"), block)
    separator = 2 * _LINE_END
    suffix = ".warc"
    if compression == "gzip":
        record = arrow_udf(_gzip_members, "binary")(
            concat(record, lit(separator.encode()))
        )
        separator, suffix = "\0", ".warc.gz"
    writer = records.select(record.cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, "none", lineSep=separator)
    files.rename_parts(records.sparkSession, path, suffix)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped archives in ``path``, up to 2 GB each. A corrupt archive raises an error."""
    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    records_df = archives_df.mapInArrow(
        _parse_archives, from_arrow_schema(_PARSED_SCHEMA)
    )
    return records_df.withColumn("capture_id", col("capture_id").try_cast("bigint"))


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield records delimited by ``Content-Length``, so a payload may contain any bytes, including other records."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should start at {line[:40]!r}")
        fields = _parse_fields(stream)
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("a record is cut off or has no length")
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head, blank_line, payload = (
            block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
        )
        headers = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
        yield headers | {"http_head": http_head + blank_line, "payload": payload}


def _gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte, which the text writer adds back as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero for records of
    16 MiB or more, so an empty member is appended to those first.
    """
    empty_member = zlib.compress(b"", wbits=_GZIP_WBITS)
    members = (
        zlib.compress(record.as_buffer(), wbits=_GZIP_WBITS) for record in records
    )
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                yield from _parse_archive(content.as_py())
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(
                    f"{path} is not a whole WARC archive: {error}"
                ) from error


def _parse_archive(content: bytes) -> Iterator[pa.RecordBatch]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    records, batch_start = [], 0
    for record in parse_records(stream):
        records.append(record)
        if stream.tell() - batch_start >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _PARSED_SCHEMA)
            records, batch_start = [], stream.tell()
    yield pa.RecordBatch.from_pylist(records, _PARSED_SCHEMA)


def _escape_line_breaks(value: Column) -> Column:
    return replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
