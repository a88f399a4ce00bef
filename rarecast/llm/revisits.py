"""Deduplicate large crawl payloads using WARC revisit records, and resolve revisits to their originals.

Only headers are shuffled by payload digest. Originals are selected with map-side partial aggregation, and
duplicates are matched to their original in a join where Spark can split skewed partitions.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    when,
)

from rarecast.functions.shapes import alias_columns
from rarecast.llm import warc
from rarecast.llm.tables import materialise_for_join
from rarecast.runtime import checkpoint, repartition_if_small

MIN_PAYLOAD_BYTES = 1000
ARCHIVE_BYTES = 64 * 2**20

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_BYTES = 512
_REFERENCES = ["profile", "refers_to", "refers_to_url", "refers_to_date"]
_HTML_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to captures.

    Null html becomes an empty payload, and a null url becomes ``about:blank``.
    """
    payload = coalesce("html", lit("")).cast("binary")
    return repartition_if_small(pages.select("page_id", "url", "html")).select(
        *alias_columns(
            record_type="response",
            capture_id=col("page_id").cast("bigint"),
            url=coalesce("url", lit("about:blank")),
            date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            http_head=format_string(_HTML_HEAD, octet_length(payload)).cast("binary"),
            payload=payload,
            content_type=warc.HTTP_RESPONSE,
            **dict.fromkeys(["payload_digest", *_REFERENCES], lit(None).cast("string")),
        )
    )


def write_deduplicated(
    captures: DataFrame,
    path: str,
    min_bytes: int = MIN_PAYLOAD_BYTES,
    compression: str = "gzip",
) -> None:
    """Write one record per capture, with new headers, to archives of about ``ARCHIVE_BYTES`` in a new directory.

    Captures are the responses and revisits returned by ``pages_to_captures`` or ``warc.read_records``. Other record
    types and extra columns are dropped. Among responses with identical payloads of at least ``min_bytes``, the one
    with the largest ``capture_id`` is kept as the original and the rest become revisits. Null ids sort lowest, and
    date and url break ties. Duplicate input rows are written as identical records.

    Existing revisits remain revisits and are updated to reference the response that now holds their payload. If the
    input has no such response, their references are left unchanged.
    """
    with_digest = _with_payload_digest(captures).select(
        struct("capture_id", "date", "url").alias("capture"),
        col("payload_digest").alias("digest"),
        *["record_type", "content_type", "http_head", "payload", *_REFERENCES],
    )
    join_keys = ["capture", "digest", "record_type"]
    is_response = col("record_type") == "response"
    headers = checkpoint(
        with_digest.select(*join_keys, octet_length("payload").alias("n_bytes"))
    )
    is_eligible = ~is_response | (col("n_bytes") >= min_bytes)
    original = F.max(when(is_response, col("capture")))
    is_shared = bool_or(is_eligible) & (count("*") > 1)
    digest_groups = headers.groupBy("digest").agg(
        *alias_columns(original=original, shared=is_shared)
    )
    originals = checkpoint(digest_groups.filter("shared AND original IS NOT NULL"))
    candidates = headers.filter(is_eligible).join(originals, "digest")
    revisits = candidates.filter(
        ~is_response | (col("capture") != col("original"))
    ).select(*join_keys, "original")
    with_original = with_digest.join(
        materialise_for_join(checkpoint(revisits).distinct()), join_keys, "left"
    )
    mean_bytes = _HEADER_BYTES + int(headers.agg(avg("n_bytes")).first()[0] or 0)
    warc.write_records(
        _to_warc_records(with_original, path),
        path,
        max(1, ARCHIVE_BYTES // mean_bytes),
        compression,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, describing the payload it contains or references.

    The columns are ``capture_id``, ``url``, ``record_id``, ``record_type``, ``payload_digest``, ``payload_bytes``,
    and for revisits ``original_capture_id`` and ``original_record_id``. A response's digest is computed from its
    payload. A revisit resolves to the response with the same digest and the largest id; if there is no match, its
    payload size and original ids are null.
    """
    is_response = col("record_type") == "response"
    payload_bytes = octet_length("payload").cast("bigint")
    header_cols = ["capture_id", "url", "record_id", "record_type", "payload_digest"]
    headers = checkpoint(
        _with_payload_digest(records).select(
            *header_cols, payload_bytes.alias("payload_bytes")
        )
    )
    responses = headers.filter(is_response)
    original = F.max(struct("capture_id", "record_id", "payload_bytes")).alias(
        "original"
    )
    originals = checkpoint(responses.groupBy("payload_digest").agg(original))
    revisits = headers.filter(~is_response).join(originals, "payload_digest", "left")
    references = alias_columns(
        original_capture_id=col("original.capture_id"),
        original_record_id=col("original.record_id"),
    )
    resolved = revisits.select(*header_cols, "original.payload_bytes", *references)
    return responses.unionByName(resolved, allowMissingColumns=True)


def _with_payload_digest(records: DataFrame) -> DataFrame:
    """Filter to responses and revisits, computing ``payload_digest`` for responses and normalising it for revisits."""
    record_type = col("record_type")
    declared_digest = warc.normalize_digest(col("payload_digest"))
    digest = when(
        record_type == "response", warc.compute_sha1_digest(col("payload"))
    ).otherwise(declared_digest)
    return records.filter(record_type.isin("response", "revisit")).withColumn(
        "payload_digest", digest
    )


def _to_warc_records(captures: DataFrame, namespace: str) -> DataFrame:
    original = col("original")
    has_original = original.isNotNull()
    original_id = _record_id(namespace, original, lit("response"))
    references = [IDENTICAL_PAYLOAD, original_id, original["url"], original["date"]]
    record_type = when(has_original, "revisit").otherwise(col("record_type"))
    return captures.select(
        "capture.*",
        "http_head",
        "content_type",
        *[
            when(has_original, ref).otherwise(col(name)).alias(name)
            for name, ref in zip(_REFERENCES, references)
        ],
        *alias_columns(
            record_type=record_type,
            record_id=_record_id(namespace, col("capture"), record_type),
            payload_digest=col("digest"),
            payload=when(has_original, lit(b"")).otherwise(col("payload")),
        ),
    )


def _record_id(namespace: str, capture: Column, record_type: Column) -> Column:
    """Build a deterministic, name-based UUID, so revisits and task retries derive the same id for the original."""
    name_hash = md5(
        concat_ws(" ", lit(namespace), to_json(capture), record_type, "digest")
    )
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
