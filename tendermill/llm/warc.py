"""Write web pages to WARC archives with payload deduplication, and read the archives back."""

import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    replace,
    sha2,
    struct,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tendermill.functions.ordering import ascending_key
from tendermill.llm.parts import write_parts
from tendermill.llm.rows import text_or_empty
from tendermill.llm.urls import url_key
from tendermill.llm.warc_records import Record, decode_records, encode_record
from tendermill.operators.joins import lookup_join
from tendermill.sources.files import get_filesystem
from tendermill.sources.folders import Location, materialize, materialized

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
# Characters that RFC 3986 allows in a URI, besides letters, digits and "-._~".
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_RECORDS_PER_BATCH = 256
_CAPTURES_PER_BATCH = 10_000

_CAPTURE_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
    }
)


def _with_capture_metadata(pages_df: DataFrame, fetched_at: Column | None) -> DataFrame:
    """Return each page's ``payload``, ``digest`` and a ``capture`` struct that sorts by page id, time and URL."""
    micros = lit(0) if fetched_at is None else coalesce(unix_micros(fetched_at), lit(0))
    utc_timestamp = timestamp_add(
        "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    normalized_df = pages_df.select(
        col("page_id").cast("long").alias("page_id"),
        concat(
            replace(utc_timestamp.cast("string"), lit(" "), lit("T")), lit("Z")
        ).alias("date"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    capture = ascending_key("page_id", "date", "url")
    return normalized_df.select(
        capture.alias("capture"), sha2("payload", 256).alias("digest"), "payload"
    )


def _record_id(capture: dict, digest: str) -> str:
    """Build a deterministic record id that is stable across retries and that revisits can derive without a lookup."""
    key = repr((capture["page_id"], capture["date"], capture["url"], digest))
    return f"<urn:sha256:{sha256(key.encode()).hexdigest()}>"


def _target_uri(capture: dict) -> str:
    return quote(capture["url"] or PLACEHOLDER_URL, safe=_URI_PUNCTUATION)


def _encode_page(page: dict, compression_level: int) -> bytes:
    capture = page["capture"]
    original = page["original"]
    digest = page["digest"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    return encode_record(
        headers,
        f"{http_headers}\r\n\r\n".encode() + (b"" if original else page["payload"]),
        compression_level,
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 100,
    max_archive_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each archive's ``path`` and ``size``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the others become revisit records, which store no payload. Null ids sort last, and ties are
    broken by time, then URL. ``fetched_at`` is the capture time and defaults to the Unix epoch when missing.

    Null HTML is written as an empty payload, and long HTML is not truncated. A null or empty URL is written as
    ``about:blank``, and characters not allowed in a URI are percent-encoded. Duplicate rows produce duplicate
    records. Other columns are ignored, and empty input writes no archives.
    """
    uri = Location(pages_df.sparkSession, output_dir).uri
    captures_df = _with_capture_metadata(pages_df, fetched_at)
    by_digest = captures_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals_df = by_digest.agg(
        F.min("capture").alias("original"), count("*").alias("copies")
    ).where("copies > 1")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (None, _encode_page(page, compression_level))
            for batch in batches
            for offset in range(0, len(batch), _RECORDS_PER_BATCH)
            for page in batch.slice(offset, _RECORDS_PER_BATCH).to_pylist()
        )
        for part in write_parts(records, uri, ".warc.gz", max_archive_bytes):
            yield pa.record_batch({"path": [part.path], "size": [part.size]})

    with materialized(originals_df.drop("copies"), "originals") as originals_df:
        captures_df = lookup_join(captures_df, originals_df, ["digest"]).withColumn(
            "original", nullif("original", "capture")
        )
        return materialize(
            captures_df.mapInArrow(write_partition, "path string, size long"),
            "archives",
        )


def _record_to_capture(archive_path: str, record: Record) -> dict:
    headers = record.headers
    payload = record.payload if headers["warc-type"] == "response" else None
    declared_digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    page_id = headers.get("warc-page-id", "")
    return {
        "archive": archive_path,
        "offset": record.offset,
        "length": record.length,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(page_id) if page_id.removeprefix("-").isdigit() else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": (
            declared_digest if payload is None else sha256(payload).hexdigest()
        ),
        "refers_to_record": headers.get("warc-refers-to"),
    }


def _scan_archives(archives_df: DataFrame, uri: str) -> DataFrame:
    def iter_captures(path: str) -> Iterator[dict]:
        with get_filesystem(uri).open_input_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            try:
                for record in decode_records(stream):
                    if record.headers.get("warc-type") in ("response", "revisit"):
                        yield _record_to_capture(path, record)
            except (ValueError, zlib.error) as error:
                raise ValueError(f"archive {path} is damaged: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            capture
            for batch in batches
            for path in batch["path"].to_pylist()
            for capture in iter_captures(path)
        )
        while chunk := list(islice(captures, _CAPTURES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _CAPTURE_SCHEMA)

    paths_df = archives_df.select("path").dropna().distinct()
    return paths_df.repartitionByRange(max(paths_df.count(), 1), "path").mapInArrow(
        read_partition, from_arrow_schema(_CAPTURE_SCHEMA)
    )


def read_captures(archives_df: DataFrame, input_dir: str) -> DataFrame:
    """Stream each archive (a ``path`` under ``input_dir``) and return one row per response or revisit record.

    Returns ``archive``, ``offset`` and ``length`` for random access, plus ``record_id``, ``record_type``,
    ``page_id``, ``url``, ``url_key``, ``captured_at``, ``payload_bytes``, ``payload_digest`` (SHA-256 of the bytes
    read) and ``refers_to``. A revisit inherits the size and digest of its response, whose page id is in
    ``refers_to``; if that response is not in the archives, only the declared digest is available. Duplicate paths
    are read once and null paths are skipped. A corrupt archive fails the job rather than silently dropping records.
    """
    captures_df = materialize(
        _scan_archives(archives_df, Location(archives_df.sparkSession, input_dir).uri),
        "captures",
    )
    responses_df = captures_df.where("record_type = 'response'")
    payload_cols = ("payload_bytes", "payload_digest")
    responses_by_id = responses_df.groupBy(col("record_id").alias("refers_to_record"))
    responses_by_id = responses_by_id.agg(
        F.min(struct("page_id", *payload_cols)).alias("response")
    )
    revisits_df = lookup_join(
        captures_df.where("record_type = 'revisit'"),
        responses_by_id,
        ["refers_to_record"],
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        *("archive", "offset", "length", "record_id", "record_type", "page_id", "url"),
        url_key(col("url")).alias("url_key"),
        try_to_timestamp("date").alias("captured_at"),
        *(coalesce(f"response.{name}", name).alias(name) for name in payload_cols),
        col("response.page_id").alias("refers_to"),
    )
