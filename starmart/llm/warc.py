"""Write web pages to WARC archives, and read archives back with their segments reassembled.

Pages are stored as chunked HTTP responses. A long record is split into a first segment and
continuation records, which may span multiple files. Duplicate payloads are stored once and
referenced by revisit records. Each record is a separate gzip member.
"""

from __future__ import annotations

import gzip
import io
import string
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    first,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.frames import get_shuffle_partitions
from starmart.llm.columns import sanitise_text
from starmart.llm.tasks import map_batches, resolve_filesystem, slice_batches
from starmart.llm.warc_format import (
    MalformedRecordError,
    encode_chunked,
    extract_http_payload,
    read_records,
    serialise_record,
)
from starmart.operators.skew import salted_join
from starmart.sources import files
from starmart.sources.scratch import materialize
from starmart.sources.tables import save_and_read_parquet

MANIFEST = "manifest"
MIN_REVISIT_BYTES = 100

_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20

# Maps each output column to the WARC header field it is read from.
_COLUMN_TO_WARC_FIELD = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_HEADER_COLUMNS = (*_COLUMN_TO_WARC_FIELD, "file")
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in (*_HEADER_COLUMNS, "problem")),
        ("payload", pa.binary()),
    ]
)
_SEGMENT_SCHEMA = pa.schema(
    [*_RECORD_SCHEMA, *((name, pa.string()) for name in ("origin", "number", "total"))]
)


@dataclass(frozen=True)
class ArchiveLayout:
    """The HTTP chunk size, segment block size and file rollover threshold, in bytes."""

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 256 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    date: datetime | None = None,
) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the lowest id is
    written as a response and the rest as revisits. A null ``html`` is treated as empty, and a null
    ``url`` omits its header field. A page without an id is always a response. Rows that match on
    all three columns share a record id. Other columns are ignored; empty input writes no archives.

    Returns the saved manifest, with the ``file`` and ``size`` of each archive. It lists only files
    from successful task attempts, so orphaned files from a lost executor are never read.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    timestamp = (
        f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = sanitise_text("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    pages = pages.join(_find_revisits(pages), ["page_id", "digest"], "left")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, column="payload")
            for row in batch.to_pylist()
        )
        records = (
            record for row in rows for record in _serialise_page(row, layout, timestamp)
        )
        for first_record in records:
            file_uri = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
            filesystem, path = resolve_filesystem(file_uri)
            written_bytes = 0
            with filesystem.open_output_stream(
                f"{path}.open", None, _BATCH_BYTES
            ) as sink:
                for record in chain([first_record], records):
                    written_bytes += sink.write(
                        gzip.compress(record, compresslevel=1, mtime=0)
                    )
                    if written_bytes >= layout.file_bytes:
                        break
            filesystem.move(f"{path}.open", path)
            yield pa.record_batch({"file": [file_uri], "size": [written_bytes]})

    manifest = map_batches(pages, write_partition, "file string, size bigint")
    return save_and_read_parquet(manifest, f"{folder}/{MANIFEST}")


def find_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` and ``size`` of each archive at ``path``, using the manifest if present."""
    if files.exists(spark, f"{path}/{MANIFEST}"):
        return spark.read.parquet(f"{path}/{MANIFEST}")
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return archives.select(col("path").alias("file"), col("length").alias("size"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the plain or gzipped archives listed in ``file``, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``,
    ``content_type``, ``stated_digest``, ``refers_to``, ``file``, ``problem`` and ``payload``. The
    payload is the decoded body for HTTP messages, null for revisits, and the raw block otherwise.

    Corrupt input produces a row with a null payload and a ``problem`` code: ``missing_segment``,
    ``conflicting_segments``, ``wrong_total_length``, ``bad_http_framing``,
    ``unidentified_segment`` for each segment without an id, or ``unreadable_rest`` when the rest of
    a file cannot be parsed. Segmented records are deduplicated; unsegmented records are not.
    Only segments are shuffled, and a reassembled record must fit in a single row.
    """
    archive_files = (
        archives.select("file")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(archives))
    )
    unsegmented = map_batches(
        archive_files, _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = map_batches(archive_files, _segments, from_arrow_schema(_SEGMENT_SCHEMA))
    reassembled = map_batches(
        _reassemble_segments(segments),
        _decode_batches,
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return unsegmented.union(reassembled).withColumn(
        "page_id", col("page_id").try_cast("long")
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` and ``original_page_id`` from the response it refers to.

    They are null if the response is missing. ``records`` is scanned several times, so materialise
    it first.
    """
    original = first(struct("page_id", *columns)).alias("_original")
    responses = records.where("record_type = 'response' AND record_id IS NOT NULL")
    responses = responses.groupBy(col("record_id").alias("refers_to")).agg(original)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = salted_join(
        records.where(is_revisit), responses, ["refers_to"], "record_id", "left"
    )
    original_columns = {name: col("_original")[name] for name in columns}
    revisits = revisits.withColumns(
        {**original_columns, "original_page_id": col("_original.page_id")}
    )
    non_revisits = records.where(~is_revisit)
    return non_revisits.unionByName(
        revisits.drop("_original"), allowMissingColumns=True
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``digest`` and ``original`` for pages that repeat an earlier payload."""
    candidates = pages.where(length("payload") >= MIN_REVISIT_BYTES).dropna(
        subset="page_id"
    )
    candidates = materialize(candidates.drop("payload"), "page-digests")
    originals = candidates.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"),
        F.max("page_id").alias("last"),
    )
    duplicates = salted_join(
        candidates, originals.where("last > original.page_id"), ["digest"], "page_id"
    )
    duplicates = duplicates.where("page_id > original.page_id").select(
        "page_id", "digest", "original"
    )
    return materialize(duplicates.distinct(), "revisits")


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str | None:
    """Percent-encode whitespace, control and non-ASCII characters for use in a header."""
    return url and quote(url, safe=string.punctuation)


def _serialise_page(
    page: dict, layout: ArchiveLayout, timestamp: str
) -> Iterator[bytes]:
    record_id = _make_record_id(page["page_id"], page["url"], page["digest"])
    common_fields = {
        "WARC-Date": timestamp,
        "WARC-Target-URI": _escape_uri(page["url"]),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original := page["original"]:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        }
        yield serialise_record(fields | revisit_fields, _HTTP_RESPONSE_HEADER)
        return

    block = _HTTP_RESPONSE_HEADER + encode_chunked(page["payload"], layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    fields["WARC-Segment-Number"] = 1 if len(block) > segment_bytes else None
    yield serialise_record(fields, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(record_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield serialise_record(
            continuation_fields, block[start : start + segment_bytes]
        )


def _scan_archives(
    batches: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[dict]:
    """Yield segments that have an origin id if ``segmented``, otherwise all other records.

    The payload of each row is the raw record block.
    """
    for file_uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        filesystem, path = resolve_filesystem(file_uri)
        with filesystem.open_input_stream(path, None, _BATCH_BYTES) as source:
            stream = (
                gzip.open(source)
                if file_uri.endswith(".gz")
                else io.BufferedReader(source)
            )
            try:
                for fields, block in read_records(stream):
                    if bool(_get_segment_origin_id(fields)) == segmented:
                        yield _header_to_row(fields) | {
                            "file": file_uri,
                            "payload": block,
                        }
            except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error):
                if not segmented:
                    yield {
                        "file": file_uri,
                        "problem": "unreadable_rest",
                        "payload": None,
                    }


def _get_segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return a segment's origin record id, or None if the record is unsegmented or has no id."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id") or None


def _header_to_row(fields: dict[str, str]) -> dict:
    origin_id = _get_segment_origin_id(fields)
    segment_number = fields.get("warc-segment-number")
    return {
        column: fields.get(name) for column, name in _COLUMN_TO_WARC_FIELD.items()
    } | {
        "origin": origin_id,
        "number": segment_number,
        "total": fields.get("warc-segment-total-length"),
        "problem": (
            "unidentified_segment"
            if segment_number is not None and not origin_id
            else None
        ),
    }


def _read_unsegmented_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        map(_decode_record, _scan_archives(batches, segmented=False)), _RECORD_SCHEMA
    )


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(_scan_archives(batches, segmented=True), _SEGMENT_SCHEMA)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in slice_batches(batches, column="payload")
        for row in batch.to_pylist()
    )
    return _to_record_batches(map(_decode_record, rows), _RECORD_SCHEMA)


def _decode_record(record: dict) -> dict:
    """Return ``record`` with the raw block in its ``payload`` decoded."""
    if record.get("problem") or record["record_type"] == "revisit":
        return record | {"payload": None}
    if not (record["content_type"] or "").lower().startswith("application/http"):
        return record
    try:
        return record | {"payload": extract_http_payload(record["payload"])}
    except MalformedRecordError:
        return record | {"payload": None, "problem": "bad_http_framing"}


def _to_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"] or b"") + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin id, keeping the first header and concatenating blocks in order."""
    segment_number = col("number").try_cast("int")
    records = segments.groupBy("origin").agg(
        sort_array(
            collect_set(struct(segment_number.alias("number"), "payload"))
        ).alias("parts"),
        F.min(when(segment_number == 1, struct(*_HEADER_COLUMNS))).alias("header"),
        F.max(col("total").try_cast("long")).alias("total"),
        F.min("file").alias("any_file"),
    )
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    block = array_join(col("parts.payload").cast("array<string>"), "").cast("binary")
    records = records.withColumns({"payload": block, "numbers": col("parts.number")})
    segment_count = size("numbers")
    problem = (
        when(size(array_distinct("numbers")) < segment_count, "conflicting_segments")
        .when(col("numbers") != sequence(lit(1), segment_count), "missing_segment")
        .when(isnull("total"), "missing_segment")
        .when(length("payload") != col("total"), "wrong_total_length")
    )
    header = {name: col("header")[name] for name in _HEADER_COLUMNS}
    header |= {"record_id": col("origin"), "file": coalesce(header["file"], "any_file")}
    return records.withColumns({**header, "problem": problem}).select(
        *_RECORD_SCHEMA.names
    )
