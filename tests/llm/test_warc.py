"""Tests for WARC round trips and corrupt record reporting. All pages and corrupt records are synthetic."""

import gzip
from hashlib import sha256

import pytest

from starmart.llm import queries, warc
from starmart.llm.warc_format import (
    MalformedRecordError,
    encode_chunked,
    extract_http_payload,
    serialise_record,
)
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
INJECTED_PAYLOAD = "\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 20
PAGES = [
    (5, "http://example.org/é b\r\nWARC-Type: forged", INJECTED_PAYLOAD),
    (3, None, INJECTED_PAYLOAD),
    (None, "http://example.org/no-id", INJECTED_PAYLOAD),
    *(
        (10 + n, "http://example.org/", html)
        for n, html in enumerate(["é" * 50, "x" * 99] * 2)
    ),
    (20, "", None),
    *[(21, "http://example.org/twice", "")] * 2,
    (22, "http://example.org/long", generate_text("long", 30_000)),
]


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def build_expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_id is not None and other_html == html
        )
        is_revisit = len(payload) >= 100 and page_id not in (None, original_id)
        yield page_id, payload, "revisit" if is_revisit else "response", (
            original_id if is_revisit else None
        )


def make_segment_record(origin_id, segment_number, block, total_length=None):
    first_headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return serialise_record(
        (first_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


def test_decodes_chunked_transfer_encoding():
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADER + encode_chunked(b"0123456789" * 5, 16)
        )
        == b"0123456789" * 5
    )
    body_with_extension_and_trailer = b"A;x=1\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n"
    assert (
        extract_http_payload(CHUNKED_RESPONSE_HEADER + body_with_extension_and_trailer)
        == b"0123456789"
    )
    assert (
        extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + CHUNKED_RESPONSE_HEADER)
        == CHUNKED_RESPONSE_HEADER
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"z\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(CHUNKED_RESPONSE_HEADER + body)


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path, hot_keys):
    layout = warc.ArchiveLayout(chunk_bytes=64, segment_bytes=300, file_bytes=20_000)
    archive_dir = tmp_path / "web archives"
    assert (
        warc.write_archives(
            make_pages_df(spark, PAGES), str(archive_dir), layout
        ).count()
        > 5
    )
    # Simulate an orphaned file left by a task attempt on a lost executor.
    (archive_dir / "stray.warc.gz").write_bytes(
        gzip.compress(make_segment_record("<stray>", 1, b"a"))
    )
    records_df = warc.read_archives(warc.find_archives(spark, str(archive_dir)))
    resolved_df = warc.resolve_revisits(records_df)
    assert collect_sorted(
        resolved_df, "page_id", "payload", "record_type", "original_page_id"
    ) == sort_rows(build_expected_records(PAGES))


def test_segments_are_reassembled_in_order_and_validated(spark, tmp_path):
    valid_segments = [
        make_segment_record("<whole>", n, b"\xff%d" % n, 24 if n == 11 else None)
        for n in range(1, 12)
    ]
    corrupt_records = [
        *(
            make_segment_record("<gap>", 1, b"a"),
            make_segment_record("<gap>", 3, b"c", 3),
        ),
        make_segment_record("<no end>", 1, b"a"),
        make_segment_record("<no start>", 2, b"b", 2),
        *(
            make_segment_record("<short>", 1, b"a"),
            make_segment_record("<short>", 2, b"b", 3),
        ),
        *(
            make_segment_record("<two>", 1, b"a"),
            make_segment_record("<two>", 2, b"b", 2),
            make_segment_record("<two>", 2, b"c", 2),
        ),
        serialise_record(
            {"WARC-Record-ID": "<http>", "Content-Type": "application/http"},
            CHUNKED_RESPONSE_HEADER,
        ),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*valid_segments[:3:-1], *corrupt_records])
    )
    truncated_record = gzip.compress(
        serialise_record({}, generate_text("cut", 99).encode())
    )[:-40]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join([*map(gzip.compress, valid_segments[:6]), truncated_record])
    )
    records_df = warc.read_archives(warc.find_archives(spark, str(tmp_path)))
    assert collect_sorted(records_df, "record_id", "problem", "payload") == [
        ("<gap>", "missing_segment", None),
        ("<http>", "bad_http_framing", None),
        ("<no end>", "missing_segment", None),
        ("<no start>", "missing_segment", None),
        ("<short>", "wrong_total_length", None),
        ("<two>", "conflicting_segments", None),
        ("<whole>", None, b"".join(b"\xff%d" % n for n in range(1, 12))),
        (None, "unreadable_rest", None),
    ]


def test_segments_without_id_are_not_merged(spark, tmp_path):
    unrelated_segments = [
        make_segment_record(None, 1, b"a"),
        make_segment_record(None, 2, b"b", 2),
        make_segment_record("", 3, b"c"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(unrelated_segments))
    records_df = warc.read_archives(warc.find_archives(spark, str(tmp_path)))
    assert (
        collect_sorted(records_df, "problem", "payload")
        == [("unidentified_segment", None)] * 3
    )


def test_oversized_content_length_marks_rest_of_file_unreadable(spark, tmp_path):
    invalid_header = b"WARC/1.1\r\nContent-Length: " + b"9" * 5_000 + b"\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(serialise_record({}, b"sound") + invalid_header)
    records_df = warc.read_archives(warc.find_archives(spark, str(tmp_path)))
    assert collect_sorted(records_df, "problem", "payload") == [
        ("unreadable_rest", None),
        (None, b"sound"),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.read_archives(
        warc.write_archives(make_pages_df(spark, []), str(tmp_path))
    ).isEmpty()


def test_archived_pages_query_recovers_all_payloads(spark, sample_dir):
    pages = collect_sorted(queries.read_corpus_table(spark, sample_dir, "pages"))
    assert collect_sorted(queries.archived_pages(spark, sample_dir)) == [
        (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            record_type,
            original_id,
            None,
        )
        for page_id, payload, record_type, original_id in build_expected_records(pages)
    ]
