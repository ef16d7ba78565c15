"""Tests for WARC parsing and revisit resolution. All records, including the corrupt ones, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit

from tests.support.sessions import settings
from tunehouse.llm.revisits import canonical_url, resolve_revisits
from tunehouse.llm.warc import parse_archives, read_warc

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)
ETAG_HEADER = 'ETag: "1"'


def record(warc_type, name, page, minute, block: bytes, fields="") -> bytes:
    date = (
        "never"
        if minute is None
        else f"{datetime(2025, 1, 1) + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    target_header = f"WARC-Target-URI: <http://example.org/{page}>\r\n" if page else ""
    warc_header = f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {name}\r\n{target_header}WARC-Date: {date}\r\n{fields}"
    return (
        f"{warc_header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, page, minute, *headers, status=200, body=None, fields="") -> bytes:
    http_header = "\r\n".join(
        [f"HTTP/1.1 {status} Whatever", *headers, "", ""]
    ).encode()
    return record(
        "response",
        name,
        page,
        minute,
        http_header + (name.encode() if body is None else body),
        fields,
    )


def revisit(name, page, minute, *headers, fields="") -> bytes:
    http_header = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return record(
        "revisit", name, page, minute, http_header, NOT_MODIFIED_HEADER + fields
    )


def parsed(spark, archives):
    return parse_archives(
        spark.createDataFrame([(content,) for content in archives], "content binary")
    )


def test_splits_records_by_content_length_and_reports_corruption(spark, tmp_path):
    payload_with_delimiters = b"\xff\r\n\r\nWARC/1.1\r\n" * 100_000
    records = [
        response("a", "p", 0, "X-Long: one", "\ttwo", body=payload_with_delimiters),
        record("warcinfo", "b", None, None, b""),
    ]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "cut.warc").write_bytes(
        response("c", "p", 1) + response("d", "p", 2)[:-9]
    )
    rows = {row.record_id: row for row in read_warc(spark, str(tmp_path)).collect()}
    assert rows.keys() == {"a", "b", "c", None} and "Content-Length" in rows[None].error
    assert (rows["a"].url, rows["a"].headers, rows["a"].payload) == (
        "http://example.org/p",
        [("X-Long", "one two")],
        payload_with_delimiters,
    )
    assert (rows["b"].date, rows["b"].status, rows["c"].headers, rows["c"].payload) == (
        None,
        None,
        [],
        b"c",
    )


def test_parsing_resumes_after_corrupt_records_and_stops_at_truncated_gzip(spark):
    oversized_record = response("x", "p", 0, body=b"stated").replace(
        b"stated", b"stated and more\r\nlines"
    )
    invalid_length_record = response("y", "p", 0).replace(
        b"Content-Length: ", b"Content-Length: about "
    )
    a, b, c, d, e = (response(name, "p", 0) for name in "abcde")
    archives = [
        b"junk\n" * 3 + a + oversized_record + b + invalid_length_record + c,
        gzip.compress(d) + gzip.compress(e)[:30],
    ]
    assert [row.record_id for row in parsed(spark, archives).collect()] == [
        None,
        "a",
        None,
        "b",
        None,
        "c",
        "d",
        None,
    ]


def test_filters_files_by_prefix_including_names_with_special_characters(
    spark, tmp_path
):
    (tmp_path / "may").mkdir()
    for name in ("may/_retry.warc", "may/10:00.warc", "june.warc"):
        (tmp_path / name).write_bytes(response(name, "p", 0))
    assert {
        row.record_id for row in read_warc(spark, str(tmp_path), "may").collect()
    } == {"may/_retry.warc", "may/10:00.warc"}
    assert read_warc(spark, str(tmp_path), "july").collect() == []


def test_canonicalizes_urls(spark):
    urls = {
        " HTTPS://me@WWW.Example.ORG:443/A?b=2&utm_source=x&a=1#top": "example.org/A?a=1&b=2",
        "http://example.org?utm_medium=": "example.org/",
        "http://example.org:8080/a/": "example.org:8080/a/",
        "http://example.org/../a/./b/../.c//d/%2e%2E": "example.org/a/.c//",
        "http://example.org/%7eme/a%2fb%c3%a9%zz%?%62=%3d&a": "example.org/~me/a%2Fb%C3%A9%zz%?a&b=%3D",
        "": None,
        None: None,
    }
    result_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        "url", canonical_url(col("url"))
    )
    assert dict(result_df.collect()) == urls


def test_revisit_outcomes_and_merged_headers(spark):
    monday, tuesday = (
        f"Last-Modified: {day} Dec 2024 08:00:00 GMT" for day in ("Mon, 30", "Tue, 31")
    )
    archives = [
        response("old", "a", 1, 'ETag: "0"'),
        response(
            "new",
            "a?utm_source=x",
            2,
            ETAG_HEADER,
            monday,
            "Content-Length: 3",
            "Vary: a",
            "Vary: b",
            "Keep-Alive: 5",
        ),
        response("failed", "a", 3, ETAG_HEADER, status=503),
        response("cut", "a", 4, ETAG_HEADER, fields="WARC-Truncated: length\r\n"),
        response(
            "simultaneous",
            "a",
            5,
            ETAG_HEADER,
            fields="WARC-Payload-Digest: sha1:AA\r\n",
        ),
        revisit(
            "fresh",
            "a#x",
            5,
            'etag: W/"1"',
            "Content-Length: 0",
            "vary: c",
            "Connection: X-Hop",
            "X-Hop: 1",
        ),
        revisit("by time", "a", 5, monday),
        revisit("tag wins", "a", 5, ETAG_HEADER, tuesday),
        revisit("other time", "a", 5, tuesday),
        revisit("older tag", "a", 5, 'ETag: "0"'),
        revisit(
            "other digest",
            "a",
            6,
            ETAG_HEADER,
            fields="WARC-Payload-Digest: sha1:BB\r\n",
        ),
        revisit("no validator", "a", 5),
        revisit("too early", "a", 1, ETAG_HEADER),
        revisit("undated", "a", None, ETAG_HEADER),
        revisit("nowhere", None, 9, ETAG_HEADER),
    ]
    rows = {
        row.record_id: row
        for row in resolve_revisits(parsed(spark, archives)).collect()
    }
    assert {
        name: (row.outcome, row.response_id, row.payload) for name, row in rows.items()
    } == {
        **dict.fromkeys(["fresh", "by time", "tag wins"], ("resolved", "new", b"new")),
        **dict.fromkeys(["other time", "older tag"], ("mismatch", "new", None)),
        "other digest": ("mismatch", "simultaneous", None),
        "no validator": ("unverified", "new", None),
        **dict.fromkeys(
            ["too early", "undated", "nowhere"], ("no_response", None, None)
        ),
    }
    assert list(map(": ".join, rows["fresh"].headers)) == [
        monday,
        "Content-Length: 3",
        'etag: W/"1"',
        "vary: c",
    ]


def test_as_of_join_matches_brute_force_when_url_spans_many_partitions(spark):
    rng = random.Random(0)
    captures = [
        (rng.choice("aaaab"), rng.randrange(100), f"{i:03}", rng.random() < 0.015)
        for i in range(600)
    ]
    archives = [
        (response if is_response else revisit)(name, page, minute, ETAG_HEADER)
        for page, minute, name, is_response in captures
    ]
    expected = {
        name: max(
            (
                (other_minute, other_name)
                for other_page, other_minute, other_name, other_is_response in captures
                if other_is_response and other_page == page and other_minute < minute
            ),
            default=(0, None),
        )[1]
        for page, minute, name, is_response in captures
        if not is_response
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            dict(
                resolve_revisits(parsed(spark, archives))
                .select("record_id", "response_id")
                .collect()
            )
            == expected
        )


def test_handles_ties_duplicates_nulls_conflicting_columns_and_empty_input(spark):
    archives = [
        response("a", "p", 0, ETAG_HEADER),
        response("b", "p", 0, ETAG_HEADER, body=b""),
        revisit("r", "p", 1, ETAG_HEADER),
        None,
        b"",
        b"?",
    ]
    records = parsed(spark, archives * 2).withColumns(
        {name: lit(0) for name in ("outcome", "capture", "stored")}
    )
    assert (
        resolve_revisits(records).select("outcome", "response_id", "payload").collect()
        == [("resolved", "b", b"")] * 2
    )
    assert resolve_revisits(parsed(spark, [])).collect() == []
