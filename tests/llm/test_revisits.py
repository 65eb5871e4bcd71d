"""Tests for WARC parsing and revisit resolution. All records, including the malformed ones, are synthetic."""

import gzip
import random

from pyspark.sql import functions as F

from lotline.llm.queries import archive_revisits
from lotline.llm.revisits import canonical_url, resolve_revisits
from lotline.llm.warc import parse_records
from tests.llm.corpora import with_conflicting_columns

PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def record(
    record_id: str,
    url: str,
    day: int | None,
    warc_type: str,
    block: bytes,
    *fields: str,
) -> bytes:
    date = [] if day is None else [f"WARC-Date: 2024-01-{day:02}T00:00:00Z"]
    header = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *date,
        *fields,
    ]
    return (
        "\r\n".join([*header, f"Content-Length: {len(block)}", "", ""]).encode() + block
    )


def full(
    record_id: str,
    url: str,
    day: int,
    *headers: str,
    body: bytes = b"x",
    status: int = 200,
    fields=(),
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} OK", *headers, "", ""]).encode() + body
    return record(record_id, url, day, "response", block, *fields)


def revisit(
    record_id: str,
    url: str,
    day: int | None,
    *headers: str,
    profile: str = "server-not-modified",
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return record(
        record_id, url, day, "revisit", block, PROFILE_HEADER_PREFIX + profile
    )


def resolve_by_record_id(spark, records: list[bytes | None]) -> dict:
    records_df = spark.createDataFrame([(data,) for data in records], "record binary")
    rows = resolve_revisits(
        with_conflicting_columns(parse_records(with_conflicting_columns(records_df)))
    ).collect()
    assert len({row.record_id for row in rows}) == len(rows)
    return {row.record_id: row for row in rows}


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://me@Example.COM:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        "https://example.com:443/Path/?gclid=1": "https://example.com/Path/",
        "https://example.com:80/a@b?": "https://example.com:80/a@b",
        "/relative": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_selects_original_response_and_checks_validators(spark):
    etag = 'ETag: "a"'
    weak_etag = 'ETag: W/"a"'
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    validator_cases = [
        ([etag], [etag], "resolved"),
        ([etag], [weak_etag], "resolved"),
        ([weak_etag], [weak_etag], "resolved"),
        ([weak_etag], [etag], "validator_mismatch"),
        ([etag, last_modified], ['etag: "b"', last_modified], "validator_mismatch"),
        ([etag, last_modified], [last_modified], "resolved"),
        (
            [last_modified],
            [last_modified.replace("2024", "2018")],
            "validator_mismatch",
        ),
        ([etag], [], "validator_missing"),
        ([], [etag], "validator_missing"),
        ([], [], "resolved"),
    ]
    records = [None, b"", b"\xff\xfe no record"]
    expected = {}
    url = "http://h/"
    for i, (original_headers, revisit_headers, outcome) in enumerate(validator_cases):
        records += [full(f"f{i}", f"{url}{i}", 1, *original_headers)]
        records += [revisit(f"r{i}", f"{url}{i}", 2, *revisit_headers)]
        expected[f"r{i}"] = (outcome, f"f{i}")
    records += [
        *[
            full("old", url, 2, etag),
            revisit("same time", url, 2, etag),
            revisit("twice", "HTTP://H:80#x", 3, etag),
        ]
        * 2,
        full("error", url, 4, etag, status=500),
        full("truncated", url, 4, etag, fields=["WARC-Truncated: length"]),
        full("cut off", url, 4, etag, body=b"long")[:-1],
        full("as response", url, 5, etag, status=304),
        revisit("other profile", url, 5, etag, profile="identical-payload-digest"),
        *[
            full("new a", url, 6, etag),
            full("new b", url, 6, 'ETag: "b"'),
            revisit("stale", url, 7, etag),
        ],
        *[revisit("undated", url, None, etag), revisit("nowhere", "", 9, etag)],
    ]
    expected |= {
        "same time": ("no_earlier_response", None),
        "twice": ("resolved", "old"),
        "as response": ("resolved", "old"),
        "stale": ("validator_mismatch", "new b"),
        "undated": ("unplaced", None),
        "nowhere": ("unplaced", None),
    }
    rows = resolve_by_record_id(spark, records)
    assert {
        record_id: (row.outcome, row.original_id) for record_id, row in rows.items()
    } == expected
    assert all(
        (row.payload is None) == (row.headers is None) == (row.outcome != "resolved")
        for row in rows.values()
    )


def test_skewed_urls_match_brute_force_lookup(strained_spark):
    rng = random.Random(0)
    urls = [f"http://h/{path}" for path in "aaaabc"]
    visits = [
        (rng.randint(1, 28), f"{n:03}", rng.choice(urls), rng.random() < 0.1)
        for n in range(400)
    ]
    records = [
        (
            full(record_id, url, day, body=record_id.encode())
            if is_full
            else revisit(record_id, url, day)
        )
        for day, record_id, url, is_full in visits
    ]
    expected = {}
    for day, record_id, url, is_full in visits:
        if not is_full:
            earlier_responses = [
                visit for visit in visits if visit[2:] == (url, True) and visit[0] < day
            ]
            expected[record_id] = (
                max(earlier_responses)[1].encode() if earlier_responses else None
            )
    assert {
        record_id: row.payload
        for record_id, row in resolve_by_record_id(strained_spark, records).items()
    } == expected


def test_reads_full_payloads_from_files_and_merges_only_allowed_headers(
    spark, tmp_path
):
    body = bytes(range(256)) * 40_000 + b"\r\n\r\nWARC/1.1\r\n\r\n"
    original_headers = [
        "Content-Type: image/png",
        "Content-Length: 7",
        "Vary: a",
        "vary: b",
        "X-Long: one\r\n\ttwo",
    ]
    revisit_headers = [
        "VARY: c",
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Set-Cookie: a",
        "Set-Cookie: b",
    ]
    originals = [full("f", "http://h/", 1, *original_headers, body=body)]
    originals += [record("g", "http://e/", 1, "response", b"HTTP/1.0 200\n\n")]
    (tmp_path / "first crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(data + b"\r\n\r\n") for data in originals)
    )
    revisits = [
        revisit("r", "http://h/", 2, *revisit_headers),
        revisit("s", "http://e", 2),
    ]
    (tmp_path / "second.warc").write_bytes(b"\r\n\r\n".join(revisits))
    large_row, empty_row = (
        archive_revisits(spark, str(tmp_path)).orderBy("record_id").collect()
    )
    assert (large_row.payload, empty_row.payload) == (body, b"")
    expected_headers = [
        *original_headers[:2],
        "X-Long: one two",
        "VARY: c",
        *revisit_headers[-2:],
    ]
    assert [f"{name}: {value}" for name, value in large_row.headers] == expected_headers


def test_empty_input_returns_no_rows(spark):
    assert resolve_by_record_id(spark, []) == {}
