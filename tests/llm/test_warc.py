"""Test WARC archives and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from candlemill.llm import queries
from candlemill.llm.captures import build_capture_index, merge_runs, url_key
from candlemill.llm.warc import read_archives, write_archives
from candlemill.session import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns

# This timestamp falls in the North American DST gap.
CRAWL_TIME = datetime(2024, 3, 10, 2, 30)


def round_trip_archives(spark, output_dir, rows, **options):
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string, seen timestamp_ntz"
    ).coalesce(3)
    write_archives(
        with_conflicting_columns(pages_df, "digest", "payload", "date"),
        str(output_dir),
        col("seen"),
        **options,
    )
    return read_archives(spark, str(output_dir))


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_round_trip_and_duplicates_become_revisit_records_of_max_id(
    any_spark, tmp_path
):
    nested_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    cases = [
        (1, "same", 9),
        (9, "same", None),
        (9, "same", None),
        (None, "same", 9),
        (2, None, 3),
        (3, "", None),
        (-4, nested_warc, None),
        (None, "alone", None),
    ]
    rows = [
        (page_id, f"http://example.org/{i}", html, CRAWL_TIME)
        for i, (page_id, html, _) in enumerate(cases)
    ]
    records = sorted(
        round_trip_archives(any_spark, tmp_path / "warc", rows).collect(),
        key=lambda record: record.url,
    )
    for record, (page_id, html, original_id) in zip(records, cases, strict=True):
        payload = (html or "").encode()
        assert (record.page_id, record.refers_to, record.warc_date) == (
            page_id,
            original_id,
            "2024-03-10T02:30:00Z",
        )
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            compute_payload_digest(html),
        )
        assert (record.record_type, record.payload) == (
            ("revisit", None) if original_id else ("response", payload)
        )


def test_files_are_standard_gzip_with_one_member_per_record(spark, tmp_path):
    rows = [
        (1, "http://example.org/a b\r\nWARC-Type: x", "hi", None),
        (2, None, "hi", CRAWL_TIME),
    ]
    rows += [(3, "http://example.org/", "x" * 17_000_000, CRAWL_TIME)]
    records = sorted(
        round_trip_archives(
            spark, tmp_path / "warc", rows, min_revisit_bytes=3
        ).collect(),
        key=lambda r: r.page_id,
    )
    assert [(record.record_type, record.payload_bytes) for record in records] == [
        ("response", size) for size in (2, 2, 17_000_000)
    ]
    files = {
        path.name: path.read_bytes() for path in (tmp_path / "warc").glob("*.warc.gz")
    }
    assert (
        sum(
            gzip.decompress(content).count(b"WARC/1.1\r\n")
            for content in files.values()
        )
        == 3
    )
    first = records[0]
    assert gzip.decompress(
        files[first.file][first.offset : first.offset + first.length]
    ).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:1>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Target-URI: http://example.org/a%20b%0D%0AWARC-Type:%20x",
        f"WARC-Payload-Digest: sha1:{compute_payload_digest('hi')}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 80",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        "",
        "hi",
        "",
        "",
    ]


def test_only_single_record_files_exceed_size_limit(spark, tmp_path):
    rng = Random(4)
    payloads = [
        rng.randbytes(rng.choice([10, 300, 2_000, 9_000])).hex() for _ in range(120)
    ]
    rows = [
        (page_id, "http://example.org/", html, CRAWL_TIME)
        for page_id, html in enumerate(payloads)
    ]
    records = round_trip_archives(
        spark, tmp_path / "warc", rows, file_bytes=8_000
    ).collect()
    assert sorted(
        (record.page_id, record.payload.decode()) for record in records
    ) == list(enumerate(payloads))
    records_per_file = Counter(record.file for record in records)
    oversized_files = {
        path.name
        for path in (tmp_path / "warc").glob("*.warc.gz")
        if path.stat().st_size > 8_000
    }
    assert {records_per_file[name] for name in oversized_files} == {1} and max(
        records_per_file.values()
    ) > 3


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the gzip stream.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n")[:-9]
    )
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9), max_size=6), max_size=11))
def test_loser_tree_merge_is_stable(keys):
    runs = [
        [(key, run_index) for key in sorted(run)] for run_index, run in enumerate(keys)
    ]
    assert list(merge_runs(runs)) == sorted(entry for run in runs for entry in run)


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "HTTPS://user@www.Blog.Example.org:443/A/b/?z=1&a=2#top": "org,example,blog)/a/b?a=2&z=1",
        "http://blog.example.org/a/b?a=2&z=1": "org,example,blog)/a/b?a=2&z=1",
        "http://example.org": "org,example)/",
        None: ")/",
    }
    result_df = create_local_dataframe(spark, zip(expected_keys), "url string").select(
        "url", url_key("url")
    )
    assert dict(result_df.collect()) == expected_keys


def test_index_is_globally_sorted_when_skewed_url_spans_many_ranges(
    any_spark, tmp_path
):
    rng = Random(6)
    paths = ["hot"] * 150 + [str(rng.randrange(120)) for _ in range(250)]
    rng.shuffle(paths)
    rows = [
        (
            page_id,
            f"http://example.org/{path}",
            f"page {page_id % 300}",
            CRAWL_TIME + timedelta(hours=rng.randrange(40)),
        )
        for page_id, path in enumerate(paths)
    ]
    records_df = round_trip_archives(
        any_spark, tmp_path / "warc", rows, file_bytes=9_000
    )
    index = build_capture_index(
        with_conflicting_columns(records_df, "position", "rank"), range_entries=40
    ).collect()
    index.sort(key=lambda row: (row.url_key, row.timestamp, row.file, row.offset))
    assert (
        [row.position for row in index]
        == sorted(row.page_id for row in index)
        == list(range(400))
    )
    assert len({row.file for row in index}) > 10
    total_counts = Counter(row.url_key for row in index)
    running_counts = Counter()
    for row in index:
        running_counts[row.url_key] += 1
        assert (row.capture_no, row.n_captures) == (
            running_counts[row.url_key],
            total_counts[row.url_key],
        )
        assert row.timestamp == f"{rows[row.page_id][3]:%Y%m%d%H%M%S}"


def test_archived_pages_query_returns_every_page(spark, small_data):
    pages = pq.read_table(f"{small_data}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            len(page["html"].encode()),
            compute_payload_digest(page["html"]),
        )
        for page in pages
    ]
    assert sorted(
        tuple(row)[:3] for row in queries.archived_pages(spark, small_data).collect()
    ) == sorted(expected)


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert (
        build_capture_index(round_trip_archives(spark, tmp_path / "warc", [])).collect()
        == []
    )
