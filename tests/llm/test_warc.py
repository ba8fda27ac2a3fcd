import gzip
import hashlib
import io
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ballotry.llm.plans import archive_index
from ballotry.llm.warc.archives import (
    fetch_payloads,
    register_archives,
    with_payloads,
    write_archives,
)
from ballotry.llm.warc.index import with_capture_history, build_capture_index
from ballotry.llm.warc.loser_tree import merge_runs
from ballotry.llm.warc.records import encode_record, read_records
from ballotry.llm.warc.urls import url_key
from tests.llm.corpus import to_multiset, make_df, prose, read_rows

SCHEMA = "page_id long, url string, html string, fetched timestamp_ntz"
COLUMNS = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"


def brute_force(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    for page_id, payload in payloads:
        max_id = max(
            (
                other_id
                for other_id, body in payloads
                if body == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


def test_plan_matches_brute_force(spark, sample_dir):
    pages = read_rows(sample_dir, "pages", "page_id", "html")
    assert to_multiset(
        archive_index(spark, sample_dir).select(*COLUMNS)
    ) == to_multiset(brute_force(pages))


def test_edge_case_pages_and_skewed_url_round_trip_in_global_order(spark, tmp_path):
    # Synthetic pages, some of which attempt WARC header or record injection.
    bodies = [None, "", "x" * 999, "é" * 500, "\r\n\r\nWARC/1.1\r\n" * 90, " \r\n"]
    urls = [
        None,
        "",
        "http://a.test/\r\nWARC-Type: x",
        "https://bücher.test/a b",
        *["https://hot.test/"] * 3,
    ]
    start = datetime(2025, 1, 1)
    rows = [
        (n, urls[n % 7], bodies[n % 6], start + timedelta(hours=n * 37 % 101))
        for n in range(420)
    ]
    rows += [rows[3], rows[417], (None, "http://b.test", bodies[3], None)]
    rows.append((500, "http://c.test", prose(1, 300_000), start))
    manifest_df = write_archives(
        make_df(spark, rows, SCHEMA), str(tmp_path), col("fetched"), file_bytes=20_000
    )
    index_df = build_capture_index(spark, str(tmp_path), run_lines=25, range_lines=40)
    captures = sorted(index_df.collect())

    expected = brute_force([(row[0], row[2]) for row in rows])
    assert to_multiset(
        [row[name] for name in COLUMNS] for row in captures
    ) == to_multiset(expected)
    keys = [(row.url_key, row.timestamp) for row in captures]
    assert keys == sorted(keys) and ("test,hot)/", "20250101010000") in keys
    assert [row.position for row in captures] == list(range(len(rows)))
    assert max(Counter(row.shard for row in captures).values()) < 80
    file_names = [row.file for row in manifest_df.collect()]
    assert len(file_names) > 3
    assert all(
        gzip.open(tmp_path / "files" / name).read().startswith(b"WARC/1.1\r\n")
        for name in file_names
    )
    (fetched,) = fetch_payloads(
        index_df.where("page_id = 418"), str(tmp_path)
    ).collect()
    assert fetched.payload == bodies[4].encode()
    restored_df = with_payloads(index_df, index_df, str(tmp_path)).select(
        "page_id", col("payload").cast("string")
    )
    assert to_multiset(restored_df) == to_multiset(
        (row[0], row[2] or "") for row in rows
    )


def test_merges_archives_from_multiple_crawls_into_one_history(spark, tmp_path):
    # Synthetic crawls that follow the format conventions of other WARC writers.
    def write_crawl(crawl_dir, day, record_type, block=b"", digest=None):
        headers = {
            "WARC-Type": record_type,
            "WARC-Date": f"2025-01-0{day}T00:00:00.5Z",
            "WARC-Target-URI": "<http://a.test/>",
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http",
        }
        (crawl_dir := tmp_path / "crawls" / crawl_dir).mkdir(parents=True)
        request = encode_record(
            headers | {"WARC-Type": "request"}, b"GET / HTTP/1.1\r\n\r\n", 1
        )
        (crawl_dir / "0.warc.gz").write_bytes(
            request + encode_record(headers, block, 1)
        )

    sha1 = hashlib.sha1(b"page").hexdigest()
    write_crawl("z 100%", 1, "response", b"HTTP/1.1 200 OK\r\n\r\npage")
    write_crawl("y/deep", 2, "revisit", digest=f"SHA1:{sha1.upper()}")
    write_crawl("x", 3, "revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n")
    path = str(tmp_path / "set")
    register_archives(spark, str(tmp_path / "crawls"), path)
    index_df = build_capture_index(spark, path)
    rows = (
        with_payloads(index_df, index_df, path)
        .select("position", "url_key", "payload_digest", "payload")
        .collect()
    )
    assert sorted(rows) == [
        (0, "test,a)/", sha1, b"page"),
        (1, "test,a)/", sha1, b"page"),
        (2, "test,a)/", None, None),
    ]


def test_capture_history_numbers_visits_and_flags_changes(strained, tmp_path):
    start = datetime(2025, 3, 9)
    rows = [
        (
            -n,
            f"http://{'www.' * (n % 2)}a.test/#{n}",
            str(n // 10),
            start + timedelta(hours=n),
        )
        for n in range(40)
    ]
    write_archives(make_df(strained, rows, SCHEMA), str(tmp_path), col("fetched"))
    history_df = with_capture_history(
        build_capture_index(strained, str(tmp_path))
    ).select("page_id", "visit", "changed")
    assert to_multiset(history_df) == to_multiset(
        (-n, n + 1, n % 10 == 0) for n in range(40)
    )


def test_empty_input_produces_no_archives_or_captures(spark, tmp_path):
    assert write_archives(make_df(spark, [], SCHEMA), str(tmp_path)).collect() == []
    assert build_capture_index(spark, str(tmp_path)).collect() == []


def test_ignores_orphan_file_from_failed_task(spark, tmp_path):
    write_archives(
        make_df(spark, [(1, "http://a.test", "a", None)], SCHEMA), str(tmp_path)
    )
    (tmp_path / "files" / "0000000-0000-0.warc.gz").write_bytes(b"\x1f\x8b")
    assert build_capture_index(spark, str(tmp_path)).count() == 1


def test_truncated_record_raises_eof_error():
    with pytest.raises(EOFError):
        list(
            read_records(
                io.BytesIO(encode_record({"WARC-Type": "resource"}, b"abc", 1)[:-3])
            )
        )


@given(st.lists(st.lists(st.text("ab", max_size=3)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(line for run in runs for line in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org:443/a?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://user@blog.example.org:81", "org,example,blog:81)/"),
        ("no url", "no%20url"),
        (None, "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key
