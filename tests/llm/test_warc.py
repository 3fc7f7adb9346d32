"""Test WARC handling with round trips and hand-written files. All captures and file corruption are synthetic."""

import gzip
import hashlib
import random

import pytest

from rateio.llm.warc.captures import assemble_captures
from rateio.llm.warc.files import find_archives, read_archives, write_archives
from rateio.llm.warc.revisits import mark_revisits, resolve_revisits
from tests.helpers import rows

LINKS_SCHEMA = "record_id STRING, record_type STRING, concurrent_to ARRAY<STRING>"
RAW_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <i>\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Record-ID:\r\n\t<r>\r\nWARC-Concurrent-To: <q>\r\n"
    b"WARC-Concurrent-To: <m>\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: 25\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\na\r\n\r\nb\r\n\r\n",
]


def outline(captures_df) -> list[tuple]:
    return rows(
        captures_df.selectExpr(
            "capture_id",
            "response.record_id",
            "requests.record_id",
            "metadata.record_id",
        )
    )


def test_write_read_round_trip_preserves_records(spark, tmp_path):
    payloads = [
        b"",
        None,
        b"\r\n\r\nWARC/1.1\r\n",
        "é👍".encode(),
        random.Random(0).randbytes(3_000_000),
        b"x",
        b"x",
    ]
    http_head = "HTTP/1.1 200 OK\r\n\r\n"
    data = [
        ("<r>", "response", ["<a>", "<b>"], "application/http", http_head, payload)
        for payload in payloads
    ]
    schema = f"{LINKS_SCHEMA}, content_type STRING, http_head STRING, payload BINARY"
    records_df = spark.createDataFrame([*data, (None,) * 6], schema).coalesce(1)
    edge_case_df = records_df.selectExpr(
        "*", "'a\\r\\nWARC-Type: b' AS target_uri", "1 AS content"
    )
    files_df = write_archives(
        edge_case_df, str(tmp_path / "a [crawl]"), file_bytes=1000
    )

    result_df = read_archives(files_df)
    expected = [
        (None, None, [], None, None, b""),
        *sorted((*row[:-1], row[-1] or b"") for row in data),
    ]
    assert rows(result_df, *records_df.columns) == expected
    assert set(rows(result_df, "target_uri", "problem")) == {
        ("a%0D%0AWARC-Type: b", None)
    }
    assert rows(files_df, "n_records") == [(3,), (5,)]
    assert rows(find_archives(spark, str(tmp_path / "a [crawl]"))) == rows(
        files_df, "path"
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.rglob("*.gz")
    )


def test_reads_external_and_corrupt_files(spark, tmp_path):
    plain = b"".join(RAW_WARC_RECORDS)
    gzipped = b"".join(map(gzip.compress, RAW_WARC_RECORDS))
    contents = {
        "a.warc": plain,
        "b.warc.gz": gzipped,
        "c.warc": plain[:-9],
        "d.warc.gz": gzipped[:-30],
        "e.warc": b"?",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_archives(find_archives(spark, str(tmp_path)))
    assert rows(
        records_df.selectExpr(
            "left(substring_index(path, '/', -1), 1)", "nvl2(problem, '!', record_id)"
        )
    ) == [
        ("a", "<i>"),
        ("a", "<r>"),
        ("b", "<i>"),
        ("b", "<r>"),
        ("c", "!"),
        ("c", "<i>"),
        ("d", "!"),
        ("d", "<i>"),
        ("e", "!"),
    ]
    assert rows(
        assemble_captures(records_df),
        "response.concurrent_to",
        "response.http_head",
        "response.payload",
    ) == [(["<q>", "<m>"], "HTTP/1.1 200 OK\r\n\r\n", b"a\r\n\r\nb")]


def test_record_links_are_bidirectional_and_transitive(spark):
    data = [
        ("r1", "response", []),
        ("q1", "request", ["r1"]),
        ("m1b", "metadata", ["r1"]),
        ("m1a", "metadata", ["r1"]),
        ("r2", "revisit", ["q2", None]),
        ("q2", "request", None),
        ("m2", "metadata", ["q2"]),
        ("n2", "metadata", ["m2"]),
        ("r3", "Response", ["q3", "r4"]),
        ("q3", "request", ["r3", "q3"]),
        ("q3", "request", ["r3", "q3"]),
        ("r4", "resource", None),
        ("m3", "metadata", ["r4", "r3"]),
        ("q5", "request", ["lost"]),
        ("m5", "metadata", ["lost"]),
        ("m6", "metadata", []),
        ("info", "warcinfo", ["r1"]),
        ("untyped", None, ["r1"]),
    ]
    records_df = spark.createDataFrame(data, LINKS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS role", "map(1, 2) AS record"
    )
    assert outline(assemble_captures(records_df)) == [
        ("m5", None, ["q5"], ["m5"]),
        ("m6", None, [], ["m6"]),
        ("r1", "r1", ["q1"], ["m1a", "m1b"]),
        ("r2", "r2", ["q2"], ["m2", "n2"]),
        ("r3", "r3", ["q3"], ["m3"]),
        ("r4", "r4", [], []),
    ]


def test_oversized_capture_is_split_across_rows_without_data_loss(spark):
    data = [
        ("r", "response", [], -1),
        *((None, "metadata", ["r"], number) for number in range(2000)),
    ]
    captures = assemble_captures(
        spark.createDataFrame(data, f"{LINKS_SCHEMA}, number INT"), part_records=100
    ).collect()
    assert sorted(record.number for row in captures for record in row.metadata) == list(
        range(2000)
    )
    assert max(len(row.metadata) for row in captures) < 150
    assert [(row.capture_id, row.part) for row in captures if row.response] == [
        ("r", 0)
    ]


def test_deduplicates_payloads_at_or_above_size_threshold(spark):
    large, small = b"x" * 1000, b"x" * 999
    data = [
        ("a", 1, large),
        ("b", 3, large),
        ("b", 3, large),
        ("c", None, large),
        ("d", 4, small),
        ("e", 5, small),
    ]
    responses_df = spark.createDataFrame(
        [*data, ("f", 6, None)], "record_id STRING, size INT, payload BINARY"
    )
    marked_df = mark_revisits(
        responses_df.selectExpr("*", "0 AS digest", "0 AS original", "0 AS refers_to"),
        "size",
    )
    assert rows(
        resolve_revisits(marked_df, "payload"),
        "record_id",
        "refers_to",
        "payload",
        "original.payload",
    ) == [
        ("a", "b", None, large),
        ("b", None, large, None),
        ("b", None, large, None),
        ("c", "b", None, large),
        ("d", None, small, None),
        ("e", None, small, None),
        ("f", None, None, None),
    ]
    assert set(rows(marked_df.filter("record_type = 'revisit'"), "payload_digest")) == {
        (f"sha1:{hashlib.sha1(large).hexdigest()}",)
    }


@pytest.mark.parametrize("table", [[], [(None, None, None)]])
def test_empty_or_all_null_input_produces_no_captures(spark, tmp_path, table):
    files_df = write_archives(spark.createDataFrame(table, LINKS_SCHEMA), str(tmp_path))
    assert rows(assemble_captures(read_archives(files_df))) == []
