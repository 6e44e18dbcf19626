import gzip
import io
import random
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tendermill.llm import queries
from tendermill.llm.capture_index import build_capture_index, merge_runs
from tendermill.llm.warc import read_captures, write_archives
from tendermill.llm.warc_records import decode_records, encode_record
from tests.llm.corpora import (
    PAGE_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, only, read_rows, collect_rows

DIGEST_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_id": pa.string(),
    }
)


def _expected_records(pages: list[tuple]) -> list[dict]:
    first_page_by_payload, expected = {}, []
    for page_id, url, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0], page[1] or "")
    ):
        payload = (html or "").encode()
        original = first_page_by_payload.setdefault(payload, (page_id, url))
        type_and_ref = (
            ("revisit", original[0])
            if len(payload) >= 100 and original != (page_id, url)
            else ("response", None)
        )
        expected.append(
            dict(
                zip(
                    DIGEST_COLUMNS,
                    (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref),
                )
            )
        )
    return expected


def test_round_trip_preserves_sample_pages(spark, medium):
    pages = [
        (row["page_id"], row["url"], row["html"]) for row in read_rows(medium, "pages")
    ]
    assert_same_rows(
        queries.warc_round_trip(spark, medium).select(*DIGEST_COLUMNS),
        _expected_records(pages),
    )


def test_edge_case_pages_round_trip_and_records_are_seekable(spark, tmp_path):
    # Synthetic inputs include a page that mimics a WARC record and a URL that mimics a WARC header.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    htmls = [
        None,
        "",
        "s" * 99,
        "s" * 99,
        "é" * 50,
        "é" * 50,
        fake_record,
        generate_text("long", 100_000),
    ]
    pages = [(-i, f"http://a.org/{i}", html) for i, html in enumerate(htmls)]
    pages += [(100 + i, "http://hot.org/", "hot " * 30) for i in range(40)]
    pages += [
        pages[8],
        pages[9],
        (100, "http://later.org/", "hot " * 30),
        (None, None, "hot " * 30),
    ]
    pages += [
        (500, "http://b.org/é\r\nWARC-Type: revisit", "b"),
        (None, "", "anonymous"),
    ]
    archives_df = write_archives(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, pages)),
        str(tmp_path),
        max_archive_bytes=3_000,
    )
    captures = collect_rows(
        read_captures(archives_df.union(archives_df), str(tmp_path))
    )
    assert_same_rows(only(captures, *DIGEST_COLUMNS), _expected_records(pages))

    assert archives_df.count() > 3
    for row in captures:
        gzip_member = (tmp_path / row["archive"]).read_bytes()[
            row["offset"] : row["offset"] + row["length"]
        ]
        header, _, payload = (
            gzip.decompress(gzip_member).removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 2)
        )
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type: ") == 1
        )
        is_revisit = row["record_type"] == "revisit"
        assert (
            payload == b""
            if is_revisit
            else sha256(payload).hexdigest() == row["payload_digest"]
        )


def test_capture_timestamps_round_trip_in_utc(spark, tmp_path):
    captured_at = datetime(2026, 4, 4, 13, 30, 0, 250_000, UTC)
    pages_df = table(
        spark, PAGE_SCHEMA, [(1, "http://a.org", "a"), (2, "http://a.org", "b")]
    )
    archives_df = write_archives(
        pages_df, str(tmp_path), when(col("page_id") == 1, lit(captured_at))
    )
    index_rows = collect_rows(
        build_capture_index(read_captures(archives_df, str(tmp_path))).orderBy("visit")
    )
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    assert [(row["page_id"], row["captured_at"]) for row in index_rows] == [
        (2, epoch),
        (1, captured_at),
    ]


def test_capture_index_is_independent_of_archive_partitioning(spark, tmp_path):
    pages_df = table(
        spark, PAGE_SCHEMA, [(i, "http://a.org", str(i)) for i in range(20)]
    )
    index_dfs = []
    for max_bytes in (1, 1 << 20):
        archives_df = write_archives(
            pages_df.repartition(2 + max_bytes % 2),
            f"{tmp_path}/{max_bytes}",
            max_archive_bytes=max_bytes,
        )
        index_dfs.append(
            build_capture_index(
                read_captures(archives_df, f"{tmp_path}/{max_bytes}")
            ).select("page_id", "visit")
        )
    assert_same_rows(*index_dfs)


def test_decode_records_raises_on_corrupt_archive():
    # The corrupt archives are synthetic.
    valid_record = encode_record({"WARC-Type": "response"}, b"block", 1)
    assert [
        record.block for record in decode_records(io.BytesIO(valid_record * 2))
    ] == [b"block"] * 2
    for corrupt in (
        valid_record + valid_record[:-3],
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"),
    ):
        with pytest.raises(ValueError, match="offset"):
            list(decode_records(io.BytesIO(corrupt)))


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 8, 33])
def test_loser_tree_merges_any_number_of_runs(n_runs):
    rng = random.Random(n_runs)
    runs = [
        sorted(rng.choices(range(50), k=rng.choice([0, 1, 20]))) for _ in range(n_runs)
    ]
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_capture_index_is_globally_sorted_when_url_spans_ranges(spark):
    rng = random.Random(0)
    url_keys = ["hot"] * 6 + ["a", "b", "é", "\uffee", "😀", "k" * 5_000, "", None]
    timestamps = [None, *(datetime(2026, 1, day, tzinfo=UTC) for day in range(1, 9))]
    rows = [
        (rng.choice(url_keys), rng.choice(timestamps), str(i % 150)) for i in range(400)
    ]
    rows += rows[:5] + [(None, None, None)]
    index_df = build_capture_index(
        with_conflicting_columns(table(spark, CAPTURE_SCHEMA, rows), "visit", "key"),
        range_size=30,
    )
    sorted_rows = collect_rows(index_df.orderBy("index_position"))

    def sort_key(url_key, captured_at, record_id):
        return url_key or "", captured_at is None, captured_at, record_id or ""

    assert [
        sort_key(*(row[name] for name in CAPTURE_SCHEMA.names)) for row in sorted_rows
    ] == sorted(sort_key(*row) for row in rows)
    total_counts = Counter(row[0] or "" for row in rows)
    running_counts = Counter()
    for position, row in enumerate(sorted_rows):
        running_counts[url := row["url_key"] or ""] += 1
        assert (row["index_position"], row["visit"], row["n_visits"]) == (
            position,
            running_counts[url],
            total_counts[url],
        )
    assert_conflicting_columns_preserved(sorted_rows)


def test_empty_input_produces_empty_index(spark, tmp_path):
    archives_df = write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert build_capture_index(read_captures(archives_df, str(tmp_path))).isEmpty()
