"""Tests for WARC reading and writing. Archives are synthetic, and some are deliberately corrupt."""

import gzip
import io
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import PAGE_SCHEMA, table
from tillwatch.llm import warc, warc_records
from tillwatch.llm.warc_records import compress_record, read_records, format_sha1_digest

CAPTURE_TIME = datetime(2024, 1, 2, tzinfo=UTC)


def resource(payload, **header_overrides):
    header = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": format_sha1_digest(payload),
    }
    return compress_record(header | header_overrides, payload)


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


@pytest.mark.parametrize("read_bytes", [7, 64, 1 << 16])
def test_records_are_framed_by_length_regardless_of_read_size(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    payloads = [b"", b"\r\n\r\nWARC/1.1\r\n", resource(b"nested"), b"a" * 200_000]
    payloads.append(random.Random(0).randbytes(70_000))
    members = [resource(payload) for payload in payloads]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == payloads
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(5)
    ]


@pytest.mark.parametrize(
    ("member", "problem"),
    [
        (
            replace_in_gzip_member(resource(b"sound"), b"sound", b"found"),
            "warc-block-digest",
        ),
        (
            resource(b"sound", **{"WARC-Payload-Digest": format_sha1_digest(b"")}),
            "warc-payload-digest",
        ),
        (
            replace_in_gzip_member(resource(b"sound"), b"Length: 5", b"Length: 4"),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(resource(b"sound"), b"Length: 5", b"Length: 99"),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(resource(b"sound"), b"Length: 5", b"Length: -5"),
            "Content-Length",
        ),
        (gzip.compress(b"something else"), "version"),
        (resource(b"sound")[:-8] + bytes(8), "data check"),
        (b"no gzip", "header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_adjacent_records(member, problem):
    records = list(
        read_records(io.BytesIO(resource(b"before") + member + resource(b"after")))
    )
    assert [record.payload for record in records] == [b"before", None, b"after"]
    assert problem in records[1].problem


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    rows = [
        (1, "http://a/", "same"),
        (2, "http://a/\r\nWARC-Type: x", "same"),
        (None, "", "same"),
    ]
    rows += [(3, None, None), (4, "http://é/", ""), (5, "http://b/", "é🙂\0" * 500_000)]
    rows += [(6, "http://c/", "twice")] * 2
    archive_dir = f"{tmp_path}/web archives"
    pages_df = table(
        spark, rows, PAGE_SCHEMA, clashing=["payload", "content", "original"]
    )
    assert warc.write_archives(pages_df, archive_dir, CAPTURE_TIME) == len(rows)

    actual = warc.resolve_revisits(warc.read_archives(spark, archive_dir)).collect()
    assert Counter(
        (row.page_id, bytes(row.payload).decode()) for row in actual
    ) == Counter((page_id, html or "") for page_id, _, html in rows)
    revisits = {
        row.page_id: row.refers_to for row in actual if row.record_type == "revisit"
    }
    assert revisits == {1: 2, None: 2, 3: 4}
    assert all(row.payload_digest == format_sha1_digest(row.payload) for row in actual)
    assert all(row.payload_bytes == len(row.payload) for row in actual)
    assert {"about:blank", "http://a/%0D%0AWARC-Type:%20x"} < {
        row.url for row in actual
    }

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(rows)
        and decompressed.count(b"same") == 1
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir, CAPTURE_TIME)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, [(i, "http://a/", "abc"[: 2 + i % 2]) for i in range(4)], PAGE_SCHEMA
    )
    warc.write_archives(pages_df, str(tmp_path), CAPTURE_TIME, min_revisit_bytes=3)
    records = warc.read_archives(spark, str(tmp_path), payloads=False).collect()
    assert [row.page_id for row in records if row.record_type == "revisit"] == [1]


def test_truncated_archive_is_reported_and_fails_revisit_resolution(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        resource(b"whole") + resource(b"cut off")[:-20]
    )
    records_df = warc.read_archives(spark, str(tmp_path))
    errors = [row.problem for row in records_df.collect()]
    assert errors == [None, "the file ends inside a gzip member"]
    with pytest.raises(PySparkException, match="damaged record"):
        warc.resolve_revisits(records_df)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        warc.write_archives(
            table(spark, [], PAGE_SCHEMA), f"{tmp_path}/none", CAPTURE_TIME
        )
        == 0
    )
    assert (
        warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/none")).collect()
        == []
    )
