"""Test that pages round-trip through WARC files and that corrupt archives are detected and reported."""

import collections
import gzip
import io
import random
import zlib

import pytest
from pyspark.sql.functions import count_distinct, lit

from anchorline.llm.warc import (
    read_payloads,
    read_records,
    resolve_revisits,
    write_archives,
)
from anchorline.llm.warc_records import (
    format_record,
    extract_http_payload,
    build_http_response,
    parse_records,
    sha1_base32,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark, tmp_path):
    long_text = generate_text(random.Random(5), 30_000)
    # Synthetic pages, one of which mimics WARC and HTTP chunk framing.
    html = {
        -3: long_text,
        1: None,
        2: "",
        3: "a\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0é😀",
        4: long_text,
        5: "x" * 999,
        2**62: long_text,
    }
    rows = [
        (page_id, f"http://example.com/{page_id} é\r\nWARC-Type: x", text)
        for page_id, text in html.items()
    ]
    rows += [(None, None, "no id"), rows[0], (5, None, None), (6, None, "no url")]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "payload", "refers_to"], lit(1))
    )
    write_archives(
        pages_df,
        str(tmp_path / "out"),
        segment_bytes=1000,
        chunk_bytes=77,
        archive_bytes=50_000,
    )

    records = resolve_revisits(read_payloads(spark, str(tmp_path / "out"))).collect()
    html |= {1: "", 6: "no url"}
    assert sorted((row.page_id, row.payload.decode()) for row in records) == sorted(
        html.items()
    )
    assert {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    } == {2: 1, 4: -3, 2**62: -3}
    assert all(
        (row.payload_bytes, row.payload_digest)
        == (len(row.payload), sha1_base32(row.payload))
        for row in records
    )
    assert not any(row.problem for row in records)
    continuations_df = read_records(spark, str(tmp_path / "out")).where(
        "record_type = 'continuation'"
    )
    assert (
        continuations_df.groupBy("origin_id")
        .agg(count_distinct("file").alias("files"))
        .where("files > 1")
        .count()
        == 1
    )

    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert (
                len(list(parse_records(io.BytesIO(decompressor.decompress(remaining)))))
                == 1
                and decompressor.eof
            )
            remaining = decompressor.unused_data


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", "ab" if n < 2 else "abc") for n in range(4)], PAGE_SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=3)
    records = read_payloads(spark, str(tmp_path / "out")).orderBy("page_id").collect()
    assert [row.record_type for row in records] == ["response"] * 3 + ["revisit"]


def test_streaming_returns_same_records_without_loading_whole_files(spark, tmp_path):
    # Synthetic pages with blank lines in every position where the reader splits its input.
    html = [
        generate_text(random.Random(2), 9000),
        "",
        "\r\n",
        "\r\n" * 5,
        "a\r\n\r\nWARC/1.1\r\n\r",
        "\ufeffé\r\n\r\n",
        "",
    ]
    path = str(tmp_path / "a b+c")
    write_archives(
        spark.createDataFrame(
            [(n, "u", text) for n, text in enumerate(html)], PAGE_SCHEMA
        ),
        path,
        1001,
        77,
    )
    expected = collections.Counter(read_records(spark, path).collect())
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 10)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert (
        collections.Counter(read_records(session, path, stream=True).collect())
        == expected
    )
    assert len(expected) > len(html) and not any(row.problem for row in expected)


@pytest.mark.parametrize("length", [-1, 10**15])
def test_invalid_content_length_raises(length):
    # A synthetic record, deliberately corrupted.
    record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\nabc\r\n\r\n" % length
    with pytest.raises(ValueError):
        list(parse_records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(record)))))


@pytest.mark.parametrize("stream", [False, True])
def test_empty_input_returns_no_rows(spark, tmp_path, stream):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "out"))
    assert (
        resolve_revisits(read_payloads(spark, str(tmp_path / "out"), stream)).collect()
        == []
    )


def segment(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    if segment_number > 1:
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id}{segment_number}",
            "WARC-Segment-Origin-ID": origin_id,
        }
    return format_record(
        headers
        | {
            "warc-segment-number": segment_number,
            "WARC-Segment-Total-Length": total_length,
        },
        block,
    )


@pytest.mark.parametrize("stream", [False, True])
def test_reports_corrupt_archives(spark, tmp_path, stream):
    # All of these records are synthetic, and most are deliberately corrupted.
    plain_records = [
        segment("whole", 3, b"c", 3),
        segment("whole", 1, b"a"),
        segment("whole", 2, b"b"),
    ]
    plain_records += [
        segment("gap", 1, b"a"),
        segment("gap", 3, b"c", 2),
        segment("open", 1, b"a"),
    ]
    plain_records += [
        segment("short", 1, b"a"),
        segment("short", 2, b"b", 3),
        segment("headless", 2, b"b", 1),
    ]
    plain_records += [
        segment("torn", 1, b"a"),
        segment("torn", 2, b"b", 2),
        segment("torn", 2, b"B", 2),
    ]
    gzip_records = [
        segment("whole", 2, b"b"),
        format_record(
            {
                "WARC-Record-ID": "altered",
                "WARC-Payload-Digest": f"sha1:{sha1_base32(b'a')}",
            },
            b"b",
        ),
        format_record(
            {"WARC-Record-ID": "cut", "Content-Type": "application/http"},
            build_http_response(b"abc", 2)[:-8],
        ),
        format_record(
            {"WARC-Record-ID": "lost", "WARC-Type": "revisit", "WARC-Refers-To": "gap"},
            b"",
        ),
        segment("truncated", 1, b"abcdefghij")[:-9],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    records = resolve_revisits(read_payloads(spark, str(tmp_path), stream)).collect()
    assert {row.record_id: row.problem or row.payload for row in records} == {
        "whole": b"abc",
        **dict.fromkeys(["gap", "open", "headless"], "missing segment"),
        "short": "wrong total length",
        "torn": "conflicting segments",
        "altered": "wrong payload digest",
        "cut": "broken chunked framing",
        "lost": "revisit of an unknown record",
        None: "unreadable file: the file ends within a record",
    }


def test_decodes_chunked_transfer_encoding():
    headers = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\n\r\n"
    body = b"A;name=value\r\n0123456789\r\n2 \r\n\r\n\r\n0\r\nTrailer: 1\r\n\r\n"
    assert extract_http_payload(headers + body) == b"0123456789\r\n"
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\na\r\n") == b"1\r\na\r\n"
    with pytest.raises(ValueError):
        extract_http_payload(headers + b"3\r\nab\r\n0\r\n\r\n")
