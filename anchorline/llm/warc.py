"""Write pages as WARC files, and read payloads back from segmented, chunk-encoded records."""

import datetime
import gzip
import io
import itertools
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    element_at,
    length,
    lit,
    replace,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from anchorline.concurrency import run_in_parallel
from anchorline.llm.arrays import split_batches
from anchorline.llm.frames import (
    clean_text,
    salted_join,
    deduplicate_by_id,
    filter_shared_keys,
)
from anchorline.llm.warc_records import (
    format_record,
    extract_http_payload,
    build_http_response,
    parse_records,
    sha1_base32,
)
from anchorline.sources.files import Folder
from anchorline.sources.scratch import materialize

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
ARCHIVE_BYTES = 128 << 20

# Renames are I/O-bound, so run several concurrently.
_MAX_CONCURRENT_RENAMES = 16
_HEADER_DELIMITER = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps each column read verbatim from the record header to its WARC field name.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_HEADER_COLUMNS = [
    "page_id",
    "url",
    "record_type",
    "content_type",
    "stated_digest",
    "refers_to_id",
    "file",
]
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in [*_TEXT_FIELDS, "file", "problem"]),
        ("block", pa.binary()),
    ]
)
_DECODED_SCHEMA = pa.schema(
    {
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    min_revisit_bytes: int = 0,
) -> None:
    """Write a record for each page (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in the new folder ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as
    a response and the others as revisit records. Responses longer than ``segment_bytes`` are split into continuation
    records, which may end up in the next file. Each record is a separate gzip member, and the page ID is stored in
    the ``Page-ID`` field.

    Null ``html`` is written as an empty payload, and a missing ``url`` as ``about:blank``. Rows with a null
    ``page_id`` are dropped and duplicate IDs are deduplicated, keeping the greatest ``html``. Other columns are
    ignored.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        clean_text("html").cast("binary").alias("payload"),
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")
    digests_df = pages.where(length("payload") >= min_revisit_bytes).select(
        "page_id", unhex(sha2("payload", 256)).alias("digest")
    )
    duplicates_df = filter_shared_keys(
        materialize(digests_df, "payload-digests"), "digest", "page_id"
    ).where("least < page_id")
    revisits_df = materialize(
        duplicates_df.select("page_id", col("least").alias("refers_to")), "revisits"
    )
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_gzip_members(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "payload"):
            records_by_page = (
                _build_page_records(page, date, segment_bytes, chunk_bytes)
                for page in batch.to_pylist()
            )
            yield pa.record_batch(
                {
                    "value": [
                        _gzip_without_last_byte(record)
                        for page_records in records_by_page
                        for record in page_records
                    ]
                }
            )

    gzip_members_df = pages.join(revisits_df, "page_id", "left").mapInArrow(
        build_gzip_members, "value binary"
    )
    writer = gzip_members_df.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", max(archive_bytes // segment_bytes, 1)).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)

    def rename_part_file(name: str) -> None:
        folder.rename(name, name.removesuffix(".txt") + ".warc.gz")

    run_in_parallel(
        pages.sparkSession,
        rename_part_file,
        folder.glob("part-*.txt"),
        at_once=_MAX_CONCURRENT_RENAMES,
    )


def _make_record_id(page_id: int, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{segment}').urn}>"


def _build_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", string.punctuation),
    }
    first_record_fields = common_fields | {
        "WARC-Record-ID": _make_record_id(page["page_id"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is not None:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["refers_to"]),
        }
        yield format_record(
            {"WARC-Type": "revisit"} | first_record_fields | revisit_fields, b""
        )
        return
    message = build_http_response(page["payload"], chunk_bytes)
    first_block, *continuation_blocks = (
        message[start : start + segment_bytes]
        for start in range(0, len(message), segment_bytes)
    )
    response_fields = {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Segment-Number": 1 if continuation_blocks else None,
    }
    yield format_record(
        {"WARC-Type": "response"} | first_record_fields | response_fields, first_block
    )
    for segment_number, block in enumerate(continuation_blocks, 2):
        continuation_fields = {
            "WARC-Record-ID": _make_record_id(page["page_id"], segment_number),
            "WARC-Segment-Origin-ID": first_record_fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(message) if segment_number > len(continuation_blocks) else None
            ),
        }
        yield format_record(
            {"WARC-Type": "continuation"} | common_fields | continuation_fields, block
        )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark's text writer adds back as the line separator.

    That byte is the most significant byte of the uncompressed size. In the rare case that it isn't zero, an empty
    gzip member is appended first.
    """
    member = zlib.compress(record, 3, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def read_records(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path``, returning one row per record with its raw ``block``.

    Each task holds one whole file in memory as stored on disk. If a file is corrupt, records before the error are
    kept and the remainder is reported as a single row with only ``file`` and ``problem`` set.

    With ``stream``, Spark decompresses ``.gz`` files while reading, so a task holds only one batch of records and the
    files can be any size. Corrupt gzip data then fails the job, since it is indistinguishable from a read failure.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    fragments_df = files_df.select("path", "content")
    if stream:
        gzip_fragments_df = spark.read.text(
            path,
            lineSep=_HEADER_DELIMITER.decode(),
            pathGlobFilter="*.gz",
            recursiveFileLookup=True,
        )
        other_files_df = files_df.where("_metadata.file_name NOT LIKE '%.gz'").select(
            "path", "content"
        )
        # Unlike ``path``, the metadata column is percent-encoded.
        file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        fragments_df = other_files_df.union(
            gzip_fragments_df.select(file_path, col("value").cast("binary"))
        )
    numeric_columns = {
        name: col(name).try_cast("long")
        for name in ("page_id", "segment", "total_length")
    }
    return fragments_df.mapInArrow(
        _parse_files, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(numeric_columns)


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for file_path, file_fragments in itertools.groupby(
        fragments, lambda fragment: fragment["path"]
    ):
        for row in _parse_file_records(
            file_path, (fragment["content"] for fragment in file_fragments)
        ):
            rows.append(row)
            buffered_bytes += len(row["block"]) + 512
            if buffered_bytes > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


class _ConcatenatedStream(io.RawIOBase):
    """A stream that rejoins a file's blank-line-delimited fragments.

    The fragments arrive in order because Spark never splits a gzip file across partitions.
    """

    def __init__(self, fragments: Iterator[bytes]):
        self._pieces = fragments
        self._current = io.BytesIO(next(fragments))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (fragment := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(_HEADER_DELIMITER + fragment)
        return bytes_read


def _parse_file_records(file_path: str, fragments: Iterator[bytes]) -> Iterator[dict]:
    stream = io.BufferedReader(_ConcatenatedStream(fragments), 1 << 16)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for fields, block in parse_records(stream):
            yield {
                column: fields.get(name) for column, name in _TEXT_FIELDS.items()
            } | {"file": file_path, "block": block}
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"file": file_path, "block": b"", "problem": f"unreadable file: {error}"}


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Merge the segments of each record into one row with the full ``block``. Unsegmented records are not shuffled.

    Segments may arrive in any order and from any file, and exact duplicates are dropped. ``problem`` is set if segment
    numbers are not consecutive from 1, the last segment has no total length, or the block lengths don't sum to it.
    """
    segments_df = records.where("segment IS NOT NULL").withColumn(
        "record_id", coalesce("origin_id", "record_id")
    )
    grouped_df = segments_df.groupBy("record_id").agg(
        F.min(when(col("segment") == 1, struct(*_HEADER_COLUMNS))).alias("header"),
        array_sort(collect_set(struct("segment", "total_length", "block"))).alias(
            "parts"
        ),
    )
    expected_length = element_at("parts.total_length", -1)
    actual_length = aggregate(
        "parts.block", lit(0).cast("long"), lambda acc, block: acc + length(block)
    )
    problem = (
        when(
            size(array_distinct("parts.segment")) < size("parts"),
            "conflicting segments",
        )
        .when(
            (col("parts.segment") != sequence(lit(1), size("parts")))
            | expected_length.isNull(),
            "missing segment",
        )
        .when(actual_length != expected_length, "wrong total length")
    )
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    merged_df = grouped_df.select(
        "record_id", "header.*", block.alias("block"), problem.alias("problem")
    )
    return records.where("segment IS NULL").select(merged_df.columns).union(merged_df)


def read_payloads(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read one row per reassembled record under ``path``, with HTTP headers and transfer encoding removed.

    The columns are ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to_id``, ``file``, ``payload``,
    ``payload_bytes``, ``payload_digest`` and ``problem``. Corrupt records, including those that don't match their
    declared base32 SHA-1 digest, have a ``problem`` and a null payload. Revisit records have a null payload until
    :func:`resolve_revisits` is applied. For large files, set ``stream`` as in :func:`read_records`.
    """
    passthrough_columns = [
        "record_id",
        "page_id",
        "url",
        "record_type",
        "refers_to_id",
        "file",
    ]

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "block"):
            records = batch.select(
                ["record_type", "content_type", "stated_digest", "block", "problem"]
            ).to_pylist()
            decoded = pa.RecordBatch.from_pylist(
                [_decode_payload(**record) for record in records], _DECODED_SCHEMA
            )
            yield pa.record_batch(
                batch.select(passthrough_columns).columns + decoded.columns,
                passthrough_columns + _DECODED_SCHEMA.names,
            )

    records_df = reassemble_segments(read_records(spark, path, stream))
    schema = (
        records_df.select(passthrough_columns).schema.toDDL()
        + ", "
        + from_arrow_schema(_DECODED_SCHEMA).toDDL()
    )
    return records_df.mapInArrow(decode_batches, schema)


def _decode_payload(
    record_type: str,
    content_type: str | None,
    stated_digest: str | None,
    block: bytes,
    problem: str | None,
):
    if problem or record_type == "revisit":
        return {"problem": problem}
    try:
        payload = (
            extract_http_payload(block)
            if (content_type or "").startswith("application/http")
            else block
        )
    except ValueError as error:
        return {"problem": str(error)}
    digest = sha1_base32(payload)
    algorithm, _, expected_digest = (stated_digest or "").upper().partition(":")
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return {"problem": "wrong payload digest"}
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def resolve_revisits(payloads: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced record, and add that record's page ID as ``refers_to``.

    Drop ``payload`` first if only its size and digest are needed. ``problem`` is set on revisits that refer to a
    missing or corrupt record.
    """
    payloads = materialize(payloads, "payloads")
    payload_columns = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in payloads.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals_df = (
        payloads.where(~is_revisit & col("problem").isNull())
        .select(
            col("record_id").alias("refers_to_id"),
            col("page_id").alias("refers_to"),
            *payload_columns,
        )
        .dropDuplicates(["refers_to_id"])
        .withColumn("_found", lit(True))
    )
    revisits_df = salted_join(
        payloads.where(is_revisit).drop(*payload_columns),
        originals_df,
        "refers_to_id",
        ["record_id"],
        "left",
    )
    problem = coalesce(
        "problem", when(col("_found").isNull(), "revisit of an unknown record")
    )
    revisits_df = revisits_df.withColumn("problem", problem).drop("_found")
    return payloads.where(~is_revisit).unionByName(
        revisits_df, allowMissingColumns=True
    )
