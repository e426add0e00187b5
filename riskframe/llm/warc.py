"""Write pages to WARC archives, and read archives with segmented records and chunked payloads.

A record's segments may be spread across files in any order. They are grouped by origin record ID, sorted by segment
number and validated against the total length. Unsegmented records are never shuffled.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.frames import with_group_aggregates, text_or_empty
from riskframe.llm.warc_format import (
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
)
from riskframe.operators.partitioning import lookup
from riskframe.sources.storage import change_suffix, materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20

# Maps each output column to its source WARC header field.
_COLUMN_TO_WARC_FIELD = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "refers_to_id": "warc-refers-to",
    "content_type": "content-type",
    "origin_id": "warc-segment-origin-id",
    "segment_no": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_METADATA_COLUMNS = (
    "file",
    "record_id",
    "record_type",
    "page_id",
    "url",
    "refers_to_id",
    "content_type",
)


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC writer settings.

    Each file contains at most ``records_per_file`` blocks of up to ``segment_bytes``, regardless of page size.
    """

    min_revisit_bytes: int = 1000
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    records_per_file: int = 8192
    captured_at: str = "1970-01-01T00:00:00Z"
    compression_level: int = 1


def _record_id(page_id: int, digest: str, segment_no: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{segment_no}').urn}>"


def _page_records(page: dict, settings: ArchiveSettings) -> Iterator[bytes]:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode()
    origin_id = _record_id(page["page_id"], digest)
    capture_fields = {
        "WARC-Date": settings.captured_at,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **capture_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["response_id"] is not None:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["response_id"], digest),
        }
        yield format_record(
            {**fields, "WARC-Type": "revisit", **revisit_fields}, _HTTP_HEADER
        )
        return

    block = _HTTP_HEADER + encode_chunked(page["payload"], settings.chunk_bytes)
    offsets = range(0, len(block), settings.segment_bytes)
    for segment_no, offset in enumerate(offsets, 1):
        if segment_no > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page["page_id"], digest, segment_no),
            }
            fields |= {**capture_fields, "WARC-Segment-Origin-ID": origin_id}
        if len(offsets) > 1:
            fields["WARC-Segment-Number"] = segment_no
        if segment_no == len(offsets) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield format_record(fields, block[offset : offset + settings.segment_bytes])


def _compress_pages(
    settings: ArchiveSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress each record into its own gzip member, omitting the final byte.

    That byte is the most significant byte of the gzip length field, so it is zero. Spark's text writer restores it as
    the line separator. This produces standard files on any file system, committed exactly once even if tasks retry.
    """
    compress = partial(zlib.compress, level=settings.compression_level, wbits=31)
    for batch in batches:
        members = (
            compress(record)
            for page in batch.to_pylist()
            for record in _page_records(page, settings)
        )
        lines = [
            (member + compress(b"") if member[-1] else member)[:-1]
            for member in members
        ]
        yield pa.record_batch({"line": pa.array(lines, pa.binary())})


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    large_pages = pages.filter(F.octet_length("payload") >= min_bytes)
    digests = materialize(
        large_pages.selectExpr(
            "page_id", "checksum", "unhex(sha2(payload, 256)) AS digest"
        )
    )
    aggregations = {"response_id": ("max", "page_id"), "n_pages": ("sum", "1")}
    duplicates = with_group_aggregates(
        digests, ["digest"], "page_id", aggregations, having="n_pages > 1"
    )
    return materialize(
        duplicates.filter("page_id < response_id")
        .select("page_id", "checksum", "response_id")
        .distinct()
    )


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is stored and the others
    become revisit records. Null html becomes an empty payload, and a null url becomes ``about:blank``. Duplicate rows
    produce duplicate records. Pages without an ID are dropped and other columns are ignored. Long pages are segmented
    without truncation, and an empty DataFrame produces no records.
    """
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("about:blank")).cast("binary").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.filter("page_id IS NOT NULL").withColumn(
        "checksum", F.xxhash64("payload")
    )
    with_revisits = payloads.join(
        _find_revisits(payloads, settings.min_revisit_bytes),
        ["page_id", "checksum"],
        "left",
    )
    lines = with_revisits.mapInArrow(
        partial(_compress_pages, settings), "line binary"
    ).selectExpr("STRING(line)")
    lines.write.option("maxRecordsPerFile", settings.records_per_file).text(
        folder, compression="none", lineSep="\0"
    )
    change_suffix(pages.sparkSession, folder, ".txt", ".warc.gz")


def _parse_warc_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "file": pa.string(),
            **dict.fromkeys(_COLUMN_TO_WARC_FIELD, pa.string()),
            "block": pa.binary(),
        }
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for fields, block in parse_records(content.as_py()):
                rows.append(
                    {
                        "file": path,
                        **{
                            name: fields.get(key)
                            for name, key in _COLUMN_TO_WARC_FIELD.items()
                        },
                        "block": block,
                    }
                )
                buffered_bytes += len(block or b"") + sum(map(len, fields.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw records from the ``.warc`` and ``.warc.gz`` files under a folder. Corrupt records have a null block.

    Each task loads one file at a time and decompresses it record by record. Spark's ``binaryFile`` source cannot read
    files larger than 2 GB.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = f"file string, {', '.join(f'{name} string' for name in _COLUMN_TO_WARC_FIELD)}, block binary"
    records = files.select("path", "content").mapInArrow(_parse_warc_files, schema)
    numeric_columns = ("page_id", "segment_no", "total_length")
    return records.withColumns(
        {name: F.col(name).try_cast("long") for name in numeric_columns}
    )


def _join_segments(segments: DataFrame) -> DataFrame:
    """Return one row per segmented record, with its ``blocks`` deduplicated and sorted by segment number."""
    grouped = segments.groupBy(
        F.coalesce("origin_id", "record_id").alias("origin_id")
    ).agg(
        F.min(F.when(F.col("origin_id").isNull(), F.struct(*_METADATA_COLUMNS))).alias(
            "head"
        ),
        F.expr(
            "array_sort(collect_set(struct(segment_no, STRING(block) AS block)))"
        ).alias("parts"),
        F.max("total_length").alias("total_length"),
    )
    problem_sql = """CASE
        WHEN exists(parts, part -> part.block IS NULL OR part.segment_no IS NULL) THEN 'damaged_record'
        WHEN size(array_distinct(parts.segment_no)) < size(parts) THEN 'conflicting_segments'
        WHEN head IS NULL OR total_length IS NULL THEN 'missing_segment'
        WHEN parts.segment_no != sequence(1L, size(parts)) THEN 'missing_segment'
        WHEN aggregate(parts, 0L, (n, part) -> n + octet_length(part.block)) != total_length THEN 'wrong_total_length'
    END"""
    metadata_exprs = (
        "origin_id AS record_id" if name == "record_id" else f"head.{name}"
        for name in _METADATA_COLUMNS
    )
    return grouped.selectExpr(
        *metadata_exprs,
        "CAST(parts.block AS ARRAY<BINARY>) AS blocks",
        f"{problem_sql} AS problem",
    )


def _extract_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
    messages = (
        None if parts is None else b"".join(parts) for parts in blocks.to_pylist()
    )
    pairs = zip(messages, is_http.to_pylist())
    return pa.array(
        (
            extract_http_payload(data) if is_http_message and data else data
            for data, is_http_message in pairs
        ),
        pa.binary(),
    )


def reassemble_records(records: DataFrame) -> DataFrame:
    """Reassemble the output of ``read_records`` into one row per logical record.

    ``payload`` is the full body with HTTP headers and chunked encoding removed. Unrecoverable records have a null
    payload and a ``problem`` code: ``damaged_record``, ``missing_segment``, ``conflicting_segments``,
    ``wrong_total_length`` or ``broken_framing``.
    """
    is_segment = F.expr(
        "origin_id IS NOT NULL OR (segment_no IS NOT NULL AND record_id IS NOT NULL)"
    )
    unsegmented = records.filter(~is_segment).selectExpr(
        *_METADATA_COLUMNS,
        "array(block) AS blocks",
        "IF(block IS NULL, 'damaged_record', NULL) AS problem",
    )
    payload = F.arrow_udf(_extract_payloads, "binary")(
        F.expr("IF(problem IS NULL, blocks, NULL)"),
        F.lower("content_type").startswith("application/http"),
    )
    decoded = unsegmented.unionByName(
        _join_segments(records.filter(is_segment))
    ).withColumn("payload", payload)
    problem_sql = (
        "coalesce(problem, IF(payload IS NULL, 'broken_framing', NULL)) AS problem"
    )
    return decoded.selectExpr(*_METADATA_COLUMNS, "payload", problem_sql)


def index_records(records: DataFrame) -> DataFrame:
    """Build a deduplicated index of the output of ``reassemble_records``, with each payload's size and hex SHA-1.

    A revisit record takes its size and digest from the referenced response, whose page ID becomes ``refers_to``. If
    that response is missing or unreadable, the revisit's ``problem`` is ``unresolved_revisit``.
    """
    with_digests = records.selectExpr(
        *("record_id", "page_id", "url", "record_type", "refers_to_id", "problem"),
        "struct(BIGINT(octet_length(payload)) AS size, sha1(payload) AS digest, page_id) AS content",
    )
    deduplicated = materialize(with_digests.distinct())
    responses = deduplicated.filter("record_type = 'response' AND problem IS NULL")
    response_lookup = responses.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.max("content").alias("content")
    )
    revisits = lookup(
        deduplicated.filter("record_type = 'revisit'").drop("content"),
        response_lookup,
        ["refers_to_id"],
        ["record_id"],
    )
    resolved = revisits.withColumns(
        {
            "refers_to": F.col("content.page_id"),
            "problem": F.expr("IF(content IS NULL, 'unresolved_revisit', problem)"),
        }
    )
    all_records = deduplicated.filter("NOT record_type <=> 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )
    return all_records.selectExpr(
        "page_id",
        "content.size AS payload_bytes",
        "content.digest AS payload_digest",
        *("record_type", "refers_to", "url", "problem"),
    )
