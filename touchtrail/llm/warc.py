"""Read and write WARC archives in which long records are split into segments.

The reader processes each file independently and decodes unsegmented records in the same task. Only
segments are shuffled: they are grouped across files by origin record id, sorted, validated against
the declared total length, and then stripped of their chunked transfer encoding.
"""

import json
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    max_by,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchtrail.llm import warc_format
from touchtrail.llm.columns import text_bytes
from touchtrail.llm.warc_format import MalformedRecordError, parse_int64
from touchtrail.operators.skew import lookup_join
from touchtrail.sources.folders import change_extensions
from touchtrail.workspace import tabled

CAPTURE_SCHEMA = (
    "archive string, record_id string, record_type string, page_id bigint, url string, "
    "refers_to_record string, declared_digest string, segments int, payload binary, fault string"
)

_SEGMENT_SCHEMA = "archive string, origin string, number bigint, total bigint, fields string, block binary"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4_096,
    records_per_file: int = 16_384,
) -> None:
    """Write one record per page, each a gzip member, to ``.warc.gz`` files in a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the others become revisit records. A response larger
    than ``segment_bytes`` is split into continuation records, so ``records_per_file`` bounds the
    file size regardless of page length.

    A null payload is written as empty and a null URL as ``about:blank``. Whitespace and non-ASCII
    characters in URLs are percent-encoded. Null ids sort last. Duplicate rows are all written,
    other columns are ignored, and empty input produces no records.
    """
    if min(segment_bytes, chunk_bytes, records_per_file) < 1:
        raise ValueError(
            "segment_bytes, chunk_bytes and records_per_file must be positive"
        )
    url = coalesce(col(url_column).cast("string"), lit("about:blank"))
    page = struct(
        isnull(id_column).alias("is_unnumbered"),
        col(id_column).cast("bigint").alias("id"),
        url.cast("binary").alias("url"),
    )
    captures_df = pages.select(
        page.alias("page"), text_bytes(payload_column).alias("payload")
    )
    captures_df = captures_df.withColumn("digest", sha2("payload", 256))
    originals_df = (
        captures_df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    writer = _WarcWriter(date, segment_bytes, chunk_bytes)
    joined_df = lookup_join(
        captures_df, originals_df.drop("copies"), ["digest"], "left"
    )
    lines_df = _flat_map(joined_df, writer.lines, "line binary").select(
        col("line").cast("string")
    )
    lines_df.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    change_extensions(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, *paths: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB each, one ``CAPTURE_SCHEMA`` row per record.

    A record and its continuations form one row. ``payload`` is the HTTP body, the whole block for
    non-HTTP records, or null for a revisit. Corrupt records do not fail the job: missing or
    conflicting segments, a wrong total length or broken framing produce a ``fault`` and a null
    payload. If the rest of a file is unreadable, a fault row reports it. Duplicates are preserved.
    """
    files_df = (
        spark.read.format("binaryFile").load(list(paths)).select("path", "content")
    )
    unsegmented_df = _flat_map(files_df, _parse_unsegmented_records, CAPTURE_SCHEMA)
    reassembled_df = _reassemble_segments(
        _flat_map(files_df, _parse_segments, _SEGMENT_SCHEMA)
    )
    return unsegmented_df.unionByName(
        _flat_map(reassembled_df, _parse_reassembled_record, CAPTURE_SCHEMA)
    )


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record; set ``refers_to`` to that page id.

    A revisit whose original is missing from ``captures`` gets nulls and a fault.
    """
    materialized_df = tabled(captures.drop("refers_to"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = materialized_df.where(is_revisit)
    non_revisits_df = materialized_df.where(~is_revisit)
    referenced_ids_df = revisits_df.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    originals_df = non_revisits_df.join(referenced_ids_df, "record_id", "semi").select(
        col("record_id").alias("refers_to_record"),
        struct("page_id", "fault").alias("refers_to"),
        *columns,
    )
    originals_df = originals_df.dropDuplicates(["refers_to_record"])
    joined_df = lookup_join(
        revisits_df.drop(*columns), originals_df, ["refers_to_record"], "left"
    )
    original_fault = when(isnull("refers_to"), "original is missing").otherwise(
        col("refers_to.fault")
    )
    resolved_columns = {
        "fault": coalesce("fault", original_fault),
        "refers_to": col("refers_to.page_id"),
    }
    return non_revisits_df.unionByName(
        joined_df.withColumns(resolved_columns), allowMissingColumns=True
    )


@dataclass(frozen=True)
class _WarcWriter:
    date: str
    segment_bytes: int
    chunk_bytes: int

    def lines(self, **capture) -> Iterator[dict]:
        """Yield the page's records as gzip members, each without its trailing zero byte.

        Spark's text writer restores that byte as the line separator. It supports every file system
        and commits a task's files only if the task succeeds.
        """
        for record in self._records(**capture):
            member = zlib.compress(record, level=1, wbits=31)
            yield {
                "line": (member if member.endswith(b"\0") else member + _EMPTY_MEMBER)[
                    :-1
                ]
            }

    def _records(
        self, digest: str, page: dict, payload: bytes, original: dict | None
    ) -> Iterator[bytes]:
        record_id = self._record_id(page, digest)
        common_fields = {
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(page["url"], punctuation),
        }
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            **common_fields,
            "WARC-Page-ID": page["id"],
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http;msgtype=response",
        }
        if original not in (None, page):
            revisit_fields = {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(original, digest),
                "WARC-Refers-To-Target-URI": quote(original["url"], punctuation),
                "WARC-Refers-To-Date": self.date,
            }
            yield warc_format.serialize_record(fields | revisit_fields, _HTTP_HEAD)
            return

        block = _HTTP_HEAD + warc_format.encode_chunked(payload, self.chunk_bytes)
        offsets = range(0, len(block), self.segment_bytes)
        fields["WARC-Segment-Number"] = 1 if len(offsets) > 1 else None
        yield warc_format.serialize_record(fields, block[: self.segment_bytes])
        for segment_number, offset in enumerate(offsets[1:], start=2):
            continuation_fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": self._record_id(page, digest, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
            yield warc_format.serialize_record(
                continuation_fields, block[offset : offset + self.segment_bytes]
            )

    def _record_id(self, page: dict, digest: str, segment_number: int = 1) -> str:
        """Derive a deterministic id so that a revisit can reference a record from another task."""
        name = f"{self.date} {page['id']} {page['url']} {digest} {segment_number}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments into one ``block``, setting ``fault`` if they are invalid."""
    segment_number = col("number")
    distinct_df = segments.groupBy("origin", "number", "total", "fields", "block").agg(
        F.min("archive").alias("archive"), count("*").alias("copies")
    )
    grouped_df = distinct_df.groupBy("origin").agg(
        sort_array(collect_list(struct("number", "block"))).alias("parts"),
        max_by("total", "number").alias("total"),
        F.max(when(segment_number == 1, col("fields"))).alias("fields"),
        F.min("archive").alias("archive"),
        F.min("copies").alias("copies"),
    )
    # Joining as strings preserves the exact bytes and takes a single pass.
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    is_contiguous = col("parts.number") == sequence(
        lit(1), size("parts").cast("bigint")
    )
    fault = (
        when(~is_contiguous | isnull("total"), "segments are missing or in conflict")
        .when(octet_length("block") != col("total"), "wrong total length")
        .alias("fault")
    )
    return grouped_df.withColumn("block", block).select(
        "archive",
        "origin",
        "fields",
        "block",
        size("parts").alias("segments"),
        "copies",
        fault,
    )


def _parse_unsegmented_records(path: str, content: bytes) -> Iterator[dict]:
    try:
        for fields, block in warc_format.parse_records(content):
            if not _get_segment_origin_id(fields):
                is_orphan = fields.get("warc-type") == "continuation"
                yield _build_capture_row(
                    path, fields, block, 1, "no origin" if is_orphan else None
                )
    except MalformedRecordError as error:
        yield {"archive": path, "fault": str(error)}


def _parse_segments(path: str, content: bytes) -> Iterator[dict]:
    """Yield segments up to the first parse error, which ``_parse_unsegmented_records`` reports."""
    try:
        for fields, block in warc_format.parse_records(content):
            if origin := _get_segment_origin_id(fields):
                yield {
                    "archive": path,
                    "origin": origin,
                    "number": parse_int64(fields["warc-segment-number"]),
                    "total": parse_int64(fields.get("warc-segment-total-length")),
                    "fields": json.dumps(fields),
                    "block": block,
                }
    except MalformedRecordError:
        return


def _get_segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the id shared by all segments of a record, or None for an unsegmented record."""
    if "warc-segment-number" not in fields:
        return None
    is_continuation = fields.get("warc-type") == "continuation"
    return fields.get("warc-segment-origin-id" if is_continuation else "warc-record-id")


def _parse_reassembled_record(
    origin: str, fields: str | None, copies: int, **record
) -> list[dict]:
    parsed_fields = json.loads(fields) if fields else {"warc-record-id": origin}
    return [_build_capture_row(fields=parsed_fields, **record)] * copies


def _build_capture_row(
    archive: str, fields: dict[str, str], block: bytes, segments: int, fault: str | None
) -> dict:
    payload = None
    if not fault and fields.get("warc-type") != "revisit":
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        try:
            payload = warc_format.extract_http_payload(block) if is_http else block
        except MalformedRecordError as error:
            fault = str(error)
    return {
        "archive": archive,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int64(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
        "segments": segments,
        "payload": payload,
        "fault": fault,
    }


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over rows, passing columns as keyword arguments; emit batches of a few MB."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for row in batch.to_struct_array():
                for result in func(**row.as_py()):
                    buffer.append(result)
                    buffered_bytes += sum(
                        len(v) for v in result.values() if isinstance(v, (bytes, str))
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
