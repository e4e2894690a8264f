"""Test WARC round trips and error reporting for corrupt archives."""

import gzip
from collections import Counter

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from touchtrail.llm.warc import read_archives, resolve_revisits, write_archives
from touchtrail.llm.warc_format import MalformedRecordError, extract_http_payload

SCHEMA = "page_id bigint, html string, url string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING:\r\n Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=x\r\nHello\r\nA\r\n, archive!\r\n0\r\nExpires: never\r\n\r\n"
)


def make_warc_record(block, **fields):
    lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


def segments(record_id, total=len(CHUNKED_RESPONSE)):
    """Split ``CHUNKED_RESPONSE`` into 12 segments, with boundaries inside headers and chunk framing."""
    offsets = [len(CHUNKED_RESPONSE) * n // 12 for n in range(13)]
    records = [
        make_warc_record(
            CHUNKED_RESPONSE[: offsets[1]],
            Type="response",
            Record_ID=record_id,
            Segment_Number=1,
        )
    ]
    for n in range(2, 13):
        fields = {
            "Type": "continuation",
            "Segment_Origin_ID": record_id,
            "Segment_Number": n,
        }
        fields |= {"Segment_Total_Length": total} if n == 12 else {}
        records.append(
            make_warc_record(CHUNKED_RESPONSE[offsets[n - 1] : offsets[n]], **fields)
        )
    return records


def round_trip(spark, rows, output_dir, **write_options):
    write_archives(documents(spark, rows, SCHEMA), str(output_dir), **write_options)
    return resolve_revisits(read_archives(spark, str(output_dir)), "payload").collect()


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    # Synthetic payloads that mimic the surrounding WARC and chunk framing.
    payloads = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "0\r\n\r\n",
        "é\0" * 900,
    ]
    rows = [
        (n, text, "http://a.example/é b\r\nX: y") for n, text in enumerate(payloads)
    ]
    rows += [(n, text, None) for n, text in make_edge_case_rows()]
    write_options = {"segment_bytes": 701, "chunk_bytes": 97, "records_per_file": 500}
    results = round_trip(spark, rows, tmp_path / "out", **write_options)
    expected = Counter((n, (text or "").encode()) for n, text, _ in rows)
    assert Counter((row.page_id, bytes(row.payload)) for row in results) == expected
    assert {row.url for row in results} == {
        "about:blank",
        "http://a.example/%C3%A9%20b%0D%0AX:%20y",
    }
    assert {row.fault for row in results} == {None} and max(
        row.segments for row in results
    ) > 1_000
    files = [file for file in (tmp_path / "out").glob("part-*") if file.stat().st_size]
    assert len(files) > 4 and all(file.name.endswith(".warc.gz") for file in files)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deduplicates_payloads_of_at_least_100_bytes_as_revisit_records(
    spark, tmp_path
):
    texts = ["é" * 50, "x" * 99, generate_text(1, 400)]
    rows = [(n, texts[n % 3], f"http://{n}.example/") for n in reversed(range(300))]
    results = round_trip(
        spark, [*rows, (None, texts[0], None)], tmp_path / "out", segment_bytes=500
    )
    expected = {n: None if n < 3 or n % 3 == 1 else n % 3 for n in range(300)} | {
        None: 0
    }
    assert (
        len(results) == 301
        and {row.page_id: row.refers_to for row in results} == expected
    )
    assert all(
        (row.record_type == "response") == (row.refers_to is None) for row in results
    )
    assert all(row.payload == texts[(row.page_id or 0) % 3].encode() for row in results)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip(spark, [], tmp_path / "out") == []


def test_reassembles_and_validates_segments_across_files(spark, tmp_path):
    # The corrupt records below are synthetic.
    conflicting_segment = make_warc_record(
        b"other", Type="continuation", Segment_Origin_ID="conflict", Segment_Number=2
    )
    records = [
        *segments("sound"),
        *segments("twice") * 2,
        *segments("headless")[1:],
        *segments("tailless")[:-1],
        *(segment for n, segment in enumerate(segments("gap")) if n != 4),
        *segments("conflict"),
        conflicting_segment,
        *segments("short", total=len(CHUNKED_RESPONSE) + 1),
        make_warc_record(
            CHUNKED_HEADERS + b"9\r\nabc\r\n0\r\n\r\n",
            Type="response",
            Record_ID="framing",
        ),
        make_warc_record(b"", Type="revisit", Record_ID="orphan", Refers_To="nobody"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::-2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[-2::-2])))
    (tmp_path / "c.warc").write_bytes(
        make_warc_record(CHUNKED_RESPONSE, Record_ID="whole") + records[0][:-9]
    )
    results = resolve_revisits(read_archives(spark, str(tmp_path)), "payload").collect()
    segment_error = "segments are missing or in conflict"
    assert Counter(
        (row.record_id, row.fault or bytes(row.payload)) for row in results
    ) == {
        ("sound", b"Hello, archive!"): 1,
        ("twice", b"Hello, archive!"): 2,
        ("whole", b"Hello, archive!"): 1,
        **{
            (record_id, segment_error): 1
            for record_id in ("headless", "tailless", "gap", "conflict")
        },
        ("short", "wrong total length"): 1,
        ("framing", "broken chunk framing"): 1,
        ("orphan", "original is missing"): 1,
        (None, "archive ends inside a record"): 1,
    }


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc", b"x\r\n", b"ffffffffffffffffff\r\na\r\n0\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_returns_non_chunked_body_unchanged():
    assert extract_http_payload(b"HTTP/1.0 200 OK\n\n3\r\nabc") == b"3\r\nabc"
