"""Captures written to archives and read back, on pages made up for the test."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os

import pytest

from skillgrid.llm import web_archives
from skillgrid.llm.web_archives import assemble_captures, capture_id, read_records, write_archives

SCHEMA = "capture_id bigint, url string, captured_at timestamp, request string, content_type string, payload binary, notes string, digest string"
LONG = b"<p>" + b"copied " * 20
# Text that looks like the start of a record, and bytes that are no UTF-8.
TRICKY = b"see WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1." + b"\xff\xfe\x00" * 40
PAYLOADS = {1: b"", 2: None, 3: b"short", 4: b"short", 12: LONG, 7: LONG, 8: LONG, -5: TRICKY, 6: TRICKY,
            20: b"WARC/1.", 21: b"x" * 3_000_000, 22: "fünf".encode() * 30, 23: b"\r\n\r\n" * 30}


def captures(spark, payloads):
    when = dt.datetime(2026, 1, 2, 3, 4, 5)
    rows = [(i, None if i == 2 else f"https://example.org/WARC/1.0/{i}\r\nX: y", when, f"GET /{i} HTTP/1.1\r\n\r\n", "text/html", p,
             f"note: {i}", "clash") for i, p in payloads]
    return spark.createDataFrame(rows, SCHEMA)


def expected(payloads):
    out = {}
    for i, p in payloads.items():
        same = min(j for j, q in payloads.items() if (q or b"") == (p or b""))
        again = len(p or b"") >= 100 and same != i
        out[i] = (len(p or b""), hashlib.sha256(p or b"").hexdigest(), "revisit" if again else "response", same if again else None)
    return out


@pytest.mark.parametrize("busiest", [1000, 1])
def test_round_trip(spark, tmp_path, monkeypatch, busiest):
    monkeypatch.setattr(web_archives, "BUSIEST", busiest)
    folder = str(tmp_path / "archives")
    write_archives(captures(spark, PAYLOADS.items()).repartition(3), folder)
    found = assemble_captures(read_records(spark, folder))
    rows = found.select("*", capture_id("record_id").alias("id"), capture_id("refers_to").alias("first")).collect()
    assert {r.id: (r.payload_bytes, r.payload_digest, r.record_type, r["first"]) for r in rows} == expected(PAYLOADS)
    assert len(rows) == len(PAYLOADS)
    for r in rows:
        assert r.payload == (None if r.record_type == "revisit" else PAYLOADS[r.id] or b"")
        assert r.request.http_head == f"GET /{r.id} HTTP/1.1" and r.metadata.content == f"note: {r.id}".encode()
        assert r.target_uri == (None if r.id == 2 else f"https://example.org/WARC/1.0/{r.id}%0D%0AX: y")
        assert r.recorded_at == "2026-01-02T03:04:05Z"


def test_no_rows_repeated_rows_and_null_ids(spark, tmp_path):
    write_archives(captures(spark, []), str(tmp_path / "none"))
    assert assemble_captures(read_records(spark, str(tmp_path / "none"))).count() == 0
    write_archives(captures(spark, [(1, LONG), (1, LONG), (2, LONG), (None, LONG)]), str(tmp_path / "some"))
    found = assemble_captures(read_records(spark, str(tmp_path / "some"))).select("record_id", "record_type").collect()
    assert sorted(r.record_type for r in found) == ["response", "revisit"]


def record(kind, name, block, *more):
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", f"Content-Length: {len(block)}", *more]
    return b"WARC/1.0\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    # Here the response names the request, and each record is a gzip member of its own.
    http = "Content-Type: application/http"
    records = [record("warcinfo", "<i>", b"software: made up"), record("request", "<q>", b"GET / HTTP/1.0\r\n\r\n", http),
               record("response", "<r>", b"HTTP/1.0 200 OK\r\n\r\nhi", http, "WARC-Concurrent-To: <q>"),
               record("response", "<alone>", b"HTTP/1.0 200 OK\r\n\r\n", http)]
    os.mkdir(tmp_path / "a")
    (tmp_path / "a" / "x.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    found = {r.record_id: r for r in assemble_captures(read_records(spark, str(tmp_path / "a"))).collect()}
    assert found.keys() == {"<r>", "<alone>"} and found["<alone>"].request is None and found["<r>"].metadata is None
    assert found["<r>"].request.record_id == "<q>" and found["<r>"].payload == b"hi"
    (tmp_path / "a" / "y.warc.gz").write_bytes(gzip.compress(records[2][:-12]))
    with pytest.raises(Exception, match="ends within a record"):
        read_records(spark, str(tmp_path / "a")).collect()
