"""Web archives (WARC): writing captures, reading records back, and putting each capture together.

A capture is what happened when a page was fetched: the request, the response
and notes about it. An archive keeps these as separate records, which name each
other by WARC-Concurrent-To. A payload that an earlier capture already has is
not stored again: a revisit record names the response that holds it.

Archives are gzip files of any size. Spark's text reader cuts them at the mark
that starts a record, so a task holds a record at a time, not a file; where a
page happens to contain that mark, the record's length says how to join it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm.common import stored

#: Payloads with fewer bytes are always stored.
LEAST_REVISIT_BYTES = 100
#: Payloads with the most copies, whose first captures are sent to every task instead of joined by key.
BUSIEST = 1000

_MARK = "WARC/1."
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = ("archive string, record_type string, record_id string, concurrent_to string, refers_to string, "
                  "target_uri string, recorded_at string, named_digest string, http_head string, content binary")


# ------------------------------------------------------------------- writing

def _record_id(capture: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), capture.cast("string"), F.lit(f":{kind}>"))


def capture_id(record_id: Column) -> Column:
    """The id of the capture that a record written by `write_archives` belongs to."""
    return F.regexp_extract(record_id, r"^<urn:capture:(-?\d+):", 1).try_cast("bigint")


def _one_line(value: Column) -> Column:
    return F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _record(kind: Column, headers: dict[str, Column], content_type: str, block: Column) -> Column:
    """A record but for its last line end; headers without a value are left out."""
    named = {"WARC-Type": kind, **headers, "Content-Type": F.lit(content_type),
             "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), _one_line(value), F.lit("\r\n")), F.lit("")) for name, value in named.items()]
    head = F.concat(F.lit(f"{_MARK}1\r\n"), *lines, F.lit("\r\n")).cast("binary")
    # Bytes of any kind pass through text as they are.
    return F.concat(head, block, F.lit("\r\n").cast("binary")).cast("string")


def with_first_capture(captures: DataFrame) -> DataFrame:
    """`captures` (capture_id, payload, ...) with `digest` and `first_id`, the smallest id with an equal payload.

    `first_id` is null for payloads that occur once or are shorter than
    LEAST_REVISIT_BYTES. Only payloads with copies are joined. Captures of the
    BUSIEST ones find theirs without a shuffle and are then spread evenly, so a
    page that makes up much of the archive does not end up in one task.
    """
    sized = captures.withColumn("digest", F.sha2("payload", 256))
    repeated = stored(sized.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min("capture_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    busiest = repeated.orderBy(F.desc("copies"), "digest").limit(BUSIEST).select("digest", F.col("first_id").alias("busy_id"))
    known = sized.join(F.broadcast(busiest), "digest", "left")
    key = F.when(F.col("busy_id").isNull(), F.col("digest")).otherwise(F.col("capture_id").cast("string"))
    rest = repeated.select(F.col("digest").alias("key"), "first_id")
    return (known.withColumn("key", key).join(rest, "key", "left")
            .withColumn("first_id", F.coalesce("busy_id", "first_id")).drop("key", "busy_id"))


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write a request, a response or revisit, and a metadata record for each capture to new archives in `folder`.

    `captures` has capture_id, url, captured_at (timestamp), request (the HTTP
    request), content_type, payload (binary) and notes ("name: value" lines);
    nulls count as empty, a null url is left out. Captures without an id take no
    part, and those that share one come back as one.
    """
    whole = captures.where(F.col("capture_id").isNotNull()).select(
        "capture_id", "url", "captured_at", "content_type",
        F.coalesce("payload", F.lit("").cast("binary")).alias("payload"),
        *[F.coalesce(c, F.lit("")).cast("binary").alias(c) for c in ("request", "notes")])
    placed = with_first_capture(whole)
    me, first = F.col("capture_id"), F.col("first_id")
    again = first.isNotNull() & (first != me)
    shared = {"WARC-Target-URI": F.col("url"),
              "WARC-Date": F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    part_of = {**shared, "WARC-Concurrent-To": _record_id(me, "response")}
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: "), _one_line(F.coalesce("content_type", F.lit(""))),
                    F.lit("\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n")).cast("binary")
    response = _record(
        F.when(again, "revisit").otherwise("response"),
        {"WARC-Record-ID": _record_id(me, "response"), **shared,
         "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
         "WARC-Refers-To": F.when(again, _record_id(first, "response")),
         "WARC-Profile": F.when(again, F.lit(_IDENTICAL))},
        "application/http; msgtype=response", F.when(again, head).otherwise(F.concat(head, F.col("payload"))))
    request = _record(F.lit("request"), {"WARC-Record-ID": _record_id(me, "request"), **part_of},
                      "application/http; msgtype=request", F.col("request"))
    notes = _record(F.lit("metadata"), {"WARC-Record-ID": _record_id(me, "metadata"), **part_of},
                    "application/warc-fields", F.col("notes"))
    (placed.select(F.explode(F.array(request, response, notes)).alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(folder))


# ------------------------------------------------------------------- reading

def _parsed(archive: str, record: bytes) -> tuple | None:
    """A record's columns, or None while more of it has to follow."""
    head, end, rest = record.partition(b"\r\n\r\n")
    if not end:
        return None
    # The first line is what is left of the version.
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), value.strip())
    length = int(fields.get("content-length", 0))
    if len(rest) < length:
        return None
    content, http_head = rest[:length], None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, _, content = content.partition(b"\r\n\r\n")
        http_head = http_head.decode("utf-8", "replace")
    return (archive, fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-concurrent-to"),
            fields.get("warc-refers-to"), fields.get("warc-target-uri"), fields.get("warc-date"),
            fields.get("warc-payload-digest"), http_head, content)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    archive, begun = None, []
    for batch in batches:
        found = []
        for path, piece in zip(batch["archive"], batch["piece"]):
            if path != archive:
                if begun:
                    raise ValueError(f"{archive} ends within a record")
                archive = path
                # What comes before the first mark of a file is no record.
                continue
            begun.append(piece)
            record = _parsed(archive, _MARK.encode().join(begun))
            if record:
                found.append(record)
                begun = []
        yield pd.DataFrame(found, columns=[c.split()[0] for c in _RECORD_SCHEMA.split(", ")])
    if begun:
        raise ValueError(f"{archive} ends within a record")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the gzip archives in `folder`, in no set order.

    `content` is the payload of HTTP records, whose head is in `http_head`, and
    the whole block of others. An archive that ends within a record fails.
    """
    pieces = spark.read.option("lineSep", _MARK).option("pathGlobFilter", "*.gz").text(folder)
    return pieces.select(F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("piece")).mapInPandas(
        _records, _RECORD_SCHEMA)


def assemble_captures(records: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per transaction with a response or revisit, joined with its request and metadata records.

    Records belong together when they name the same record in WARC-Concurrent-To
    or are the one named, so one pass over the archives and one shuffle by that
    name join all three kinds. Returns record_id, record_type, target_uri,
    recorded_at, refers_to, payload_bytes and payload_digest (of the full
    payload, for revisits too), http_head, payload (null for revisits; left out
    and not shuffled without `payloads`), and the structs request and metadata
    (record_id, http_head, content), null where missing. Of several records of
    one kind in a transaction, that with the smallest id counts.
    """
    revisit = F.col("record_type") == "revisit"
    stated = F.regexp_extract("http_head", r"(?i)(?:^|\n)content-length: *(\d+)", 1).try_cast("bigint")
    response = F.struct(
        "record_id", "record_type", "target_uri", "recorded_at", "refers_to",
        F.when(revisit, stated).otherwise(F.octet_length("content")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("named_digest", "^sha256:", "")).otherwise(F.sha2("content", 256)).alias("payload_digest"),
        "http_head", *([F.when(~revisit, F.col("content")).alias("payload")] if payloads else []))
    other = F.struct("record_id", "http_head", "content")
    kinds = {"response": (response, ("response", "revisit")), "request": (other, ("request",)), "metadata": (other, ("metadata",))}
    linked = records.select(F.coalesce("concurrent_to", "record_id").alias("transaction"), *[
        F.when(F.col("record_type").isin(*types), row).alias(kind) for kind, (row, types) in kinds.items()])
    return (linked.groupBy("transaction").agg(*[F.min(kind).alias(kind) for kind in kinds])
            .where(F.col("response").isNotNull()).select("response.*", "request", "metadata"))
