"""Web captures in WARC files, and transactions put together from their records.

Each capture is written as a request, a response and a metadata record. The
request and the metadata name the response they are concurrent to. A payload
that an earlier capture has already stored becomes a revisit without content.
Files are written and read by Spark's text source, with record boundaries for
line breaks, so they can be in any storage that Spark reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.operators.joins import lookup_join

VERSION = "WARC/1.1\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, type string, concurrent_to string, uri string, fields map<string,string>, "
    "http string, payload binary, payload_bytes long, payload_digest string"
)


def record(kind: str | Column, record_id: Column, fields: dict[str, Column | str], block: Column) -> Column:
    """One WARC record without its final line breaks. Fields that are null are left out."""
    named = {"WARC-Type": kind, "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), record_id, F.lit(">")), **fields}
    lines = [F.coalesce(F.concat(F.lit(f"{n}: "), v if isinstance(v, Column) else F.lit(v), F.lit("\r\n")), F.lit("")) for n, v in named.items()]
    return F.concat(F.lit(VERSION), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def originals(captures: DataFrame, least_bytes: int) -> DataFrame:
    """``(capture_id, original)`` for captures whose payload of ``least_bytes`` or more one with a smaller id has."""
    digests = captures.where(F.octet_length("payload") >= least_bytes).select("capture_id", F.sha2("payload", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("capture_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return lookup_join(digests, first, "digest").where("capture_id <> original").select("capture_id", "original").distinct()


def write_archives(captures: DataFrame, folder: str, *, least_bytes: int = 100) -> None:
    """Write ``(capture_id, url, payload)`` as compressed WARC files into a new folder.

    Of captures with equal payloads of ``least_bytes`` or more, that with the
    smallest id is a response and the others revisit it. Null payloads are
    empty. A null id or url is left out of the records. Blanks and control
    characters in a url become ``%20``.
    """
    safe = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    rows = captures.select("capture_id", safe.alias("url"), F.coalesce("payload", F.lit("")).alias("payload"))
    revisits = originals(rows, least_bytes).select(F.col("capture_id").alias("again"), "original")
    rows = lookup_join(rows, revisits, F.col("capture_id") == F.col("again"), "left")
    # The ids are drawn once for each row, before its three records are made.
    ids = [F.expr("uuid()").alias(f"{kind}_id") for kind in ("request", "response", "metadata")]
    rows = rows.select("*", *ids, F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at"))
    again = F.col("again").isNotNull()
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.col("at")}
    concurrent = common | {"WARC-Concurrent-To": F.concat(F.lit("<urn:uuid:"), "response_id", F.lit(">"))}
    host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))
    request = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    response = common | {
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.sha2("payload", 256)),
        "WARC-Profile": F.when(again, F.lit(SAME_PAYLOAD)),
        "Content-Type": "application/http; msgtype=response",
    }
    records = F.array(
        record("request", F.col("request_id"), concurrent | {"Content-Type": "application/http; msgtype=request"}, request),
        record(F.when(again, F.lit("revisit")).otherwise(F.lit("response")), F.col("response_id"), response, F.when(again, http).otherwise(F.concat(http, "payload"))),
        record("metadata", F.col("metadata_id"), concurrent | {"Content-Type": "application/warc-fields"}, F.concat(F.lit("capture: "), F.coalesce(F.col("capture_id").cast("string"), F.lit("")), F.lit("\r\n"))),
    )
    rows.select(F.explode(records)).write.text(folder, compression="gzip", lineSep="\r\n\r\n")


def framed(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record, from what lies between the version lines.

    A block that holds such a line comes in several chunks, which its length puts together again.
    """
    fields, parts, missing = {}, [], 0
    for chunk in chunks:
        if missing > 0:
            parts += [VERSION.encode(), chunk]
            missing -= len(VERSION) + len(chunk)
        elif chunk:
            head, _, block = chunk.partition(b"\r\n\r\n")
            pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
            fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
            parts, missing = [block], int(fields["content-length"]) - len(block)
        else:
            continue
        if missing <= 0:
            yield fields, b"".join(parts)[: int(fields["content-length"])]


def read_archives(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """The records of the compressed WARC files in a folder.

    ``http`` is the head of an HTTP message and ``payload`` its body, or the
    whole block of other records. Size and digest are taken of the body that
    the file holds, but the digest of a revisit is the one it declares. Without
    ``payloads``, bodies of responses are measured but not returned.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        schema = pa.schema([
            ("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("uri", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
            ("http", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ])
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        for fields, block in framed(value.as_py() for batch in batches for value in batch.column(0)):
            http, kind = None, fields.get("warc-type")
            if fields.get("content-type", "").startswith("application/http"):
                head, _, block = block.partition(b"\r\n\r\n")
                http = head.decode("utf-8", "replace")
            digest = fields.get("warc-payload-digest", "").rpartition(":")[2] if kind == "revisit" else hashlib.sha256(block).hexdigest()
            kept = block if payloads or kind != "response" else None
            rows.append((fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-target-uri"), list(fields.items()), http, kept, len(block), digest))
            held += 1000 + len(kept or b"")
            if held > 16_000_000:
                yield table()
                rows, held = [], 0
        if rows:
            yield table()

    return spark.read.text(folder, lineSep=VERSION).select(F.col("value").cast("binary")).mapInArrow(parse, RECORD)


def transactions(records: DataFrame) -> DataFrame:
    """One row for each capture: ``response`` with the ``request`` and ``metadata`` records concurrent to it.

    A response or revisit without such records has nulls there; of several,
    that with the smallest record id counts.
    """
    whole = F.struct(*records.columns)
    responses = records.where(F.col("type").isin("response", "revisit")).select("record_id", whole.alias("response"))
    parts = records.where("concurrent_to is not null").select("concurrent_to", "type", "record_id", F.struct(*[c for c in records.columns if c != "fields"]).alias("part"))
    around = parts.groupBy(F.col("concurrent_to").alias("record_id")).agg(
        *[F.min_by(F.when(F.col("type") == kind, F.col("part")), F.when(F.col("type") == kind, F.col("record_id"))).alias(kind) for kind in ("request", "metadata")]
    )
    return responses.join(around, "record_id", "left").select("request", "response", "metadata")


def capture_id(transaction_metadata: Column) -> Column:
    """The id that ``write_archives`` noted in a metadata record."""
    noted = F.regexp_extract(transaction_metadata["payload"].cast("string"), r"capture: ([^\r\n]*)", 1)
    return F.when(noted != "", noted)
