"""WARC archives that hold every payload once: writing, reading and resolving revisit records.

Crawls fetch many pages whose payload is already archived. Headers, which are
short, meet by payload digest, and the record with the smallest page id keeps its
payload as a ``response``. All others become ``revisit`` records that name it.
Payloads are never shuffled for this. Every record gets headers of its own, and
the archives can be read by any WARC tool once they are decompressed.

A reader that needs the payload of a revisit joins it to the response it names.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.plans.broadcast import bounded_broadcast, settle

# Records of one archive file, which one task reads whole.
FILE_RECORDS = 5_000
# Repeated payloads whose headers are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
# Bytes of payload that a reader hands on at a time.
BATCH_BYTES = 4 << 20

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "page_id bigint, record_type string, record_id string, url string, refers_to_record string, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers give it."""
    digits = F.sha1(payload)
    # Ten hexadecimal digits are eight of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in range(1, 40, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, location: str, least_bytes: int = 1) -> None:
    """Write a WARC record for every row of ``pages`` to gzip-compressed archives in the new folder ``location``.

    ``pages`` has page_id, url and html; other columns are ignored. Of records
    with equal payloads of at least ``least_bytes``, the one with the smallest
    page_id is a response and the others revisit it; smaller payloads are always
    responses, and so are rows without a page_id and rows that repeat the first
    one's. A null html is an empty payload, and a null url leaves its header out.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": payload_digest(F.col("payload")), "bytes": F.octet_length("payload")})

    headers = rows.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull())
    groups = headers.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies"))
    repeated = bounded_broadcast(settle(groups.where("copies > 1").select("digest", "first")), BROADCAST_ROWS)
    joined = rows.join(repeated, "digest", "left")
    record = _record(F.when(F.col("first.page_id") < F.col("page_id"), F.col("first")))
    # Two line breaks end every record.
    written = joined.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip")
    written.option("maxRecordsPerFile", FILE_RECORDS).text(location)


def _record_id(page_id: Column) -> Column:
    """A name-based UUID: writing the same pages again gives the same ids."""
    digits = F.md5(F.concat_ws(":", page_id.cast("string"), F.col("digest")))
    part = lambda start, length: F.substring(digits, start, length)
    return F.concat(
        F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-3"), part(14, 3), F.lit("-8"), part(18, 3), F.lit("-"), part(21, 12), F.lit(">")
    )


def _record(original: Column) -> Column:
    revisits = original.isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("bytes"), F.lit(_END))
    safe = lambda url: F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = {
        "WARC-Type": F.when(revisits, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": now,
        "WARC-Target-URI": safe(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(revisits, _PROFILE),
        "WARC-Refers-To": F.when(revisits, _record_id(original["page_id"])),
        "WARC-Refers-To-Target-URI": safe(original["url"]),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("bytes"))).cast("string"),
    }
    # Fields without a value are left out.
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    return F.concat(lines, F.lit(_END), http, F.when(revisits, "").otherwise(F.col("payload")))


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """The records of all archives in a folder: page_id, record_type, record_id, url, refers_to_record, payload.

    Archives may be compressed as a whole, record by record or not at all.
    ``payload`` is what follows the HTTP headers; a revisit has an empty one.
    """
    return spark.read.format("binaryFile").load(location).select("content").mapInArrow(_parsed, _RECORDS)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _RECORDS.split(", ")]
    types = (pa.int64(), *[pa.string()] * 4, pa.binary())
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for fields, block in records_in(content.as_py()):
                page_id = fields.get("page-id")
                payload = block.partition(b"\r\n\r\n")[2]
                about = (fields.get(name) for name in ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to"))
                rows.append((None if page_id is None else int(page_id), *about, payload))
                size += len(payload)
                if size > BATCH_BYTES:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)


def records_in(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's header fields, by lower-case name, and its block."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.strip():
            continue
        fields = {}
        while (line := stream.readline().decode()).strip():
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """``records`` with ``refers_to``, the page_id of the response that a revisit names, and that response's ``columns``.

    Responses keep their own values and have no ``refers_to``. A revisit whose
    response is missing has nulls.
    """
    responses, revisits = records.where("record_type = 'response'"), records.where("record_type = 'revisit'")
    named = revisits.select(F.col("refers_to_record").alias("record_id")).distinct()
    originals = responses.join(named, "record_id", "left_semi").dropDuplicates(["record_id"])
    originals = originals.select(F.struct("record_id", F.col("page_id").alias("refers_to"), *columns).alias("_original"))
    found = revisits.join(originals, F.col("refers_to_record") == F.col("_original.record_id"), "left")
    kept = [F.col(f"_original.{c}").alias(c) if c in columns else F.col(f"`{c}`") for c in records.columns]
    return responses.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(found.select(*kept, "_original.refers_to"))
