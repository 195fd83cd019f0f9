"""WARC archives of crawled pages, and a reader that salvages damaged archives.

Writing uses DataFrame functions only: a record is one string and the line
separator of the text writer, CRLF CRLF, ends each record. Equal payloads are
stored once, as a ``response``; the other pages become ``revisit`` records.

Reading checks version line, length, terminator and payload digest of each
record. After a failed check the reader looks for the next version line and the
next gzip member and goes on from whichever comes first; the bytes between are
reported as a gap.

Odd rows: a null html is an empty payload; a null page_id or url is written as
an empty field and read back as null; among repeated rows all that carry the
largest page_id of their payload are responses.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.llm.tables import read
from deckstats.sources.workspace import new_table_path

END = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
GZIP = b"\x1f\x8b\x08"
#: Rows per archive file; a file is read by one task.
RECORDS_PER_FILE = 5000
#: Pages are dealt over this many parts of their digest when they look for their original.
SALTS = 16
SCHEMA = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
          "refers_to bigint, payload string, gap_start bigint, gap_bytes bigint, archive string")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in RFC 4648 base 32: ten hex digits are eight digits of base 32, then mapped to its alphabet."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_originals(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, digest and ``original``: the largest page_id with an equal payload, if it is another page."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", base32_sha1(F.col("payload")))
    originals = (
        pages.groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1")
        .select("digest", "largest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    return (
        salted.join(originals, ["digest", "salt"], "left")
        .withColumn("original", F.when(~F.col("largest").eqNullSafe(F.col("page_id")), F.col("largest")))
        .drop("salt", "largest")
    )


def record(page: DataFrame) -> Column:
    """One WARC record without the CRLF CRLF that ends it."""
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    revisit = page["original"].isNotNull()
    body = F.concat(F.lit(http), F.when(revisit, "").otherwise(page["payload"]))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), page["digest"]),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("original"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("X-Payload-Length: "), F.octet_length("payload").cast("string"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), body)


def write_archives(pages: DataFrame, path: str) -> str:
    """Write ``pages`` (page_id, url, html) as WARC files under a new folder."""
    page = with_originals(pages)
    (page.select(record(page).alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))
    return path


#: Compressed bytes that are inflated at a time.
FED = 1 << 14


def _parse(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record that starts at ``at`` and where it ends, or None if a check fails."""
    version = VERSION.match(data, at)
    head_end = data.find(END, at)
    if not version or head_end < 0:
        return None
    fields = {}
    for line in data[version.end():head_end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    start = head_end + len(END)
    end = start + int(length)
    if data[end:end + len(END)] != END:
        return None
    block = data[start:end]
    payload = block.partition(END)[2] if fields.get("content-type", "").startswith("application/http") else block
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields.get("warc-type") == "revisit"
    if not revisit:
        actual = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and digest != actual:
            return None
        digest = actual
    return fields | {"payload": payload, "digest": digest, "revisit": revisit}, end + len(END)


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member that starts at ``at`` and where it ends, or None if it is damaged."""
    inflate, rest, content = zlib.decompressobj(31), memoryview(data), []
    try:
        while at < len(data) and not inflate.eof:
            content.append(inflate.decompress(rest[at:at + FED]))
            at = min(at + FED, len(data))
    except zlib.error:
        return None
    return (b"".join(content), at - len(inflate.unused_data)) if inflate.eof else None


def salvage(data: bytes) -> Iterator[tuple[dict | None, int, int]]:
    """(record, offset, bytes) for each good record and (None, offset, bytes) for each gap, in file order."""
    at = version = member = 0
    while at < len(data):
        if data.startswith(GZIP, at):
            if inflated := _member(data, at):
                content, end = inflated  # offsets inside a member would mean nothing to a reader of the file
                yield from ((found, at, end - at) for found, _, _ in salvage(content))
                at = end
                continue
        elif parsed := _parse(data, at):
            yield parsed[0], at, parsed[1] - at
            at = parsed[1]
            continue
        if version <= at:
            following = VERSION.search(data, at + 1)
            version = following.start() if following else len(data)
        if member <= at:
            following = data.find(GZIP, at + 1)
            member = following if following > 0 else len(data)
        end = min(version, member)
        yield None, at, end - at
        at = end


def _number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _rows(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    for batch in files:
        for path, data in zip(batch["path"], batch["content"]):
            rows = []
            for found, at, taken in salvage(data):
                if found is None:
                    rows.append((None,) * 7 + (at, taken, path))
                    continue
                payload = found["payload"]
                size = int(found.get("x-payload-length", 0)) if found["revisit"] else len(payload)
                rows.append((_number(found.get("warc-record-id")), found.get("warc-target-uri") or None, size,
                             found["digest"], found.get("warc-type"), _number(found.get("warc-refers-to")),
                             None if found["revisit"] else payload.decode("utf-8", "replace"), None, None, path))
            yield pd.DataFrame(rows, columns=names).astype(
                {c: "Int64" for c in ("page_id", "payload_bytes", "refers_to", "gap_start", "gap_bytes")})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``; rows with ``gap_start`` are quarantined byte ranges."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(_rows, SCHEMA)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what each record holds."""
    path = write_archives(read(spark, tables_dir, "pages"), new_table_path(spark, "warc"))
    return (read_archives(spark, path).where("gap_start IS NULL")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
