"""Web archives (WARC): writing pages, and reading archives that may be damaged.

Every record is a gzip member of its own, so damage to one leaves the others
readable. The reader checks each record. Where a check fails it searches for the
next member or version line that holds a valid record, goes on from there, and
reports the bytes in between.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are stored each time; a reference would take as much room.
MIN_REVISIT_BYTES = 100
#: Bounds an archive's size, as a task reads archives whole.
PAGES_PER_FILE = 20_000

GZIP_START = b"\x1f\x8b\x08"
NEXT_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
STEP = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

READ_SCHEMA = ("archive string, offset bigint, length bigint, record_type string, record_id string, "
               "target_uri string, refers_to string, payload_bytes bigint, payload_digest string, "
               "payload binary, problem string")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, date: str,
                 refers_to: str | None = None) -> bytes:
    """One record, an HTTP response or a revisit of an earlier one, as a gzip member.

    A revisit has the headers only; they still tell the payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + quote(uri, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return _gzip("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> None:
    """Write one record per page under ``path``.

    Of pages with equal HTML of ``MIN_REVISIT_BYTES`` or more, the one with the
    smallest id is stored and the others refer to it. Null HTML is an empty
    payload, a null URL leaves its header out, and a page without an id is
    stored under an empty one and never referred to.
    """
    pages = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("rank"),
                         F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    first = (pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
             .select(F.col("digest").alias("of"), "first"))
    pages = pages.join(first, F.col("digest") == F.col("of"), "left").select(
        "id", "url", "html", "digest", F.when(F.col("rank") != F.col("first"), F.col("first").cast("string"))
        .alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500).to_pylist()
                records = [record_bytes(f"urn:page:{r['id'] or ''}", r["url"], r["html"].encode(), r["digest"], date,
                                        r["refers_to"] and f"urn:page:{r['refers_to']}") for r in rows]
                # The writer below ends every value with a zero byte. A member ends with
                # its length, whose last byte is zero below 16 MB; larger ones get an
                # empty member behind them.
                records = [r if r[-1] == 0 else r + _gzip(b"") for r in records]
                yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in records], pa.binary())], ["record"])

    (pages.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _number(text: str | None) -> int | None:
    """A length as headers give it, in ASCII digits alone."""
    return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None


def parse_record(data, start: int) -> tuple[dict, int] | str:
    """The record at ``start`` and where it ends, or what is wrong with it."""
    if not VERSION_LINE.match(data, start):
        return "no version line"
    body = data.find(b"\r\n\r\n", start)
    if body < 0:
        return "headers do not end"
    head = _headers(data[start:body])
    size = _number(head.get("content-length"))
    if size is None:
        return "no length"
    end = body + 4 + size
    if data[end:end + 4] != b"\r\n\r\n":
        return "length does not fit"
    block = data[body + 4:end]
    said = head.get("warc-block-digest", "")
    if said.startswith("sha256:") and said[7:] != hashlib.sha256(block).hexdigest():
        return "block digest differs"
    payload, length = block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = len(payload)
        if head.get("warc-type") == "revisit":
            length = _number(_headers(http).get("content-length"))
    digest = head.get("warc-payload-digest", "").removeprefix("sha256:")
    if head.get("warc-type") != "revisit":
        found = hashlib.sha256(payload).hexdigest()
        if len(digest) == 64 and digest != found:
            return "payload digest differs"
        digest = found
    return {"record_type": head.get("warc-type"), "record_id": head.get("warc-record-id", "").strip("<>"),
            "target_uri": head.get("warc-target-uri"), "payload_bytes": length, "payload_digest": digest,
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "payload": payload, "proven": said.startswith("sha256:")}, end + 4


def _unzip(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """What a gzip member holds, where it ends, and what is wrong with it.

    Where it is damaged, all that comes before the damage is there.
    """
    unpacker, parts, at, step = zlib.decompressobj(31), [], start, STEP
    while not unpacker.eof and at < len(data):
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at:at + step]))
            at += step
        except zlib.error as error:
            if step == 1:
                return b"".join(parts), at, str(error)
            # An error takes the output of its whole piece along, so try again in smaller ones.
            unpacker, step = before, max(1, step // 64)
    end = min(at, len(data)) - len(unpacker.unused_data)
    return b"".join(parts), end, None if unpacker.eof else "member is cut off"


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive, and the stretches that hold none.

    A stretch has ``problem``, the first check that failed in it. Of a damaged
    member, those records are recovered that come before the damage and match their own digest.
    ``payload_bytes`` of a revisit is null where its headers give no plain number.
    """
    at, bad, problem = 0, None, None
    while at < len(data):
        found, end, wrong = [], at, None
        if data.startswith(GZIP_START, at):
            content, end, damaged = _unzip(data, at)
            wrong, inner = damaged, 0
            while inner < len(content):
                record = parse_record(content, inner)
                if isinstance(record, str):
                    wrong = wrong or record
                    following = VERSION_LINE.search(content, inner + 1)
                    inner = following.start() if following else len(content)
                else:
                    if record[0].pop("proven") or damaged is None:
                        found.append(record[0])
                    inner = record[1]
        else:
            record = parse_record(data, at)
            if isinstance(record, str):
                wrong = record
            else:
                found, end = [record[0]], record[1]
                record[0].pop("proven")
        if (found or wrong is None) and bad is not None:
            yield {"offset": bad, "length": at - bad, "problem": problem}
            bad = None
        for record in found:
            yield record | {"offset": at, "length": end - at}
        if wrong is None:
            at = end
            continue
        if bad is None:
            bad, problem = at, wrong
        following = NEXT_START.search(data, at + 1)
        at = following.start() if following else len(data)
    if bad is not None:
        yield {"offset": bad, "length": len(data) - bad, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records under ``path`` and, as rows with a ``problem``, the bytes that held none.

    ``offset`` and ``length`` place a row in its archive. Without ``payloads``
    that column stays null. A task holds one archive at a time.
    """
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in READ_SCHEMA.split(",")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, size = [], 0
                for row in salvage(batch.column(1)[i].as_py()):
                    payload = row.pop("payload", None) if not payloads else row.get("payload")
                    rows.append(row | {"archive": batch.column(0)[i].as_py()})
                    size += len(payload or b"") if payloads else 0
                    if len(rows) == 5000 or size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, READ_SCHEMA)
