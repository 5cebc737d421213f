"""WARC archives: written by Spark with duplicate payloads as revisits, read back by a reader that survives damage."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.storage import Workspace

PAGE_URN = "urn:page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
NEXT_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
RECORD_END = b"\r\n\r\n"
FILE_BYTES = 32_000_000
RECORDS = ("file string, offset long, warc_type string, record_id string, refers_to string, target_uri string, "
           "payload_bytes long, payload_digest string, payload binary, gap_bytes long, gap_reason string")
_COLUMNS = [c.split()[0] for c in RECORDS.split(", ")]


def _joined(limit: int):
    """Join consecutive records to the content of one file each, of at most ``limit`` bytes or one record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        content = lambda: pa.RecordBatch.from_arrays(
            [pa.array([RECORD_END.join(held)], pa.binary()).cast(pa.string(), safe=False)], names=["value"])
        for batch in batches:
            for value in batch.column("value").cast(pa.binary()):
                record = value.as_py()
                if held and size + len(record) + len(RECORD_END) > limit:
                    yield content()
                    held, size = [], 0
                held.append(record)
                size += len(record) + len(RECORD_END)
        if held:
            yield content()
    return run


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, file_bytes: int = FILE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for every page (page_id, url, html; null html: empty) into WARC files below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id is a response and
    the others are revisits of it, without payload. Digests are grouped on their own, so only small columns are
    shuffled, and each page then looks up its own revisit. Line breaks in a url are escaped; a null url has no header.
    No file is larger than ``file_bytes``, except for a record that alone is, so that every file fits a reader's memory.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    digest, size = F.sha1(F.col("html").cast("binary")), F.octet_length("html")
    sums = rows.where(size >= least_bytes).select("page_id", digest.alias("digest"), size.alias("size"))
    space = Workspace(pages.sparkSession, "revisits")
    firsts = space.table(sums.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"))
    revisits = space.table(sums.join(firsts, ["digest", "size"]).where("page_id < refers_to").select("page_id", "refers_to").distinct())
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("html")))
    urn = lambda c: F.concat(F.lit(f"<{PAGE_URN}"), F.col(c).cast("string"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(name + ": "), value)
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", urn("page_id")), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)), line("X-Payload-Length", size.cast("string")),
        F.when(again, line("WARC-Profile", F.lit(IDENTICAL))), line("WARC-Refers-To", urn("refers_to")),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")))
    records = rows.join(revisits, "page_id", "left").select(F.concat(head, F.lit("\r\n\r\n"), block).alias("value"))
    files = records.mapInArrow(_joined(file_bytes), "value string")
    files.write.option("lineSep", RECORD_END.decode()).option("maxRecordsPerFile", 1).text(path)


def _member(data: memoryview, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``start`` and where it ends, or nothing if it is damaged."""
    unzip, out, at = zlib.decompressobj(31), [], start
    try:
        while not unzip.eof and at < len(data):
            out.append(unzip.decompress(data[at:at + 65536]))
            at = min(at + 65536, len(data))
    except zlib.error:
        return None
    return (b"".join(out), at - len(unzip.unused_data)) if unzip.eof else None


def _digest_fits(stated: str, payload: bytes) -> bool:
    kind, _, value = stated.partition(":")
    if kind.lower() != "sha1" or not value:
        return True
    sha = hashlib.sha1(payload)
    return value.lower() == sha.hexdigest() or value.upper() == base64.b32encode(sha.digest()).decode()


def _record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record at ``at`` and where the next one starts, or what is wrong with it."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return "headers do not end"
    fields = {}
    for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            return "a header has no colon"
        fields[name.strip().lower()] = value.strip()
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return "no content length"
    start = end + 4
    stop = start + int(fields["content-length"])
    if stop > len(data) or data[stop:stop + 4] not in (b"\r\n\r\n", b""):
        return "the block does not end where it should"
    payload = data[start:stop]
    if fields.get("content-type", "").startswith("application/http") and payload:
        payload = payload.partition(b"\r\n\r\n")[2]
    revisit = fields.get("warc-type") == "revisit"
    if not revisit and not _digest_fits(fields.get("warc-payload-digest", ""), payload):
        return "the payload digest differs"
    strip = lambda name: fields[name].strip("<>") if name in fields else None
    full = fields.get("x-payload-length", "")
    return {"warc_type": fields.get("warc-type"), "record_id": strip("warc-record-id"), "refers_to": strip("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"),
            "payload_bytes": (int(full) if full.isdigit() else None) if revisit else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None if revisit else hashlib.sha1(payload).hexdigest(),
            "payload": payload}, min(stop + 4, len(data))


def salvage(data: bytes) -> Iterator[dict]:
    """Read all sound records of an archive, plain or in gzip members, and report the byte ranges that hold none.

    After a failed check the reader looks for the next version line or gzip member behind the place where the damaged
    record began, so that a wrong length cannot hide the records after it. Rows with a gap_reason are quarantined
    ranges. Offsets inside a gzip member are those of the member.
    """
    view, at, lost, why = memoryview(data), 0, None, ""
    while at < len(data):
        found, after, wrong = [], at, "no version line"
        if data[at:at + 3] == b"\x1f\x8b\x08":
            wrong = "a damaged gzip member"
            if member := _member(view, at):
                found, after = [row | {"offset": at} for row in salvage(member[0])], member[1]
        elif NEXT_START.match(data, at):
            read = _record(data, at)
            if isinstance(read, str):
                wrong = read
            else:
                found, after = [read[0] | {"offset": at}], read[1]
        if after > at:
            if lost is not None:
                yield {"offset": lost, "gap_bytes": at - lost, "gap_reason": why}
                lost = None
            yield from found
            at = after
            continue
        if lost is None:
            lost, why = at, wrong
        start = NEXT_START.search(data, at + 1)
        at = start.start() if start else len(data)
    if lost is not None:
        yield {"offset": lost, "gap_bytes": len(data) - lost, "gap_reason": why}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder, and their damaged ranges as rows with a gap_reason.

    Files are read whole, each by one task, so they should fit a task's memory. ``payloads`` false leaves payloads out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, {"long": pa.int64(), "binary": pa.binary()}.get(k, pa.string()))
                            for c, k in (x.split() for x in RECORDS.split(", "))])
        for batch in batches:
            for i in range(len(batch)):
                name, rows, held = batch.column("path")[i].as_py(), [], 0
                for row in salvage(batch.column("content")[i].as_py()):
                    row = {"file": name} | row | ({} if payloads else {"payload": None})
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if held > 16_000_000 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORDS)


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page was stored.

    Returns page_id, payload_bytes, payload_digest (SHA-1, hexadecimal), record_type and refers_to (the page that a
    revisit repeats). An empty table gives no rows; a repeated page gives a record for each row.
    """
    path = Workspace(spark, "archives").path()
    write_archives(pages, path)
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read_archives(spark, path, payloads=False).where("gap_reason is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"),
        page("refers_to").alias("refers_to"))
