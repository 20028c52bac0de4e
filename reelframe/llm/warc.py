"""Write web pages as WARC archives and read the records back from any part of a file.

A reader that starts in the middle of an archive can meet record headers that are only
text inside a page.  So the tasks, one for each stretch of a file, first look for
everything that looks like a record and follow its length to the record after it, up to
the first one beyond their stretch.  Pointer jumping over these offsets, from the start
of each file, tells where the true records enter each stretch; only the chains from there
on are read.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.files import TASK_BYTES, filesystem, new_file, spread
from reelframe.llm.tables import stored, table
from reelframe.session import run_dir

MAGIC = b"WARC/1.1\r\n"
STRETCH = 8 << 20
HEADER_BYTES = 64 << 10
DATE = "2000-01-01T00:00:00Z"


def record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str = DATE) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """(fields, start of the block, start of the next record), or None if this is no record header."""
    end = data.find(b"\r\n\r\n")
    if not data.startswith(MAGIC) or end < 0:
        return None
    fields = dict(line.split(": ", 1) for line in data[len(MAGIC) : end].decode("utf-8", "replace").split("\r\n") if ": " in line)
    size = fields.get("Content-Length", "")
    return (fields, end + 4, end + 4 + int(size) + 4) if size.isascii() and size.isdigit() else None


def read_header(f: pa.NativeFile, at: int) -> bytes:
    """The bytes of a file from ``at`` on, as many as hold the record header there."""
    f.seek(at)
    data = f.read(HEADER_BYTES)
    while data.startswith(MAGIC) and b"\r\n\r\n" not in data and (more := f.read(len(data))):
        data += more
    return data


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write a record per page row; returns ``path`` and ``size`` of each archive.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id
    is the response, the others revisit it.  A null page is an empty payload.  Rows that
    share the smallest id are all responses, as are rows without an id.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Only payloads that occur more than once, so that Spark can send them to every task if they are few.
    first = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    first = stored(first.select("digest", "first"), "first-payloads")
    rows = rows.join(first, "digest", "left").select(F.col("id").cast("string"), "url", "html", F.when(F.col("first") < F.col("id"), F.col("first")).cast("string").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size = "", 0
        for batch in batches:
            if not path and len(batch):
                path = new_file(folder, ".warc")
                system, name = filesystem(path)
                out = system.open_output_stream(name)
            for row in batch.to_pylist():
                data = record("" if row["id"] is None else row["id"], row["url"], row["html"].encode(), row["refers_to"])
                out.write(data)
                size += len(data)
        if path:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "size": size}])

    return stored(rows.mapInArrow(run, "path string, size long"), "archives")


def _candidates(stretches: DataFrame) -> DataFrame:
    """Everything in a stretch that looks like a record, and where its chain leaves the stretch: path, at, next."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, name = filesystem(row["path"])
                with system.open_input_file(name) as f:
                    f.seek(row["start"])
                    data = f.read(row["end"] - row["start"] + HEADER_BYTES)
                    places = [m.start() for m in re.finditer(re.escape(MAGIC), data)]
                    leaves: dict[int, int] = {}
                    for i, found in reversed(list(enumerate(places))):
                        at = row["start"] + found
                        if at >= row["end"]:
                            continue
                        # Only the address in a header can end like the start of a record, so a header is over before the second such place.
                        parsed = parse_header(data[found : places[i + 2]] if i + 2 < len(places) else data[found:])
                        if not parsed and i + 2 >= len(places) and data.find(b"\r\n\r\n", found) < 0:
                            parsed = parse_header(read_header(f, at))
                        if parsed:
                            following = at + parsed[2]
                            if following >= row["end"] or following in leaves:
                                leaves[at] = leaves.get(following, following)
                yield pa.RecordBatch.from_arrays([pa.array([row["path"]] * len(leaves), pa.string()), pa.array(list(leaves), pa.int64()), pa.array(list(leaves.values()), pa.int64())], ["path", "at", "next"])

    return stretches.mapInArrow(scan, "path string, at long, next long")


def _entries(stretches: DataFrame, jumps: DataFrame) -> DataFrame:
    """Where true records enter each stretch, by pointer jumping from the start of each file."""
    jumps = stored(jumps, "record-jumps")
    reached, known = stretches.where("start = 0").select("path", F.col("start").alias("at")), 0
    while True:
        further = reached.join(jumps, ["path", "at"]).select("path", F.col("next").alias("at"))
        reached = stored(reached.union(further).distinct(), "record-entries")
        if (count := reached.count()) == known:
            return reached
        known = count
        ahead = jumps.select("path", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = stored(jumps.join(ahead, ["path", "next"]).select("path", "at", F.col("after").alias("next")), "record-jumps")


def read_archives(archives: DataFrame, stretch: int = STRETCH, task_bytes: int = TASK_BYTES) -> DataFrame:
    """All records of the archives: page_id, url, payload, payload_bytes, payload_digest, record_type and refers_to.

    Ids are text.  White space and control characters of an address are percent-encoded.
    A revisit has no payload of its own: it is that of the page it refers to, with the same
    digest.  A chain that breaks off, as in a damaged archive, ends there.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(stretch).cast("long")))
    stretches = archives.select("path", "size", starts.alias("start")).select("path", "start", F.least("size", F.col("start") + stretch).alias("end"))
    stretches = stored(spread(stretches, archives, F.col("size"), task_bytes), "stretches")
    entries = _entries(stretches, _candidates(stretches)).withColumn("start", F.floor(F.col("at") / stretch) * stretch)
    todo = spread(stretches.join(entries, ["path", "start"]).select("path", "at", "end"), archives, F.col("size"), task_bytes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, name = filesystem(row["path"])
                out, at = [], row["at"]
                with system.open_input_file(name) as f:
                    while at < row["end"]:
                        data = read_header(f, at)
                        parsed = parse_header(data)
                        if not parsed:
                            break
                        fields, block, following = parsed
                        if len(data) < following:
                            data += f.read(following - len(data))
                        http, _, payload = data[block : following - 4].partition(b"\r\n\r\n")
                        kind, page = fields["WARC-Type"], fields["WARC-Record-ID"][10:-1]
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                            raise ValueError(f"damaged record at {at} of {row['path']}")
                        out.append({"page_id": page or None, "url": fields.get("WARC-Target-URI"), "payload": payload if kind == "response" else None, "payload_bytes": size, "payload_digest": digest, "record_type": kind, "refers_to": fields.get("WARC-Refers-To", "")[10:-1] or None})
                        at += following
                yield pa.RecordBatch.from_pylist(out, pa.schema([("page_id", pa.string()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())]))

    return todo.mapInArrow(read, "page_id string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string")


def payload_digest(payload: str) -> Column:
    """SHA-1 of a binary column in base 32, as archives write it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records of the archives, with sizes and digests of the payloads read back."""
    pages = table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    found = read_archives(write_archives(pages, run_dir(spark, "page-archives")))
    size, digest = F.octet_length("payload").cast("long"), payload_digest("payload")
    return found.select(
        F.col("page_id").cast(kind), F.coalesce(size, "payload_bytes").alias("payload_bytes"), F.coalesce(digest, "payload_digest").alias("payload_digest"), "record_type", F.col("refers_to").cast(kind)
    )
