"""Web archives: a writer of WARC records and a reader that salvages what damaged archives still hold.

Each record is a gzip member of its own. Where a member or record fails its checks, the reader goes on at the next
gzip member or version line from which a valid record can be read, and logs the bytes in between as a gap. What a damaged
member held before the damage is searched too, so an archive compressed as a whole loses only what can't be inflated.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitbase.llm.work import utf8

VERSION, MEMBER = b"WARC/1.", b"\x1f\x8b\x08"
BREAK = b"\r\n\r\n"
PAGE_ID = "urn:page:"
LEAST_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 20_000
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
SALVAGED = ("archive string, at long, length long, problem string, type string, record_id string, refers_to string, uri string, "
            "payload_digest string, payload_bytes long, payload binary")
BATCH_BYTES = 8 << 20
GAP, UNCHECKED = "no sound record", "from a damaged member, without a digest to check"


class Piece(NamedTuple):
    """A record of an archive, or a gap, whose `problem` is GAP, without further values.

    A record's `problem` is UNCHECKED if neither its member's checksum nor a digest of its own shows that it is sound.
    """

    at: int
    length: int
    problem: str | None
    type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    uri: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A compressed response record, or a revisit record without the payload if `refers_to` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    name = lambda i: f"<{PAGE_ID}{'' if i is None else i}>"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    member = gzip.compress("\r\n".join(lines).encode() + BREAK + body + BREAK, 4, mtime=0)
    # A member ends with its size's highest byte. Archives are written with a zero byte after each record, which stands
    # for that byte; where it isn't zero, an empty member follows.
    return (member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1]


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _parse(data: bytes, at: int, damaged: bool = False) -> tuple[int, Piece] | None:
    """The end of the record at `at` and what it holds, or None if it isn't whole and sound. `damaged`: the data may be."""
    head_end = data.find(BREAK, at) if data.startswith(VERSION, at) else -1
    if head_end < 0:
        return None
    fields = _fields(data[at:head_end])
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", size):
        return None
    start = head_end + len(BREAK)
    end = start + int(size)
    body = data[start:end]
    said = fields.get("warc-block-digest", "")
    if data[end:end + len(BREAK)] != BREAK or said.startswith("sha256:") and said[7:] != hashlib.sha256(body).hexdigest():
        return None
    kind, payload, payload_bytes = fields.get("warc-type"), body, len(body)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = body.partition(BREAK)
        payload_bytes = len(payload)
        length = _fields(http).get("content-length", "")
        if kind == "revisit":
            payload, payload_bytes = None, int(length) if length.isdigit() else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    problem = UNCHECKED if damaged and not said.startswith("sha256:") else None
    return end + len(BREAK), Piece(at, end + len(BREAK) - at, problem, kind, fields.get("warc-record-id"), fields.get("warc-refers-to"),
                                   fields.get("warc-target-uri"), digest, payload_bytes, payload)


def _inflate(data: memoryview, at: int) -> tuple[int, bytes, bool]:
    """Where reading the gzip member at `at` ended, its content up to there, and whether it is whole and sound."""
    inflater, out, fed = zlib.decompressobj(31), [], at
    try:
        while not inflater.eof:
            if fed >= len(data):
                return fed, b"".join(out), False
            part = data[fed:fed + (1 << 16)]
            out.append(inflater.decompress(part))
            fed += len(part)
    except zlib.error:
        return _inflate_damaged(data, at, fed)
    return fed - len(inflater.unused_data), b"".join(out), True


def _inflate_damaged(data: memoryview, at: int, good: int) -> tuple[int, bytes, bool]:
    """Like `_inflate`, for a member with an error after `good`: single bytes give all that comes before the error."""
    inflater, out = zlib.decompressobj(31), []
    try:
        for fed in range(at, good, 1 << 16):
            out.append(inflater.decompress(data[fed:min(good, fed + (1 << 16))]))
        for good in range(good, len(data)):
            out.append(inflater.decompress(data[good:good + 1]))
    except zlib.error:
        pass
    return good, b"".join(out), False


def _records(content: bytes, damaged: bool) -> Iterator[Piece]:
    """All sound records of uncompressed data, and the gaps between them."""
    at = end = 0
    while at < len(content):
        parsed = _parse(content, at, damaged)
        if parsed is None:
            at = content.find(VERSION, at + 1)
            if at < 0:
                break
            continue
        if at > end:
            yield Piece(end, at - end, GAP)
        yield parsed[1]
        at = end = parsed[0]
    if end < len(content):
        yield Piece(end, len(content) - end, GAP)


def _member(view: memoryview, at: int) -> tuple[int, list[Piece]] | None:
    """The end of the gzip member at `at` and what it holds, or None if that is no sound record. A damaged member ends with
    its last sound record, so that the search goes on from there."""
    end, content, whole = _inflate(view, at)
    pieces = list(_records(content, not whole))
    if all(p.problem == GAP for p in pieces) and (content or not whole):
        return None
    if not whole:
        if pieces[-1].problem == GAP:
            pieces.pop()
        inflater = zlib.decompressobj(31)
        inflater.decompress(view[at:end], pieces[-1].at + pieces[-1].length)
        end -= len(inflater.unconsumed_tail)
    return end, [p._replace(at=at, length=end - at) for p in pieces]


def salvage(data: bytes) -> Iterator[Piece]:
    """All sound records of an archive, compressed by record, as a whole or not at all, and the gaps between them.

    `at` and `length` are places in the archive; for records within one member, those of the member.
    """
    view, at, lost = memoryview(data), 0, None
    while at < len(data):
        if data.startswith(MEMBER, at):
            found = _member(view, at)
        else:
            parsed = _parse(data, at)
            found = parsed and (parsed[0], [parsed[1]])
        if found is None:
            lost = at if lost is None else lost
            following = [i for i in (data.find(MEMBER, at + 1), data.find(VERSION, at + 1)) if i >= 0]
            at = min(following, default=len(data))
            continue
        if lost is not None:
            yield Piece(lost, at - lost, GAP)
            lost = None
        yield from found[1]
        at = found[0]
    if lost is not None:
        yield Piece(lost, len(data) - lost, GAP)


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for each page to archives in the folder `path`.

    Of pages with equal payloads of at least LEAST_REVISIT_BYTES, those with the smallest id are responses, and the
    others are revisits that refer to it. A null html is an empty payload, a null url is left out, and a page without an
    id is a revisit where an equal one has an id.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), utf8(F.col(html_column)).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Only payloads that occur again are joined, so mostly a small table.
    copies = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    known = rows.join(copies, "digest", "left").withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, refers = (batch[c].astype("Int64") for c in ("id", "refers_to"))
            yield pd.DataFrame({"record": [
                record(None if pd.isna(i) else int(i), u, p, d, None if pd.isna(r) else int(r), date)
                for i, u, p, d, r in zip(ids, batch["url"], batch["payload"], batch["digest"], refers)]})

    made = known.select("id", "url", "payload", "digest", "refers_to").mapInPandas(records, "record binary")
    made.select(F.col("record").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every gap of the archives in a folder; see SALVAGED for the columns and Piece for `problem`.

    A task holds one archive at a time, so archives should be some hundred megabytes at most.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["archive", *Piece._fields]
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for piece in salvage(bytes(content)):
                    rows.append((name, *piece))
                    size += len(piece.payload or b"") + 500
                    if size > BATCH_BYTES:
                        yield _frame(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _frame(rows, names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, SALVAGED)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
