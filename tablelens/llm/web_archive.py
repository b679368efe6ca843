"""Write captured pages to WARC archives, read them back, and index all captures in order.

Of captures with equal payloads of at least ``REVISIT_BYTES``, the one with the largest
``page_id`` is stored as a response and the others as revisits of it; smaller payloads are
always stored.  A null payload is empty.

Each archive yields a run of index entries sorted by URL key and time.  Ranges of the whole
order go to one task each, which merges its runs with a loser tree, so the parts of the
result, read in turn, hold every URL's capture history in order.  Captures of one URL can lie
in several ranges, so a much-captured URL is no bottleneck.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.worker import ship_by_value
from tablelens.llm.tables import durable
from tablelens.session import work_root

ship_by_value(__name__)

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 32 << 20
MOST_TASKS = 10_000
_READ_BYTES = 1 << 14
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY = ("url_key string, captured_at timestamp, page_id long, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, archive string, offset long")
_COLUMNS = [x.split()[0] for x in _ENTRY.split(", ")]


def url_key(url: str | None) -> str:
    """The host's parts from the last to the first, then path and query, in lower case."""
    parts = urlsplit(url or "")
    host = re.sub(r"^www\d*\.", "", (parts.netloc.rpartition("@")[2]).lower()).partition(":")[0]
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + ("?" + parts.query.lower() if parts.query else "")


def record(page_id: int | None, url: str | None, time: str, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {time}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(body)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%-._~''')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        done, out, path = [], None, ""
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(path, compression=None)
                out.write(record(row["page_id"], row["url"], row["time"], (row["payload"] or "").encode(), row["refers_to"]))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append(path)
                    out = None
        if out is not None:
            out.close()
            done.append(path)
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], names=["archive"])

    return write


def write_archives(captures: DataFrame, folder: str) -> DataFrame:
    """Write ``captures`` (page_id, url, captured_at, payload) below ``folder``; the paths of complete archives."""
    text = F.coalesce("payload", F.lit(""))
    known = captures.withColumn("digest", F.when(F.octet_length(text) >= REVISIT_BYTES, F.sha1(text)))
    stored = known.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("latest"))
    time = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    rows = known.join(stored, "digest", "left").select("page_id", "url", time.alias("time"), "payload", refers_to.alias("refers_to"))
    return durable(rows.mapInArrow(_write(folder), "archive string"))


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of every record; reading can start at any of the offsets."""
    view, at = memoryview(data), 0
    while at < len(view):
        member, parts, offset = zlib.decompressobj(wbits=31), [], at
        while not member.eof:
            if at >= len(view):
                raise EOFError(f"the record at {offset} is cut short")
            parts.append(member.decompress(view[at:at + _READ_BYTES]))
            at += _READ_BYTES
        at = min(at, len(view)) - len(member.unused_data)
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        yield offset, fields, block[:int(fields["content-length"])]


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import datetime

        number = lambda x: int(x[10:-1]) if x and x != "<urn:page:None>" else None
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (x.as_py() for batch in batches for x in batch.column("archive")):
            with store.open_input_stream(path, compression=None) as file:
                data = file.read()
            run = []
            for offset, fields, block in records(data):
                header, _, payload = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", header)[1])
                digest = base64.b32decode(fields["warc-payload-digest"][5:])
                if fields["warc-type"] == "response" and (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
                    raise ValueError(f"damaged record at {offset} of {path}")
                time = datetime.datetime.fromisoformat(fields["warc-date"])
                run.append((url_key(fields.get("warc-target-uri")), time, number(fields["warc-record-id"]), size, digest.hex(),
                            fields["warc-type"], number(fields.get("warc-refers-to")), path, offset))
            run.sort(key=_order)
            kinds = [pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*run), kinds)], names=_COLUMNS)

    return read


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[7], entry[8]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, the winner moves up."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    streams = [iter(run) for run in runs]
    end = (1,)

    def draw(i: int) -> tuple:
        entry = next(streams[i], None) if i < len(streams) else None
        return end if entry is None else (0, _order(entry), i, entry)

    level = [draw(i) + (() if i < len(streams) else (i,)) for i in range(size)]
    places, losers = list(range(size)), [None] * size
    while len(level) > 1:
        half, winners, spots = len(level) // 2, [], []
        for i in range(half):
            a, b = level[2 * i], level[2 * i + 1]
            lose = 2 * i if b < a else 2 * i + 1
            win = lose ^ 1
            losers[half + i] = (level[lose], places[lose])
            winners.append(level[win])
            spots.append(places[win])
        level, places = winners, spots
    best, leaf = level[0], places[0]
    while best[0] == 0:
        yield best[3]
        best, node = draw(leaf), (size + leaf) // 2
        while node:
            if losers[node][0] < best:
                (best, leaf), losers[node] = losers[node], (best, leaf)
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        for entry in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(entry[7], []).append(entry)
    if not runs:
        return
    for run in runs.values():
        run.sort(key=_order)  # entries of a run arrive in order unless a block was fetched anew
    merged, rows = merge_runs(list(runs.values())), []
    for entry in merged:
        rows.append(entry)
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def capture_index(archives: DataFrame, folder: str) -> DataFrame:
    """Every capture in the archives, ordered by URL key, time and page across and within partitions."""
    # A given number of tasks stays as it is; without one, Spark puts these few short rows into a single task.
    tasks = max(1, min(archives.count(), MOST_TASKS))
    runs = durable(archives.repartition(tasks, "archive").mapInArrow(_read(folder), _ENTRY))
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge, _ENTRY)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all stored pages and return the index read back from the archives.

    Pages carry no time of capture; they count as captured one second apart, in order of ``page_id``.
    """
    folder = os.path.join(os.path.abspath(work_root(spark)) if "://" not in work_root(spark) else work_root(spark),
                          "web-archives", uuid.uuid4().hex)
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet"))
    captures = pages.select("page_id", "url", F.col("html").alias("payload"),
                            F.timestamp_seconds(F.lit(1704067200) + F.coalesce("page_id", F.lit(0))).alias("captured_at"))
    return capture_index(write_archives(captures, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
