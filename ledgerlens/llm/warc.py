"""Web archives: writing records and reading them back in splits.

An archive is a chain of gzip members, one per record.  A reader task owns a
byte range: it scans for the gzip magic, accepts a place only if a record
header decodes there, and reads every record that starts inside its range, past
the end if need be.  So archives of any size are read in parallel without an
index.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import in_own_tasks, open_store, stored
from ledgerlens.session import checkpoint_dir

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
CHUNK = 1 << 20
STEP = 1 << 12
LEAST_SHARED = 100
RECORD = ("record_id string, record_type string, refers_to string, target_uri string, payload_digest string, "
          "payload_bytes long, payload binary")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(ident: str, kind: str, refers: str | None, uri: str | None, digest: str, size: int, body: bytes) -> bytes:
    """One record; a revisit has the response's HTTP header but no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + body
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{ident}>", "WARC-Date: 2000-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(http)}"]
    if uri is not None:
        head.insert(3, "WARC-Target-URI: " + " ".join(uri.split()))
    if refers is not None:
        head += [f"WARC-Refers-To: <{refers}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, payload: str = "html", ident: str = "page_id",
                   uri: str = "url") -> DataFrame:
    """Write a record per row of ``pages``; returns ``path, n_bytes`` of the archives.

    Of equal payloads of at least 100 bytes the row with the smallest id holds
    the content, the others revisit it.  A null payload counts as empty.  Rows
    that repeat an id and its payload are all responses.  Every attempt of a
    task writes a file of its own, and only files of attempts that ended well
    are returned, so a lost executor leaves nothing half-written behind.
    """
    rows = pages.select(F.col(ident).cast("string").alias("id"), F.col(ident).alias("key"), F.col(uri).alias("uri"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256))
    firsts = (rows.where(F.length("body") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    marked = stored(rows.select("key", "digest").join(firsts, "digest").where("key != first")
                    .select("key", F.col("digest").alias("same"), F.col("first").cast("string").alias("first"))
                    .distinct(), "revisits")
    rows = (rows.alias("r").join(marked.alias("m"), (F.col("r.key") == F.col("m.key")) & (F.col("digest") == F.col("same")),
                                 "left").select("id", "uri", "body", "digest", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz")
        size, out = 0, None
        for batch in batches:
            for i, u, body, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                member = _member(_record(f"urn:page:{i}", "response" if first is None else "revisit",
                                         None if first is None else f"urn:page:{first}", u, digest, len(body),
                                         body if first is None else b""))
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            name = folder.rstrip("/") + "/" + path.rpartition("/")[2]
            yield pa.RecordBatch.from_pylist([{"path": name, "n_bytes": size}])

    return stored(rows.mapInArrow(write, "path string, n_bytes long"), "archives")


class Buffered:
    """``read(at, n)`` over a file that fetches each stretch once.

    May return fewer than ``n`` bytes, but at least ``STEP`` unless the file
    ends.  Within ``[start, end)`` whole chunks are fetched, beyond it only
    what the last record needs.
    """

    def __init__(self, fetch, size: int, end: int):
        self.fetch, self.size, self.end = fetch, size, end
        self.at, self.data = 0, b""

    def __call__(self, at: int, n: int) -> bytes:
        last = self.at + len(self.data)
        if not self.at <= at <= last or last - at < STEP and last < self.size:
            self.at, self.data = at, self.fetch(at, min(self.size - at, max(4 * STEP, min(CHUNK, self.end - at))))
        return self.data[at - self.at:at - self.at + n]


def _inflate(read, at: int, least: int | None = None) -> tuple[bytes, int] | None:
    """Content of the gzip member at ``at`` and where it ends; at most about ``least`` bytes if given."""
    unpack, parts, size = zlib.decompressobj(31), [], 0
    while not unpack.eof:
        data = read(at, STEP)
        if not data:
            return (b"".join(parts), at) if least and size >= least else None
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        size, at = size + len(parts[-1]), at + len(data)
        if least and size >= least:
            break
    return b"".join(parts), at - len(unpack.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def records_from(read, start: int, end: int) -> Iterator[bytes]:
    """Raw records whose gzip members start in ``[start, end)``; ``read(at, n)`` gives bytes."""
    at = start
    while at < end:
        data = read(at, CHUNK)
        found = data.find(MAGIC)
        if found < 0:
            at += max(1, len(data) - len(MAGIC) + 1)
            continue
        at += found
        if at >= end:
            return
        head = _inflate(read, at, 5)
        if head is None or not head[0].startswith(b"WARC/"):
            at += 1
            continue
        # From a sound record on, members follow each other.
        while at < end:
            got = _inflate(read, at)
            if got is None or not got[0].startswith(b"WARC/"):
                at += 1
                break
            yield got[0]
            at = got[1]


def parse_record(raw: bytes) -> dict:
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[:int(fields.get("content-length", len(block)))]
    size, body = len(block), block
    if "application/http" in fields.get("content-type", ""):
        http, _, body = block.partition(b"\r\n\r\n")
        size = int(_fields(http).get("content-length", len(body)))
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    digest = fields.get("warc-payload-digest")
    kind = fields.get("warc-type")
    if kind != "revisit":
        size, digest = len(body), hashlib.sha256(body).hexdigest()
    return {"record_id": bare("warc-record-id"), "record_type": kind, "refers_to": bare("warc-refers-to"),
            "target_uri": bare("warc-target-uri"), "payload_digest": digest and digest.rpartition(":")[2],
            "payload_bytes": size, "payload": None if kind == "revisit" else body}


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of the archives in ``files`` (``path, n_bytes``), a task per byte range.

    The digest of a response is taken from its payload, that of a revisit from
    its header.  Bytes that are no record are skipped.
    """
    splits = files.select("path", "n_bytes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = open_store(path)
                with store.open_input_file(name) as f:
                    out, held = [], 0
                    end = min(size, start + split_bytes)
                    for raw in records_from(Buffered(lambda at, n: f.read_at(n, at), size, end), start, end):
                        out.append(parse_record(raw))
                        held += len(raw)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(out, schema=schema)
                            out, held = [], 0
                    if out:
                        yield pa.RecordBatch.from_pylist(out, schema=schema)

    return in_own_tasks(splits, "path", "start").mapInArrow(run, RECORD)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives beside the checkpoints, which all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
