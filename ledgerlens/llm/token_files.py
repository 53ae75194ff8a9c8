"""Token ids of a corpus in compact binary files, in the order of the documents.

The ids of all documents of a file follow each other in chunks of fixed size.
A chunk is stored as planes: all lowest bytes (or bits) of its ids, then all the
next ones, and so on.  High planes hardly vary, so each plane is compressed on its
own by zstandard, and one of zeros takes no room.  A file consists of

* the compressed planes of every chunk,
* the documents: id and number of token ids, as a compressed Arrow stream,
* the chunk index: place, number of ids and plane sizes, as another one,
* the lengths of these two streams and the name of the format.

The index makes any stretch of ids readable without the rest of the file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.llm.common import extended, in_own_tasks, open_store, squeeze, stored, unsqueeze
from ledgerlens.session import checkpoint_dir

FORMAT = b"IDPLANE1"
CHUNK_IDS = 1 << 16
SPLIT_CHUNKS = 64
FOOTER = struct.Struct("<QQ8s")


def planes_of(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Ids turned from one after another into one byte (or bit) plane after another."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if bits:
        planes = np.concatenate([np.packbits(p[None] >> np.arange(8, dtype=np.uint8)[:, None] & 1, axis=1)
                                 for p in planes])
    return [p.tobytes() if p.any() else b"" for p in planes]


def ids_of(planes: list[bytes], count: int) -> np.ndarray:
    """What :func:`planes_of` was given."""
    whole = np.zeros((4, count), np.uint8)
    for n, plane in enumerate(planes):
        if plane and len(planes) == 4:
            whole[n] = np.frombuffer(plane, np.uint8)
        elif plane:
            whole[n // 8] |= np.unpackbits(np.frombuffer(plane, np.uint8), count=count) << np.uint8(n % 8)
    return np.ascontiguousarray(whole.T).view("<u4").ravel()


class TokenFileWriter:
    """Writes documents one after another; holds no more than one chunk of ids."""

    def __init__(self, out, bits: bool = False, chunk_ids: int = CHUNK_IDS):
        self.out, self.bits, self.chunk_ids = out, bits, chunk_ids
        self.waiting, self.held, self.at, self.chunks, self.lengths = [], 0, 0, [], []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, ids: np.ndarray) -> None:
        self.lengths.append(len(ids))
        while len(ids):
            part = ids[:self.chunk_ids - self.held]
            self.waiting.append(part)
            self.held += len(part)
            ids = ids[len(part):]
            if self.held == self.chunk_ids:
                self._flush()

    def _flush(self) -> None:
        planes = [self.packer.compress(p) if p else b"" for p in planes_of(np.concatenate(self.waiting), self.bits)]
        self.chunks.append({"at": self.at, "count": self.held, "sizes": [len(p) for p in planes]})
        self.out.write(b"".join(planes))
        self.at += sum(map(len, planes))
        self.waiting, self.held = [], 0

    def close(self, idents: pa.Array) -> None:
        """End the file; ``idents`` names the documents in the order they were added."""
        if self.held:
            self._flush()
        documents = squeeze(pa.table({"ident": idents, "count": pa.array(self.lengths, pa.int64())}))
        index = squeeze(pa.Table.from_pylist(self.chunks, schema=pa.schema([
            ("at", pa.int64()), ("count", pa.int64()), ("sizes", pa.list_(pa.int64()))])))
        self.out.write(documents + index + FOOTER.pack(len(documents), len(index), FORMAT))
        self.out.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        documents, index, name = FOOTER.unpack(source.read_at(FOOTER.size, size - FOOTER.size))
        if name != FORMAT:
            raise ValueError("not a file of token ids")
        at = size - FOOTER.size - index
        self.chunks = unsqueeze(source.read_at(index, at)).to_pylist()
        self.documents = unsqueeze(source.read_at(documents, at - documents))
        counts = self.documents.column("count").to_numpy()
        self.starts = np.cumsum(counts) - counts
        self.counts = counts
        self.chunk_ids = self.chunks[0]["count"] if self.chunks else CHUNK_IDS
        self.kept: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def chunk(self, number: int) -> np.ndarray:
        """All ids of a chunk; the last one read is kept, as the next document often starts there."""
        if self.kept[0] != number:
            entry = self.chunks[number]
            data, planes, at = self.source.read_at(sum(entry["sizes"]), entry["at"]), [], 0
            for n in entry["sizes"]:
                planes.append(zstandard.ZstdDecompressor().decompress(data[at:at + n]) if n else b"")
                at += n
            self.kept = (number, ids_of(planes, entry["count"]))
        return self.kept[1]

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file on."""
        first, parts = start // self.chunk_ids, []
        for number in range(first, -(-(start + count) // self.chunk_ids) if count else first):
            low = max(0, start - number * self.chunk_ids)
            parts.append(self.chunk(number)[low:start + count - number * self.chunk_ids])
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def token_folder(spark: SparkSession) -> str:
    """A new folder for token files beside the checkpoints, which all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"


def write_token_files(docs: DataFrame, encoder, folder: str, text: str = "text", ident: str = "doc_id",
                      end: int | None = 2, bits: bool = False) -> DataFrame:
    """Encode every document and write its ids, then ``end``, to files in ascending order of ``ident``.

    ``encoder()`` gives a function from texts to arrays of ids; a null text is
    empty.  Rows without an id come first, and rows that share one follow the
    hash of their text.  Texts are dealt to files by ranges of ids, so no task
    sees the whole corpus.  Every attempt of a task writes a file of its own, and
    the returned list (``path, number, n_tokens, n_chunks``, in the order of the
    documents) names only those of attempts that ended well.  An empty table
    gives an empty list.
    """
    rows = docs.select(F.col(ident).alias("ident"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("ident", "tie").sortWithinPartitions("ident", "tie").select("ident", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, path, names, encode = None, f"{folder.rstrip('/')}/{uuid.uuid4().hex}.ids", [], None
        for batch in batches:
            if not len(batch):
                continue
            if writer is None:
                store, place = open_store(path)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                writer, encode = TokenFileWriter(store.open_output_stream(place, compression=None), bits), encoder()
            for ids in encode(batch.column(1).to_pylist()):
                writer.add(ids if end is None else np.append(ids, np.uint32(end)))
            names.append(batch.column(0))
        if writer is not None:
            writer.close(pa.concat_arrays(names))
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "number": TaskContext.get().partitionId(), "n_tokens": sum(writer.lengths),
                  "n_chunks": len(writer.chunks)}],
                schema=pa.schema([("path", pa.string()), ("number", pa.int32()), ("n_tokens", pa.int64()),
                                  ("n_chunks", pa.int64())]))

    return stored(rows.mapInArrow(run, "path string, number int, n_tokens long, n_chunks long"), "token-files")


def read_token_files(files: DataFrame, ident: str = "doc_id", ident_type: str = "long") -> DataFrame:
    """Documents of the files in the list: ``ident``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before, over all files; ``ids``
    are little-endian unsigned 32-bit integers.  A task reads the documents that
    start within a few chunks of one file, to their ends.
    """
    # One row per file, not per document.
    placed = files.withColumn("base", F.sum("n_tokens").over(Window.orderBy("number")) - F.col("n_tokens"))
    splits = stored(placed.select("path", "base", "n_chunks", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("n_chunks") - 1, F.lit(0)), F.lit(SPLIT_CHUNKS).cast("long")))
        .alias("first")), "token-splits")
    schema = extended(splits.select(F.lit(None).cast(ident_type).alias(ident)).schema,
                      "start long, n_tokens long, ids binary")
    wanted = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base, chunks, first in zip(*(c.to_pylist() for c in batch.columns)):
                store, place = open_store(path)
                with store.open_input_file(place) as source:
                    file = TokenFile(source)
                    ends = [first * file.chunk_ids, (first + SPLIT_CHUNKS) * file.chunk_ids]
                    low, high = np.searchsorted(file.starts, ends)
                    # Documents without ids at the very end start after the last chunk.
                    high = len(file.starts) if first + SPLIT_CHUNKS >= chunks else high
                    yield from _documents(file, int(low), int(high), base, wanted)

    return in_own_tasks(splits, "path", "first").mapInArrow(run, schema)


def _documents(file: TokenFile, low: int, high: int, base: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Documents ``low`` to ``high`` of a file, in batches of about a million ids."""
    while low < high:
        end = max(low + 1, min(high, int(np.searchsorted(file.starts, file.starts[low] + (1 << 20)))))
        ids = [file.read(int(s), int(n)).tobytes() for s, n in zip(file.starts[low:end], file.counts[low:end])]
        columns = [file.documents.column("ident").slice(low, end - low).combine_chunks(),
                   pa.array(file.starts[low:end] + base), pa.array(file.counts[low:end]), pa.array(ids, pa.binary())]
        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)
        low = end
