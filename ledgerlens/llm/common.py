"""Helpers shared by the text operators: stored intermediates and packed blocks.

Several operators need every document of the corpus to look something up in a
global table (is this string repeated elsewhere? what are this word's token
ids?).  Sending one row per word or byte position through a shuffle would cost
many times the input, so they work on *blocks*: a few megabytes of whole rows,
held as one compressed Arrow stream in a file all executors share.  A block asks
its questions in one packed message per shard of the global table and gets one
packed answer back.  Only messages are shuffled; the blocks stay in their files.
"""

from __future__ import annotations

import math
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.session import checkpoint_dir

BLOCK_BYTES = 8 << 20
# Blocks dealt to one task, on average.
TASK_BLOCKS = 3
MESSAGE_SCHEMA = "shard int, block long, body binary"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    The copy has one fixed content, survives lost executors and is read with
    column pruning.  Each call writes a new folder.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    copy = df.sparkSession.read.schema(df.schema).parquet(path)
    copy.stored_at = path
    return copy


def discard(copy: DataFrame) -> None:
    """Delete the files of a copy made by :func:`stored`, once nothing reads it any more."""
    jvm, session = copy.sparkSession._jvm, copy.sparkSession._jsparkSession
    path = jvm.org.apache.hadoop.fs.Path(copy.stored_at)
    path.getFileSystem(session.sessionState().newHadoopConf()).delete(path, True)


def in_own_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """A short list of jobs, each row (told apart by ``keys``) in a task of its own."""
    return rows.repartitionByRange(max(1, rows.count()), *keys)


def utf8_texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null counts as empty."""
    return [b"" if t is None else t for t in column.cast(pa.large_binary()).to_pylist()]


def squeeze(table: pa.Table) -> bytes:
    """A table as one compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unsqueeze(body: bytes) -> pa.Table:
    return pa.ipc.open_stream(body).read_all()


def message(shard: int, block: int, **columns) -> dict:
    """A packed message: equally long arrays under their names."""
    return {"shard": int(shard), "block": int(block), "body": squeeze(pa.table(columns))}


def messages(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=pa.schema([("shard", pa.int32()), ("block", pa.int64()),
                                                        ("body", pa.binary())]))


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def text_blocks(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Whole rows of ``docs`` packed into blocks of about ``block_bytes`` of text.

    Returns the list of blocks, ``block long, n_bytes long, place``, stored once
    so that all later passes see the same blocks; :func:`read_block` gives the
    rows at a place.  A longer text gets a block of its own.  Every attempt of a
    task writes a file of its own, and only attempts that ended well are listed.
    """
    position = docs.columns.index(text)
    folder = f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/blocks-{uuid.uuid4().hex}"
    schema = pa.schema([("block", pa.int64()), ("n_bytes", pa.int64()), ("place", pa.struct(
        [("path", pa.string()), ("at", pa.int64()), ("size", pa.int64())]))])

    def pack(batches):
        task, path, out, listed, rows, size = TaskContext.get().partitionId(), None, None, [], [], 0

        def end_block():
            nonlocal path, out, rows, size
            if out is None:
                path = f"{folder}/{uuid.uuid4().hex}"
                store, name = open_store(path)
                store.create_dir(name.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(name, compression=None)
            body, at = squeeze(pa.Table.from_batches(rows)), out.tell()
            out.write(body)
            listed.append({"block": (task << 32) + len(listed), "n_bytes": size,
                           "place": {"path": path, "at": at, "size": len(body)}})
            rows, size = [], 0

        for batch in batches:
            start = 0
            lengths = pc.binary_length(batch.column(position)).fill_null(0).to_pylist()
            for i, n in enumerate(lengths):
                if size and size + n > block_bytes:
                    if i > start:
                        rows.append(batch.slice(start, i - start))
                    end_block()
                    start = i
                size += n
            if len(lengths) > start:
                rows.append(batch.slice(start))
        if rows:
            end_block()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(listed, schema=schema)

    return stored(docs.mapInArrow(pack, "block long, n_bytes long, place struct<path: string, at: long, size: long>"),
                  "blocks")


def read_block(place: dict) -> pa.Table:
    """The rows of a block."""
    store, name = open_store(place["path"])
    with store.open_input_file(name) as source:
        return unsqueeze(source.read_at(place["size"], place["at"]))


def _block_tasks(blocks: DataFrame) -> int:
    return max(1, math.ceil(blocks.count() / TASK_BLOCKS))


def ask(blocks: DataFrame, questions) -> DataFrame:
    """The messages that ``questions(block, rows)`` returns for every block."""
    def run(batches):
        for batch in batches:
            for block, place in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield from questions(block, read_block(place)).to_batches()
    return blocks.select("block", "place").repartition(_block_tasks(blocks), "block").mapInArrow(run, MESSAGE_SCHEMA)


def shard_count(blocks: DataFrame, shard_bytes: int = BLOCK_BYTES) -> int:
    """Shards of the global table, in proportion to the corpus."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(1, math.ceil(total / shard_bytes))


def answer(asked: DataFrame, reply) -> DataFrame:
    """``reply(shard, [(block, table), ...])`` returns messages back to the blocks."""
    def run(table: pa.Table) -> pa.Table:
        blocks = table.column("block").to_pylist()
        return messages(reply(table.column("shard")[0].as_py(),
                              [(b, unsqueeze(x.as_py())) for b, x in zip(blocks, table.column("body"))]))
    return asked.groupBy("shard").applyInArrow(run, MESSAGE_SCHEMA)


def with_answers(blocks: DataFrame, answers: DataFrame, finish, schema: T.StructType | str) -> DataFrame:
    """``finish(block, rows, {shard: answer})`` for every block and the answers it got."""
    wanted = to_arrow_schema(schema) if isinstance(schema, T.StructType) else None

    def run(own: pa.Table, got: pa.Table) -> pa.Table:
        replies = [(s, unsqueeze(x.as_py())) for s, x in zip(got.column("shard").to_pylist(), got.column("body"))]
        out = [finish(b, read_block(p), replies)
               for b, p in zip(own.column("block").to_pylist(), own.column("place").to_pylist())]
        if not out:
            return wanted.empty_table() if wanted else messages([])
        return out[0].cast(wanted) if wanted else out[0]
    # A fixed number of tasks: the answers' size says nothing about the size of the blocks.
    tasks = _block_tasks(blocks)
    return (blocks.select("block", "place").repartition(tasks, "block").groupBy("block")
            .cogroup(answers.repartition(tasks, "block").groupBy("block")).applyInArrow(run, schema))


def extended(schema: T.StructType, extra: str) -> T.StructType:
    """``schema`` without the columns that ``extra`` defines, then those."""
    added = T._parse_datatype_string(extra)
    return T.StructType([f for f in schema.fields if f.name not in added.names] + added.fields)


__all__ = ["BLOCK_BYTES", "MESSAGE_SCHEMA", "answer", "ask", "discard", "extended", "in_own_tasks", "message",
           "messages", "open_store", "read_block", "shard_count", "squeeze", "stored", "text_blocks", "unsqueeze", "utf8_texts", "with_answers"]
