"""Corpus blocks: documents packed into compressed units that can ask questions of the whole corpus.

Some operators need one corpus-wide fact for every byte or word (how often does
it occur, which document has it first). A row per position would multiply the
input many times over. Instead documents are packed into blocks of bounded size;
a block sends each key bucket one packed array of its distinct keys, the bucket
resolves them over the corpus, and sends the block an array of answers in the
same order. Spark moves, retries and spills these rows like any others. No task
holds more than one block or one bucket, and both have a fixed size: the number
of buckets grows with the number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.llm.text import give_back
from cartlens.session import materialize

BLOCK_BYTES = 16 << 20
#: For operators whose keys hardly repeat within a block: larger blocks would only take more memory.
SMALL_BLOCK_BYTES = 8 << 20
#: Stands for a null id inside blocks: later than every real one.
NO_ID = (1 << 63) - 1


def pack(values: np.ndarray) -> bytes:
    """Compress an array of numbers byte plane by byte plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, dtype=np.uint64) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    raw = pa.decompress(data[8:], n * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, n).T).view(dtype).reshape(n)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress ascending 64-bit keys by their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def join_parts(*parts: bytes) -> bytes:
    return b"".join(len(p).to_bytes(8, "little") + p for p in parts)


def split_parts(data: bytes) -> list[bytes]:
    parts, at = [], 0
    while at < len(data):
        size = int.from_bytes(data[at : at + 8], "little")
        parts.append(data[at + 8 : at + 8 + size])
        at += 8 + size
    return parts


def document_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, level: int = 1) -> DataFrame:
    """Pack rows with a string column `text` into checkpointed blocks (block, data).

    A block ends once it holds `block_bytes` of text, so only a single longer text
    makes a larger one. A higher compression `level` pays where blocks are shuffled often.
    """
    schema = pa.schema([("block", pa.int64()), ("data", pa.binary())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, count = [], 0, 0
        part = TaskContext.get().partitionId() << 32

        def block():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))) as out:
                out.write_table(pa.Table.from_batches(held).combine_chunks())
            return pa.record_batch([pa.array([part + count]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], schema=schema)

        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            row = 0
            while row < batch.num_rows:
                before = sizes[row - 1] if row else 0
                end = min(batch.num_rows, int(np.searchsorted(sizes, before + block_bytes - size)) + 1)
                held.append(batch.slice(row, end - row))
                size += sizes[end - 1] - before
                row = end
                if size >= block_bytes:
                    yield block()
                    held, size, count = [], 0, count + 1
        if held:
            yield block()
        held = []
        give_back()

    packed = docs.mapInArrow(build, "block long, data binary")
    return materialize(packed)


def opened(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def ask(
    blocks: DataFrame, keys: Callable[[pa.Table], Iterator[tuple[int, int, bytes]]], n_buckets: int
) -> DataFrame:
    """Questions (block, kind, bucket, data): `keys` gives a block's packed keys by kind and bucket."""
    schema = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()), ("data", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                for kind, bucket, packed in keys(opened(data.as_py()), n_buckets):
                    yield pa.record_batch([[block], pa.array([kind], pa.int32()), pa.array([bucket], pa.int32()), [packed]], schema=schema)
                give_back()

    return blocks.mapInArrow(send, "block long, kind int, bucket int, data binary")


def answer(questions: DataFrame, resolve: Callable[[int, list[bytes]], list[bytes]]) -> DataFrame:
    """Answers (block, kind, bucket, data): `resolve` sees all blocks' keys of a bucket and answers each in order."""

    def group(table: pa.Table) -> pa.Table:
        data = resolve(table.column("kind")[0].as_py(), table.column("data").to_pylist())
        give_back()
        return pa.table([table.column("block"), table.column("kind"), table.column("bucket"), pa.array(data, pa.binary())], names=table.column_names)

    return questions.groupBy("kind", "bucket").applyInArrow(group, "block long, kind int, bucket int, data binary")


def finish(blocks: DataFrame, answers: DataFrame, use: Callable[[pa.Table, dict], pa.Table], schema: str | StructType, keep_block: bool = False) -> DataFrame:
    """Rows that `use` makes of each block and its answers, given as {(kind, bucket): data}.

    With `keep_block` the rows begin with the block's number and can serve as further questions.
    """

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        found = dict(zip(zip(right.column("kind").to_pylist(), right.column("bucket").to_pylist(), strict=True), right.column("data").to_pylist(), strict=True))
        made = [use(opened(x.as_py()), found) for x in left.column("data")]
        if keep_block:
            made = [x.add_column(0, "block", [pa.array([b] * len(x), pa.int64())]) for b, x in zip(left.column("block").to_pylist(), made, strict=True)]
        give_back()
        return pa.concat_tables(made)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)


def bucket_count(blocks: DataFrame) -> int:
    """One bucket for each block, so that a bucket's share of the keys stays the same as the corpus grows."""
    return max(1, blocks.select("block").count())


def by_range(keys: np.ndarray, n_buckets: int, bits: int = 64) -> list[tuple[int, slice]]:
    """Slices of sorted hash keys of `bits` bits that fall into each bucket's equal share of their range."""
    edges = np.searchsorted(keys, np.array([(i << bits) // n_buckets for i in range(1, n_buckets)], np.uint64))
    edges = np.r_[0, edges, len(keys)]
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)) if b > a]


def with_ids(docs: DataFrame, id_col: str, text_col: str, *more) -> DataFrame:
    """Just id, text and the given columns, under fixed names, with no null id."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).cast("string").alias("text"), *more)


def real_id(name: str = "id"):
    """The id column with null where the row had none."""
    return F.when(F.col(name) != NO_ID, F.col(name))
