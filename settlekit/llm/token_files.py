"""Token files: every document's ids compressed on its own, with one trained dictionary for all.

A folder holds two Parquet tables:

- ``blocks``: up to ``BLOCK_DOCS`` documents a row, fewer if they are long, in ascending ``doc_id`` order over the
  rows by (``part``, ``block``). ``payload`` holds one zstandard frame per document; ``ends`` is the
  offset index (where each frame ends), ``counts`` the ids in each, ``width`` the bytes of an id
  and ``dictionary`` the SHA-256 of the dictionary the frames need.
- ``dictionary``: that hash and the dictionary's bytes.

One document is read by its frame alone. The dictionary makes short documents
small, whose frames would otherwise have nothing to refer back to.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F

from settlekit.llm.encode import text_encoder
from settlekit.llm.tables import slices

BLOCK_DOCS = 256
#: Text that one block takes before the next begins, and text that one task encodes. A longer document is whole all the same.
BLOCK_BYTES, TASK_BYTES = 64 * 1024 * 1024, 64 * 1024 * 1024
#: The dictionary is trained on at most this many documents of at most this many characters.
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 20_000
DICTIONARY_BYTES = 64 * 1024
_BLOCKS = "part int, block int, doc_ids array<long>, counts array<long>, ends array<long>, payload binary, width int, dictionary string"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for serialised ids; with too few samples to train one, their own bytes, which may be none."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _options(dictionary: bytes) -> dict:
    return {"dict_data": zstd.ZstdCompressionDict(dictionary)} if len(dictionary) >= 8 else {}


def cut_by_size(docs: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``docs`` in pieces that end where their texts add up to another ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(docs.column("text")), 0).to_numpy(zero_copy_only=False)
    full = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), docs.num_rows]
    return (docs.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored) and write the files to ``path``.

    Null and empty texts are documents with the end id alone. Null ids come
    first; rows that repeat an id are written side by side, each in full.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(text_encoder(tokenizer_path, end_id).encode(part.column("text").to_pylist()))], names=["ids"])

    # The size of all texts is summed up in the pass that draws the sample.
    seen = Observation()
    measured = texts.observe(seen, F.sum(F.octet_length("text")).alias("bytes"))
    sample = measured.where(F.length("text") <= SAMPLE_CHARS).orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE_DOCS)
    dictionary = train_dictionary([bytes(r.ids) for r in sample.mapInArrow(encode, "ids binary").collect()])
    digest = hashlib.sha256(dictionary).hexdigest()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = text_encoder(tokenizer_path, end_id), zstd.ZstdCompressor(level=3, **_options(dictionary))
        width = encoder.dtype.itemsize
        pieces = (piece for part in slices(batches, BLOCK_DOCS) for piece in cut_by_size(part, BLOCK_BYTES))
        for block, part in enumerate(pieces):
            ids = encoder.encode(part.column("text").to_pylist())
            frames = [compressor.compress(x) for x in ids]
            row = {
                "part": TaskContext.get().partitionId(),
                "block": block,
                "doc_ids": part.column("doc_id").to_pylist(),
                "counts": [len(x) // width for x in ids],
                "ends": list(accumulate(map(len, frames))),
                "payload": b"".join(frames),
                "width": width,
                "dictionary": digest,
            }
            yield pa.RecordBatch.from_pylist([row], schema=_arrow_blocks())

    tasks = max(spark.sparkContext.defaultParallelism, math.ceil((seen.get["bytes"] or 0) / TASK_BYTES))
    ordered = texts.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, _BLOCKS).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary string, bytes binary").coalesce(1).write.parquet(f"{path}/dictionary")


def _arrow_blocks() -> pa.Schema:
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), longs, longs, longs, pa.binary(), pa.int32(), pa.string()]
    return pa.schema(list(zip([c.split()[0] for c in _BLOCKS.split(", ")], kinds)))


def _dictionary(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r.dictionary: bytes(r.bytes) for r in spark.read.parquet(f"{path}/dictionary").collect()}


def _frames(row: dict) -> Iterator[tuple[int | None, int, int]]:
    return zip(row["doc_ids"], [0, *row["ends"]], row["ends"])


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` (array) of the named documents; only their own frames are decompressed."""
    known, wanted = _dictionary(spark, path), set(doc_ids)
    blocks = spark.read.parquet(f"{path}/blocks").where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids)).cast("array<long>")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            reader = zstd.ZstdDecompressor(**_options(known[row["dictionary"]]))
            found = [(d, np.frombuffer(reader.decompress(row["payload"][a:b]), dtype=f"<u{row['width']}")) for d, a, b in _frames(row) if d in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([d for d, _ in found], type=pa.int64()), pa.array([x.astype(np.int64) for _, x in found], type=pa.list_(pa.int64()))],
                names=["doc_id", "ids"],
            )

    return blocks.mapInArrow(read, "doc_id long, ids array<long>")


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document as the files hold it: ``doc_id``, ``start`` (ids of all before it), ``n_tokens``, ``ids_crc32``.

    The checksum is the unsigned CRC-32 of the decompressed ids as little-endian 32-bit integers.
    """
    known = _dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", earlier(Window.orderBy("part")).alias("part_start"))
    inside = sizes.select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("block_start"))
    starts = inside.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            reader, out, before = zstd.ZstdDecompressor(**_options(known[row["dictionary"]])), [], 0
            for doc_id, a, b in _frames(row):
                ids = np.frombuffer(reader.decompress(row["payload"][a:b]), dtype=f"<u{row['width']}")
                out.append((row["part"], row["block"], doc_id, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                before += len(ids)
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*out), kinds)], names=["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    read_back = blocks.mapInArrow(read, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return read_back.join(starts, ["part", "block"]).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
