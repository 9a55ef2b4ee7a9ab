"""Token ids of a corpus in compressed archives that give back single short documents.

Each document's ids are one array of fixed-width integers, compressed on its own
with a zstandard dictionary trained on such arrays, so a short document shrinks
as well as a long one and can be read without its neighbours. An archive is a
folder of Parquet shards in ascending order of ids. A row is one segment:

- ``shard``, ``segment``: its place in the order of the archive;
- ``dictionary``: SHA-256 of the dictionary its documents need, which lies in
  the folder ``dictionary`` of the archive with the width of an id;
- ``ids``, ``tokens``, ``offsets``: per document its id, its number of tokens and
  where its bytes begin; ``payload``: the compressed documents one after another.

Spark commits the shards of finished tasks only, so a lost executor leaves no
half-written ones.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parvis.llm import words as W
from parvis.llm.encoding import encoder, read_tokenizer
from parvis.session import scratch_path

DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on the first ids of so many documents, picked by a hash of their ids.
SAMPLE_DOCUMENTS = 1000
SAMPLE_IDS = 2048
LEVEL = 3


def _arrays(file: str, texts: pa.Array | list[str | None], end_id: int) -> list[bytes]:
    e = encoder(file, spaces_count=False)
    end = np.array([end_id], e.dtype).tobytes()
    return [ids + end for ids in e.encode(texts)]


def _train_dictionary(docs: DataFrame, file: str, end_id: int) -> bytes:
    """Empty where the sample is too small to train on."""
    picked = docs.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS).select(F.substring("text", 1, 8 * SAMPLE_IDS).alias("text"))
    width = encoder(file, spaces_count=False).dtype.itemsize
    samples = [x[:SAMPLE_IDS * width] for x in _arrays(file, [r.text for r in picked.toLocalIterator()], end_id)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(docs: DataFrame, path: str, file: str, end_id: int) -> None:
    """Write the token ids of ``docs`` (id, text), each followed by ``end_id``, to a new archive.

    ``file`` is a tokenizer file's content. Null texts are empty; rows without
    an id come first; rows that share an id are all kept.
    """
    spark = docs.sparkSession
    dictionary = _train_dictionary(docs, file, end_id)
    width = encoder(file, spaces_count=False).dtype.itemsize
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, width, bytearray(dictionary))], "digest string, width int, content binary").coalesce(
        1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((file, dictionary))

    def pack(batches):
        file, dictionary = shared.value
        press = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        shard, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in W.slices(batch.column(1)):
                arrays = _arrays(file, texts, end_id)
                parts = [press.compress(x) for x in arrays]
                offsets = np.cumsum([0] + [len(p) for p in parts])
                row = [shard, segment, digest, batch.column(0).slice(first, len(texts)).to_pylist(),
                       [len(x) // width for x in arrays], offsets.tolist(), b"".join(parts)]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)
                segment += 1

    id_type = docs.schema["id"].dataType.simpleString()
    from pyspark.sql.pandas.types import to_arrow_type
    schema = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("dictionary", pa.string()),
                        ("ids", pa.list_(to_arrow_type(docs.schema["id"].dataType))), ("tokens", pa.list_(pa.int32())),
                        ("offsets", pa.list_(pa.int64())), ("payload", pa.binary())])
    docs.select("id", "text").repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(
        F.col("id").asc_nulls_first(), "text").mapInArrow(
        pack, f"shard int, segment int, dictionary string, ids array<{id_type}>, tokens array<int>, "
              "offsets array<bigint>, payload binary").write.parquet(f"{path}/shards")


class _Reader:
    def __init__(self, width: int, dictionary: bytes):
        self._dtype = np.dtype(f"<u{width}")
        self._open = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, part: bytes) -> np.ndarray:
        return np.frombuffer(self._open.decompress(part), self._dtype).astype("<u4")


def _reader(spark: SparkSession, path: str) -> tuple[str, tuple[int, bytes]]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(bytes(row.content)).hexdigest() != row.digest:
        raise ValueError(f"the dictionary of {path} is damaged")
    return row.digest, (row.width, bytes(row.content))


def read_archive(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """shard, segment, place, id, n_tokens, crc32 and ids of every document.

    ``crc32`` is that of the ids as little-endian 32-bit integers. ``ids`` is
    left out if not asked for.
    """
    segments = spark.read.parquet(f"{path}/shards")
    id_type = segments.schema["ids"].dataType.elementType.simpleString()
    digest, about = _reader(spark, path)

    def unpack(batches):
        reader = _Reader(*about)
        for batch in batches:
            for shard, segment, own, ids, tokens, offsets, payload in zip(*(c for c in batch.columns)):
                if own.as_py() != digest:
                    raise ValueError("a segment needs another dictionary")
                at, data = offsets.values.to_numpy(), memoryview(payload.as_buffer())
                arrays = (reader.ids(data[i:j]) for i, j in zip(at[:-1], at[1:]))
                found = [(zlib.crc32(x), x if with_ids else None) for x in arrays]
                n = len(found)
                columns = [pa.array([shard.as_py()] * n, pa.int32()), pa.array([segment.as_py()] * n, pa.int32()),
                           pa.array(range(n), pa.int32()), ids.values, tokens.values.cast(pa.int64()),
                           pa.array([c for c, _ in found], pa.int64())]
                names = ["shard", "segment", "place", "id", "n_tokens", "crc32"]
                if with_ids:
                    columns.append(pa.array([x for _, x in found], pa.list_(pa.int64())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return segments.mapInArrow(unpack, f"shard int, segment int, place int, id {id_type}, n_tokens bigint, crc32 bigint"
                               + ", token_ids array<bigint>" * with_ids)


def read_document(spark: SparkSession, path: str, doc_id) -> list[int] | None:
    """Token ids of one document; only its own bytes are decompressed."""
    place = F.array_position("ids", F.lit(doc_id))
    at = F.element_at("offsets", place.cast("int"))
    row = spark.read.parquet(f"{path}/shards").where(F.array_contains("ids", F.lit(doc_id))).select(F.substring(
        "payload", at.cast("int") + 1, (F.element_at("offsets", place.cast("int") + 1) - at).cast("int")).alias("part")).first()
    return None if row is None else _Reader(*_reader(spark, path)[1]).ids(bytes(row.part)).tolist()


def with_start(spark: SparkSession, path: str) -> DataFrame:
    """``read_archive`` without ids, and ``start``: the number of token ids of all documents before."""
    found = read_archive(spark, path, with_ids=False)
    segments = spark.read.parquet(f"{path}/shards").select(
        "shard", "segment", F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before().orderBy("shard")), F.lit(0)).alias("shard_start"))
    starts = segments.join(shards, "shard").select("shard", "segment", (F.col("shard_start") + F.coalesce(
        F.sum("n").over(before("shard").orderBy("segment")), F.lit(0))).alias("segment_start"))
    in_segment = F.coalesce(F.sum("n_tokens").over(before("shard", "segment").orderBy("place")), F.lit(0))
    return found.withColumn("_in", in_segment).join(starts, ["shard", "segment"]).withColumn(
        "start", F.col("segment_start") + F.col("_in")).drop("_in", "segment_start")


def archive_table(docs: DataFrame) -> DataFrame:
    """Write ``docs`` (id, text) to an archive in the shared folder and describe each document as read back."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-archive")
    write_archive(docs, path, read_tokenizer("word_bpe_49k.json"), end_id=1)
    return with_start(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def archive_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's token ids lie in the archive of all documents, for building training batches."""
    return archive_table(spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text"))
