"""Token ids of a corpus in searchable shard files.

Documents are tokenised in the order of their ids, and each stretch of about
``shard_tokens`` tokens is stored as a wavelet matrix in a compressed Parquet
file of its own, with the documents it holds.  From such a file single
documents can be read, tokens counted and all places of a token found, the
latter two without decoding the ids.  Spark's writer commits the files, so a
lost executor leaves no half shard.

Defined results: a null or empty text has only the end token; rows without
doc_id come first; repeated rows are documents of their own, side by side; a
text is never divided, so a shard ends with the text that fills it; an empty
table gives no shards; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifflow.llm.wavelet_matrix import WaveletMatrix
from tarifflow.llm.word_tokens import word_tokens

# ``part`` numbers the ranges of doc_id that one task stored, ``before`` counts the part's tokens in
# earlier shards; doc_ids and ends (tokens up to the end of each document) have an entry per document.
SHARD = ("part int, before long, n_tokens long, doc_ids array<long>, ends array<long>, planes array<binary>")
_SHARD_TYPES = [("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("ends", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]
BATCH_TOKENS = 1 << 20


def write_shards(documents: DataFrame, path: str, tokenizer_path: str, end_token: int = 2,
                 shard_tokens: int = 1 << 22) -> None:
    """Store the token ids of all documents, each followed by ``end_token``, under ``path``."""
    end = np.array([end_token], dtype="<u4").tobytes()

    def shard(part: int, before: int, doc_ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(t) // 4 for t in texts])
        planes = WaveletMatrix.of(np.frombuffer(b"".join(texts), dtype="<u4")).packed()
        row = [part, before, int(ends[-1]), doc_ids, ends, planes]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, (_, t) in zip(row, _SHARD_TYPES)],
                                          names=[name for name, _ in _SHARD_TYPES])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = word_tokens(tokenizer_path), TaskContext.get().partitionId()
        doc_ids, texts, size, before = [], [], 0, 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode_column(batch.column("text"))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield shard(part, before, doc_ids, texts)
                    doc_ids, texts, size, before = [], [], 0, before + size
        if texts:
            yield shard(part, before, doc_ids, texts)

    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(gather, SHARD).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards under ``path``, each with the number of tokens before it in the whole corpus."""
    shards = spark.read.schema(SHARD).parquet(path)
    # One row for each task that wrote; their ranges of doc_id don't overlap.
    parts = shards.groupBy("part").agg(F.min(F.element_at("doc_ids", 1)).alias("first"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return shards.join(F.broadcast(offsets), "part").withColumn("before", F.col("before") + F.col("offset")).drop("offset")


def documents_of(shards: DataFrame) -> DataFrame:
    """doc_id, start (tokens before it), n_tokens and ids (little-endian unsigned 32-bit) of every document."""
    names = ["doc_id", "start", "n_tokens", "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            raw = WaveletMatrix.read(row["n_tokens"], row["planes"]).numbers().tobytes()
            ends = np.array(row["ends"])
            starts = np.concatenate([[0], ends[:-1]])
            edges = np.flatnonzero(np.diff(starts // BATCH_TOKENS, prepend=-1)).tolist() + [len(ends)]
            for i, j in zip(edges, edges[1:]):
                ids = [raw[4 * a:4 * b] for a, b in zip(starts[i:j].tolist(), ends[i:j].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"][i:j], pa.int64()), pa.array(row["before"] + starts[i:j]),
                    pa.array(ends[i:j] - starts[i:j]), pa.array(ids, pa.binary())], names=names)

    return shards.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def count_tokens(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """How often each of a few tokens stands in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            matrix = WaveletMatrix.read(row["n_tokens"], row["planes"])
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([matrix.count(t) for t in tokens], pa.int64())],
                                             names=["token", "n"])

    return shards.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """doc_id and position within the document of every occurrence of a token."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            places = WaveletMatrix.read(row["n_tokens"], row["planes"]).places(token)
            ends = np.array(row["ends"])
            inside = np.searchsorted(ends, places, side="right")
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()).take(pa.array(inside)),
                                              pa.array(places - starts[inside])], names=["doc_id", "position"])

    return shards.mapInArrow(find, "doc_id long, position long")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
