"""Jobs over a data folder's text tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm import (benchmark_leaks, chat_format, collocations, fill_in_middle, histogram_sharding,
                           jaccard_join, licence_digests, passage_attention, pattern_packing, repeated_spans,
                           robust_outliers, secret_ownership, token_shards)
from tarifflow.llm.storage import new_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all ids, by checksum, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    documents = _table(spark, data_dir, "documents")
    model = passage_attention.fit_quality(documents, _table(spark, data_dir, "labels").filter(~held_out()))
    scored = passage_attention.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return jaccard_join.similarity_components(_table(spark, data_dir, "documents"), jaccard_join.Similarity(3, 90))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with small edits."""
    return benchmark_leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document as counts, a digest of the pattern spans and a list of all spans."""
    found = secret_ownership.find_secrets(_table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens, with a checksum of the ids packed there."""
    packed = pattern_packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in searchable shard files; places and checksums are read back from these."""
    path = new_path(spark)
    token_shards.write_shards(_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_shards.documents_of(token_shards.read_shards(spark, path)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def middle_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, as digests of the new and the restored texts."""
    made = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document, and whether it is kept by the base rules and as no outlier."""
    return robust_outliers.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", *robust_outliers.COUNTS, "base_failed", "kept", "distance")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are, or have a line that is, a known licence text."""
    return licence_digests.find_licences(_table(spark, data_dir, "documents"), licence_digests.known_licences(spark))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations say, read back from them."""
    formatted = chat_format.format_conversations(conversations).select(
        "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_text(F.col("segments")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                            F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                            F.length("formatted").cast("long").alias("formatted_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    sharded = histogram_sharding.shard(histogram_sharding.sized(_table(spark, data_dir, "documents").select("doc_id", "text")))
    # Taken from the texts as they lie in their shards.
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return sharded.select(
        "doc_id", "size", checksum, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occurred earlier."""
    return repeated_spans.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
