"""The operators of this package over whole tables, as reports of ``(spark, tables_dir)``.

The reports return digests (counts, hashes, scores) of what the operators make, so that two
runs can be compared without keeping the texts.  Tokenizer files lie in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (alignment, bpe, embedding_dedup, language, licences, line_dedup, minhash_dedup, neighbours, packing, repeats,
                          sharding, toxicity)
from tidepool.llm.staging import written
from tidepool.session import table_path

SEQUENCE_TOKENS, END_OF_TEXT = 1024, 2
TOXIC_FROM = 0.3
SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids and decode the ids again."""
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, tables_dir, "documents").select("doc_id", bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, as components."""
    return embedding_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the 50-byte strings of earlier ones."""
    found = repeats.without_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share three quarters of their five-word shingles, as components."""
    return minhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 1024 tokens."""
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    pieces = packing.tokenised_pieces(spark, _table(spark, tables_dir, "documents"), ranks, END_OF_TEXT, SEQUENCE_TOKENS)
    return packing.pack(written(pieces, "pieces"), SEQUENCE_TOKENS)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without the lines that many pages of their site repeat."""
    return line_dedup.without_boilerplate(_table(spark, tables_dir, "documents")).select("doc_id", "source", "text", "n_dropped")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    model = language.learn(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language.identify(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents on 24 shards of equal row counts, equal texts together."""
    docs = _table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("node"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("hub"), F.col("text").isNull().alias("empty"))
    docs = written(docs, "sizes")
    placed = sharding.balanced_shards(docs.select("node", "size", "text_crc32"), docs.where("not empty").select("node", "hub"), SHARDS)
    return placed.select(F.col("node").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs, labels.where(_fold(4) != 2))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), toxicity.toxicity(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document says of its licence."""
    found = licences.licences(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        *[F.array_join(c, ",").alias(c) for c in ("base_labels", "labels")], "score")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary meet in each document."""
    vocabularies = alignment.Vocabularies.read(_tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))
    return alignment.align(_table(spark, tables_dir, "documents"), vocabularies, digest=True).withColumnRenamed("groups", "groups_sha256")
