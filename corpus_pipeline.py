"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, written as Parquet, and returns the documents that go on, with the
columns of the documents table; the last returns where each piece of a document lies in the sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, language, line_dedup, minhash_dedup, packing, repeats
from tidepool.llm.staging import settled, written

SEQUENCE_TOKENS, END_OF_TEXT = 1024, 2


def _narrow(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and the others set aside, so that none of their names can clash."""
    return docs.select(*used, F.struct(F.lit(True).alias("row"), *[F.col(c).alias(f"own_{c}") for c in docs.columns if c not in used]).alias("own"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents' columns with the new text, and the character count brought up to date where there is one."""
    aside = {name.removeprefix("own_") for name in rows.schema["own"].dataType.names[1:]}
    columns = {c: F.col(f"own.own_{c}") if c in aside else F.col(c) for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[column.alias(c) for c, column in columns.items()])


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones know; texts without a letter go.

    Texts that score far below the labelled ones of the nearest language are in none of them.
    Where no document is labelled, only null texts and those without a letter go.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(spark, F.col("text"), model)
    bounds = {language.UNDETERMINED: 2.0} | language.least_scores(spark, docs)  # no score is over 1
    least = F.create_map(*[F.lit(x) for bound in bounds.items() for x in bound])
    return docs.withColumn("_found", found).where(F.col("_found.score") >= F.coalesce(least[F.col("_found.lang")], F.lit(0.0))).drop("_found")


def without_site_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the boilerplate lines of their source."""
    return _restored(line_dedup.without_boilerplate(_narrow(docs, "source", "text")), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    dropped = settled(lambda: minhash_dedup.near_duplicates(docs).where("not kept").select("doc_id"), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; a document of which nothing remains goes.

    Where a cut runs through a character, the rest of that character goes too.
    """
    kept = repeats.without_repeats(_narrow(docs, "doc_id", "text"), as_text=True)
    left = kept.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))
    return _restored(left.where((F.col("n_removed") == 0) | (F.trim("text") != "")), docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of the documents' pieces in sequences of 1024 tokens."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.tokenised_pieces(spark, docs, ranks, END_OF_TEXT, SEQUENCE_TOKENS)
    return packing.pack(written(pieces, "pieces"), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identified),
    ("site_lines", without_site_lines),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what a stage returned is removed when the next one has written its own."""
    def after(stages: int) -> DataFrame:
        if not stages:
            return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
        name, stage = STAGES[stages - 1]
        return settled(lambda: stage(spark, after(stages - 1), tables_dir), name)

    return after(len(STAGES))
