"""Language identification with one Bloom filter table for all languages.

Each slot of the table holds a bit per language, so a probe for a character n-gram
returns every language that has it at once.  The bits are counted over a whole text,
the counts are corrected for each filter's false positives, and the language with the
highest share of the n-grams decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.staging import written

GRAM_SIZES = (2, 3, 4)
#: A text below this share of its language's usual score is in none of the known languages.
LEAST_OF_USUAL = 0.3
#: An n-gram belongs to a language if it makes up this share of its n-grams ...
LEAST_SHARE = 2e-5
#: ... and is at least this frequent against the language that uses it most.
LEAST_RATIO = 0.2
SLOTS, PROBES, BLOCK = 1 << 20, 3, 1 << 18
#: Counts of so many blocks of n-grams are kept before they are added up.
BLOCKS_KEPT = 16
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
#: The eight bits of each byte, lowest first.
BITS = np.arange(256)[:, None] >> np.arange(8) & 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """Languages, the slots' bits (a row of bytes each) and each filter's false positive rate."""

    languages: list[str]
    table: np.ndarray
    false_positives: np.ndarray


def grams(text: str) -> Iterator[np.ndarray]:
    """Codes of the text's n-grams of lower-cased characters, in blocks; runs of anything but letters are one space."""
    points = np.frombuffer(" ".join(["", *regex.findall(r"\p{L}+", text.lower()), ""]).encode("utf-32-le"), "<u4")
    for at in range(0, len(points), BLOCK):
        block = points[at:at + BLOCK + max(GRAM_SIZES) - 1].astype(np.uint64)
        for size in GRAM_SIZES:
            code = np.full(max(0, min(BLOCK, len(block) - size + 1)), size, np.uint64)
            for k in range(size):
                code = (code ^ block[k:k + len(code)]) * _MIX
                code ^= code >> np.uint64(29)
            yield code


def slots(codes: np.ndarray, probe: int) -> np.ndarray:
    return ((codes >> np.uint64(20 * probe)) & np.uint64(SLOTS - 1)).astype(np.int64)


def language_model(counts: DataFrame) -> LanguageModel:
    """Build the filters from ``(lang, gram, n)`` counts.

    What comes to the driver is bounded: at most ``1 / LEAST_SHARE`` n-grams for each language.
    """
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    top = shares.groupBy("gram").agg(F.max("share").alias("top"))
    kept = (shares.where(F.col("share") >= LEAST_SHARE).join(top, "gram")
            .where(F.col("share") >= LEAST_RATIO * F.col("top")).select("lang", "gram").toPandas())
    languages = sorted(kept["lang"].unique())
    table, false_positives = np.zeros((SLOTS, len(languages) // 8 + 1), np.uint8), np.zeros(len(languages))
    for k, language in enumerate(languages):
        codes = kept.loc[kept["lang"] == language, "gram"].to_numpy().astype(np.int64).view(np.uint64)
        mine = np.unique(np.concatenate([slots(codes, probe) for probe in range(PROBES)]))
        table[mine, k // 8] |= 1 << k % 8
        false_positives[k] = (len(mine) / SLOTS) ** PROBES
    return LanguageModel(languages, table, false_positives)


def added_up(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, with the sum of its numbers."""
    code, n = [np.concatenate(column) for column in zip(*counts, strict=True)]
    order = np.argsort(code, kind="stable")
    code = code[order]
    firsts = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    return code[firsts], np.add.reduceat(n[order], firsts)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``n``: how often the texts (``text``) of each language (``lang``) have each n-gram."""
    def counted(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        known: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        sizes: Counter[str] = Counter()

        def settle(lang: str) -> None:
            known.setdefault(lang, []).append(np.unique(np.concatenate(waiting.pop(lang)), return_counts=True))
            del sizes[lang]

        def told(lang: str) -> pa.RecordBatch:
            code, n = added_up(known.pop(lang))
            return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(code), pa.string()), "gram": code.view(np.int64), "n": n})

        for table in tables:
            for lang, text in zip(table["lang"].to_pylist(), table["text"], strict=True):
                for codes in grams(text.as_py()):
                    waiting.setdefault(lang, []).append(codes)
                    sizes[lang] += len(codes)
                    if sizes[lang] >= BLOCK:
                        settle(lang)
                        if len(known[lang]) == BLOCKS_KEPT:
                            known[lang] = [added_up(known[lang])]
                            if len(known[lang][0][0]) >= BLOCK:
                                yield told(lang)
        for lang in list(waiting):
            settle(lang)
        yield from map(told, list(known))

    return labelled.select("lang", "text").mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the languages named in ``lang_col`` from all their texts; rows without text or language teach nothing."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    return language_model(written(gram_counts(rows), "gram-counts"))


def identify(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``, the corrected share (0 to 1) of the text's n-grams that the language has.

    Whole texts count.  Null texts and texts without a letter are ``und`` with score 0;
    on ties the language first in the alphabet wins.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.table, model.false_positives))

    @F.arrow_udf("struct<lang:string,score:double>")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, table, false_positives = shared.value
        for texts in batches:
            named, scores = [], []
            for text in texts:
                text = text.as_py() or ""
                lang, score = UNDETERMINED, 0.0
                if languages and _LETTER.search(text):
                    total, hits = 0, np.zeros(8 * table.shape[1])
                    for codes in grams(text):
                        found = table[slots(codes, 0)]
                        for probe in range(1, PROBES):
                            found = found & table[slots(codes, probe)]
                        total += len(codes)
                        hits += np.concatenate([np.bincount(masks, minlength=256) @ BITS for masks in found.T])
                    true = (hits[:len(languages)] / total - false_positives) / (1 - false_positives)
                    lang, score = languages[int(true.argmax())], float(np.clip(true.max(), 0, 1))
                named.append(lang)
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(named, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Marked so that a filter on the result doesn't make Spark run it twice.
    return best.asNondeterministic()(text)


def least_scores(spark: SparkSession, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> dict[str, float]:
    """For each language the score that a text in it has at least.

    One half of the labelled texts is scored by what the other half teaches, so the scores are those
    of unseen texts, and few labelled texts give low bounds.  Languages without such scores are left out.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    half = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2))
    model = learn(rows.where(half == 0))
    scored = rows.where(half == 1).select("lang", identify(spark, F.col("text"), model).alias("found"))
    usual = scored.where("found.lang = lang").groupBy("lang").agg(F.percentile_approx("found.score", 0.5).alias("score"))
    return {row.lang: LEAST_OF_USUAL * row.score for row in usual.collect()}
