"""Toxicity scores from a classifier that does not hold group names against a text.

A logistic regression over words and word beginnings learns from labelled texts.  Every
text that names a group is also seen with another group of the same kind in its place,
and any change of the score is penalised, so that a neutral mention of a group does not
count as toxic only because insults often come with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.staging import written

#: Group names that may stand for each other, by kind and language.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "bisexual", "straight"), ("immigrants", "refugees", "natives"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
#: Labelled texts to learn from, about this many of each label at most.
TEXTS_PER_LABEL = 20_000
FEATURES, LEAST_TEXTS, LEAST_RATIO, BEGINNINGS = 4096, 5, 3.0, (4, 5, 6)
RIDGE, FAIRNESS, STEPS = 1e-4, 1.0, 400
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}']*")


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def features(text: str) -> set[str]:
    """Distinct lower-cased words of a text, and their beginnings (marked by a star)."""
    words = set(_WORD.findall(text.lower()))
    return words | {f"{word[:size]}*" for word in words for size in BEGINNINGS if len(word) > size}


def swapped(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str | None:
    """The text with each group name replaced by the next of its kind, or None if it names no group."""
    other = {name: kind[(k + 1) % len(kind)] for kind in terms for k, name in enumerate(kind)}
    changed = _WORD.sub(lambda m: other.get(m[0].lower(), m[0]), text)
    return None if changed == text else changed


def fit(known: list[tuple[list[int], list[int] | None, int]], size: int) -> tuple[np.ndarray, float]:
    """Weights and bias from (features, features after the swap, label) of each text.

    Gradient descent with momentum on the log loss plus a ridge term and the squared
    change of the logit between a text and its swapped form.
    """
    lists = [x for x, _, _ in known]
    row, col = np.repeat(np.arange(len(known)), [len(x) for x in lists]), np.array([i for x in lists for i in x], np.int64)
    swaps = [(k, i, 1.0 if i in set(x) else -1.0) for k, (x, y) in enumerate((x, y) for x, y, _ in known if y is not None) for i in set(x) ^ set(y)]
    pair, changed, sign = (np.array([s[k] for s in swaps], kind) for k, kind in enumerate((np.int64, np.int64, float)))
    pairs, n = int(pair.max(initial=-1)) + 1, max(1, len(known))
    label = np.array([y for _, _, y in known], float)
    base = float(np.clip(label.mean() if len(label) else 0.0, 1e-3, 1 - 1e-3))
    weights, bias, speed, bias_speed = np.zeros(size), float(np.log(base / (1 - base))), np.zeros(size), 0.0
    # Rare features take larger steps; the longest list of features bounds how steep the loss can be.
    scale = np.bincount(col, minlength=size) / n + FAIRNESS * np.bincount(changed, minlength=size) / max(1, pairs) + 1e-3
    step = 1 / max([8, *(len(x) / 4 for x in lists), *(8 * np.bincount(pair) if pairs else [])])
    for _ in range(STEPS if len(known) else 0):
        miss = (1 / (1 + np.exp(-np.clip(np.bincount(row, weights[col], n) + bias, -30, 30))) - label) / n
        slope = np.bincount(col, miss[row], size) + RIDGE * weights * scale
        if pairs:
            change = np.bincount(pair, sign * weights[changed], pairs) / pairs
            slope += FAIRNESS * np.bincount(changed, sign * change[pair], size)
        speed, bias_speed = 0.9 * speed - step * slope / scale, 0.9 * bias_speed - step * miss.sum()
        weights, bias = weights + speed, bias + bias_speed
    return weights, float(bias)


def sampled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> tuple[DataFrame, dict[int, int]]:
    """``text`` and ``label`` of about ``TEXTS_PER_LABEL`` labelled texts of each label, by the hash of their ids, and the number of labels.

    Ids are drawn before any text is read.  They are few enough to go to every task, so that no other text moves.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    n = {row.label: row.n for row in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.coalesce(*[F.when(F.col("label") == y, TEXTS_PER_LABEL / count) for y, count in n.items()], F.lit(0.0))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < share * (1 << 40))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    return written(texts.join(F.broadcast(drawn), "id").select("text", "label"), "labelled"), n


def learn(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
          terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Learn from a bounded sample of whole texts and their labels (1: toxic, 0: not).

    Rows without a text, an id or such a label teach nothing.  Features are the ``FEATURES`` most telling ones: in
    toxic texts at least ``LEAST_RATIO`` times as common as in others, or names of groups.  ``terms`` lists
    the group names that may stand for each other.
    """
    sample, n = sampled(docs, labels, id_col, text_col, label_col)
    groups = sorted({name for kind in terms for name in kind})

    def counted(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            found: dict[tuple[str, int], int] = {}
            for text, label in zip(table["text"], table["label"].to_pylist(), strict=True):
                for name in features(text.as_py()):
                    found[name, label] = found.get((name, label), 0) + 1
            yield pa.RecordBatch.from_pydict({"name": pa.array([n for n, _ in found], pa.string()), "label": pa.array([y for _, y in found], pa.int32()),
                                              "n": pa.array(list(found.values()), pa.int64())})

    texts = {row.label: row.n for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    counts = (sample.select("text", "label").mapInArrow(counted, "name string, label int, n bigint").groupBy("name")
              .agg(*[F.sum(F.when(F.col("label") == y, F.col("n")).otherwise(0)).alias(f"n{y}") for y in (0, 1)]))
    ratio = (F.col("n1") / max(1, texts.get(1, 0))) / ((F.col("n0") + 1) / max(1, texts.get(0, 0)))
    telling = counts.where((F.col("n1") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)).orderBy(F.desc("n1"), "name").limit(FEATURES)
    index = {name: k for k, name in enumerate(dict.fromkeys([row.name for row in telling.select("name").collect()] + groups))}
    shared = sample.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("struct<plain:array<int>,other:array<int>>")
    def indexed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        at = shared.value
        kind = pa.struct([("plain", pa.list_(pa.int32())), ("other", pa.list_(pa.int32()))])
        for texts in batches:
            found = []
            for text in texts:
                text = text.as_py()
                other = swapped(text, terms)
                found.append({"plain": sorted(at[f] for f in features(text) if f in at),
                              "other": None if other is None else sorted(at[f] for f in features(other) if f in at)})
            yield pa.array(found, kind)

    known = [(row.f.plain, row.f.other, row.label) for row in sample.select(indexed("text").alias("f"), "label").collect()]
    weights, bias = fit(known, len(index))
    if texts.get(0) and texts.get(1):  # the sample holds other shares of the labels than the rows do
        bias += float(np.log(n[1] / n[0]) - np.log(texts[1] / texts[0]))
    return ToxicityModel({name: float(weights[k]) for name, k in index.items() if weights[k]}, bias)


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a whole text is toxic; null and empty texts get that of a text without any sign."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value
        for texts in batches:
            logits = np.array([bias + sum(weights.get(f, 0.0) for f in sorted(features(t.as_py() or ""))) for t in texts], float)
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return score(text)
