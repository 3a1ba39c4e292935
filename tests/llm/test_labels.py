import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import sentence
from tidepool.llm import language, toxicity


def made_up(spark, rng):
    """Texts of two made-up languages that differ in their letters."""
    rows = []
    for k in range(300):
        text = sentence(rng, 30)
        rows.append((k, text if k % 2 else text.translate(str.maketrans("abcdefgh", "qrstuvwx")), "one" if k % 2 else "two"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_languages_of_held_out_texts(spark):
    docs = made_up(spark, random.Random(1))
    model = language.learn(docs.where("doc_id % 3 != 1"))
    found = docs.where("doc_id % 3 = 1").select("lang", language.identify(spark, F.col("text"), model).alias("f")).collect()
    assert model.languages == ["one", "two"]
    assert sum(r.lang == r.f.lang for r in found) >= 0.98 * len(found)
    assert all(0 <= r.f.score <= 1 for r in found)


def test_languages_of_odd_tables(spark, odd_docs, no_docs):
    model = language.learn(odd_docs)
    found = {(r.text, r.f.lang) for r in odd_docs.select("text", language.identify(spark, F.col("text"), model).alias("f")).collect()}
    assert {(None, "und"), ("", "und"), (" \n\t ", "und"), ("12 34 !!", "und"), ("dup row", "en")} <= found
    empty = language.learn(no_docs)
    assert {r.f.lang for r in odd_docs.select(language.identify(spark, F.col("text"), empty).alias("f")).collect()} == {"und"}


def test_false_positives_are_corrected():
    full = np.full((language.SLOTS, 1), 1, np.uint8)
    assert language.LanguageModel(["x"], full, np.array([1.0])).false_positives[0] == 1.0


def labelled(spark, rng):
    """Made-up sentences: insults make a text toxic, and in the toxic ones one group is named more often."""
    rows = []
    for k in range(900):
        toxic = int(k % 3 == 0)
        words = sentence(rng, 20).split() + (["zorgish"] if toxic else []) + (["muslims"] if rng.random() < (0.8 if toxic else 0.1) else [])
        rng.shuffle(words)
        rows.append((k, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_toxicity_follows_insults_and_not_groups(spark):
    docs = labelled(spark, random.Random(2))
    model = toxicity.learn(docs, docs.where("doc_id % 4 != 2"))
    held_out = docs.where("doc_id % 4 = 2").select("toxic", toxicity.toxicity(spark, F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in held_out) >= 0.98 * len(held_out)
    neutral = spark.createDataFrame([("the muslims live here",), ("the christians live here",), (None,), ("",)], "text string")
    muslims, christians, null, empty = [r[0] for r in neutral.select(toxicity.toxicity(spark, F.col("text"), model)).collect()]
    assert max(muslims, christians) < 0.3 and abs(muslims - christians) < 0.1 and null == empty < 0.3


def test_swapping_groups():
    assert toxicity.swapped("Women and cars") == "men and cars"
    assert toxicity.swapped("cars") is None


def test_toxicity_without_labels(spark, odd_docs, no_docs):
    model = toxicity.learn(odd_docs, no_docs.withColumn("toxic", F.lit(1)))
    scores = [r[0] for r in odd_docs.select(toxicity.toxicity(spark, F.col("text"), model)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s < 0.3 for s in scores)


def test_every_labelled_text_counts(spark):
    rows = spark.range(12_000).selectExpr("id AS doc_id", "'ab' AS text", "'xx' AS lang")
    counts = {r.gram: r.n for r in language.gram_counts(rows).collect()}
    assert len(counts) == 6 and set(counts.values()) == {12_000}  # " a", "ab", "b ", " ab", "ab " and " ab "


def test_bounds_follow_all_labelled_texts(spark):
    """Made-up texts: the score of the usual text is the same whatever the ids are."""
    texts = ["one two three four five six seven"] * 3 + ["one two three jjqx kkwz vvpy zzqk"] * 2
    found = []
    for shift in (0, 10**6):
        rows = [(shift + k, texts[k % 5], "en") for k in range(6_000)]
        found.append(language.least_scores(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string")))
    assert found[0].keys() == {"en"} and abs(found[0]["en"] - found[1]["en"]) < 1e-6
