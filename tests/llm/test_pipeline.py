import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import queries, staging


def test_stages_keep_the_columns_of_odd_documents(spark, odd_docs, no_docs, tmp_path):
    for docs in (odd_docs, no_docs):
        rows = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, str(tmp_path))
            if name == "packing":
                assert out.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
                break
            assert out.columns == docs.columns
            out.write.parquet(path := f"{tmp_path}/{name}-{rows}")
            docs = spark.read.parquet(path)
            assert docs.count() <= rows and {r.n_dropped for r in docs.select("n_dropped").collect()} <= {"d"}


def test_documents_without_any_label_stay(spark, odd_docs, tmp_path):
    kept = corpus_pipeline.identified(spark, odd_docs.withColumn("lang", F.lit(None).cast("string")), str(tmp_path)).collect()
    texts = [r.text for r in odd_docs.collect()]
    assert sorted(r.text for r in kept) == sorted(t for t in texts if t and any(c.isalpha() for c in t))


def test_only_texts_in_unknown_languages_go(spark, sf_mid, tmp_path):
    """A third of the labelled documents lose their label; the texts in other languages are made up."""
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).where("text rlike '[a-zA-Z]'").select(
        "doc_id", "text", F.when(F.col("doc_id") % 3 != 1, F.col("lang")).alias("lang"))
    rng = random.Random(15)
    letters = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(80))
    others = [(-1, "今天天气很好,我们去公园散步。" * 5, None), (-2, "Сегодня хорошая погода, мы идём гулять в парк. " * 5, None), (-3, letters, None)]
    kept = corpus_pipeline.identified(spark, docs.unionByName(spark.createDataFrame(others, docs.schema)), str(tmp_path))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_pipeline_packs_what_is_left(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(ids) <= spark.read.parquet(os.path.join(sf_small, "documents.parquet")).count()


def test_pipeline_leaves_only_the_result_on_disk(spark, sf_small, monkeypatch, tmp_path):
    made = []

    def folder(*_):
        made.append(tmp_path / str(len(made)))
        return str(made[-1])

    monkeypatch.setattr(staging, "run_dir", folder)
    assert corpus_pipeline.run(spark, sf_small).count() > 0
    assert [path.name for f in made if f.exists() for path in f.iterdir()] == ["packing"]


def test_language_and_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    languages = queries.document_languages(spark, folder).where("held_out").join(docs.where("lang is not null"), "doc_id")
    assert languages.where("lang = lang_pred").count() >= 0.98 * languages.count()
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").cache()
    assert scored.where("predicted = toxic").count() >= 0.98 * scored.count()
    assert scored.where("predicted = 1 and toxic = 1").count() >= 0.9 * scored.where("toxic = 1").count()
