import random
import re

from tidepool.llm import licences


def by_word(text):
    """Number of words, and the first words of all notices, by comparing words one by one."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = {(k, label) for phrase, label in licences.NOTICES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()}
    return len(words), sorted(k for k, _ in places), sorted({label for _, label in places})


def test_notices_against_word_comparison(spark, odd_docs):
    rng = random.Random(2)
    parts = ["MIT", "License", "apache", "GNU", "General", "public", "CC", "BY", "é", "0", "licenses"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ", ", " ", ""]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, "", None])], "doc_id bigint, text string")
    for row in licences.licences(docs).collect():
        words, places, labels = by_word(row.text)
        assert (row.n_words, row.n_base, row.base_labels) == (words, len(places), labels), row.text
        assert (row.first_word, row.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert set(labels) <= set(row.labels) and 0 <= row.score <= 1
    found = licences.licences(odd_docs.withColumnRenamed("label", "labels").withColumnRenamed("found", "own"))
    assert found.count() == odd_docs.count() and "kept" in found.columns and found.columns.count("labels") == 1


def test_expressions():
    assert licences.evaluate("MIT") == (["mit"], 0.9)
    assert licences.evaluate("GPL-2.0 OR MIT AND CC0") == (["gpl-2.0", "mit", "cc0"], 0.9)
    assert licences.evaluate("(GPL-2.0 OR MIT) AND GPL-3.0") == (["gpl-2.0", "mit", "gpl-3.0"], 0.3)
    assert licences.evaluate("GPL-2.0 WITH Classpath-exception-2.0 */") == (["gpl-2.0"], 0.65)
    assert licences.evaluate("MIT) and so on") == (["mit"], 0.9)
    assert [licences.evaluate(e) for e in ("", "or MIT", "(MIT", "MIT AND", "()")] == [None] * 5


def test_tags(spark):
    text = "x\n// SPDX-License-Identifier: MIT OR Apache-2.0\nand GPL-3.0 spdx license identifier: (\n# SPDX-License-Identifier: LGPL-2.1"
    row = licences.licences(spark.createDataFrame([(text,)], "text string")).first()
    assert row.labels == ["apache-2.0", "lgpl-2.1", "mit"] and row.base_labels == [] and row.score == 0.5
