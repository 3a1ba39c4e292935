import os
from collections import Counter

import pytest

from tidepool.llm import alignment


@pytest.fixture(scope="module")
def vocabularies(tokenizers_folder):
    return alignment.Vocabularies.read(os.path.join(tokenizers_folder, "byte_bpe_50k.json"), os.path.join(tokenizers_folder, "piece_bpe_32k.model"))


def whole_text(aligner, text):
    """Groups of token ids of a whole text, by comparing where tokens end."""
    text = text or ""
    a, b = aligner.bytewise.encode(f" {text}", add_special_tokens=False).ids, aligner.pieces.encode(text)
    whole = f" {text}".encode()
    if not text or b"".join(aligner.a_bytes[i] for i in a) != whole or b"".join(aligner.b_bytes[i] for i in b) != whole:
        return []
    ends = [[len(b"".join(names[i] for i in ids[:k + 1])) for k in range(len(ids))] for ids, names in ((a, aligner.a_bytes), (b, aligner.b_bytes))]
    cuts = sorted({*ends[0]} & {*ends[1]})
    return [tuple([i for i, end in zip(ids, own) if start < end <= cut] for ids, own in zip((a, b), ends)) for start, cut in zip([0, *cuts], cuts)]


def test_against_whole_texts(spark, vocabularies):
    texts = ["The quick brown fox, tokenised twice.", "a  b   c", " leading", "trailing ", " ", "\n\n x", "don't 's", "語\U0001f600語 語", "<s> <|endoftext|> <0x41>",
             "x▁y", "", None, "Donaudampfschifffahrt " * 3, "a\x85b \x1c c", "=" * 3000 + "-" * 501, "\U0001f468‍\U0001f469 " * 4, "same same", "same same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = {row.doc_id: row for row in alignment.align(docs, vocabularies).collect()}
    aligner = alignment.WordAligner(vocabularies)
    groups = {k: whole_text(aligner, text) for k, text in enumerate(texts)}
    links = {k: Counter((x, y) for a, b in own for x in a for y in b) for k, own in groups.items()}
    counts = Counter(pair for own in links.values() for pair in own)
    best = {x: max(n for (a, _), n in counts.items() if a == x) for x, _ in counts}
    for k, own in groups.items():
        row = found[k]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own), texts[k]
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own))
        assert row.n_links == sum(links[k].values()) and row.count_sum == sum(n * counts[p] for p, n in links[k].items())
        assert row.n_best == sum(n for p, n in links[k].items() if counts[p] == best[p[0]])
    assert found[9].n_a == 0  # this sign stands for a space in one vocabulary


def test_rare_pairs_and_forgotten_words_change_nothing(spark, vocabularies, odd_docs, monkeypatch):
    expected = sorted(alignment.align(odd_docs, vocabularies).collect(), key=str)
    monkeypatch.setattr(alignment, "COMMON_PAIRS", 3)
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 5)
    monkeypatch.setattr(alignment, "SLAB", 10)
    assert sorted(alignment.align(odd_docs, vocabularies, digest=False).collect(), key=str) == expected and len(expected) == odd_docs.count()


def test_tokenizers_get_new_words_in_short_texts(vocabularies):
    aligner, given = alignment.WordAligner(vocabularies), []
    encode = aligner.pieces.encode
    aligner.pieces.encode = lambda text, **options: given.append(text) or encode(text, **options)
    words = [f"word{k}" for k in range(3000)]
    (totals, *_), = aligner.align([" ".join(words)])
    assert " ".join(given).split(" ") == words and max(text.count(" ") for text in given) < 500
    assert totals[0] == len(aligner.bytewise.encode(f" {' '.join(words)}", add_special_tokens=False).ids)


def test_no_rows(vocabularies, no_docs):
    assert alignment.align(no_docs, vocabularies).count() == 0
