import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import bpe, packing


@pytest.fixture(scope="module")
def ranks(tokenizers_folder):
    return bpe.read_ranks(os.path.join(tokenizers_folder, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.text_encoder(ranks, *bpe.perfect_hash(ranks)), tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_perfect_hash_has_a_slot_for_every_token(ranks):
    keys, _ = bpe.perfect_hash(ranks)
    assert set(keys) == set(ranks) and len(keys) == len(ranks)


def test_encoding_equals_the_reference_encoder_on_any_text(encoders):
    ours, theirs = encoders

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'stre\x1c\x85  ")), max_size=60))
    def check(text):
        assert np.frombuffer(ours(text), "<i4").tolist() == theirs.encode_ordinary(text)

    check()


def test_columns_encode_and_decode_whole_texts(spark, odd_docs, ranks, encoders):
    ids = odd_docs.select("text", bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    for row in ids.select("text", "ids", bpe.decode(spark, F.col("ids"), ranks).alias("back")).collect():
        assert row.ids == encoders[1].encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_null_ids_decode_to_null(spark, ranks):
    rows = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r[0] for r in rows.select(bpe.decode(spark, F.col("ids"), ranks)).collect()] == [None, b""]


def test_pieces_equal_the_tokenizer_s_ids(spark, odd_docs, tokenizers_folder):
    same_ranks = bpe.read_ranks(os.path.join(tokenizers_folder, "byte_bpe_50k.tiktoken"))
    pieces = packing.tokenised_pieces(spark, odd_docs.where("doc_id is not null").select("doc_id", "text").distinct(), same_ranks, 2, 1024)
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_folder, "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in odd_docs.where("doc_id is not null").collect()}
    found = {}
    for p in pieces.collect():
        found.setdefault(p.doc_id, []).append(p)
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        rows = sorted(found[doc], key=lambda p: p.piece)
        assert [p.piece for p in rows] == list(range(-(-len(ids) // 1024)))
        assert sum(p.length for p in rows) == len(ids) and all(p.length == 1024 for p in rows[1:])
        for p in rows:
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())


def brute_force_sequences(lengths, capacity):
    """Fewest sequences, by trying every place for each length."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best and k < len(lengths):
            return
        if k == len(lengths):
            best = min(best, len(rooms))
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= lengths[k]}.values():
            place(k + 1, [*rooms[:i], rooms[i] - lengths[k], *rooms[i + 1:]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_true_minimum():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.integers(1, 21, rng.integers(1, 9))
        least = brute_force_sequences(sorted(lengths.tolist(), reverse=True), 20)
        assert packing.lower_bound(lengths, 20) <= least <= packing.best_fit_decreasing(lengths, 20)[2].size


@pytest.mark.parametrize("per_partition", [300, 100_000])
def test_packing_fills_sequences_without_gaps(spark, per_partition):
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 1025, 3000).tolist()
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lengths)], "doc_id bigint, length bigint")
    packed = packing.pack(rows, 1024, per_partition).collect()
    assert sorted(p.doc_id for p in packed) == list(range(3000))
    by_sequence = {}
    for p in packed:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        places.sort()
        assert [at for at, _ in places] == [sum(x for _, x in places[:k]) for k in range(len(places))]
        assert sum(x for _, x in places) <= 1024
    assert len(by_sequence) <= 1.02 * packing.lower_bound(np.array(lengths), 1024)


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, length bigint"), 1024).collect() == []
