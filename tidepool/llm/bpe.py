"""Byte-level BPE encoding and decoding of text columns.

A text is split into pre-tokens by the vocabulary's pattern.  Two tiers turn a
pre-token into ids: a minimal perfect hash over the vocabulary resolves the ones
that are tokens themselves with one probe and one comparison; the others are merged
by rank, with a heap of candidate pairs over a linked list of byte spans.

The vocabulary (a few MB, fixed) is broadcast; texts never leave their partition.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before a visible character always starts a pre-token, so a text may be cut before it.
WORD_START = r"(?= \S)"
#: Words whose ids a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token and id per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def slot_of(code: int, step: int, size: int) -> int:
    """Slot of a 64-bit code after ``step`` displacements."""
    return ((code ^ step * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 >> 40 & 0xFFFFFFFF) % size


def perfect_hash(ranks: dict[bytes, int]) -> tuple[list[bytes | None], list[int]]:
    """Minimal perfect hash of the tokens: the token in each slot, and the displacement of each bucket.

    Tokens are dealt to small buckets; each bucket, largest first, gets the first
    displacement that puts all its tokens on free slots.
    """
    size = len(ranks)
    steps, keys = [0] * (size // 3 + 1), [None] * size
    members: dict[int, list[tuple[int, bytes]]] = {}
    for token in ranks:
        code = xxhash.xxh3_64_intdigest(token)
        members.setdefault(code % len(steps), []).append((code, token))
    for bucket, tokens in sorted(members.items(), key=lambda item: -len(item[1])):
        step = 0
        while len(slots := {slot_of(code, step, size) for code, _ in tokens}) < len(tokens) or any(keys[s] is not None for s in slots):
            step += 1
        steps[bucket] = step
        for code, token in tokens:
            keys[slot_of(code, step, size)] = token
    return keys, steps


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token that is no token itself: the pair of lowest rank merges first, leftmost on ties.

    A heap entry is one number made of the rank, the first byte and the end of the merged span.
    """
    size, rank = len(word), ranks.get
    bits = size.bit_length()
    low, high = (1 << bits) - 1, 2 * bits
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the span that starts at an index
    heap = [r << high | i << bits | i + 2 for i in range(size - 1) if (r := rank(word[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        start, stop = entry >> bits & low, entry & low
        middle = end[start]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two spans has merged with another since
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            if (r := rank(word[start:end[stop]])) is not None:
                heappush(heap, r << high | start << bits | end[stop])
        if (left := before[start]) >= 0 and (r := rank(word[left:stop])) is not None:
            heappush(heap, r << high | left << bits | stop)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


def text_encoder(ranks: dict[bytes, int], keys: list[bytes | None], steps: list[int]) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian 32-bit integers."""
    ids_by_slot, size, buckets = [ranks[key] for key in keys], len(keys), len(steps)
    split, words, digest = regex.compile(PATTERN).findall, re.compile(WORD_START).split, xxhash.xxh3_64_intdigest
    tokens: dict[str, bytes] = {}
    remembered: dict[str, bytes] = {}

    def encode_token(text: str) -> bytes:
        token = text.encode()
        code = digest(token)
        slot = slot_of(code, steps[code % buckets], size)
        ids = [ids_by_slot[slot]] if keys[slot] == token else merge(token, ranks)
        found = pack(f"<{len(ids)}i", *ids)
        if len(token) < 100:
            tokens[text] = found
        return found

    def encode_word(word: str) -> bytes:
        found = b"".join([tokens.get(token) or encode_token(token) for token in split(word)])
        if len(word) < 100:
            remembered[word] = found
        return found

    def encode(text: str) -> bytes:
        if len(remembered) + len(tokens) >= REMEMBERED_WORDS:
            remembered.clear()
            tokens.clear()
        first, *rest = words(text)
        return b"".join([encode_word(first), *[remembered.get(word) or encode_word(word) for word in rest]])

    return encode


def encode(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """Array of token ids of a text column; null and empty texts give an empty array.

    Every text is encoded whole.  No string stands for a special token.
    """
    shared = spark.sparkContext.broadcast((ranks, *perfect_hash(ranks)))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(*shared.value)
        for texts in batches:
            encoded = [encoder(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))

    return ids(text)


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes that an array of token ids stands for; null gives null, an unknown id fails the job.

    Bytes, not text: a cut sequence may end inside a character.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {i: t for t, i in shared.value.items()}
        for lists in batches:
            yield pa.array([None if x.values is None else b"".join(map(token.__getitem__, x.values.to_numpy().tolist()))
                            for x in lists], pa.binary())

    return text(ids)
