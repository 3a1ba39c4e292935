"""Alignment of two tokenisations of the same texts, and how often token pairs meet in a corpus.

A byte-level vocabulary and one of text pieces cut a text at different places.  Where tokens of both end
at the same byte, the text falls into groups; tokens of one group are linked.  Both tokenizers give
spans that end between characters: these are the coarse cuts.  Tokens within a character, and bytes that the
piece vocabulary falls back to, are placed by the bytes that they stand for.

No token of either vocabulary runs over a single space between visible characters, so each distinct word is
aligned once per task and the texts are put together from their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import written

#: Words whose alignment a task remembers (some 150 MB); when they are more, those that have occurred once go.
REMEMBERED_WORDS = 300_000
#: New words given to the tokenizers at once; both take longer for each word of a long text.
WORDS_AT_ONCE = 500
#: Token pairs that every task looks up itself; rarer ones are joined.
COMMON_PAIRS = 100_000
#: Groups of more links than this keep each distinct pair once.
LINKS_IN_FULL = 1000
#: Characters of text aligned at once.
SLAB = 1 << 20
WORD_START = re.compile(r" (?<=\S )(?=\S)")
TOTALS = ["n_a", "n_b", "n_groups", "n_links"]
_NONE = np.zeros(0, np.int64)


@dataclass
class Vocabularies:
    """The files of a byte-level tokenizer (JSON) and of a piece model, as read by the caller."""

    byte_json: str
    piece_model: bytes

    @classmethod
    def read(cls, byte_file: str, piece_file: str) -> Vocabularies:
        with open(byte_file, encoding="utf-8") as json_file, open(piece_file, "rb") as model_file:
            return cls(json_file.read(), model_file.read())


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible ones themselves, others from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``first``, ``first + 1``, ... of each run, one run after the other."""
    return np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class WordAligner:
    """Aligned words: their groups as text, and their totals and links in arrays by the number of the word."""

    def __init__(self, vocabularies: Vocabularies):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.bytewise = Tokenizer.from_str(vocabularies.byte_json)
        self.bytewise.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=vocabularies.piece_model)
        alphabet = byte_alphabet()
        self.a_bytes = [bytes(alphabet.get(c, 0x3F) for c in self.bytewise.id_to_token(i)) for i in range(self.bytewise.get_vocab_size())]
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(b) for b in side]) for side in (self.a_bytes, self.b_bytes))
        self.size = max(len(self.a_bytes), len(self.b_bytes))
        self.shown = np.array([f"{i}{sign}" for sign in ",|;" for i in range(self.size)], object)
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.totals = np.zeros((0, len(TOTALS) + 1), np.int64)  # the last column marks words that a vocabulary can't give back
        self.uses, self.firsts, self.pairs, self.times = _NONE, np.zeros(1, np.int64), _NONE, _NONE

    def forget(self) -> None:
        """Keep the words that have occurred more than once since they were learnt."""
        kept = np.flatnonzero(self.uses > 1)
        words = list(self.number)
        self.number = {words[k]: number for number, k in enumerate(kept.tolist())}
        self.groups = [self.groups[k] for k in kept.tolist()]
        sizes = np.diff(self.firsts)[kept]
        links = spread(self.firsts[kept], sizes)
        self.totals, self.uses, self.pairs, self.times = self.totals[kept], self.uses[kept], self.pairs[links], self.times[links]
        self.firsts = np.append(0, np.cumsum(sizes))

    def learn(self, words: list[str]) -> None:
        """Align new words, given without the space before them."""
        plain = [w for w in words if w.strip() == w]
        outer = [w for w in words if w.strip() != w]  # at the edge of a text: white space would run together
        found = [f for part in [*(plain[at:at + WORDS_AT_ONCE] for at in range(0, len(plain), WORDS_AT_ONCE)), *([w] for w in outer)] for f in self.aligned(part)]
        self.totals = np.concatenate([self.totals, *(f[0] for f in found)])
        self.uses = np.append(self.uses, np.zeros(len(self.totals) - len(self.uses), np.int64))
        self.firsts = np.concatenate([self.firsts, self.firsts[-1] + np.cumsum(np.concatenate([f[1] for f in found]))])
        self.pairs, self.times = np.concatenate([self.pairs, *(f[2] for f in found)]), np.concatenate([self.times, *(f[3] for f in found)])

    def aligned(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Totals and number of links of each word, and the links: the token pairs and how often they occur."""
        text = f" {' '.join(words)}"
        coded, split = self.bytewise.encode(text, add_special_tokens=False), self.pieces.encode(text[1:], return_type="offset_mapping", return_bytes=True)
        whole, a_ids, b_ids = text.encode(), coded.ids, split["ids"]
        broken = any(b"".join(map(side.__getitem__, ids)) != whole for side, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids)))
        if broken and len(words) > 1:
            half = len(words) // 2
            yield from self.aligned(words[:half])
            yield from self.aligned(words[half:])
            return
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        if broken:
            self.groups.append("")
            yield np.array([[0, 0, 0, 0, 1]]), np.zeros(1, np.int64), _NONE, _NONE
            return
        # The spans of both tokenizers part the words; within a word the tokens' bytes tell where each ends.
        a_ids, b_ids = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        chars = np.cumsum([len(w) + 1 for w in words])
        data = chars if text.isascii() else np.cumsum([len(w.encode()) + 1 for w in words])
        a_words, b_words = (np.searchsorted(np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans))[1::2], ends, side)
                            for spans, ends, side in ((coded.offsets, chars, "right"), (split["offsets"], data, "left")))
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        cut = np.zeros((2, len(whole) + 1), bool)  # by byte: whether a token of each side ends there
        cut[0, a_ends] = cut[1, b_ends] = True
        cut = cut.all(axis=0)
        group_at = np.cumsum(cut)
        a_group, b_group, words_groups = group_at[a_ends - 1], group_at[b_ends - 1], group_at[data]
        n_a, n_b = np.bincount(a_group), np.bincount(b_group)
        b_first = np.cumsum(n_b) - n_b
        small = n_a * n_b <= LINKS_IN_FULL
        partners = np.where(small, n_b, 0)[a_group]
        pair, group = np.repeat(a_ids, partners) << 32 | b_ids[spread(b_first[a_group], partners)], np.repeat(a_group, partners)
        times = np.ones(len(pair), np.int64)
        for large in np.flatnonzero(~small):  # a long run of signs: each distinct pair once, with its number
            (a_own, a_times), (b_own, b_times) = (np.unique(ids[of == large], return_counts=True) for ids, of in ((a_ids, a_group), (b_ids, b_group)))
            pair, times = np.append(pair, (a_own[:, None] << 32 | b_own).ravel()), np.append(times, np.outer(a_times, b_times).ravel())
            group = np.append(group, np.full(len(a_own) * len(b_own), large))
        order = np.argsort(group, kind="stable") if not small.all() else slice(None)
        n_pairs = np.diff(np.searchsorted(group[order], words_groups), prepend=0)
        links = np.diff(np.cumsum(n_a * n_b)[words_groups - 1], prepend=0)
        # Text of the groups: tokens of a side are parted by commas, the sides by a bar, the groups by semicolons.
        row = np.empty(len(a_ids) + len(b_ids), np.int64)
        row[np.arange(len(a_ids)) + b_first[a_group]] = a_ids + self.size * cut[a_ends]
        row[np.arange(len(b_ids)) + np.cumsum(n_a)[b_group]] = b_ids + 2 * self.size * cut[b_ends]
        ids, ends = self.shown[row].tolist(), (a_words + b_words).tolist()
        self.groups += ["".join(ids[start:end]) for start, end in zip([0, *ends], ends)]
        yield (np.stack([np.diff(a_words, prepend=0), np.diff(b_words, prepend=0), np.diff(words_groups, prepend=0), links, 0 * links], axis=1),
               n_pairs, pair[order], times[order])

    def align(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """Totals and groups of each text, its distinct token pairs and how often each is linked."""
        split = [WORD_START.split(text) if text else [] for text in texts]
        if len(self.groups) >= REMEMBERED_WORDS:
            self.forget()
        if new := [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.number]:
            self.learn(new)
        for words in split:
            at = list(map(self.number.__getitem__, words))
            distinct, occurs = np.unique(np.array(at, np.int64), return_counts=True)
            totals = occurs @ self.totals[distinct]
            if not at or totals[-1]:
                yield 0 * totals[:-1], "", _NONE, _NONE
                continue
            self.uses[distinct] += occurs
            sizes = self.firsts[distinct + 1] - self.firsts[distinct]
            links = spread(self.firsts[distinct], sizes)
            pairs, times = self.pairs[links], self.times[links] * np.repeat(occurs, sizes)
            order = np.argsort(pairs)
            pairs = pairs[order]
            first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            yield totals[:-1], "".join(map(self.groups.__getitem__, at))[:-1], pairs[first], np.add.reduceat(times[order], first)


def slabs(texts: pa.Array) -> Iterator[list[str]]:
    """Some texts at a time, so that their words fit into little memory."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLAB:
            yield part
            part, size = [], 0
    yield part


def aligned_texts(docs: DataFrame, vocabularies: Vocabularies, digest: bool = False) -> DataFrame:
    """``row``, ``doc_id``, the totals, ``groups``, ``pairs`` (ids of both vocabularies in one number) and ``times`` of ``doc_id`` and ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def aligned(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = WordAligner(shared.value)
        for table in tables:
            found = [f for texts in slabs(table["text"]) for f in aligner.align(texts)]
            groups = [sha256(g.encode()).hexdigest() if g else "" for _, g, _, _ in found] if digest else [g for _, g, _, _ in found]
            ends = pa.array(np.cumsum([0, *(len(p) for _, _, p, _ in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([_NONE, *(f[k] for f in found)]), kind)) for k, kind in ((2, pa.int64()), (3, pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [table["row"], table["doc_id"], *(pa.array([f[0][k] for f in found], pa.int64()) for k in range(len(TOTALS))), pa.array(groups, pa.string()), *lists],
                ["row", "doc_id", *TOTALS, "groups", "pairs", "times"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        aligned, f"row bigint, doc_id bigint, {', '.join(f'{t} bigint' for t in TOTALS)}, groups string, pairs array<bigint>, times array<int>")


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair``, ``n`` (texts that link it) and ``best`` (whether no pair of its first token has more) of ``row`` and ``pair``."""
    counts = links.groupBy("pair").agg(F.count("*").alias("n"))
    # A token has no more pairs than the other vocabulary has tokens, so this window stays small.
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("pair", 32))))


def align(docs: DataFrame, vocabularies: Vocabularies, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of each text in two vocabularies and weigh its links by the whole table.

    Per row: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens in one group), ``n_best`` (links
    that no other partner of the first token beats in the number of texts), ``count_sum`` (that number over
    all links) and ``groups``, as ``a1,a2|b1;a3|b2``, or their SHA-256 with ``digest``.  Both see a space before the text.
    Null and empty texts, and those that a vocabulary can't give back byte by byte, have no tokens: zeros and empty groups.
    Repeated rows count as texts of their own; an empty table gives an empty one.
    """
    texts = written(aligned_texts(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), vocabularies, digest), "aligned")
    pairs = written(pair_counts(texts.select(F.explode("pairs").alias("pair"))), "pairs")
    common = written(pairs.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS), "common-pairs")
    links = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    near = links.join(F.broadcast(common), "pair").groupBy("row").agg(*sums)
    far = links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(pairs, "pair").groupBy("row").agg(*sums)
    weights = near.unionByName(far).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.drop("pairs", "times").join(weights, "row", "left").select(
        "doc_id", *TOTALS, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups")
