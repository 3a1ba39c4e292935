"""Packing of tokenised documents into training sequences of a fixed length.

``tokenised_pieces`` cuts each document into pieces that fit a sequence;
``pack`` assigns the pieces to as few sequences as it can.  Each partition of pieces is
packed best-fit decreasing, and a lower bound from dual feasible functions tells
whether fewer sequences were possible.  Partitions that meet the bound are done.  The
others keep their full sequences, exchange the documents of the rest and pack again.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.bpe import PATTERN
from tidepool.llm.staging import written

#: Pieces that one task packs at a time (some 50 MB).
PIECES_PER_PARTITION = 200_000
ROUNDS = 4
PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def tokenised_pieces(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int], end_id: int, capacity: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the id, piece, start, length and the CRC-32 of its 32-bit little-endian ids.

    A document is its token ids, by the vocabulary ``ranks``, and ``end_id``.  Longer ones than
    ``capacity`` are cut into full pieces; what is left over comes first.  Null texts count as
    empty.  No string stands for a special token.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf(PIECE)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for texts in batches:
            found = []
            for text in texts:
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()), end_id).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                starts = [0, *ends[:-1]]
                found.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": crc32(ids[a:b].tobytes())}
                              for k, (a, b) in enumerate(zip(starts, ends, strict=True))])
            yield pa.array(found, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()),
                                                      ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return docs.select(F.col(id_col).alias("doc_id"), F.explode(cut(F.col(text_col))).alias("p")).select("doc_id", "p.*")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest sequences that could hold the lengths, by two families of dual feasible functions.

    Such a function maps lengths so that what fits one sequence still sums to at most one.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    for small in range(1, capacity // 2 + 1):  # lengths over capacity - small stand alone, those under small count nothing
        mapped = np.where(size > capacity - small, capacity, np.where(size >= small, size, 0))
        best = max(best, -(-int(count @ mapped) // capacity))
    for k in range(1, 20):  # lengths round down to multiples of 1/k, exact multiples of 1/(k+1) stay
        scaled = size * (k + 1)
        mapped = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(count @ mapped) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length, and the space left in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, left = 0, []  # bit r of rooms: some open sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            to = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, to = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i] = to, capacity - room
        left[to] = rest = room - length
        if rest:
            open_by_room[rest].append(to)
            rooms |= 1 << rest
    return sequence, offset, np.array(left, np.int64)


def pack(pieces: DataFrame, capacity: int, per_partition: int = PIECES_PER_PARTITION, rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, whose ``length`` is from 1 to ``capacity``.

    Offsets in a sequence have no gaps.  Rows keep their columns; an empty table stays empty.
    """
    columns = pieces.columns
    schema = f"{pieces._jdf.schema().toDDL()}, sequence_id bigint, `offset` bigint, settled boolean"
    rest, done = pieces, None
    for number in range(rounds):
        groups = max(1, -(-rest.count() // per_partition))
        last = groups == 1 or number == rounds - 1

        def packed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            lengths = table["length"].to_numpy()
            sequence, offset, left = best_fit_decreasing(lengths, capacity)
            settled = (left == 0) | last | (len(left) <= lower_bound(lengths, capacity))
            first = (number << 58) + (key[0].as_py() << 24)
            table = table.drop_columns(["part_of_round"])
            for name, values in (("sequence_id", first + sequence), ("offset", offset), ("settled", settled[sequence])):
                table = table.append_column(name, pa.array(values))
            return table

        dealt = rest.withColumn("part_of_round", F.pmod(F.xxhash64(F.lit(number), *columns), F.lit(groups)))
        result = written(dealt.groupBy("part_of_round").applyInArrow(packed, schema), f"packed-{number}")
        settled = result.where("settled").drop("settled")
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        rest = result.where("not settled").select(*columns)
    return done
