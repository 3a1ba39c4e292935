"""Removal of passages that an earlier document already has, to the byte.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts in a document with
a smaller id.  Comparing all such strings would move many times the corpus, so texts are parsed first:

1. A rolling hash picks a trigger in every window, its smallest ``TRIGGER``-byte code.  Neighbouring windows with
   the same trigger form a phrase.  Equal windows have equal triggers, wherever they stand.
2. Only the bare triggers of all documents are gathered; those that occur in one document go.  The others' phrases form
   the dictionary, which knows the first document of each: its later occurrences are repeats as a whole.
3. Only phrases that are new themselves but share their trigger with different phrases are compared by window:
   equal windows meet, and the first document keeps them.

Large inputs are handled in parts by trigger and then by window, so that only one part's rows are on disk at a time.
Codes have 64 bits; strings of equal code count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import settled, written

WINDOW, TRIGGER = 50, 20
#: Bytes of text parsed at once, and triggers gathered at once.
SLAB, GATHERED = 1 << 15, 1 << 20
#: With more shared triggers than this, the input is handled in so many parts.
SHARED_AT_ONCE, PARTS = 200_000, 3
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
#: For each length that is doubled, what the code of the left half is multiplied by; all differ from the factor in
#: :func:`joined`, or two bytes of a string could change places without changing its code.
_FACTORS = {1: np.uint64(0xA0761D6478BD642F), 2: np.uint64(0xC2B2AE3D27D4EB4F), 4: np.uint64(0x165667B19E3779F9), 8: np.uint64(0xE7037ED1A0B428DB)}
#: Triggers are told by this many bits.
TRIGGER_BITS = 48


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    code = left * np.uint64(0x9E3779B97F4A7C15)
    code += right
    code ^= code >> np.uint64(31)
    code *= np.uint64(0xD6E8FEB86659FD93)
    return code


class Codes:
    """Codes of the strings of ``TRIGGER`` and of ``WINDOW`` bytes of some joined texts."""

    def __init__(self, data: np.ndarray):
        part = {1: _BYTE[data]}
        for length, factor in _FACTORS.items():
            part[2 * length] = part[length][:-length] * factor
            part[2 * length] += part[length][length:]
        self.pairs, self.sixteens = part[2], part[16]
        self.triggers = joined(self.sixteens[:len(data) - TRIGGER + 1], part[4][16:])

    def windows(self, at: np.ndarray) -> np.ndarray:
        """Code of the window that starts at each of the positions."""
        return joined(joined(self.sixteens[at], self.sixteens[at + 16]), joined(self.sixteens[at + 32], self.pairs[at + 48]))


def trigger_places(codes: np.ndarray) -> np.ndarray:
    """Position of the trigger of each window: its smallest trigger code, the first one on ties."""
    least = codes & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(codes), dtype=np.uint64)
    span, width = 1, WINDOW - TRIGGER + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:len(least) - step], least[step:])
        span += step
    least &= np.uint64(0xFFFFFFFF)
    return least.view(np.int64)


def slabs(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, first positions and joined bytes of some documents at a time, without those that are too short for a window."""
    texts, ids = texts.cast(pa.large_binary()).fill_null(b""), ids.to_numpy()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(ids):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLAB, "right")) - 1)
        if offsets[to] - offsets[at] >= WINDOW:
            yield ids[at:to], offsets[at:to] - offsets[at], data[offsets[at]:offsets[to]]
        at = to


def parsed(firsts: np.ndarray, data: np.ndarray) -> tuple[Codes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The codes of a slab, and of each phrase its trigger, document (by number), first and last window."""
    codes = Codes(data)
    places = trigger_places(codes.triggers)
    ends = np.append(firsts[1:], len(data))
    # A phrase ends where the trigger changes, and where a document does; windows over two documents are none.
    new = np.append(True, places[1:] != places[:-1])
    edges = np.concatenate([firsts, np.maximum(ends - WINDOW + 1, firsts)])
    new[edges[edges < len(places)]] = True
    starts = np.flatnonzero(new)
    lasts = np.append(starts[1:], len(places)) - 1
    doc = np.repeat(np.arange(len(firsts)), np.diff(np.append(np.searchsorted(starts, firsts), len(starts))))
    whole = starts + WINDOW <= ends[doc]
    starts, lasts, doc = starts[whole], lasts[whole], doc[whole]
    trigger = codes.triggers[places[starts]] & np.uint64((1 << TRIGGER_BITS) - 1)
    return codes, trigger, doc, starts, lasts


def shared_triggers(docs: DataFrame) -> DataFrame:
    """``trigger``: those that occur in more than one document, and a few that repeated rows of one document have.

    Triggers travel packed, a list for each range of them, which names those twice that several of its documents have.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(codes: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        code, owner = np.concatenate(codes), np.concatenate(owners)
        order = np.argsort(code, kind="stable")
        code, owner = code[order], owner[order]
        again = code[1:] == code[:-1]
        several = np.unique(code[1:][again & (owner[1:] != owner[:-1])])
        code = np.sort(np.concatenate([code[np.append(True, ~again)], several]))
        cuts = np.searchsorted((code * np.uint64(ranges)) >> np.uint64(TRIGGER_BITS), np.arange(ranges + 1, dtype=np.uint64))
        data = code.view(np.uint8).reshape(-1, 8)[:, :TRIGGER_BITS // 8].tobytes()
        lists = pa.Array.from_buffers(pa.binary(), ranges, [None, pa.py_buffer((cuts * (TRIGGER_BITS // 8)).astype(np.int32)), pa.py_buffer(data)])
        return pa.RecordBatch.from_pydict({"part": pa.array(np.arange(ranges), pa.int32()), "triggers": lists}).filter(pa.array(cuts[1:] > cuts[:-1]))

    def gathered(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, owners, size = [], [], 0
        for table in tables:
            for ids, firsts, data in slabs(table["doc_id"], table["text"]):
                _, trigger, doc, _, _ = parsed(firsts, data)
                codes.append(trigger)
                owners.append(ids[doc])
                size += len(trigger)
                if size >= GATHERED:
                    yield packed(codes, owners)
                    codes, owners, size = [], [], 0
        if size:
            yield packed(codes, owners)

    def repeated(lists: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(lists["triggers"].to_pylist()), np.uint8).reshape(-1, TRIGGER_BITS // 8)
        codes = np.zeros((len(data), 8), np.uint8)
        codes[:, :TRIGGER_BITS // 8] = data
        code = np.sort(codes.view(np.int64).ravel())
        return pa.table({"trigger": np.unique(code[1:][code[1:] == code[:-1]])})

    return docs.mapInArrow(gathered, "part int, triggers binary").groupBy("part").applyInArrow(repeated, "trigger bigint")


def phrases(docs: DataFrame, part: int, parts: int) -> DataFrame:
    """``trigger``, ``phrase`` (codes), ``doc_id``, ``start`` and number of ``windows`` of every phrase whose trigger is in this part."""
    def told(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for ids, firsts, data in slabs(table["doc_id"], table["text"]):
                codes, trigger, doc, starts, lasts = parsed(firsts, data)
                mine = trigger % np.uint64(parts) == part
                trigger, doc, starts, lasts = trigger[mine], doc[mine], starts[mine], lasts[mine]
                phrase = joined(joined(codes.windows(starts), codes.windows(lasts)), (lasts - starts).astype(np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "trigger": trigger.view(np.int64), "phrase": phrase.view(np.int64), "doc_id": ids[doc],
                    "start": (starts - firsts[doc]).astype(np.int32), "windows": (lasts - starts + 1).astype(np.int32)})

    return docs.mapInArrow(told, "trigger bigint, phrase bigint, doc_id bigint, start int, windows int")


def looked_up(docs: DataFrame, shared: DataFrame, part: int, parts: int) -> DataFrame:
    """``doc_id``, ``start`` and ``windows`` of the phrases in this part that may repeat; those that are ``new`` have to be compared by window."""
    parse = written(phrases(docs, part, parts).join(shared.where(F.col("trigger") % parts == part), "trigger", "left_semi"), "parse")
    kinds = parse.groupBy("trigger").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("phrase") == F.max("phrase")).alias("alone"))
    # Of a phrase that is the only one with its trigger, the first document's occurrence is settled here.
    various = parse.join(kinds.where("first < last"), "trigger").where("not alone or doc_id > first")
    dictionary = parse.groupBy("phrase").agg(F.min("doc_id").alias("origin"))
    return various.join(dictionary, "phrase").selectExpr("doc_id", "start", "windows", "doc_id = origin AS new")


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``text`` (bytes) of the wanted phrases (``doc_id``, ``start``, ``windows``)."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts"))

    def taken(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            found = []
            for text, starts, counts in zip(table["text"], table["starts"].to_pylist(), table["counts"].to_pylist(), strict=True):
                data = (text.as_py() or "").encode()
                found += [data[start:start + count + WINDOW - 1] for start, count in zip(starts, counts, strict=True)]
            doc = np.repeat(table["doc_id"].to_numpy(), table["starts"].value_lengths().to_numpy())
            yield pa.RecordBatch.from_pydict({"doc_id": doc, "start": table["starts"].flatten(), "text": pa.array(found, pa.binary())})

    return docs.join(lists, "doc_id").select("doc_id", "text", "starts", "counts").mapInArrow(taken, "doc_id bigint, start int, text binary")


def compared(texts: DataFrame, part: int, parts: int) -> DataFrame:
    """``doc_id`` and ``start`` of the windows in this part that an earlier document has too.

    Windows travel packed like triggers.  No window is in many of these phrases, since each differs from all others.
    """
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = {"code": np.uint64, "doc_id": np.int64, "start": np.int32}

    def packed(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(column) for column in zip(*found, strict=True)]
        place = ((columns[0] >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(ranges + 1, dtype=np.uint64))
        lists = {name: pa.Array.from_buffers(pa.binary(), ranges, [None, pa.py_buffer((cuts * column.itemsize).astype(np.int32)), pa.py_buffer(column[order].tobytes())])
                 for name, column in zip(kinds, columns, strict=True)}
        return pa.RecordBatch.from_pydict({"part": pa.array(np.arange(ranges), pa.int32()), **lists}).filter(pa.array(cuts[1:] > cuts[:-1]))

    def coded(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for table in tables:
            docs, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
            for which, firsts, data in slabs(pa.array(np.arange(len(starts))), table["text"]):
                counts = np.maximum(np.diff(np.append(firsts, len(data))) - WINDOW + 1, 0)
                own = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                code = Codes(data).windows(np.repeat(firsts, counts) + own)
                mine = code % np.uint64(parts) == part
                phrase = np.repeat(which, counts)[mine]
                found.append((code[mine], docs[phrase], (starts[phrase] + own[mine]).astype(np.int32)))
                size += len(phrase)
                if size >= GATHERED:
                    yield packed(found)
                    found, size = [], 0
        if size:
            yield packed(found)

    def repeated(lists: pa.Table) -> pa.Table:
        code, doc, start = [np.frombuffer(b"".join(lists[name].to_pylist()), kind) for name, kind in kinds.items()]
        order = np.argsort(code, kind="stable")
        code, doc, start = code[order], doc[order], start[order]
        firsts = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        later = doc > np.repeat(np.minimum.reduceat(doc, firsts), np.diff(np.append(firsts, len(code))))
        return pa.table({"doc_id": doc[later], "start": start[later]})

    return texts.mapInArrow(coded, "part int, code binary, doc_id binary, start binary").groupBy("part").applyInArrow(repeated, "doc_id bigint, start int")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``windows``: runs of windows that an earlier document has, of ``doc_id`` and ``text``."""
    docs = docs.where("doc_id is not null")
    shared = written(shared_triggers(docs), "shared-triggers")
    parts = PARTS if shared.count() > SHARED_AT_ONCE else 1
    found = reduce(DataFrame.unionByName, [settled(lambda part=part: looked_up(docs, shared, part, parts), "phrases") for part in range(parts)])
    texts = written(texts_of(docs, found.where("new")), "new-phrases")
    runs = [settled(lambda part=part: compared(texts, part, parts), "repeated-windows").withColumn("windows", F.lit(1)) for part in range(parts)]
    return reduce(DataFrame.unionByName, [found.where("not new").drop("new"), *runs])


def cut(texts: pa.Array, starts: pa.Array, counts: pa.Array, as_text: bool) -> pa.Array:
    """The bytes of each text outside the given runs of windows; as text without the parts of cut characters."""
    kept, removed, spans = [], [], []
    for text, start, count in zip(texts, starts, counts, strict=True):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        edge = np.zeros(len(data) + 1, np.int64)
        if start.is_valid:
            first = start.values.to_numpy()
            np.add.at(edge, np.minimum(first, len(data)), 1)
            np.add.at(edge, np.minimum(first + count.values.to_numpy() + WINDOW - 1, len(data)), -1)
        gone = np.cumsum(edge)[:-1] > 0
        left = data[~gone].tobytes()
        kept.append(left.decode(errors="ignore") if as_text else left)
        removed.append(int(gone.sum()))
        spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                      ["kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False) -> DataFrame:
    """The documents with ``kept`` (remaining bytes, or with ``as_text`` whole characters), ``n_removed`` (bytes) and ``n_spans`` (maximal removed runs) added.

    Null texts count as empty.  Texts of under ``WINDOW`` bytes, the first document with a passage,
    and rows with a null id stay whole.  Repeated rows of one document are not repeats of each other.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = settled(lambda: repeated_runs(narrow).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("windows").alias("_counts")), "runs")
    added = ["kept", "n_removed", "n_spans"]
    columns = [c for c in docs.columns if c not in added]
    joined_docs = docs.select(*columns).join(runs, F.col(id_col) == F.col("_doc"), "left")

    def remaining(texts: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
        return cut(texts, starts, counts, as_text)

    # Marked so that a later filter on the result doesn't make Spark run it twice.
    kept = F.arrow_udf(remaining, f"struct<kept:{'string' if as_text else 'binary'},n_removed:bigint,n_spans:bigint>").asNondeterministic()
    return joined_docs.withColumn("_cut", kept(F.col(text_col), F.col("_starts"), F.col("_counts"))).select(*columns, *[F.col(f"_cut.{a}").alias(a) for a in added])
