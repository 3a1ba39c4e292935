"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Min-max hashing: each permutation of the shingles gives two signature values, its smallest and
its largest, so half the hash evaluations do.  Bands of the signature put similar documents
into the same bucket, and every link is confirmed on the documents' full shingle sets.

Documents with equal sets form a class first, so groups of copies cost one document.
Buckets never emit all their pairs: their members are compared with the most central one, the hub.  Two that lie in
different components afterwards are compared only if they can still link: by the hub's shingles, of which both must
have enough, or by a shingle beyond the hub's that both have.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from tidepool.llm.components import connected_components
from tidepool.llm.shingles import mixed, shingle_codes, similar
from tidepool.llm.staging import written

LEAST_PERCENT = 75
#: A pair at 75 % shares a band with probability 0.24, and one of the 28 bands with 0.9995.
BANDS, BAND_VALUES = 28, 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Of 140 bytes a pair at 75 % agrees on 105 +- 5; under 77 it is taken for less similar, wrongly so once in ten million.
LEAST_AGREEMENT = 0.55
#: Documents that one task compares with the same hub in a row.
COMPARED_PER_TASK = 2_000


def min_max(shingles: np.ndarray) -> np.ndarray:
    """The signature: smallest and largest value of the shingles under each permutation."""
    factors = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    low, high = np.full(PERMUTATIONS, 2**64 - 1, np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), 2048):
        block = shingles[at:at + 2048]
        block = block ^ (block >> np.uint64(32))
        permuted = block * factors[:, None]
        permuted ^= permuted >> np.uint64(32)
        permuted *= np.uint64(0xD6E8FEB86659FD93)
        low, high = np.minimum(low, permuted.min(axis=1)), np.maximum(high, permuted.max(axis=1))
    return np.stack([low, high], axis=1).ravel()


def band_codes(signature: np.ndarray) -> np.ndarray:
    """One code per band of the signature."""
    values = signature.reshape(BANDS, BAND_VALUES)
    code = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_VALUES):
        code = mixed(code * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
    return code.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets), ``bands`` and ``sketch`` of ``doc_id`` and ``text``.

    The sketch has the lowest byte of each signature value.
    """
    def signed(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            sizes, same, bands, sketches = [], [], [], []
            for text in table["text"]:
                codes = shingle_codes((text.as_py() or "").encode())
                sizes.append(len(codes))
                place = np.arange(len(codes), dtype=np.uint64)
                same.append(mixed(codes + place).sum(dtype=np.uint64).astype(np.int64) if len(codes) else None)
                signature = min_max(codes)
                bands.append(band_codes(signature) if len(codes) else None)
                sketches.append(signature.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": table["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "same": pa.array(same, pa.int64()),
                "bands": pa.array(bands, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(signed, "doc_id bigint, n_shingles bigint, same bigint, bands array<bigint>, sketch binary")


def promising(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose sketches agree on ``LEAST_AGREEMENT`` of their bytes, so that few others need their texts compared."""
    def agreeing(one: pa.Array, other: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(len(side), -1) for side in (one, other)]
        return pa.array((rows[0] == rows[1]).mean(axis=1) >= LEAST_AGREEMENT if len(one) else [], pa.bool_())

    met = pairs.join(sketches, "doc_id").join(sketches.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch")), "hub")
    return met.where(F.arrow_udf(agreeing, "boolean")("sketch", "hub_sketch")).select("hub", "doc_id")


def with_hubs(pairs: DataFrame, texts: DataFrame, told: Callable[[np.ndarray, np.ndarray], tuple | None], columns: pa.Schema) -> DataFrame:
    """``hub``, ``doc_id`` and what ``told`` says of the shingle sets of both, for each of the pairs unless it says None.

    The texts travel to the task of their hub, where the hub's comes first and only its set stays in memory.
    Hubs with many partners are split over several tasks.
    """
    parts = F.ceil(F.count("*") / COMPARED_PER_TASK).cast("int")
    sizes = pairs.groupBy("hub").agg(parts.alias("parts"))
    members = pairs.join(sizes, "hub").select("hub", "doc_id", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"))
    hubs = sizes.select("hub", F.col("hub").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    wanted = members.withColumn("own", F.lit(1)).unionByName(hubs.withColumn("own", F.lit(0)))
    met = texts.join(wanted, "doc_id").repartition("hub", "part").sortWithinPartitions("hub", "part", "own")
    schema = pa.schema([("hub", pa.int64()), ("doc_id", pa.int64()), *columns])

    def compared(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_codes = None
        for table in tables:
            found = []
            for hub, doc, own, text in zip(table["hub"].to_pylist(), table["doc_id"].to_pylist(), table["own"].to_pylist(), table["text"], strict=True):
                codes = shingle_codes(text.as_py().encode())
                if not own:
                    hub_codes = codes
                elif (row := told(hub_codes, codes)) is not None:
                    found.append((hub, doc, *row))
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], field.type) for k, field in enumerate(schema)], schema=schema)

    return met.select("hub", "doc_id", "own", "text").mapInArrow(compared, from_arrow_schema(schema))


def confirmed(pairs: DataFrame, texts: DataFrame, least_percent: int) -> DataFrame:
    """The pairs ``hub``, ``doc_id`` whose full shingle sets are similar enough, as links ``a``, ``b``."""
    linked = with_hubs(pairs, texts, lambda hub, codes: () if similar(hub, codes, least_percent) else None, pa.schema([]))
    return linked.toDF("a", "b")


def differences(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """How each document differs from its hub: its ``size``, the shingles ``shared`` with the hub and those ``beyond`` it."""
    def told(hub: np.ndarray, codes: np.ndarray) -> tuple:
        beyond = np.setdiff1d(codes, hub, assume_unique=True)
        return len(codes), len(codes) - len(beyond), beyond.view(np.int64)

    return with_hubs(pairs, texts, told, pa.schema([("size", pa.int64()), ("shared", pa.int64()), ("beyond", pa.list_(pa.int64()))]))


def beyond_hub(placed: DataFrame, least_percent: int) -> DataFrame:
    """``bucket`` and ``doc_id``: where documents of one hub meet that can link by shingles beyond the hub's.

    A document that links with this one has at least ``least_percent`` percent of its shingles.  What the hub's do not
    cover of that must come from those beyond it, so two linked documents meet among the first of these, in any order that
    both keep.  The rarest come first, so that a passage which many texts quote brings only those together that have little else.
    Shingles of a single component link nothing new and count as the rarest.
    """
    codes = placed.select("hub", "doc_id", "component", F.explode("beyond").alias("code"))
    common = codes.groupBy("hub", "code").agg(F.count("*").alias("n"), F.min("component").alias("one"), F.max("component").alias("other"))
    common = codes.join(common.where("one != other").select("hub", "code", "n"), ["hub", "code"])
    needed = F.greatest(F.lit(1), F.ceil(F.col("size") * least_percent / 100 - 0.001) - F.col("shared"))
    ordered = common.groupBy("hub", "doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "code"))).alias("common"))
    # Of all shingles beyond the hub, this many come last and are not looked up.
    first = ordered.join(placed.select("hub", "doc_id", (needed - 1).cast("int").alias("last")), ["hub", "doc_id"]).where(F.size("common") > F.col("last"))
    looked_up = F.slice("common", F.lit(1), F.size("common") - F.col("last"))
    return first.select("doc_id", "hub", F.explode(looked_up.getField("code")).alias("code")).select(F.xxhash64("hub", "code").alias("bucket"), "doc_id")


def within_hub(placed: DataFrame, least_percent: int) -> DataFrame:
    """Pairs of one hub's documents that can link by the shingles of the hub alone.

    Both have to share enough of them for the sizes of both.  That leaves a document outside of the hub's component a range of partner sizes,
    which is looked up in steps of one percent.
    """
    def step(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(1.01))

    # Two sets link if they share this part of the sum of their sizes.
    part = least_percent / (100 + least_percent)
    most = F.least(F.col("shared") / part - F.col("size"), F.col("size") * 100 / least_percent) + 0.001
    least = F.col("size") * least_percent / 100 - 0.001
    outside = placed.where((F.col("component") != F.col("hub_component")) & (most >= least) & (most >= 1)).select(
        "hub", F.col("doc_id").alias("other"), F.col("size").alias("other_size"), F.col("shared").alias("other_shared"),
        F.col("component").alias("other_component"), F.explode(F.sequence(step(F.greatest(least, F.lit(1))), step(most))).alias("step"))
    enough = F.least("shared", "other_shared") + 0.001 >= part * (F.col("size") + F.col("other_size"))
    sized = placed.select("hub", "doc_id", "size", "shared", "component", step(F.col("size")).alias("step"))
    met = sized.join(outside, ["hub", "step"]).where(enough & (F.col("component") != F.col("other_component")))
    return met.select(F.least("doc_id", "other").alias("hub"), F.greatest("doc_id", "other").alias("doc_id")).distinct()


def extended(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links; each known one counts as a star, so that little is left to contract."""
    if links.isEmpty():
        return parts
    return connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def link_classes(classes: DataFrame, docs: DataFrame, least_percent: int) -> DataFrame:
    """Components (``node``, ``component``) of the classes ``doc_id``, ``bands``, ``sketch`` by confirmed links."""
    exploded = classes.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = exploded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = written(exploded.join(sizes, "bucket"), "members")
    # A text that others were copied from meets more of them than they meet each other, so the most central member comes first.
    central = written(members.groupBy("doc_id").agg(F.struct((-F.sum("n")).alias("met"), "doc_id").alias("turn")), "central")
    buckets = members.select("bucket", "doc_id").join(central, "doc_id")
    texts = written(docs.join(central.select("doc_id"), "doc_id").select("doc_id", "text"), "texts")
    sketches = classes.select("doc_id", "sketch")

    def links_of(pairs: DataFrame, name: str) -> DataFrame:
        return written(confirmed(written(promising(pairs, sketches), f"likely-{name}"), texts, least_percent), f"links-{name}")

    # Each member of a bucket is compared with the first one, its hub.
    hubs = buckets.groupBy("bucket").agg(F.min("turn").alias("hub_turn"))
    first = written(buckets.join(hubs, "bucket").where("turn > hub_turn").select("hub_turn", "doc_id").distinct(), "pairs")
    parts = connected_components(links_of(first.select(F.col("hub_turn.doc_id").alias("hub"), "doc_id"), "hubs"))

    def with_component(rows: DataFrame, node: str = "doc_id", name: str = "component") -> DataFrame:
        return rows.join(parts.select(F.col("node").alias(node), F.col("component").alias(name)), node, "left").withColumn(name, F.coalesce(name, node))

    # A hub that has a more central one itself hands its members on, so that copies of a text meet at that text.
    above = first.groupBy(F.col("doc_id").alias("below")).agg(F.min("hub_turn").alias("above"))
    gathered = first.join(above, F.col("hub_turn.doc_id") == F.col("below"), "left").select(F.coalesce("above", "hub_turn")["doc_id"].alias("hub"), "doc_id")
    # Members of one hub in different components can link by the hub's shingles, or by others that they share.
    gathered = written(gathered.distinct(), "gathered")
    parted = with_component(gathered).groupBy("hub").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one != other").select("hub")
    differing = written(differences(gathered.join(parted, "hub"), texts), "differences")
    inside = written(within_hub(with_component(with_component(differing), "hub", "hub_component"), least_percent), "pairs-inside")
    parts = extended(parts, links_of(inside, "inside"))
    buckets = written(beyond_hub(with_component(differing), least_percent).join(central, "doc_id"), "buckets-beyond")
    number = 0
    while True:
        # Those that share such a shingle are compared with the first 8 of them, then with the 9th to 64th, and so on.
        placed = with_component(buckets)
        mixed_buckets = placed.groupBy("bucket").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one != other").select("bucket")
        placed = written(placed.join(mixed_buckets, "bucket"), f"open-{number}")
        order = Window.partitionBy("bucket").orderBy("turn")
        hubs = placed.withColumn("place", F.row_number().over(order)).where(F.col("place").between(8**number + 1 if number else 1, 8 ** (number + 1))).select(
            "bucket", F.col("turn").alias("hub_turn"), F.col("component").alias("hub_component"))
        pairs = placed.join(hubs, "bucket").where("turn > hub_turn and component != hub_component").select(F.col("hub_turn.doc_id").alias("hub"), "doc_id")
        pairs = written(pairs.distinct(), f"pairs-{number}")
        if pairs.isEmpty():
            return parts
        parts = extended(parts, links_of(pairs, str(number)))
        number += 1


def near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents link if they share at least ``least_percent`` percent of their distinct shingles of five words.
    Texts without words link with nothing.  ``component_id`` is the smallest id reachable by links; the
    document with that id is kept, and so are rows with a null id.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = written(signatures(rows), "signatures")
    classes = signed.where("doc_id is not null and same is not null").groupBy("same", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("s"))
    classes = written(classes, "classes")
    parts = link_classes(classes.select(F.col("first").alias("doc_id"), "s.bands", "s.sketch"), rows, least_percent)
    roots = classes.join(parts.withColumnRenamed("node", "first"), "first", "left").select(
        "same", "n_shingles", F.coalesce("component", "first").alias("root"))
    return signed.join(roots, ["same", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
