"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's 64-bit fingerprint sums up its word shingles; similar texts differ
in few bits. Candidate pairs come from hash tables over bit masks built so that
two fingerprints within the radius agree on all bits of at least one mask: no
link is missed. Linked documents form groups.

Every step works on distinct fingerprints, so thousands of copies count once.
Within a table's bucket only a spanning forest of links is kept, never all
pairs. Texts without words have fingerprint zero and link like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm import tables
from agora.llm.components import smallest_reachable

BITS = 64
SEED = 42
#: Shingles counted at a time, which bounds memory for long texts.
BLOCK = 1 << 16
#: Buckets with more distinct fingerprints than this are split further, and those of masks
#: that leave at most so many bits open cannot be larger.
LARGE, OPEN_BITS = 20_000, 14


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in more than half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    ends, counts, of = ends[size - 1 :], np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([of(line[a:b], SEED) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprint as a signed long, of lower-cased (A-Z) words split at ASCII white space."""

    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return F.arrow_udf(of, "long")(text)


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks, each of about half the bits. Bit i gets a non-zero
    vector over GF(2); mask v holds the bits whose vector has an odd product with v.
    ``radius`` differing bits cannot span the space, so some v is orthogonal to all
    of them: its mask leaves them out, and the two fingerprints agree there."""
    size = (1 << radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((i % size + 1) & v).bit_count() % 2) for v in range(1, size + 1)]


def finer_masks(mask: int, radius: int) -> list[int]:
    """Splits the bits outside ``mask`` into radius + 1 parts, of which one must agree as well."""
    rest = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << i for i in rest[part :: radius + 1]) for part in range(radius + 1)]


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> BITS - 1 else x


def forest(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected within the radius, at most one per member.
    Breadth first: each member is compared once with those not yet reached."""
    links, left = [], np.sort(fingerprints).view(np.uint64)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(left ^ x) <= radius
            links += [(signed(int(x)), signed(int(y))) for y in left[near]]
            reached += [*left[near]]
            left = left[~near]
    return links


def links(fingerprints: DataFrame, radius: int = 3, large: int = LARGE) -> DataFrame:
    """Enough pairs (a, b) of the distinct longs in column ``fingerprint`` to connect all within ``radius`` bits."""
    masks = covering_masks(radius)
    tables_of = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(signed(m))) for m in masks))).alias("mask", "key")
    rows, level, small = fingerprints.select("fingerprint", tables_of), 0, None
    while True:
        shared = rows.groupBy("mask", "key").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
        rows = rows.join(shared, ["mask", "key"]).withColumn("level", F.lit(level))
        last = min(m.bit_count() for m in masks) >= BITS - OPEN_BITS or shared.where(F.col("members") > large).isEmpty()
        done = rows if last else rows.where(F.col("members") <= large)
        small = done if small is None else small.unionByName(done)
        if last:
            break
        # A large bucket's members go to buckets that agree on more bits, until none is large.
        finer = [finer_masks(m, radius) for m in masks]
        parts = F.posexplode(F.array(*(F.array(*(F.lit(signed(m)) for m in f)) for f in finer))[F.col("mask")]).alias("part", "finer")
        rows = rows.where(F.col("members") > large).select("fingerprint", "mask", parts)
        rows = rows.select("fingerprint", (F.col("mask") * (radius + 1) + F.col("part")).alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("key")).checkpoint()
        masks, level = [m for f in finer for m in f], level + 1
    buckets = small.groupBy("level", "mask", "key").agg(F.collect_list("fingerprint").alias("members"))

    def connect(members: pa.Array) -> pa.Array:
        found = (forest(m.values.to_numpy(zero_copy_only=False), radius) for m in members)
        return pa.array([[{"a": a, "b": b} for a, b in x] for x in found], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    pair = F.explode(F.arrow_udf(connect, "array<struct<a:long,b:long>>")("members")).alias("pair")
    return buckets.select(pair).select("pair.a", "pair.b").distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id that a
    document reaches over links of at most ``radius`` bits. A repeated row stays a row;
    a row without an id has a fingerprint but leads no group unless its group has no id."""
    prints = documents.select(F.col(id_column).alias("doc_id"), fingerprint(text_column, shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    named = with_root(distinct, radius)
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Joined on a second hash as well, so that adaptive execution may split the copies of a very common text.
    named = named.join(first, "root").select("fingerprint", "component_id", F.xxhash64("fingerprint").alias("spread"))
    return prints.withColumn("spread", F.xxhash64("fingerprint")).join(named, ["spread", "fingerprint"]).select("doc_id", "fingerprint", "component_id")


def with_root(distinct: DataFrame, radius: int) -> DataFrame:
    """Adds ``root``, the smallest fingerprint of its group, to rows of distinct ``fingerprint``."""
    groups = smallest_reachable(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    return distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def keep_one(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near copies: exactly one row of each group stays, the one with the smallest id.
    Rows without an id count last; rows that repeat an id are told apart by their text."""
    marked = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("at"))
    row = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "at").alias("row")
    prints = marked.select(row, fingerprint("document.text", shingle).alias("fingerprint")).checkpoint()
    first = with_root(prints.groupBy("fingerprint").agg(F.min("row").alias("row")), radius).groupBy("root").agg(F.min("row").alias("row"))
    found = marked.join(first.select("row.at"), "at", "left_semi")
    copy = Window.partitionBy("at", "document.doc_id").orderBy("at")  # whole rows may repeat
    return found.withColumn("copy", F.row_number().over(copy)).where("copy = 1").select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(tables.read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
