"""Hard negatives: rows of another label that resemble an anchor almost as much as its positives do.

Candidates are written as Parquet blocks along a Hilbert curve, so that a block holds similar
vectors of one label. A zone map keeps each block's smallest and largest value in every
dimension. By interval arithmetic these bound the scores that a block can have with an anchor,
and only blocks that can reach one of the anchor's score windows are read for it.

Blocks come in layers, each about sixteen times as long as the one before. What a layer finds
narrows the windows for the next, so the longest layer is read for little more than the final
answers. Nothing is skipped that could count: the result is that of comparing all pairs.

Vectors are whole numbers and a score is their inner product, exact as long as it stays below 2^49.
Rows with a null id, label or vector take no part, nor do vectors that are empty, hold a null or
have another length than the commonest. Repeated rows count once. Ties go to the smaller id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm import tables
from agora.llm.posting_lists import matrix
from agora.llm.whitening import on_grid
from agora.operators.ranking import ordered_positions
from agora.sources.storage import shared_root

#: Rows of a block, and anchors that are compared with it at a time.
BLOCK = 8192
ANCHORS = 4096
#: Blocks whose zone maps are looked at together.
ZONES = 4096
#: A layer holds this many times the rows of the one before.
STEP = 16
#: The Hilbert curve runs through the dimensions that vary most, with this many bits in each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
#: Windows that a task compares with a block at a time.
SOME = 256
#: All scores lie between these.
LOWEST, HIGHEST = -(1 << 49), 1 << 49
NONE = np.iinfo(np.int64).min


def hilbert(places: np.ndarray, bits: int) -> np.ndarray:
    """The position along the Hilbert curve of each row of whole coordinates below 2^bits.
    Coordinates are reflected and exchanged from the top bit down, which turns the curve into a Gray code."""
    x = places.T.astype(np.int64)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            swapped = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(x[i] & bit, bit - 1, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turned ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> b & 1
    return key


def along_curve(rows: DataFrame) -> Column:
    """The place of vector ``x`` along the curve, which spans three standard deviations on each side of the mean."""
    spread = rows.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread"))
    widest = spread.orderBy(F.desc("spread"), "at").limit(CURVE_DIMENSIONS).collect()
    at, mean, wide = (np.array([r[name] for r in widest]) for name in ("at", "mean", "spread"))
    top = (1 << CURVE_BITS) - 1

    def place(x: pa.Array) -> pa.Array:
        steps = ((matrix(x)[:, at] - mean) / np.maximum(wide, 1) + 3) * (top / 6)
        return pa.array(hilbert(np.clip(steps, 0, top), CURVE_BITS))

    return F.arrow_udf(place, "long")("x")


def numbered(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Adds the number of each row's group of ``size`` neighbours in the order of ``place``, then ``id``."""
    others = [c for c in rows.columns if c not in ("place", "id")]
    placed = ordered_positions(rows, "place", "id", descending=False, rows_per_bucket=size, carry=others)
    return placed.select("id", *others, F.floor((F.col("position") - 1) / size).alias(name))


def zone_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest and largest label and values of each run of rows of one block."""
    for batch in batches:
        if not len(batch):
            continue
        block, x = batch["block"].to_numpy(), np.column_stack([batch["label"].to_numpy(), matrix(batch["x"])])
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        lists = lambda ends: pa.array(list(ends), pa.list_(pa.int64()))
        yield pa.record_batch({"block": pa.array(block[starts]), "low": lists(np.minimum.reduceat(x, starts)), "high": lists(np.maximum.reduceat(x, starts))})


def reach(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest inner product of each x with anything between ``low`` and ``high``, for every such box."""
    up, down = np.maximum(x, 0.0), np.minimum(x, 0.0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def reachable(asks: pa.Table, low: np.ndarray, high: np.ndarray, same: bool) -> np.ndarray:
    """For every window and zone map: whether a row of the block can have a fitting label and score."""
    least, largest = reach(matrix(asks["x"]), low[:, 1:], high[:, 1:])
    label, start, end = (asks[c].to_numpy()[:, None] for c in ("label", "start", "end"))
    fits = (low[:, 0] <= label) & (label <= high[:, 0]) if same else (low[:, 0] != label) | (high[:, 0] != label)
    return fits & (least <= end) & (largest >= start)


def chosen_blocks(same: bool):
    """For one group of anchors and some zone maps: the blocks that one of its windows must read."""

    def choose(key: tuple, asks: pa.Table, zones: pa.Table) -> pa.Table:
        needed = np.zeros(len(zones), bool)
        if len(zones):
            low, high = matrix(zones["low"]), matrix(zones["high"])
            for i in range(0, len(asks), SOME):
                needed |= reachable(asks.slice(i, SOME), low, high, same).any(0)
        block = zones["block"].to_numpy()[needed]
        return pa.table({"group": pa.array(np.full(len(block), key[0].as_py()), pa.int64()), "block": pa.array(block, pa.int64())})

    return choose


def compare(k: int, same: bool):
    """For one group of anchors and one block: each window's k best rows."""

    def best(_, asks: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], [], []]
        if len(asks) and len(rows):
            rows, asks = rows.sort_by("id"), asks.sort_by("anchor")
            v, ids, labels = matrix(rows["x"]), rows["id"].to_numpy(), rows["label"].to_numpy()
            box = np.append(labels.min(), v.min(0))[None], np.append(labels.max(), v.max(0))[None]
            asks = asks.filter(pa.array(np.concatenate([reachable(asks.slice(i, SOME), *box, same)[:, 0] for i in range(0, len(asks), SOME)])))
            later = np.arange(len(v))[::-1]  # of equal scores, the smaller id has the larger key
            for i in range(0, len(asks), SOME):
                some = asks.slice(i, SOME)
                anchor, window, label, start, end = (some[c].to_numpy() for c in ("anchor", "window", "label", "start", "end"))
                _, first, of = np.unique(anchor, return_index=True, return_inverse=True)
                score = (matrix(some["x"])[first].astype(float) @ v.T.astype(float)).astype(np.int64)[of]
                fits = ((labels == label[:, None]) == same) & (ids != anchor[:, None]) & (score >= start[:, None]) & (score <= end[:, None])
                keys = np.where(fits, score * len(v) + later, NONE)
                keys = np.partition(keys, max(len(v) - k, 0), axis=1)[:, -k:]
                row, at = np.nonzero(keys != NONE)
                score, place = np.divmod(keys[row, at], len(v))
                found = [f + [x] for f, x in zip(found, (anchor[row], window[row], ids[len(v) - 1 - place], score))]
        columns = [np.concatenate(f) if f else [] for f in found]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("anchor", "window", "near", "score"), columns)})

    return best


class Candidates:
    """Candidate rows in their blocks, with the zone maps, in the shared folder."""

    def __init__(self, rows: DataFrame, total: int):
        """``rows`` has ``id``, ``label``, vector ``x`` and its ``place`` along the curve."""
        spark, width = rows.sparkSession, 1 << CURVE_DIMENSIONS * CURVE_BITS
        self.layers, self.chunks = 1, -(-total // (BLOCK * ZONES))
        while total > BLOCK * STEP ** (self.layers - 1):
            self.layers += 1
        # A row's layer is drawn by its id; the order is by layer, label and place.
        spread = F.xxhash64("id")
        early = sum((F.pmod(spread, F.lit(STEP**i)) == 0).cast("int") for i in range(1, self.layers)) if self.layers > 1 else F.lit(0)
        rows = rows.withColumn("layer", self.layers - 1 - early)
        part = F.col("layer").cast("decimal(38,0)") * F.lit(1 << 32) + F.col("label") + F.lit(1 << 31)
        path = f"{shared_root(spark)}/candidates-{uuid.uuid4().hex}"
        numbered(rows.withColumn("place", (part * F.lit(width) + F.col("place")).cast("decimal(38,0)")), BLOCK, "block").write.partitionBy("layer").parquet(path)
        self.rows = spark.read.parquet(path)
        merged = lambda name, pick: F.reduce(F.collect_list(name), F.lit(None).cast("array<long>"), lambda a, b: F.coalesce(F.zip_with(a, b, lambda x, y: pick(x, y)), b)).alias(name)
        maps = self.rows.select("layer", "block", "label", "x")
        self.zones = [
            maps.where(F.col("layer") == i).drop("layer").mapInArrow(zone_maps, "block long, low array<long>, high array<long>")
            .groupBy("block").agg(merged("low", F.least), merged("high", F.greatest)).withColumn("chunk", F.floor(F.col("block") / ZONES)).checkpoint()
            for i in range(self.layers)
        ]

    def search(self, asks: DataFrame, groups: int, k: int, same: bool) -> DataFrame:
        """The k best rows of each window: scores from ``start`` to ``end`` with the ``anchor``'s vector ``x``, and its
        own ``label`` or another one. ``asks`` also has the anchor's ``group`` and a number for the ``window``."""
        every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "near")
        found = None
        for layer, zones in enumerate(self.zones):
            looking = asks.withColumn("chunk", every(self.chunks)).groupBy("group", "chunk")
            reads = looking.cogroup(zones.withColumn("group", every(groups)).groupBy("group", "chunk")).applyInArrow(chosen_blocks(same), "group long, block long").checkpoint()
            rows = self.rows.where(F.col("layer") == layer).select("block", "id", "label", "x").join(reads, "block")
            pairs = asks.join(reads, "group").groupBy("group", "block").cogroup(rows.groupBy("group", "block"))
            more = pairs.applyInArrow(compare(k, same), "anchor long, window long, near long, score long")
            more = more if found is None else found.unionByName(more)
            found = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank").checkpoint()
            # Later layers only matter where they reach the k-th score so far.
            full = found.groupBy("anchor", "window").agg(F.when(F.count("*") == k, F.min("score")).alias("reached"))
            asks = asks.join(full, ["anchor", "window"], "left").withColumn("start", F.greatest("start", "reached")).drop("reached")
        return found.withColumn("rank", F.row_number().over(order))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its nearest ``positives`` of the same label: the best rows of other labels whose score
    is between two percentages of the positive's. A positive with a negative score has none.

    ``vectors`` has ``id`` (long), ``label`` (int) and ``x`` (array of whole numbers); ``is_anchor`` is a condition on them.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    rows = vectors.select("id", F.col("label").cast("long"), F.col("x").cast("array<long>"), is_anchor.alias("asks"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND size(x) > 0 AND NOT exists(x, v -> v IS NULL)").distinct().checkpoint()
    rows = rows.where(F.size("x") == F.coalesce(rows.agg(F.mode(F.size("x"), True)).scalar(), F.lit(0)))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    if not asking:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.withColumn("place", along_curve(rows)).checkpoint()
    held = Candidates(rows.drop("asks"), total)
    anchors = rows.where("asks").select("id", "label", "x", F.col("place").cast("decimal(38,0)").alias("place"))
    anchors = numbered(anchors, ANCHORS, "group").withColumnRenamed("id", "anchor").checkpoint()
    groups = -(-asking // ANCHORS)

    anywhere = anchors.withColumns({"window": F.lit(0).cast("long"), "start": F.lit(LOWEST), "end": F.lit(HIGHEST)})
    near = held.search(anywhere, groups, positives, True).select("anchor", F.col("near").alias("window"), F.col("score").alias("positive_score")).where("positive_score >= 0")
    window = near.withColumns({
        "start": F.expr(f"(positive_score * {least_percent} + 99) div 100"),
        "end": F.expr(f"positive_score * {most_percent} div 100"),
    })
    found = held.search(anchors.join(window.drop("positive_score"), "anchor"), groups, negatives, False)
    return found.join(near, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("near").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. Every seventh row counts under the next label, as wrongly labelled
    rows would; vectors are put on a grid of 256 steps a unit."""
    rows = tables.read(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(rows.select(F.col("vec_id").alias("id"), label.alias("label"), on_grid(F.col("embedding")).alias("x")), F.col("id") % 100 == 0)
