"""Approximate nearest neighbours by cosine over balanced posting lists.

Vectors are dealt to the lists of their nearest centroids. Size-aware clustering
keeps the lists even, and a vector near a border is written to several lists, found
with a small in-memory graph. A query walks the same graph and reads only the lists
whose distance is close to the nearest one's; the more lists there are, the more it
reads, as its neighbours are spread over more of them. Scores of what it reads are exact.
An exact search, which compares every query with every vector in blocks, is an option.

The centroids are fitted on a bounded sample; every vector is indexed. Exact copies
are searched once and listed by id afterwards. Lists are read in blocks of bounded
size, and so are a list's queries, so no task holds a whole list.

Vectors that are null, zero, or hold null or non-finite numbers take no part, nor do
those of another length than the commonest. Ties go to the smaller id. A query
always gets ``k`` neighbours if there are that many other vectors. Rows that repeat both
id and vector count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm import tables

#: Distinct vectors that the centroids are fitted on, at most.
SAMPLE = 32_768
LIST_SIZE = 200
MAX_LISTS = 4096
#: Vectors and queries that one task compares at a time.
BLOCK = 20_000
ROWS = 512


def most_read(lists: int) -> int:
    """How many lists a query reads at most. The lists that hold a fixed share of the true neighbours
    of evenly spread vectors grow with this power of all lists."""
    return max(48, math.ceil(lists**0.7))


def unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


@dataclass
class Router:
    """Centroids and the graph that searches them. It is small: at most MAX_LISTS centroids."""

    centroids: np.ndarray
    graph: np.ndarray
    sizes: np.ndarray | None = None  #: vectors whose nearest centroid it is

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 12, links: int = 16, seed: int = 1) -> Router:
        draw, x = np.random.default_rng(seed), unit(sample)
        lists = max(1, min(lists, len(x)))
        centroids, burden, fair = x[draw.choice(len(x), lists, replace=False)], np.zeros(lists, np.float32), len(x) / lists
        for _ in range(rounds):
            near = np.concatenate([(2 - 2 * x[i : i + 4096] @ centroids.T + burden).argmin(1) for i in range(0, len(x), 4096)])
            counts = np.bincount(near, minlength=lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, near, x)
            empty = np.linalg.norm(sums, axis=1) < 1e-6
            sums[empty] = x[draw.choice(len(x), empty.sum())]
            centroids = unit(sums)
            # Crowded centroids become dearer and empty ones cheaper, which evens out the lists.
            burden += 0.02 * np.clip(counts / fair - 1, -1, 4).astype(np.float32)
        likeness = centroids @ centroids.T
        np.fill_diagonal(likeness, -2)
        nearest = np.argsort(-likeness, axis=1)[:, :links]
        ring = (np.arange(lists)[:, None] + 1) % lists  # every centroid can be reached
        return cls(centroids, np.hstack([nearest, ring]).astype(np.int32))

    def search(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each row, nearest first, and their distances.
        A best-first walk over the graph for all rows at once."""
        n, total, row = len(x), len(self.centroids), np.arange(len(x))[:, None]
        width, stride = min(width, total), max(4, width // 16)
        ids = np.tile(np.linspace(0, total - 1, min(total, max(16, width))).astype(np.int32), (n, 1))
        seen = np.zeros((n, total), bool)
        seen[row, ids] = True
        away, open_ = 2 - 2 * x @ self.centroids[ids[0]].T, np.ones(ids.shape, bool)
        while open_.any():
            step = np.argsort(np.where(open_, away, np.inf), axis=1)[:, :stride]
            live = np.take_along_axis(open_, step, 1)
            np.put_along_axis(open_, step, False, 1)
            more = np.sort(self.graph[np.take_along_axis(ids, step, 1)].reshape(n, -1), axis=1)
            fresh = ~seen[row, more] & np.repeat(live, self.graph.shape[1], axis=1).any(1, keepdims=True)
            fresh[:, 1:] &= more[:, 1:] != more[:, :-1]
            seen[row, more] = True
            far = np.where(fresh, 2 - 2 * np.einsum("nd,nmd->nm", x, self.centroids[more]), np.inf)
            ids, away, open_ = np.hstack([ids, more]), np.hstack([away, far]), np.hstack([open_, fresh])
            best = np.argsort(away, axis=1, kind="stable")[:, :width]
            ids, away, open_ = (np.take_along_axis(a, best, 1) for a in (ids, away, open_))
        return ids, np.sqrt(np.maximum(away, 0))

    def lists_of(self, x: np.ndarray, ratio: float, most: int) -> list[list[int]]:
        """The lists that a vector is written to: its nearest centroid's, and those almost as near,
        unless a list already chosen lies between them and the vector."""
        ids, away = self.search(x, 4 * most)
        out = []
        for row, far in zip(ids, away):
            chosen = [int(row[0])]
            for c, d in zip(row[1:], far[1:]):
                if d > ratio * far[0] or len(chosen) == most:
                    break
                if np.isfinite(d) and d * d <= (2 - 2 * self.centroids[chosen] @ self.centroids[c]).min():
                    chosen.append(int(c))
            out.append(chosen)
        return out

    def lists_for(self, x: np.ndarray, ratio: float, most: int, need: int) -> list[list[int]]:
        """The lists that a query reads: those within ``ratio`` of the nearest distance, ``most`` of them
        at most, and more while they hold fewer than ``need`` vectors."""
        width, need = most, min(need, self.sizes.sum())
        ids, away = self.search(x, width)
        while (self.sizes[ids].sum(1) < need).any():
            width *= 2
            ids, away = self.search(x, width)
        near = np.minimum((away <= ratio * away[:, :1]).sum(1), most)
        enough = (self.sizes[ids].cumsum(1) < need).sum(1) + 1
        return [row[:n].tolist() for row, n in zip(ids, np.maximum(near, enough))]


def in_rows(of, vectors: pa.Array) -> pa.Array:
    x = matrix(vectors)
    return pa.array([c for i in range(0, len(x), ROWS) for c in of(unit(x[i : i + ROWS]))], pa.list_(pa.int32()))


def usable(vector: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def compare(k: int):
    """For one block of a list and one block of its queries: each query's k best."""

    def best(_, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        q, v = matrix(queries["question"]).astype(np.float64), matrix(vectors["vector"]).astype(np.float64)
        found: list[list[np.ndarray]] = [[], [], []]
        if len(q) and len(v):
            qid, vid, q_norm, v_norm = queries["asker"].to_numpy(), vectors["id"].to_numpy(), np.sqrt((q * q).sum(1)), np.sqrt((v * v).sum(1))
            for i in range(0, len(q), ROWS):
                likeness = (q[i : i + ROWS] / q_norm[i : i + ROWS, None]) @ (v / v_norm[:, None]).T
                top = np.argpartition(-likeness, min(k + 4, len(v)) - 1, axis=1)[:, : k + 4]
                a, b = np.repeat(np.arange(i, i + len(top)), top.shape[1]), top.ravel()
                # Summed again pair by pair, so that a pair has the same score in every block.
                found = [f + [x] for f, x in zip(found, (qid[a], vid[b], (q[a] * v[b]).sum(1) / (q_norm[a] * v_norm[b])))]
        columns = [np.concatenate(f) if f else [] for f in found]
        return pa.table({"query": pa.array(columns[0], pa.int64()), "near": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return best


def by_lists(distinct: DataFrame, total: int, need: int, copies_ratio: float, read_ratio: float, most_copies: int) -> tuple[DataFrame, DataFrame]:
    """The vectors and the queries, each with every ``list`` that it is written to or that it reads."""
    sample = distinct.select("vector").orderBy(F.xxhash64("vector"), "id").limit(SAMPLE).toArrow()
    router = Router.fit(matrix(sample["vector"]), min(MAX_LISTS, -(-total // LIST_SIZE)))
    write = F.arrow_udf(lambda v: in_rows(lambda x: router.lists_of(x, copies_ratio, most_copies), v), "array<int>")
    written = distinct.withColumn("lists", write("vector")).checkpoint()
    own = dict(written.groupBy(F.col("lists")[0]).count().collect())  # a row for each list
    sized = Router(router.centroids, router.graph, np.array([own.get(i, 0) for i in range(len(router.centroids))]))
    read = F.arrow_udf(lambda v: in_rows(lambda x: sized.lists_for(x, read_ratio, most_read(len(sized.centroids)), need), v), "array<int>")
    held = written.select("id", "vector", F.explode("lists").alias("list"))
    return held, written.where("asks").select("id", "vector", F.explode(read("vector")).alias("list"))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, copies_ratio: float = 1.15, read_ratio: float = 1.3, most_copies: int = 6, exact: bool = False
) -> DataFrame:
    """The k nearest other vectors of every query.

    ``vectors`` has ``id`` (long, never null) and ``vector`` (array of numbers); ``is_query`` is a condition on them.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The ratios trade recall for work; ``exact`` misses nothing
    and compares every query with every vector.
    """
    rows = vectors.select("id", F.col("vector").cast("array<double>"), is_query.alias("asks")).where(usable(F.col("vector"))).distinct()
    length = rows.agg(F.mode(F.size("vector"), True).alias("size"))
    rows = rows.where(F.size("vector") == F.coalesce(length.scalar(), F.lit(0)))
    # One row for each distinct vector, named by its smallest id.
    distinct = rows.groupBy("vector").agg(F.min("id").alias("id"), F.max("asks").alias("asks")).checkpoint()
    total = distinct.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if exact:
        held = distinct.select("id", "vector", F.lit(0).alias("list"))  # one list, cut into blocks like any other
        asked = distinct.where("asks").select("id", "vector", F.lit(0).alias("list"))
    else:
        held, asked = by_lists(distinct, total, k + 1, copies_ratio, read_ratio, most_copies)
    parts = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    blocks = parts(held, "held_parts").join(parts(asked, "asked_parts"), "list")
    part = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    held = held.join(blocks, "list").select("list", part("held_parts").alias("h"), every("asked_parts").alias("a"), "id", "vector")
    asked = asked.join(blocks, "list").select("list", every("held_parts").alias("h"), part("asked_parts").alias("a"), F.col("id").alias("asker"), F.col("vector").alias("question"))
    pairs = asked.groupBy("list", "h", "a").cogroup(held.groupBy("list", "h", "a")).applyInArrow(compare(k + 1), "query long, near long, score double")
    pairs = pairs.groupBy("query", "near").agg(F.max("score").alias("score"))
    first = lambda by, *order: F.row_number().over(Window.partitionBy(by).orderBy(*order))
    pairs = pairs.withColumn("n", first("query", F.desc("score"), "near")).where(F.col("n") <= k + 1)
    # Back to ids: only a vector's k + 1 smallest ids can be among the k nearest of anything.
    named = distinct.select("vector", F.col("id").alias("name"), F.xxhash64("vector").alias("spread"))
    members = rows.withColumn("n", first("vector", "id")).where(F.col("n") <= k + 1).select("id", "vector", F.xxhash64("vector").alias("spread"))
    members = members.join(named, ["spread", "vector"]).select("id", F.col("name").alias("near"))
    ranked = pairs.join(members, "near").groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "score"))).alias("found"))
    queries = rows.where("asks").withColumn("spread", F.xxhash64("vector")).join(named, ["spread", "vector"]).select(F.col("id").alias("query_id"), F.col("name").alias("query"))
    queries = queries.withColumn("spread", F.xxhash64("query")).join(ranked.withColumn("spread", F.xxhash64("query")), ["spread", "query"])
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return queries.select("query_id", F.posexplode(others).alias("rank", "x")).select("query_id", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias("vec_id"), "x.score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    embeddings = tables.read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(embeddings, F.col("id") % 50 == 0)
