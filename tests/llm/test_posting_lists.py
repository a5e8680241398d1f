import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import posting_lists

SCHEMA = "id long, vector array<float>, query_id string"


def plain(rows, k=5):
    """The k nearest of every id divisible by 50, by comparing with all others."""
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in good if i % 50 == 0):
        score = {i: good[q] @ v / math.sqrt((good[q] @ good[q]) * (v @ v)) for i, v in good.items() if i != q}
        out[q] = [(i, score[i]) for i in sorted(score, key=lambda i: (-round(score[i], 12), i))[:k]]
    return out


def search(spark, rows, **how):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = {}
    for r in posting_lists.nearest(df, F.col("id") % 50 == 0, **how).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    return got


def agree(got, want):
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], atol=1e-12)


@pytest.mark.parametrize("block", [20_000, 3])
def test_small_and_odd_tables_are_searched_exactly(spark, monkeypatch, block):
    monkeypatch.setattr(posting_lists, "BLOCK", block)
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=4).tolist()) for i in range(1, 60)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(100, 160)]  # copies, two of them queries
    rows += [(200, None), (250, [0.0] * 4), (300, [1.0, None, 1.0, 1.0]), (350, [math.nan, 1.0, 1.0, 1.0]), (400, [math.inf, 1.0, 1.0, 1.0]), (450, [])]
    agree(search(spark, rows + rows[:3]), plain(rows))


def test_fewer_vectors_than_neighbours(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (50, [1.0, 1.0])]
    agree(search(spark, rows), plain(rows))
    assert search(spark, rows[:1]) == {} == search(spark, [])


def test_recall_against_a_full_search(spark, sf001):
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    draw = np.random.default_rng(1)
    rows += [(10_000 + i, (np.array(rows[i % len(rows)][1]) + draw.normal(size=len(rows[0][1])) * 0.1).tolist()) for i in range(6000)]
    want, got = plain(rows), search(spark, rows)
    assert {q: len(v) for q, v in got.items()} == dict.fromkeys(want, 5)
    assert sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want) >= 0.95 * 5 * len(want)


def test_an_exact_search_misses_nothing(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "BLOCK", 500)
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=48).tolist()) for i in range(2000)]
    agree(search(spark, rows, exact=True), plain(rows))


def test_recall_holds_with_many_lists():
    draw = np.random.default_rng(6)
    x = posting_lists.unit(draw.normal(size=(800_000, 64)))
    router = posting_lists.Router.fit(x[:: len(x) // posting_lists.SAMPLE], len(x) // posting_lists.LIST_SIZE)
    router.sizes = np.full(len(router.centroids), posting_lists.LIST_SIZE)
    asked = draw.choice(len(x), 200, replace=False)
    likeness = x[asked] @ x.T
    likeness[np.arange(200), asked] = -2
    near = np.argpartition(-likeness, 5, axis=1)[:, :5]
    read = router.lists_for(x[asked], 1.3, posting_lists.most_read(len(router.centroids)), 6)
    written = router.lists_of(x[near.ravel()], 1.15, 6)
    assert sum(not set(lists).isdisjoint(read[i // 5]) for i, lists in enumerate(written)) >= 0.95 * 1000
