import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import hard_negatives

SCHEMA = "id long, label int, x array<long>, place string, anchor string"


def plain(rows, positives=5, negatives=10):
    """By comparing every anchor with every row."""
    rows = [(i, label, np.array(x, np.int64)) for i, label, x in rows if None not in (i, label, x) and x and None not in x]
    width = max(map(len, (x for *_, x in rows)), default=0)
    rows = [r for i, r in enumerate(rows) if len(r[2]) == width and not any(r[0] == q[0] and r[1] == q[1] and (r[2] == q[2]).all() for q in rows[:i])]
    out = []
    for a, label, x in (r for r in rows if r[0] % 100 == 0):
        scored = sorted((-int(x @ y), i, other) for i, other, y in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(-s, j) for s, j, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(a, i, n, j, -p, s) for n, (s, j) in enumerate(hard[:negatives], 1)]
    return sorted(out)


def mined(spark, rows):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.mine(df, F.col("id") % 100 == 0).collect())


@pytest.mark.parametrize("small", [False, True])
def test_matches_a_comparison_of_all_pairs(spark, monkeypatch, small):
    if small:  # several layers, blocks, groups and chunks of zone maps
        for name, value in {"BLOCK": 40, "ANCHORS": 2, "ZONES": 3, "STEP": 4, "SOME": 3}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(6, 5)) * 40
    rows = [(int(i), int(draw.integers(4)), (centres[i % 6] + draw.normal(size=5) * 15).astype(int).tolist()) for i in range(0, 1500, 3)]
    rows += [(i, i % 3, [30, 30, 0, 0, -20]) for i in range(2000, 2120)]  # copies under several labels: many ties
    rows += [(3000, None, [1] * 5), (3100, 1, None), (3200, 1, [1, None, 1, 1, 1]), (3300, 1, []), (3400, 1, [1]), (None, 1, [1] * 5), (3500, 2, [0] * 5)]
    want = plain(rows)
    assert len(want) > 300
    assert mined(spark, rows + rows[:50]) == want


def test_tables_without_anchors_or_partners(spark):
    assert mined(spark, []) == mined(spark, [(1, 1, [1, 2])]) == mined(spark, [(100, 1, [1, 2])]) == []
    assert mined(spark, [(100, 1, [10, 0]), (1, 1, [10, 0]), (2, 2, [5, 0])]) == [(100, 1, 1, 2, 100, 50)]


def test_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 3), (3, 2)):
        cells = np.array([*itertools.product(range(1 << bits), repeat=dimensions)])
        key = hard_negatives.hilbert(cells, bits)
        assert sorted(key) == [*range(len(cells))]
        assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()


def test_bounds_hold_the_scores_of_a_block():
    draw = np.random.default_rng(9)
    x, rows = draw.integers(-9, 9, (50, 4)), draw.integers(-9, 9, (30, 4))
    least, largest = hard_negatives.reach(x, rows.min(0)[None], rows.max(0)[None])
    assert ((x @ rows.T >= least) & (x @ rows.T <= largest)).all()


def test_embeddings_match_a_comparison_of_all_pairs(spark, sf001):
    rows = []
    for r in spark.read.parquet(f"{sf001}/embeddings.parquet").where("embedding IS NOT NULL AND label IS NOT NULL").collect():
        x = np.floor(256 * np.array(r["embedding"], np.float32).astype(float)).astype(int).tolist()
        rows.append((r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"], x))
    assert sorted(tuple(r) for r in hard_negatives.embedding_negatives(spark, sf001).collect()) == plain(rows)
