import math

import pytest

from agora.llm import mixing


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Shares by weight, with the excess above the limits dealt out again until there is none."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = float(most * sizes[s])
        free -= over
        left = sum(sizes.values()) - sum(target.values())
    return target


@pytest.mark.parametrize("sizes", [{"a": 5000, "b": 10, "c": 700, "d": 40, None: 3000}, {"a": 1, "b": 1}, {"a": 0, "b": 9}, {"x": 0}, {"a": 100, "b": 1, "c": 1, "d": 1}, {"a": 300, "b": 600}])
def test_targets_and_budgets(spark, sizes):
    rows, i = [], 0
    for source, size in sizes.items():
        for part in [size // 3, 0, size - size // 3]:
            rows.append((i := i + 1, source, part))
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got, want = mixing.taken(df).collect(), plain_targets(sizes)
    assert len(got) == len(rows)
    for source, size in sizes.items():
        own = [r for r in got if r["source"] == source]
        assert all(r["source_size"] == size and math.isclose(r["target"], want[source]) for r in own)
        assert abs(sum(r["taken"] for r in own) - want[source]) <= 0.5
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)


def test_many_ranges_sum_up_exactly_and_repeat(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 7)
    df = spark.range(2000).selectExpr("id as doc_id", "if(id % 3 = 0, 'big', concat('s', id % 5)) as source", "id % 17 as size")
    one, two = (sorted(map(tuple, mixing.taken(x).collect())) for x in (df, df.repartition(5)))
    assert one == two
    for source in {r[1] for r in one}:
        own = [r for r in one if r[1] == source]
        assert abs(sum(r[5] for r in own) - own[0][4]) <= 0.5
        assert len({r[5] // r[2] for r in own if r[2]} - {0, 1, 2, 3}) == 0


def test_mix_repeats_and_cuts_texts(spark):
    rows = [(i, f" w{i}\tx\n" * (i % 7), "en", "big" if i % 2 else None, 0, "z") for i in range(50)] + [(99, None, None, "tiny", None, "z"), (98, "one two  three", "en", "tiny", 0, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, taken string")
    sized = df.select("doc_id", "source", mixing.words_in("text").alias("size"))
    want = {r["doc_id"]: r["taken"] for r in mixing.taken(sized).collect()}
    got = mixing.mixed(df)
    assert got.schema == df.schema
    words, texts = {}, {r[0]: r[1] for r in rows}
    for r in got.collect():
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(r["text"].split())
        assert texts[r["doc_id"]].startswith(r["text"]) and r["n_chars"] == len(r["text"])
    assert words == {k: v for k, v in want.items() if v}
    assert mixing.mixed(df.limit(0)).count() == 0


def test_rows_without_ids_or_sources_are_mixed_alike(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 10)
    rows = [(None, " ".join(f"w{i}" for _ in range(1 + i % 5)), None if i % 3 else "a", 0) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    plan = mixing.taken(mixing.sized(df)).collect()
    assert len({r["spread"] for r in plan}) == len(rows)
    words = {}
    for r in mixing.mixed(df).collect():
        words[r["source"]] = words.get(r["source"], 0) + len(r["text"].split())
    assert all(abs(words[r["source"]] - r["target"]) <= 0.5 for r in plan)
