import random

import pytest
import xxhash
from pyspark.sql import functions as F

from agora.llm import simhash
from agora.llm.components import smallest_reachable


def plain_fingerprint(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_masks_cover_every_set_of_three_bits():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for a in range(64):
        for b in range(a):
            for c in range(b):
                assert any(not m & (1 << a | 1 << b | 1 << c) for m in masks)


@pytest.mark.parametrize("large", [20_000, 2])
def test_links_join_exactly_what_is_within_three_bits(spark, large):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for _ in range(160):
        x = draw.choice([*values])
        for _ in range(draw.randint(1, 4)):
            x ^= 1 << draw.randrange(64)
        values.add(x)
    values = [simhash.signed(v) for v in values]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["root"] for r in smallest_reachable(simhash.links(df, large=large)).collect()}
    want = plain_roots(sorted(values), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {v: found.get(v, v) for v in values} == want


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    got = smallest_reachable(links)
    assert got.count() == 300 and {r["root"] for r in got.collect()} == {0}


def test_documents_and_their_groups(spark):
    long = " ".join(f"word{i}" for i in range(2000))
    texts = {7: "", 3: None, 9: " \n", 1: "One two THREE four", 2: "one  two three\tfour", 5: "unlike", 8: long, 4: long + " more", 6: "É e"}
    df = spark.createDataFrame([(k, v, "x") for k, v in texts.items()] + [(5, "unlike", "y")], "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(df).collect()
    prints = {k: plain_fingerprint(v) for k, v in texts.items()}
    want = plain_roots(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(got) == 10
    for row in got:
        assert row["fingerprint"] % (1 << 64) == prints[row["doc_id"]]
        assert row["component_id"] == want[row["doc_id"]]
    assert want[7] == 3 and want[2] == 1
    kept = simhash.keep_one(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_exactly_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (None, "a b c d", "x"), (2, "quite another text", "x"), (2, "and one more under this id", "x")]
    rows += [(None, "without any id", "x"), (None, "without any id", "x"), (None, "alone", "y"), (None, None, "z"), (9, "", "z")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string, at string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(str(rows[i]) for i in (0, 3, 4, 5, 7, 9))


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
