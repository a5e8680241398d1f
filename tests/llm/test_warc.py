import gzip
import hashlib
import heapq
import io
import random
from pathlib import Path

import pyarrow as pa
import pytest

from agora.llm import warc

SCHEMA = "id long, url string, captured string, payload string, response string"


def test_round_trip_and_global_order(spark, scratch_dir):
    draw, big, tricky = random.Random(1), "é" * 500, "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    rows = [(i, f"http://{draw.choice('abc')}.example.{draw.choice(['org', 'com'])}/{i % 3}", f"2024-01-0{draw.randint(1, 9)}T00:00:00Z", draw.choice([big, big[:-1], tricky, "", None, "a\nb"]), "r") for i in range(300)]
    rows += [(1000, None, None, None, None), (1001, "no scheme\r\nWARC-Type: x", "2024", big, None), (1002, "http://a.example.org", None, "\r\n\r\n", None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    warc.write(df, f"{scratch_dir}/warc")
    index = warc.merge_index(warc.read_index(spark, f"{scratch_dir}/warc")).collect()
    assert len(index) == len(rows) == len({r["capture_id"] for r in index})
    keys = [(r["url_key"], r["captured"], r["capture_id"]) for r in index]
    assert keys == sorted(keys)
    payloads = {r[0]: (r[3] or "").encode() for r in rows}
    last = {p: i for i, p in sorted(payloads.items())}
    for r in index:
        data = payloads[r["capture_id"]]
        assert r["payload_bytes"] == len(data) and r["payload_digest"] == hashlib.sha1(data).hexdigest()
        revisit = len(data) >= 1000 and last[data] != r["capture_id"]
        assert (r["record_type"], r["refers_to"]) == (("revisit", last[data]) if revisit else ("response", None))


def test_captures_without_an_id(spark, scratch_dir):
    rows = [(None, "a.org", "2024", "x" * 2000, None), (None, "a.org", "2024", "short", None), (7, "a.org", "2024", "x" * 2000, None), (None, "a.org", "2024", "y" * 2000, None), (None, "a.org", "2024", "y" * 2000, None)]
    warc.write(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"{scratch_dir}/warc")
    index = warc.merge_index(warc.read_index(spark, f"{scratch_dir}/warc")).collect()
    assert [r["capture_id"] for r in index] == [None] * 4 + [7]
    assert sorted((r["payload_bytes"], r["record_type"], r["refers_to"]) for r in index[:4]) == [(5, "response", None), (2000, "response", None), (2000, "response", None), (2000, "revisit", 7)]


def test_loser_tree_merges_like_a_sort():
    draw = random.Random(2)
    for size in range(9):
        runs = [sorted((draw.randint(0, 9), i, k) for k in range(draw.randint(0, 20))) for i in range(size)]
        assert [*warc.merged(runs)] == [*heapq.merge(*runs)]


def test_any_order_of_arrival_is_merged(spark, monkeypatch):
    monkeypatch.setattr(warc, "ROWS", 3)
    draw = random.Random(3)
    rows = [(draw.choice("abc"), str(draw.randint(1, 3)), draw.choice([None, 1, 2, 3])) for _ in range(50)]
    table = pa.table(dict(zip(warc.ORDER, zip(*rows))))
    got = [rows[r[-1]] for r in warc.merged(warc.sorted_runs(table))]
    assert got == sorted(rows, key=lambda r: (r[0], r[1], r[2] or 0)) and len(warc.sorted_runs(table)) > 1


def test_damaged_archives_are_noticed(spark, scratch_dir):
    warc.write(spark.createDataFrame([(1, "a.org", "2024", "good text", None)], SCHEMA), f"{scratch_dir}/warc")
    (file,) = Path(f"{scratch_dir}/warc").glob("*.gz")
    data = gzip.decompress(file.read_bytes())
    assert [r["payload_bytes"] for r in warc.parse(io.BytesIO(data))] == [9]
    for damaged in (data.replace(b"good", b"evil"), data[:-8]):
        with pytest.raises(ValueError):
            [*warc.parse(io.BytesIO(damaged))]


def test_url_keys(spark):
    rows = [("http://WWW.Example.org/A?b", "org,example,www)/A?b"), (None, ")"), ("https://x.org", "org,x)"), ("x.org/a://b", "org,x)/a://b")]
    got = spark.createDataFrame(rows, "url string, want string")
    assert got.where(warc.url_key(got["url"]) != got["want"]).count() == 0


def test_no_captures(spark, scratch_dir):
    warc.write(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert warc.merge_index(warc.read_index(spark, f"{scratch_dir}/none")).count() == 0
