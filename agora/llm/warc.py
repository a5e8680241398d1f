"""Web archives: writing WARC files, reading them back, and one global capture index.

Each task writes its captures ordered by URL key and time, so every file is a sorted
run. Reading yields an index row per record. The rows of all runs are dealt to key
ranges of bounded size, and each range merges its parts of the runs with a loser tree:
together they form one index in which all captures of a URL stand in order of time.

A payload of at least ``MIN_REVISIT`` bytes is stored once, with the capture of the
largest id; equal payloads become revisit records that refer to it. Null payloads are
empty and null URLs have the empty key. Ids must be unique; a null id is written as an
empty one and read back as null. Equal payloads of which no capture has an id are all stored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import tables
from agora.sources.storage import shared_root

MIN_REVISIT = 1000
#: Captures in a file, at most. A reading task holds one packed file and unpacks it piece by piece.
FILE_RECORDS = 10_000
PIECE = 1 << 20
#: Index rows in a key range, about, and rows that a merge looks at together.
RANGE_ROWS = 500_000
ROWS = 1000
END = "\r\n"
INDEX = "run string, offset long, length long, record_type string, capture_id long, url string, captured string, payload_digest string, payload_bytes long, refers_to long"


def url_key(url: Column) -> Column:
    """Orders URLs by domain: ``org,example,www)/path?query``; the scheme is left out."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), "^[^:/?#]*://", "")
    host = tables.ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(rest, F.length(host) + 1, F.length(rest)))


def records(captures: DataFrame) -> DataFrame:
    """``value``, the WARC record of each capture, with its ``key``, ``captured`` and ``id``."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = captures.select("id", "url", "captured", payload.alias("payload")).withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload").cast("long"))
    stored = rows.where(F.col("bytes") >= MIN_REVISIT).groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1")
    # Joined on a hash as well, so that adaptive execution may split the rows of a very common payload.
    spread = F.xxhash64("digest").alias("spread")
    rows = rows.withColumn("spread", spread).join(stored.select("digest", "response", spread), ["spread", "digest"], "left")
    revisit = F.col("response").isNotNull() & ~F.col("response").eqNullSafe(F.col("id"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"), line("Content-Length", F.col("bytes").cast("string")), F.lit(END))
    head = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.coalesce("captured", F.lit(""))),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:capture:"), F.col("response").cast("string"), F.lit(">"))), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string")),
        F.lit(END), http,
    )
    value = F.concat(head.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    return rows.select(value.cast("string").alias("value"), url_key(url).alias("key"), F.coalesce("captured", F.lit("")).alias("captured"), "id")


def write(captures: DataFrame, folder: str) -> None:
    """Writes (``id`` long, ``url``, ``captured`` ISO time, ``payload`` text or bytes) as gzipped WARC files in a new folder."""
    ordered = records(captures).sortWithinPartitions("key", "captured", "id")
    # Two line ends close a record, so Spark's text files of records are WARC files.
    ordered.select("value").write.options(lineSep=END * 2, compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(folder)


def header(file: BinaryIO) -> tuple[dict[str, str], int]:
    """The named fields up to the next empty line, and the length of it all."""
    fields, size = {}, 0
    while line := file.readline():
        size += len(line)
        if line == b"\r\n":
            break
        name, colon, value = line.decode().partition(":")
        if colon:
            fields[name.lower()] = value.strip()
    return fields, size


def parse(file: BinaryIO) -> Iterator[dict]:
    """The records of one unpacked archive. Lengths come from the headers, so payloads may hold anything."""
    number = lambda urn: int(digits) if urn and (digits := urn.rstrip(">").rpartition(":")[2]) else None
    at = 0
    while True:
        head, size = header(file)
        if not size:
            return
        http, http_size = header(file)
        left, found = int(head["content-length"]) - http_size, hashlib.sha1()
        while left and (piece := file.read(min(left, PIECE))):
            found.update(piece)
            left -= len(piece)
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if left or head["warc-type"] == "response" and found.hexdigest() != digest:
            raise ValueError(f"damaged payload in {head['warc-record-id']}")
        length = size + int(head["content-length"])
        yield {
            "offset": at, "length": length, "record_type": head["warc-type"], "capture_id": number(head["warc-record-id"]), "url": head.get("warc-target-uri"),
            "captured": head["warc-date"], "payload_digest": digest, "payload_bytes": int(http["content-length"]), "refers_to": number(head.get("warc-refers-to")),
        }
        at += length + len(file.read(4))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """An index row for every record in the archives, with offsets into the unpacked file. Payloads are checked against their digests."""
    schema = pa.schema([(c, pa.int64() if kind == "long" else pa.string()) for c, kind in (x.split() for x in INDEX.split(", "))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                data = content.as_py()
                file = io.BytesIO(data)
                for rows in batched(parse(gzip.open(file) if data[:2] == b"\x1f\x8b" else file), ROWS):
                    yield pa.RecordBatch.from_pylist([{"run": path.as_py(), **r} for r in rows], schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(index, INDEX)


def merged(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: each inner node keeps the loser of its match,
    so the next smallest item costs one match per level."""
    size, last = len(runs), (1,)
    rest = [iter(r) for r in runs]
    head = lambda run: last if (item := next(run, None)) is None else (0, *item)
    heads = [*map(head, rest), (-1,)]
    losers = [size] * max(size, 1)

    def play(leaf: int) -> None:
        winner, node = leaf, (leaf + size) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[0] = winner

    for leaf in range(size):
        play(leaf)
    while size and heads[best := losers[0]] != last:
        yield heads[best][1:]
        heads[best] = head(rest[best])
        play(best)


ORDER = ["url_key", "captured", "capture_id"]


def keys(table: pa.Table, start: int, end: int) -> Iterator[tuple]:
    """What rows are ordered by, and their numbers, a few rows at a time. Null ids come first, as in the ranges."""
    for at in range(start, end, ROWS):
        rows = table.slice(at, min(ROWS, end - at)).select(ORDER)
        for i, (url, captured, capture) in enumerate(zip(*(c.to_pylist() for c in rows.columns)), at):
            yield url, captured, capture is not None, capture or 0, i


def sorted_runs(table: pa.Table) -> list[Iterator[tuple]]:
    """The table's stretches of ascending rows. The files are sorted, so these are mostly whole parts of files."""
    starts, before = [0], None
    for key in keys(table, 0, len(table)):
        if before and key < before:
            starts.append(key[-1])
        before = key
    return [keys(table, *ends) for ends in zip(starts, [*starts[1:], len(table)])]


def merge_index(index: DataFrame) -> DataFrame:
    """The index in global order of URL key, time and id. Ranges of keys are merged in
    parallel; a URL with very many captures spreads over several ranges."""
    keyed = index.withColumn("url_key", url_key(F.col("url"))).checkpoint()  # dealing out ranges reads it twice
    ranges = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-keyed.count() // RANGE_ROWS))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            for rows in batched(merged(sorted_runs(table)), 10_000):
                yield from table.take([row[-1] for row in rows]).to_batches()

    return keyed.repartitionByRange(ranges, *ORDER).mapInArrow(merge, keyed.schema)


def archive_pages(spark: SparkSession, folder: str, target: str | None = None, captured: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archives all pages, reads the archives back and returns the capture index.

    The files go to ``target``, or to a new folder in the shared checkpoint directory.
    """
    target = target or f"{shared_root(spark)}/warc-{uuid.uuid4().hex}"
    pages = tables.read(spark, folder, "pages")
    write(pages.select(F.col("page_id").alias("id"), "url", F.lit(captured).alias("captured"), F.col("html").alias("payload")), target)
    index = merge_index(read_index(spark, target))
    return index.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
