"""Byte-level BPE encoding and decoding from a file of ranked tokens.

A word that is itself a token gets that token's id. In every other word the leftmost
adjacent pair whose joined bytes have the lowest rank is merged, until no pair is left.
A segment tree over the word's byte positions keeps the next merge at its root: each
leaf holds the rank of the pair that starts there, and a merge changes only the leaves
of the live neighbours and their paths to the root. The trees of short words are updated
together as one array, those of long words one at a time, so that a text without spaces
takes a time that grows with its length and its logarithm.

    codec = RankCodec.load(spark, "/models/tokens.tiktoken")
    documents.withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids"))

A null or empty text has no tokens; null or empty ids decode to no bytes. Strings of
special tokens are ordinary text. Every row is encoded by itself, so repeated rows,
very long texts and empty tables need no care, and other columns are not touched.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import tables
from agora.llm.bpe import PIECE, pieces, split_words

#: No merge starts here.
NEVER = np.iinfo(np.int64).max
#: Longer words have a tree of their own.
SHORT = 64
#: Leaves of the trees that are updated together, at most.
LEAVES = 1 << 19
#: Encoded words that a Python worker remembers.
REMEMBERED = 600_000


class Ranks:
    """The tokens of a rank file and the pairs of tokens that join to another one."""

    def __init__(self, tokens: dict[bytes, int]):
        self.ids = tokens
        self.bytes = [b""] * (max(tokens.values(), default=-1) + 1)
        for token, i in tokens.items():
            self.bytes[i] = token
        self.size = len(self.bytes)
        self.joined = {
            left * self.size + right: i
            for token, i in tokens.items()
            for cut in range(1, len(token))
            if (left := tokens.get(token[:cut])) is not None and (right := tokens.get(token[cut:])) is not None
        }
        self.keys = np.array(sorted(self.joined), np.int64)
        self.to = np.array([self.joined[k] for k in self.keys.tolist()], np.int64)
        self.single = np.array([tokens[bytes([b])] for b in range(256)], np.int64)
        self.seen: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, NEVER if it is no token."""
        if not len(self.keys):
            return np.full(len(left), NEVER)
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.to[at], NEVER)

    def merge_together(self, words: list[bytes], width: int) -> list[bytes]:
        """Packed ids of words of at most ``width`` bytes, a power of two. Row r of every array belongs to word r."""
        n, rows = len(words), np.arange(len(words))
        size = np.fromiter(map(len, words), np.int64, n)
        inside = np.arange(width) < size[:, None]
        ids = np.full((n, width + 1), -1)
        ids[:, :width][inside] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.tile(np.arange(1, width + 2), (n, 1)), np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NEVER)
        # A leaf is rank * width + position: of equal ranks, the leftmost is the smallest.
        leaf = lambda rank, at: np.where(rank == NEVER, NEVER, rank * width + at)
        row, at = np.nonzero(inside[:, 1:])
        tree[row, width + at] = leaf(self.rank(ids[row, at], ids[row, at + 1]), at)
        for depth in (1 << k for k in reversed(range(width.bit_length() - 1))):
            tree[:, depth : 2 * depth] = np.minimum(tree[:, 2 * depth : 4 * depth : 2], tree[:, 2 * depth + 1 : 4 * depth : 2])
        while len(rows := rows[tree[rows, 1] != NEVER]):
            token, here = np.divmod(tree[rows, 1], width)
            gone, left = after[rows, here], before[rows, here]
            right = after[rows, gone]
            ids[rows, here], ids[rows, gone] = token, -1
            after[rows, here], before[rows, np.minimum(right, width)] = right, here
            beside = np.where(right < size[rows], self.rank(token, ids[rows, np.minimum(right, width)]), NEVER)
            ahead = np.where(left >= 0, self.rank(ids[rows, left], token), NEVER)
            for where, value in ((gone, NEVER), (here, leaf(beside, here)), (np.maximum(left, 0), np.where(left >= 0, leaf(ahead, left), leaf(beside, here)))):
                tree[rows, node := width + where] = value
                while (node := node >> 1)[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        live = ids[:, :width] >= 0
        packed, ends = ids[:, :width][live].astype(np.int32).tobytes(), (4 * np.cumsum(live.sum(1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def merge_alone(self, word: bytes) -> bytes:
        """Packed ids of a word of any length."""
        ids, size = self.single[np.frombuffer(word, np.uint8)], len(word)
        width = 1 << (size - 1).bit_length()
        leaves = np.full(width, NEVER)
        ranks = self.rank(ids[:-1], ids[1:])
        leaves[: size - 1] = np.where(ranks == NEVER, NEVER, ranks * width + np.arange(size - 1))
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree, none = [NEVER, *np.concatenate(levels[::-1]).tolist()], int(NEVER)
        ids, after, before, joined = ids.tolist(), [*range(1, size + 1)], [*range(-1, size - 1)], self.joined

        def put(at: int, value: int) -> None:
            node = width + at
            tree[node] = value
            while node := node >> 1:
                a, b = tree[2 * node], tree[2 * node + 1]
                least = a if a < b else b
                if tree[node] == least:
                    return  # nothing changes further up
                tree[node] = least

        def pair(at: int) -> int:
            if (right := after[at]) == size or (rank := joined.get(ids[at] * self.size + ids[right])) is None:
                return none
            return rank * width + at

        while tree[1] != none:
            token, here = divmod(tree[1], width)
            gone = after[here]
            ids[here], ids[gone], after[here] = token, -1, after[gone]
            if after[here] < size:
                before[after[here]] = here
            put(gone, none)
            put(here, pair(here))
            if (left := before[here]) >= 0:
                put(left, pair(left))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Remembers the ids of new words."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            if (whole := self.ids.get(raw)) is not None:
                self.seen[word] = np.int32(whole).tobytes()
            elif len(raw) > SHORT:
                self.seen[word] = self.merge_alone(raw)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((word, raw))
        for width, new in by_width.items():
            for i in range(0, len(new), LEAVES // width):
                some = new[i : i + LEAVES // width]
                self.seen.update(zip((w for w, _ in some), self.merge_together([raw for _, raw in some], width)))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed ids of each text. New words of about a million characters are merged together."""
        out: list[list[bytes]] = []
        waiting, length = [], 0
        for text in texts:
            out.append([])
            for piece in pieces(text or ""):
                waiting.append((out[-1], split_words(piece)))
                length += len(piece)
                if length >= PIECE:
                    self.flush(waiting)
                    waiting, length = [], 0
        self.flush(waiting)
        return [b"".join(x) for x in out]

    def flush(self, waiting: list[tuple[list[bytes], list[str]]]) -> None:
        words = set().union(*(w for _, w in waiting))
        new = words.difference(self.seen)
        if len(self.seen) + len(new) > REMEMBERED:
            self.seen.clear()
            new = words
        self.learn(new)
        for ids, found in waiting:
            ids.append(b"".join(map(self.seen.__getitem__, found)))


@functools.lru_cache(maxsize=1)
def ranks_in(name: str) -> Ranks:
    """The rank file that Spark copied to this machine. Workers outlive their queries, so only the latest is kept."""
    with open(SparkFiles.get(name), "rb") as f:
        return Ranks({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())})


class RankCodec:
    """Encode and decode as column expressions."""

    def __init__(self, name: str):
        self.name = name

    @classmethod
    def load(cls, spark: SparkSession, ranks: str) -> RankCodec:
        """``ranks`` is a file on the driver with a base64 token and its rank in each line, all single bytes included."""
        spark.sparkContext.addFile(ranks)
        return cls(os.path.basename(ranks))

    def encode(self, text: Column | str) -> Column:
        """Token ids of the text, ``array<int>``."""
        name = self.name

        def encode(texts: pa.Array) -> pa.Array:
            ids = ranks_in(name).encode(t.as_py() for t in texts)
            ends = np.cumsum([0, *map(len, ids)]) // 4
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

        return F.arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that token ids stand for, ``binary``: a part of an encoded text may end inside a character."""
        name = self.name

        def texts(rows: pa.Array) -> Iterator[bytes]:
            token = ranks_in(name).bytes.__getitem__
            for row in rows:
                yield b"".join(map(token, row.values.to_numpy(zero_copy_only=False).tolist())) if row.is_valid else b""

        return F.arrow_udf(lambda rows: pa.array(texts(rows), pa.binary()), "binary")(ids)


def encoded_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encodes and decodes every document with a tokenizer for many languages: its number of tokens, and
    SHA-256 digests of the comma-joined ids and of the decoded bytes, to compare runs and tokenizers by."""
    codec = RankCodec.load(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return tables.read(spark, folder, "documents").select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )
