"""Byte-level BPE encoding and decoding with a compiled word lexicon.

The words that a corpus uses most are encoded once and compiled into a minimal
acyclic transducer: an automaton that shares prefixes and suffixes, whose edge
outputs add up to a word's number, which selects its token ids. Executors
memory-map the file. Words outside the lexicon are merged exactly, so the
lexicon's size changes speed and never results.

    codec = Codec.fit(documents, "text", "/models/tokenizer.json")
    documents.withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids"))

A null or empty text has no tokens; null or empty ids decode to an empty text.
Special tokens written out in a text become their single id. Repeated rows,
long texts and empty tables need no care: every row is encoded by itself.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import tables

#: Letters and numbers that Unicode 16 added; Python's own tables may be older.
LETTERS_16 = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B "
    "1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D "
    "16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0"
)
NUMBERS_16 = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Texts are cut into pieces of about this many characters, between words.
PIECE = 1 << 20
#: Encoded words that a Python worker remembers.
REMEMBERED = 600_000
NEVER = np.iinfo(np.int64).max
#: Characters of a lexicon word, at most. Common words are short; longer ones are merged.
LONGEST = 12
SECTIONS = ("edges", "targets", "outputs", "final", "word_ids", "word_ends", "merges", "token_bytes", "token_ends")


@functools.cache
def word_pattern(wide: bool) -> re.Pattern[str]:
    """Splits a text into the words that merges never cross. The narrow pattern,
    for texts without characters beyond U+FFFF, is several times faster."""
    end = 0x110000 if wide else 0x10000

    def members(kind: str, added: str) -> str:
        new = [tuple(int(x, 16) for x in r.split("-")) for r in added.split()]
        ranges: list[list[int]] = []
        for c in chain((c for c in range(end) if unicodedata.category(chr(c))[0] == kind), *(range(a, b + 1) for a, b in new if b < end)):
            if ranges and ranges[-1][1] == c - 1:
                ranges[-1][1] = c
            else:
                ranges.append([c, c])
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)

    letters, numbers = members("L", LETTERS_16), members("N", NUMBERS_16)
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+"
        f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


def split_words(text: str) -> list[str]:
    wide = not text.isascii() and len(text.encode("utf-16-le", "surrogatepass")) > 2 * len(text)
    return word_pattern(wide).findall(text)


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cuts a long text before single spaces between words, where a new word begins anyway."""
    start, between = 0, re.compile(r"(?<=\S) (?=\S)")
    while len(text) - start > size and (cut := between.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merger:
    """Exact byte-pair merging of single words."""

    def __init__(self, merges: np.ndarray, tokens: list[bytes]):
        self.ranks = {(a, b): (rank, to) for rank, (a, b, to) in enumerate(merges.tolist())}
        single = {t: i for i, t in reversed([*enumerate(tokens)]) if len(t) == 1}
        self.single = [single.get(bytes([b]), -1) for b in range(256)]

        self.size = len(tokens)
        keys = merges[:, 0].astype(np.int64) * self.size + merges[:, 1]
        self.order = np.argsort(keys)
        self.keys, self.to = keys[self.order], merges[:, 2]
        single_ids = np.array(self.single, np.int32)
        self.byte_ranks = self.rank(single_ids[:, None], single_ids) if len(keys) else None  # where every word starts

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, NEVER for pairs that do not merge."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as packed 32-bit integers. Words of ordinary length are merged
        together: every round joins each word's leftmost pair of lowest rank."""
        out = [np.array(self.long([self.single[b] for b in w]), np.int32).tobytes() if len(w) > 64 or not len(self.keys) else b"" for w in words]
        short = [i for i, (w, ids) in enumerate(zip(words, out)) if w and not ids]
        raw = np.frombuffer(b"".join(words[i] for i in short), np.uint8)
        ids = np.array(self.single, np.int32)[raw]
        word = np.repeat(np.arange(len(short)), [len(words[i]) for i in short])
        last = np.append(word[1:] != word[:-1], True)[: len(word)]  # of its word
        ranks = np.where(last, NEVER, self.byte_ranks[raw, np.roll(raw, -1)]) if len(raw) else raw
        while len(word):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(ranks, starts)
            done = best == NEVER
            if done.any():
                packed, ends = ids[np.repeat(done, sizes)].tobytes(), 4 * np.cumsum(sizes[done])
                for w, a, b in zip(word[starts[done]].tolist(), (ends - 4 * sizes[done]).tolist(), ends.tolist()):
                    out[short[w]] = packed[a:b]
                going = np.repeat(~done, sizes)
                ids, word, ranks, best, sizes = ids[going], word[going], ranks[going], best[~done], sizes[~done]
                if not len(word):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, sizes))
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])]
            ids[at] = self.to[best]
            stays = np.ones(len(word), bool)
            stays[at + 1] = False
            ids, word, ranks = ids[stays], word[stays], ranks[stays]
            at -= np.arange(len(at))  # one id went from every word before
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(word) - 1)
                ranks[left] = np.where((word[left] == word[right]) & (left != right), self.rank(ids[left], ids[right]), NEVER)
        return out

    def long(self, ids: list[int]) -> tuple[int, ...]:
        """The same merges with a heap, for words of any length."""
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < len(ids) and (hit := self.ranks.get((ids[i], ids[j]))):
                heapq.heappush(heap, (hit[0], i, ids[i], ids[j], hit[1]))

        for i in range(len(ids)):
            offer(i)
        while heap:
            _, i, a, b, to = heapq.heappop(heap)
            if ids[i] != a or (j := after[i]) >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = to, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return tuple(x for x in ids if x >= 0)


def compile_lexicon(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal automaton of distinct sorted words. State 0 is the start;
    ``edges`` holds state * 256 + byte in ascending order, and the ``outputs``
    along a word's path add up to its position in ``words``."""
    known: dict[tuple, int] = {}
    counts: list[int] = []
    open_states: list[tuple[list, list]] = [([], [])]  # per depth: is final, edges

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, edges = open_states.pop()
            key = (bool(final), *edges)
            if key not in known:
                known[key] = len(counts)
                counts.append(bool(final) + sum(counts[t] for _, t in edges))
            open_states[-1][1][-1] = (open_states[-1][1][-1][0], known[key])

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        for b in word[shared:]:
            open_states[-1][1].append((b, -1))
            open_states.append(([], []))
        open_states[-1][0].append(1)
        last = word
    close(0)
    states = [(bool(open_states[0][0]), *open_states[0][1]), *known]
    rows = []
    for state, (final, *edges) in enumerate(states):
        passed = int(final)
        for b, target in edges:
            rows.append((state * 256 + b, target + 1, passed))
            passed += counts[target]
    table = np.array(rows, np.int32).reshape(-1, 3)
    return {"edges": table[:, 0], "targets": table[:, 1], "outputs": table[:, 2], "final": np.array([s[0] for s in states], np.int32)}


def joined(parts: list) -> tuple[np.ndarray, np.ndarray]:
    return np.array([*chain.from_iterable(parts)], np.int32), np.cumsum([0, *map(len, parts)]).astype(np.int32)


class Vocabulary:
    """What an executor's Python worker needs, memory-mapped from one file of 32-bit integers."""

    def __init__(self, path: str, special: dict[str, int]):
        flat = np.memmap(path, np.int32, "r").view(np.ndarray)
        ends = len(SECTIONS) + np.cumsum(flat[: len(SECTIONS)])
        self.parts = dict(zip(SECTIONS, np.split(flat[: ends[-1]], [len(SECTIONS), *ends[:-1]])[1:], strict=True))
        blob, at = self.parts["token_bytes"].astype(np.uint8).tobytes(), self.parts["token_ends"].tolist()
        self.tokens = [blob[a:b] for a, b in zip(at, at[1:])]
        self.merge = Merger(self.parts["merges"].reshape(-1, 3), self.tokens)
        self.special = special
        self.between = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.seen: dict[str, bytes] = {}

    def find(self, words: list[bytes]) -> np.ndarray:
        """The lexicon number of each word, -1 for others; all words advance together, byte by byte."""
        edges, targets, outputs = (self.parts[k] for k in ("edges", "targets", "outputs"))
        size = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(size) - size
        text = np.frombuffer(b"".join(words), np.uint8)
        found, state, live, depth = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.arange(len(words)), 0
        while len(edges) and len(live := live[size[live] > depth]):
            key = state[live] * 256 + text[start[live] + depth]
            edge = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
            hit = edges[edge] == key
            state[live[~hit]], live, edge = -1, live[hit], edge[hit]
            found[live] += outputs[edge]
            state[live] = targets[edge]
            depth += 1
        return np.where((state >= 0) & (self.parts["final"][state] > 0), found, -1)

    def learn(self, words: list[str]) -> None:
        raw = [w.encode("utf-8", "replace") for w in words]
        ids, ends, at = self.parts["word_ids"], self.parts["word_ends"].tolist(), self.find(raw).tolist()
        strange = iter(self.merge([b for b, i in zip(raw, at) if i < 0]))
        self.seen.update((w, ids[ends[i] : ends[i + 1]].tobytes() if i >= 0 else next(strange)) for w, i in zip(words, at))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text; what is new in any of them is looked up together."""
        out: list[list[bytes]] = [[] for _ in texts]
        new = []  # words not met before, and where their ids belong
        for ids, text in zip(out, texts):
            for part in self.between.split(text) if self.between else [text]:
                if part in self.special:
                    ids.append(np.int32(self.special[part]).tobytes())
                elif part:
                    for piece in pieces(part):
                        words = split_words(piece)
                        found = [*map(self.seen.get, words)]
                        new += [(ids, at, word) for at, word in compress(enumerate(words, len(ids)), map(not_, found))]
                        ids += found
        if new:
            words = {word for _, _, word in new}
            if len(self.seen) + len(words) > REMEMBERED:
                self.seen.clear()
            self.learn([*words])
            for ids, at, word in new:
                ids[at] = self.seen[word]
        return [b"".join(x) for x in out]


@functools.lru_cache(maxsize=1)
def vocabulary(name: str, special: tuple[tuple[str, int], ...]) -> Vocabulary:
    """The latest one only: workers outlive their queries, and each vocabulary remembers many words."""
    return Vocabulary(SparkFiles.get(name), dict(special))


def frequent_words(documents: DataFrame, column: str, share: float) -> list[str]:
    """Short words that make up at least ``share`` of the whole corpus, commonest first. There
    are at most 1 / share of them, however large the corpus, and only they reach the driver."""
    text = tables.text_or_empty(column)
    total = documents.agg(F.coalesce(F.sum(F.length(text).cast("long") + 1), F.lit(0))).first()[0]
    counted = documents.select(F.explode(F.split(text, " ")).alias("piece")).where(F.length("piece").between(1, LONGEST)).groupBy("piece").count()
    words: Counter[str] = Counter()
    for row in counted.where((F.length("piece") + 1) * F.col("count") >= share * total).toLocalIterator():
        for word in split_words(" " + row["piece"]):
            words[word] += row["count"]
    return [w for w, _ in words.most_common()]


class Codec:
    """A tokenizer's encode and decode as column expressions."""

    def __init__(self, name: str, special: dict[str, int]):
        self.name, self.special = name, tuple(special.items())

    @classmethod
    def fit(cls, documents: DataFrame, column: str, tokenizer: str, share: float = 2e-6) -> Codec:
        """Compiles a lexicon for this corpus. ``tokenizer`` is a byte-level BPE file
        in the JSON format of public tokenizers, read on the driver."""
        return cls.compile(documents.sparkSession, tokenizer, frequent_words(documents, column, share))

    @classmethod
    def compile(cls, spark: SparkSession, tokenizer: str, words: list[str]) -> Codec:
        with open(tokenizer, encoding="utf-8") as f:
            spec = json.load(f)
        if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE without a normalizer or prefix space is supported")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab, as_byte = spec["model"]["vocab"], byte_characters()
        tokens = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            tokens[i] = token.encode() if token in special else bytes(as_byte[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32).reshape(-1, 3)
        merge, lexicon = Merger(merges, tokens), sorted({w.encode("utf-8", "replace") for w in words if w})
        parts = compile_lexicon(lexicon)
        parts["word_ids"], parts["word_ends"] = joined([np.frombuffer(ids, np.int32) for ids in merge(lexicon)])
        parts["token_bytes"], parts["token_ends"] = joined(tokens)
        parts["merges"] = merges.ravel()
        # Spark copies the driver's file to every executor, those that start later included.
        path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), f"{uuid.uuid4().hex}.lexicon")
        np.concatenate([np.array([len(parts[k]) for k in SECTIONS], np.int32), *(parts[k] for k in SECTIONS)]).tofile(path)
        spark.sparkContext.addFile(path)
        return cls(os.path.basename(path), special)

    def encode(self, text: Column | str) -> Column:
        """Token ids of the text, ``array<int>``."""
        return F.arrow_udf(encoder(self.name, self.special), "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return F.arrow_udf(decoder(self.name, self.special), "string")(ids)


def encoder(name: str, special: tuple) -> Callable[[pa.Array], pa.Array]:
    def encode(texts: pa.Array) -> pa.Array:
        known = vocabulary(name, special)
        ids = [x for i in range(0, len(texts), 512) for x in known.encode([t or "" for t in texts[i : i + 512].to_pylist()])]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode


def decoder(name: str, special: tuple) -> Callable[[pa.Array], pa.Array]:
    def decode(rows: pa.Array) -> pa.Array:
        token = vocabulary(name, special).tokens.__getitem__
        return pa.array([b"".join(map(token, row.values.to_numpy(zero_copy_only=False).tolist())).decode("utf-8", "replace") if row.is_valid else "" for row in rows], pa.string())

    return decode


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes and decodes every document: its number of tokens, and SHA-256 digests
    of the comma-joined ids and of the decoded text, to compare runs and tokenizers by."""
    documents = tables.read(spark, folder, "documents").select("doc_id", "text")
    codec = Codec.fit(documents, "text", tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return documents.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )
