"""Toxicity scores from subword embeddings.

A word's embedding is the average of its character n-grams' embeddings, so an
unseen misspelling of an insult lies near it. The embeddings of a passage are
averaged and a linear softmax tells how toxic it is; a document is as toxic as its
worst passage, so a long text cannot hide a short outburst. Embeddings and softmax
are trained jointly on labelled documents. As everything after the embeddings is
linear, the trained model comes down to one number per n-gram, small enough to
travel with the tasks.

Null and empty texts get the score of a text without known words. Whole texts are
scored, each row by itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import tables

BUCKETS = 1 << 17
SIZES = (3, 4, 5)
#: Words of a passage. Short ones keep a single insult from being averaged away.
PASSAGE = 4
#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE = 2000
REMEMBERED = 400_000
#: Uses that an n-gram must exceed before they count for much.
PRIOR = 3.0
WORDS = re.compile(r"[^\W_]+")


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of ``<word>``, and which word each belongs to."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    word, buckets, owners = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words]), [], []
    for size in SIZES:
        ends = max(0, len(codes) - size + 1)
        hashed = np.full(ends, size, np.uint64)
        for k in range(size):
            hashed = hashed * np.uint64(0x100000001B3) + codes[k : k + ends]
        inside = word[:ends] == word[size - 1 :]
        buckets.append(((hashed[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(BUCKETS))
        owners.append(word[:ends][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def passages(lengths: np.ndarray) -> np.ndarray:
    """Where passages start in the joined words of documents with these many words."""
    first = np.cumsum(lengths) - lengths
    return np.concatenate([np.arange(a, a + n, PASSAGE) for a, n in zip(first, lengths)] or [[]]).astype(np.int64)


@dataclass
class Model:
    weights: np.ndarray  #: toxic minus harmless logit of each n-gram bucket
    bias: float

    @classmethod
    def fit(cls, texts: Iterable[str], toxic: np.ndarray, size: int = 8, start: float = 3.0, steps: int = 60, rate: float = 60.0, decay: float = 1e-5, seed: int = 1) -> Model:
        known: dict[str, int] = {}
        documents = [[known.setdefault(w, len(known)) for w in WORDS.findall((t or "").lower())] for t in texts]
        used = np.array([bool(d) for d in documents], bool)
        tokens, y = np.array([w for d in documents for w in d], np.int64), toxic[used].astype(float)
        if not len(tokens) or y.min() == y.max():
            return cls(np.zeros(BUCKETS, np.float32), 0.0)
        lengths = np.array([len(d) for d in documents if d])
        buckets, owners = ngrams([*known])
        grams = np.bincount(owners, minlength=len(known))
        starts = passages(lengths)
        ends = np.append(starts[1:], len(tokens))
        firsts = np.concatenate([[0], np.cumsum(-(-lengths // PASSAGE))[:-1]])
        of = np.repeat(np.arange(len(y)), -(-lengths // PASSAGE))
        weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
        draw = np.random.default_rng(seed)
        softmax, bias = draw.normal(0, 0.5, (size, 2)), np.array([1.0, -1.0])
        # Training starts from how much more often toxic documents use an n-gram, so that
        # the worst passages are sensible from the first step, even with few documents.
        pairs = np.unique(np.repeat(np.arange(len(y)), lengths) * len(known) + tokens)
        use = [np.bincount(buckets, np.bincount((pairs % len(known))[y[pairs // len(known)] == k], minlength=len(known))[owners], BUCKETS) for k in (0, 1)]
        known_odds = np.log((use[1] + PRIOR) / (use[0] * (y.sum() / (1 - y).sum()) + PRIOR))
        direction = softmax[:, 1] - softmax[:, 0]
        vectors = draw.normal(0, 0.01, (BUCKETS, size)) + np.outer(start * known_odds, direction / (direction @ direction))
        for _ in range(steps):
            direction = softmax[:, 1] - softmax[:, 0]
            word = np.bincount(owners, (vectors @ direction)[buckets], len(known)) / grams
            passage = np.add.reduceat(word[tokens], starts) / (ends - starts)
            worst = np.maximum.reduceat(passage, firsts)
            chosen = np.flatnonzero(passage == worst[of])
            chosen = chosen[np.unique(of[chosen], return_index=True)[1]]
            wrong = weight * (1 / (1 + np.exp(-np.clip(worst + bias[1] - bias[0], -50, 50))) - y)
            taken = np.concatenate([np.arange(a, b) for a, b in zip(starts[chosen], ends[chosen])])
            size_of = (ends - starts)[chosen]
            by_word = np.bincount(tokens[taken], np.repeat(wrong / size_of, size_of), len(known)) / grams
            by_gram = np.bincount(buckets, by_word[owners], BUCKETS)
            toward = by_gram @ vectors
            vectors -= rate * (np.outer(by_gram, direction) + decay * vectors)
            softmax += 0.05 * rate * np.outer(toward, [1, -1]) - rate * decay * softmax
            bias += 0.05 * rate * wrong.sum() * np.array([1, -1])
        return cls((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))

    def scorer(self) -> Callable[[list[str | None]], list[float]]:
        """Scores lists of texts and remembers the words that it has met."""
        seen: dict[str, float] = {}

        def learn(words: set[str]) -> None:
            listed = [*words]
            buckets, owners = ngrams(listed)
            seen.update(zip(listed, (np.bincount(owners, self.weights[buckets]) / np.bincount(owners)).tolist()))

        def worst(words: list[str]) -> float:
            if not words:
                return 0.0
            values, starts = np.array([seen[w] for w in words]), np.arange(0, len(words), PASSAGE)
            sums = np.add.reduceat(values, starts)
            sums[-1] *= PASSAGE / (len(words) - starts[-1])
            return float(sums.max()) / PASSAGE

        def score(texts: list[str | None]) -> list[float]:
            documents = [WORDS.findall((t or "").lower()) for t in texts]
            words = set().union(*documents)
            if len(seen) > REMEMBERED:
                seen.clear()
            if new := words.difference(seen):
                learn(new)
            logits = np.clip(np.array([worst(d) for d in documents]) + self.bias, -50, 50)
            return (1 / (1 + np.exp(-logits))).tolist()

        return score

    def score(self, text: Column | str) -> Column:
        """Probability that the text is toxic, between 0 and 1."""

        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score = self.scorer()
            for texts in batches:
                yield pa.array([x for i in range(0, len(texts), 256) for x in score(texts[i : i + 256].to_pylist())], pa.float64())

        return F.arrow_udf(scores, "double")(text)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``text`` and ``label`` of up to ``size`` documents of each class, picked by a hash of their id."""
    of_class = [labels.where(F.col(label) == k).select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for k in (0, 1)]
    chosen = of_class[0].unionAll(of_class[1])
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")  # at most 2 * size small rows


def train(documents: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Model:
    """Fits a model on ``labels`` (doc_id, toxic 0 or 1); rows with other labels are left out."""
    rows = labelled_sample(documents, labels, "toxic", size).toPandas().sort_values("doc_id")
    return Model.fit(rows["text"], rows["label"].to_numpy(int))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity. A third of the documents is held out from training, to measure the model on."""
    documents = tables.read(spark, folder, "documents").select("doc_id", "text")
    held_out = tables.in_fold("doc_id", 3, 1)
    model = train(documents, tables.read(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
