"""A quality classifier: regularised quadratic discriminant over document statistics.

Each text is summed up by a dozen transformed statistics. For good and bad documents
Spark computes means and covariances over all labelled rows; the covariances are
shrunk towards their diagonal, and their Cholesky factors are kept. A text's score
compares its log densities under both classes, each a Mahalanobis distance.

Null and empty texts have statistics like any other, all zero. Constant statistics
and classes with few rows are safe, as shrinking keeps every factor invertible.
Without rows of both classes every score is 0.5.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import tables

STATISTICS = ("words", "word_length", "capitals", "symbols", "digits", "exclamations", "sentences", "varied", "stutter", "line_words", "repeated_lines", "finished_lines")
SYMBOLS = "#*$%&|<>{}[]^~_=+@"


def statistics(text: str | None) -> list[float]:
    """Transformed so that ordinary documents are roughly normal: logarithms of sizes and square roots of shares."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x and not x.isspace()]
    n, m, size = len(words) or 1, len(lines) or 1, len(text) or 1
    share = lambda count, of: math.sqrt(max(0, count) / of)
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / n),
        share(sum(map(str.isupper, words)), n),
        share(sum(map(text.count, SYMBOLS)), size),
        share(sum(map(text.count, "0123456789")), size),
        share(text.count("!"), n),
        share(text.count(".") + text.count("?") + text.count("!"), n),
        math.log1p(len(set(words))) / math.log1p(n),
        share(sum(map(eq, words, words[1:])), n),
        math.log1p(n / m),
        share(m - len(set(lines)), m),
        share(sum(x.rstrip()[-1] in ".!?…\"')»”:;" for x in lines), m),
    ]


def statistics_of(text: Column | str) -> Column:
    return F.arrow_udf(lambda texts: pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64())), "array<double>")(text)


@dataclass
class Model:
    means: np.ndarray  #: of bad and good documents
    factors: np.ndarray  #: inverse Cholesky factors of their covariances
    offsets: np.ndarray  #: log priors less half the log determinants

    @classmethod
    def fit(cls, rows: DataFrame, shrink: float = 0.1, floor: float = 1e-3) -> Model | None:
        """From ``statistics`` and ``label`` (0 or 1) of any number of rows; one pass of sums in Spark."""
        n = len(STATISTICS)
        x = [F.col("statistics")[i] for i in range(n)]
        pairs = [(i, j) for i in range(n) for j in range(i + 1)]
        sums = rows.groupBy("label").agg(F.count("*").alias("n"), F.array(*map(F.avg, x)).alias("mean"), F.array(*(F.covar_pop(x[i], x[j]) for i, j in pairs)).alias("cov"))
        found = {r["label"]: r for r in sums.collect()}
        if set(found) != {0, 1}:
            return None
        means, factors, offsets = [], [], []
        for label in (0, 1):
            cov = np.zeros((n, n))
            cov[tuple(np.array(pairs).T)] = found[label]["cov"]
            cov = cov + np.tril(cov, -1).T
            cov = (1 - shrink) * cov + shrink * np.diag(np.diag(cov)) + floor * np.eye(n)
            root = np.linalg.cholesky(cov)
            means.append(found[label]["mean"])
            factors.append(np.linalg.inv(root))
            offsets.append(math.log(found[label]["n"] / (found[0]["n"] + found[1]["n"])) - np.log(np.diag(root)).sum())
        return cls(np.array(means), np.array(factors), np.array(offsets))

    def probability(self, x: np.ndarray) -> np.ndarray:
        """That a document with these statistics is good."""
        distance = [(((x - m) @ f.T) ** 2).sum(1) for m, f in zip(self.means, self.factors)]
        bad, good = (o - d / 2 for o, d in zip(self.offsets, distance))
        return 1 / (1 + np.exp(np.clip(bad - good, -50, 50)))


def score(model: Model | None, statistics: Column | str) -> Column:
    """Probability of good quality, between 0 and 1, from a column of ``statistics_of``."""
    if model is None:
        return F.lit(0.5)

    def of(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
        return pa.array(model.probability(x))

    return F.arrow_udf(of, "double")(statistics)


def document_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality. A fifth of the documents is held out from training, to measure the model on."""
    documents = tables.read(spark, folder, "documents").select("doc_id", statistics_of("text").alias("statistics")).checkpoint()
    held_out = tables.in_fold("doc_id", 5, 0)
    labels = tables.read(spark, folder, "labels").where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    model = Model.fit(documents.join(labels, "doc_id"))
    scored = documents.select("doc_id", held_out.alias("held_out"), score(model, "statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
