"""Held-out accuracy and defined results of the toxicity and quality models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import quality_model, toxicity


def held_out_rates(found, labels, label):
    rows = found.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted").alias("rate")).collect()
    return {r[label]: r["rate"] for r in rows}


@pytest.fixture(scope="module")
def corpus(data_root):
    return f"{data_root}/sf0.1"


def test_toxicity_on_held_out_documents(spark, corpus):
    found = toxicity.document_toxicity(spark, corpus)
    assert found.count() == found.where("score between 0 and 1").count() == spark.read.parquet(f"{corpus}/documents.parquet").count()
    rates = held_out_rates(found, spark.read.parquet(f"{corpus}/labels.parquet"), "toxic")
    assert rates[1] > 0.75 and rates[0] < 0.02


def test_misspelt_words_share_embeddings():
    # Invented texts; the marked words stand for insults.
    draw = np.random.default_rng(0)
    plain = ["".join(draw.choice([*"abcdefgh"], 6)) for _ in range(300)]
    texts = [" ".join([*draw.choice(plain, 30), *(["grumblewort", "snoutface"] if i % 2 else [])]) for i in range(200)]
    score = toxicity.Model.fit(texts, np.arange(200) % 2).scorer()
    bad, good, empty, null, strange = score(["You grumblwort!", " ".join(plain[:6]), "", None, "東京 \U0001f600"])
    assert bad > 0.7 > 0.5 > good and empty == null and 0 <= strange <= 1


def test_without_both_classes(spark):
    assert toxicity.Model.fit([], np.array([])).scorer()(["x"]) == [0.5]
    rows = spark.createDataFrame([([0.0] * 12, 1)], "statistics array<double>, label int")
    assert quality_model.Model.fit(rows) is None
    assert rows.select(quality_model.score(None, "statistics")).first()[0] == 0.5


def test_quality_on_held_out_documents(spark, corpus):
    found = quality_model.document_scores(spark, corpus)
    assert found.count() == found.where("score between 0 and 1").count() == spark.read.parquet(f"{corpus}/documents.parquet").count()
    rates = held_out_rates(found, spark.read.parquet(f"{corpus}/labels.parquet"), "quality")
    assert rates[1] > 0.97 and rates[0] < 0.05


def test_discriminant_is_the_difference_of_normal_densities(spark):
    draw = np.random.default_rng(3)
    mix = draw.normal(size=(2, 12, 12))
    rows = [((draw.normal(size=12) @ mix[k] + 3 * k).tolist(), k) for k in (0, 1) for _ in range(400)]
    model = quality_model.Model.fit(spark.createDataFrame(rows, "statistics array<double>, label int"), shrink=0.0, floor=1e-9)
    x = np.array([r for r, _ in rows])

    def log_density(own):
        cov, d = np.cov(own.T, bias=True), x - own.mean(0)
        return -0.5 * (np.linalg.slogdet(cov)[1] + np.einsum("ni,ij,nj->n", d, np.linalg.inv(cov), d))

    want = 1 / (1 + np.exp(np.clip(log_density(x[:400]) - log_density(x[400:]), -50, 50)))
    assert np.allclose(model.probability(x), want, atol=1e-6)


def test_statistics_of_odd_texts():
    for text in ("", None, " \n ", "x", "A" * 100_000, "!\n!\n!", "東 京\n" * 9):
        assert len(quality_model.statistics(text)) == len(quality_model.STATISTICS) and np.isfinite(quality_model.statistics(text)).all()
