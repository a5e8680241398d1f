"""From raw documents to training tokens, in five stages.

    python -c "import corpus_pipeline; corpus_pipeline.run(spark, '/data/corpus')"

Bad lines and bad documents go first, then near copies, so that the later and dearer
stages see less text. Secrets are replaced before anything is sampled, the sources are
mixed to their target weights, and the mix is turned into token ids. Each stage's
result is written as Parquet in the shared checkpoint directory and read again by the
next, so a lost executor never costs more than its own tasks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import bpe, mixing, quality_rules, secrets, simhash, tables
from agora.sources.storage import shared_root


def clean_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Accepted documents without their bad lines."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secret values replaced in their texts."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the numbers that the sources' target weights ask for."""
    return mixing.mixed(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    codec = bpe.Codec.fit(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return docs.select("doc_id", "lang", "source", codec.encode("text").alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", clean_quality),
    ("near duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Applies all stages to ``documents`` in the folder and returns the last one's result.
    Every stage's table is kept under ``target``, by default a new shared folder."""
    target = target or f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = tables.read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{target}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
