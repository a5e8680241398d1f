import corpus_pipeline
from agora.llm import simhash


def test_each_stage_takes_effect(spark, tiny, scratch_dir):
    tokens = corpus_pipeline.run(spark, tiny, f"{scratch_dir}/corpus")
    read = lambda n: spark.read.parquet(f"{scratch_dir}/corpus/{n}-{corpus_pipeline.STAGES[n - 1][0].replace(' ', '-')}")
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    clean, single, hidden, mix = map(read, (1, 2, 3, 4))
    assert clean.columns == single.columns == hidden.columns == mix.columns == documents.columns
    assert 0 < single.count() < clean.count() < documents.count()
    assert simhash.near_duplicates(clean).select("component_id").distinct().count() == single.count()
    assert hidden.count() == single.count()
    assert hidden.where("text rlike 'AKIA[A-Z0-9]{16}|[0-9a-f]{24}'").count() == 0
    assert tokens.count() == mix.count()
    assert tokens.where("n_tokens = 0").count() == 0


def test_empty_and_odd_documents(spark, odd, scratch_dir):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    for number, docs in enumerate((documents, documents.limit(0))):
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, docs, odd).write.parquet(path := f"{scratch_dir}/{number}/{name.replace(' ', '-')}")
            docs = spark.read.parquet(path) if name != "tokens" else docs
