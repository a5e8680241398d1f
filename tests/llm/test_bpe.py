import hashlib
import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm import bpe

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made up to hold awkward spacing, scripts, symbols and special tokens.
TEXTS = [
    "", None, " ", "  \n\t x", "It's the worst, isn't it?  Yes!\r\n", "a" * 3000, "=" * 999 + " end", "naïve café ñandú 東京 12345 ½ Ⅷ",
    "a<|endoftext|> b<|endoftext|>", "<|endoftext|>", "emoji 👩‍👩‍👧 𝒳𝒴 \U00016100 \u0000 \x1c x\x85y　z", "the the the", "the the the", "word " * 5000,
    "é ​ ﻿ tail   ",
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_encodes_as_the_public_library_and_decodes_back(rows):
    codec = bpe.Codec.fit(rows, "text", TOKENIZER, share=0.01)
    library = Tokenizer.from_file(TOKENIZER)
    got = rows.withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids")).collect()
    for row in got:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, row["text"]
        assert row["back"] == library.decode(ids, skip_special_tokens=False) == (row["text"] or "")


def test_ids_that_are_not_whole_characters(spark, rows):
    codec = bpe.Codec.compile(spark, TOKENIZER, [])
    ids = Tokenizer.from_file(TOKENIZER).encode("東").ids[:1]
    got = spark.createDataFrame([(ids,), ([],), (None,)], "ids array<int>").select(codec.decode("ids")).collect()
    assert [r[0] for r in got] == [Tokenizer.from_file(TOKENIZER).decode(ids), "", ""]


def test_lexicon_numbers_its_words_and_shares_suffixes():
    words = sorted({b"", b"stop", b"stops", b"top", b"tops", b"a", b"taps"})
    parts = bpe.compile_lexicon(words)
    known = bpe.Vocabulary.__new__(bpe.Vocabulary)
    known.parts = parts
    assert known.find([*words, b"sto", b"topss", b"x"]).tolist() == [*range(len(words)), -1, -1, -1]
    assert len(parts["final"]) < len({w[:i] for w in words for i in range(len(w) + 1)})


def test_long_texts_are_cut_only_between_words():
    text = "one, two  three\nfour 5 " * 50
    assert [w for p in bpe.pieces(text, 7) for w in bpe.split_words(p)] == bpe.split_words(text)


def test_every_document_has_digests(spark, tiny):
    got = bpe.encoded_documents(spark, tiny)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    library = Tokenizer.from_file(TOKENIZER)
    for row in got.collect():
        ids = library.encode(texts.pop(row["doc_id"]), add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert not texts
    assert got.where(F.col("n_tokens").isNull()).count() == 0
