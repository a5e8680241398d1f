import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from agora.llm import rank_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made up to hold awkward spacing, scripts, symbols, long words and special tokens.
TEXTS = [
    "", None, " ", "  \n\t x", "It's the worst, isn't it?  Yes!\r\n", "a" * 3000, "=" * 999 + " end", "naïve café ñandú 東京 12345 ½ Ⅷ",
    "東京都に住んでいます" * 40, "a<|endoftext|> b", "emoji 👩‍👩‍👧 𝒳𝒴 \U00016100 \u0000 \x1c x\x85y　z", "the the the", "the the the", "word " * 5000,
]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})


def test_encodes_as_the_public_library_and_decodes_back(spark, library):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    codec = rank_bpe.RankCodec.load(spark, RANKS)
    for row in rows.withColumn("found", codec.encode("text")).withColumn("back", codec.decode("found")).collect():
        assert row["found"] == library.encode_ordinary(row["text"] or ""), row["text"]
        assert bytes(row["back"]).decode() == (row["text"] or "")
    assert rows.limit(0).select(codec.encode("text")).collect() == []


def test_ids_that_are_null_or_not_whole_characters(spark, library):
    codec = rank_bpe.RankCodec.load(spark, RANKS)
    part = library.encode_ordinary("\U00016100")[:1]
    got = spark.createDataFrame([(part,), ([],), (None,)], "ids array<int>").select(codec.decode("ids")).collect()
    assert [bytes(r[0]) for r in got] == [library.decode_bytes(part), b"", b""]


def plain(tokens, word):
    """Merges the leftmost pair of lowest rank, by looking at all pairs each time."""
    parts = [bytes([b]) for b in word]
    while pairs := [(tokens[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in tokens]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [tokens[p] for p in parts]


def test_both_kinds_of_tree_merge_as_a_plain_search_does():
    draw = random.Random(5)
    tokens = {bytes([b]): b for b in range(256)}
    while len(tokens) < 330:  # many overlapping tokens over few letters, so ties and long merges are common
        tokens.setdefault(draw.choice(list(tokens)[97:100] + list(tokens)[256:]) + draw.choice(list(tokens)[97:100] + list(tokens)[256:]), len(tokens))
    ranks = rank_bpe.Ranks(tokens)
    words = [bytes(draw.choices(b"abc", k=draw.randint(2, 64))) for _ in range(400)]
    want = [plain(tokens, w) for w in words]
    assert [np.frombuffer(x, np.int32).tolist() for x in ranks.merge_together(words, 64)] == want
    assert [np.frombuffer(ranks.merge_alone(w), np.int32).tolist() for w in words] == want


def test_a_file_of_single_bytes_merges_nothing():
    ranks = rank_bpe.Ranks({bytes([b]): 255 - b for b in range(256)})
    assert np.frombuffer(ranks.encode(["ab" * 50 + " c"])[0], np.int32).tolist() == [255 - b for b in b"ab" * 50 + b" c"]


def test_every_document_has_digests(spark, tiny, library):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    for row in rank_bpe.encoded_documents(spark, tiny).collect():
        text = texts.pop(row["doc_id"])
        ids = library.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert not texts
