import random
import re
from collections import Counter

from pyspark.sql import functions as F

from agora.llm import quality_rules


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed


def test_counts_match_a_plain_count(spark):
    draw = random.Random(3)
    texts = ["", None, " \n\t", "a b c", "a b c a b c", "x x x x", "\n\nsame line.\nsame line.\n same line.\n", "é 東京 | * # \x0b z\xa0y <b>", "word. " * 4000]
    texts += [" ".join(draw.choice("abcd") + draw.choice(["", "e\n", " "]) for _ in range(draw.randint(3, 60))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = quality_rules.measured(df).select("text", "quality.*").collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == plain(r["text"]), r["text"]
        assert not (r["base_failed"] and r["kept"])


def test_bad_lines_go_and_hollow_documents_are_rejected(spark):
    # Sentences and page furniture made up for the test.
    prose = "\n".join(" ".join(f"word{i * 10 + k}" for k in range(10)).capitalize() + "." for i in range(9))
    menu = "\n".join(f"Home | News {i} | Sport {i} | About {i} | Contact {i}" for i in range(30))
    rows = [
        (1, prose, "en", "x", 1), (2, prose + "\n\nHome | News | About\nAll rights reserved.\nBUY NOW OR REGRET IT!!", "en", "x", 1),
        (3, prose + "\n" + menu, "en", "x", 1), (4, prose.upper(), "en", "x", 1), (5, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string, n_chars long")
    got = quality_rules.keep_good(df)
    assert got.schema == df.schema
    kept = {r["doc_id"]: r for r in got.collect()}
    assert {k: r["text"] for k, r in kept.items()} == {1: prose, 2: prose + "\n"}
    assert all(r["n_chars"] == len(r["text"]) and r["quality"] == "x" for r in kept.values())
    assert quality_rules.keep_good(df.limit(0)).count() == 0


def test_notices_go_and_prose_stays_whatever_their_length(spark):
    # Notices and prose made up for the test.
    notice = "We use cookies to make this site work and to learn how it is read. Our cookie policy names every one of them. You can refuse them at any time. " * 3
    legal = "All rights reserved, " + "and no part of this page may be copied or stored in any form without leave, " * 5 + "says the owner."
    prose = " ".join(f"In year {i} the town had a market, and people came from far to see it." for i in range(9))
    mention = "She read the privacy policy aloud. Nobody listened. It was late. The shop closed."
    lines = [notice, legal, "All rights reserved.", "Read our cookie policy. Click here.", prose, mention, prose + " The baker never read a privacy policy. " + prose]
    df = spark.createDataFrame([("\n".join(lines),)], "text string")
    assert df.select(quality_rules.cleaned(F.col("text"))).first()[0] == "\n".join(lines[4:])


def test_agrees_with_labels_and_stays_in_the_jvm(spark, sf001):
    got = quality_rules.document_quality(spark, sf001)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = got.join(labels, "doc_id").where("n_words >= 50").select("kept", "quality").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in rows) > 0.97 * len(rows)


def test_a_very_long_text_gets_a_verdict(spark):
    lines = "".join(f"Line{i} says{i} something{i} new{i}.\n" for i in range(60))
    long = spark.range(1).select(F.concat(F.lit(lines), F.repeat(F.lit("x"), 25_000_000), F.lit("."), F.lit("\nHome | News")).alias("text"))
    row = quality_rules.measured(long).select("quality.n_words", "quality.word_chars", "quality.kept").first()
    assert tuple(row) == (244, 25_000_001 + len(lines.replace(" ", "").replace("\n", "")) + 9, True)
