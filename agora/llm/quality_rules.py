"""Line-first cleaning: drop bad lines, then reject documents that lose too much.

Each line is judged by itself: it must end like a sentence, and must not be a
menu, a slogan in capitals, a row of symbols or a known piece of boilerplate.
Lines that fail go. A document is rejected when more than half its characters
went, when it is short, or when its text mostly repeats itself. All of it runs
as Spark expressions; rows never leave the JVM and nothing is shuffled.

Null and empty texts have no words and are rejected. Repeated rows are judged
alike, and only the text column is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import tables

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: How sentences and quotations end in the scripts we expect.
ENDINGS = ".!?…。！？؟।:;\"'”’»)]"
#: Phrases of page furniture, searched in lower-cased lines where words start.
BOILERPLATE = (
    r"(?<![a-z])(?:all rights reserved|terms (of|and) (use|service|conditions)|privacy policy|cookie (policy|settings)|uses? cookies"
    r"|enable javascript|lorem ipsum|sign up for our|subscribe to our|click here|back to top|skip to (main )?content)"
)
SENTENCE_END = r"(?<=[.!?…؟।])\s+|(?<=[。！？])(?!$)"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of a document's characters that must survive line cleaning.
MIN_KEPT_PERCENT = 50


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "")


def stripped(line: Column) -> Column:
    """The line without white space at its end; empty if it has no word."""
    return F.rtrim(line, F.lit(SPACE))


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words inside runs of ``size`` words that occur at least twice in the text.
    Runs are compared by a 64-bit hash; only texts that repeat one are looked at closely."""

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda pairs: F.filter(pairs, lambda p, j: F.coalesce(F.get(pairs, j - 1)["h"] == p["h"], F.lit(False)) | F.coalesce(F.get(pairs, j + 1)["h"] == p["h"], F.lit(False)))
        starts = F.array_sort(F.transform(bound(ordered, twice), lambda p: p["i"]))
        fresh = lambda at: total(F.transform(at, lambda p, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - p, F.lit(size))).cast("long")))
        return bound(starts, fresh)

    def count(w: Column) -> Column:
        run = lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size)))
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - size), run)
        return F.when(F.size(w) <= size, F.lit(0).cast("long")).otherwise(
            bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered(r)))
        )

    return bound(words, count)


def good_line(line: Column) -> Column:
    """Whether a line reads as running text. A line without words is good: it costs nothing.
    Cheap rules come first. A line is page furniture if over a third of its sentences hold such phrases."""
    unfinished = ~F.right(stripped(line), F.lit(1)).isin(*ENDINGS)
    shouted = (F.upper(line) == line) & (F.lower(line) != line) & line.rlike(r"\S\s+\S+\s+\S")
    symbols = F.regexp_count(line, F.lit(r"[#*$%&|<>•·»]")).cast("long") * 30 > F.length(line)
    sentences = F.split(F.rtrim(F.lower(line), F.lit(SPACE)), SENTENCE_END)
    mostly = bound(sentences, lambda s: 3 * F.size(F.filter(s, lambda x: x.rlike(BOILERPLATE))) > F.size(s))
    furniture = F.lower(line).rlike(BOILERPLATE) & mostly
    return (stripped(line) == "") | ~(unfinished | shouted | symbols | furniture)


def cleaned(text: Column) -> Column:
    """The text without its bad lines."""
    return F.array_join(F.filter(lines_of(text), good_line), "\n")


def quality_of(text_column: str) -> Column:
    """A struct of the counts, ``base_failed``, ``cleaned`` (text) and ``kept``."""
    text = tables.text_or_empty(text_column)
    with_word = F.filter(lines_of(text), lambda line: stripped(line) != "")
    counts = F.struct(
        bound(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), repeated_words(w).alias("repeated"))).alias("words"),
        F.length(text).cast("long").alias("size"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        bound(with_word, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        cleaned(text).alias("cleaned"),
    )

    def judged(c: Column) -> Column:
        n, repeated = c["words"]["n"], c["words"]["repeated"]
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
        return F.struct(
            n.alias("n_words"), c["words"]["chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"), c["n_dup_lines"].alias("n_dup_lines"),
            repeated.alias("n_repeat_words"), failed.alias("base_failed"), c["cleaned"].alias("cleaned"),
            (~failed & (100 * F.length(c["cleaned"]).cast("long") >= MIN_KEPT_PERCENT * c["size"])).alias("kept"),
        )

    return bound(counts, judged)


def measured(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds the struct of ``quality_of`` as column ``quality``."""
    return documents.withColumn("quality", quality_of(text_column))


def keep_good(documents: DataFrame) -> DataFrame:
    """The accepted documents with their bad lines removed; ``n_chars`` follows the text."""
    # Exploding the accepted verdict computes it once; a filter would compute it again.
    kept = F.explode(F.filter(F.array(quality_of("text")), lambda q: q["kept"])).alias("quality")
    judged = documents.select(F.struct("*").alias("row"), kept)
    changed = {"text": F.col("quality.cleaned"), "n_chars": F.length("quality.cleaned").cast(documents.schema["n_chars"].dataType)}
    return judged.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return measured(tables.read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", *(f"quality.{f}" for f in fields))
