"""Mix sources to target weights, to the exact word.

Every source gets a share of all words by its weight, but at most a few times
what it has. A document's hash gives it a random but repeatable place within its
source. Prefix sums of word counts along that order, computed over hash ranges
in parallel, tell which documents the source's last, partial epoch still takes;
the document at the cut is taken in part, so each source meets its budget exactly.

Null texts have no words, and nothing is taken of them; a null source is a
source of its own. Repeated rows are counted and taken one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm import tables

#: Documents per hash range, on average; one task orders a range.
RANGE_ROWS = 10_000
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def words_in(text: Column | str) -> Column:
    """Words of the text, counted without building them: starts of runs of other characters than ASCII white space."""
    spaced = F.translate(tables.text_or_empty(text), "\t\n\x0b\x0c\r", "     ")
    return F.regexp_count(spaced, F.lit("[^ ]+")).cast("long")


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``, ...).

    Weights are dealt to the sources in turn, by name with null last. Sources whose
    share exceeds ``max_epochs`` times their size stop there, and the others share the
    excess by weight. Filling sources in order of size per weight settles this in one pass.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = max_epochs * F.col("source_size").cast("double")
    rows = sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("all_size", F.sum("source_size").over(everything))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.col("all_size") - full_before) / open_weight)
    # The first source that its share does not fill sets the level for all after it. Theirs would be lower.
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    share = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return rows.withColumn("target", share).drop("weight", "limit", "all_size", "level")


def sized(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words. Rows without an id also have ``spread``, a hash of their text,
    which tells them apart and keeps them from falling into one range."""
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("spread")
    return documents.select("doc_id", "source", words_in("text").alias("size"), spread)


def taken(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """Per row as :func:`sized` gives it (``spread`` may be left out): its ``source_size``, ``target`` and ``taken`` words."""
    spread = (F.col("spread") if "spread" in documents.columns else F.lit(None).cast("long")).alias("spread")
    rows = documents.select("doc_id", "source", "size", spread).withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "spread")).checkpoint()
    counted = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / RANGE_ROWS).alias("ranges"))
    plan = targets(counted, weights, max_epochs)
    # Equal steps of the hash's 2^64 values, in their order.
    part = F.floor((F.shiftrightunsigned("key", 33) * F.col("ranges")) / F.lit(float(1 << 31)))
    key = F.col("key").bitwiseXOR(F.lit(-(1 << 63)))
    placed = rows.alias("a").join(plan.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).select("a.*", "source_size", "target", part.alias("part")).withColumn("key", key)
    sums = placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.select(F.col("source").alias("s"), F.col("part").alias("p"), before.alias("earlier"))
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "spread", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("before", F.sum("size").over(within) - F.col("size"))
    summed = summed.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("earlier") - F.col("before")
    total = epochs * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    return summed.select("doc_id", "source", "size", "source_size", "target", total.cast("long").alias("taken"), "spread")


def first_words(text: Column, n: Column) -> Column:
    """The text up to its n-th word and the white space after it, as it stands."""
    pieces = F.split(text, r"(?<=[ \t\n\x0B\f\r])(?=[^ \t\n\x0B\f\r])")
    leading = F.when(text.rlike(r"^[ \t\n\x0B\f\r]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), (n + leading).cast("int")), "")


def mixed(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: documents repeated as often as they are taken whole, and the first
    words of those taken in part. The columns stay; ``n_chars`` follows the text. Rows
    that repeat an id are taken alike, each as often as the most taken of them."""
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    rows = documents.select(F.struct("*").alias("row"), spread.alias("spread"))
    found = taken(sized(documents), weights, max_epochs).where("taken > 0")
    found = found.groupBy("doc_id", "source", F.col("spread").alias("text_hash")).agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))).alias("copy")
    same = [F.col("row.doc_id").eqNullSafe(found["doc_id"]), F.col("row.source").eqNullSafe(found["source"]), F.col("spread").eqNullSafe(F.col("text_hash"))]
    rows = rows.join(found, same).select("row", "size", "taken", copies)
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    rows = rows.withColumn("text", F.when(left < F.col("size"), first_words(F.col("row.text"), left)).otherwise(F.col("row.text")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(documents.schema["n_chars"].dataType)}
    return rows.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return taken(sized(tables.read(spark, folder, "documents"))).drop("spread")
