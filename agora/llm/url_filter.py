"""Allow and block lists for URLs, by host suffix and path prefix.

A rule such as ``example.org/news/`` fits its host and all subdomains where the
path starts with its path; the longest fitting rule decides. Instead of testing
every URL against every rule, each URL is expanded into the few expressions that
could be rules: its last labels and first path characters, in just the sizes that
the rules have. Expressions and rules meet in an equi-join on a short prefix of
their SHA-256 digests; the full digest then confirms the match.

A null URL, or one without ``://``, has an empty host and path and fits no rule;
where no rule fits, the verdict is ``allow``. Of equally long rules the one with
the longer host wins, then ``block``. Repeated rows get the same verdict each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import tables

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: Bytes of the digest in the join key.
SHORT = 4


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def host_of(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return tables.ascii_lower(rest)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def digest(host: Column, path: Column) -> Column:
    """Of host and path together; the host holds no slash, so they cannot be confused."""
    return F.unhex(F.sha2(F.concat(host, path), 256))


def judge(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with one struct column ``judged``: host, path, rule (null if none fits) and verdict."""
    rules = rules.where("host != '' and path like '/%'").select(
        digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"), "verdict", F.concat("host", "path").alias("rule")).alias("rule"),
        F.size(F.split("host", r"\.", -1)).alias("labels"),
        F.length("path").alias("path_size"),
    )
    # Distinct sizes of rules, of which there are few however many rules there are.
    shapes = [tuple(r) for r in rules.select("labels", "path_size").distinct().collect()]
    rules = rules.groupBy("rule_digest").agg(F.max("rule").alias("rule")).withColumn("short", F.substring("rule_digest", 1, SHORT))
    pages = pages.select(F.struct("*").alias("page"), F.col(url_column).alias("url"))
    urls = pages.select("url").distinct().withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    labels = F.size(F.split("host", r"\.", -1))
    expressions = [F.when((labels >= n) & (F.length("path") >= size), digest(F.substring_index("host", ".", -n), F.substring("path", 1, size))) for n, size in shapes]
    expanded = urls.select("url", F.explode(F.array_compact(F.array(*expressions, F.lit(None).cast("binary")))).alias("digest"))
    expanded = expanded.withColumn("short", F.substring("digest", 1, SHORT))
    fitting = expanded.join(rules, "short").where("digest = rule_digest").groupBy("url").agg(F.max("rule").alias("rule"))
    # Joined on a hash as well, so that adaptive execution may split the rows of a very common URL.
    spread = F.xxhash64("url").alias("spread")
    found = pages.select("page", "url", spread).join(fitting.select("url", spread, "rule"), ["spread", "url"], "left")
    url = F.col("url")
    judged = F.struct(host_of(url).alias("host"), path_of(url).alias("path"), F.col("rule.rule").alias("rule"), F.coalesce("rule.verdict", F.lit("allow")).alias("verdict"))
    return found.select("page.*", judged.alias("judged"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that decided, and whether the page may be used."""
    pages = tables.read(spark, folder, "pages").select("page_id", "url")
    return judge(pages, rule_table(spark)).select("page_id", "judged.*")
