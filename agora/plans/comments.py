"""What buyers write about: the words of review comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import rounded_mean
from agora.sources.tables import Marketplace, analysis


@analysis
def review_word_scores(m: Marketplace) -> DataFrame:
    """Every word of scored review comments, with how many reviews use it and their mean score.

    Words are runs of letters and combining marks in lower case, of any script; accents make
    different words. A review counts once for a word however often it uses it, and repeated
    review rows count once."""
    comments = m.reviews.where("review_comment_message IS NOT NULL AND review_score IS NOT NULL")
    comments = comments.select("review_id", "order_id", "review_score", "review_comment_message").distinct()
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    used = comments.select("review_score", F.explode(words).alias("word")).groupBy("word")
    counted = used.agg(F.count(F.lit(1)).alias("review_count"), F.sum("review_score").alias("total"))
    return counted.select("word", "review_count", rounded_mean("total", "review_count").alias("avg_review_score"))


REVIEW_WORD_SCORES_SQL = r"""
WITH comment AS (
  SELECT DISTINCT review_id, order_id, review_score, lower(review_comment_message) AS message
  FROM order_reviews WHERE review_comment_message IS NOT NULL AND review_score IS NOT NULL
), used AS (SELECT review_score, UNNEST(list_distinct(regexp_extract_all(message, '[\p{L}\p{M}]+'))) AS word FROM comment)
SELECT word, COUNT(*) AS review_count,
       (((200 * SUM(review_score) + COUNT(*)) // (2 * COUNT(*)))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_review_score
FROM used GROUP BY word
"""
