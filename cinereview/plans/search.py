"""A stored word index over reviews, and searches answered from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinereview.functions.text import lower_tokens
from cinereview.operators.joins import remove_stopwords
from cinereview.operators.ranking import top_k_per_group

SEARCHES = ("wifi", "Buffet view", "check-in 24h")


def write_review_index(reviews: DataFrame, stopwords: DataFrame, root: str) -> None:
    """Write the index of all reviews to the new folder ``root``.

    ``texts`` has one text per review id, the least if there are several. ``postings`` has
    a row per word and review, with the word's occurrences there and the review's length in
    kept words. It is sorted by word, so that a search reads few of its row groups, and a
    word of most reviews still spreads over many files. ``totals`` has the number of reviews
    with any word, and of all words.
    """
    spark = reviews.sparkSession
    texts = reviews.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("review").alias("review"))
    texts.write.parquet(f"{root}/texts")
    words = spark.read.parquet(f"{root}/texts").select("id", F.explode(lower_tokens("review")).alias("word"))
    counts = remove_stopwords(words, stopwords).groupBy("id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    postings = counts.withColumn("length", F.sum("occurrences").over(Window.partitionBy("id")))
    postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{root}/postings")
    totals = spark.read.parquet(f"{root}/postings").agg(F.count_distinct("id").alias("reviews"), F.sum("occurrences").alias("words"))
    totals.write.parquet(f"{root}/totals")


def search_reviews(spark: SparkSession, root: str, searches: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """The ``k`` best reviews for each search, from the index at ``root``: search, rank, id, score, review.

    A review scores for each of the search's words that it holds (Okapi BM25): more for
    rare words, for repeats, and for short reviews. Ties go to the lower id. A search
    repeated in ``searches`` is answered once.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(lower_tokens("search"))).alias("word"))
    # Their number depends on the searches alone. As values, they reach the scan.
    words = [r.word for r in asked.select("word").distinct().collect()]
    postings = spark.read.parquet(f"{root}/postings").where(F.col("word").isin(words))
    total = spark.read.parquet(f"{root}/totals").first()
    mean_length = (total.words or 0) / max(total.reviews, 1)
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rare = F.log(1 + (total.reviews - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = F.broadcast(asked.join(holders, "word").select("search", "word", rare.alias("rare")))
    part = F.col("rare") * 2.2 * F.col("occurrences") / (F.col("occurrences") + 0.3 + 0.9 * F.col("length") / F.lit(mean_length))
    # Summed in the words' order, so that equal reviews have equal scores.
    parts = F.sort_array(F.collect_list(F.struct("word", part.alias("part"))))
    scored = postings.join(weighed, "word").groupBy("search", "id").agg(parts.alias("parts"))
    scored = scored.select("search", "id", F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["part"]).alias("score"))
    best = top_k_per_group(scored, "search", [F.desc("score"), F.asc("id")], k)
    texts = spark.read.parquet(f"{root}/texts")
    return texts.join(F.broadcast(best), "id").select("search", "rank", "id", "score", "review")


SEARCH_REVIEWS_SQL = r"""
WITH texts AS (SELECT id, min(review) AS review FROM reviews WHERE id IS NOT NULL GROUP BY id),
words AS (
    SELECT * FROM (SELECT id, unnest(regexp_extract_all(lower(review), '[^ ",()*]+')) AS word FROM texts)
    WHERE word NOT IN (SELECT stopword FROM stopwords WHERE stopword IS NOT NULL)
), lengths AS (SELECT id, count(*) AS l FROM words GROUP BY id),
totals AS (SELECT count(*) AS reviews, avg(l) AS m FROM lengths),
counts AS (SELECT id, word, count(*) AS f FROM words GROUP BY id, word),
holders AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
searches AS (SELECT unnest(['wifi', 'Buffet view', 'check-in 24h']) AS search),
asked AS (SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[^ ",()*]+')) AS word FROM searches),
scored AS (
    SELECT search, id, sum(ln(1 + (reviews - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / m) ORDER BY word) AS score
    FROM asked JOIN counts USING (word) JOIN holders USING (word) JOIN lengths USING (id), totals GROUP BY search, id
), ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, id) AS INTEGER) AS rank FROM scored)
SELECT search, rank, id, score, review FROM ranked JOIN texts USING (id) WHERE rank <= 10
"""
