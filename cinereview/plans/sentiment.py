"""The sentiment of reviews that nobody labelled, guessed from the words of labelled ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinereview.functions.text import lower_tokens
from cinereview.operators.joins import bounded_broadcast
from cinereview.operators.staging import staged
from cinereview.plans.reviews import REVIEW_TOKENS_SQL, review_tokens


def guess_missing_sentiment(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Every review id without any sentiment, with the likelier one and how far it leans (above 0: positive).

    A naive Bayes model with one added occurrence per word, learnt from the rows labelled
    'positive' or 'negative'. Unknown words say nothing, so a review without known words
    leans as the labels do. Without rows of both kinds there is nothing to learn from, and
    there are no rows. Of several texts of an id, the least counts.
    """
    labelled = reviews.where(F.col("id").isNotNull() & F.col("sentiment").isin("positive", "negative"))
    positive, negative = F.col("sentiment") == "positive", F.col("sentiment") == "negative"
    rows = labelled.agg(F.count_if(positive).alias("positive"), F.count_if(negative).alias("negative")).first()
    if not rows.positive or not rows.negative:
        return reviews.sparkSession.createDataFrame([], "id string, sentiment string, lean double")
    words = staged(review_tokens(labelled, stopwords).groupBy("word").agg(F.count_if(positive).alias("p"), F.count_if(negative).alias("n")))
    sums = words.agg(F.sum("p").alias("p"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).first()
    of_positive, of_negative = ((total or 0) + sums.words for total in (sums.p, sums.n))
    weight = F.log((F.col("p") + 1) / F.lit(of_positive)) - F.log((F.col("n") + 1) / F.lit(of_negative))

    unlabelled = reviews.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("review").alias("review"), F.count("sentiment").alias("labels"))
    used = unlabelled.where(F.col("labels") == 0).select("id", F.explode_outer(lower_tokens("review")).alias("word"))
    # Stop words have no weight, as nothing was learnt about them.
    weighed = used.groupBy("id", "word").count().join(bounded_broadcast(words.select("word", weight.alias("weight"))), "word", "left")
    lean = F.lit(math.log(rows.positive / rows.negative)) + F.sum(F.coalesce(F.col("count") * F.col("weight"), F.lit(0.0)))
    leaning = weighed.groupBy("id").agg(lean.alias("lean"))
    return leaning.select("id", F.when(F.col("lean") > 0, "positive").otherwise("negative").alias("sentiment"), "lean")


GUESS_MISSING_SENTIMENT_SQL = rf"""
WITH labelled AS (SELECT * FROM reviews WHERE id IS NOT NULL AND sentiment IN ('positive', 'negative')),
rows_of AS (SELECT count(*) FILTER (WHERE sentiment = 'positive') AS r, count(*) FILTER (WHERE sentiment = 'negative') AS s FROM labelled),
words AS (
    SELECT word, count(*) FILTER (WHERE sentiment = 'positive') AS p, count(*) FILTER (WHERE sentiment = 'negative') AS n
    FROM ({REVIEW_TOKENS_SQL}) WHERE id IS NOT NULL AND sentiment IN ('positive', 'negative') GROUP BY word
), sums AS (SELECT sum(p) AS all_p, sum(n) AS all_n, count(*) AS v FROM words),
texts AS (SELECT id, min(review) AS review FROM reviews WHERE id IS NOT NULL GROUP BY id HAVING count(sentiment) = 0),
used AS (SELECT id, unnest(regexp_extract_all(lower(review), '[^ ",()*]+')) AS word FROM texts),
found AS (
    SELECT id, sum(ln((p + 1) / (all_p + v)) - ln((n + 1) / (all_n + v))) AS lean FROM used JOIN words USING (word), sums GROUP BY id
), leaning AS (SELECT id, ln(r / s) + coalesce(lean, 0) AS lean FROM texts LEFT JOIN found USING (id), rows_of WHERE r > 0 AND s > 0)
SELECT id, CASE WHEN lean > 0 THEN 'positive' ELSE 'negative' END AS sentiment, lean FROM leaning
"""
