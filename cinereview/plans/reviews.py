"""Review text and label analytics.

Reviews are annotation rows: one review appears once per (category, aspect,
sentiment) annotation. Word statistics count every annotation row's tokens
(so text annotated three times counts three times); review statistics count
distinct non-null review ids.

Plan shape: tokenising is a row-local ``explode`` of a JVM regex split, stop
words are removed by a broadcast anti join against the fixed stop-word list,
and every count is a partially aggregated ``groupBy``; no token ever leaves
its task before the map-side combine. Per-group top-k uses a window limit
that is applied before the shuffle.

Each ``*_SQL`` constant states the same result as DuckDB SQL over tables of
the same names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinereview.functions.labels import KNOWN_ASPECTS, KNOWN_CATEGORIES, KNOWN_SENTIMENTS
from cinereview.functions.text import lower_tokens
from cinereview.operators.aggregate import distinct_count, ratio
from cinereview.operators.joins import bounded_broadcast, remove_stopwords
from cinereview.operators.ranking import rows_with_max, top_k_per_group

LABELS = ("category", "aspect", "sentiment")

# DuckDB statement for the kept tokens, shared by the oracle statements.
_TOKENS = """
SELECT t.id, t.word, t.category, t.aspect, t.sentiment
FROM (SELECT id, unnest(regexp_extract_all(lower(review), '[^ ",()*]+')) AS word,
             category, aspect, sentiment
      FROM reviews) t
WHERE t.word NOT IN (SELECT stopword FROM stopwords WHERE stopword IS NOT NULL)
"""
_RAW_TOKENS = """
SELECT id, unnest(regexp_extract_all(lower(review), '[^ ",()*]+')) AS word, category, aspect, sentiment
FROM reviews
"""


# --------------------------------------------------------------------------- tokens


def raw_tokens(reviews: DataFrame) -> DataFrame:
    """Every token occurrence of every annotation row, before stop-word removal.

    Text is lower-cased and split on space, double quote, comma, parentheses
    and asterisk; null or empty text yields nothing.
    """
    return reviews.select(
        "id", F.explode(lower_tokens("review")).alias("word"), "category", "aspect", "sentiment"
    )


def review_tokens(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Kept token occurrences with their row's id and labels (a bag; repeats kept)."""
    return remove_stopwords(raw_tokens(reviews), stopwords)


REVIEW_TOKENS_SQL = _TOKENS


def labelled_word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per (category, sentiment, word): far fewer rows than tokens, for jobs that count words several times."""
    return tokens.groupBy("category", "sentiment", "word").agg(F.count("id").alias("freq"))


def word_counts(tokens: DataFrame, occurrences: str = "count(id)") -> DataFrame:
    """Occurrences per distinct word, counting only rows with a non-null id.

    For ``labelled_word_counts`` instead of tokens, ``occurrences`` is ``sum(freq)``.
    """
    return tokens.groupBy("word").agg(F.expr(occurrences).alias("freq"))


WORD_COUNTS_SQL = f"SELECT word, count(id) AS freq FROM ({_TOKENS}) GROUP BY word"


def frequent_words(tokens: DataFrame, threshold: int = 500, occurrences: str = "count(id)") -> DataFrame:
    """Words with more than ``threshold`` occurrences, most frequent first, then by word bytes."""
    return (
        word_counts(tokens, occurrences)
        .where(F.col("freq") > threshold)
        .orderBy(F.desc("freq"), F.asc("word"))
    )


def frequent_words_sql(threshold: int = 500) -> str:
    return (
        f"SELECT word, count(id) AS freq FROM ({_TOKENS}) GROUP BY word "
        f"HAVING count(id) > {int(threshold)} ORDER BY freq DESC, word ASC"
    )


FREQUENT_WORDS_SQL = frequent_words_sql()


def category_word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per (category, word); pairs seen only on null-id rows have 0."""
    return tokens.groupBy("category", "word").agg(F.count("id").alias("freq"))


CATEGORY_WORD_COUNTS_SQL = (
    f"SELECT category, word, count(id) AS freq FROM ({_TOKENS}) GROUP BY category, word"
)


def distinctive_category_words(category_words: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words per category whose share there exceeds their share elsewhere most clearly.

    ``category_words`` is ``category_word_counts``; null is a category too. The
    score is twice the log-likelihood ratio of the word being as frequent inside
    the category as outside, so a word common everywhere never appears. Ties go
    to the lowest word by bytes.
    """
    def number(name: str) -> Column:
        return F.col(name).cast("double")

    words = category_words.groupBy("word").agg(F.sum("freq").alias("everywhere"))
    sizes = category_words.groupBy(F.col("category").alias("of")).agg(F.sum("freq").alias("here"))
    everything = category_words.select(F.sum("freq")).scalar()
    counted = category_words.where("freq > 0").join(words, "word").join(sizes, F.col("category").eqNullSafe(F.col("of")))
    counted = counted.withColumn("there", everything - F.col("here")).withColumn("others", F.col("everywhere") - F.col("freq"))
    expected, expected_others = (number(n) * F.col("everywhere") / everything for n in ("here", "there"))
    score = 2 * (
        F.col("freq") * F.ln(F.col("freq") / expected)
        + F.when(F.col("others") > 0, F.col("others") * F.ln(F.col("others") / expected_others)).otherwise(0.0)
    )
    leaning = counted.where(number("freq") * F.col("there") > number("others") * F.col("here")).withColumn("score", score)
    return top_k_per_group(leaning, "category", [F.desc("score"), F.asc("word")], k).select("category", "rank", "word", "freq", "score")


DISTINCTIVE_CATEGORY_WORDS_SQL = f"""
WITH counts AS (
    SELECT category, word, freq AS a, sum(freq) OVER (PARTITION BY word) - freq AS b,
           sum(freq) OVER (PARTITION BY category) AS n, sum(freq) OVER () - sum(freq) OVER (PARTITION BY category) AS m
    FROM ({CATEGORY_WORD_COUNTS_SQL})
), scored AS (
    SELECT *, 2 * (a * ln(a / (n * (a + b) / (n + m))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (m * (a + b) / (n + m))) END) AS score
    FROM counts WHERE a > 0 AND a * m > b * n
)
SELECT category, CAST(rank AS INTEGER) AS rank, word, CAST(a AS BIGINT) AS freq, score
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS rank FROM scored) WHERE rank <= 5
"""


def word_review_frequency(tokens: DataFrame) -> DataFrame:
    """Per word: occurrences and the number of distinct reviews using it."""
    return tokens.groupBy("word").agg(
        F.count("id").alias("freq"), F.count_distinct("id").alias("num_reviews")
    )


WORD_REVIEW_FREQUENCY_SQL = (
    f"SELECT word, count(id) AS freq, count(DISTINCT id) AS num_reviews FROM ({_TOKENS}) GROUP BY word"
)


def category_vocabulary_size(tokens: DataFrame) -> DataFrame:
    """Per category: distinct kept words and kept occurrences, on rows with a non-null id."""
    return tokens.groupBy("category").agg(
        F.count_distinct(F.when(F.col("id").isNotNull(), F.col("word"))).alias("distinct_words"),
        F.count("id").alias("occurrences"),
    )


CATEGORY_VOCABULARY_SIZE_SQL = f"""
SELECT category, count(DISTINCT CASE WHEN id IS NOT NULL THEN word END) AS distinct_words,
       count(id) AS occurrences
FROM ({_TOKENS}) GROUP BY category
"""


def polar_words(tokens: DataFrame, min_total: int = 50) -> DataFrame:
    """Words leaning positive or negative: lean = (pos - neg) / (pos + neg), pos + neg >= min_total."""
    s = F.col("sentiment")
    counted = (
        tokens.where(F.col("id").isNotNull() & s.isin("positive", "negative"))
        .groupBy("word")
        .agg(
            F.count(F.when(s == "positive", F.lit(1))).alias("pos"),
            F.count(F.when(s == "negative", F.lit(1))).alias("neg"),
        )
        .where(F.col("pos") + F.col("neg") >= min_total)
    )
    return counted.select(
        "word", "pos", "neg", ratio(F.col("pos") - F.col("neg"), F.col("pos") + F.col("neg")).alias("lean")
    )


def polar_words_sql(min_total: int = 50) -> str:
    return f"""
SELECT word, pos, neg, (pos - neg) / (pos + neg) AS lean
FROM (SELECT word, count(CASE WHEN sentiment = 'positive' THEN 1 END) AS pos,
             count(CASE WHEN sentiment = 'negative' THEN 1 END) AS neg
      FROM ({_TOKENS}) WHERE id IS NOT NULL GROUP BY word)
WHERE pos + neg >= {int(min_total)}
"""


POLAR_WORDS_SQL = polar_words_sql()


# --------------------------------------------------------------------------- top words


def top_words(
    tokens: DataFrame, by: list[str], k: int = 5, sentiment: str | None = None, occurrences: str = "count(id)"
) -> DataFrame:
    """The ``k`` most frequent words per group (ties by ascending word bytes), rank 1..k.

    ``sentiment`` keeps only rows with exactly that label first. Nulls in the
    group columns form their own groups. ``occurrences`` is as in ``word_counts``.
    """
    if sentiment is not None:
        tokens = tokens.where(F.col("sentiment") == sentiment)
    counts = tokens.groupBy(*by, "word").agg(F.expr(occurrences).alias("freq"))
    ranked = top_k_per_group(counts, by, [F.desc("freq"), F.asc("word")], k)
    return ranked.select(*by, "word", "freq", F.col("rank").cast("int").alias("rank"))


def top_words_sql(by: list[str], k: int = 5, sentiment: str | None = None) -> str:
    keys = ", ".join(by)
    where = f"WHERE sentiment = '{sentiment}'" if sentiment is not None else ""
    return f"""
SELECT {keys}, word, freq, CAST(rank AS INTEGER) AS rank
FROM (SELECT {keys}, word, freq,
             row_number() OVER (PARTITION BY {keys} ORDER BY freq DESC, word ASC) AS rank
      FROM (SELECT {keys}, word, count(id) AS freq FROM ({_TOKENS}) {where} GROUP BY {keys}, word))
WHERE rank <= {int(k)}
"""


def top_positive_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent words per category among rows labelled exactly 'positive'."""
    return top_words(tokens, ["category"], k, sentiment="positive")


def top_negative_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent words per category among rows labelled exactly 'negative'."""
    return top_words(tokens, ["category"], k, sentiment="negative")


def top_related_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent words per category over all rows, whatever the sentiment."""
    return top_words(tokens, ["category"], k)


def top_words_per_aspect(tokens: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent words per aspect over all rows."""
    return top_words(tokens, ["aspect"], k)


def top_words_per_category_sentiment(tokens: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent words per (category, sentiment), neutral and unlabelled rows included."""
    return top_words(tokens, ["category", "sentiment"], k)


TOP_POSITIVE_WORDS_SQL = top_words_sql(["category"], sentiment="positive")
TOP_NEGATIVE_WORDS_SQL = top_words_sql(["category"], sentiment="negative")
TOP_RELATED_WORDS_SQL = top_words_sql(["category"])
TOP_WORDS_PER_ASPECT_SQL = top_words_sql(["aspect"])
TOP_WORDS_PER_CATEGORY_SENTIMENT_SQL = top_words_sql(["category", "sentiment"])


# --------------------------------------------------------------------------- label counts


def reviews_per_label(reviews: DataFrame, label: str) -> DataFrame:
    """Distinct non-null review ids per value of ``label``, most first, then by label (null last)."""
    return distinct_count(reviews, label).orderBy(F.desc("num_reviews"), F.asc_nulls_last(label))


def reviews_per_category(reviews: DataFrame) -> DataFrame:
    """Distinct reviews annotated with each category (null its own group)."""
    return reviews_per_label(reviews, "category")


def reviews_per_aspect(reviews: DataFrame) -> DataFrame:
    """Distinct reviews annotated with each aspect (null its own group)."""
    return reviews_per_label(reviews, "aspect")


def _reviews_per_label_sql(label: str) -> str:
    return (
        f"SELECT {label}, count(DISTINCT id) AS num_reviews FROM reviews GROUP BY {label} "
        f"ORDER BY num_reviews DESC, {label} ASC NULLS LAST"
    )


REVIEWS_PER_CATEGORY_SQL = _reviews_per_label_sql("category")
REVIEWS_PER_ASPECT_SQL = _reviews_per_label_sql("aspect")


def aspect_with_most(reviews: DataFrame, sentiment: str, count_name: str) -> DataFrame:
    """Every aspect tied for the most distinct reviews labelled exactly ``sentiment``."""
    counts = distinct_count(reviews.where(F.col("sentiment") == sentiment), "aspect", alias=count_name)
    return rows_with_max(counts, count_name)


def most_negative_aspect(reviews: DataFrame) -> DataFrame:
    """Aspect(s) with the most distinct negative reviews, all ties kept."""
    return aspect_with_most(reviews, "negative", "negative_count")


def most_positive_aspect(reviews: DataFrame) -> DataFrame:
    """Aspect(s) with the most distinct positive reviews, all ties kept."""
    return aspect_with_most(reviews, "positive", "positive_count")


def _aspect_with_most_sql(sentiment: str, count_name: str) -> str:
    return f"""
WITH c AS (SELECT aspect, count(DISTINCT id) AS {count_name} FROM reviews
           WHERE sentiment = '{sentiment}' GROUP BY aspect)
SELECT aspect, {count_name} FROM c WHERE {count_name} = (SELECT max({count_name}) FROM c)
"""


MOST_NEGATIVE_ASPECT_SQL = _aspect_with_most_sql("negative", "negative_count")
MOST_POSITIVE_ASPECT_SQL = _aspect_with_most_sql("positive", "positive_count")


def aspect_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per (aspect, sentiment) pair present."""
    return distinct_count(reviews, ["aspect", "sentiment"])


ASPECT_SENTIMENT_COUNTS_SQL = (
    "SELECT aspect, sentiment, count(DISTINCT id) AS num_reviews FROM reviews GROUP BY aspect, sentiment"
)


def category_aspect_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per (category, aspect) pair present."""
    return distinct_count(reviews, ["category", "aspect"])


CATEGORY_ASPECT_COUNTS_SQL = (
    "SELECT category, aspect, count(DISTINCT id) AS num_reviews FROM reviews GROUP BY category, aspect"
)


def sentiment_share_per_aspect(reviews: DataFrame) -> DataFrame:
    """Per aspect: distinct reviews, distinct positive and negative ones, and their shares.

    Rows are first reduced to one per (aspect, id) with flags for the two
    labels, then counted per aspect: two plain aggregations instead of three
    distinct counts, which Spark would plan by tripling every row.
    """
    s = F.col("sentiment")
    per_review = reviews.groupBy("aspect", "id").agg(
        F.max(s == "positive").alias("_pos"), F.max(s == "negative").alias("_neg")
    )
    has_id = F.col("id").isNotNull()
    counts = per_review.groupBy("aspect").agg(
        F.count("id").alias("total"),
        F.count(F.when(has_id & F.col("_pos"), F.lit(1))).alias("positive"),
        F.count(F.when(has_id & F.col("_neg"), F.lit(1))).alias("negative"),
    )
    return counts.select(
        "aspect", "total", "positive", "negative",
        ratio("positive", "total").alias("positive_share"),
        ratio("negative", "total").alias("negative_share"),
    )


SENTIMENT_SHARE_PER_ASPECT_SQL = """
SELECT aspect, total, positive, negative,
       CASE WHEN total > 0 THEN positive / total END AS positive_share,
       CASE WHEN total > 0 THEN negative / total END AS negative_share
FROM (SELECT aspect, count(DISTINCT id) AS total,
             count(DISTINCT CASE WHEN sentiment = 'positive' THEN id END) AS positive,
             count(DISTINCT CASE WHEN sentiment = 'negative' THEN id END) AS negative
      FROM reviews GROUP BY aspect)
"""


# --------------------------------------------------------------------------- per review


def review_token_counts(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per distinct non-null id: tokens of its text before and after stop-word removal.

    An id carrying several texts uses the least in byte order (null last).
    Tokens are flagged with a broadcast left join to the distinct stop-word
    list, so both counts come from one grouped pass over the same partitioning.
    """
    texts = reviews.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("review").alias("review"))
    tokens = texts.select("id", F.explode_outer(lower_tokens("review")).alias("word"))
    stops = bounded_broadcast(
        stopwords.where(F.col("stopword").isNotNull()).select("stopword").distinct()
    ).withColumn("_stop", F.lit(True))
    flagged = tokens.join(stops, tokens["word"] == stops["stopword"], "left")
    return flagged.groupBy("id").agg(
        F.count("word").alias("raw_tokens"),
        F.count(F.when(F.col("_stop").isNull(), F.col("word"))).alias("kept_tokens"),
    )


REVIEW_TOKEN_COUNTS_SQL = """
WITH t AS (SELECT id, min(review) AS review FROM reviews WHERE id IS NOT NULL GROUP BY id),
w AS (SELECT id, unnest(regexp_extract_all(lower(review), '[^ ",()*]+')) AS word FROM t)
SELECT t.id, coalesce(c.raw_tokens, 0) AS raw_tokens, coalesce(c.kept_tokens, 0) AS kept_tokens
FROM t LEFT JOIN (
  SELECT id, count(*) AS raw_tokens,
         count(CASE WHEN word NOT IN (SELECT stopword FROM stopwords WHERE stopword IS NOT NULL)
               THEN 1 END) AS kept_tokens
  FROM w GROUP BY id) c ON t.id = c.id
"""


def annotations_per_review(reviews: DataFrame) -> DataFrame:
    """Per distinct non-null id: annotation rows, distinct (category, aspect) pairs, distinct texts.

    Texts are told apart by their SHA-256, so no text is shuffled.
    """
    return (
        reviews.where(F.col("id").isNotNull())
        .groupBy("id", "category", "aspect", F.sha2("review", 256).alias("text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("id")
        .agg(
            F.sum("rows").alias("annotations"),
            F.count_distinct(F.struct("category", "aspect")).alias("label_pairs"),
            F.count_distinct("text").alias("texts"),
        )
    )


ANNOTATIONS_PER_REVIEW_SQL = """
SELECT id, count(*) AS annotations,
       count(DISTINCT (coalesce(category, chr(0)) || chr(1) || coalesce(aspect, chr(0)))) AS label_pairs,
       count(DISTINCT review) AS texts
FROM reviews WHERE id IS NOT NULL GROUP BY id
"""


def conflicting_review_labels(reviews: DataFrame) -> DataFrame:
    """(id, aspect) pairs labelled both exactly 'positive' and exactly 'negative'."""
    s = F.col("sentiment")
    return (
        reviews.where(F.col("id").isNotNull())
        .groupBy("id", "aspect")
        .agg(
            F.count(F.lit(1)).alias("annotations"),
            F.max(s == "positive").alias("_pos"),
            F.max(s == "negative").alias("_neg"),
        )
        .where(F.col("_pos") & F.col("_neg"))
        .select("id", "aspect", "annotations")
    )


CONFLICTING_REVIEW_LABELS_SQL = """
SELECT id, aspect, count(*) AS annotations FROM reviews WHERE id IS NOT NULL
GROUP BY id, aspect
HAVING bool_or(sentiment = 'positive') AND bool_or(sentiment = 'negative')
"""


# --------------------------------------------------------------------------- validation


def review_label_values(reviews: DataFrame) -> DataFrame:
    """Every value of the three label fields with its row count and whether it is a known label."""
    long = reviews.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in LABELS])
        ).alias("fv")
    ).select("fv.field", "fv.value")
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    known = (
        F.when(F.col("field") == "category", F.col("value").isin(*KNOWN_CATEGORIES))
        .when(F.col("field") == "aspect", F.col("value").isin(*KNOWN_ASPECTS))
        .when(F.col("field") == "sentiment", F.col("value").isin(*KNOWN_SENTIMENTS))
    )
    return counts.select("field", "value", "rows", F.coalesce(known, F.lit(False)).alias("known"))


def _in_list(values: tuple[str, ...]) -> str:
    return ", ".join("'" + v + "'" for v in values)


REVIEW_LABEL_VALUES_SQL = f"""
SELECT field, value, count(*) AS rows,
       coalesce(CASE field WHEN 'category' THEN value IN ({_in_list(KNOWN_CATEGORIES)})
                           WHEN 'aspect' THEN value IN ({_in_list(KNOWN_ASPECTS)})
                           ELSE value IN ({_in_list(KNOWN_SENTIMENTS)}) END, false) AS known
FROM (SELECT 'category' AS field, category AS value FROM reviews
      UNION ALL SELECT 'aspect', aspect FROM reviews
      UNION ALL SELECT 'sentiment', sentiment FROM reviews)
GROUP BY field, value
"""


def duplicate_annotations(reviews: DataFrame) -> DataFrame:
    """Annotation rows occurring at least twice with all five fields equal (nulls equal).

    Texts are told apart by their SHA-256, so no text is shuffled.
    """
    labels = ["id", "category", "aspect", "sentiment"]
    return (
        reviews.groupBy(*labels, F.length("review").alias("review_chars"), F.sha2("review", 256).alias("text"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*labels, "review_chars", "copies")
    )


DUPLICATE_ANNOTATIONS_SQL = """
SELECT id, category, aspect, sentiment, CAST(length(review) AS INTEGER) AS review_chars, count(*) AS copies
FROM reviews GROUP BY id, review, category, aspect, sentiment HAVING count(*) >= 2
"""


def stopword_hit_counts(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per distinct stop-word value: token occurrences (all rows, null ids included) equal to it."""
    distinct_sw = stopwords.where(F.col("stopword").isNotNull()).select("stopword").distinct()
    small = bounded_broadcast(distinct_sw)
    toks = raw_tokens(reviews)
    hits = toks.join(small, toks["word"] == small["stopword"], "inner").groupBy("stopword").agg(
        F.count(F.lit(1)).alias("removed")
    )
    return distinct_sw.join(hits, on="stopword", how="left").select(
        "stopword", F.coalesce(F.col("removed"), F.lit(0).cast("bigint")).alias("removed")
    )


STOPWORD_HIT_COUNTS_SQL = f"""
SELECT s.stopword, count(t.word) AS removed
FROM (SELECT DISTINCT stopword FROM stopwords WHERE stopword IS NOT NULL) s
LEFT JOIN ({_RAW_TOKENS}) t ON t.word = s.stopword
GROUP BY s.stopword
"""


def stopword_removal_share(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per category: tokens before removal, tokens removed and the removed share."""
    small = bounded_broadcast(
        stopwords.where(F.col("stopword").isNotNull()).select("stopword").distinct()
    ).withColumn("_stop", F.lit(True))
    toks = reviews.select("category", F.explode_outer(lower_tokens("review")).alias("word"))
    flagged = toks.join(small, toks["word"] == small["stopword"], "left")
    counts = flagged.groupBy("category").agg(
        F.count("word").alias("raw"), F.count("_stop").alias("removed")
    )
    return counts.select("category", "raw", "removed", ratio("removed", "raw").alias("share"))


STOPWORD_REMOVAL_SHARE_SQL = """
WITH t AS (SELECT category, unnest(regexp_extract_all(lower(review), '[^ ",()*]+')) AS word FROM reviews),
c AS (SELECT category, count(*) AS raw,
             count(CASE WHEN word IN (SELECT stopword FROM stopwords WHERE stopword IS NOT NULL)
                   THEN 1 END) AS removed
      FROM t GROUP BY category),
cats AS (SELECT DISTINCT category FROM reviews)
SELECT cats.category, coalesce(c.raw, 0) AS raw, coalesce(c.removed, 0) AS removed,
       CASE WHEN coalesce(c.raw, 0) > 0 THEN c.removed / c.raw END AS share
FROM cats LEFT JOIN c ON cats.category IS NOT DISTINCT FROM c.category
"""


def aspect_polar_words(tokens: DataFrame, min_total: int = 20) -> DataFrame:
    """Per aspect (null its own group), words leaning positive or negative.

    pos and neg count a word's occurrences on rows with a non-null id labelled
    exactly 'positive' or 'negative' within the aspect; words with
    pos + neg >= ``min_total`` are kept with lean = (pos - neg) / (pos + neg).
    """
    s = F.col("sentiment")
    counted = (
        tokens.where(F.col("id").isNotNull() & s.isin("positive", "negative"))
        .groupBy("aspect", "word")
        .agg(
            F.count(F.when(s == "positive", F.lit(1))).alias("pos"),
            F.count(F.when(s == "negative", F.lit(1))).alias("neg"),
        )
        .where(F.col("pos") + F.col("neg") >= min_total)
    )
    return counted.select(
        "aspect", "word", "pos", "neg",
        ratio(F.col("pos") - F.col("neg"), F.col("pos") + F.col("neg")).alias("lean"),
    )


def aspect_polar_words_sql(min_total: int = 20) -> str:
    return f"""
SELECT aspect, word, pos, neg, (pos - neg) / (pos + neg) AS lean
FROM (SELECT aspect, word, count(CASE WHEN sentiment = 'positive' THEN 1 END) AS pos,
             count(CASE WHEN sentiment = 'negative' THEN 1 END) AS neg
      FROM ({_TOKENS}) WHERE id IS NOT NULL GROUP BY aspect, word)
WHERE pos + neg >= {int(min_total)}
"""


ASPECT_POLAR_WORDS_SQL = aspect_polar_words_sql()
