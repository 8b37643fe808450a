"""Quality and toxicity of documents, learnt from heuristics that are often wrong.

Several labellers vote on each document or abstain. Expectation-maximisation
over the counts of vote patterns estimates how reliable each is; the resulting
posteriors are the labels that a linear scorer over hashed tokens learns from.
The scorer then judges every document by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.llm.components import put_back, set_apart, staged
from cinereview.llm.words import runs, span_hashes, token_values, words_of

#: Documents the scorers are trained on, at most; they are drawn by a hash of their id.
TRAINING_DOCUMENTS = 8_000
#: Share of them kept for documents without a given label, so that estimated labels count however many are given.
ESTIMATED_SHARE = 0.5
FEATURE_BITS = 18
#: Words that start alike share a feature, which carries over to forms the training documents lack.
PREFIX_BYTES = (4, 6)
#: A feature that occurs this often in a text counts as another feature too.
OFTEN = 3
#: Features whose chi-squared statistic against the labels is lower are left out: chance alone reaches 20 once in 100,000.
LEAST_LINK = 20
#: Weights in training of a document with a given label, one with heuristic votes, and one on which all labellers abstain.
GIVEN_WEIGHT, VOTED_WEIGHT, SILENT_WEIGHT = 1, 0.2, 0.05
#: Documents less likely than this to be good, or more likely to be toxic, are rejected.
THRESHOLD = 0.5

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = """the of and to in is that it for with was on are be this by as at from or
le la les de des du et en un une que qui est dans pour par sur au il
der die das und zu den mit von ist nicht auch für ein eine im dem sich auf
el los las del y que una se por con para su al lo como""".split()
#: Words that insult people.
INSULTS = """idiot idiots moron morons stupid dumb dumbass fool loser losers scum trash garbage pathetic disgusting worthless
clown clowns jerk creep filth vermin retard bastard bitch asshole shit fuck fucking imbecile cretin pig ugly""".split()

QUALITY_LABELLERS = ("signs", "capitals", "shouting", "function_words", "sentences", "word_length", "repeats", "variety", "given")
TOXICITY_LABELLERS = ("any_insult", "insult_share", "several_insults", "given")
ABSTAIN, NO, YES = 0, 1, 2

#: Character classes: 0 white space, 1 letters (with all non-ASCII characters), 2 digits, 3 signs.
_CLASS = np.full(256, 3, dtype=np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CLASS[48:58] = 2


@dataclass
class Tokens:
    """Tokens of a run of texts: runs of letters, digits or signs."""

    text: np.ndarray
    hashes: np.ndarray
    kind: np.ndarray
    length: np.ndarray
    capital: np.ndarray
    beginnings: list[np.ndarray]  # hashes of the first bytes, for each of PREFIX_BYTES
    repeated: np.ndarray  # equal to one of the two tokens before it
    count: int

    def share(self, which: np.ndarray, of: np.ndarray) -> np.ndarray:
        """For each text, the share of the tokens `of` that are `which` too; 0 without any."""
        return self.per_text(which & of) / np.maximum(self.per_text(of), 1)

    def distinct(self, which: np.ndarray) -> np.ndarray:
        """How many different ones of the tokens `which` each text has."""
        pairs = np.unique(self.text[which].astype(np.uint64) << np.uint64(32) | self.hashes[which] & np.uint64(0xFFFFFFFF))
        return np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=self.count)

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights, minlength=self.count)


def tokens_of(texts: pa.Array) -> Tokens:
    """Tokens of the texts, A-Z hashed like a-z."""
    words = words_of(texts, lower=True)
    kinds = _CLASS[words.data]
    change = np.ones(len(kinds), dtype=bool)
    change[1:] = kinds[1:] != kinds[:-1]
    change[words.starts] = True
    starts = np.flatnonzero(change & (kinds > 0))
    word = np.searchsorted(words.starts, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(kinds)), words.ends[word])
    upper = (words.data >= 65) & (words.data < 91)
    lower = (words.data >= 97) & (words.data < 123)
    no_lower = np.concatenate([[0], np.cumsum(lower)])
    capital = upper[starts] & (ends - starts > 1) & (no_lower[ends] == no_lower[starts])
    text = np.searchsorted(words.first, word, side="right") - 1
    values = token_values(words.data, True)
    hashes = span_hashes(values, starts, ends)
    repeated = np.zeros(len(starts), dtype=bool)
    for back in (1, 2):
        repeated[back:] |= (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
    beginnings = [span_hashes(values, starts, np.minimum(ends, starts + n)) for n in PREFIX_BYTES]
    return Tokens(text, hashes, kinds[starts], ends - starts, capital, beginnings, repeated & (kinds[starts] == 1), len(texts))


def _hashes(words: list[str]) -> np.ndarray:
    return tokens_of(pa.array(words)).hashes


def votes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Votes of the heuristic labellers on quality and on toxicity, a row for each text."""
    t = tokens_of(texts)
    letters, signs = t.kind == 1, t.kind == 3
    words = t.per_text(letters)

    def vote(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
        return np.where(no, NO, np.where(yes, YES, ABSTAIN))

    sign_share = t.per_text(signs & (t.length > 1) | signs & (t.hashes == _PIPE)) / np.maximum(words, 1)
    capital = t.share(t.capital, letters)
    function = t.share(np.isin(t.hashes, _FUNCTION), letters)
    stops = t.per_text(np.isin(t.hashes, _STOPS)) / np.maximum(words, 1)
    length = t.per_text(letters * t.length) / np.maximum(words, 1)
    repeats = t.share(t.repeated, letters)
    variety = t.distinct(letters) / np.maximum(words, 1)
    # Five words in capitals in a row.
    capitals = np.concatenate([[0], np.cumsum(t.capital[letters])])
    shouts = np.bincount(t.text[letters][4:][capitals[5:] - capitals[:-5] == 5], minlength=t.count)
    few = words < 5
    quality = [
        vote(sign_share > 0.2, sign_share < 0.05), vote(capital > 0.3, (capital < 0.1) & ~few), vote(shouts > 0, capital < 0.05), vote((function < 0.05) & ~few, function > 0.15),
        vote((stops < 0.01) & (words > 40), (stops > 0.03) & (stops < 0.5)), vote((length > 9) | (words == 0), (length > 3) & (length < 8)),
        vote(repeats > 0.3, (repeats < 0.05) & ~few), vote((words > 40) & (variety < 0.2 / np.log10(words + 10)), (words > 40) & (variety > 0.5 / np.log10(words + 10))),
    ]
    insulting = np.isin(t.hashes, _INSULTS)
    insults = t.per_text(insulting)
    different = t.distinct(insulting)
    # The list covers one language and not all of it: a text without its words may still insult.
    toxicity = [vote(words == 0, found) for found in (insults > 0, insults > 0.004 * words, different > 1)]
    return np.stack(quality, axis=1), np.stack(toxicity, axis=1)


_PIPE = _hashes(["|"])[0]
_STOPS = _hashes([".", ",", ";", ":", "?"])
_FUNCTION, _INSULTS = _hashes(FUNCTION_WORDS), _hashes(INSULTS)


def posteriors(patterns: np.ndarray, counts: np.ndarray, alarm: int = NO, rounds: int = 50) -> np.ndarray:
    """Probability of YES for each vote pattern, by expectation-maximisation over how often each occurs.

    Labellers are taken to err independently; each has its own chance of every
    vote, abstention included, for either truth. Most labellers look out for one
    fault each, so the start doubts whatever has an `alarm` vote, more with each.
    The last labeller gives known labels: where it votes, its vote stands.
    """
    known = patterns[:, -1] != ABSTAIN
    sound = 0.99 * 0.1 ** (patterns == alarm).sum(axis=1)
    yes = sound if alarm == NO else 1 - sound
    for _ in range(rounds):
        logs = []
        for belief in (1 - yes, yes):
            weight = counts * belief
            log = np.full(len(patterns), np.log(weight.sum() + 1))
            for votes_of_one in patterns.T:
                chance = np.bincount(votes_of_one, weight, minlength=3) + 1
                log += np.log(chance / chance.sum())[votes_of_one]
            logs.append(log)
        yes = np.where(known, patterns[:, -1] == YES, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50))))
    return yes


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every different feature of each text, or only of the `wanted` ones.

    Features are hashed tokens, word beginnings, whether there are words in
    capitals, and in which tenth the share of repeated words lies. The upper half
    of the feature numbers stands for the same features occurring OFTEN.
    """
    t = tokens_of(texts)
    size = 1 << FEATURE_BITS
    tenth = (t.share(t.repeated, t.kind == 1) * 10).astype(np.uint64)
    with_tokens = np.unique(t.text)
    parts = [(t.text, t.hashes), (t.text[t.capital], np.full(t.capital.sum(), 7, np.uint64)), (with_tokens, 16 + tenth[with_tokens])]
    for n, beginning in zip(PREFIX_BYTES, t.beginnings):
        longer = (t.kind == 1) & (t.length > n)
        parts.append((t.text[longer], beginning[longer] + np.uint64(n)))
    text, feature = (np.concatenate(column) for column in zip(*[(a.astype(np.int64), (b & np.uint64(size - 1)).astype(np.int64)) for a, b in parts]))
    if wanted is not None:
        either = (wanted[:size] | wanted[size:])[feature]
        text, feature = text[either], feature[either]
    both, count = np.unique(text * (2 * size) + feature, return_counts=True)
    both = np.sort(np.concatenate([both, both[count >= OFTEN] + size]))
    return both // (2 * size), both % (2 * size)


def linked_features(text: np.ndarray, feature: np.ndarray, labels: np.ndarray, trust: np.ndarray) -> np.ndarray:
    """Whether each feature goes with the labels more than chance explains, and is in five texts at least.

    Long texts have thousands of features; with all of them a scorer would learn its training texts by heart.
    """
    size, total = 2 << FEATURE_BITS, max(trust.sum(), 1e-9)
    mean = (trust * labels).sum() / total
    count = np.bincount(feature, trust[text], minlength=size)
    excess = np.bincount(feature, (trust * (labels - mean))[text], minlength=size)
    spread = np.maximum(count * (1 - count / total) * (trust * (labels - mean) ** 2).sum() / total, 1e-9)
    common = np.bincount(feature, minlength=size) >= min(5, max(1, len(labels) // 20))
    return common & (excess**2 / spread >= min(LEAST_LINK, total / 4))


def train(
    text: np.ndarray, feature: np.ndarray, labels: np.ndarray, trust: np.ndarray | None = None, steps: int = 80, rate: float = 0.1, decay: float = 1e-4
) -> np.ndarray:
    """Weights of a logistic scorer over present features, the last one its constant.

    Labels are probabilities; trust is the weight of each text, 1 by default.
    Features that aren't linked with the labels have no weight.
    """
    size = 2 << FEATURE_BITS
    trust = np.ones(len(labels)) if trust is None else trust
    linked = linked_features(text, feature, labels, trust)[feature]
    text, feature = text[linked], feature[linked]
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(text, weights[feature], minlength=len(labels)) + weights[-1]
        error = trust * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        slope = np.append(np.bincount(feature, error[text], minlength=size), error.sum()) / max(trust.sum(), 1e-9) + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return weights


def _vote_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in runs(batch.column("text")):
            quality, toxicity = votes(batch.column("text").slice(i, j - i))
            lists = [pa.array(v.astype(np.int32).tolist(), pa.list_(pa.int32())) for v in (quality, toxicity)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), *lists], names=["doc_id", "quality", "toxicity"])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in runs(batch.column("text")):
            text, feature = features(batch.column("text").slice(i, j - i))
            found = np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, j - i)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), pa.array([f.tobytes() for f in found], pa.binary())], names=["doc_id", "features"])


def scorers(docs: DataFrame, labels: DataFrame | None = None, training_documents: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the quality and the toxicity scorer for this corpus.

    Vote patterns are counted over all documents; there are at most 3**9 and 3**4.
    labels (doc_id, quality and toxic, each 0 or 1) is one more labeller, which
    abstains on documents it lacks or has twice with different values. Documents
    with a given label fill the training sample up to ESTIMATED_SHARE, and
    beyond only if there are too few others.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    voted = texts.mapInArrow(_vote_rows, "doc_id long, quality array<int>, toxicity array<int>")
    if labels is not None:
        one = lambda c: F.when(F.min(c) == F.max(c), F.min(c) + 1)
        given = labels.where("doc_id is not null").groupBy("doc_id").agg(one("quality").alias("q"), one("toxic").alias("t"))
        voted = voted.join(given, "doc_id", "left")
    else:
        voted = voted.withColumn("q", F.lit(None)).withColumn("t", F.lit(None))
    with_given = lambda c, g: F.concat(c, F.array(F.coalesce(F.col(g).cast("int"), F.lit(ABSTAIN)))).alias(c)
    voted = staged(voted.select("doc_id", with_given("quality", "q"), with_given("toxicity", "t")))

    labelled = F.element_at("quality", -1) != ABSTAIN
    with_id = voted.where("doc_id is not null")
    count = {r["labelled"]: r["count"] for r in with_id.groupBy(labelled.alias("labelled")).count().collect()}
    estimated = min(count.get(False, 0), max(round(ESTIMATED_SHARE * training_documents), training_documents - count.get(True, 0)))
    draw = lambda which, n: with_id.where(which).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    drawn = draw(labelled, training_documents - estimated).union(draw(~labelled, estimated)).dropDuplicates(["doc_id"])
    sample = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text").mapInArrow(_feature_rows, "doc_id long, features binary")
    sample = sample.dropDuplicates(["doc_id"]).join(drawn, "doc_id").orderBy("doc_id").toPandas()
    found = [np.frombuffer(f, np.int32) for f in sample["features"]]
    text = np.repeat(np.arange(len(found)), [len(f) for f in found])
    feature = np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64)
    weights = []
    for target, alarm in (("quality", NO), ("toxicity", YES)):
        patterns = voted.groupBy(target).count().collect()
        if not patterns or not len(sample):
            weights.append(np.zeros((2 << FEATURE_BITS) + 1))
            continue
        belief = posteriors(np.array([p[0] for p in patterns]), np.array([p[1] for p in patterns]), alarm)
        known = {tuple(p[0]): b for p, b in zip(patterns, belief)}
        trust = np.array([GIVEN_WEIGHT if v[-1] else VOTED_WEIGHT if any(v) else SILENT_WEIGHT for v in sample[target]])
        weights.append(train(text, feature, np.array([known[tuple(v)] for v in sample[target]]), trust))
    return weights[0], weights[1]


def scored(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """docs with quality_score, toxicity_score and accepted.

    Scores are probabilities from the whole text. A document is accepted if it is
    more likely good than not and more likely harmless than not. Null and empty
    texts score 0 on both and aren't accepted. Rows are scored one by one, so
    repeated and null ids stay as they are.
    """
    weights = scorers(docs, labels)
    wanted = (weights[0][:-1] != 0) | (weights[1][:-1] != 0)

    @F.pandas_udf("quality_score double, toxicity_score double")
    def score(texts):
        import pandas as pd

        column = pa.array(texts, pa.string())
        out = np.zeros((len(column), 2))
        for i, j in runs(column):
            text, feature = features(column.slice(i, j - i), wanted)
            filled = np.diff(words_of(column.slice(i, j - i)).first) > 0
            for k, w in enumerate(weights):
                margin = np.bincount(text, w[feature], minlength=j - i) + w[-1]
                out[i:j, k] = np.where(filled, 1 / (1 + np.exp(-np.clip(margin, -30, 30))), 0)
        return pd.DataFrame(out, columns=["quality_score", "toxicity_score"])

    with_scores = docs.withColumn("_score", score(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    for name in ("quality_score", "toxicity_score"):
        with_scores = with_scores.withColumn(name, F.col("_score").getField(name))
    return with_scores.drop("_score").withColumn("accepted", (F.col("quality_score") >= THRESHOLD) & (F.col("toxicity_score") < THRESHOLD))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document, and whether it is accepted."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return scored(docs.select("doc_id", "text"), labels).drop("text")


def keep_accepted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the scorers accept."""
    rows = set_apart(docs, "doc_id", "text")
    return put_back(scored(rows, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("accepted"), docs)
