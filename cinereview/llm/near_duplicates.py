"""Near-duplicate documents: SuperMinHash signatures, banding, exact confirmation and grouping.

Texts are compared as sets of word shingles. SuperMinHash gives each shingle
one permutation of the signature's places, and its k-th place gets a value in
[k, k + 1). Later draws can't beat a full signature, so a text of a few hundred
words is done after two or three draws a shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.llm.components import connected_components, staged
from cinereview.llm.words import mix, runs, span_hashes, words_of

#: Words per shingle, and the least similarity (in percent) that links two texts.
SHINGLE_WORDS = 5
LEAST_PERCENT = 85
#: At 85 % similarity, 21 bands of 6 places miss a pair once in 20,000.
BANDS, BAND_PLACES = 21, 6
#: For a training corpus, texts are near copies from this similarity (in percent) on; so many bands miss a pair at 80 % once in 20,000.
CORPUS_PERCENT, CORPUS_BANDS = 80, 33
#: Shingles compared in one task; larger groups are cut into tiles of this size.
TILE_SHINGLES = 1 << 20

_STEP = 0xD1B54A32D192ED03
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, end to end; their offsets; and a hash of each text's word sequence.

    A text of fewer words than a shingle has its whole sequence as one; one without words has none.
    """
    words = words_of(texts, lower=True)
    count = np.diff(words.first)
    spans = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), spans)
    at = np.cumsum(spans) - spans
    starts = words.first[:-1][text] + np.arange(len(text)) - at[text]
    hashes = span_hashes(words.hashes, starts, np.minimum(starts + size, words.first[1:][text]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    first = np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(count)))]).astype(np.int64)
    return hashes[new], first, span_hashes(words.hashes, words.first[:-1], words.first[1:])


def super_minhash(elements: np.ndarray, first: np.ndarray, places: int) -> np.ndarray:
    """SuperMinHash signature of each set elements[first[i]:first[i + 1]]; an empty set keeps the highest values.

    The share of equal places in two signatures estimates the sets' similarity.
    """
    sets = len(first) - 1
    signature = np.full(sets * places, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(first))
    order = None  # each remaining element's permutation of the places
    for k in range(places):
        drawn = mix(elements + np.uint64((k + 1) * _STEP % 2**64))
        swap = (k + (((drawn >> _HALF) * np.uint64(places - k)) >> _HALF)).astype(np.int64)
        if order is None:
            place = swap
        else:
            row = np.arange(len(elements))
            place = order[row, swap].astype(np.int64)
            order[row, swap] = order[row, k]
        np.minimum.at(signature, owner * places + place, (np.uint64(k) << _HALF) | (drawn & _LOW))
        # A set is done once no later draw, worth k + 1 at least, can lower any of its places.
        open_sets = signature.reshape(sets, places).max(axis=1) >= np.uint64(k + 1) << _HALF
        left = open_sets[owner]
        if not left.any():
            break
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint16), (int(left.sum()), 1))
            order[np.arange(len(order)), swap[left]] = 0
        elif not left.all():
            order = order[left]
        elements, owner = elements[left], owner[left]
    return signature.reshape(sets, places)


def _band_rows(shingle_words: int, bands: int, places: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in runs(batch.column("text")):
                sets, first, key = shingle_sets(batch.column("text").slice(i, j - i), shingle_words)
                signature = super_minhash(sets, first, bands * places)
                ends = np.arange(bands) * places
                keys = np.stack([span_hashes(row, ends, ends + places) for row in signature]) if j > i else np.zeros((0, bands), np.uint64)
                keys = mix(keys + np.arange(bands, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(np.arange(j - i + 1, dtype=np.int32) * bands, keys.view(np.int64).ravel())
                size = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), batch.column("exact_key").slice(i, j - i), pa.array(key.view(np.int64)), pa.array(size), lists.filter(pa.array(np.ones(j - i, bool)))],
                    names=["doc_id", "exact_key", "text_key", "n_shingles", "bands"],
                )

    return sign


def _sets(shingle_words: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in runs(batch.column("text")):
                part = batch.slice(i, j - i)
                sets, first, key = shingle_sets(part.column("text"), shingle_words)
                rows = pa.array([sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
                right = pa.array(key.view(np.int64) == part.column("text_key").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([part.column("text_key"), part.column("root"), part.column("tiles"), rows], names=["text_key", "root", "tiles", "shingles"]).filter(right)

    return build


class _Sets:
    """Sets kept as places in one array, so that one set is compared with many in a few array operations."""

    def __init__(self, sets: list[np.ndarray], least_percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(self.flat.max() + 1, dtype=np.int32)
        self.least = least_percent

    def similar(self, i: int, among: np.ndarray) -> np.ndarray:
        """Those of `among` that are linked with set i."""
        size = self.sizes[among]
        among = among[100 * np.minimum(size, self.sizes[i]) >= self.least * np.maximum(size, self.sizes[i])]
        if not len(among):
            return among
        own = self.flat[self.starts[i] : self.starts[i] + self.sizes[i]]
        size = self.sizes[among]
        first = np.cumsum(size) - size
        self.marked[own] = 1
        common = np.add.reduceat(self.marked[self.flat[np.repeat(self.starts[among] - first, size) + np.arange(size.sum())]], first)
        self.marked[own] = 0
        return among[100 * common >= self.least * (size + self.sizes[i] - common)]


def links_within(sets: _Sets) -> list[tuple[int, int]]:
    """Links that join up every set with all it is linked to, directly or through others.

    Each set reached is compared with those not yet reached, so a group of copies costs about one pass.
    """
    found, waiting = [], np.argsort(-sets.sizes, kind="stable")
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            i = reached.pop()
            near = sets.similar(i, waiting)
            found += [(i, int(j)) for j in near]
            reached += near.tolist()
            waiting = waiting[~np.isin(waiting, near)]
    return found


def links_across(sets: _Sets, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links between two tiles, without those that join what other links across join already."""
    parent = list(range(len(sets.sizes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    found = []
    for i in left.tolist():
        for j in sets.similar(i, right).tolist():
            if root(i) != root(j):
                parent[root(i)] = root(j)
                found.append((i, j))
    return found


def _confirm(least_percent: int):
    def confirm(key: tuple, group: pa.Table) -> pa.Table:
        _, low, high = (k.as_py() for k in key)
        tile = group.column("tile").to_numpy()
        ids = group.column("text_key").to_numpy()
        sets = _Sets([np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()], least_percent)
        pairs = links_within(sets) if low == high else links_across(sets, np.flatnonzero(tile == low), np.flatnonzero(tile == high))
        a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return confirm


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    least_percent: int = LEAST_PERCENT,
    bands: int = BANDS,
    band_places: int = BAND_PLACES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """One row per document: doc_id, exact_key, text_key, n_shingles, root and component_id.

    docs needs doc_id and text. A-Z is lower-cased; words end at white space.
    Two documents are linked if their shingle sets have a similarity of at
    least least_percent; component_id is the smallest doc_id reachable by
    links. exact_key is the hash of the text as it is. Documents of equal words share one text_key and are compared once,
    however many they are. Documents that share a band form a candidate group,
    and each group's full sets are then compared, in tiles if it is large.

    Null and empty texts have no shingles and are linked with nothing. Rows
    with a null doc_id take part; a group of only such rows has a null
    component_id. Rows that repeat a doc_id stay separate rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    exact = texts.withColumn("exact_key", F.xxhash64("text"))
    signed = staged(exact.mapInArrow(_band_rows(shingle_words, bands, band_places), "doc_id long, exact_key long, text_key long, n_shingles long, bands array<long>"))
    classes = signed.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = staged(classes)

    members = classes.select(F.explode("bands").alias("band"), "text_key")
    lead = staged(members.groupBy("band").agg(F.min("text_key").alias("lead"), F.count("*").alias("n")).where("n > 1"))
    shared = members.join(lead, "band").select(F.col("text_key").alias("a"), F.col("lead").alias("b"))
    groups = connected_components(shared)
    size = groups.join(classes.select(F.col("text_key").alias("id"), "n_shingles"), "id").groupBy("root").agg(F.ceil(F.sum("n_shingles") / tile_shingles).cast("int").alias("tiles"))
    candidates = staged(groups.join(size, "root").join(classes.select(F.col("text_key").alias("id"), F.col("first_id").alias("doc_id")), "id").select(F.col("id").alias("text_key"), "root", "tiles", "doc_id"))

    # The texts of candidates, by the id of one document of each; a null id can only be null-safe equal.
    # Candidates grow with the corpus, so they are joined by a shuffle at any size.
    sets = texts.join(candidates.hint("merge"), texts["doc_id"].eqNullSafe(candidates["doc_id"])).select("text", "text_key", "root", "tiles")
    sets = sets.mapInArrow(_sets(shingle_words), "text_key long, root long, tiles int, shingles binary").dropDuplicates(["text_key"])
    tile = F.pmod(F.xxhash64("text_key"), F.col("tiles")).cast("int")
    others = F.sequence(F.lit(0), F.col("tiles") - 1)
    tiled = sets.withColumn("tile", tile).withColumn("other", F.explode(others))
    tiled = tiled.select("root", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "text_key", "shingles")
    links = tiled.groupBy("root", "low", "high").applyInArrow(_confirm(least_percent), "a long, b long")

    linked = staged(connected_components(links).select(F.col("id").alias("text_key"), "root"))
    rooted = classes.select("text_key", "first_id").join(linked, "text_key", "left").select("text_key", "first_id", F.coalesce("root", "text_key").alias("root"))
    first = staged(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    placed = staged(rooted.join(first, "root").select("text_key", "root", "component_id"))
    return signed.join(placed, "text_key", "left").select(
        "doc_id", "exact_key", "text_key", "n_shingles", "root",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without near copies: of each group one with the smallest doc_id stays, once.

    Texts without words are linked with nothing and stay.
    """
    groups = near_duplicate_groups(docs, least_percent=CORPUS_PERCENT, bands=CORPUS_BANDS)
    first = groups.where((F.col("n_shingles") > 0) & F.col("doc_id").eqNullSafe(F.col("component_id")))
    # An id may have several texts in a group, and a text several equal rows.
    texts = first.groupBy("root", "exact_key").agg(F.first("doc_id").alias("kept_id"), F.count(F.lit(1)).alias("rows"))
    kept = texts.groupBy("root").agg(F.min(F.struct("exact_key", "kept_id", "rows")).alias("kept")).select("kept.*")
    wordless = groups.where("n_shingles = 0").select("exact_key", F.col("doc_id").alias("kept_id"), F.lit(1).cast("long").alias("rows"))
    kept = staged(kept.union(wordless.distinct()))

    def those(which: str) -> DataFrame:
        some = kept.where(which)
        return docs.join(some, docs["doc_id"].eqNullSafe(some["kept_id"]) & (F.xxhash64(docs["text"]) == some["exact_key"]), "left_semi")

    return those("rows = 1").union(those("rows > 1").dropDuplicates(["doc_id", "text"]))
