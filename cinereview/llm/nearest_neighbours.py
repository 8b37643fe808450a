"""Approximate nearest neighbours by cosine, with a small-world graph per shard.

Each shard is a hierarchical navigable small world: every vector is in the
lowest layer, one in LINKS of them in the next, and so on. A search walks
from the top layer down towards the query. Layers are stored as flat arrays
of neighbours. Vectors are inserted, and queries answered, many at a time: all
walks of a batch take their steps together in array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinereview.llm.components import staged
from cinereview.llm.embedding_duplicates import matrix, usable

#: Neighbours per vector in the upper layers; the lowest has twice as many.
LINKS = 16
#: Best vectors a walk keeps in sight, while building and while searching.
BUILD_WIDTH, SEARCH_WIDTH = 64, 192
SHARD_VECTORS = 8192
BATCH = 256
#: Queries searched by one task in one shard.
QUERY_BLOCK = 2048


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` nearest vectors that each query's walk finds, best first, and their cosines; -1 where fewer.

    entries has the starting vectors of each query, -1 for none.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)
    seen[:, -1] = True

    def score(ids: np.ndarray) -> np.ndarray:
        new = ~seen[rows, ids]
        seen[rows, ids] = True
        return np.where(new, np.einsum("qd,qkd->qk", queries, vectors[ids]), -np.inf)

    ids = np.full((len(queries), width), -1)
    scores = np.full((len(queries), width), -np.inf, dtype=np.float32)
    ids, scores = np.hstack([ids, entries]), np.hstack([scores, score(entries)])
    done = np.isinf(scores)
    while True:
        best = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        ids, scores, done = ids[rows, best], scores[rows, best], done[rows, best]
        step = np.where(done, -np.inf, scores).argmax(axis=1)[:, None]
        if done[rows, step].all():
            break
        near = np.where(done[rows, step], -1, links[ids[rows, step]][:, 0])
        done[rows, step] = True
        found = score(near)
        ids, scores, done = np.hstack([ids, near]), np.hstack([scores, found]), np.hstack([done, np.isinf(found)])
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.where(np.isinf(scores), -1, ids)[rows, order], scores[rows, order]


def spread_out(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` of each row's candidates, best first: those nearer to the row's vector than to one chosen before.

    Places left over go to the best of the others. -1 marks no candidate.
    """
    order = np.argsort(-scores, axis=1, kind="stable")
    rows = np.arange(len(ids))
    ids, scores = ids[rows[:, None], order], scores[rows[:, None], order]
    among = np.einsum("rkd,rjd->rkj", vectors[ids], vectors[ids])
    chosen = np.zeros(ids.shape, dtype=bool)
    for k in range(ids.shape[1]):
        hidden = (chosen & (among[:, k] > scores[:, k, None])).any(axis=1)
        chosen[:, k] = ~hidden & (ids[:, k] >= 0) & (chosen.sum(axis=1) < most)
    order = np.argsort(np.where(chosen, 0, np.where(ids >= 0, 1, 2)), axis=1, kind="stable")[:, :most]
    out = np.full((len(ids), most), -1)
    out[:, : order.shape[1]] = ids[rows[:, None], order]
    return out


def _connect(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
    """Link the new vectors to the best of their candidates, and those back to them."""
    links[new] = spread_out(vectors, ids, scores, links.shape[1])
    source, target = np.repeat(new, links.shape[1]), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    touched, first, count = np.unique(target, return_index=True, return_counts=True)
    for begin in range(0, len(touched), BATCH):
        some = slice(begin, begin + BATCH)
        offered = np.full((len(touched[some]), count[some].max()), -1)
        at = np.arange(count[some].sum()) - np.repeat(np.cumsum(count[some]) - count[some], count[some])
        offered[np.repeat(np.arange(len(offered)), count[some]), at] = source[np.repeat(first[some], count[some]) + at]
        have = links[touched[some]]
        offered[(offered[:, :, None] == have[:, None]).any(axis=2)] = -1
        both = np.hstack([have, offered])
        near = np.where(both >= 0, np.einsum("rd,rkd->rk", vectors[touched[some]], vectors[both]), -np.inf)
        links[touched[some]] = spread_out(vectors, both, near, links.shape[1])


def build_layers(vectors: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Neighbour arrays of the layers, lowest first; layer k holds the first len(layer) vectors.

    The vectors must be in random order, which puts a random part of them in each upper layer.
    """
    sizes = [len(vectors)]
    while sizes[-1] > BATCH:
        sizes.append(sizes[-1] // LINKS)
    layers: list[np.ndarray] = []
    for depth, size in reversed(list(enumerate(sizes))):
        links = np.full((size, LINKS * (1 if depth else 2)), -1)
        start = min(BATCH, size)
        near = vectors[:start] @ vectors[:start].T
        np.fill_diagonal(near, -np.inf)
        ids = np.where(np.isinf(near), -1, np.arange(start))
        best = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_WIDTH]
        links[:start] = spread_out(vectors, np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1), links.shape[1])
        for begin in range(start, size, BATCH):
            new = np.arange(begin, min(begin + BATCH, size))
            entries = descend(vectors, layers, vectors[new])
            entries[entries >= begin] = -1
            entries = np.hstack([entries, np.zeros((len(new), 1), int)])
            ids, scores = walk(vectors[:begin], links[:begin], vectors[new], entries, BUILD_WIDTH)
            mates = vectors[new] @ vectors[new].T
            np.fill_diagonal(mates, -np.inf)
            best = np.argsort(-mates, axis=1, kind="stable")[:, :LINKS]
            scores = np.hstack([scores, np.take_along_axis(mates, best, 1)])
            _connect(vectors, links, new, np.where(np.isinf(scores), -1, np.hstack([ids, new[best]])), scores)
        layers.insert(0, links)
    return layers


def descend(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where to enter the layer below `upper`: the nearest vectors found in the layers above it."""
    entries = np.zeros((len(queries), 1), dtype=np.int64)
    for links in reversed(upper):
        entries = walk(vectors[: len(links)], links, queries, entries, LINKS)[0]
    return entries


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


INDEX = "size int, shard int, vectors array<array<float>>, ids array<array<long>>, layers array<binary>"


def _build(key: tuple, group: pa.Table) -> pa.Table:
    group = group.sort_by("order").combine_chunks()
    layers = [links.astype("<i4").tobytes() for links in build_layers(_unit(matrix(group.column("embedding").combine_chunks())))]
    column = lambda name, kind: pa.array([group.column(name).to_pylist()], kind)
    return pa.table({
        "size": pa.array([key[0].as_py()], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int32()),
        "vectors": column("embedding", pa.list_(pa.list_(pa.float32()))), "ids": column("ids", pa.list_(pa.list_(pa.int64()))),
        "layers": pa.array([layers], pa.list_(pa.binary())),
    })


def neighbour_index(vectors: DataFrame, copies: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: its different vectors, the smallest ids of each, and the layers of its graph.

    Equal vectors are one entry with their `copies` smallest ids, however many there are.
    """
    rank = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    # Dense ranks count an id once, however many equal rows it has.
    distinct = distinct.withColumn("rank", F.dense_rank().over(rank)).where(F.col("rank") <= copies)
    distinct = staged(distinct.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).withColumn("size", F.size("embedding")))
    shards = distinct.groupBy("size").agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"))
    tasks = shards.agg(F.sum("shards")).first()[0] or 1
    placed = distinct.join(shards, "size").withColumn("order", F.xxhash64("embedding")).withColumn("shard", F.pmod("order", "shards").cast("int"))
    return placed.select("size", "shard", F.xxhash64("order").alias("order"), "embedding", "ids").repartition(tasks, "size", "shard").groupBy("size", "shard").applyInArrow(_build, INDEX)


def _search(nearest: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                vectors, asked = (matrix(batch.column(name)[row].values) for name in ("vectors", "asked"))
                groups, query_ids = batch.column("ids")[row].as_py(), batch.column("query_ids")[row].as_py()
                unit, layers = _unit(vectors), [np.frombuffer(b.as_py(), "<i4") for b in batch.column("layers")[row]]
                layers = [links.reshape(-1, LINKS * (1 if depth else 2)) for depth, links in enumerate(layers)]
                found = []
                for begin in range(0, len(asked), BATCH):
                    some = asked[begin : begin + BATCH]
                    entries = descend(unit, layers[1:], _unit(some))
                    ids, _ = walk(unit, layers[0], _unit(some), entries, SEARCH_WIDTH)
                    for k, (query_id, query, near) in enumerate(zip(query_ids[begin : begin + BATCH], some, ids)):
                        width = SEARCH_WIDTH
                        while True:
                            near = near[near >= 0]
                            scores = vectors[near] @ query / (np.linalg.norm(vectors[near], axis=1) * np.linalg.norm(query))
                            best = sorted({(-s, i) for s, n in zip(scores.tolist(), near.tolist()) for i in groups[n] if i != query_id})[:nearest]
                            # If even the worst found ties with the last of the best, more may tie.
                            if len(near) < width or not best or -best[-1][0] > scores.min():
                                break
                            width *= 4
                            near = walk(unit, layers[0], _unit(query[None]), entries[k : k + 1], width)[0][0]
                        found += [(query_id, i, -s) for s, i in best]
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, nearest: int = 5, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The nearest vectors found for each query: query_id, rank from 1, vec_id and score, their cosine.

    Both tables have vec_id and embedding; a query's own id isn't among its
    results. Ties go to the smaller vec_id. An id that several rows have appears once per
    query, by its nearest vector, and a query id with several vectors has the best results
    of all. Rows with a null id, and vectors that are null, empty,
    zero or not all finite, take no part; vectors of other lengths than the
    query's aren't searched. Every shard is searched for every block of
    queries, and the shards' best are merged.
    """
    index = staged(neighbour_index(vectors, nearest + 1, shard_vectors))
    asked = queries.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).withColumn("size", F.size("embedding"))
    count = asked.count()
    block = F.pmod(F.xxhash64("vec_id"), F.lit(count // QUERY_BLOCK + 1)).alias("block")
    blocks = asked.groupBy("size", block).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("q"))
    shards = index.groupBy("size").agg(F.collect_list("shard").alias("shards"))
    blocks = blocks.join(shards, "size").select("size", F.explode("shards").alias("shard"), F.col("q.vec_id").alias("query_ids"), F.col("q.embedding").alias("asked"))
    found = blocks.join(index, ["size", "shard"]).mapInArrow(_search(nearest), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors)
