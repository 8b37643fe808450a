"""Near-duplicate vectors of equal label by cosine, compared in tiles along their principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.llm.components import connected_components, staged

LEAST_COSINE = 0.93
#: Vectors of one tile; two tiles are compared in one task.
TILE_VECTORS = 4096
#: Components added between two looks at what can still reach the threshold.
STEP = 8
#: Rows of one tile compared at once.
BLOCK = 512


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a double matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def usable(vector: str) -> F.Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes along which the unit vectors differ most, first ones first.

    Each task sums products of components over its vectors, so what is sent on doesn't grow with their number.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("embedding")).to_numpy()
            for size in np.unique(sizes).tolist():
                m = matrix(batch.column("embedding").filter(pa.array(sizes == size)))
                m /= np.linalg.norm(m, axis=1, keepdims=True)
                sums[size] = sums.get(size, 0) + m.T @ m
        for size, total in sums.items():
            i = np.arange(size)
            yield pa.RecordBatch.from_pydict({"size": np.full(size, size, np.int32), "i": i.astype(np.int32), "row": pa.array(list(total), pa.list_(pa.float64()))})

    rows = vectors.select("embedding").mapInArrow(moments, "size int, i int, row array<double>")
    sums = rows.select("size", "i", F.posexplode("row").alias("j", "x")).groupBy("size", "i", "j").agg(F.sum("x").alias("x"))
    found = sums.toPandas()
    axes = {}
    for size, part in found.groupby("size"):
        m = np.zeros((size, size))
        m[part["i"], part["j"]] = part["x"]
        axes[int(size)] = np.linalg.eigh((m + m.T) / 2)[1][:, ::-1]
    return axes


def tile_links(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """(i, js): the rows of b whose cosine with row i of a is at least `least`, for rows that have any.

    Products are summed leading components first. What the rest can add is at
    most the product of both rests' lengths; rows and columns in which no pair can
    still reach the threshold are left out of the next step.
    """
    unit_a, unit_b = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (a, b))
    turned_a, turned_b = unit_a @ axes, unit_b @ axes
    rest_a, rest_b = (np.sqrt(np.cumsum((m**2)[:, ::-1], axis=1)[:, ::-1]) for m in (turned_a, turned_b))
    width = axes.shape[0]
    for begin in range(0, len(a), BLOCK):
        rows, columns = np.arange(begin, min(begin + BLOCK, len(a))), np.arange(len(b))
        total = np.zeros((len(rows), len(columns)))
        for k in range(0, width, STEP):
            total += turned_a[rows, k : k + STEP] @ turned_b[columns, k : k + STEP].T
            if k + STEP < width:
                can = total + rest_a[rows, k + STEP, None] * rest_b[columns, k + STEP] >= least - 1e-9
                some_row, some_column = can.any(axis=1), can.any(axis=0)
                rows, columns, total = rows[some_row], columns[some_column], total[np.ix_(some_row, some_column)]
                if not len(rows):
                    break
        for i, reached in zip(rows, total >= least - 1e-9) if len(rows) else ():
            near = columns[reached]
            close = np.abs(total[np.searchsorted(rows, i), reached] - least) <= 1e-9
            if close.any():  # decided on the vectors as given
                exact = b[near[close]] @ a[i] / (np.linalg.norm(b[near[close]], axis=1) * np.linalg.norm(a[i]))
                keep = np.ones(len(near), bool)
                keep[close] = exact >= least
                near = near[keep]
            if len(near):
                yield int(i), near


def _compare(axes: dict[int, np.ndarray], least: float):
    def compare(key: tuple, group: pa.Table) -> pa.Table:
        low, high = key[2].as_py(), key[3].as_py()
        tile = group.column("tile").to_numpy()
        order = np.argsort(tile, kind="stable")
        group = group.take(pa.array(order))
        ids, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        vectors = matrix(group.column("embedding").combine_chunks())
        split = 0 if low == high else int((tile == low).sum())
        a = vectors if low == high else vectors[:split]
        links = np.zeros(len(ids), dtype=np.int64)
        part = np.arange(len(ids))  # what this task has joined so far
        edges: list[tuple[int, int]] = []
        for i, near in tile_links(a, vectors[split:], axes[vectors.shape[1]], least):
            near = near[near + split != i] + split
            links[i] += copies[near].sum()
            if low != high:
                links[near] += copies[i]
            for other in np.unique(part[near]):
                if other != part[i]:
                    edges.append((i, int(other)))
                    part[part == other] = part[i]
        some = np.flatnonzero(links)
        one, two = np.array(edges, dtype=np.int64).reshape(-1, 2).T
        none = pa.nulls(len(some), pa.int64())
        return pa.table({
            "a": np.concatenate([ids[some], ids[one]]),
            "b": pa.concat_arrays([none, pa.array(ids[two])]),
            "links": np.concatenate([links[some], np.zeros(len(one), np.int64)]),
        })

    return compare


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, tile_vectors: int = TILE_VECTORS) -> DataFrame:
    """One row per vector: vec_id, n_links and component_id.

    vectors needs vec_id, embedding and label. Two vectors of equal label and
    length are linked if their cosine is at least least_cosine; n_links counts the other
    vectors linked directly, component_id is the smallest vec_id reachable.
    Equal vectors are compared once, however many there are. Vectors that are
    null, empty, zero or not all finite, and those without a label, are linked
    with nothing. Rows with a null vec_id take part but name no component.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label", (usable("embedding") & F.col("label").isNotNull()).alias("usable"))
    good = rows.where("usable")
    same = ["label", "embedding"]
    classes = staged(good.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).withColumn("node", F.xxhash64(*same)))
    axes = principal_axes(classes)
    size = F.size("embedding").alias("size")
    tiles = classes.groupBy("label", size).agg(F.ceil(F.count("*") / tile_vectors).cast("int").alias("tiles"))
    tiled = classes.withColumn("size", size).join(tiles, ["label", "size"])
    tiled = tiled.withColumn("tile", F.pmod("node", F.col("tiles")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = tiled.select("label", "size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node", "copies", "embedding")
    found = staged(tiled.groupBy("label", "size", "low", "high").applyInArrow(_compare(axes, least_cosine), "a long, b long, links long"))

    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("id", "node")
    rooted = staged(classes.join(links, "node", "left").join(roots, "node", "left").select(
        *same, "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")
    ))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = staged(rooted.join(first, "root").select(*same, "n_links", "component_id"))
    linked = good.join(placed, same).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector, and whether it is the one to keep."""
    found = near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
