"""Centroid clustering of whole-number vectors in which most vectors skip most rounds.

A vector whose own centroid is nearer than any other by some gap keeps it until the centroids have
moved further than that gap. So each block of vectors keeps, for every cluster, a heap of those gaps.
A gap is stored plus the drift its cluster had gathered when it was measured; the heap's order
thus never changes, and comparing its top with today's drift tells whether any vector of the
cluster has to be measured again. Only such vectors are popped and compared with all centroids.

Blocks are rows of a stored table, one Arrow batch of vectors each, and every round writes the next
version of it. Centroids follow from exact sums: a block reports only what moved vectors add to and
take from each cluster. The driver holds the centroids and their sums, whose size is the number of
clusters times that of a vector.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.llm.storage import new_folder
from kpiworks.sources.lake import unstage
from kpiworks.sources.tables import read_table

#: Components up to this size have squared distances that fit 64 bits, for vectors of up to 128.
LARGEST = 1 << 27
#: What rounding may take from a gap or add to a drift, as a share of the distances.
ROUNDING = 1e-9


def whole_vectors(rows: DataFrame, size: int, scale: int, vector: str = "embedding") -> DataFrame:
    """``rows`` whose ``vector`` has exactly ``size`` components, none of them NULL, NaN, infinite or beyond
    ``LARGEST`` when scaled; each becomes the whole number below ``scale`` times itself."""
    scaled = lambda x: x.cast("double") * scale
    fits = lambda x: F.coalesce(F.abs(scaled(x)) < LARGEST, F.lit(False))
    return rows.filter((F.size(vector) == size) & F.forall(vector, fits)).withColumn(
        vector, F.transform(vector, lambda x: F.floor(scaled(x))))


def first_by_hash(rows: DataFrame, k: int, seed: int, key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """The ``k`` vectors whose keys have the smallest SHA-256 with the seed; equal keys count by their vectors."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    return np.array([r[0] for r in rows.orderBy(name, vector).select(vector).limit(k).collect()], np.int64)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, a row for each vector."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * vectors.shape[1] * largest ** 2 < 1 << 53:  # doubles hold every sum exactly
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and by how much less than
    the real gap the second nearest is surely further away."""
    square = distances(vectors, centroids)
    own = square.argmin(1)
    if len(centroids) == 1:
        return own, np.full(len(own), np.inf)
    two = np.sqrt(np.partition(square, 1, axis=1)[:, :2].astype(np.float64))
    return own, two[:, 1] * (1 - ROUNDING) - two[:, 0] * (1 + ROUNDING)


def reassign(vectors: np.ndarray, heaps: list[list[tuple[float, int]]], centroids: np.ndarray,
             drift: np.ndarray) -> np.ndarray:
    """Pop the vectors whose gap the drift has used up, find their nearest centroid and push them on its
    heap. Vectors on no heap are new. Returns what each cluster gains: its vectors' sum and number."""
    popped, left = [], []
    for c, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[c]:
            popped.append(heapq.heappop(heap)[1])
            left.append(c)
    if not popped and not any(heaps):
        popped, left = range(len(vectors)), [-1] * len(vectors)
    gains = np.zeros((len(centroids), vectors.shape[1] + 1), np.int64)
    if not len(popped):
        return gains
    row, old = np.array(popped), np.array(left)
    new, gap = nearest(vectors[row], centroids)
    for c, key, i in zip(new.tolist(), (gap + drift[new]).tolist(), row.tolist()):
        heapq.heappush(heaps[c], (key, i))
    moved = new != old
    counted = np.column_stack([vectors[row[moved]], np.ones(moved.sum(), np.int64)])
    for side, sign in ((new[moved], 1), (old[moved], -1)):
        for c in np.unique(side[side >= 0]):
            gains[c] += sign * counted[side == c].sum(0)
    return gains


def narrow(vectors: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes as hold them."""
    largest = int(np.abs(vectors).max(initial=0))
    return vectors.astype(np.int16 if largest < 1 << 15 else np.int32)


def one_round(blocks: DataFrame, fresh: bool, centroids: np.ndarray, drift: np.ndarray, kind: str) -> DataFrame:
    """The next version of every block. If ``fresh``, the rows are single vectors, which become blocks."""
    size = centroids.shape[1]

    def block(keys: pa.Array, vectors: np.ndarray, heaps: list[list[tuple[float, int]]]) -> pa.RecordBatch:
        gains = reassign(vectors.astype(np.int64), heaps, centroids, drift)
        kept = narrow(vectors)
        entries = [e for heap in heaps for e in heap]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)]
        columns += [pa.array([x], pa.binary()) for x in (
            kept.tobytes(), np.array([g for g, _ in entries], np.float64).tobytes(),
            np.array([i for _, i in entries], np.int32).tobytes(), np.array([len(h) for h in heaps], np.int32).tobytes())]
        return pa.RecordBatch.from_arrays([*columns, pa.array([gains.ravel()])],
                                          names=["keys", "vectors", "gaps", "heap", "sizes", "gains"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if fresh and batch.num_rows:
                vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                yield block(batch.column(0), vectors, [[] for _ in centroids])
            for r in range(0 if fresh else batch.num_rows):
                keys, vectors, heaps = opened(batch, r, size)
                yield block(keys, vectors, heaps)

    return blocks.mapInArrow(run, f"keys array<{kind}>, vectors binary, gaps binary, heap binary, sizes binary, gains array<bigint>")


def opened(batch: pa.RecordBatch, r: int, size: int) -> tuple[pa.Array, np.ndarray, list[list[tuple[float, int]]]]:
    """Keys, vectors and heaps of the block in row ``r``."""
    keys = batch.column("keys")[r].values
    packed = {name: batch.column(name)[r].as_buffer() for name in ("vectors", "gaps", "heap", "sizes")}
    kind = np.int16 if packed["vectors"].size == 2 * size * len(keys) else np.int32
    vectors = np.frombuffer(packed["vectors"], kind).reshape(-1, size)
    entries = list(zip(np.frombuffer(packed["gaps"], np.float64).tolist(), np.frombuffer(packed["heap"], np.int32).tolist()))
    ends = np.cumsum(np.frombuffer(packed["sizes"], np.int32)).tolist()
    return keys, vectors, [entries[a:b] for a, b in zip([0, *ends], ends)]


def added_gains(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sum of all blocks' gains, which Spark adds up entry by entry."""
    rows = blocks.select(F.posexplode("gains").alias("i", "gain")).groupBy("i").agg(F.sum("gain")).collect()
    total = np.zeros(shape, np.int64)
    for i, gain in rows:
        total.flat[i] = gain
    return total


def drifted(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How much of a gap each cluster's vectors may lose: the way of its centroid and the longest way of
    any other."""
    way = np.sqrt(((new - old).astype(np.float64) ** 2).sum(1)) * (1 + ROUNDING)
    others = [np.delete(way, c).max(initial=0) for c in range(len(way))]
    return way + np.array(others)


def cluster_vectors(rows: DataFrame, start: np.ndarray, rounds: int, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """Per row its ``key``, ``cluster``, squared ``distance`` to the cluster's final ``centroid``, and the sum of
    distances over the cluster (``cluster_inertia``) and over all rows (``inertia``).

    ``rows`` have whole-number vectors of one size, as ``whole_vectors`` makes them, and ``start`` the first
    centroids. Each of ``rounds`` assigns all rows to the nearest centroid, the first of equally near
    ones, and moves every centroid with rows to their mean, rounded down; at last rows are assigned once
    more. Repeated keys and NULL keys are rows of their own. Without rows the result is empty."""
    spark, kind = rows.sparkSession, rows.schema[key].dataType.simpleString()
    if not len(start):
        none = F.lit(None)
        return rows.limit(0).select(key, none.cast("int").alias("cluster"), none.cast("bigint").alias("distance"),
                                    none.cast("array<bigint>").alias("centroid"), none.cast("bigint").alias("cluster_inertia"),
                                    none.cast("bigint").alias("inertia"))
    centroids, drift = start, np.zeros(len(start))
    sums = np.zeros((len(start), start.shape[1] + 1), np.int64)
    blocks, before = rows.select(key, vector), None
    for r in range(rounds + 1):
        folder = new_folder(spark, "clusters")
        one_round(blocks, before is None, centroids, drift, kind).write.parquet(folder)
        blocks = spark.read.parquet(folder)
        if before:
            unstage(spark, before)
        before = folder
        if r < rounds:
            sums += added_gains(blocks, sums.shape)
            n = sums[:, -1:]
            moved = np.where(n > 0, sums[:, :-1] // np.maximum(n, 1), centroids)
            drift, centroids = drift + drifted(centroids, moved), moved
    found = members(blocks, centroids, key, kind)
    each = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = dict(each)
    ends = spark.createDataFrame([(c, x.tolist(), inertia.get(c), sum(inertia.values())) for c, x in enumerate(centroids)],
                                 "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint")
    # One row for each centroid: the driver holds them anyway.
    return found.join(F.broadcast(ends), "cluster").select(key, "cluster", "distance", "centroid", "cluster_inertia", "inertia")


def members(blocks: DataFrame, centroids: np.ndarray, key: str, kind: str) -> DataFrame:
    """The vectors of all blocks as rows again: key, cluster and squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                keys, vectors, heaps = opened(batch, r, centroids.shape[1])
                cluster = np.zeros(len(keys), np.int32)
                for c, heap in enumerate(heaps):
                    cluster[[i for _, i in heap]] = c
                away = ((vectors - centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([keys, pa.array(cluster), pa.array(away)], names=[key, "cluster", "distance"])

    return blocks.select("keys", "vectors", "gaps", "heap", "sizes").mapInArrow(run, f"`{key}` {kind}, cluster int, distance bigint")


def digest(centroid: str | Column) -> Column:
    """SHA-256 of a centroid's components, written as decimal numbers between commas."""
    return F.sha2(F.array_join(F.transform(centroid, lambda x: x.cast("string")), ","), 256)


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``embeddings`` of 64 components, in steps of 1/256, in 40 clusters after five rounds."""
    rows = whole_vectors(read_table(spark, data_dir, "embeddings"), 64, 256)
    found = cluster_vectors(rows, first_by_hash(rows, 40, 2), 5)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest("centroid").alias("centroid_sha256"))
