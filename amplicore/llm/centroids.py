"""Cluster vectors around centroids, with the dimensions dealt over the tasks.

Vectors are cut into blocks of rows, and each block into shards of a few
columns. A task that holds a shard knows only its columns of the centroids.
In each round it gives every row's partial distances, which are added up over
the shards of a block; the nearest centroid of each row goes back to the
shards, and each sums up its own columns for the next centroids. Neither
memory nor work of a task grows with the length of a vector.

Components are whole numbers, so all sums are exact and the result doesn't
depend on how rows and columns are dealt out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.session import materialize, work_folder
from amplicore.sources.tables import read_table

#: Columns of a shard.
SHARD_COLUMNS = 32
#: Whole numbers per unit of a component.
SCALE = 1024
#: Scaled components are held within this bound, so that squared distances of up to 128 columns fit into 64 bits.
LARGEST = 1 << 27


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers: ``floor(SCALE * x)``, within ``LARGEST``."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them, for storing and shuffling."""
    low, high = (int(values.min()), int(values.max())) if values.size else (0, 0)
    return values.astype(next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max))


def _shards(batches, n_columns: int):
    """Per batch of vectors one row with their ids and one per shard, as packed bytes."""
    part = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(batches):
        values = _narrow(scaled(batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, n_columns)))
        cuts = range(0, n_columns, SHARD_COLUMNS)
        packed = [values[:, a:a + SHARD_COLUMNS].tobytes() for a in cuts]
        ids = pa.array([batch["vec_id"].to_pylist()] + [None] * len(packed), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([part + number] * (1 + len(packed)), pa.int64()), pa.array([-1, *range(len(packed))], pa.int32()), ids,
             pa.array([None, *packed], pa.binary()), pa.array([values.dtype.str] * (1 + len(packed)))], names=["block", "shard", "ids", "packed", "type"])


def partial_distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance, over some columns, of every row to every centroid."""
    out = np.empty((len(values), len(centroids)), np.int64)
    values = values.astype(np.int64)
    for k, centroid in enumerate(centroids):
        apart = values - centroid
        out[:, k] = np.einsum("ij,ij->i", apart, apart)
    return _narrow(out)


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _narrow(a.astype(np.int64) + b)


def column_sums(values: np.ndarray, nearest: np.ndarray, k: int) -> np.ndarray:
    """Per centroid the sums of its rows' columns and, last, their number."""
    out = np.zeros((k, values.shape[1] + 1), np.int64)
    for c in range(k):
        mine = values[nearest == c]
        out[c, :-1], out[c, -1] = mine.sum(0, dtype=np.int64), len(mine)
    return out


class ShardedVectors:
    """Vectors of equal length as shards that stay where they are from round to round."""

    def __init__(self, vectors: DataFrame, n_columns: int):
        spark = vectors.sparkSession
        self.n_columns, self.n_shards = n_columns, -(-n_columns // SHARD_COLUMNS)
        packed = vectors.select("vec_id", "vector").mapInArrow(
            lambda batches: _shards(batches, n_columns), "block long, shard int, ids array<long>, packed binary, type string")
        #: One row per block with its ids (shard -1) and one per shard; written, as blocks are numbered by task.
        self.stored = materialize(packed, work_folder(spark, "shards"), "shards")
        rows = self.stored.where("shard >= 0").select("block", "shard", "packed", "type").rdd
        self.n_tasks = max(rows.getNumPartitions(), self.n_shards)
        width = [min(SHARD_COLUMNS, n_columns - s * SHARD_COLUMNS) for s in range(self.n_shards)]
        self.shards: RDD = rows.map(lambda r: ((r.block, r.shard), np.frombuffer(r.packed, r.type).reshape(-1, width[r.shard]))).partitionBy(self.n_tasks)

    def distances(self, centroids: np.ndarray) -> RDD:
        """(block, distances of its rows to all centroids)."""
        return self.shards.map(lambda kv: (kv[0][0], partial_distances(kv[1], _columns(centroids, kv[0][1])))).reduceByKey(_add, self.n_tasks)

    def moved(self, centroids: np.ndarray) -> np.ndarray:
        """The centroids after one round: the mean of their rows, rounded down; one without rows stays."""
        k, n_shards = len(centroids), self.n_shards
        nearest = self.distances(centroids).flatMap(lambda kv: [((kv[0], s), kv[1].argmin(1).astype(np.int16)) for s in range(n_shards)])
        sums = (self.shards.join(nearest, self.n_tasks).map(lambda kv: (kv[0][1], column_sums(*kv[1], k)))
                .reduceByKey(np.add, n_shards).mapValues(lambda s: (s[:, :-1] // np.maximum(s[:, -1:], 1), s[:, -1])).collect())
        out = centroids.copy()
        for shard, (means, count) in sums:
            _columns(out, shard)[count > 0] = means[count > 0]
        return out

    def assigned(self, centroids: np.ndarray) -> DataFrame:
        """``(vec_id, cluster, distance)`` of every vector."""
        rows = self.distances(centroids).map(lambda kv: (kv[0], kv[1].argmin(1).astype(np.int32).tobytes(), kv[1].min(1).astype(np.int64).tobytes()))
        found = self.stored.sparkSession.createDataFrame(rows, "block long, clusters binary, distances binary")

        def unpack(batches):
            for batch in batches:
                for ids, clusters, distances in zip(batch["ids"], batch["clusters"], batch["distances"]):
                    yield pa.RecordBatch.from_arrays([ids.values, pa.array(np.frombuffer(clusters.as_py(), np.int32)), pa.array(np.frombuffer(distances.as_py(), np.int64))],
                                                     names=["vec_id", "cluster", "distance"])

        return self.stored.where("shard = -1").join(found, "block").select("ids", "clusters", "distances").mapInArrow(unpack, "vec_id long, cluster int, distance long")


def _columns(centroids: np.ndarray, shard: int) -> np.ndarray:
    return centroids[:, shard * SHARD_COLUMNS:(shard + 1) * SHARD_COLUMNS]


def cluster_vectors(vectors: DataFrame, n_columns: int, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Assign every vector of ``vectors(vec_id, vector)`` to one of ``k`` centroids.

    Vectors of another length, or with a null or non-finite component, are
    left out. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``; fewer than ``k`` vectors give fewer centroids. Equal
    distances go to the smaller number. Rows that repeat an id, or have none,
    are vectors of their own. Components beyond ±131,072 count as that.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in units of
    1 / SCALE), ``cluster_inertia`` and ``inertia``, the sums of the distances
    in the cluster and of all, null beyond 64 bits, and ``centroid``, the
    cluster's last centroid in the same units.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")).where(
        (F.size("vector") == n_columns) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids, table = scaled(np.array([r.vector for r in first])), ShardedVectors(kept, n_columns)
    for _ in range(rounds):
        centroids = table.moved(centroids)
    assigned = materialize(table.assigned(centroids), work_folder(spark, "clusters"), "assigned")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda n: int(n) if n < 2**63 else None
    clusters = [(c, fits(n), fits(sum(sums.values())), centroids[c].tolist()) for c, n in sums.items()]  # at most k rows
    return assigned.join(F.broadcast(spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid array<long>")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all ``embeddings`` with 64 components, and a digest of each one's centroid."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return cluster_vectors(vectors, 64).withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
