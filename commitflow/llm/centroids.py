"""Integer k-means: vectors go to their nearest centroid, found exactly behind a filter of rotated coordinates."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitflow.llm.vectors import finite, matrix
from commitflow.session import checkpoint_frame

LARGEST = 1 << 26  # larger components could take a squared distance out of 64 bits


def integer_vectors(vectors: DataFrame, width: int = 64, scale: int = 1024) -> DataFrame:
    """``(vec_id, embedding)`` -> ``(vec_id, q)`` with floor(scale * x) per component.

    Rows whose vector is null, has another length than ``width`` or holds null or non-finite
    components are left out.  A component of 2^26 or more after scaling ends the run.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("q", lambda x: F.abs(x) < LARGEST)
    kept = vectors.where(finite("embedding") & (F.size("embedding") == width)).select("vec_id", scaled.alias("q"))
    return kept.select("vec_id", F.when(fits, F.col("q").cast("array<int>")).otherwise(F.raise_error(F.lit("a component is too large"))).alias("q"))


def hashed_starts(vectors: DataFrame, k: int = 8, salt: str = "3") -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``salt:vec_id``, in that order; rows without id come last."""
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    return np.array([row.q for row in vectors.orderBy(order, "q").limit(k).collect()], np.int64)


class Rotation:
    """Leading principal coordinates of vectors, and the norm of what these leave out."""

    def __init__(self, sample: np.ndarray, kept: int):
        spread = np.cov(sample.T) if len(sample) > 1 else np.eye(sample.shape[1])
        self.axes = np.linalg.eigh(np.atleast_2d(spread))[1][:, ::-1][:, :kept]

    def summary(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = x.astype(np.float64)
        lead = x @ self.axes
        return lead, np.sqrt(np.maximum(0, (x * x).sum(1) - (lead * lead).sum(1)))


def nearest_centroids(q: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each row of ``q``; equally near ones: the smaller number.

    By the triangle inequality the squared distance is at least that of the leading
    coordinates plus the squared difference of the remaining norms.  Only centroids whose
    bound doesn't exceed the best distance so far are compared, in integers.
    """
    c_lead, c_rest = rotation.summary(centroids)
    norms = (lead * lead).sum(1)[:, None] + (c_lead * c_lead).sum(1)
    bound = norms - 2 * lead @ c_lead.T + (rest[:, None] - c_rest) ** 2
    bound -= 1e-9 * (norms + rest[:, None] ** 2 + c_rest**2) + 1e-6  # more than rounding can add
    cluster = bound.argmin(1)
    best = ((q - centroids[cluster]) ** 2).sum(1)
    for c, centroid in enumerate(centroids):
        rows = np.nonzero((bound[:, c] <= best) & (cluster != c))[0]
        away = ((q[rows] - centroid) ** 2).sum(1)
        nearer = (away < best[rows]) | (away == best[rows]) & (c < cluster[rows])
        cluster[rows[nearer]], best[rows[nearer]] = c, away[nearer]
    return cluster, best


def integer_kmeans(vectors: DataFrame, starts: np.ndarray, rounds: int = 10, kept: int = 16, sample: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, q)`` integer vectors of one length -> their clusters, and the final centroids.

    Each of ``rounds`` rounds assigns every vector to the nearest centroid and moves each
    centroid to floor(sum / count) of its vectors; one without vectors stays.  Then vectors
    are assigned once more: ``(vec_id, cluster, distance)``, one row per row of ``vectors``,
    with the squared distance.  Sums are exact integers, so reruns agree.  ``kept`` rotated
    coordinates are stored per vector.  The rotation is fitted on at most ``sample`` vectors;
    it decides how many comparisons are saved, never their result.  Only centroids and their
    sums reach the driver.  Without vectors there are no centroids and no rows.
    """
    spark, result = vectors.sparkSession, "vec_id long, cluster int, distance long"
    if not len(starts):
        return spark.createDataFrame([], result), starts
    width, rows = starts.shape[1], max(1, vectors.count())
    drawn = vectors.select("q").where(F.rand(3) < 2 * sample / rows).limit(sample).toArrow()["q"].combine_chunks()
    rotation = Rotation(np.vstack([starts, matrix(drawn, width, np.int64)]), kept)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotation.summary(matrix(batch.column(1), width, np.int64))
            leads = pa.FixedSizeListArray.from_arrays(pa.array(lead.ravel()), lead.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.record_batch([*batch.columns, leads, pa.array(rest)], ["vec_id", "q", "lead", "rest"])

    stored = vectors.select(F.col("vec_id").cast("long"), "q").mapInArrow(summarize, "vec_id long, q array<int>, lead array<double>, rest double")
    stored = checkpoint_frame(stored)

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple]:
        for k in range(0, batch.num_rows, 4096):
            part = batch.slice(k, 4096)
            q = matrix(part.column(1), width, np.int64)
            lead, rest = matrix(part.column(2), rotation.axes.shape[1]), part.column(3).to_numpy()
            yield part.column(0), q, *nearest_centroids(q, lead, rest, centroids, rotation)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), width + 1), np.int64)  # the last column counts vectors
            for batch in batches:
                for _, q, cluster, _ in assigned(batch, centroids):
                    for c in np.unique(cluster):
                        own = q[cluster == c]
                        total[c] += [*own.sum(0), len(own)]
            for c, row in enumerate(total):
                yield pa.record_batch([pa.array([c] * (width + 1), pa.int32()), pa.array(range(width + 1), pa.int32()), pa.array(row)], ["c", "i", "x"])

        new, counts = centroids.copy(), np.zeros(len(centroids), object)
        found = stored.mapInArrow(sums, "c int, i int, x long").groupBy("c", "i").agg(F.sum("x").alias("x")).collect()
        for row in found:
            if row.i == width:
                counts[row.c] = row.x
        for row in found:
            if row.i < width and counts[row.c]:
                new[row.c, row.i] = row.x // counts[row.c]
        return new

    centroids = starts
    for _ in range(rounds):
        before, centroids = centroids, moved(centroids)
        if (before == centroids).all():
            break

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in assigned(batch, centroids):
                yield pa.record_batch([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return checkpoint_frame(stored.mapInArrow(label, result)), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add to every row the summed distance of its cluster and of all rows, and a digest of its centroid."""
    sums = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()]
    clusters = assigned.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
