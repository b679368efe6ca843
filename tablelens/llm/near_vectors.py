"""Link nearly parallel vectors of the same label by cross-polytope hashing.

Each of ``TABLES`` tables turns a vector by pseudo-random rotations (sign flips and
fast Hadamard transforms) and takes the nearest axis of each as its bucket.  A vector
also looks into the buckets of its second-nearest axes.  Every pair that meets is then
compared exactly, so no link is wrong; of the pairs of cosine ``COSINE`` or more, the
tables find all but a few in a thousand.

Vectors that are equal but for a power of two are one class and are compared once.  Vectors that are null, zero, or hold
null or non-finite components link with nothing, nor do those without a label.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.worker import ship_by_value
from tablelens.llm.tables import components, durable

ship_by_value(__name__)

COSINE, TABLES, ROTATIONS = 0.98, 16, 3


def _hadamard(x: np.ndarray) -> np.ndarray:
    size = 1
    while size < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, size)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        size *= 2
    return x / math.sqrt(x.shape[1])


def buckets_of(vectors: np.ndarray, hashes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and table, the bucket it lies in, and the ones that it looks into besides."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    draw, own, probes = np.random.default_rng(42), [], []
    rows = np.arange(len(vectors))
    for _ in range(TABLES):
        axes = []
        for _ in range(hashes):
            turned = padded
            for _ in range(ROTATIONS):
                turned = _hadamard(turned * draw.choice([-1.0, 1.0], size))
            two = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            values = turned[rows[:, None], two]
            order = np.argsort(-np.abs(values), axis=1)
            axes.append(np.take_along_axis(two * 2 + (values < 0), order, 1))
        key = lambda pick: sum(axis[:, second] * (2 * size) ** i for i, (axis, second) in enumerate(zip(axes, pick)))
        own.append(key([0] * hashes))
        probes.append(np.stack([key([int(i == j) for i in range(hashes)]) for j in range(hashes)], 1))
    return np.stack(own, 1), np.stack(probes, 1)


def _hash(hashes: int):
    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            size = np.array([len(x) for x in vectors], np.int64)
            for length in np.unique(size):  # vectors of different length never meet
                at = np.flatnonzero(size == length)
                own, probes = buckets_of(np.array([vectors[i] for i in at], float).reshape(len(at), length), hashes)
                keys = np.concatenate([own[:, :, None], probes], 2)
                n = keys[0].size
                table = np.tile(np.repeat(np.arange(TABLES), hashes + 1), len(at)) + TABLES * int(length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("head").take(pa.array(np.repeat(at, n))), batch.column("label").take(pa.array(np.repeat(at, n))),
                     pa.array(table), pa.array(keys.ravel()), pa.array(np.tile(np.arange(hashes + 1) == 0, len(at) * TABLES))],
                    names=["head", "label", "table", "bucket", "own"])

    return hash_


def link_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links and component_id."""
    valid = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    # Classes are told by two independent hashes of all components.
    # A power of two brings the largest component near 1, so that products of tiny or huge ones stay exact.
    peak = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    scale = F.when(valid, F.pow(F.lit(2.0), F.least(F.lit(1000), -F.floor(F.log2(peak)))))
    # As an array, the scale is computed once a vector and not once a component.
    exact = F.zip_with("embedding", F.array_repeat(scale, F.size("embedding")), lambda x, y: x.cast("double") * y + 0.0)
    rows = durable(vectors.select("vec_id", "label", exact.alias("vector"), F.coalesce(valid, F.lit(False)).alias("valid"))
                   .withColumns({f"key_{i}": F.xxhash64(F.lit(i), "label", "vector") for i in (0, 1)}))
    classes = durable(rows.where("valid").groupBy("key_0", "key_1").agg(
        F.min("vec_id").alias("head"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")))
    dims, n = classes.agg(F.max(F.size("vector")), F.count("*")).first()
    hashes = max(2, round(math.log(max(n, 2)) / math.log(2 * max(dims or 2, 2))))
    met = durable(classes.select("head", "label", "vector").mapInArrow(
        _hash(hashes), f"head long, label {dict(classes.dtypes)['label']}, table long, bucket long, own boolean"))
    keys = ["label", "table", "bucket"]
    pairs = (met.where("own").select(*keys, F.col("head").alias("x")).join(met.select(*keys, F.col("head").alias("y")), keys)
             .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    side = lambda x: classes.select(F.col("head").alias(x), F.col("vector").alias(f"v_{x}"), F.col("copies").alias(f"n_{x}"))
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)
    links = durable(pairs.join(side("a"), "a").join(side("b"), "b")
                    .where(dot("v_a", "v_b") / F.sqrt(dot("v_a", "v_a")) / F.sqrt(dot("v_b", "v_b")) >= COSINE)
                    .select("a", "b", "n_a", "n_b"))
    degree = (links.select(F.col("a").alias("head"), F.col("n_b").alias("n")).unionAll(links.select("b", "n_a"))
              .groupBy("head").agg(F.sum("n").alias("others")))
    groups = classes.select("key_0", "key_1", "head", "copies").join(degree, "head", "left").join(
        components(links).withColumnRenamed("node", "head"), "head", "left").select(
        "key_0", "key_1", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "head").alias("component_id"), F.lit(True).alias("valid"))
    return rows.join(groups, ["key_0", "key_1", "valid"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stored vector, its links, its group and whether it is the one kept of its group."""
    vectors = spark.read.parquet(os.path.join(sf_dir, "embeddings.parquet"))
    return link_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
