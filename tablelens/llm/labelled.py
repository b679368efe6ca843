"""Bounded samples of labelled documents, and scores turned into probabilities."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.worker import ship_by_value

ship_by_value(__name__)


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def choose(docs: DataFrame, labels: DataFrame, target: str, ones: int, zeros: int, max_bytes: int) -> DataFrame:
    """Ids and labels of up to ``ones`` and ``zeros`` documents labelled so, with texts of at most ``max_bytes`` each.

    The same documents come out however the tables are stored.
    """
    known = labels.select("doc_id", F.col(target).cast("int").alias("label")).distinct()
    size = docs.select("doc_id", F.octet_length("text").alias("size")).where(F.col("size").between(1, max_bytes))
    pool = known.join(size.select("doc_id").distinct(), "doc_id")
    order = F.xxhash64("doc_id")
    return pool.where("label = 1").orderBy(order, "doc_id").limit(ones).unionAll(
        pool.where("label = 0").orderBy(order, "doc_id").limit(zeros))


def sample(docs: DataFrame, labels: DataFrame, target: str, ones: int, zeros: int,
           max_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of the documents that ``choose`` picks."""
    chosen = choose(docs, labels, target, ones, zeros, max_bytes)
    rows = (docs.select("doc_id", "text").where(F.octet_length("text").between(1, max_bytes))
            .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .orderBy(F.xxhash64("doc_id"), "doc_id").select("text", F.col("label").cast("int")).toArrow().combine_chunks())
    texts = rows.column("text")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return texts, rows.column("label").to_numpy()


def odds(labels: DataFrame, target: str) -> float:
    """Logarithm of how many times more often the label is 1 than 0, over all labels."""
    ones, zeros = labels.agg(*(F.count(F.when(F.col(target) == x, 1)) for x in (1, 0))).first()
    return math.log((ones + 1) / (zeros + 1))


def calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from a raw score to a probability, by Newton's method."""
    centre, spread = float(values.mean()), float(values.std()) or 1.0
    x = np.stack([(values - centre) / spread, np.ones(len(values))], 1)
    # Smoothed targets keep the curve finite when the classes part completely.
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * fit)
        fit += np.clip(step, -2, 2)
    return float(fit[0] / spread), float(fit[1] - fit[0] * centre / spread)


def probability(values: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values * curve[0] + curve[1], -30, 30)))
