"""Score documents for quality with naive Bayes support vectors.

A document is the set of its words and of the forms of one to three neighbouring
words (case, digits, outer signs, repetition), hashed into ``FEATURES`` places.
Each place's indicator is scaled by the logarithm of how much more often good
documents hold it than poor ones, counted over up to ``COUNT_DOCS`` labelled documents
of either class.  A linear hinge-loss model on these values is then fitted by dual
coordinate descent to ``TRAIN_DOCS`` of them per class.  Both samples leave out texts of
more than ``TRAIN_BYTES``; they are bounded so that only their ids travel, never all texts.

Whole texts are scored; null and empty ones hold nothing and get the model's
value for that.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.worker import ship_by_value
from tablelens.llm import labelled
from tablelens.llm import words as w

ship_by_value(__name__)

WORDS, FORMS = 1 << 14, 1 << 13
FEATURES = WORDS + FORMS
COUNT_DOCS, TRAIN_DOCS, TRAIN_BYTES = 20_000, 2000, 20_000
SMOOTHING, COST, PASSES = 1.0, 1.0, 30
FOLDS, HELD_OUT = 3, 1

#: Kinds of bytes: letters, digits and characters beyond ASCII each are one, every sign is its own.
_KIND = np.arange(256, dtype=np.int64)
_KIND[0x30:0x3A], _KIND[0x41:0x5B], _KIND[0x61:0x7B], _KIND[0x80:] = 0x30, 0x41, 0x61, 0x61
_UPPER = np.zeros(256, np.int64)
_UPPER[0x41:0x5B] = 1


def features(texts: pa.Array) -> np.ndarray:
    """Sorted distinct values of text number * ``FEATURES`` + place."""
    data, offsets = w.buffer_of(texts)
    words = w.split_words(data, offsets)
    if not len(words.key):
        return np.zeros(0, np.int64)
    upper = np.concatenate([[0], np.cumsum(_UPPER[data])])
    size = words.end - words.start
    same = np.concatenate([[False], (words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1])])
    form = _KIND[data[words.start]]
    for part in (_KIND[data[words.end - 1]], _KIND[data[np.maximum(words.end - 2, words.start)]],
                 np.minimum(upper[words.end] - upper[words.start], 2), np.minimum(size, 2), same):
        form = form * 256 + part if part is not same else form * 2 + part
    form = w.mix(form.astype(np.uint64))
    out = [words.text * FEATURES + (words.key % np.uint64(WORDS)).astype(np.int64)]
    for n in (1, 2, 3):
        keys = w.phrase_keys(form + np.uint64(n), n)
        text = words.text[:len(keys)]
        whole = text == words.text[n - 1:][:len(keys)]
        out.append((text * FEATURES + WORDS + (keys % np.uint64(FORMS)).astype(np.int64))[whole])
    both = np.sort(np.concatenate(out))
    return both[np.concatenate([[True], both[1:] != both[:-1]])]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's texts of either label hold each place; place -1 counts the texts."""
    counts = np.zeros((2, FEATURES + 1), np.int64)
    for piece in w.pieces(batches, "text"):
        label = piece.column("label").to_numpy()
        held = features(piece.column("text"))
        np.add.at(counts, (label[held // FEATURES], held % FEATURES), 1)
        counts[:, -1] += np.bincount(label, minlength=2)
    place = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(np.where(place == FEATURES, -1, place)), pa.array(counts[0, place]),
                                      pa.array(counts[1, place])], names=["place", "zeros", "ones"])


def log_count_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """For each place, how much more often documents labelled 1 hold it, over a large sample."""
    known = labelled.choose(docs, labels, "quality", COUNT_DOCS, COUNT_DOCS, TRAIN_BYTES)
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")
            .mapInArrow(_count, "place long, zeros long, ones long")
            .groupBy("place").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow())
    counts, place = np.zeros((2, FEATURES + 1)), rows.column("place").to_numpy()
    counts[0, place], counts[1, place] = rows.column("zeros").to_numpy(), rows.column("ones").to_numpy()
    share = (counts[:, :-1] + SMOOTHING) / (counts[:, -1:] + 2 * SMOOTHING)
    return np.log(share[1] / share[0])


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray, size: int) -> np.ndarray:
    """Weights of a linear model with squared hinge loss, by dual coordinate descent; the last one is the offset.

    Each row has the places and values of its features; ``sign`` is 1 or -1.
    """
    weights, alpha, draw = np.zeros(size + 1), np.zeros(len(rows)), np.random.default_rng(5)
    balance = np.where(sign > 0, (sign < 0).sum(), (sign > 0).sum()) / max(1, len(sign)) * 2
    soft = 1 / (2 * COST * np.maximum(balance, 1e-3))
    norm = np.array([values @ values + 1 for _, values in rows]) + soft
    for _ in range(PASSES):
        most = 0.0
        for i in draw.permutation(len(rows)):
            at, values = rows[i]
            slope = sign[i] * (weights[at] @ values + weights[-1]) - 1 + soft[i] * alpha[i]
            new = max(alpha[i] - slope / norm[i], 0.0)
            if change := new - alpha[i]:
                weights[at] += change * sign[i] * values
                weights[-1] += change * sign[i]
                alpha[i], most = new, max(most, abs(change))
        if most < 1e-4:
            break
    return weights


def _rows(texts: pa.Array, ratios: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's places and scaled indicators, of unit length so that long texts don't weigh more."""
    held = features(texts)
    cuts = np.searchsorted(held // FEATURES, np.arange(1, len(texts)))
    rows = []
    for part in np.split(held % FEATURES, cuts):
        values = ratios[part]
        rows.append((part, values / max(1e-9, np.sqrt(values @ values))))
    return rows


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good; a column of that name is replaced.

    ``labels`` (doc_id, quality) are learnt from; without both classes there is nothing to learn, and all scores are 1.
    """
    docs = docs.drop("score")
    names = docs.columns
    texts, known = labelled.sample(docs, labels, "quality", TRAIN_DOCS, TRAIN_DOCS, TRAIN_BYTES)
    model = None
    if len(np.unique(known)) == 2:
        ratios = log_count_ratios(docs, labels)
        rows, sign, fit = _rows(texts, ratios), np.where(known == 1, 1, -1), np.arange(len(known)) % 4 != 3
        fit |= len(np.unique(known[~fit])) < 2
        weights = fit_hinge([x for x, use in zip(rows, fit) if use], sign[fit], FEATURES)
        values = np.array([weights[at] @ x + weights[-1] for at, x in rows])
        test = ~fit if not fit.all() else fit
        slope, offset = labelled.calibrate(values[test], known[test])
        offset += labelled.odds(labels, "quality") - float(np.log(known.sum() / (len(known) - known.sum())))
        model = ratios, ratios * weights[:-1], float(weights[-1]), (slope, offset)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches, "text"):
            scores = np.ones(piece.num_rows)
            if model:
                ratios, scaled, offset, curve = model
                held = features(piece.column("text"))
                text, place, n = held // FEATURES, held % FEATURES, piece.num_rows
                length = np.sqrt(np.bincount(text, ratios[place] ** 2, n))
                scores = labelled.probability(np.bincount(text, scaled[place], n) / np.maximum(length, 1e-9) + offset, curve)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores)], names=[*names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the probability that it is good, learnt from the labels outside the held-out fold."""
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{x}.parquet")) for x in ("documents", "labels"))
    scored = score_quality(docs.select("doc_id", "text"), labels.where(labelled.fold(FOLDS) != HELD_OUT))
    return scored.select("doc_id", F.coalesce(labelled.fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
