"""Score documents for toxicity with a small recurrent network.

A text is read in windows of ``WINDOW`` words, each overlapping the next by half.
Every word enters as the sum of a vector of its own and the mean vector of its
character triples, so unseen forms of known words are recognised.  Two gated
recurrent layers read the window in both directions, attention weighs their
states, and the most toxic window decides for the whole text.

The network is trained in numpy on a bounded sample (``TRAIN_TOXIC`` and
``TRAIN_CLEAN`` documents of at most ``TRAIN_BYTES`` each); every window of every text is scored.  Null and
empty texts get the score of a text without any toxic window.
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

WINDOW, STRIDE = 24, 12
TRAIN_TOXIC, TRAIN_CLEAN, TRAIN_BYTES = 1000, 4000, 5000
TRIPLE_ROWS, SIZE, HIDDEN = 1 << 13, 12, 8
#: Words in at least so many of the training texts have a vector of their own; others go by their characters.
COMMON_WORD = 6
EPOCHS, BATCH, RATE, DECAY, SMOOTH = 5, 768, 0.02, 1e-4, 0.02
FOLDS, HELD_OUT = 5, 0


class Inputs:
    """The distinct words of some texts and all windows over them."""

    def __init__(self, texts: pa.Array):
        data, offsets = w.buffer_of(texts)
        data = w.lower_ascii(data)
        words = w.split_words(data, offsets, w.ALPHANUMERIC)
        keys, first, self.word = np.unique(words.key, return_index=True, return_inverse=True)
        self.key = keys
        size = (words.end - words.start)[first]
        self.start = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(self.start - words.start[first], size)
        byte = data[at].astype(np.uint64)
        before, after = np.roll(byte, 1), np.roll(byte, -1)
        before[self.start] = 0
        after[self.start + size - 1] = 0
        self.triple = (w.mix(before << np.uint64(16) | byte << np.uint64(8) | after) % np.uint64(TRIPLE_ROWS)).astype(np.int64)
        self.size = size
        count = np.bincount(words.text, minlength=len(texts))
        windows = np.where(count > 0, np.maximum(0, -(-(count - WINDOW) // STRIDE)) + 1, 0)
        self.holders = np.bincount(np.unique(self.word * len(texts) + words.text) // max(len(texts), 1))
        self.text = np.repeat(np.arange(len(texts)), windows)
        begin = (np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE
        place = begin[:, None] + np.arange(WINDOW)
        self.filled = place < count[self.text][:, None]
        self.at = np.where(self.filled, place + (np.cumsum(count) - count)[self.text][:, None], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights by name; ``forward`` and ``backward`` work on a batch of windows."""

    def __init__(self, words: np.ndarray, seed: int = 3):
        self.words = words
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"word": np.zeros((len(words) + 1, SIZE), np.float32),
                        "triple": np.zeros((TRIPLE_ROWS, SIZE), np.float32),
                        "look": normal(2 * HIDDEN, HIDDEN), "weigh": normal(HIDDEN), "out": normal(2 * HIDDEN),
                        "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"in_{way}": normal(SIZE, 3 * HIDDEN), f"shift_{way}": np.zeros(3 * HIDDEN, np.float32),
                             f"gates_{way}": normal(HIDDEN, 2 * HIDDEN), f"state_{way}": normal(HIDDEN, HIDDEN)}

    def rows(self, key: np.ndarray) -> np.ndarray:
        """Each word's row in the table of words; the last row is for all others and stays zero."""
        at = np.searchsorted(self.words, key)
        found = np.append(self.words, np.uint64(0))[at] == key
        return np.where(found, at, len(self.words))

    def vectors(self, inputs: Inputs) -> np.ndarray:
        """One vector for each distinct word."""
        if not len(inputs.size):
            return np.zeros((0, SIZE), np.float32)
        triples = np.add.reduceat(self.weights["triple"][inputs.triple], inputs.start, axis=0)
        return self.weights["word"][self.rows(inputs.key)] + triples / inputs.size[:, None].astype(np.float32)

    def forward(self, x: dict[str, np.ndarray], at: np.ndarray, filled: np.ndarray, keep: bool = False):
        """Logits of windows; ``x`` holds each word's part of the gates, by direction."""
        p, n = self.weights, len(at)
        states, trace = np.zeros((WINDOW, n, 2 * HIDDEN), np.float32), {"f": [], "b": []}
        for side, way in enumerate("fb"):
            h = np.zeros((n, HIDDEN), np.float32)
            for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
                part = x[way][at[:, t]]
                gates = _sigmoid(part[:, :2 * HIDDEN] + h @ p[f"gates_{way}"])
                reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:] * filled[:, t, None]
                new = np.tanh(part[:, 2 * HIDDEN:] + (reset * h) @ p[f"state_{way}"])
                if keep:
                    trace[way].append((t, h, gates, update, new))
                h = h + update * (new - h)
                states[t, :, side * HIDDEN:(side + 1) * HIDDEN] = h
        seen = np.tanh(states @ p["look"])
        score = np.where(filled.T, seen @ p["weigh"], -1e9)
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        logit = pooled @ p["out"] + p["bias"]
        return (logit, (trace, states, seen, share, pooled)) if keep else logit

    def project(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {way: vectors @ self.weights[f"in_{way}"] + self.weights[f"shift_{way}"] for way in "fb"}

    def backward(self, vectors, at, filled, error, kept) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights and of the word vectors, given that of the logits."""
        p, (trace, states, seen, share, pooled) = self.weights, kept
        grad = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_share = np.einsum("nh,tnh->tn", d_pooled, states)
        d_score = share * (d_share - (share * d_share).sum(0))
        grad["weigh"] = np.einsum("tn,tnh->h", d_score, seen)
        d_seen = d_score[:, :, None] * p["weigh"] * (1 - seen * seen)
        grad["look"] = np.einsum("tnh,tnk->hk", states, d_seen)
        d_states = share[:, :, None] * d_pooled + d_seen @ p["look"].T
        d_vectors = np.zeros_like(vectors)
        for side, way in enumerate("fb"):
            grad |= {f"{x}_{way}": np.zeros_like(p[f"{x}_{way}"]) for x in ("in", "shift", "gates", "state")}
            d_h = np.zeros((len(at), HIDDEN), np.float32)
            for t, h, gates, update, new in reversed(trace[way]):
                d_h = d_h + d_states[t, :, side * HIDDEN:(side + 1) * HIDDEN]
                reset, raw = gates[:, :HIDDEN], gates[:, HIDDEN:]
                d_new = d_h * update * (1 - new * new)
                d_reset_h = d_new @ p[f"state_{way}"].T
                d_gates = np.concatenate([d_reset_h * h * reset * (1 - reset),
                                          d_h * (new - h) * filled[:, t, None] * raw * (1 - raw)], 1)
                grad[f"state_{way}"] += (reset * h).T @ d_new
                grad[f"gates_{way}"] += h.T @ d_gates
                d_part = np.concatenate([d_gates, d_new], 1)
                grad[f"in_{way}"] += vectors[at[:, t]].T @ d_part
                grad[f"shift_{way}"] += d_part.sum(0)
                np.add.at(d_vectors, at[:, t], d_part @ p[f"in_{way}"].T)
                d_h = d_h * (1 - update) + d_reset_h * reset + d_gates @ p[f"gates_{way}"].T
        return grad, d_vectors

    def window_logits(self, inputs: Inputs) -> np.ndarray:
        x = self.project(self.vectors(inputs))
        return np.concatenate([np.zeros(0, np.float32), *(
            self.forward(x, inputs.word[inputs.at[i: i + 2048]], inputs.filled[i: i + 2048])
            for i in range(0, len(inputs.at), 2048))])


def _worst(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The highest value of each text's windows; -inf without windows."""
    out = np.full(n, -np.inf)
    np.maximum.at(out, text, values)
    return out


def train(texts: pa.Array, labels: np.ndarray) -> tuple[Network, tuple[float, float], float]:
    """The network, the curve from its highest logit to a probability, and the lowest logit seen."""
    inputs = Inputs(texts)
    network = Network(inputs.key[inputs.holders >= COMMON_WORD])
    draw = np.random.default_rng(11)
    mean, square = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))
    fit = np.arange(len(texts)) % 5 != 4
    toxic, usable, rows = labels[inputs.text] == 1, fit[inputs.text], network.rows(inputs.key)
    for epoch in range(EPOCHS):
        chosen = usable & (toxic | (draw.random(len(toxic)) < 0.4))
        if epoch:
            chosen = usable.copy()
            # Most windows of a toxic text are harmless; from now on only its worst ones stand for it.
            logits = network.window_logits(inputs)
            chosen &= ~toxic | (logits >= np.minimum(_worst(logits, inputs.text, len(texts))[inputs.text], 2.0))
            # Of the windows already known to be harmless, some suffice.
            chosen &= toxic | (logits > -2.5) | (draw.random(len(logits)) < 0.2)
        order, rate = draw.permutation(np.flatnonzero(chosen)), RATE * (1 - epoch / EPOCHS)
        weight = np.where(toxic, ((~toxic & chosen).sum() / max(1, (toxic & chosen).sum())) ** 0.5, 1.0)
        batch = min(BATCH, len(order) // 40 + 16)  # few texts still make for enough steps
        for i in range(0, len(order), batch):
            own = order[i: i + batch]
            used, at = np.unique(inputs.word[inputs.at[own]], return_inverse=True)
            part = Inputs.__new__(Inputs)
            part.key, part.size = inputs.key[used], inputs.size[used]
            part.start = np.cumsum(part.size) - part.size
            part.triple = inputs.triple[np.arange(part.size.sum()) + np.repeat(inputs.start[used] - part.start, part.size)]
            vectors, at, filled = network.vectors(part), at.reshape(len(own), WINDOW), inputs.filled[own]
            logit, kept = network.forward(network.project(vectors), at, filled, keep=True)
            target = np.where(toxic[own], 1 - SMOOTH, SMOOTH)
            error = ((_sigmoid(logit) - target) * weight[own] / len(own)).astype(np.float32)
            grad, d_vectors = network.backward(vectors, at, filled, error, kept)
            updates = [(name, slice(None), g) for name, g in grad.items()]
            for name, row, g in (("word", rows[used], d_vectors),
                                 ("triple", part.triple, np.repeat(d_vectors / part.size[:, None], part.size, axis=0))):
                touched, to = np.unique(row, return_inverse=True)
                total = np.stack([np.bincount(to, x) for x in g.T], 1)
                keep = touched < len(network.words) if name == "word" else slice(None)
                updates.append((name, touched[keep], total[keep]))
            for name, at_, g in updates:
                g = g + DECAY * network.weights[name][at_]
                mean[name][at_] += 0.1 * (g - mean[name][at_])
                square[name][at_] = 0.99 * square[name][at_] + 0.01 * g * g
                network.weights[name][at_] -= (rate * mean[name][at_] / (np.sqrt(square[name][at_]) + 1e-6)).astype(np.float32)
    worst = _worst(network.window_logits(inputs), inputs.text, len(texts))
    seen = np.isfinite(worst)
    unseen = seen & ~fit if len(np.unique(labels[seen & ~fit])) == 2 else seen
    return network, labelled.calibrate(worst[unseen], labels[unseen]), float(worst[seen].min())


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic; a column of that name is replaced.

    ``labels`` (doc_id, toxic) are learnt from; without both classes there is nothing to learn, and all scores are 0.
    """
    docs = docs.drop("score")
    names = docs.columns
    texts, known = labelled.sample(docs, labels, "toxic", TRAIN_TOXIC, TRAIN_CLEAN, TRAIN_BYTES)
    model = train(texts, known) if len(np.unique(known)) == 2 else None
    if model:
        network, (slope, offset), least = model
        offset += labelled.odds(labels, "toxic") - float(np.log(known.sum() / (len(known) - known.sum())))
        model = network, (slope, offset), least

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches, "text", 1 << 20):
            scores = np.zeros(piece.num_rows)
            if model:
                network, curve, least = model
                inputs = Inputs(piece.column("text"))
                worst = _worst(network.window_logits(inputs), inputs.text, piece.num_rows)
                scores = labelled.probability(np.maximum(worst, least), curve)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores)], names=[*names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the probability that it is toxic, learnt from the labels outside the held-out fold."""
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{x}.parquet")) for x in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), labels.where(labelled.fold(FOLDS) != HELD_OUT))
    return scored.select("doc_id", F.coalesce(labelled.fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
