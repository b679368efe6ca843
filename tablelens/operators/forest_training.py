"""Training random forests on coded rows, one level of all trees per pass.

MLlib's trainer updates statistics for every feature of every row, tree and
level.  Most features here are 0/1 indicators, and those of one text column are
never 1 together.  So each row is coded once, a byte per numeric feature (its
range between candidate thresholds) and a byte for sets of indicators that
exclude each other.  Each pass counts the codes per tree and open node in every
partition, adds the counts up by tree, and picks each node's best split from
them.  Up to a million rows, a pass a level takes longer than the counting: the
coded rows, some bytes each, are then sent to all tasks, and each grows whole
trees.  Only splits reach the driver, never rows.

The estimators take MLlib's parameters and return MLlib's own models, with the
same bootstrap, candidate thresholds, impurity and stopping rules.  Features may
be arrays as well as vectors.
"""

from __future__ import annotations

import json
import math
import os
import time
import uuid
from dataclasses import dataclass, field
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablelens.functions.worker import ship_by_value
from tablelens.session import work_root

ship_by_value(__name__)

# Rows that candidate thresholds are taken from (10,000 in MLlib).
THRESHOLD_ROWS = 50_000
LEAST_ROWS_PER_TASK, MOST_ROWS_PER_TASK = 20_000, 500_000
ROWS_IN_CACHE = 16_384
# Up to so many rows, each task gets all of them and grows whole trees.
ROWS_FOR_WHOLE_TREES = 1_000_000
# Open nodes whose counts are added up together.
NODES_PER_GROUP = 1024
# How often a row is drawn into a tree's bootstrap sample: Poisson(1), by a random 16-bit number.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)
SUBSETS = {"all": lambda n: n, "sqrt": lambda n: math.ceil(math.sqrt(n)), "onethird": lambda n: math.ceil(n / 3),
           "log2": lambda n: max(1, math.ceil(math.log2(n)))}


@dataclass
class Coding:
    """How features become bytes, and the splits that those allow.

    A column is ``(sets, thresholds)``: one numeric feature, or sets of indicators (no thresholds) that exclude each other
    within a set; each set is a digit of the code.  ``right`` tells for every split which codes of its column go right.
    """
    columns: list[tuple[list[np.ndarray], np.ndarray | None]]
    n_features: int
    bins: list[int] = field(init=False)
    feature: np.ndarray = field(init=False)
    threshold: np.ndarray = field(init=False)
    column: np.ndarray = field(init=False)
    right: np.ndarray = field(init=False)

    def __post_init__(self):
        self.bins, splits, code = [], [], np.arange(256)
        for c, (sets, thresholds) in enumerate(self.columns):
            if thresholds is not None:
                splits += [(sets[0][0], t, c, code > i) for i, t in enumerate(thresholds)]
                self.bins.append(len(thresholds) + 1)
                continue
            self.bins.append(1)
            for features in sets:
                digit = code // self.bins[-1] % (len(features) + 1)
                splits += [(f, 0.5, c, digit == i) for i, f in enumerate(features, 1)]
                self.bins[-1] *= len(features) + 1
        self.feature, self.threshold, self.column = (
            np.array([s[i] for s in splits], dtype=kind) for i, kind in enumerate((np.int64, float, np.int64)))
        self.right = np.array([s[3] for s in splits], dtype=np.uint8).reshape(-1, 256)

    def encode(self, x: np.ndarray) -> np.ndarray:
        codes = np.zeros((len(self.columns), len(x)), dtype=np.uint8)
        for c, (sets, thresholds) in enumerate(self.columns):
            if thresholds is not None:
                codes[c] = np.searchsorted(thresholds, x[:, sets[0][0]], side="left")
                continue
            factor = 1
            for features in sets:
                codes[c] += (x[:, features] @ np.arange(1.0, len(features) + 1)).astype(np.uint8) * np.uint8(factor)
                factor *= len(features) + 1
        return codes


def candidate_thresholds(values: np.ndarray, most: int) -> np.ndarray:
    """Midpoints between distinct values; of many, those that cut the values into ``most + 1`` parts of like size.

    The two outer parts are halved on until they hold a single value: sums often hang on a few very large ones.
    """
    distinct, counts = np.unique(values, return_counts=True)
    at = np.arange(len(distinct) - 1)
    if len(at) > most:
        tails = 0.5 ** np.arange(1, 1 + math.ceil(math.log2(len(values)))) / (most + 1)
        shares = np.concatenate([np.arange(1, most + 1) / (most + 1), tails, 1 - tails])
        upto, wanted = np.append(0, np.cumsum(counts)), len(values) * shares
        at = np.searchsorted(upto[1:], wanted)
        at = np.unique(at - (wanted - upto[at] < upto[at + 1] - wanted))  # the nearer end of the value that is cut
        at = at[(at >= 0) & (at < len(distinct) - 1)]
    middle = np.unique(distinct[at] / 2 + distinct[at + 1] / 2)
    return middle[np.isfinite(middle)]


def exclusive_sets(indicators: np.ndarray, together: np.ndarray) -> list[list[int]]:
    """Indicators in sets of which no two are 1 in the same row, by the rows that each pair shares."""
    sets: list[list[int]] = []
    for f in indicators:
        home = next((s for s in sets if len(s) < 255 and not together[f, s].any()), None)
        if home is None:
            sets.append([int(f)])
        else:
            home.append(int(f))
    return sets


def packed(sets: list[list[int]]) -> list[list[np.ndarray]]:
    """Sets of indicators dealt to as few bytes as they fit in, smallest first."""
    columns, codes = [], 256
    for features in sorted(sets, key=len):
        codes *= len(features) + 1
        if codes > 256:
            columns.append([])
            codes = len(features) + 1
        columns[-1].append(np.array(features))
    return columns


@dataclass
class Rules:
    """When and how nodes split.  ``weights`` holds the class weights; a regression has none.  No split is on a ``removed`` feature."""
    seed: int
    n_tried: int
    min_rows: int
    least_gain: float
    weights: np.ndarray | None
    removed: tuple[int, ...] = ()

    def worth(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, their weight, and the sum of squares over weight, which grows as a node's impurity falls."""
        rows = stats[..., 0] if self.weights is None else stats.sum(axis=-1)
        sums = stats[..., 1:] if self.weights is None else stats * self.weights
        weight = rows if self.weights is None else sums.sum(axis=-1)
        return rows, weight, np.square(sums).sum(axis=-1) / np.maximum(weight, 1e-300)


def tried_features(rules: Rules, tree: int, nodes: np.ndarray, n_features: int) -> np.ndarray:
    """Which features each node tries, drawn by hash, so that a node's draw doesn't depend on the tree's final depth."""
    removed = list(rules.removed)
    if rules.n_tried >= n_features - len(removed):
        tried = np.ones((len(nodes), n_features), dtype=bool)
        tried[:, removed] = False
        return tried
    h = nodes.astype(np.uint64)[:, None] * np.uint64(n_features) + np.arange(n_features, dtype=np.uint64)
    h += np.uint64((rules.seed * 1_000_003 + tree) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    h ^= h >> np.uint64(31)
    h[:, removed] = np.iinfo(np.uint64).max
    tried = np.zeros(h.shape, dtype=bool)
    np.put_along_axis(tried, np.argpartition(h, rules.n_tried - 1, axis=1)[:, :rules.n_tried], True, axis=1)
    return tried


def choose_splits(total: np.ndarray, counts_of, coding: Coding, rules: Rules, tree: int, nodes: np.ndarray) -> tuple:
    """Per node that gains by a split: its place in ``nodes``, the split, its gain and the rows on both sides.

    ``total`` holds each node's statistics, and ``counts_of(column, some)`` gives those of some nodes by the column's code.
    It is asked only for nodes that try a feature of the column.
    """
    tried = tried_features(rules, tree, nodes, coding.n_features)
    _, weight, worth = rules.worth(total)
    gain, best, n_left, n_right = np.full(len(nodes), -np.inf), np.zeros(len(nodes), dtype=np.int64), np.zeros(len(nodes)), np.zeros(len(nodes))
    for c, bins in enumerate(coding.bins):
        splits = np.flatnonzero(coding.column == c)
        fits = tried[:, coding.feature[splits]]
        some = np.flatnonzero(fits.any(axis=1))
        if not some.size:
            continue
        right = coding.right[splits, :bins].astype(float) @ counts_of(c, some)
        (left_rows, _, worth_left), (right_rows, _, worth_right) = (rules.worth(s) for s in (total[some, None] - right, right))
        found = (worth_left + worth_right - worth[some, None]) / np.maximum(weight[some, None], 1e-300)
        found = np.where(fits[some] & (left_rows >= rules.min_rows) & (right_rows >= rules.min_rows), found, -np.inf)
        at = found.argmax(axis=1)
        better = np.flatnonzero(found[np.arange(len(some)), at] > gain[some])
        at, some = at[better], some[better]
        gain[some], best[some], n_left[some], n_right[some] = found[better, at], splits[at], left_rows[better, at], right_rows[better, at]
    split = np.flatnonzero(gain > rules.least_gain)
    return split, best[split], gain[split], n_left[split], n_right[split]


def best_splits(counts: np.ndarray, coding: Coding, rules: Rules, tree: int, nodes: np.ndarray) -> tuple:
    """``choose_splits`` by ``counts``, which holds statistics by node, code (all columns' side by side) and kind."""
    starts = np.append(0, np.cumsum(coding.bins))
    return choose_splits(counts[:, :coding.bins[0]].sum(axis=1), lambda c, some: counts[some, starts[c]:starts[c + 1]], coding, rules, tree, nodes)


class Tree:
    """A growing tree: nodes in the order of their levels, a leaf being its own child.

    It is the tree ``number`` of its ``forest``, and learns from all rows but those of the fold ``held_out``.
    """

    def __init__(self, number: int, forest: int = 0, held_out: int = -1):
        self.number, self.forest, self.held_out = number, forest, held_out
        self.split, self.gain, self.children = np.array([-1]), np.array([-1.0]), np.array([[0, 0]])
        self.open, self.levels = np.array([0]), [0, 1]

    def grow(self, nodes, splits, gains, n_left, n_right, least: int) -> None:
        first = len(self.split)
        born = first + np.arange(2 * len(nodes))
        self.split[nodes], self.gain[nodes], self.children[nodes] = splits, gains, born.reshape(-1, 2)
        self.split = np.append(self.split, np.full(len(born), -1))
        self.gain = np.append(self.gain, np.full(len(born), -1.0))
        self.children = np.concatenate([self.children, np.stack([born, born], axis=1)])
        self.open = born[np.stack([n_left, n_right], axis=1).reshape(-1) >= least]
        self.levels.append(len(self.split))


def _received(shared) -> list[SimpleNamespace]:
    # Broadcast values hold no classes of this package, which executors may lack.
    return [SimpleNamespace(**tree) for tree in shared.value]


def node_of(tree: Tree | SimpleNamespace, coding: Coding, codes: np.ndarray, rows: np.ndarray, depth: int | None = None) -> np.ndarray:
    """The node that each of ``rows`` has reached, in the tree down to ``depth``."""
    flat, reached = codes.reshape(-1), np.zeros(len(rows), dtype=np.int64)
    if len(tree.split) == 1:
        return reached
    column, side = coding.column[tree.split] * codes.shape[1], tree.split * 256 % coding.right.size
    right, children = coding.right.reshape(-1), tree.children.reshape(-1)
    for start in range(0, len(rows), ROWS_IN_CACHE):
        some = rows[start:start + ROWS_IN_CACHE]
        node = reached[start:start + ROWS_IN_CACHE]
        for _ in range(len(tree.levels) - 2 if depth is None else min(depth, len(tree.levels) - 2)):
            code = flat.take(column.take(node) + some)
            node = children.take(2 * node + right.take(side.take(node) + code))
        reached[start:start + ROWS_IN_CACHE] = node
    return reached


def _partition(batches) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A partition's blocks in a fixed order: the first one's id, all codes, labels and folds."""
    blocks = sorted(((b["block"][i].as_py(), b["codes"][i].as_buffer(), b["labels"][i].as_buffer(), b["folds"][i].as_buffer())
                     for b in batches for i in range(b.num_rows)), key=lambda x: x[0])
    if not blocks:
        return 0, np.zeros((1, 0), dtype=np.uint8), np.zeros(0), np.zeros(0, dtype=np.int8)
    codes = [np.frombuffer(c, dtype=np.uint8).reshape(-1, len(f)) for _, c, _, f in blocks]
    return (blocks[0][0], np.concatenate(codes, axis=1), np.concatenate([np.frombuffer(y) for _, _, y, _ in blocks]),
            np.concatenate([np.frombuffer(f, dtype=np.int8) for *_, f in blocks]))


def _drawn(seed: int, tree: SimpleNamespace, block: int, folds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in a tree's bootstrap sample and how often each is in it."""
    times = DRAWS.take(np.random.default_rng([seed, tree.number, block]).integers(0, 65536, len(folds), dtype=np.uint16))
    rows = np.flatnonzero(times if tree.held_out < 0 else times * (folds != tree.held_out))
    return rows, times[rows].astype(float)


def _count(codes, labels, rows, times, place, n_places: int, coding: Coding, n_classes: int) -> np.ndarray:
    """Statistics by node, code and kind: drawn rows per class, or drawn rows and their sum of labels."""
    kinds = n_classes or 2
    counts = np.empty((n_places, sum(coding.bins), kinds))
    label, start = labels[rows], 0
    weighted = None if n_classes else times * label
    label = label.astype(np.int64) if n_classes else None
    for column, bins in zip(codes, coding.bins):
        cell = place * bins + column.take(rows)
        part = counts[:, start:start + bins]
        if n_classes:
            part[...] = np.bincount(cell * kinds + label, times, n_places * bins * kinds).reshape(part.shape)
        else:
            part[..., 0] = np.bincount(cell, times, n_places * bins).reshape(n_places, bins)
            part[..., 1] = np.bincount(cell, weighted, n_places * bins).reshape(n_places, bins)
        start += bins
    return counts


COUNTS = "tree int, part int, block long, cells binary, counts binary"


def _level_counts(blocks: DataFrame, trees, coding: Coding, seed: int, n_classes: int) -> DataFrame:
    def run(batches):
        block, codes, labels, folds = _partition(batches)
        for t, tree in enumerate(_received(trees) if labels.size else []):
            if not len(tree.open):
                continue
            rows, times = _drawn(seed, tree, block, folds)
            place_of = np.full(len(tree.split), -1)
            place_of[tree.open] = np.arange(len(tree.open))
            place = place_of.take(node_of(tree, coding, codes, rows))
            order = np.flatnonzero(place >= 0)
            if len(tree.open) > NODES_PER_GROUP:
                order = order[np.argsort(place[order], kind="stable")]
            rows, times, place = rows[order], times[order], place[order]
            for start in range(0, len(tree.open), NODES_PER_GROUP):
                size = min(NODES_PER_GROUP, len(tree.open) - start)
                part = slice(*np.searchsorted(place, [start, start + size])) if len(tree.open) > NODES_PER_GROUP else slice(None)
                counts = _count(codes, labels, rows[part], times[part], place[part] - start, size, coding, n_classes).reshape(-1)
                cells = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pylist(
                    [{"tree": t, "part": start // NODES_PER_GROUP, "block": block, "cells": cells.astype(np.uint32).tobytes(),
                      "counts": counts[cells].tobytes()}], schema=ARROW_COUNTS)

    return blocks.mapInArrow(run, COUNTS)


ARROW_COUNTS = pa.schema([("tree", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("cells", pa.binary()), ("counts", pa.binary())])


def _added(table: pa.Table, size: int) -> np.ndarray:
    """Counts of all partitions, added in a fixed order."""
    total = np.zeros(size)
    for r in table.sort_by("block").select(["cells", "counts"]).to_pylist():
        total[np.frombuffer(r["cells"], dtype=np.uint32)] += np.frombuffer(r["counts"])
    return total


def _level_splits(counts: DataFrame, trees, coding: Coding, rules: list[Rules], kinds: int) -> DataFrame:
    def run(table):
        t, part = table["tree"][0].as_py(), table["part"][0].as_py()
        tree = trees.value[t]
        nodes = tree["open"][part * NODES_PER_GROUP:(part + 1) * NODES_PER_GROUP]
        counts = _added(table, len(nodes) * sum(coding.bins) * kinds).reshape(len(nodes), -1, kinds)
        found = best_splits(counts, coding, rules[tree["forest"]], tree["number"], nodes)
        split, best, gain, n_left, n_right = found
        return pa.table({"tree": pa.array(np.full(len(split), t), pa.int32()), "node": nodes[split], "split": best, "gain": gain,
                         "n_left": n_left, "n_right": n_right})

    # Counts are small next to the work on them, so Spark would put them together in too few tasks.
    tasks = 2 * counts.sparkSession.sparkContext.defaultParallelism
    return counts.repartition(tasks, "tree", "part").groupBy("tree", "part").applyInArrow(run, "tree int, node long, split long, gain double, n_left double, n_right double")


def _node_stats(blocks: DataFrame, trees, coding: Coding, seed: int, n_classes: int) -> DataFrame:
    """Per tree, what MLlib keeps of the drawn rows of each leaf: rows per class, or their number, sum and sum of squares."""
    def run(batches):
        block, codes, labels, folds = _partition(batches)
        for t, tree in enumerate(_received(trees) if labels.size else []):
            rows, times = _drawn(seed, tree, block, folds)
            node, label, n = node_of(tree, coding, codes, rows), labels[rows], len(tree.split)
            counts = (np.bincount(node * n_classes + label.astype(np.int64), times, n * n_classes) if n_classes else
                      np.stack([np.bincount(node, times * label ** power, n) for power in range(3)], axis=1).reshape(-1))
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pylist([{"tree": t, "part": 0, "block": block, "cells": cells.astype(np.uint32).tobytes(),
                                               "counts": counts[cells].tobytes()}], schema=ARROW_COUNTS)

    def add(table):
        t = table["tree"][0].as_py()
        total = _added(table, len(trees.value[t]["split"]) * (n_classes or 3))
        return pa.table({"tree": pa.array([t], pa.int32()), "stats": pa.array([total.tobytes()], pa.binary())})

    return blocks.mapInArrow(run, COUNTS).groupBy("tree").applyInArrow(add, "tree int, stats binary")


def _sums(cell: np.ndarray, n_cells: int, times: np.ndarray, labels: np.ndarray, n_classes: int, powers: int = 2) -> np.ndarray:
    """Statistics by cell and kind: drawn rows per class, or drawn rows and the sums of their labels' powers."""
    if n_classes:
        return np.bincount(cell * n_classes + labels, times, n_cells * n_classes).reshape(n_cells, n_classes)
    return np.stack([np.bincount(cell, times * labels ** power if power else times, n_cells) for power in range(powers)], axis=1)


def grow_alone(tree: Tree, codes: np.ndarray, labels: np.ndarray, times: np.ndarray, coding: Coding, rules: Rules, n_classes: int, max_depth: int) -> np.ndarray:
    """Grow a tree to its end from the rows drawn for it, and return the statistics of its leaves."""
    labels = labels.astype(np.int64) if n_classes else labels
    node, flat, right = np.zeros(len(labels), dtype=np.int64), codes.reshape(-1), coding.right.reshape(-1)
    for _ in range(max_depth if coding.columns else 0):
        if not len(tree.open):
            break
        place_of, found = np.full(len(tree.split), -1), []
        place_of[tree.open] = np.arange(len(tree.open))
        place = place_of.take(node)
        moving = np.flatnonzero(place >= 0)
        for start in range(0, len(tree.open), NODES_PER_GROUP):
            nodes = tree.open[start:start + NODES_PER_GROUP]
            rows = moving if len(nodes) == len(tree.open) else np.flatnonzero((place >= start) & (place < start + len(nodes)))
            at, drawn, label = place[rows] - start, times[rows], labels[rows]

            def counts_of(c: int, some: np.ndarray) -> np.ndarray:
                bins, mine = coding.bins[c], slice(None)
                spot = at
                if len(some) < len(nodes):
                    spot_of = np.full(len(nodes), -1)
                    spot_of[some] = np.arange(len(some))
                    spot = spot_of.take(at)
                    mine = np.flatnonzero(spot >= 0)
                cell = spot[mine] * bins + codes[c].take(rows[mine])
                return _sums(cell, len(some) * bins, drawn[mine], label[mine], n_classes).reshape(len(some), bins, -1)

            # Totals are sums over a column's codes, as where trees grow level by level: rounding then settles ties alike.
            total = counts_of(0, np.arange(len(nodes))).sum(axis=1)
            split, *columns = choose_splits(total, counts_of, coding, rules, tree.number, nodes)
            found.append((nodes[split], *columns))
        tree.grow(*(np.concatenate(c) for c in zip(*found)), 2 * rules.min_rows)
        here = node[moving]
        split = tree.split.take(here)
        code = flat.take(coding.column.take(split) * len(labels) + moving)
        node[moving] = tree.children.reshape(-1).take(2 * here + right.take(split * 256 % right.size + code))
    return _sums(node, len(tree.split), times, labels, n_classes, 3)


GROWN = "tree int, split binary, gain binary, children binary, levels binary, stats binary"


def _whole_trees(blocks: DataFrame, trees: list[Tree], coding: Coding, rules: list[Rules], n_classes: int, max_depth: int) -> DataFrame:
    """All trees, grown in as many tasks as run at once; each task gets every block and some of the trees."""
    tasks = min(len(trees), 2 * blocks.sparkSession.sparkContext.defaultParallelism)
    about = [(tree.number, tree.forest, tree.held_out) for tree in trees]
    names = [c.split()[0] for c in GROWN.split(", ")]

    def run(batches):
        stored, task = {}, None
        for batch in batches:
            for r in batch.to_pylist():
                task, folds = r["task"], np.frombuffer(r["folds"], dtype=np.int8)
                codes = np.frombuffer(r["codes"], dtype=np.uint8).reshape(-1, len(folds))
                stored.setdefault(r["part"], []).append((r["block"], codes, np.frombuffer(r["labels"]), folds))
        # A partition's rows are drawn together, as they are where trees grow level by level.
        parts = [sorted(stored[part], key=lambda b: b[0]) for part in sorted(stored)]
        parts = [(blocks[0][0], *(np.concatenate(x, axis=-1) for x in list(zip(*blocks))[1:])) for blocks in parts]
        for t in range(task, len(about), tasks) if parts else ():
            tree, drawn = Tree(*about[t]), []
            for block, codes, labels, folds in parts:
                rows, times = _drawn(rules[tree.forest].seed, tree, block, folds)
                drawn.append((codes[:, rows], labels[rows], times))
            stats = grow_alone(tree, *(np.concatenate(x, axis=-1) for x in zip(*drawn)), coding, rules[tree.forest], n_classes, max_depth)
            grown = (tree.split, tree.gain, tree.children, np.array(tree.levels), stats)
            yield pa.RecordBatch.from_arrays([pa.array([t], pa.int32()), *(pa.array([a.tobytes()], pa.binary()) for a in grown)], names)

    dealt = blocks.withColumn("part", F.spark_partition_id()).withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    return dealt.repartitionById(tasks, "task").mapInArrow(run, GROWN)


def matrix_facts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``_feature_facts`` of rows at hand."""
    ones = (x != 0).astype(np.float32)
    return x.min(axis=0), x.max(axis=0), ((x == 0) | (x == 1)).all(axis=0), ones.T @ ones


def _feature_facts(x: DataFrame, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Smallest and largest value of each feature, whether it is 0 or 1 throughout, and in how many rows each two aren't 0."""
    def run(batches):
        low, high = np.full(n_features, np.inf), np.full(n_features, -np.inf)
        flag, together = np.ones(n_features), np.zeros((n_features, n_features))
        for batch in batches:
            rows = _matrix(batch.column(0), n_features)
            if len(rows):
                least, most, flags, pairs = matrix_facts(rows)
                low, high, flag, together = np.minimum(low, least), np.maximum(high, most), flag * flags, together + pairs
        yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in (low, high, flag, together)], ["low", "high", "flag", "together"])

    parts = [[np.frombuffer(v) for v in r] for r in x.mapInArrow(run, "low binary, high binary, flag binary, together binary").collect()]
    low, high, flag, together = zip(*parts)
    return np.min(low, axis=0), np.max(high, axis=0), np.min(flag, axis=0) == 1, np.sum(together, axis=0).reshape(n_features, n_features)


def _matrix(column: pa.Array, n_features: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)


def find_coding(x: DataFrame, n_rows: int, n_features: int, max_bins: int, seed: int) -> Coding:
    low, high, flag, together = _feature_facts(x, n_features)
    asked = max(max_bins ** 2, THRESHOLD_ROWS)
    sample = x if n_rows <= asked else x.sample(asked / n_rows, seed)
    numeric = np.flatnonzero(~flag & (low < high))
    values = sample.select(*[F.col("x")[int(f)].alias(f"x{f}") for f in numeric]).toArrow() if len(numeric) else None
    return coding_of((low, high, flag, together), lambda f: values[f"x{f}"].to_numpy(), max_bins)


def coding_of(facts: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], values_of, max_bins: int) -> Coding:
    """The coding of features with these ``matrix_facts``; ``values_of`` gives the values to cut a numeric feature at."""
    low, high, flag, together = facts
    columns = []
    for f in np.flatnonzero(~flag & (low < high)):
        # A byte holds 256 codes; halving the outer parts takes up to 34 of them.
        thresholds = candidate_thresholds(values_of(f), min(max_bins, 220) - 1)
        columns.append(([np.array([f])], thresholds if len(thresholds) else np.array([low[f] / 2 + high[f] / 2])))
    columns += [(sets, None) for sets in packed(exclusive_sets(np.flatnonzero(flag & (low < high)), together))]
    return Coding(columns, len(low))


def coded_blocks(rows: DataFrame, coding: Coding, n_rows: int, n_features: int, n_forests: int = 1) -> DataFrame:
    """Rows as blocks of codes, labels and folds, a block per Arrow batch, dealt to as many partitions as there is work for."""
    def run(batches):
        from pyspark import TaskContext
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(b for b in batches if b.num_rows):
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + i]), pa.array([coding.encode(_matrix(batch.column(0), n_features)).tobytes()], pa.binary()),
                 *(pa.array([batch.column(c).to_numpy(zero_copy_only=False).tobytes()], pa.binary()) for c in (1, 2))],
                ["block", "codes", "labels", "folds"])

    useful = max(n_forests, n_rows * n_forests // LEAST_ROWS_PER_TASK)
    tasks = max(min(rows.sparkSession.sparkContext.defaultParallelism, useful), math.ceil(n_rows / MOST_ROWS_PER_TASK))
    return rows.mapInArrow(run, "block long, codes binary, labels binary, folds binary").repartition(tasks)


def grow(blocks: DataFrame, coding: Coding, rules: list[Rules], trees: list[Tree], max_depth: int, n_rows: int) -> dict[int, np.ndarray]:
    """Grow the trees of all forests, each forest by its rules, and return the statistics of each tree's leaves.

    Few rows go to all tasks, which grow whole trees; many stay where they are, and trees grow level by level.
    """
    context, seed, n_classes = blocks.sparkSession.sparkContext, rules[0].seed, 0 if rules[0].weights is None else len(rules[0].weights)
    if n_rows <= ROWS_FOR_WHOLE_TREES:
        stats = {}
        for r in _whole_trees(blocks, trees, coding, rules, n_classes, max_depth).collect():
            tree, stats[r["tree"]] = trees[r["tree"]], np.frombuffer(r["stats"])
            tree.split, tree.gain = np.frombuffer(r["split"], dtype=np.int64), np.frombuffer(r["gain"])
            tree.children, tree.levels = np.frombuffer(r["children"], dtype=np.int64).reshape(-1, 2), np.frombuffer(r["levels"], dtype=np.int64).tolist()
        return stats
    for _ in range(max_depth if coding.columns else 0):
        if not any(len(t.open) for t in trees):
            break
        shared = context.broadcast([vars(tree) for tree in trees])
        counts = _level_counts(blocks, shared, coding, seed, n_classes)
        found = _level_splits(counts, shared, coding, rules, n_classes or 2).toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
        tree_of, *columns = (c.to_numpy() for c in found.columns)
        for t, tree in enumerate(trees):
            mine = slice(*np.searchsorted(tree_of, [t, t + 1]))
            tree.grow(*(c[mine] for c in columns), 2 * rules[tree.forest].min_rows)
        shared.unpersist()
    shared = context.broadcast([vars(tree) for tree in trees])
    return {r["tree"]: np.frombuffer(r["stats"]) for r in _node_stats(blocks, shared, coding, seed, n_classes).collect()}


def node_stats(tree: Tree, stats: np.ndarray) -> np.ndarray:
    """The statistics of all nodes, from those of the leaves."""
    stats = stats.reshape(len(tree.split), -1).copy()
    for first, last in reversed(list(zip(tree.levels, tree.levels[1:]))):
        at = first + np.flatnonzero(tree.split[first:last] >= 0)
        stats[at] = stats[tree.children[at]].sum(axis=1)
    return stats


def node_table(t: int, tree: Tree, stats: np.ndarray, coding: Coding, rules: Rules, depth: int) -> pa.Table:
    """A tree's nodes down to ``depth``, as MLlib stores them."""
    stats, inner = node_stats(tree, stats), tree.split >= 0
    if depth < len(tree.levels) - 1:
        inner[tree.levels[depth]:] = False
        stats, inner = stats[:tree.levels[depth + 1]], inner[:tree.levels[depth + 1]]
    chosen, gain, children = (a[:len(stats)] for a in (tree.split, tree.gain, tree.children))
    if rules.weights is None:
        n_rows, mean = stats[:, 0], stats[:, 1] / np.maximum(stats[:, 0], 1)
        prediction, impurity = mean, np.maximum(stats[:, 2] / np.maximum(stats[:, 0], 1) - mean ** 2, 0)
    else:
        n_rows, stats = stats.sum(axis=1), stats * rules.weights
        prediction = stats.argmax(axis=1).astype(float)
        impurity = 1 - np.square(stats / np.maximum(stats.sum(axis=1, keepdims=True), 1e-300)).sum(axis=1)
    n, size = stats.shape
    lists = lambda sizes, values: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.float64()))
    whole = lambda values: pa.array(values, pa.int32())
    split = pa.StructArray.from_arrays(
        [whole(np.where(inner, coding.feature[chosen] if len(coding.feature) else -1, -1)), lists(inner.astype(int), coding.threshold[chosen[inner]]),
         whole(np.full(n, -1))], ["featureIndex", "leftCategoriesOrThreshold", "numCategories"])
    node = pa.StructArray.from_arrays(
        [whole(np.arange(n)), pa.array(prediction), pa.array(impurity), lists(np.full(n, size), stats.reshape(-1)),
         pa.array(n_rows.astype(np.int64)), pa.array(np.where(inner, gain, -1.0)), *(whole(np.where(inner, children[:, side], -1)) for side in (0, 1)), split],
        ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split"])
    return pa.table({"treeID": whole(np.full(n, t)), "nodeData": node})


def model_documents(spark: SparkSession, estimator, model_class, tree_class: str, n_trees: int, sizes: dict) -> tuple[str, list[tuple[int, str, float]]]:
    """What MLlib stores beside a forest's nodes: its description, and number, description and weight of each tree."""
    def described(name: str, uid: str, leave: tuple, **more) -> str:
        given, default = ({p.name: v for p, v in params.items() if p.name not in leave} for params in (estimator._paramMap, estimator._defaultParamMap))
        return json.dumps({"class": name, "timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "uid": uid, "paramMap": given,
                           "defaultParamMap": default, **more})

    java = f"org.apache.spark.ml.{'regression' if model_class is RandomForestRegressionModel else 'classification'}"
    about = described(f"{java}.{model_class.__name__}", estimator.uid, (), **sizes, numTrees=n_trees)
    of_forest = ("numTrees", "featureSubsetStrategy", "subsamplingRate", "bootstrap")
    small = {k: v for k, v in sizes.items() if k != "numFeatures"}
    return about, [(t, described(f"{java}.{tree_class}", f"{estimator.uid}_{t}", of_forest, numFeatures=sizes["numFeatures"], **small), 1.0) for t in range(n_trees)]


def to_model(spark: SparkSession, estimator, model_class, tree_class: str, nodes: list[pa.Table], sizes: dict):
    """MLlib's model of these trees, through its storage format."""
    path = os.path.join(work_root(spark), "tablelens", "forests", uuid.uuid4().hex)
    about, trees = model_documents(spark, estimator, model_class, tree_class, len(nodes), sizes)
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(os.path.join(path, "metadata"))
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(os.path.join(path, "treesMetadata"))
    spark.createDataFrame(pa.concat_tables(nodes)).coalesce(1).write.parquet(os.path.join(path, "data"))
    return model_class.load(path)


def around_zero(stats: np.ndarray, mean: float) -> np.ndarray:
    """Leaf statistics of labels, from those of labels less their ``mean``."""
    n, total, squares = stats.reshape(-1, 3).T
    return np.stack([n, total + n * mean, squares + 2 * mean * total + n * mean ** 2], axis=1).reshape(-1)


def _train(estimator, dataset: DataFrame, model_class, tree_class: str, depths: tuple[int, ...]) -> list:
    """A model for each depth.  Trees grow once: what a node does doesn't depend on how deep its tree may become."""
    get = estimator.getOrDefault
    classes = model_class is RandomForestClassificationModel
    label = F.col(get("labelCol")).cast("double")
    features = F.col(get("featuresCol"))
    if not isinstance(dataset.schema[get("featuresCol")].dataType, ArrayType):
        features = vector_to_array(features)
    rows = dataset.select(features.alias("x"), label.alias("y"), F.lit(0).cast("byte").alias("fold"))
    if classes:
        weight = F.col(get("weightCol")) if estimator.isSet("weightCol") else F.lit(1.0)
        found = {int(r[0]): r[1:] for r in dataset.groupBy(label).agg(F.count("*"), F.min(weight), F.max(weight)).collect()}
        if any(least != most for _, least, most in found.values()):
            raise ValueError("rows of one class must have one weight")
        n_rows = sum(n for n, _, _ in found.values())
        weights = np.array([found[c][1] if c in found else 0.0 for c in range(max(found, default=0) + 1)])
        mean, least_gain = 0.0, 1e-12
    else:
        n_rows, mean, variance = rows.agg(F.count("*"), F.avg("y"), F.var_pop("y")).first()
        weights, least_gain = None, 1e-12 * (variance or 0.0)
    if not n_rows:
        raise ValueError("no rows to train on")
    n_features = len(rows.select("x").first()[0])
    coding = find_coding(rows.select("x"), n_rows, n_features, get("maxBins"), get("seed"))
    strategy = get("featureSubsetStrategy")
    tried = SUBSETS[("sqrt" if classes else "onethird") if strategy == "auto" else strategy](n_features)
    rules = Rules(get("seed"), tried, get("minInstancesPerNode"), max(get("minInfoGain"), least_gain), weights)
    # Labels are centred while trees grow, which keeps the sums of squares exact enough.
    blocks = coded_blocks(rows.withColumn("y", F.col("y") - F.lit(mean)), coding, n_rows, n_features).persist()
    trees = [Tree(t) for t in range(get("numTrees"))]
    try:
        stats = grow(blocks, coding, [rules], trees, max(depths), n_rows)
    finally:
        blocks.unpersist()
    if not classes:
        stats = {t: around_zero(s, mean) for t, s in stats.items()}
    sizes = {"numFeatures": n_features} | ({"numClasses": len(weights)} if classes else {})
    return [to_model(dataset.sparkSession, estimator.copy({estimator.maxDepth: depth}), model_class, tree_class,
                     [node_table(t, tree, stats[t], coding, rules, depth) for t, tree in enumerate(trees)], sizes) for depth in depths]


class Trial(NamedTuple):
    """A forest that is only tried: it learns from all folds but ``held_out``, without the ``removed`` features."""
    held_out: int
    removed: tuple[int, ...] = ()


class Outcome(NamedTuple):
    """Rows held out from a forest: how many, how many it predicts right (classes), its sum of squared errors and the labels' own (numbers)."""
    n: int
    right: int
    errors: float
    spread: float


OUTCOMES = "forest int, depth int, block long, n double, right double, errors double, total double, squares double"


def _held_out(blocks: DataFrame, trees, coding: Coding, depths: tuple[int, ...], n_classes: int) -> DataFrame:
    """Per partition, forest and depth, how the rows held out from the forest are predicted, by the trees' ``values``."""
    def run(batches):
        block, codes, labels, folds = _partition(batches)
        forests = {}
        for tree in _received(trees) if labels.size else []:
            forests.setdefault(tree.forest, []).append(tree)
        for f, members in forests.items():
            rows = np.flatnonzero(folds == members[0].held_out)
            y = labels[rows]
            for depth in depths if len(rows) else ():
                votes = sum(tree.values[node_of(tree, coding, codes, rows, depth)] for tree in members)
                right = (votes.argmax(axis=1) == y).sum() if n_classes else 0
                errors = 0 if n_classes else np.square(votes[:, 0] / len(members) - y).sum()
                found = [f, depth, block, len(rows), right, errors, y.sum(), np.square(y).sum()]
                yield pa.RecordBatch.from_arrays([pa.array([v]).cast(kind) for v, kind in zip(found, kinds)], names)

    names = [c.split()[0] for c in OUTCOMES.split(", ")]
    kinds = [pa.int32(), pa.int32(), pa.int64()] + 5 * [pa.float64()]
    return blocks.mapInArrow(run, OUTCOMES)


def try_forests(estimator, dataset: DataFrame, trials: list[Trial], depths: tuple[int, ...] | None = None) -> list[list[Outcome]]:
    """For each trial and depth, how a forest does on the fold that it didn't learn from.

    ``dataset`` has arrays of ``features``, ``label`` and ``fold``.  Rows are coded once, and each pass over them serves the
    trees of all trials.  Candidate thresholds come from the features of all folds, splits and values only from a trial's
    own rows.  Classes get balanced weights.
    """
    get, classes = estimator.getOrDefault, isinstance(estimator, RandomForestClassifier)
    depths = depths or (estimator.getMaxDepth(),)
    rows = dataset.select(F.col("features").alias("x"), F.col("label").cast("double").alias("y"), F.col("fold").cast("byte").alias("fold"))
    sizes = rows.groupBy("fold", *(["y"] if classes else [])).agg(F.count("*").alias("n"), F.sum("y").alias("total")).collect()
    n_rows, n_features = sum(r["n"] for r in sizes), len(rows.select("x").first()[0])
    mean = 0.0 if classes else sum(r["total"] for r in sizes) / n_rows
    least_gain = 1e-12 * (1.0 if classes else rows.agg(F.var_pop("y")).first()[0])
    rules = []
    for trial in trials:
        learned = [r for r in sizes if r["fold"] != trial.held_out]
        if not learned:
            raise ValueError("no rows to train on")
        weights = None
        if classes:
            counts = np.bincount([int(r["y"]) for r in learned], [r["n"] for r in learned], int(max(r["y"] for r in sizes)) + 1)
            weights = np.where(counts > 0, counts.sum() / (np.count_nonzero(counts) * np.maximum(counts, 1)), 0.0)
        tried = SUBSETS[get("featureSubsetStrategy")](n_features - len(trial.removed))
        rules.append(Rules(get("seed"), tried, get("minInstancesPerNode"), max(get("minInfoGain"), least_gain), weights, trial.removed))
    coding = find_coding(rows.select("x"), n_rows, n_features, get("maxBins"), get("seed"))
    trees = [Tree(t, f, trial.held_out) for f, trial in enumerate(trials) for t in range(get("numTrees"))]
    blocks = coded_blocks(rows.withColumn("y", F.col("y") - F.lit(mean)), coding, n_rows, n_features, len(trials)).persist()
    try:
        stats = grow(blocks, coding, rules, trees, max(depths), n_rows)
        for t, tree in enumerate(trees):
            known = node_stats(tree, stats[t])
            known = known * rules[tree.forest].weights if classes else known[:, 1::-1]
            tree.values = known / np.maximum(known.sum(axis=1, keepdims=True), 1e-300) if classes else known[:, :1] / np.maximum(known[:, 1:], 1)
        shared = blocks.sparkSession.sparkContext.broadcast([vars(tree) for tree in trees])
        found = _held_out(blocks, shared, coding, depths, len(rules[0].weights) if classes else 0).collect()
    finally:
        blocks.unpersist()

    def outcome(f: int, depth: int) -> Outcome:
        n, right, errors, total, squares = (math.fsum(r[c] for r in found if (r["forest"], r["depth"]) == (f, depth))
                                            for c in ("n", "right", "errors", "total", "squares"))
        return Outcome(int(n), int(right), errors, max(squares - total ** 2 / n, 0.0) if n else 0.0)

    return [[outcome(f, depth) for depth in depths] for f in range(len(trials))]


class ForestClassifier(RandomForestClassifier):
    """MLlib's random forest classifier, trained on coded rows.  Its weight column holds class weights."""

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        return self.fit_depths(dataset, (self.getMaxDepth(),))[0]

    def fit_depths(self, dataset: DataFrame, depths: tuple[int, ...]) -> list[RandomForestClassificationModel]:
        """The models that training with each maximum depth gives, from one training."""
        return _train(self, dataset, RandomForestClassificationModel, "DecisionTreeClassificationModel", depths)


class ForestRegressor(RandomForestRegressor):
    """MLlib's random forest regressor, trained on coded rows."""

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        return _train(self, dataset, RandomForestRegressionModel, "DecisionTreeRegressionModel", (self.getMaxDepth(),))[0]
