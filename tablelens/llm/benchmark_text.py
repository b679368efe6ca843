"""Find passages of benchmark items in documents, for decontamination.

Every task indexes the documents of its shard: the words that can take part in
a match form one sequence with an FM-index, that is a wavelet matrix over its
Burrows-Wheeler transform with a sample of suffix positions.  All benchmark
windows are searched backwards through it at once, and what occurs is located
and merged into spans of words.

A window is ``WINDOW`` consecutive words of an item; an item of fewer words is
one window.  Words are runs of letters and digits in lower case (A to Z), and of
any character beyond ASCII.  A word can take part only if it forms a pair with a
neighbour that some item holds too, in a stretch no shorter than the shortest
window, so most text never enters an index.

The benchmark is read in blocks of ``BLOCK_BYTES``, each searched in one pass over
the documents.  Null texts have no words.  Items without words match nothing; an
item with a null id marks words, but isn't listed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.worker import ship_by_value
from tablelens.llm import words as w
from tablelens.llm.tables import durable

ship_by_value(__name__)

WINDOW = 13
BLOCK_BYTES = 16 << 20
SAMPLE_EVERY = 8
FOUND = ["n_words", "n_hit", "spans", "items"]


class Windows(NamedTuple):
    """The distinct windows of some items: word codes aligned to the right, lengths, and who holds each."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    codes: np.ndarray
    size: np.ndarray
    item_start: np.ndarray
    items: np.ndarray


def windows_of(item_ids: list[int | None], texts: pa.Array) -> Windows:
    data, offsets = w.buffer_of(texts)
    words = w.split_words(w.lower_ascii(data), offsets, w.ALPHANUMERIC)
    vocabulary, code = np.unique(words.key, return_inverse=True)
    code = code.astype(np.int64) + 1
    held: dict[tuple, set] = {}
    for item, start, size in zip(*np.unique(words.text, return_index=True, return_counts=True)):
        for at in range(start, start + max(1, size - WINDOW + 1)):
            held.setdefault(tuple(code[at: at + min(size, WINDOW)].tolist()), set()).add(item_ids[item])
    rows = np.zeros((len(held), WINDOW), np.int64)
    for i, window in enumerate(held):
        rows[i, WINDOW - len(window):] = window
    items = [sorted(x for x in own if x is not None) for own in held.values()]
    near = words.text[1:] == words.text[:-1]
    pairs = np.unique((code[:-1] * (len(vocabulary) + 1) + code[1:])[near])
    return Windows(vocabulary, pairs, rows, np.array([len(x) for x in held], np.int64),
                   np.cumsum([0, *map(len, items)]), np.array([x for own in items for x in own], np.int64))


def _member(sorted_values: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_values, x), max(len(sorted_values) - 1, 0))
    return at, (sorted_values[at] == x if len(sorted_values) else np.zeros(len(x), bool))


class ShardIndex:
    """FM-index of a sequence of word codes; 0 parts stretches and stands at the end."""

    def __init__(self, codes: np.ndarray):
        self.breaks = int((codes == 0).sum())
        suffixes = self._suffixes(codes)
        previous = codes[suffixes - 1]
        self.before = np.concatenate([[0, self.breaks], self.breaks + np.cumsum(np.bincount(codes)[1:])])
        starts = np.concatenate([[True], codes[:-1] == 0])
        self.sampled = (starts | (np.arange(len(codes)) % SAMPLE_EVERY == 0))[suffixes]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]
        self.last = previous
        self.levels = []
        for bit in reversed(range(int(codes.max()).bit_length())):
            ones = (previous >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int((~ones).sum())))
            previous = np.concatenate([previous[~ones], previous[ones]])

    def _suffixes(self, codes: np.ndarray) -> np.ndarray:
        """Positions in order of the suffixes that start there; breaks differ from one another."""
        rank = codes + self.breaks
        rank[codes == 0] = np.arange(self.breaks)
        step = 1
        while True:
            after = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)])
            key = rank * (int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            ranked = key[order]
            fresh = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
            rank = np.empty_like(rank)
            rank[order] = fresh
            if fresh[-1] == len(codes) - 1:
                return order
            step *= 2

    def step(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the rows before ``row`` that follow ``code`` end among the suffixes that start with it."""
        low, high = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            one = (code >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return self.before[code] + high - low

    def search(self, windows: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that occur, with the range of suffixes that start with each."""
        present = windows[:, -1] < len(self.before) - 1
        found, low, high = np.flatnonzero(present), None, None
        low, high = np.zeros(len(found), np.int64), np.full(len(found), len(self.last))
        for back in range(1, windows.shape[1] + 1):
            code = windows[found, -back]
            going = (size[found] >= back)
            usable = ~going | (code < len(self.before) - 1)
            code = np.where(usable, code, 0)
            low = np.where(going, self.step(code, low), low)
            high = np.where(going, self.step(code, high), high)
            left = usable & (high > low)
            found, low, high = found[left], low[left], high[left]
        return found, low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in these rows, walking back to the nearest sampled one."""
        place, walked, open_ = np.zeros_like(row), 0, np.arange(len(row))
        while len(open_):
            done = self.sampled[row]
            place[open_[done]] = self.samples[self.sample_rank[row[done]]] + walked
            open_, row = open_[~done], row[~done]
            row = self.step(self.last[row], row)
            walked += 1
        return place


def _occurrences(words: w.Words, wanted: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence of a window."""
    none = np.zeros(0, np.int64)
    if not len(words.key) or not len(wanted.size):
        return none, none
    code, known = _member(wanted.vocabulary, words.key)
    code = np.where(known, code + 1, 0)
    joined = (words.text[1:] == words.text[:-1]) & known[1:] & known[:-1]
    at = np.flatnonzero(joined)
    joined[at] = _member(wanted.pairs, code[at] * (len(wanted.vocabulary) + 1) + code[at + 1])[1]
    first = np.flatnonzero(np.concatenate([[True], ~joined]))
    size = np.diff(np.append(first, len(code)))
    use = known[first] & (size >= wanted.size.min())
    first, size = first[use], size[use]
    if not len(first):
        return none, none
    ends = np.cumsum(size + 1)
    codes, origin = np.zeros(ends[-1], np.int64), np.zeros(ends[-1], np.int64)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    to, source = np.repeat(ends - size - 1, size) + within, np.repeat(first, size) + within
    codes[to], origin[to] = code[source], source
    index = ShardIndex(codes)
    found, low, high = index.search(wanted.codes, wanted.size)
    count = high - low
    rows = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return origin[index.locate(rows)], np.repeat(found, count)


def _find(wanted: Windows, kept: int, earlier: bool):
    """Appends the columns ``FOUND``, adding to what earlier blocks have found."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches, "text"):
            n = piece.num_rows
            data, offsets = w.buffer_of(piece.column("text"))
            words = w.split_words(w.lower_ascii(data), offsets, w.ALPHANUMERIC)
            total = np.bincount(words.text, minlength=n)
            first_word = np.cumsum(total) - total
            start, window = _occurrences(words, wanted)
            hits = np.zeros(len(words.key) + 1, np.int64)
            np.add.at(hits, start, 1)
            np.add.at(hits, start + wanted.size[window], -1)
            items: list[set] = [set() for _ in range(n)]
            if earlier:
                for i, (spans, own) in enumerate(zip(piece.column("spans").to_pylist(), piece.column("items").to_pylist())):
                    items[i].update(own)
                    for place, size in spans:
                        hits[first_word[i] + place] += 1
                        hits[first_word[i] + place + size] -= 1
            for text, found in np.unique(np.stack([words.text[start], window], 1), axis=0) if len(start) else ():
                items[text].update(wanted.items[wanted.item_start[found]: wanted.item_start[found + 1]].tolist())
            hit = np.cumsum(hits)[:-1] > 0
            edge = np.flatnonzero(np.diff(hit, prepend=False) | (hit & (np.diff(words.text, prepend=-1) != 0)))
            edge = edge[hit[edge]] if len(edge) else edge
            spans: list[list] = [[] for _ in range(n)]
            stop = np.flatnonzero(~hit | np.concatenate([np.diff(words.text) != 0, [True]])) if len(hit) else edge
            for at in edge.tolist():
                end = int(stop[np.searchsorted(stop, at)])
                text = int(words.text[at])
                spans[text].append([at - int(first_word[text]), end - at + int(hit[end])])
            n_hit = np.bincount(words.text[hit], minlength=n)
            names = piece.schema.names[:kept]
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:kept], pa.array(total, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array([sorted(x) for x in items], pa.list_(pa.int64()))],
                names=[*names, *FOUND])

    return find


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with n_words, n_hit, the merged spans of hit words (first word, words) and the items found.

    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop(*FOUND)
    fields = list(docs.schema.fields)
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                           T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
                           T.StructField("items", T.ArrayType(T.LongType()))])
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        block = benchmark.where(part == i).select(F.col("item_id").cast("long"), "text").toArrow()
        wanted = windows_of(block.column("item_id").to_pylist(), block.column("text").combine_chunks())
        docs = docs.mapInArrow(_find(wanted, len(fields), i > 0), schema)
        if i + 1 < blocks:
            docs = durable(docs)
    return docs


def is_contaminated():
    """At least one word in twenty lies in benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its words, those in benchmark text, the items found and whether it is contaminated."""
    docs, benchmark = (spark.read.parquet(os.path.join(sf_dir, f"{x}.parquet")) for x in ("documents", "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return find_benchmark_text(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
