"""Measure how far the word use of each source differs from the other sources of its language.

Terms are runs of letters (A to Z in lower case, and everything beyond ASCII).  A language
keeps the terms that at least ``LEAST_DOCS`` of its documents hold.  Each source's counts of
them become smoothed shares in billionths, ``1 + floor(10**9 * (count + 1) / (N + V))``, and the
difference of a share p from another q costs ``floor((p - q)**2 / q)``.

Kept terms are numbered within slices of about ``SLICE_TERMS``, and a source's counts in a slice
are two sorted arrays.  Every unordered pair of sources is one row per slice: the shorter array
gallops through the longer one, and terms that both, one or neither source has are priced in
both directions.  Slices keep memory small however many terms a language has.

All arithmetic is on whole numbers and exact for up to 9 * 10**13 occurrences in a language.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.worker import ship_by_value
from tablelens.llm import words as w
from tablelens.llm.tables import durable, stored

ship_by_value(__name__)

LEAST_DOCS = 3
SLICE_TERMS = 1000
TOP_TERMS = 200

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_COUNTS = "lang string, source string, term string, n long, docs long"
_PRICED = "lang string, source string, item string, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, for a few million words at a time."""
    for piece in w.pieces(batches, "text"):
        data, offsets = w.buffer_of(piece.column("text"))
        data = w.lower_ascii(data)
        words = w.split_words(data, offsets, _LETTERS)
        if not len(words.key):
            continue
        groups: dict[tuple, int] = {}
        group = np.array([groups.setdefault(x, len(groups)) for x in zip(piece.column("lang").to_pylist(), piece.column("source").to_pylist())])
        # Keys of different groups are told apart by a mixed-in number, so one sort serves all of them.
        key = w.mix(words.key + w.mix(group.astype(np.uint64) + np.uint64(1))[words.text])
        order = np.argsort(key, kind="stable")
        key, text = key[order], words.text[order]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        at = np.flatnonzero(first)
        docs = np.add.reduceat(first | np.concatenate([[True], text[1:] != text[:-1]]), at, dtype=np.int64)
        start, size = words.start[order[at]], (words.end - words.start)[order[at]]
        ends = np.concatenate([[0], np.cumsum(size)])
        letters = data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
        terms = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
        names, own = list(groups), group[text[at]]
        side = lambda i: pa.array([x[i] for x in names], pa.string()).take(pa.array(own))
        yield pa.RecordBatch.from_arrays([side(0), side(1), terms.cast(pa.string()), pa.array(np.diff(np.append(at, len(key)))), pa.array(docs)],
                                         names=["lang", "source", "term", "n", "docs"])


def shares(count: np.ndarray | int, total: int) -> np.ndarray:
    """Smoothed shares in billionths; ``total`` is N + V.  Divided in two steps, which keeps products small."""
    high, rest = np.divmod((np.asarray(count, np.int64) + 1) * 10**5, total)
    return 1 + high * 10**4 + rest * 10**4 // total


def cost(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def gallop(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the common values in two sorted arrays of distinct ones."""
    if len(a) > len(b):
        return gallop(b, a)[::-1]
    at = np.searchsorted(b, a)
    found = np.flatnonzero(b[np.minimum(at, len(b) - 1)] == a) if len(b) else at[:0]
    return found, at[found]


def price_pair(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int) -> tuple[int, int]:
    """Cost of a's shares from b's and the reverse, over ``terms`` terms; a side is its term ids, counts and N + V."""
    in_a, in_b = gallop(a[0], b[0])
    p, q, no_p, no_q = shares(a[1], a[2]), shares(b[1], b[2]), shares(0, a[2]), shares(0, b[2])
    only_p, only_q = np.delete(p, in_a), np.delete(q, in_b)
    absent = terms - len(p) - len(only_q)
    price = lambda x, y, only_x, only_y, no_x, no_y: int(
        cost(x, y).sum() + cost(only_x, no_y).sum() + cost(no_x, only_y).sum() + absent * cost(no_x, no_y))
    return (price(p[in_a], q[in_b], only_p, only_q, no_p, no_q), price(q[in_b], p[in_a], only_q, only_p, no_q, no_p))


def _price_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        side = lambda x: zip(*(_arrays(batch.column(f"{name}_{x}")) for name in ("ids", "counts")), batch.column(f"total_{x}").to_pylist())
        values = [price_pair(a, b, terms) if terms else (0, 0) for a, b, terms in zip(side("a"), side("b"), batch.column("terms").to_pylist())]
        lang, a, b = (batch.column(x) for x in ("lang", "source_a", "source_b"))
        for source, item, i in ((a, b, 0), (b, a, 1)):
            yield pa.RecordBatch.from_arrays([lang, source, item, pa.array([x[i] for x in values], pa.int64())],
                                             names=["lang", "source", "item", "value"])


def _arrays(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of a column; null is empty."""
    ends = np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    return np.split(column.flatten().to_numpy(), ends[:-1])


def source_divergences(docs: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``: every other source (part ``pair``) and the terms it overuses most (part ``term``).

    Null texts, languages and sources are empty, other columns don't matter, and every row is a document of its own.
    ``value`` is the cost of the source's shares from the item's, over all kept terms, or that of one term from its share in
    the language.  ``rank`` counts from the largest value, ties by item.  A source without kept terms has pairs but no
    terms; a language's only source has no pairs.  An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = (docs.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    same_term = Window.partitionBy("lang", "term")
    found = stored(counts.withColumns({"docs": F.sum("docs").over(same_term), "n_lang": F.sum("n").over(same_term),
                                       "first": F.min("source").over(same_term) == F.col("source")})
                   .where(F.col("docs") >= LEAST_DOCS).drop("docs"))
    langs = found.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("n_all"))
    slices = -(-(langs.agg(F.max("terms")).first()[0] or 1) // SLICE_TERMS)
    sources = (docs.select("lang", "source").distinct().join(found.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
               .join(langs, "lang", "left").select("lang", "source", (F.coalesce("n", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("total"),
                                                   (F.col("n_all") + F.col("terms")).alias("total_lang")))
    sources = durable(sources)

    # A term has the same number in every source: its rank among the distinct terms of its slice.
    in_slice = Window.partitionBy("lang", "slice")
    numbered = (found.select("lang", "source", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int").alias("slice"), "term", "n")
                .withColumn("id", F.dense_rank().over(in_slice.orderBy("term"))).withColumn("terms", F.max("id").over(in_slice)))
    arrays = stored(numbered.groupBy("lang", "source", "slice").agg(
        F.max("terms").alias("terms"), F.sort_array(F.collect_list(F.struct("id", "n"))).alias("entries")))
    sizes = arrays.groupBy("lang", "slice").agg(F.max("terms").alias("terms"))
    sides = durable(sources.join(sizes, "lang", "left").join(arrays.drop("terms"), ["lang", "source", "slice"], "left").select(
        "lang", F.coalesce("slice", F.lit(0)).alias("slice"), F.coalesce("terms", F.lit(0)).alias("terms"), "source", "total",
        F.col("entries.id").alias("ids"), F.col("entries.n").alias("counts")))
    side = lambda x: sides.select("lang", "slice", *(F.col(name).alias(f"{name}_{x}") for name in ("source", "total", "ids", "counts")),
                                  *(["terms"] if x == "a" else []))
    pairs = (side("a").join(side("b"), ["lang", "slice"]).where("source_a < source_b").mapInArrow(_price_pairs, _PRICED)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    share = lambda n, total: F.expr(f"1 + ({n} + 1) * 100000 div {total} * 10000 + ({n} + 1) * 100000 % {total} * 10000 div {total}")
    terms = (found.join(sources, ["lang", "source"]).withColumns({"p": share("n", "total"), "q": share("n_lang", "total_lang")})
             .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value")))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    part = lambda rows, name: rows.withColumn("rank", order).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs, "pair").unionAll(part(terms, "term").where(F.col("rank") <= TOP_TERMS))


def diverging_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How all documents' sources differ in word use within each language."""
    return source_divergences(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
