"""Audit how text filters interact: what each one removes in every order they can run in.

Every document fails some set of filters.  In a given order it is removed at the first
filter of that set, so a set's removals at a step are whole intervals of the lexicographically
sorted orders: all orders that begin with the same filters.  Counts are added at the
intervals' ends and summed up along the orders' ranks, which gives the removals of every order
from one count per set of failed filters.

The number of orders is the factorial of the number of filters; keep to seven or fewer.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.worker import ship_by_value
from tablelens.llm.tables import durable

ship_by_value(__name__)

_AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def removal_intervals(failed: frozenset[int], filters: int) -> Iterator[tuple[int, int, int]]:
    """Steps at which documents failing ``failed`` are removed, with first and past-the-last rank of the orders."""
    def walk(left: tuple[int, ...], start: int) -> Iterator[tuple[int, int, int]]:
        width = math.factorial(len(left) - 1)
        for i, x in enumerate(left):
            begin = start + i * width
            if x in failed:
                yield filters - len(left), begin, begin + width
            else:
                yield from walk(left[:i] + left[i + 1:], begin)

    return walk(tuple(range(filters)), 0) if failed else iter(())


def _audit_part(letters: str):
    orders = np.array(list(itertools.permutations(range(len(letters)))))
    names = ["".join(letters[x] for x in order) for order in orders]

    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        """All orders of one part; ``counts`` has a row per set of failed filters and kind of document."""
        n = len(letters)
        change = np.zeros((3, n, len(orders) + 1), np.int64)
        fails, alone = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for row in counts.itertuples():
            failed = frozenset(i for i in range(n) if row.failed >> i & 1)
            kinds = np.array([row.n, row.n * row.good, row.n * row.toxic])
            fails[list(failed)] += row.n
            if len(failed) == 1:
                alone[list(failed)] += row.n
            for step, begin, end in removal_intervals(failed, n):
                change[:, step, begin] += kinds
                change[:, step, end] -= kinds
        removed, good, toxic = change.cumsum(2)[:, :, :-1].transpose(0, 2, 1)
        shapley = np.array([removed[orders == x].sum() for x in range(n)])
        kept = counts.n.sum() - removed.cumsum(1)
        return pd.DataFrame({
            "part": counts.part.iloc[0], "filter_order": np.repeat(names, n), "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": kept.ravel(), "removed": removed.ravel(), "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(), "good_lost": good.ravel(), "toxic_lost": toxic.ravel(),
            "shapley": shapley[orders].ravel()})

    return audit


def text_filters() -> dict[str, Column]:
    """Failure conditions on ``text``: few words, repeated words, many capitals, signs of markup or prices."""
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 5 * F.length("text"),
            "D": F.col("text").rlike("[#$%&*|]")}


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str = "E") -> DataFrame:
    """For each ``source``, order of filters and step: what is kept, removed and lost there.

    ``filters`` maps a letter to the condition on ``text`` under which a document fails.  The filter named ``repeats``
    fails documents whose whole text a smaller ``doc_id`` has anywhere in the table; a null ``doc_id`` never fails it.
    Null texts and sources are empty.  A document is good or toxic if any of its rows in ``labels`` (doc_id, quality,
    toxic) says so.  Other columns don't matter; every row counts, repeated ones too.  An empty table has no parts.
    """
    letters = "".join(sorted([*filters, repeats]))
    bit = {x: 1 << i for i, x in enumerate(letters)}
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failed = sum((F.when(test, bit[x]).otherwise(0) for x, test in filters.items()), F.lit(0))
    rows = durable(texts.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")))
    # Joined by text and id together, so that a much-copied text doesn't meet in one task.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *(F.max((F.col(name) == 1).cast("int")).alias(kind) for name, kind in (("quality", "good"), ("toxic", "toxic"))))
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    counts = (rows.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
              .groupBy("part", (F.col("failed") + F.when(repeated, bit[repeats]).otherwise(0)).alias("failed"),
                       F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
              .agg(F.count("*").alias("n")))
    return counts.groupBy("part").applyInPandas(_audit_part(letters), _AUDIT)


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the text filters and the filter for repeated texts over all documents, by source."""
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{x}.parquet")) for x in ("documents", "labels"))
    return audit_filters(docs, labels, text_filters())
