"""Positions and running totals over a whole sorted table, without sorting it in one task.

The table is dealt into ranges of the wanted order, each sorted by a task of its own and stored.
What the ranges before a row's own hold is then a sum over one small row per range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART, _AT = "_range", "_at"


def sorted_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` stored in ranges of ``order``: ``_range`` numbers them, ``_at`` counts a range's rows from 0.

    Rows that are equal in ``order`` may lie in several ranges, so a frequent value is no bottleneck.
    """
    by = [*[F.col(f"`{x}`") for x in order], F.col("_row")]
    ordered = df.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    # The generated id is the task's number followed by 33 bits that count its rows.
    place = F.monotonically_increasing_id()
    return ordered.drop("_row").select("*", F.shiftright(place, 33).alias(_PART), place.bitwiseAND((1 << 33) - 1).alias(_AT)).checkpoint()


def number_rows(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """``df`` with each row's place in ``order``, from 1 without gaps."""
    stored = sorted_ranges(df, order)
    sizes = stored.groupBy(_PART).count().orderBy(_PART).collect()
    before = [0, *accumulate(r["count"] for r in sizes)]
    earlier = df.sparkSession.createDataFrame([(r[_PART], n) for r, n in zip(sizes, before)], f"{_PART} bigint, _before bigint")
    return stored.join(F.broadcast(earlier), _PART).withColumn(name, F.col("_before") + F.col(_AT) + 1).drop(_PART, _AT, "_before")


def running_totals(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """``df`` with ``values`` replaced by their sums over the key's rows up to this one in ``order``."""
    stored = sorted_ranges(df, [*keys, order])
    sums = stored.groupBy(_PART, *keys).agg(*[F.sum(x).alias(x) for x in values])
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(_PART, *keys, *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"_before_{x}") for x in values])
    within = Window.partitionBy(_PART, *keys).orderBy(_AT).rowsBetween(Window.unboundedPreceding, 0)
    totals = stored.withColumns({x: F.sum(x).over(within) for x in values}).join(offsets, [_PART, *keys])
    return totals.withColumns({x: F.col(x) + F.col(f"_before_{x}") for x in values}).select(*df.columns)
