"""A table preparation that is fitted once, saved, and applied to new rows without fitting again.

Fitting learns from a table what to fill gaps with, where to clip numbers and which text values
get an indicator.  All of it is one small JSON document.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import as_double, col
from tablelens.operators import cleaning


def finite_number(text: Column) -> Column:
    """The decimal number that a text holds, spaces around it allowed; null for any other text."""
    number = cleaning.to_number(text)
    return F.when(F.abs(number) < float("inf"), number)


@dataclass
class Preparation:
    """What was learnt: ``fills`` per column, ``fences`` per clipped column, ``categories`` per encoded column in order."""

    medians: dict[str, float]
    modes: dict[str, str]
    fences: dict[str, tuple[float, float]]
    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, numeric: list[str], texts: list[str], encoded: list[str]) -> Preparation:
        """Medians of ``numeric``, most frequent values of ``texts``, then fences and categories of the filled table.

        A column without any value stays missing.  ``encoded`` columns are among ``texts``; columns with at most ten
        distinct numbers aren't clipped.
        """
        found = cls(cleaning.medians(df, numeric), {n: v for n, v in cleaning.modes(df, texts).items() if v is not None}, {}, {})
        filled = found.fill(df, numeric)
        found.fences = cleaning.iqr_fences(filled, numeric)
        sets = filled.agg(*[F.sort_array(F.collect_set(col(n))).alias(f"_c{i}") for i, n in enumerate(encoded)]).first()
        found.categories = {n: list(sets[i]) for i, n in enumerate(encoded)}
        return found

    def fill(self, df: DataFrame, numeric: list[str]) -> DataFrame:
        fills = {n: F.coalesce(as_double(df, n), F.lit(self.medians.get(n)).cast("double")) for n in numeric}
        return df.withColumns(fills | {n: F.coalesce(col(n), F.lit(v).cast(df.schema[n].dataType)) for n, v in self.modes.items()})

    def clip(self, df: DataFrame) -> DataFrame:
        return cleaning.clip_to_fences(df, list(self.fences), self.fences)

    def indicators(self) -> Column:
        """1 or 0 for each category of the encoded columns, in order; a category that is new has none."""
        marks = [F.coalesce((col(n) == F.lit(v)).cast("int"), F.lit(0)) for n, values in self.categories.items() for v in values]
        return F.array(*marks).cast("array<int>")

    def indicator_names(self) -> list[str]:
        return [f"{n}_{v}" for n, values in self.categories.items() for v in values]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write as JSON to a new folder ``path`` of any store that Spark can write to."""
        document = json.dumps(asdict(self) | {"indicator_names": self.indicator_names()})
        spark.createDataFrame([(document,)], "value string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        document = json.loads("".join(r.value for r in spark.read.text(path).collect()))
        document["fences"] = {n: tuple(x) for n, x in document["fences"].items()}
        return cls(**{n: document[n] for n in ("medians", "modes", "fences", "categories")})
