"""Find identical rows without moving all of them.

Rows are first compared by a 128-bit fingerprint, which is all that is shuffled of a unique row.
Only rows that share a fingerprint are then compared column by column, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col

#: Up to so many shared fingerprints, of 16 bytes each, are sent to every task; with more, whole rows are shuffled.
BROADCAST_PRINTS = 2_000_000
_PRINT = ["_print_a", "_print_b"]


def split_repeated(df: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Rows that are certainly unique, and those that may be repeated; None if too many may be."""
    columns = [col(n) for n in df.columns]
    marked = df.withColumns({"_print_a": F.xxhash64(*columns), "_print_b": F.xxhash64(F.lit(1), *columns)})
    shared = marked.groupBy(*_PRINT).count().where("count > 1").select(*_PRINT)
    shared = shared.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else shared.cache()
    if shared.count() > BROADCAST_PRINTS:
        return None
    rows = lambda how: marked.join(F.broadcast(shared), _PRINT, how).drop(*_PRINT)
    return rows("left_anti"), rows("left_semi")


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df`` with one of each group of identical rows (null equals null, NaN equals NaN)."""
    parts = split_repeated(df)
    return parts[0].unionAll(parts[1].dropDuplicates()) if parts else df.dropDuplicates()
