"""A current-state table kept by merging batches of versioned rows.

Each merge keeps, per key, the row with the largest order value (for
example the latest ``received_at``), so merging is associative, commutative
and idempotent: batch boundaries, arrival order and replays do not change the
result, and an older version arriving late never replaces a newer one.

Every merge writes a new snapshot folder and then a commit record naming the
batch, so a batch replayed after a stop is recognised and skipped, and a
merge interrupted before its commit is simply redone.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMMIT_SCHEMA = "batch_id string, version long, inserted long, updated long, files array<string>"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: str, order: str):
        self.spark, self.path, self.key, self.order = spark, path, key, order

    def commits(self) -> list:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(os.path.join(self.path, COMMITS)).collect()
        except AnalysisException:
            return []

    def version(self) -> int:
        return max((c["version"] for c in self.commits()), default=0)

    def current(self) -> DataFrame | None:
        v = self.version()
        return self.spark.read.parquet(os.path.join(self.path, f"v={v}")) if v else None

    def _latest(self, df: DataFrame) -> DataFrame:
        cols = df.columns
        best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col(self.order))
        return df.groupBy(F.col(self.key).alias("_k")).agg(best.alias("_r")).select("_r.*")

    def merge(self, batch: DataFrame, batch_id: str, files: list[str] | None = None) -> dict:
        """Merge one batch; returns ``{batch_id, version, inserted, updated, files}``.

        A replay returns the first record.  ``files`` names the input files that the batch covers.
        """
        for c in self.commits():
            if c["batch_id"] == batch_id:
                return c.asDict()
        current = self.current()
        incoming = self._latest(batch)
        if current is None:
            merged, inserted, updated = incoming, incoming.count(), 0
        else:
            cur = current.select(F.col(self.key).alias("_k"), F.col(self.order).alias("_o"))
            inc = incoming.select(F.col(self.key).alias("_k"), F.col(self.order).alias("_n"))
            counts = inc.join(cur, "_k", "left").agg(
                F.count_if(F.col("_o").isNull()).alias("ins"), F.count_if(F.col("_n") > F.col("_o")).alias("upd")).first()
            inserted, updated = counts["ins"], counts["upd"]
            merged = self._latest(current.unionByName(incoming))
        version = self.version() + 1
        merged.write.mode("overwrite").parquet(os.path.join(self.path, f"v={version}"))
        record = {"batch_id": batch_id, "version": version, "inserted": int(inserted), "updated": int(updated),
                  "files": files}
        (self.spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("append")
         .json(os.path.join(self.path, COMMITS)))
        return record
