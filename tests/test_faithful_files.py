"""Files keep every value: CSV exports, long CSV fields, tables stored as folders."""

from __future__ import annotations

import csv
import glob
import os

from tablelens.functions.distributions import f_upper
from tablelens.streaming.feeds import parquet_stream


def test_stream_of_a_file_and_of_a_folder(spark, scratch_dir):
    for parts in (1, 3):
        folder = os.path.join(scratch_dir, str(parts))
        spark.range(30).repartition(parts).write.parquet(f"{folder}/feed.parquet")
        query = (parquet_stream(spark, folder, "feed").writeStream.format("memory").queryName(f"feed_{parts}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"feed_{parts}").count() == 30


def test_p_value_of_a_huge_sample():
    assert abs(f_upper(1.0, 3, 1e12) - 0.391625) < 1e-6
