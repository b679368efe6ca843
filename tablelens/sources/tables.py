"""Reading the service's stored tables.

A table is a Parquet dataset named ``<name>.parquet`` under a tables folder;
readers take that folder as an argument and let Catalyst prune columns and
push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a Parquet file or folder (or glob)."""
    return spark.read.parquet(path)
