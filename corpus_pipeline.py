"""Prepare a text corpus for training, stage by stage.

``run`` applies the stages to the ``documents`` table of a folder.  What a stage
keeps is written as Parquet under the session's work folder and read again as the
next stage's input, so a failed run repeats one stage at most in an executor's
memory.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.benchmark_text import find_benchmark_text, is_contaminated
from tablelens.llm.piece_tokens import PieceModel, encode_texts
from tablelens.llm.repeated_passages import cut_repeated_passages
from tablelens.llm.similar_texts import keep_one_of_similar
from tablelens.llm.toxicity import score_toxicity
from tablelens.session import work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic, judged by all labels."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return score_toxicity(docs, labels).where("score < 0.5").select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of similar ones."""
    return keep_one_of_similar(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those of which nothing is left go."""
    cut = cut_repeated_passages(docs)
    return cut.where("n_removed = 0 or n_removed < n_words").withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items to a notable share."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    return find_benchmark_text(docs, benchmark).where(~is_contaminated()).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the piece ids of their texts."""
    return encode_texts(docs, PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of similar documents", drop_similar),
    ("cut repeated passages", cut_repeats),
    ("drop contaminated documents", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that all stages keep, tokenized."""
    folder = os.path.join(work_root(spark), "corpus-pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(i))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
