"""Allow or block URLs by a list of rules, and by boosted trees where no rule fits.

A rule is a host and the beginning of a path, such as ``example.com/ads/``.  It fits its
host and all subdomains, if the URL's path starts with the rule's; the longest one decides.

URLs that no rule fits are judged by gradient-boosted trees over lexical features: length,
depth, share of digits, entropy, parameters, and how often labelled URLs with the same host
ending or first folder are blocked.  The trees learn from at most ``TRAIN_URLS`` labelled
URLs, and the ``ENDINGS`` most frequent endings have a share of their own; both bounds only
concern fitting.  Everything runs as DataFrame expressions and MLlib.
"""

from __future__ import annotations

import os
import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAIN_URLS = 20_000
ENDINGS = 500
TREES, DEPTH, STEP = 10, 4, 0.5

#: Action and rule: whole languages of some hosts are blocked.
PAGE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: str = "url") -> Column:
    """What follows the first ``://`` up to the path, in lower case (A to Z); empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: str = "url") -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def decide_by_rules(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of a short list of rules that fits ``host`` and ``path``, as (action, rule); null if none does."""
    fits = []
    for action, rule in sorted(rules, key=lambda x: -len(x[1])):
        name, slash, folder = rule.partition("/")
        fits.append(F.when(((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + folder),
                           F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<action:string,rule:string>"))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    share = lambda x: (size - F.length(F.replace(text, x, F.lit("")))) / size
    terms = F.transform(F.array_distinct(F.split(text, "")), lambda x: F.when(x != "", -share(x) * F.log2(share(x))).otherwise(0.0))
    return F.when(size > 0, F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)).otherwise(0.0)


def _host_ending() -> Column:
    return F.substring_index("host", ".", -1)


def _first_folder() -> Column:
    return F.concat(F.lit("/"), F.split_part("path", F.lit("/"), F.lit(2)))


def _blocked_shares(labelled: DataFrame) -> tuple[dict[str, float], float]:
    """Smoothed share of blocked URLs for each frequent host ending and first folder, and for all URLs."""
    total = labelled.agg(F.avg("blocked")).first()[0]
    rows = (labelled.select("blocked", F.explode(F.array(_host_ending(), _first_folder())).alias("ending"))
            .groupBy("ending").agg(F.count("*").alias("n"), F.sum("blocked").alias("blocked"))
            .orderBy(F.desc("n"), "ending").limit(ENDINGS).collect())
    return {r.ending: (r.blocked + 10 * total) / (r.n + 10) for r in rows}, total


def _features(shares: dict[str, float], total: float) -> list[Column]:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    known = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
    return [
        F.length(url), F.length("host"), F.length("path"),
        F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
        F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))),
        F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))),
        (size - F.length(F.translate(url, string.digits, ""))) / size,
        _entropy(url), _entropy(F.col("host")),
        F.when(query == "", 0).otherwise(1 + F.length(query) - F.length(F.replace(query, F.lit("&"), F.lit("")))),
        F.coalesce(known[_host_ending()], F.lit(total)), F.coalesce(known[_first_folder()], F.lit(total)),
    ]


def _vectors(urls: DataFrame, shares: dict[str, float], total: float) -> DataFrame:
    columns = [x.cast("double").alias(f"f{i}") for i, x in enumerate(_features(shares, total))]
    names = [f"f{i}" for i in range(len(columns))]
    return VectorAssembler(inputCols=names, outputCol="features").transform(urls.select("*", *columns)).drop(*names)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame) -> DataFrame:
    """``pages`` with host, path, rule, score and verdict; columns with these names are replaced.

    ``labelled`` (url, blocked 0 or 1) teaches the trees; rows with a null in either don't count.  ``score`` is the
    trees' probability that the URL is to be blocked, null where nothing could be learnt: then URLs without
    a rule are allowed.  Null URLs and those without ``://`` have an empty host and path, which no rule fits.
    """
    own = ["host", "path", "rule", "score", "verdict"]
    known = (labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("int").alias("blocked"))
             .withColumns({"host": host(), "path": path()}))
    sample = known.orderBy(F.xxhash64("url"), "url", "blocked").limit(TRAIN_URLS)
    # The caller's columns travel in one struct, so their names can't clash with those of features and predictions.
    rows = pages.select(F.struct(*[x for x in pages.columns if x not in own]).alias("row"), "url").withColumns({"host": host(), "path": path()})
    blocked = sample.agg(F.avg("blocked")).first()[0]
    if blocked and blocked < 1:
        shares, total = _blocked_shares(known)
        # Both classes weigh the same, so what tells nothing apart isn't blocked for being like most examples.
        examples = sample.withColumn("weight", F.when(F.col("blocked") == 1, 0.5 / blocked).otherwise(0.5 / (1 - blocked)))
        trees = GBTClassifier(labelCol="blocked", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=11)
        model = trees.fit(_vectors(examples, shares, total))
        rows = model.transform(_vectors(rows, shares, total)).withColumn("score", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("score", F.lit(None).cast("double"))
    learnt = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return rows.withColumn("found", decide_by_rules(rules)).select(
        "row.*", "host", "path", "found.rule", "score", F.coalesce("found.action", learnt).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every stored page's URL; the pages that rules decide are the examples for the others."""
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet")).select("page_id", "url")
    decided = pages.withColumns({"host": host(), "path": path()}).select("url", decide_by_rules(PAGE_RULES)["action"].alias("action"))
    examples = decided.where("action is not null").select("url", (F.col("action") == "block").cast("int").alias("blocked"))
    return judge_urls(pages, PAGE_RULES, examples).select("page_id", "host", "path", "rule", "verdict", "score")
