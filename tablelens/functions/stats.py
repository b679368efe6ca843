"""Shared statistics: long form, moments, correlations and exact quantiles.

Quantiles are the linearly interpolated kind (position ``p * (m - 1)`` in
sorted order), computed exactly without gathering a whole column anywhere:

* columns with a bounded number of distinct values use Spark's ``percentile``
  aggregate, whose partial buffers hold one count per distinct value;
* high-cardinality columns are bracketed with ``percentile_approx`` and only
  the few values inside each bracket are ranked, so no task ever holds more
  than ``max_bracket`` values however large the column is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import as_double

QUARTILES = (0.25, 0.5, 0.75)


def to_long(df: DataFrame, names: list[str], keys: list[str] | None = None,
            name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot numeric columns into ``(keys..., column_name, value)`` with NaN and nulls dropped."""
    keys = list(keys or [])
    projected = df.select(*[F.col(f"`{k}`") for k in keys],
                          *[as_double(df, n).alias(n) for n in names])
    long_df = projected.unpivot([F.col(f"`{k}`") for k in keys], [F.col(f"`{n}`") for n in names],
                                name_col, value_col)
    return long_df.where(F.col(value_col).isNotNull())


def corrected_skewness(m: Column, g1: Column) -> Column:
    """Bias-corrected sample skewness from Spark's population ``skewness``; 0 for m <= 2 or constants."""
    m = m.cast("double")
    return F.when(m <= 2, F.lit(0.0)).otherwise(
        F.coalesce(g1 * F.sqrt(m * (m - 1)) / (m - 2), F.lit(0.0)))


def corrected_kurtosis(m: Column, g2: Column) -> Column:
    """Bias-corrected excess kurtosis from Spark's population ``kurtosis``; 0 for m <= 3 or constants."""
    m = m.cast("double")
    return F.when(m <= 3, F.lit(0.0)).otherwise(
        F.coalesce(((m + 1) * g2 + 6) * (m - 1) / ((m - 2) * (m - 3)), F.lit(0.0)))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over complete pairs; null for a constant side instead of an error."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _exact_by_percentile(long_df: DataFrame, keys: list[str], value: str,
                         probs: tuple[float, ...]) -> DataFrame:
    q = F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs]))
    out = long_df.groupBy(*keys).agg(F.count(F.col(value)).alias("m"), q.alias("_q"))
    return out.select(*keys, "m", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


# Up to so many (group, rank) pairs, of some hundred bytes each, are broadcast.
BROADCAST_TARGETS = 100_000


def _exact_by_brackets(long_df: DataFrame, keys: list[str], value: str, probs: tuple[float, ...],
                       accuracy: int, max_bracket: int, buckets: int = 4096) -> DataFrame:
    """Bracket each wanted rank, narrow the bracket, then rank only the values inside it.

    Round 0 brackets rank ``k`` with ``percentile_approx`` at ``p -/+ margin``.
    While a bracket still holds more than ``max_bracket`` values, an
    equal-width histogram of its values (``buckets`` bins, one aggregation for
    all groups) picks the bins that hold ranks ``k`` and ``k + 1``.  The final
    ranking runs on at most ``max_bracket`` values per group and rank.
    """
    spark = long_df.sparkSession
    v = F.col(value)
    # Group keys may be null (a null segment is its own group), so join on one
    # non-null string key built from all of them.
    group_cols = list(keys)
    base = long_df.select(F.to_json(F.struct(*[F.col(k) for k in group_cols])).alias("_gk"), v.alias("_v"))
    v = F.col("_v")
    margin = 4.0 / accuracy
    sketch_probs = []
    for p in probs:
        sketch_probs += [max(0.0, p - margin), min(1.0, p + margin)]
    first = (long_df.groupBy(*group_cols)
             .agg(F.count(F.col(value)).alias("m"),
                  F.percentile_approx(F.col(value), sketch_probs, accuracy).alias("_s"))
             .withColumn("_gk", F.to_json(F.struct(*[F.col(k) for k in group_cols]))))
    targets = (first.select("*", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("pid", "p"))
               .withColumn("pos", F.col("p") * (F.col("m") - 1))
               .withColumn("k", F.floor("pos").cast("long"))
               .withColumn("frac", F.col("pos") - F.col("k"))
               .withColumn("lo", F.element_at("_s", 2 * F.col("pid") + 1))
               .withColumn("hi", F.element_at("_s", 2 * F.col("pid") + 2)))
    targets = targets.checkpoint() if spark.sparkContext.getCheckpointDir() else targets.cache()

    few = targets.count() <= BROADCAST_TARGETS

    def small(brackets: DataFrame) -> DataFrame:
        # A hot group's values stay where they are unless there are too many brackets to send around.
        return F.broadcast(brackets) if few else brackets

    def count_inside(br: DataFrame) -> DataFrame:
        return (base.join(small(br.select("_gk", "pid", "lo", "hi")), "_gk")
                .groupBy("_gk", "pid")
                .agg(F.count_if(v < F.col("lo")).alias("below"),
                     F.count_if((v >= F.col("lo")) & (v <= F.col("hi"))).alias("inside")))

    br = targets.select("_gk", "pid", "k", "m", "lo", "hi")
    counted = br.join(count_inside(br), ["_gk", "pid"])
    # A sketch that missed its rank falls back to the whole range.
    ok = (F.col("below") <= F.col("k")) & (F.col("below") + F.col("inside") >= F.least(F.col("k") + 2, F.col("m")))
    br = counted.select("_gk", "pid", "k", "m",
                        F.when(ok, F.col("lo")).alias("lo"), F.when(ok, F.col("hi")).alias("hi"),
                        F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("below"),
                        F.when(ok, F.col("inside")).otherwise(F.col("m")).alias("inside"))
    br = br.checkpoint() if spark.sparkContext.getCheckpointDir() else br.cache()
    def widest(frame: DataFrame) -> int:
        # Brackets whose two ends are equal are settled whatever they hold.
        open_br = F.when(F.col("lo").isNull() | F.col("hi").isNull() | (F.col("lo") < F.col("hi")), F.col("inside"))
        return frame.agg(F.max(open_br)).first()[0] or 0

    largest = widest(br)
    rounds = 0
    while largest > max_bracket and rounds < 64:
        rounds += 1
        cur = br.withColumn("lo", F.coalesce("lo", F.lit(float("-inf")))).withColumn(
            "hi", F.coalesce("hi", F.lit(float("inf"))))
        inside = (base.join(small(cur.where((F.col("inside") > max_bracket) & (F.col("lo") < F.col("hi")))), "_gk")
                  .where((v >= F.col("lo")) & (v <= F.col("hi"))))
        span = (inside.groupBy("_gk", "pid").agg(F.min(v).alias("vmin"), F.max(v).alias("vmax")))
        binned = (inside.join(small(span), ["_gk", "pid"])
                  .withColumn("bin", F.when(F.col("vmax") > F.col("vmin"), F.least(
                      F.floor((v - F.col("vmin")) / (F.col("vmax") - F.col("vmin")) * buckets), F.lit(buckets - 1)))
                      .otherwise(F.lit(0)).cast("int"))
                  .groupBy("_gk", "pid", "k", "below", "bin")
                  .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("bmin"), F.max(v).alias("bmax")))
        cum = Window.partitionBy("_gk", "pid").orderBy("bin")
        hist = (binned.withColumn("upto", F.sum("n").over(cum) + F.col("below"))
                .withColumn("from", F.col("upto") - F.col("n")))
        # Bins holding rank k or k + 1 (0-based): from <= r < upto.
        hits = (hist.where(((F.col("from") <= F.col("k")) & (F.col("k") < F.col("upto")))
                           | ((F.col("from") <= F.col("k") + 1) & (F.col("k") + 1 < F.col("upto"))))
                .groupBy("_gk", "pid")
                .agg(F.min("bmin").alias("lo"), F.max("bmax").alias("hi"), F.min("from").alias("below"),
                     (F.max("upto") - F.min("from")).alias("inside")))
        br = (br.alias("o").join(hits.alias("h"), ["_gk", "pid"], "left")
              .select("_gk", "pid", "o.k", "o.m",
                      *[F.coalesce(F.col(f"h.{c}"), F.col(f"o.{c}")).alias(c) for c in ("lo", "hi", "below", "inside")]))
        br = br.checkpoint() if spark.sparkContext.getCheckpointDir() else br.cache()
        largest = widest(br)
    final = br.withColumn("lo", F.coalesce("lo", F.lit(float("-inf")))).withColumn(
        "hi", F.coalesce("hi", F.lit(float("inf"))))
    in_br = (base.join(small(final.where(F.col("lo") < F.col("hi")).select("_gk", "pid", "lo", "hi", "below", "k")), "_gk")
             .where((v >= F.col("lo")) & (v <= F.col("hi"))))
    w = Window.partitionBy("_gk", "pid").orderBy(v)
    ranked = in_br.withColumn("_r", F.row_number().over(w) - 1 + F.col("below"))
    picked = (ranked.where((F.col("_r") == F.col("k")) | (F.col("_r") == F.col("k") + 1))
              .groupBy("_gk", "pid").agg(
                  F.max(F.when(F.col("_r") == F.col("k"), v)).alias("v0"),
                  F.max(F.when(F.col("_r") == F.col("k") + 1, v)).alias("v1")))
    settled = final.where(F.col("lo") == F.col("hi")).select("_gk", "pid", F.col("lo").alias("v0"),
                                                            F.col("lo").alias("v1"))
    picked = picked.unionByName(settled)
    res = (targets.select(*group_cols, "_gk", "pid", "m", "frac").join(picked, ["_gk", "pid"], "left")
           .withColumn("q", F.when(F.col("frac") > 0, F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0")))
                       .otherwise(F.col("v0"))))
    return res.groupBy("_gk").agg(*[F.first(k).alias(k) for k in group_cols], F.first("m").alias("m"),
                                  *[F.max(F.when(F.col("pid") == i, F.col("q"))).alias(f"q{i}")
                                    for i in range(len(probs))]).drop("_gk")


def interpolated_quantiles(long_df: DataFrame, keys: list[str], value: str = "value",
                           probs: tuple[float, ...] = QUARTILES, *, max_distinct: int = 2_000_000,
                           accuracy: int = 10_000, max_bracket: int = 2_000_000,
                           largest_distinct: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles per group of a long-form table.

    Returns ``keys + [m, q0, q1, ...]`` with one row per group holding a
    value.  A caller that already knows the largest exact distinct count per
    group passes it as ``largest_distinct`` and saves the sizing pass.
    ``max_distinct`` bounds the distinct values per group that the one-pass
    ``percentile`` aggregate may buffer; above it the bracket path is used.
    """
    largest = largest_distinct
    if largest is None:
        ndv = long_df.groupBy(*keys).agg(F.approx_count_distinct(F.col(value), 0.05).alias("ndv"))
        largest = ndv.agg(F.max("ndv")).first()[0] or 0
    if largest <= max_distinct:
        return _exact_by_percentile(long_df, keys, value, probs)
    return _exact_by_brackets(long_df, keys, value, probs, accuracy, max_bracket)


def fences(q1: Column, q3: Column, factor: float = 1.5) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - factor * iqr, q3 + factor * iqr
