"""How far a column's distribution moved from one period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.stats import to_long
from tablelens.operators.ranges import running_totals


def monthly_drift(df: DataFrame, time: str, names: list[str]) -> DataFrame:
    """Per numeric column and month: the largest gap between its distribution and that of the month before.

    The gap is the two-sample Kolmogorov-Smirnov statistic, computed exactly: values are first counted per month, and
    each month's counts meet those of the next one in a single sorted pass.  Months without values in either have no row.
    Missing values and rows without a time don't count.
    """
    month = df.withColumn("month", F.trunc(time, "month")).where("month is not null")
    values = to_long(month, names, ["month"], "feature")
    sides = F.inline(F.array(F.struct(F.col("month"), F.lit(1).alias("now"), F.lit(0).alias("before")),
                             F.struct(F.add_months("month", 1).alias("month"), F.lit(0).alias("now"), F.lit(1).alias("before"))))
    counts = (values.select("feature", "value", sides).groupBy("feature", "month", "value")
              .agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    sizes = (counts.groupBy("feature", "month").agg(F.sum("now").alias("n"), F.sum("before").alias("n_previous"))
             .where("n > 0 and n_previous > 0"))
    gap = F.abs(F.col("now") / F.col("n") - F.col("before") / F.col("n_previous"))
    return (running_totals(counts, ["feature", "month"], "value", ["now", "before"]).join(sizes, ["feature", "month"])
            .groupBy("feature", "month", "n", "n_previous").agg(F.max(gap).alias("ks"))
            .select("feature", "month", "n", "n_previous", "ks"))
