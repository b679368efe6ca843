"""Column helpers: quoting, kinds, missing values and the name rules.

Every report works column by column, but never one Spark job per column:
helpers here build Column expressions that callers put into a single
``select`` or ``agg``.
"""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name terms that mark a quantity that cannot be negative (matched as
# case-insensitive substrings of the column name).
POSITIVE_TERMS = (
    "income", "salary", "price", "quantity", "count", "amount", "weight",
    "height", "duration", "years", "months", "days",
)

# Name terms that mark a column that may hold dates (case-insensitive substrings).
DATE_TERMS = ("date", "time", "day", "month", "year")

# Ages outside this range are reported by the audit, and clamped to the
# narrower cleaning range.
AUDIT_AGE_RANGE = (0, 150)
CLEAN_AGE_RANGE = (0, 120)


def col(name: str) -> Column:
    """A column reference that is safe for names with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def distinct_names(names: list[str]) -> list[str]:
    """The names, with ``_2``, ``_3`` and so on after those that repeat an earlier one, whatever their case."""
    taken, out = set(), []
    for name in names:
        tries = itertools.chain([name], (f"{name}_{i}" for i in itertools.count(2)))
        out.append(next(x for x in tries if x.lower() not in taken))
        taken.add(out[-1].lower())
    return out


def kind_of(dtype: T.DataType) -> str:
    """The analysis kind of a Spark type: numeric, categorical, datetime, boolean or other."""
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "categorical"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "datetime"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "other"


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.IntegralType)


def columns_of_kind(df: DataFrame, kind: str, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == kind and f.name not in exclude]


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN in a floating column."""
    dtype = df.schema[name].dataType
    c = col(name)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_double(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into null (Spark orders NaN above every number)."""
    c = col(name).cast("double")
    if is_floating(df.schema[name].dataType):
        return F.nanvl(c, F.lit(None).cast("double"))
    return c


def has_positive_term(name: str) -> bool:
    lowered = name.lower()
    return any(term in lowered for term in POSITIVE_TERMS)


def is_age_name(name: str) -> bool:
    """``age`` as a whole underscore-separated word of the name (``reporter_age``, not ``page_id``)."""
    return "age" in name.lower().split("_")


def has_date_term(name: str) -> bool:
    lowered = name.lower()
    return any(term in lowered for term in DATE_TERMS)


def sql_type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def safe_name(name: str) -> str:
    """A name usable as a generated alias (alphanumerics and underscores only)."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name)
