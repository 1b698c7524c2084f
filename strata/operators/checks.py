"""Table assertions that return ``(check, observed, passed)`` rows.

Each check is one aggregation over its table, so checks are distributed
and cheap; the caller decides whether a failed check stops a run.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_SCHEMA = "check string, observed bigint, passed boolean"


def _row(df: DataFrame, name: str, observed, ok) -> DataFrame:
    return df.agg(observed.cast("bigint").alias("observed")).select(
        F.lit(name).alias("check"), "observed", ok(F.col("observed")).alias("passed")
    )


def check_non_empty(df: DataFrame, name: str) -> DataFrame:
    return _row(df, f"non_empty:{name}", F.count(F.lit(1)), lambda o: o > 0)


def check_no_nulls(df: DataFrame, columns: Sequence[str], name: str = "no_nulls") -> DataFrame:
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return _row(df, name, F.count_if(any_null), lambda o: o == 0)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Keys occurring more than once, with how often (NULL keys ignored)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        df.filter(present).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def check_unique(df: DataFrame, keys: Sequence[str], name: str = "unique") -> DataFrame:
    dup = duplicate_keys(df, keys)
    return _row(dup, name, F.count(F.lit(1)), lambda o: o == 0)


def check_positive(df: DataFrame, column: str, name: str = "positive") -> DataFrame:
    return _row(df, name, F.count_if(F.col(column) <= 0), lambda o: o == 0)


def combine(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
