"""Row-preserving transformations: typing, renaming, overrides and lookups,
plus the keyed deduplication used by every refine job."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.casts import strict_cast
from strata.spec import OrderKey


def safe_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named text columns to their types in one projection.

    Text that does not have the target's shape becomes NULL (see
    :func:`strata.functions.casts.strict_cast`); other columns pass through.
    """
    casts = {c: strict_cast(c, t) for c, t in types.items() if c in df.columns}
    return df.withColumns(casts) if casts else df


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    present = {a: b for a, b in mapping.items() if a in df.columns}
    return df.withColumnsRenamed(present) if present else df


def sort_columns(order: Sequence[OrderKey]) -> list[Column]:
    """Survivor ordering: NULLs always sort last, whatever the direction."""
    return [
        F.col(k.column).desc_nulls_last() if k.descending else F.col(k.column).asc_nulls_last()
        for k in order
    ]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[OrderKey] | Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (NULL keys form one group).

    Planned as ``row_number() == 1``, which Spark turns into a partial
    per-partition group limit before the shuffle, so a hot key sends at most
    one row per map task across the network.
    """
    cols = [o for o in order if isinstance(o, Column)] or sort_columns(order)  # type: ignore[arg-type]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_survivor", F.row_number().over(w)).filter("_survivor = 1").drop("_survivor")


def missing_required(required: Sequence[str]) -> Column:
    """TRUE when any required column is NULL."""
    if not required:
        return F.lit(False)
    cond = F.col(required[0]).isNull()
    for c in required[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def require(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows that lack any required column."""
    return df.filter(~missing_required(required)) if required else df


def override(df: DataFrame, column: str, condition: Column, value) -> DataFrame:
    """Replace ``column`` with ``value`` where ``condition`` is TRUE.

    Rows where the condition is FALSE or NULL keep their value; the column
    keeps its type and position.
    """
    new = F.when(condition, F.lit(value).cast(df.schema[column].dataType)).otherwise(F.col(column))
    return df.withColumn(column, new)


def lookup(df: DataFrame, key: str, value, columns: Sequence[str]) -> DataFrame:
    """Rows of one key with chosen columns (pushed down to the scan)."""
    return df.filter(F.col(key) == F.lit(value)).select(*columns)
