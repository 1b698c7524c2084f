"""Flatten nested records into flat, analysis-ready columns.

Structs become ``<parent>_<child>`` columns in the struct's place; arrays
become one row per element under the same column name (``explode_outer``,
so a NULL or empty array keeps one row with NULL).  The walk repeats on the
first complex column until none is left, so nested structs flatten fully
and sibling arrays multiply into every combination of their elements.
The whole walk only builds a plan: it reads the schema, never the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_struct(df: DataFrame, column: str, sep: str = "_") -> DataFrame:
    """Replace struct ``column`` with one column per field, in place."""
    dtype = df.schema[column].dataType
    if not isinstance(dtype, StructType):
        raise TypeError(f"{column} is not a struct")
    children = [f"{column}{sep}{f.name}" for f in dtype.fields]
    others = {c for c in df.columns if c != column}
    clash = [c for c in children if c in others] or (
        [c for c in children if children.count(c) > 1]
    )
    if clash:
        raise ValueError(f"flattening {column} would duplicate column(s) {sorted(set(clash))}")
    cols = []
    for c in df.columns:
        if c == column:
            cols += [F.col(_q(column)).getField(f.name).alias(n) for f, n in zip(dtype.fields, children)]
        else:
            cols.append(F.col(_q(c)))
    return df.select(*cols)


def flatten_array(df: DataFrame, column: str) -> DataFrame:
    """One row per element of array ``column``; NULL or empty keeps one NULL row."""
    return df.withColumn(column, F.explode_outer(F.col(_q(column))))


def complex_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (StructType, ArrayType))]


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten every struct and array column until the schema is flat."""
    while True:
        pending = complex_columns(df)
        if not pending:
            return df
        name = pending[0]
        if isinstance(df.schema[name].dataType, StructType):
            df = flatten_struct(df, name, sep)
        else:
            df = flatten_array(df, name)
