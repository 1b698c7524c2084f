"""High-water marks and keyed upserts for incremental loads.

A mark is the largest update time a consumer has taken from a source.
The next increment is every row strictly later than the mark (rows at or
before it, late rows included, are skipped by design).  Marks only move
forward and only after the consumer has written its output.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.transform import keep_first
from strata.spec import OrderKey


def since(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows with ``column`` strictly after ``mark``; a NULL mark selects all."""
    if mark is None:
        return df
    m = mark if isinstance(mark, Column) else F.lit(mark).cast(df.schema[column].dataType)
    return df.filter(F.col(column) > m)


def advance(marks: DataFrame, source: str, increment: DataFrame, column: str) -> DataFrame:
    """Marks after taking ``increment`` for ``source``.

    The source's mark becomes the increment's largest ``column`` value; it
    stays when the increment is empty and never moves backwards.  Other
    sources keep their marks.
    """
    top = increment.agg(F.max(column).alias("_top")).select(F.lit(source).alias("_src"), "_top")
    j = marks.join(top, marks["source_name"] == top["_src"], "left")
    new = F.when(F.col("_src").isNotNull(), F.greatest(F.col("watermark_value"), F.col("_top"))).otherwise(
        F.col("watermark_value")
    )
    return j.withColumn("watermark_value", new).drop("_src", "_top")


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Merge ``delta`` into ``target`` by key: the later ``by`` wins, ties to the delta.

    Keys only in the target stay; keys only in the delta are added.  One
    shuffle by key with a per-partition group limit before it.
    """
    both = target.withColumn("_side", F.lit(0)).unionByName(delta.withColumn("_side", F.lit(1)))
    order = [F.col(by).desc_nulls_last(), F.col("_side").desc()]
    return keep_first(both, keys, order).drop("_side")


def sort_encoding(order: Sequence[OrderKey], types: dict) -> list[Column]:
    """Struct fields whose ascending order equals ``order`` with NULLs last."""
    out: list[Column] = []
    for k in order:
        c = F.col(k.column)
        out.append(c.isNull())
        if not k.descending:
            out.append(c)
        elif types.get(k.column) == "timestamp":
            out.append(-F.unix_micros(c))
        elif types.get(k.column) == "date":
            out.append(-F.unix_date(c))
        else:
            out.append(-c)
    return out


def replay_marks(
    typed_rows: DataFrame, key: str, order: Sequence[OrderKey], types: dict, classify_fn, by: str
) -> DataFrame:
    """Follow a high-water mark file by file without recomputing per file.

    ``typed_rows`` carry ``_source_file`` and ``_landed_at``.  Files are
    taken in arrival order (ties by name).  After each file the consumer
    sees the latest version of every key over all files so far, filtered by
    ``classify_fn`` (a function adding ``_status``); the increment is its
    valid rows with ``by`` after the mark, and the mark moves to the
    increment's maximum.

    Each key's survivor only changes when a later file brings a better row,
    so every (key, file) row opens an interval of steps with a fixed
    survivor.  The marks follow from the interval starts; increment sizes
    come from +1/-1 events at interval bounds, summed per step.  The work
    is linear in the rows, and the plan does not grow with the number of files.
    """
    files = typed_rows.groupBy("_source_file").agg(F.min("_landed_at").alias("_t"))
    steps = files.withColumn(
        "step", F.row_number().over(Window.orderBy("_t", "_source_file"))
    ).select("_source_file", "step")
    rows = typed_rows.join(steps, "_source_file")
    fields = [c for c in typed_rows.columns if c not in ("_source_file", "_landed_at")]
    best = keep_first(rows, [key, "step"], order)
    enc = F.struct(*[e.alias(f"_o{i}") for i, e in enumerate(sort_encoding(order, types))],
                   F.struct(*fields).alias("_row"))
    w = Window.partitionBy(key).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = F.lead("step").over(Window.partitionBy(key).orderBy("step"))
    surv = best.select(key, "step", F.min(enc).over(w).alias("_b"), nxt.alias("_next")).select(
        "step", "_next", "_b._row.*"
    )
    intervals = classify_fn(surv).filter(F.col("_status") == "valid").select("step", "_next", by).cache()

    # One row per file from here on: the mark before and after it, and the step that set the first mark.
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = (
        steps.join(intervals.groupBy("step").agg(F.max(by).alias("_top")), "step", "left")
        .withColumn("mark_after", F.max("_top").over(so_far))
        .withColumn("_before", F.lag("mark_after").over(Window.orderBy("step")))
        .withColumn("_first", F.min(F.when(F.col("mark_after").isNotNull(), F.col("step"))).over(Window.partitionBy()))
    )
    # A dated survivor is taken at its first step or never, as the mark then reaches it.  One
    # without a date is taken again at every step until there is a mark.
    fresh = F.col("_before").isNull() | (F.col(by) > F.col("_before"))
    undated_end = F.coalesce(F.least("_next", F.col("_first") + 1), F.lit(2**31 - 1))
    hi = F.when(F.col(by).isNull(), undated_end).when(fresh, F.col("step") + 1).otherwise(F.col("step"))
    events = intervals.join(marks.select("step", "_before", "_first"), "step").filter(hi > F.col("step")).select(
        F.explode(F.array(
            F.struct(F.col("step").alias("k"), F.lit(1).alias("d")),
            F.struct(hi.alias("k"), F.lit(-1).alias("d")),
        )).alias("e")
    ).groupBy(F.col("e.k").alias("step")).agg(F.sum("e.d").alias("d"))
    return (
        marks.join(events, "step", "left")
        .withColumn("increment_rows", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(so_far).cast("bigint"))
        .select("_source_file", F.col("step").cast("int").alias("step"), "increment_rows", "mark_after")
    )
