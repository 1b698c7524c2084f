"""Slowly changing dimension, type 2.

A dimension row is one *version* of a key: its attributes plus
``EffectiveStartDate``, ``EffectiveEndDate`` (NULL while open) and
``IsCurrent``.  Ranges are half-open and contiguous: a closed version ends
at the instant its successor starts.  Only the *tracked* attributes open
a new version; other changes are ignored, and keys missing from an update
stay as they are.  NULL counts as a value when comparing.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, CURRENT = "EffectiveStartDate", "EffectiveEndDate", "IsCurrent"


def _same(tracked: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in tracked:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def initial_versions(updates: DataFrame, key: str, attrs: Sequence[str], at: Column) -> DataFrame:
    """First version of every key: opens at ``at``, open-ended, current."""
    return updates.select(
        key, *attrs, at.alias(START), F.lit(None).cast("timestamp").alias(END), F.lit(True).alias(CURRENT)
    )


def current(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col(CURRENT))


def _checked_updates(updates: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per update key; a repeated key fails the job when it runs."""
    g = updates.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*attrs)).alias("_u")
    )
    guard = F.coalesce(
        F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("duplicate update key "), F.col(key).cast("string")))).cast("boolean"),
        F.lit(True),
    )
    return g.filter(guard).select(key, *[F.col(f"_u.{a}").alias(a) for a in attrs])


def detect_changes(cur: DataFrame, updates: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Update keys that are new or whose tracked attributes differ.

    Returns the update rows with ``change`` = ``new`` or ``moved`` and the
    current tracked values as ``old_<attr>``.  Keys match null-safely: a
    NULL key is one key, as in the deduplication.
    """
    c = cur.select(F.col(key).alias("_ck"), *[F.col(t).alias(f"old_{t}") for t in tracked], F.lit(True).alias("_known"))
    j = updates.join(c, updates[key].eqNullSafe(c["_ck"]), "left").drop("_ck")
    same = F.lit(True)
    for t in tracked:
        same = same & F.col(t).eqNullSafe(F.col(f"old_{t}"))
    change = F.when(F.col("_known").isNull(), F.lit("new")).when(~same, F.lit("moved"))
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).drop("_known")


def apply_changes(
    dim: DataFrame, updates: DataFrame, key: str, attrs: Sequence[str], tracked: Sequence[str], at: Column
) -> DataFrame:
    """The whole dimension after applying ``updates`` at instant ``at``.

    Closing and opening happen in the same plan with the same instant, so
    the ranges stay contiguous.  History rows pass through untouched; the
    current rows and the updates meet in one keyed full outer join.
    """
    history = dim.filter(~F.col(CURRENT))
    cur = dim.filter(F.col(CURRENT)).alias("c")
    upd = _checked_updates(updates, key, attrs).alias("u")
    j = cur.withColumn("_in_c", F.lit(True)).alias("c").join(
        upd.withColumn("_in_u", F.lit(True)).alias("u"), F.col(f"c.{key}").eqNullSafe(F.col(f"u.{key}")), "full"
    )
    has_cur = F.col("c._in_c").isNotNull()
    has_upd = F.col("u._in_u").isNotNull()
    changed = has_cur & has_upd & ~_same(tracked, "c", "u")
    opens = has_upd & (~has_cur | changed)
    old = F.struct(
        F.col(f"c.{key}").alias(key), *[F.col(f"c.{a}").alias(a) for a in attrs],
        F.col(f"c.{START}").alias(START),
        F.when(changed, at).otherwise(F.col(f"c.{END}")).alias(END),
        F.when(changed, F.lit(False)).otherwise(F.col(f"c.{CURRENT}")).alias(CURRENT),
    )
    new = F.struct(
        F.col(f"u.{key}").alias(key), *[F.col(f"u.{a}").alias(a) for a in attrs],
        at.alias(START), F.lit(None).cast("timestamp").alias(END), F.lit(True).alias(CURRENT),
    )
    versions = F.filter(
        F.array(F.when(has_cur, old), F.when(opens, new)), lambda v: v.isNotNull()
    )
    touched = j.select(F.explode(versions).alias("v")).select("v.*")
    return history.select(*touched.columns).unionByName(touched)


def replay(batches: DataFrame, key: str, attrs: Sequence[str], tracked: Sequence[str], at: str, seq: Sequence[str]) -> DataFrame:
    """Rebuild a dimension by applying change batches in order, in one plan.

    ``batches`` holds at most one row per (key, batch): the batch's valid
    update of that key, applied at instant column ``at``; ``seq`` orders the
    batches.  A version opens at a key's first batch and whenever a tracked
    attribute differs from the previous batch's value (which is always the
    open version's value); the next opening closes it.  One shuffle by key.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in seq])
    first = F.lag(F.lit(1)).over(w).isNull()
    moved = F.lit(False)
    for t in tracked:
        moved = moved | ~F.col(t).eqNullSafe(F.lag(F.col(t)).over(w))
    opened = batches.withColumn("_open", first | moved).filter("_open")
    w2 = Window.partitionBy(key).orderBy(*[F.col(c) for c in seq])
    nxt = F.lead(F.col(at)).over(w2)
    return opened.select(
        key, *attrs, F.col(at).alias(START), nxt.alias(END), nxt.isNull().alias(CURRENT)
    )


def history(dim: DataFrame, key: str, value) -> DataFrame:
    """One key's versions in start order with a 1-based version number."""
    w = Window.partitionBy(key).orderBy(START)
    return dim.filter(F.col(key) == F.lit(value)).withColumn("version", F.row_number().over(w))


def as_of_join(fact: DataFrame, dim: DataFrame, key: str, instant: Column, cols: Sequence[str]) -> DataFrame:
    """Attach to each fact row the dimension version valid at ``instant``.

    An equi-join on the key with the range ``start <= instant < end`` as a
    residual condition; versions of a key never overlap, so each fact row
    matches at most one version.  Give stored tables: adaptive skew handling
    splits a hot key only on a side that this join shuffles itself.
    """
    d = dim.select(F.col(key).alias("_k"), START, END, *[F.col(c).alias(f"_v_{c}") for c in cols])
    cond = (
        (fact[key] == d["_k"])
        & (d[START] <= instant)
        & (d[END].isNull() | (instant < d[END]))
    )
    j = fact.join(d, cond, "left")
    return j.drop("_k", START, END)
