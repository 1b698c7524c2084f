"""The versioned customer dimension, kept in a store and brought forward file by file.

Every customer file is one commit: the versions that it closes and opens and the note
that it was applied take effect together, so a stopped job goes on with the next file.
Closed versions lie in a partition of the commit that closed them and are never written
again; a commit replaces the partition of open versions alone.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import scd2
from strata.plans.customers import ATTRS, KEY, TRACKED
from strata.session import ts
from strata.sources.store import CLOSED_BY, Store

HISTORY, APPLIED = ("gold", "customer_history"), ("progress", "customer_files")
OPEN = 0


def applied_files(store: Store) -> list[tuple[int, str, str]]:
    """(number, file, instant) of each commit, in order."""
    record = store.read_or_none(*APPLIED)
    return [] if record is None else sorted(tuple(r) for r in record.collect())


def apply_files(store: Store, landed: DataFrame, refine: Callable[[DataFrame], DataFrame]) -> int:
    """Apply the customer files that the dimension does not hold yet, in order of arrival; returns how many.

    ``landed`` has the rows of all files with ``_source_file`` and ``_landed_at``; ``refine``
    gives the valid rows of one file, one for each customer.  A file's changes take effect
    when it landed, or together with the last file applied if it turns up after later ones.
    """
    done = applied_files(store)
    known = [file for _, file, _ in done]
    files = landed.groupBy("_source_file").agg(F.min(F.col("_landed_at").cast("string")).alias("at"))
    pending = sorted((at, file) for file, at in files.collect() if file not in known)  # one row for each file
    for at, file in pending:
        at, number = max(at, done[-1][2]) if done else at, len(done) + 1
        updates = refine(landed.where(F.col("_source_file") == file))
        if done:
            versions = scd2.apply_changes(store.read(*HISTORY, CLOSED_BY, [OPEN]), updates, KEY, ATTRS, TRACKED, ts(at))
        else:
            versions = scd2.initial_versions(updates, KEY, ATTRS, ts(at))
        done.append((number, file, at))
        store.replace({
            HISTORY: versions.withColumn(CLOSED_BY, F.when(F.col(scd2.CURRENT), OPEN).otherwise(number)),
            APPLIED: store.spark.createDataFrame(done, "number int, source_file string, applied_at string"),
        }, {HISTORY: (CLOSED_BY, ())})
    return len(pending)
