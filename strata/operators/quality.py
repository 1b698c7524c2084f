"""The quality gate: classify rows as missing, rejected, undecided or valid.

* ``missing``   – a required column is NULL;
* ``rejected``  – some rule's failure predicate is TRUE;
* ``undecided`` – no rule fails but some rule meets a NULL;
* ``valid``     – every rule holds.

``RejectReason`` names the first failing rule in rule order.  Valid and
rejected rows are two filters over the same classified rows, and all
counts come from one aggregation over them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.rules import Rule
from strata.operators.transform import missing_required

STATUS = "_status"
MISSING, REJECTED, UNDECIDED, VALID = "missing", "rejected", "undecided", "valid"


def _any(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def first_reason(rules: Sequence[Rule]) -> Column:
    """Reason text of the first failing rule, NULL when none fails."""
    if not rules:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(r.failure(), F.lit(r.reason())) for r in rules])


def classify(df: DataFrame, required: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """Add ``_status`` and ``RejectReason`` columns in one projection."""
    failures = [r.failure() for r in rules]
    failed = _any([F.coalesce(f, F.lit(False)) for f in failures])
    unknown = _any([f.isNull() for f in failures])
    status = (
        F.when(missing_required(required), F.lit(MISSING))
        .when(failed, F.lit(REJECTED))
        .when(unknown, F.lit(UNDECIDED))
        .otherwise(F.lit(VALID))
    )
    return df.withColumns({STATUS: status, "RejectReason": first_reason(rules)})


@dataclass
class Gate:
    """Classified rows and the two outputs taken from them."""

    classified: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.classified.filter(F.col(STATUS) == VALID).drop(STATUS, "RejectReason")

    @property
    def rejected(self) -> DataFrame:
        return self.classified.filter(F.col(STATUS) == REJECTED).drop(STATUS)

    def counts(self) -> DataFrame:
        """deduplicated, missing, rejected, undecided and valid in one pass."""
        return self.classified.agg(*self.measures())

    def observed(self, counts: Observation) -> Gate:
        """The same rows; whatever writes them also delivers the counts to ``counts``."""
        return Gate(self.classified.observe(counts, *self.measures()))

    @staticmethod
    def measures() -> list[Column]:
        s = F.col(STATUS)
        return [F.count(F.lit(1)).alias("deduplicated"), *[F.count_if(s == x).alias(x) for x in (MISSING, REJECTED, UNDECIDED, VALID)]]


def gate(df: DataFrame, required: Sequence[str], rules: Sequence[Rule]) -> Gate:
    return Gate(classify(df, required, rules))


def stamp_processed(df: DataFrame, at: Column, rejected: bool) -> DataFrame:
    """Add ``_ProcessedTimestamp`` (the run's instant) and ``_IsRejected``."""
    return df.withColumns({"_ProcessedTimestamp": at, "_IsRejected": F.lit(rejected)})
