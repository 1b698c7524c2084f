"""Data-quality rules.

A rule compiles to a *failure predicate*: TRUE when the row breaks the
rule, FALSE when it passes, and NULL when the rule cannot decide (for
example a comparison over a NULL value).  Rows are then gated with
three-valued logic: any TRUE rejects, otherwise any NULL leaves the row
undecided, otherwise it is valid.

Rules are configured as rows of ``(table_name, column_name, rule_name,
rule_value, rule_order)``; :func:`rules_from_rows` turns those rows into
:class:`Rule` objects in ``rule_order``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.casts import is_calendar_date

# Exactly ten ASCII digits and nothing else (\z: no trailing newline either).
PHONE_TEXT = r"^[0-9]{10}\z"


@dataclass(frozen=True)
class Rule:
    """One configured check of one column."""

    column: str
    name: str
    value: str | None = None
    order: int = 0

    def failure(self) -> Column:
        return _BUILDERS[self.name](self)[0]

    def reason(self) -> str:
        return _BUILDERS[self.name](self)[1]


def _greater_than(r: Rule) -> tuple[Column, str]:
    return F.col(r.column) <= F.lit(r.value).cast("double"), f"{r.column} <= {r.value}"


def _not_null(r: Rule) -> tuple[Column, str]:
    return F.col(r.column).isNull(), f"{r.column} is NULL"


def _valid_phone(r: Rule) -> tuple[Column, str]:
    return ~F.col(r.column).rlike(PHONE_TEXT), f"{r.column} invalid"


def _valid_date(r: Rule) -> tuple[Column, str]:
    # Applied to an already cast column: a NULL there means the text was bad.
    return F.col(r.column).isNull(), f"{r.column} Invalid Date"


def _between(r: Rule) -> tuple[Column, str]:
    lo, hi = (v.strip() for v in (r.value or "").split(","))
    c = F.col(r.column)
    return ~c.between(F.lit(lo).cast("double"), F.lit(hi).cast("double")), (
        f"{r.column} not between {lo} and {hi}"
    )


def _date_format(r: Rule) -> tuple[Column, str]:
    c = F.col(r.column)
    return F.when(c.isNotNull(), ~is_calendar_date(c)), f"{r.column} not in yyyy-MM-dd"


_BUILDERS: dict[str, Callable[[Rule], tuple[Column, str]]] = {
    "greater_than": _greater_than,
    "not_null": _not_null,
    "valid_phone": _valid_phone,
    "valid_date": _valid_date,
    "range": _between,
    "between": _between,
    "date_format": _date_format,
}

KNOWN_RULES = frozenset(_BUILDERS)


def greater_than(column: str, value: str | float, order: int = 0) -> Rule:
    return Rule(column, "greater_than", str(value), order)


def not_null(column: str, order: int = 0) -> Rule:
    return Rule(column, "not_null", "Y", order)


def valid_phone(column: str, order: int = 0) -> Rule:
    return Rule(column, "valid_phone", "Y", order)


def valid_date(column: str, order: int = 0) -> Rule:
    return Rule(column, "valid_date", "Y", order)


def between(column: str, lo: float, hi: float, order: int = 0) -> Rule:
    """Inclusive lower and upper bounds."""
    return Rule(column, "range", f"{lo},{hi}", order)


def date_format(column: str, order: int = 0) -> Rule:
    """Raw text must be ``yyyy-MM-dd`` and name a real calendar date."""
    return Rule(column, "date_format", "yyyy-MM-dd", order)


def rules_from_rows(
    rows: Iterable, table: str, skip: Iterable[str] = (), on_unknown: str = "raise"
) -> list[Rule]:
    """Rules configured for ``table``, in ``rule_order``.

    ``rows`` are control-table rows (dicts or Row objects).  Rule names in
    ``skip`` are left out; unknown names raise unless ``on_unknown='skip'``.
    """
    skipped = set(skip)
    out: list[Rule] = []
    for row in rows:
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        if d["table_name"] != table or d["rule_name"] in skipped:
            continue
        if d["rule_name"] not in KNOWN_RULES:
            if on_unknown == "skip":
                continue
            raise ValueError(f"unknown quality rule {d['rule_name']!r} on {table}")
        out.append(Rule(d["column_name"], d["rule_name"], d["rule_value"], int(d.get("rule_order") or 0)))
    out.sort(key=lambda r: r.order)
    # Copies of a configured rule (same order) collapse to one.
    unique: dict[tuple, Rule] = {}
    for r in out:
        unique.setdefault((r.order, r.column, r.name, r.value), r)
    return list(unique.values())
