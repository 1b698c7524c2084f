"""Strict text-to-type casts.

Landing feeds deliver every value as text.  A value converts only when its
whole text (surrounding white space ignored) has the shape of the target
type; anything else becomes NULL instead of failing the job.  Spark's
``try_cast`` already rejects malformed integers; the other types get a
regular-expression guard, because the plain cast also accepts partial dates
(``2025`` or ``2025-01-05 junk``), exponents and digits of other scripts.  All of it stays inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for each target type, matched against the trimmed text.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"

# Characters treated as surrounding white space.
WHITESPACE = " \t\n\r\f\u000b"


def trimmed(col: Column | str) -> Column:
    """The text with leading and trailing white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def normalise_type(type_name: str) -> str:
    return type_name.strip().lower().replace(" ", "")


def strict_cast(col: Column | str, type_name: str) -> Column:
    """Cast text to ``type_name``; text of the wrong shape becomes NULL.

    Decimals round half up to their scale, dates must be ``yyyy-MM-dd`` and
    name a real calendar day, timestamps ``yyyy-MM-dd HH:mm:ss[.fraction]``.
    ``string`` returns the column unchanged (texts keep case and spaces).
    """
    c = F.col(col) if isinstance(col, str) else col
    t = normalise_type(type_name)
    if t == "string":
        return c
    text = trimmed(c)
    shape = {"date": DATE_TEXT, "timestamp": TIMESTAMP_TEXT}.get(t)
    if t.startswith("decimal") or t in ("double", "float"):
        shape = DECIMAL_TEXT
    if shape:
        return F.when(text.rlike(shape), text.try_cast(t))
    return text.try_cast(t)


def does_not_cast(col: Column | str, type_name: str) -> Column:
    """TRUE when a non-NULL text fails to convert to ``type_name``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & strict_cast(c, type_name).isNull()


def is_calendar_date(col: Column | str, pattern: str = DATE_TEXT) -> Column:
    """TRUE when the raw text (no trimming) is ``yyyy-MM-dd`` and a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(pattern) & c.try_cast("date").isNotNull()
