"""JSON helpers for text columns holding one JSON object per value."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# A string literal, or a bare JSON number.  Matching literals as well keeps the
# numbers inside texts out of reach.
_LITERAL_OR_NUMBER = (
    r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<![\w.+-])(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?![\w.+-])'
)

# Found in every text with a bare number, and in few others: it costs far less than taking the text apart.
_MAY_HOLD_NUMBER = r'(?:^|[^\w.+"-])-?[0-9]'


def numbers_as_written(col: Column | str) -> Column:
    """Rewrite bare numbers as JSON strings of their own text.

    Spark's parser would otherwise print them anew, such as 0.916 for 0.9160.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Literals get two marks behind them, which go; numbers one on each side, which become quotes.
    marked = F.regexp_replace(c, _LITERAL_OR_NUMBER, "$1\u0001$2\u0001")
    quoted = F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))
    return F.when(c.rlike(_MAY_HOLD_NUMBER), quoted).otherwise(c)


def parse_json(col: Column | str, schema: str | DataType) -> Column:
    """Parse JSON text with a schema; invalid JSON gives NULL fields.

    String fields receive the text of the value as written, including bare
    numbers; nested objects read into a string field arrive as JSON text.
    """
    return F.from_json(numbers_as_written(col), schema)


def is_json_object(col: Column | str) -> Column:
    """TRUE for a parsable JSON object, FALSE for malformed text, NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.json_object_keys(c).isNotNull())


def with_members(df: DataFrame, line: str) -> DataFrame:
    """Parse the JSON objects in column ``line`` for :func:`member_text`: once, and again only if a member may be a number."""
    kind = "map<string,string>"
    parsed = df.withColumn("_plain", F.from_json(line, kind))
    number = F.exists(F.map_values("_plain"), lambda v: v.rlike("^-?[0-9]"))
    return parsed.withColumn("_written", F.when(number, F.from_json(numbers_as_written(line), kind)).otherwise(F.col("_plain")))


def member_text(key: str) -> Column:
    """A top-level member of the objects that :func:`with_members` parsed.

    Texts and numbers arrive as written, objects and arrays as JSON text whose
    numbers stay numbers.
    """
    plain = F.col("_plain").getItem(key)
    return F.when(plain.rlike(r"^[\[{]"), plain).otherwise(F.col("_written").getItem(key))


def rescued(col: Column | str, known: list[str]) -> Column:
    """What a fixed set of top-level keys cannot hold.

    The members outside ``known`` as a JSON object with their values unchanged,
    NULL if there are none; for text that is not a JSON object, the text itself.
    """
    c = F.col(col) if isinstance(col, str) else col
    value, keys = F.try_parse_json(c), F.json_object_keys(c)
    members = F.try_variant_get(value, "$", "map<string,variant>")
    others = F.map_filter(members, lambda k, v: ~k.isin(*known)) if known else members
    some = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in known]))) > 0 if known else F.size(keys) > 0
    return F.when(c.isNotNull() & (value.isNull() | keys.isNull()), c).when(some, F.to_json(others))


def _with_texts(kind: DataType) -> DataType:
    """The same nesting with texts in place of all values."""
    if isinstance(kind, ArrayType):
        return ArrayType(_with_texts(kind.elementType))
    if isinstance(kind, StructType) and kind.fields:
        return StructType([StructField(f.name, _with_texts(f.dataType)) for f in kind.fields])
    return StringType()


def nested_types(df: DataFrame, columns: list[str]) -> dict[str, DataType]:
    """The structure of those text columns that hold JSON objects or arrays, as their values show it.

    One pass finds every member that occurs in any row.  Columns with other values
    among them are left out.
    """
    if not columns:
        return {}
    found = df.agg(*[F.schema_of_variant_agg(F.try_parse_json(f"`{c}`")) for c in columns]).first()
    ddl = {c: re.sub(r"\bOBJECT<", "STRUCT<", t) for c, t in zip(columns, found) if t and t.startswith(("OBJECT", "ARRAY"))}
    return {c: _with_texts(DataType.fromDDL(t)) for c, t in ddl.items()}
