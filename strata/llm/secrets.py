"""Find secrets in texts by regular expressions behind a trigram index.

Each rule's expression gives a Boolean query: texts that it matches hold all
trigrams of at least one of some words.  Postings of those trigrams are intersected
to find candidates, and only candidates are searched with the expression.  A rule
without such words is searched for in every text.  All steps are Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``head`` and ``value`` match next to each other; shorter values than ``least`` are dropped."""

    kind: str
    head: str
    value: str
    least: int = 1


#: In order of kind for secrets that start together.
RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 6),
    Rule("access", "", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", "", r"[0-9a-f]{24,}"),
    Rule("github", "", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("private_key", "", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]
BASE = ("assign", "access", "hex")

#: Put around a head and a value in a text; those characters in the text itself become spaces of no rule.
OPEN, MIDDLE, CLOSE = "\x01", "\x02", "\x03"
SPAN = "struct<start:int,kind_order:int,end:int,kind:string>"


def choices(parsed) -> set[str] | None:
    """All texts that a parsed expression matches, if they are few."""
    found = {""}
    for op, value in parsed:
        if op is sre.LITERAL:
            more = {chr(value)}
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in value):
            more = {chr(v) for _, v in value}
        elif op is sre.SUBPATTERN:
            more = choices(value[3])
        elif op is sre.BRANCH:
            parts = [choices(part) for part in value[1]]
            more = None if None in parts else set().union(*parts)
        elif op is sre.MAX_REPEAT and value[1] == 1:
            more = (choices(value[2]) or None) and choices(value[2]) | ({""} if value[0] == 0 else set())
        else:
            more = None
        if more is None or len(found) * len(more) > 64:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(expression: str) -> list[set[str]]:
    """Alternatives, each a set of lower-case trigrams that stand in a match; empty: scan all texts."""
    best: list[str] = []
    parsed = list(_parser.parse(expression))
    for start in range(len(parsed)):
        for end in range(start + 1, len(parsed) + 1):
            words = choices(parsed[start:end])
            if words is None:
                break
            if min(map(len, words)) >= max(3, min(map(len, best), default=0) + 1):
                best = sorted(words)
    return [{word.lower()[at:at + 3] for at in range(len(word) - 2)} for word in best]


def candidates(docs: DataFrame) -> DataFrame:
    """For rows of id and text: each id with the kinds whose trigram queries its texts satisfy."""
    queries = [(rule.kind, n, gram, len(grams)) for rule in RULES
               for n, grams in enumerate(trigram_query(rule.head + rule.value)) for gram in sorted(grams)]
    lookup = docs.sparkSession.createDataFrame(queries, "kind string, choice int, gram string, needed int")
    grams = sorted({gram for _, _, gram, _ in queries})
    low = docs.select("id", F.lower("text").alias("text"))
    # The index: a posting for each text that holds one of the rules' trigrams.
    postings = low.select("id", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("text", F.lit(gram)), F.lit(gram)) for gram in grams]))).alias("gram"))
    held = postings.join(F.broadcast(lookup), "gram")  # as many rows as the rules have trigrams
    matched = held.groupBy("id", "kind", "choice").agg(
        F.count_distinct("gram").alias("held"), F.first("needed").alias("needed")).where("held = needed")
    return matched.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches in a text, leftmost first, as SPAN structs in code points."""
    clean = F.translate(text, OPEN + MIDDLE + CLOSE, "\x04\x04\x04")
    marked = F.regexp_replace(clean, f"({rule.head})({rule.value})", f"{OPEN}$1{MIDDLE}$2{CLOSE}")
    none = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, part: Column) -> Column:
        middle, close = F.instr(part, MIDDLE), F.instr(part, CLOSE)
        end = state["at"] + F.greatest(close - 2, F.lit(0))
        span = F.struct(state["at"].alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(close - middle - 1 >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct((state["at"] + F.length(part) - F.when(close > 0, 2).otherwise(0)).alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.aggregate(F.split(marked, OPEN), start, add, lambda state: state["found"])


def with_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with an array of the secrets in each whole text, by start, then kind.

    A secret has start, end (exclusive), kind_order and kind.  Matches of one kind
    do not overlap.  A null text has none.  All rows and columns stay, repeated and
    null ids too; a column already called ``name`` is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != name.lower()])
    rows = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = candidates(rows.select("id", "text")).withColumnRenamed("id", "candidate")
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast(f"array<{SPAN}>")
    parts = []
    for order, rule in enumerate(RULES):
        part = spans(F.col("text"), rule, order)
        if trigram_query(rule.head + rule.value):
            part = F.when(F.array_contains("kinds", rule.kind), part)
        parts.append(F.coalesce(part, none))
    return joined.select("row.*", F.array_sort(F.concat(*parts)).alias(name))


def listed(secrets: Column) -> Column:
    """Secrets as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of each secret, and once for secrets that overlap."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        before = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when((s["start"] >= state["at"]), before).otherwise(state["out"]).alias("out"))

    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(
        secrets, start, add, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))))
