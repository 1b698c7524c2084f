"""Operator-level cases: casts, rules, flattening, SCD2, marks, upserts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.casts import is_calendar_date, strict_cast
from strata.functions.json import member_text, parse_json, rescued, with_members
from strata.functions.rules import between, date_format, greater_than, valid_phone
from strata.operators import incremental, scd2
from strata.operators.flatten import flatten
from strata.operators.quality import classify
from strata.sources.store import Store


def test_strict_casts(spark):
    df = spark.createDataFrame([(" 12 ",), ("1.5",), ("2024-02-30",), ("2024-02-28",), ("12.345",), ("1e2",),
                                ("2025",), ("2025-01-05 junk",), (None,)], "s string")
    got = df.select(
        strict_cast("s", "int").alias("i"), strict_cast("s", "date").alias("d"),
        strict_cast("s", "decimal(10,2)").alias("m"),
    ).collect()
    assert [r["i"] for r in got] == [12, None, None, None, None, None, 2025, None, None]
    assert [r["d"] for r in got][2:4] == [None, dt.date(2024, 2, 28)]
    assert got[6]["d"] is None and got[7]["d"] is None
    assert str(got[4]["m"]) == "12.35" and got[5]["m"] is None


def test_rules_three_valued(spark):
    df = spark.createDataFrame([(1, "9000000001", "2024-01-01"), (0, "unknown", "2024-13-01"), (None, None, None),
                                (11, "98765 43210", " 2024-01-01")], "q int, p string, d string")
    rules = [greater_than("q", 0), valid_phone("p"), between("q", 1, 10), date_format("d")]
    got = df.select(*[r.failure().alias(f"f{i}") for i, r in enumerate(rules)]).collect()
    assert tuple(got[0]) == (False, False, False, False)
    assert tuple(got[1]) == (True, True, True, True)
    assert tuple(got[2]) == (None, None, None, None)
    assert tuple(got[3]) == (False, True, True, True)


def test_classify_first_reason_and_undecided(spark):
    df = spark.createDataFrame([(1, 0, -1), (2, None, 5), (3, 0, None)], "id int, q int, p int")
    out = {r["id"]: (r["_status"], r["RejectReason"]) for r in
           classify(df, ["id"], [greater_than("q", 0, 1), greater_than("p", 0, 2)]).collect()}
    assert out == {1: ("rejected", "q <= 0"), 2: ("undecided", None), 3: ("rejected", "q <= 0")}


def test_json_numbers_as_written_and_rescue(spark):
    # Made-up rate lines: bare numbers, a missing currency, an extra field, a truncated line.
    df = spark.createDataFrame([('{"base": "USD", "rates": {"EUR": 0.9160}, "x": 1}',), ('{"base": "US',)], "line string")
    got = df.select(parse_json("line", "base string, rates struct<EUR: string, JPY: string>").alias("j"),
                    rescued("line", ["base", "rates"]).alias("r")).collect()
    assert got[0]["j"]["rates"]["EUR"] == "0.9160" and got[0]["j"]["rates"]["JPY"] is None
    assert got[0]["r"] == '{"x":1}'
    assert got[1]["j"]["base"] is None and got[1]["r"] == '{"base": "US'


def test_members_of_json_lines(spark):
    # Made-up lines: numbers at both levels, a text that looks like a number, no number at all, no JSON.
    lines = ['{"a": 0.9160, "b": {"c": 1.25}}', '{"a": "0.50", "b": [-2, "x 3"]}', '{"a": "[n", "b": null}', '{"a": "x"}', '{1: "x"', None]
    df = with_members(spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string"), "line")
    got = [tuple(r)[1:] for r in df.select("i", member_text("a"), member_text("b")).orderBy("i").collect()]
    assert got == [("0.9160", '{"c":1.25}'), ("0.50", '[-2,"x 3"]'), ("[n", None), ("x", None), (None, None), (None, None)]


def test_flatten_structs_arrays_and_collisions(spark):
    df = spark.createDataFrame([({"b": {"c": 1}}, [1, 2], ["x", "y", "z"]), ({"b": {"c": 2}}, [], None)],
                               "a struct<b: struct<c: int>>, u array<int>, v array<string>")
    out = flatten(df)
    assert out.columns == ["a_b_c", "u", "v"]
    assert out.count() == 6 + 1
    clash = spark.createDataFrame([({"b": 1}, 2)], "a struct<b: int>, a_b int")
    with pytest.raises(ValueError):
        flatten(clash)


DIM = "CustomerID int, City string, State string, EffectiveStartDate timestamp, EffectiveEndDate timestamp, IsCurrent boolean"


def test_scd2_apply(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    dim = spark.createDataFrame([(1, "Delhi", "DL", t1, None, True), (2, "Pune", "MH", t1, None, True),
                                 (3, "Goa", "GA", t1, None, True)], DIM)
    upd = spark.createDataFrame([(1, "Pune", "MH"), (2, "Pune", "MH"), (3, None, "GA"), (4, "Agra", "UP")],
                                "CustomerID int, City string, State string")
    at = F.lit("2025-02-01 00:00:00").cast("timestamp")
    rows = scd2.apply_changes(dim, upd, "CustomerID", ["City", "State"], ["City", "State"], at).collect()
    by = {}
    for r in rows:
        by.setdefault(r["CustomerID"], []).append(r)
    assert len(by[1]) == 2 and len(by[2]) == 1 and len(by[3]) == 2 and len(by[4]) == 1
    closed = [r for r in by[1] if not r["IsCurrent"]][0]
    opened = [r for r in by[1] if r["IsCurrent"]][0]
    assert closed["EffectiveEndDate"] == opened["EffectiveStartDate"] == t2
    for versions in by.values():
        assert sum(r["IsCurrent"] for r in versions) == 1
    dup = spark.createDataFrame([(5, "A", "B"), (5, "C", "D")], "CustomerID int, City string, State string")
    with pytest.raises(Exception):
        scd2.apply_changes(dim, dup, "CustomerID", ["City", "State"], ["City", "State"], at).collect()


def test_scd2_replay_contiguous(spark):
    t = [dt.datetime(2025, m, 1) for m in (1, 2, 3, 4)]
    batches = spark.createDataFrame([(1, "A", "X", t[0]), (1, "A", "X", t[1]), (1, "B", "X", t[2]), (1, None, "X", t[3]),
                                     (2, "C", "Y", t[1])], "CustomerID int, City string, State string, at timestamp")
    dim = scd2.replay(batches, "CustomerID", ["City", "State"], ["City", "State"], "at", ["at"])
    v = sorted(dim.filter("CustomerID = 1").collect(), key=lambda r: r["EffectiveStartDate"])
    assert [r["City"] for r in v] == ["A", "B", None]
    assert v[0]["EffectiveEndDate"] == v[1]["EffectiveStartDate"] and v[2]["IsCurrent"]


def test_marks(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2025, 6, 30)), (3, None)],
                                 "id int, ts timestamp")
    assert incremental.since(rows, "ts", None).count() == 3
    assert incremental.since(rows, "ts", dt.datetime(2025, 6, 30)).count() == 0
    marks = spark.createDataFrame([("customers", dt.datetime(2025, 6, 30)), ("orders", None)],
                                  "source_name string, watermark_value timestamp")
    empty = rows.filter("id > 5")
    kept = {r["source_name"]: r["watermark_value"] for r in incremental.advance(marks, "customers", empty, "ts").collect()}
    assert kept == {"customers": dt.datetime(2025, 6, 30), "orders": None}


def test_upsert_later_wins_ties_to_delta(spark):
    schema = "id int, v string, ts timestamp"
    target = spark.createDataFrame([(1, "old", dt.datetime(2025, 1, 1)), (2, "keep", dt.datetime(2025, 1, 1))], schema)
    delta = spark.createDataFrame([(1, "new", dt.datetime(2025, 1, 1)), (3, "add", None)], schema)
    got = {r["id"]: r["v"] for r in incremental.upsert(target, delta, ["id"], "ts").collect()}
    assert got == {1: "new", 2: "keep", 3: "add"}


def test_json_numbers_inside_texts_stay(spark):
    # A made-up line whose note looks like a member with a number.
    line = '{"base": "USD", "note": "ratio: 5, ok", "n": -1.50, "list": [1, 2.0], "q": "a\\"b: 7,"}'
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(parse_json("line", "base string, note string, n string, list array<string>, q string").alias("j")).first()["j"]
    assert (got["base"], got["note"], got["n"], got["list"], got["q"]) == ("USD", "ratio: 5, ok", "-1.50", ["1", "2.0"], 'a"b: 7,')


def test_casts_refuse_other_digits_and_line_ends(spark):
    df = spark.createDataFrame([("١٢", "2025-01-05\n"), ("12.005", "2025-01-05")], "d string, t string")
    got = df.select(strict_cast("d", "decimal(10,2)").alias("d"), is_calendar_date("t").alias("t")).collect()
    assert [(str(r["d"]), r["t"]) for r in got] == [("None", False), ("12.01", True)]


def test_failed_overwrite_keeps_the_old_table_and_sql_reads_it(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.overwrite(spark.range(3), "gold", "numbers")
    with pytest.raises(Exception, match="stop"):
        store.overwrite(spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), "gold", "numbers")
    store.open_to_sql(["gold"])
    assert spark.sql("select sum(id) s from gold.numbers").first()["s"] == 3
    store.overwrite(spark.range(5), "gold", "numbers")
    assert store.count("gold", "numbers") == 5 and store.batch_count("gold", "numbers", 7) == 0
