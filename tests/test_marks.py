"""The replay of high-water marks against a file-by-file recomputation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.incremental import replay_marks
from strata.spec import OrderKey


@pytest.mark.parametrize("undated", [0.1, 0.8, 1.0])
def test_replay_equals_file_by_file(spark, undated):
    rng = random.Random(7)
    start = dt.datetime(2025, 1, 1)
    # Made-up rows: few keys, so that most are replaced; Phone is unique and breaks ties.
    rows = [(rng.randrange(12), None if rng.random() < (undated if file < 4 else undated / 2) else
             start + dt.timedelta(days=rng.randrange(40)), 100 * file + i, rng.choice(["Pune", "Delhi", None]),
             f"c{file}.csv", start + dt.timedelta(days=file)) for file in range(8) for i in range(6)]
    df = spark.createDataFrame(
        rows, "CustomerID int, LastUpdated timestamp, Phone int, City string, _source_file string, _landed_at timestamp")
    status = F.when(F.col("City").isNotNull(), "valid").otherwise("missing")
    found = replay_marks(df, "CustomerID", [OrderKey("LastUpdated", descending=True), OrderKey("Phone")],
                         {"LastUpdated": "timestamp", "Phone": "int"}, lambda d: d.withColumn("_status", status), "LastUpdated")

    want, mark = [], None
    for step in range(8):
        latest = {}
        for r in sorted((r for r in rows if r[4] <= f"c{step}.csv"),
                        key=lambda r: (r[1] is None, -(r[1] or start).timestamp(), r[2])):
            latest.setdefault(r[0], r)
        taken = [r for r in latest.values() if r[3] and (mark is None or (r[1] is not None and r[1] > mark))]
        mark = max([r[1] for r in taken if r[1]] + ([mark] if mark else []), default=None)
        want.append((f"c{step}.csv", step + 1, len(taken), mark))
    assert sorted(map(tuple, found.collect())) == want
