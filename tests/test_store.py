"""Replacing stored tables: stops at any moment, single partitions, and clearing what is left."""

import tempfile

import pytest
from pyspark.sql import functions as F

from strata.sources.store import Store

A, B = ("gold", "a"), ("silver", "b")


class Stopped(BaseException):
    pass


class StoppingStore(Store):
    """Its process ends after so many renames."""

    left = 0

    def _rename(self, old, new):
        if not self.left:
            raise Stopped
        self.left -= 1
        super()._rename(old, new)


def numbers(store, table):
    return sorted(r[0] for r in store.read(*table).collect())


@pytest.mark.parametrize("renames", range(7))
def test_tables_are_replaced_together_wherever_a_run_stops(spark, renames):
    root = tempfile.mkdtemp(prefix="strata-store-")
    Store(spark, root).replace({A: spark.range(3), B: spark.range(3)})
    store = StoppingStore(spark, root)
    store.left = renames
    # A table may be replaced by rows that are read from it.
    new = {A: store.read(*A).where("id > 0"), B: spark.range(5, 7)}
    if renames < 6:
        with pytest.raises(Stopped):
            store.replace(new)
    else:
        store.replace(new)
    store = Store(spark, root)
    if renames == 2:  # one table is away: reading it finishes the replacement
        assert numbers(store, A) == [1, 2]
    store.recover()
    # From the first rename on, the note of what is to be done is in place.
    assert (numbers(store, A), numbers(store, B)) == (([1, 2], [5, 6]) if renames else ([0, 1, 2], [0, 1, 2]))
    assert store.recover() == 0


def test_only_named_partitions_are_replaced(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="strata-store-"))
    rows = spark.range(9).withColumn("sales_day", F.col("id") % 3)
    store.replace({A: rows}, {A: ("sales_day", ())})
    files = {d: store._names(f"{store.path(*A)}/sales_day={d}") for d in range(3)}
    new = spark.createDataFrame([(10, 1)], "id long, sales_day long")
    store.replace({A: new}, {A: ("sales_day", [1, 2])})
    assert numbers(store, A) == [0, 3, 6, 10] and store.tables("gold") == ["a"]
    assert store._names(f"{store.path(*A)}/sales_day=0") == files[0]
    assert numbers(store, A) == sorted(r[0] for r in store.read(*A, "sales_day", [0, 1]).collect())


def test_cleaning_takes_own_data_alone(spark):
    root = tempfile.mkdtemp(prefix="strata-store-")
    Store(spark, root).overwrite(spark.range(1), *A)
    store = Store(spark, root)
    store.overwrite(spark.range(2), *A)  # replaces a table of another run
    store.overwrite(spark.range(3), *A)  # replaces its own
    assert store.replaced_files(*A) > 1
    store.clean()
    assert numbers(store, A) == [0, 1, 2]
    assert store.replaced_files(*A) == len([n for left in store.leftovers() for n in store._names(f"{left}/gold/a") if n.endswith(".parquet")]) > 0
    assert numbers(Store(spark, root), A) == [0, 1, 2]


def test_columns_are_described_in_order(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="strata-store-"))
    store.write_batch(spark.createDataFrame([("x",)], "a string"), "bronze", "t", 0)
    store.write_batch(spark.createDataFrame([("y", 1)], "a string, b int"), "bronze", "t", 1)
    store.overwrite(spark.createDataFrame([], "c decimal(10,2)"), "gold", "u")
    assert sorted(map(tuple, store.describe().collect())) == [
        ("bronze", "t", "a", "string", 1), ("bronze", "t", "b", "int", 2), ("gold", "u", "c", "decimal(10,2)", 1)]
    assert sorted(map(tuple, store.read("bronze", "t").collect())) == [("x", None), ("y", 1)]
