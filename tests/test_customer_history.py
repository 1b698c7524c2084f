"""The stored customer dimension, applied file by file."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.plans import customers, dimension
from strata.plans.retail import Retail
from strata.sources.store import Store
from tests.fixtures import CUSTOMERS, write_folder
from tests.test_store import Stopped, StoppingStore


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_a_stopped_replay_goes_on_with_the_next_file(spark, data_root):
    r, root = Retail(spark, f"{data_root}/sf0.001"), tempfile.mkdtemp(prefix="strata-history-")

    def run(store):
        return dimension.apply_files(store, r.raw("customers"), lambda rows: r.valid("customers", rows))

    store = StoppingStore(spark, root)
    store.left = 25  # stops while it puts the third or a later file in place
    with pytest.raises(Stopped):
        run(store)
    store = Store(spark, root)
    store.recover()
    applied = len(dimension.applied_files(store))
    total = r.raw("customers").select("_source_file").distinct().count()
    assert 2 <= applied < total
    closed = {n: store._names(f"{store.path(*dimension.HISTORY)}/{n}")
              for n in store._names(store.path(*dimension.HISTORY)) if n.startswith("closed_by=") and n != "closed_by=0"}
    assert closed and run(store) == total - applied and run(store) == 0
    assert rows(store.read(*dimension.HISTORY)) == rows(customers.replayed_dimension(r))
    # Closed versions are not written again.
    assert all(store._names(f"{store.path(*dimension.HISTORY)}/{n}") == files for n, files in closed.items())


def customer(key, city, file, day):
    at = dt.datetime(2025, 1, day)
    return str(key), "A", "B", "a@example.com", "9000000001", city, "S", str(at), file, at  # made up for the test


def test_a_file_that_turns_up_late_takes_effect_with_the_last_one(spark):
    first = [customer(1, "Pune", "a.csv", 1), customer(1, "Delhi", "c.csv", 5), customer(None, "Pune", "c.csv", 5)]
    late = [customer(1, "Agra", "b.csv", 3), customer(2, "Agra", "b.csv", 3)]
    store = Store(spark, tempfile.mkdtemp(prefix="strata-history-"))
    for landed, n in ((first, 2), (first + late, 1)):
        r = Retail(spark, write_folder(spark, {"raw_customers": (CUSTOMERS, landed)}))
        assert dimension.apply_files(store, r.raw("customers"), lambda rows: r.valid("customers", rows)) == n
    found = store.read(*dimension.HISTORY).select("CustomerID", "City", F.dayofmonth("EffectiveStartDate"), F.dayofmonth("EffectiveEndDate"), "IsCurrent")
    assert rows(found) == Counter([(1, "Pune", 1, 5, False), (1, "Delhi", 5, 5, False), (1, "Agra", 5, None, True),
                                   (2, "Agra", 5, None, True), (None, "Pune", 5, None, True)])
