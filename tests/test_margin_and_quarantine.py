"""Product margins and quarantined rows against the fact and the quality counts."""

from pyspark.sql import functions as F

from strata.plans import reports, retail


def test_margins_add_up_to_the_fact(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = retail.product_margin(spark, folder)
    assert all(r["Margin"] == r["Revenue"] - r["Cost"] for r in rows.collect())
    fact = retail.Retail(spark, folder).fact().agg(F.sum("SalesAmount"), F.sum("Quantity")).first()
    assert tuple(rows.agg(F.sum("Revenue"), F.sum("Units")).first()) == tuple(fact)


def test_quarantine_holds_what_the_counts_report(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = retail.quarantine_unresolved(spark, folder).collect()
    counts = {r["source_name"]: r for r in reports.quality_counts(spark, folder).collect()}
    for source in ("orders", "products", "customers"):
        for status in ("missing", "undecided"):
            own = [r for r in rows if (r["source_name"], r["status"]) == (source, status)]
            assert len(own) == counts[source][status] and all(r["RejectReason"].endswith(" is NULL") for r in own)
