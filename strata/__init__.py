"""strata: a configuration-driven medallion pipeline on stock Apache Spark.

Raw CSV, JSON and Parquet landing files are ingested incrementally into
bronze tables, refined into typed and quality-gated silver tables, and
modelled into gold facts, dimensions (including SCD type 2) and sales
summaries.  Every step is a DataFrame transformation or a Structured
Streaming query, so Catalyst plans and Spark executes all data work.

Subpackages
-----------
functions   column expressions: strict casts, quality rules, JSON helpers
operators   DataFrame -> DataFrame building blocks (dedupe, gate, flatten,
            SCD2, watermarks, summaries, assertions)
sources     raw feeds, landing-file ingest and the layered table store
streaming   Structured Streaming versions of the order and customer flows
plans       composed jobs and the named queries over a data folder
"""

__version__ = "0.1.0"
