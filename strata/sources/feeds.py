"""Readers for delivered feed tables and the control tables.

A *feed table* holds landing rows as a file-ingest job receives them:
every business column as text, plus ``_source_file`` (the delivered file)
and ``_landed_at`` (its arrival, UTC).  Control tables steer the jobs.
All readers are lazy Parquet scans, so filters and projections reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.spec import FEED_TABLES

CONTROL_TABLES = ("source_config", "schema_registry", "quality_rules", "watermark_state")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Landing rows of one source; ``_landed_at`` as a UTC timestamp."""
    df = read_table(spark, data_dir, FEED_TABLES[source])
    return df.withColumn("_landed_at", F.col("_landed_at").cast("timestamp"))


def landed_before(df: DataFrame, instant: str, inclusive: bool = False) -> DataFrame:
    """Rows of files that landed before ``instant`` (or at it, if inclusive)."""
    at = F.lit(instant).cast("timestamp")
    return df.filter(F.col("_landed_at") <= at if inclusive else F.col("_landed_at") < at)


def quality_rule_rows(spark: SparkSession, data_dir: str) -> list:
    """The configured rules (a handful of control rows) for the driver."""
    return read_table(spark, data_dir, "quality_rules").collect()
