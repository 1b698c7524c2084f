"""Clean a folder's documents and pack them for training.

Each stage's result is written to the shared checkpoint folder and read again as
the next one's documents, so that a lost executor never sets a run back by more
than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import stages
from strata.llm.common import written

STAGES = [
    ("languages", stages.keep_languages),
    ("near_copies", stages.drop_near_copies),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
