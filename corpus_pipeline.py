"""From raw documents to training text: drop, deduplicate, decontaminate, mask and encode.

Every stage takes (spark, docs, root), where ``root`` holds the tables the stage looks
things up in, and returns the documents it keeps, whole. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm.decontaminate import drop_contaminated
from carelake.llm.near_duplicates import drop_near_duplicates
from carelake.llm.pieces import add_pieces
from carelake.llm.secrets import mask_secrets
from carelake.llm.toxicity import drop_toxic
from carelake.session import scratch_path

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("pieces", add_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
