"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monsoon.llm import line_dedup, mixing, near_dedup, packing, toxicity
from monsoon.llm.common import settled, table

STAGES = [
    ("toxicity", toxicity.without_toxic),
    ("line_dedup", line_dedup.cleaned),
    ("near_dedup", near_dedup.one_of_each),
    ("mixing", mixing.mixed),
    ("packing", packing.sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, each to all that the one before kept."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
