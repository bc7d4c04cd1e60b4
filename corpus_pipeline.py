"""Cleans a table of documents for language-model training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalis.llm.boilerplate import drop_boilerplate
from vitalis.llm.common import read_documents
from vitalis.llm.contamination import drop_contaminated
from vitalis.llm.language import keep_known_languages
from vitalis.llm.near_copies import keep_one_of_each_group
from vitalis.llm.pieces import encode_stage
from vitalis.session import work_dir

STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("pieces", encode_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each reads what the one before has written."""
    docs, folder = read_documents(spark, sf_dir), work_dir(spark, "corpus", fresh=True)
    for at, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{at}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
