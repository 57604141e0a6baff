"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables.
All stages but the last return documents with their columns unchanged.  ``run`` writes the result of
each stage as Parquet in the shared work folder and reads it again for the next one, so a lost executor
costs at most one stage.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.near_duplicates import keep_first
from tablewright.llm.packing import VOCABULARY, pack_documents
from tablewright.llm.personal_data import redact
from tablewright.llm.quality_ranking import fit_quality, keep_good, training_rows
from tablewright.llm.source_mix import apply_mix
from tablewright.sources import read_table, work_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return keep_good(docs, fit_quality(training_rows(docs, read_table(spark, sf_dir, "labels"))))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_first(docs)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources by weight; documents taken twice come twice."""
    return apply_mix(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", private_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
