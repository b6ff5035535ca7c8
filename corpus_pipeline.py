"""From raw documents to training sequences, one stage after another.

Each stage takes (spark, docs, folder) and returns a table that is written before
the next one reads it. ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmatch.llm.common import read, written
from rankmatch.llm.contamination import clean_documents
from rankmatch.llm.lines import without_repeated_lines
from rankmatch.llm.packing import pack_documents
from rankmatch.llm.quality import good_documents
from rankmatch.llm.simhash import one_per_class


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are probably of low quality or toxic."""
    return good_documents(docs, read(spark, folder, "labels")).select(*docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that repeat earlier ones, and documents of which nothing is left."""
    left = without_repeated_lines(docs)
    return left.where(F.length(F.trim("text")) > 0)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return one_per_class(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return clean_documents(docs, read(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(spark, docs)


STAGES = [("quality", quality), ("repeated lines", repeated_lines), ("near copies", near_copies),
          ("benchmarks", benchmarks), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
