"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  It is written
as Parquet and read back as the next stage's ``docs``, so a lost executor never
costs more than the running stage.  All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import common, exact_dedup, mixing, packing, quality, simhash


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules and failed lines of the others."""
    return quality.clean_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs, as_read=True)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = common.documents(spark, folder)
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
