"""Line-oriented sources: text files, stop-word lists and delimited lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import clean_word


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or of every file in a folder: ``value string``."""
    return spark.read.text(path)


def stopword_set(words: DataFrame, column: str = "word") -> DataFrame:
    """A clean stop-word set: lower-cased, surrounding white space removed,
    empty entries dropped, one row per distinct word."""
    cleaned = words.select(clean_word(F.col(column)).alias("word"))
    return cleaned.filter(F.col("word") != "").distinct()


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """A one-word-per-line text file as a clean stop-word set."""
    return stopword_set(read_lines(spark, path).withColumnRenamed("value", "word"))


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per record.  A single string column is written as is; several
    columns become one JSON object per line.  An existing ``path`` is an error
    unless ``mode`` says otherwise."""
    if len(df.columns) == 1 and dict(df.dtypes)[df.columns[0]] == "string":
        out = df.select(F.col(df.columns[0]).alias("value"))
    else:
        out = df.select(F.to_json(F.struct(*df.columns)).alias("value"))
    out.write.mode(mode).text(path)
