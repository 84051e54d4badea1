"""Jobs over free-typed text lines: a user-written tokenizer, pattern export,
and per-line arrays of word lengths summarised with array functions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.arrays import (array_bounds_map, array_first, array_last, array_length, array_squares,
                                      array_unique, every_second, every_second_above)
from kestrel.functions.text import WHITESPACE_RUN
from kestrel.operators.user_code import flat_map_records
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table_file
from kestrel.sources.text import stopword_set, write_text

# Starts with a lower-case 'a' followed by at least one more character.
STARTS_WITH_A = r"(?s)^a."


def typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "typed_lines")


_WHITE_SPACE_RUN = re.compile(WHITESPACE_RUN)


def whitespace_pieces(text: str) -> list[str]:
    """A user-style tokenizer: pieces between runs of Unicode white space."""
    return [p for p in _WHITE_SPACE_RUN.split(text) if p]


def user_tokenizer_words(lines: DataFrame) -> DataFrame:
    """One row per white-space separated piece, produced by a Python function
    applied over Arrow batches."""
    return flat_map_records(lines, "value", whitespace_pieces, "word")


def user_tokenizer_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_tokenizer_words(typed_lines(spark, folder))


USER_TOKENIZER_WORDS_SQL = """
SELECT word FROM (SELECT unnest(regexp_split_to_array(value, '\\s+')) AS word FROM typed_lines)
WHERE word <> ''
"""


def matching_lines(lines: DataFrame, pattern: str = STARTS_WITH_A) -> DataFrame:
    return lines.filter(F.col("value").rlike(pattern)).select("value")


def export_matching_lines(lines: DataFrame, path: str, pattern: str = STARTS_WITH_A,
                          mode: str = "errorifexists") -> DataFrame:
    """Write the matching lines as a text folder, one line per row, and
    return the rows written."""
    matches = matching_lines(lines, pattern)
    write_text(matches, path, mode)
    return matches


def export_matching_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "matching-lines")
    export_matching_lines(typed_lines(spark, folder), path)
    return spark.read.text(path, lineSep="\n")


EXPORT_MATCHING_LINES_SQL = "SELECT value FROM typed_lines WHERE regexp_matches(value, '(?s)^a.')"


def length_summary(df: DataFrame, lengths: str = "lengths") -> DataFrame:
    """Ends, size, distinct values and bounds of an int array column."""
    a = F.col(lengths)
    return df.select(
        "value", a.alias("lengths"),
        array_first(a).alias("first"), array_last(a).alias("last"),
        array_length(a).alias("size"), array_unique(a).alias("uniq"),
        F.array_min(a).alias("min_len"), F.array_max(a).alias("max_len"),
        array_bounds_map(a).alias("bounds"),
    )


def length_alternates(df: DataFrame, lengths: str = "lengths", offset: int = 0, bound: int = 5) -> DataFrame:
    """Every second element from ``offset``, those above ``bound``, and squares."""
    a = F.col(lengths)
    return df.select(
        "value", a.alias("lengths"),
        every_second(a, offset).alias("every_second"),
        every_second_above(a, bound, offset).alias("every_second_above"),
        array_squares(a).alias("squares"),
    )


def stopword_set_job(spark: SparkSession, folder: str) -> DataFrame:
    return stopword_set(read_table_file(spark, folder, "stopwords"))


STOPWORD_SET_SQL = """
SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS word FROM stopwords
WHERE lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) <> ''
"""
