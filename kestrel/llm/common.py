"""Steps that several corpus operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.sources.tables import read_table_file

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "documents")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a higher-order function Spark would otherwise evaluate an outer
    expression again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words as long; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    values that depend on task order stay the same for every later reader.
    """
    return read_back(df, stored_at(df, label))


def stored_at(df: DataFrame, label: str) -> str:
    """Write ``df`` to a new folder below the shared checkpoint folder; returns its path."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return path


def read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_total_before(rows: DataFrame, group: str, key: str, value: str, out: str,
                      ties: tuple[str, ...] = (), rows_per_range: int = 2000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    Rows are ordered by ``key``, a long that is spread evenly over its whole
    range (a hash), then by ``ties``.  Each group is cut into equal ranges of
    the key, small enough for one task however large the group is; the sums of
    the ranges give every range its start.  ``group``, ``key`` and ``value``
    must not be NULL, and ``rows`` should be cheap to read twice.
    """
    ranges = max(1, math.ceil(rows.count() / rows_per_range))
    place = F.least(F.floor((F.col(key).cast("double") / 2.0 ** 64 + 0.5) * ranges), F.lit(ranges - 1))
    ranged = rows.withColumn("key_range", place)
    earlier_ranges = Window.partitionBy(group).orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(group, "key_range").agg(F.sum(value).alias("range_total"))
        .select(group, "key_range",
                F.coalesce(F.sum("range_total").over(earlier_ranges), F.lit(0)).alias("range_start"))
    )
    earlier_rows = (Window.partitionBy(group, "key_range").orderBy(key, *ties)
                    .rowsBetween(Window.unboundedPreceding, -1))
    within = ranged.withColumn("in_range", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
    return (
        within.join(starts, [group, "key_range"])
        .withColumn(out, (F.col("range_start") + F.col("in_range")).cast("long"))
        .drop("key_range", "range_start", "in_range")
    )
