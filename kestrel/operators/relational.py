"""Relational building blocks shared by the jobs.

Joins against lookup lists leave the choice between a broadcast and a shuffle
to Spark, so building a plan starts no job and nothing large is broadcast.

Top-k and "the row at the extreme" use ``row_number`` over a window or
``orderBy().limit()``; Spark plans these as ``WindowGroupLimit`` and
``TakeOrderedAndProject``, so no task ever sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join to a lookup table.  Spark broadcasts it if its size in bytes allows,
    which adaptive execution measures at run time, and shuffles otherwise."""
    return df.join(lookup, on, how)


def exclude_listed(df: DataFrame, lookup: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key is not in ``lookup`` (anti join; repeats kept)."""
    return join_lookup(df, lookup, on, "left_anti")


def keep_listed(df: DataFrame, lookup: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key is in ``lookup`` (semi join; never duplicates rows)."""
    return join_lookup(df, lookup, on, "left_semi")


def mark_listed(df: DataFrame, lookup: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's key is in ``lookup``.
    The lookup is deduplicated first so a repeated entry cannot repeat rows."""
    marks = lookup.select(F.col(key)).distinct().withColumn(flag, F.lit(True))
    joined = join_lookup(df, marks, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.
    ``order`` must be total (end with a unique key) for a stable answer."""
    w = Window.orderBy(*order)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1, 2, ... by a total order, without a single-task window.

    The rows are range-partitioned and sorted once, then checkpointed to the
    session's checkpoint folder, so every later read sees the same partitions
    in the same order.  ``monotonically_increasing_id`` then gives each row its
    partition and its position inside it; the row count of each partition
    (one small row per partition) becomes a running offset that is broadcast
    back.  ``order`` must be total (end with a unique key).
    """
    from kestrel.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    ids = ordered.withColumn("_id", F.monotonically_increasing_id())
    ids = (ids.withColumn("_part", F.shiftright(F.col("_id"), 33))
              .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ids.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_pos") + F.col("_offset") + 1).cast("int"))
            .drop("_id", "_part", "_pos", "_offset"))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """The best ``n`` rows of each group (planned as a window group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    out = ranked.filter(F.col("_rn") <= n)
    if rank_col:
        return out.withColumnRenamed("_rn", rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    return out.drop("_rn")


def extreme_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row by ``order`` (a top-1 with explicit tie-breaks)."""
    return df.orderBy(*order).limit(1)


def null_profile(df: DataFrame, cols: Sequence[str], total: str = "total_rows",
                 prefix: str = "null_") -> DataFrame:
    """One row: total rows and the NULL count of each column, in one pass."""
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{prefix}{c}") for c in cols]
    return df.agg(*aggs)


def counts_by_stage(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count, as (stage, rows)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def share_true(flag: Column | str) -> Column:
    """Fraction of rows whose flag is true (NULL counts as false)."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.avg(F.coalesce(flag, F.lit(False)).cast("int")).cast("double")


def join_on(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
            how: str = "inner", left_alias: str = "l", right_alias: str = "r") -> DataFrame:
    """Join on an equality of two key columns, keeping both keys; the sides
    are aliased so same-named columns stay addressable as ``l.x`` / ``r.x``."""
    a, b = left.alias(left_alias), right.alias(right_alias)
    return a.join(b, F.col(f"{left_alias}.{left_key}") == F.col(f"{right_alias}.{right_key}"), how)
