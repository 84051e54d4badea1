"""Dropping lines that many documents share.

How many documents have a line is kept in runs: tables of line hashes, bucketed
and sorted by hash, so they merge and join without being moved again.  Documents
come in batches.  A batch leaves out the lines that some run already shows to be
common, by an anti join with every run, and adds its counts as a run of its own.  When
a level has ``FAN_IN`` runs they are merged into one run of the next level, so the
number of runs grows with the logarithm of the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import LOWER, UPPER, bind, documents, read_back, stored
from kestrel.session import fresh_name, scratch_path

MIN_DOCUMENTS = 10
MIN_CHARS = 1
BATCHES = 6
FAN_IN = 3
BLANKS = " \t\n\x0b\x0c\r"
# Two 64-bit hashes of one value, so that different lines never meet in practice.
KEY = ["high", "low"]


def hash_pair(*values: Column | str) -> list[Column]:
    return [F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")]


def line_keys(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Per line, the hashes of the line without blanks around it, A-Z lower-cased; NULL for shorter lines."""
    lines = F.split(F.translate(text, UPPER, LOWER), "\n", -1)
    bare = F.transform(lines, lambda line: F.trim(line, F.lit(BLANKS)))
    return F.transform(bare, lambda line: F.when(F.length(line) >= min_chars, F.struct(*hash_pair(line))))


class LineRuns:
    """In how many documents each line occurs, as levelled sorted runs.

    The tables are made for this object in the session's current database; it
    drops those that it has merged, and ``drop`` drops the rest.
    """

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.min_documents = spark, min_documents
        self.levels: list[list[str]] = [[]]

    def tables(self) -> list[str]:
        return [table for level in self.levels for table in level]

    def add(self, lines: DataFrame) -> None:
        """Count a batch: one row with the hashes per document and distinct line."""
        counts = lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"))
        for table in self.tables():
            common = self.spark.table(table).where(F.col("n_docs") >= self.min_documents)
            counts = counts.join(common, KEY, "left_anti")
        self.levels[0].append(self._written(counts))
        for level, tables in enumerate(self.levels):
            if len(tables) == FAN_IN:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._written(self._merged(tables)))
                self.levels[level] = []
                self._drop(tables)

    def common_lines(self) -> DataFrame:
        """The hashes of all lines with at least ``min_documents`` documents."""
        return self._merged(self.tables()).where(F.col("n_docs") >= self.min_documents).select(*KEY)

    def drop(self) -> None:
        self._drop(self.tables())
        self.levels = [[]]

    def _merged(self, tables: list[str]) -> DataFrame:
        """One run from several, by merge joins of their sorted buckets."""
        def added(one: DataFrame, other: DataFrame) -> DataFrame:
            both = one.join(other.withColumnRenamed("n_docs", "more"), KEY, "full")
            return both.select(*KEY, (F.coalesce("n_docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n_docs"))

        return reduce(added, map(self.spark.table, tables))

    def _written(self, counts: DataFrame) -> str:
        table = fresh_name("line_run")
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        counts.write.bucketBy(buckets, *KEY).sortBy(*KEY).saveAsTable(table)
        return table

    def _drop(self, tables: list[str]) -> None:
        for table in tables:
            self.spark.sql(f"DROP TABLE {table}")


def common_positions(docs: DataFrame, min_documents: int, min_chars: int, batches: int) -> DataFrame:
    """Per document with common lines, their places in ascending order: ``high``, ``low``, ``dropped``."""
    spark = docs.sparkSession
    hashed = docs.select(*hash_pair("doc_id", "text"), line_keys(F.col("text"), min_chars).alias("lines"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch"))
    path = scratch_path(spark, "line-hashes")
    hashed.write.partitionBy("batch").parquet(path)
    hashed = read_back(hashed, path)
    runs = LineRuns(spark, min_documents)
    for batch in range(batches):
        distinct = hashed.where(F.col("batch") == batch).select(F.explode(F.array_distinct("lines")).alias("line"))
        runs.add(distinct.where("line is not null").select("line.*"))
    common = stored(runs.common_lines(), "common-lines")
    runs.drop()
    places = hashed.select(F.struct(*KEY).alias("document"), F.posexplode("lines").alias("place", "line"))
    return stored(
        places.where("line is not null").select("document", "place", "line.*").join(common, KEY, "left_semi")
        .groupBy("document").agg(F.sort_array(F.collect_set("place")).alias("dropped"))
        .select("document.*", "dropped"), "common-places")


def without_lines(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the places in ``dropped``, which ascend."""
    ends = F.concat(dropped, F.array(F.size(lines)))

    def kept(end, i):
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(dropped, i - 1) + 1)
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(ends, kept))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                      batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents have.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``.  Lines are compared
    without blanks around them and with A-Z lower-cased; lines under ``min_chars``
    characters after that stay.  A NULL or empty text is one empty line.  Every row is
    a document, also if it repeats another; an empty table gives an empty result.
    """
    texts = docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))
    places = common_positions(texts, min_documents, min_chars, batches)
    joined = texts.select("*", *hash_pair("doc_id", "text")).join(places, KEY, "left")
    lines = F.split("text", "\n", -1)
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        bind(lines, lambda all_lines: F.array_join(without_lines(all_lines, F.col("dropped")), "\n")))
    return joined.select("doc_id", F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("text"))


def document_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that ten or more of them share, as counts and the digest of what is left."""
    return drop_common_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
