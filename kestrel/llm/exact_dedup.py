"""Exact deduplication with keyed streaming state.

Documents arrive as a stream of digests.  The state, kept on disk in RocksDB
and never expired, holds for every digest the identifier of the document that
stays, the file and row where its text lies and the number of copies seen so
far, so later deliveries can be added to the same state.  Equal digests only
propose a group: the full texts of its members are read again and compared
before it counts.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import LOWER, UPPER, documents, read_back, stored, stored_at
from kestrel.session import scratch_path

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Files grow as needed: there is one small store per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Spark's runtime filter: rows of one side that a join can't match are dropped before they are shuffled.
EARLY_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1024g",
    # Spark leaves the filter out where it expects a broadcast, even if the join then isn't one.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
FILTER_BITS = 2 ** 26  # 8 MB at most, however large the table is


def folded(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session with ``settings`` of its own, so that other queries keep theirs."""
    session, partitions = spark.newSession(), "spark.sql.shuffle.partitions"
    for key, value in {**settings, partitions: spark.conf.get(partitions)}.items():
        session.conf.set(key, value)
    return session


def update_groups(spark: SparkSession, arrivals: str, schema, state: str) -> DataFrame:
    """Add the rows stored in ``arrivals`` to the groups kept in ``state``.

    Rows have ``digest``, ``doc_id`` and ``locator``.  A later call with the same
    two folders takes only files that came since.  Returns one row per digest
    seen so far: ``keep`` (the largest ``doc_id`` with its locator) and
    ``group_size``.
    """
    session = session_with(spark, STATE_STORE)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/groups/batch={batch_id}")

    groups = (
        session.readStream.schema(schema).parquet(arrivals)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )
    (groups.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
     .option("checkpointLocation", f"{state}/state").start().awaitTermination())
    # Both values only grow, so the last state of a digest is its greatest.
    return spark.read.schema(groups.schema).parquet(f"{state}/groups").groupBy("digest").agg(
        F.max("keep").alias("keep"), F.max("group_size").alias("group_size"))


def located(docs: DataFrame) -> DataFrame:
    """Add ``locator``, the file and row of every row, to a table as read from Parquet files."""
    place = docs.metadataColumn("_metadata")
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                       F.struct(place["file_path"].alias("file"), place["row_index"].alias("row")).alias("locator"))


def texts_at(rows: DataFrame) -> DataFrame:
    """``rows`` with ``content``, the folded text that their ``locator`` names, read again from its file."""
    files = [unquote(file) for file, in rows.select("locator.file").distinct().collect()]
    if not files:
        return rows.withColumn("content", F.lit(""))
    # Folder names say nothing here, so files of several deliveries can be read together.
    texts = rows.sparkSession.read.schema("text string").option("recursiveFileLookup", True).parquet(*files)
    found = located(texts).select(folded(F.col("document.text")).alias("content"), F.col("locator").alias("place"))
    # The rows grow with the table, so they are never broadcast.
    return found.join(rows.hint("merge"), F.col("place") == F.col("locator")).drop("place")


def differing_digests(arrivals: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests whose documents are not all equal byte for byte, whichever delivery they came with.

    All members are equal exactly when the smallest is the largest, so each task
    sends two texts per digest, however many copies it holds.  Texts without a copy
    are left out where they are read.
    """
    repeated = groups.where("group_size > 1").select("digest", "group_size")
    members = arrivals.join(repeated, "digest").select("digest", "locator", "group_size")
    path = stored_at(members, "hits")
    items = max(1, read_back(members, path).count())
    session = session_with(arrivals.sparkSession, {
        **EARLY_FILTER, "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(items),
        "spark.sql.optimizer.runtime.bloomFilter.numBits": str(min(10 * items + 64, FILTER_BITS))})
    # Spark builds the filter only from a side that has a condition, so this one is stated again.
    members = session.read.schema(members.schema).parquet(path).where("group_size > 1")
    return (
        texts_at(members).groupBy("digest").agg(F.min("content").alias("least"), F.max("content").alias("greatest"))
        .where("least < greatest").select("digest")
    )


def decided_copies(docs: DataFrame, digest=sha256_hex, state: str | None = None) -> DataFrame:
    """``group_copies`` for a table as read from Parquet files, with each row's ``locator``.

    ``state`` is a folder that keeps the groups for later deliveries.  Give every
    delivery once and leave its files where they are: the state holds the place of
    a text, not the text.  The result covers all deliveries so far.
    """
    spark = docs.sparkSession
    state = state or scratch_path(spark, "dedup-state")
    rows = located(docs).select(F.col("document.doc_id").alias("doc_id"),
                                digest(folded(F.col("document.text"))).alias("digest"), "locator")
    rows.write.mode("append").parquet(f"{state}/arrivals")
    arrivals = read_back(rows, f"{state}/arrivals")
    groups, key = stored(update_groups(spark, f"{state}/arrivals", rows.schema, state), "groups"), "digest"
    if not differing_digests(arrivals, groups).isEmpty():  # a digest collides: the whole text is the key
        arrivals, key = stored(texts_at(arrivals), "contents"), "content"
        groups = stored(arrivals.groupBy("content").agg(F.max(F.struct("doc_id", "locator")).alias("keep"),
                                                        F.count(F.lit(1)).alias("group_size")), "groups")
    return arrivals.join(groups, key).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("keep.locator") == F.col("locator")).alias("kept"), "digest", "locator")


def group_copies(docs: DataFrame, digest=sha256_hex) -> DataFrame:
    """Group equal documents; of each group the row with the largest ``doc_id`` stays.

    Texts are equal when identical after lower-casing A-Z.  Returns one row per
    document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.  NULL
    texts count as empty, and all empty texts form one group.  Where a row is
    repeated with its ``doc_id``, exactly one of the repeats is kept; a NULL
    ``doc_id`` sorts before all others.  An empty table gives an empty result.
    The texts are written first, so that ``docs`` may come from anywhere;
    ``decided_copies`` does without for a table as read from its files.
    """
    return decided_copies(stored(docs.select(docs["doc_id"], docs["text"]), "texts"), digest).drop("locator")


def drop_copies(docs: DataFrame, as_read: bool = False) -> DataFrame:
    """``docs`` without the copies that ``group_copies`` drops, columns unchanged.

    With ``as_read``, ``docs`` must be a table as read from Parquet files; any
    other is written first.
    """
    table = docs if as_read else stored(docs, "documents")
    dropped = stored(decided_copies(table).where("NOT kept").select("locator"), "dropped")
    return located(table).join(dropped.hint("merge"), "locator", "left_anti").select("document.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return decided_copies(documents(spark, folder)).drop("locator").withColumnRenamed("digest", "text_sha256")
