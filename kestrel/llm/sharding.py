"""Stable assignment of rows to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, so there is
no ring or lookup table to keep.  When a shard is appended, the only rows that
move are those that go into it, about one in ``shards + 1``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import documents, stored, with_total_before
from kestrel.session import ship_package

# Multiplier of the 64-bit linear congruential generator of the published algorithm.
JUMP_MULTIPLIER = np.uint64(2862933555777941757)


def jump_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket, 0 to ``buckets`` - 1, of every unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    bucket = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * JUMP_MULTIPLIER + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = ((bucket[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        inside = target < buckets
        moving = moving[inside]
        bucket[moving] = target[inside]
    return bucket


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a key of any type, from its 64-bit hash; NULL keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def assign(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_buckets(hashes.to_numpy().view(np.uint64), shards).astype(np.int32))

    return assign(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Every document's shard and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law``, ``shard``, ``slot`` (0, 1, 2, ... within the shard)
    and ``grown_shard``, the shard once one more is appended.  A NULL text
    counts as empty; repeated rows go to the same shard, each with a slot of
    its own; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(docs["text"], F.lit(""))
    placed = stored(
        docs.select(
            docs["doc_id"],
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.lit("key").alias("law"),
            jump_shard(docs["doc_id"], shards).alias("shard"),
            jump_shard(docs["doc_id"], shards + 1).alias("grown_shard"),
            F.xxhash64(docs["doc_id"]).alias("key_hash"),
            F.lit(1).alias("one"),
        ),
        "shards",
    )
    slots = with_total_before(placed, "shard", "key_hash", "one", "slot", ties=("doc_id", "text_crc32", "size"))
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, shards: int, path: str, files_per_shard: int = 16) -> None:
    """Write whole documents as one folder of Parquet files per shard.

    A shard is dealt over ``files_per_shard`` tasks; raise it with the input.
    """
    ship_package(docs.sparkSession)
    part = F.pmod(F.xxhash64(docs["text"], docs["doc_id"]), F.lit(files_per_shard))
    placed = docs.withColumn("shard", jump_shard(docs["doc_id"], shards))
    placed.repartition(shards * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards by their id."""
    return shard_documents(documents(spark, folder), 16)
