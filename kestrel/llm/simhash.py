"""Near-duplicates by SimHash.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of all its word shingles.  Documents whose fingerprints differ in few
bits are linked.  Fingerprints within ``radius`` bits agree on at least one of
``radius + 1`` equal blocks, so only those that share a block meet; large tables
are cut into more blocks, of which several must agree.  Those that meet are
compared exactly, tile by tile, with numpy's exclusive-or and bit count; tiles
whose population counts lie further apart than the radius are skipped.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import documents, stored
from kestrel.llm.components import connected_components
from kestrel.session import ship_package

HASH_SEED = 42
BITS = 64
TILE = 512
# Fingerprints that one task compares with each other at a time.
CELL = 4096


def simhash(text: str | None, width: int = 3) -> int:
    """The fingerprint of a whole text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for block in np.split(hashes, range(65536, len(hashes), 65536)):
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(text: Column, width: int) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return fingerprint(text)


def local_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each unsigned fingerprint, the index of its group's first member.

    Two are in one group when a chain of fingerprints within ``radius`` bits
    joins them.  Rows of the comparison are computed in tiles over fingerprints
    in order of their population count.
    """
    weights = np.bitwise_count(prints).astype(np.int16)
    order = np.argsort(weights, kind="stable")
    ranked, weights = prints[order], weights[order]
    first = np.searchsorted(weights, weights - radius, "left")
    last = np.searchsorted(weights, weights + radius, "right")
    near = {}
    for at in range(0, len(ranked), TILE):
        end = min(at + TILE, len(ranked))
        low, high = first[at], last[end - 1]
        close = np.bitwise_count(ranked[at:end, None] ^ ranked[None, low:high]) <= radius
        for row in np.flatnonzero(close.sum(axis=1) > 1):
            near[at + row] = low, close[row]
    group = np.arange(len(ranked))
    seen = np.zeros(len(ranked), dtype=bool)
    for start in near:
        if seen[start]:
            continue
        seen[start], open_ = True, [start]
        while open_:
            low, close = near[open_.pop()]
            fresh = np.flatnonzero(close & ~seen[low:low + len(close)]) + low
            seen[fresh], group[fresh] = True, start
            open_.extend(fresh.tolist())
    result = np.empty_like(order)
    result[order] = order[group]
    return result


def compare_cells(batches, radius: int):
    """Links within each cell of a partition that is sorted by ``cell``.

    Every fingerprint is linked to one member of its group only, so a cell of n
    near copies gives n links, not n squared.
    """
    def links(rows: pd.DataFrame):
        cells, ids = rows["cell"].to_numpy(), rows["doc_id"].to_numpy()
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        edges = np.flatnonzero(np.diff(cells)) + 1
        found = []
        for start, end in zip(np.r_[0, edges], np.r_[edges, len(cells)]):
            if end - start > 1:
                group = local_groups(prints[start:end], radius)
                moved = np.flatnonzero(group != np.arange(len(group)))
                found.append(np.stack([ids[start + moved], ids[start + group[moved]]]))
        pairs = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]})

    waiting = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch["cell"].to_numpy()
        cut = int(np.searchsorted(cells, cells[-1], "left"))  # the last cell may go on in the next batch
        if cut:
            yield links(pd.concat([*waiting, batch[:cut]]))
            waiting = []
        elif waiting and waiting[-1]["cell"].iloc[-1] != cells[0]:
            yield links(pd.concat(waiting))
            waiting = []
        waiting.append(batch[cut:])
    if waiting:
        yield links(pd.concat(waiting))


def blocks_shared(n_prints: int, radius: int) -> int:
    """The fewest blocks that must agree to leave no more than a cell of ``n_prints`` evenly spread fingerprints."""
    shared = 1
    while n_prints > CELL << (BITS * shared // (radius + shared)) and shared < radius + 1:
        shared += 1
    return shared


def block_masks(shared: int, radius: int) -> list[int]:
    """Signed 64-bit masks such that any two fingerprints within ``radius`` bits agree under one of them.

    Of ``radius + shared`` blocks at most ``radius`` differ, so some ``shared`` of them are equal.
    """
    edges = [BITS * k // (radius + shared) for k in range(radius + shared + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = map(sum, combinations(blocks, shared))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the documents of distinct fingerprints.

    ``prints`` has one row per ``fingerprint`` with a ``doc_id``.  The links
    connect exactly what pairs within ``radius`` bits connect.  A block value
    that many fingerprints share is dealt into parts, and every two parts meet
    in a cell of their own.
    """
    keys = [F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("value"))
            for k, mask in enumerate(block_masks(blocks_shared(prints.count(), radius), radius))]
    rows = prints.select("fingerprint", "doc_id", F.explode(F.array(*keys)).alias("key"))
    # Only values with more than half a cell of fingerprints are listed, so the list stays far smaller than them.
    crowded = (rows.groupBy("key").count().where(F.col("count") > CELL)
               .select("key", F.ceil(F.col("count") / (CELL // 2)).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                           lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    cells = (
        rows.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("fingerprint", "doc_id", "key", F.explode(meetings).alias("parts"))
        .select("fingerprint", "doc_id", F.xxhash64("key", "parts").alias("cell"))
    )
    return (
        cells.repartition("cell").sortWithinPartitions("cell")
        .mapInPandas(lambda batches: compare_cells(batches, radius), "a long, b long")
    )


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """Every document's fingerprint and group.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``radius`` differing bits.  Texts without words have fingerprint zero and
    are linked like any other; a text shorter than a shingle is one shingle.
    Equal fingerprints are joined before any comparison, so copies cost
    nothing.  Rows without a ``doc_id`` take the group of their fingerprint,
    and are in no group (NULL) if no other row has it.
    """
    ship_package(docs.sparkSession)
    marked = stored(docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                                simhash_column(docs["text"], width).alias("fingerprint")), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL"),
                    "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(prints, radius))
    named = stored(prints.join(groups, prints["doc_id"] == groups["node"], "left")
                   .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")), "groups")
    return marked.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` stay or go together; rows without one stay.
    """
    dropped = stored(near_duplicates(docs, width, radius).where("doc_id != component_id")
                     .select(F.col("doc_id").alias("dropped_id")), "dropped")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return rows.join(dropped, F.col("document.doc_id") == F.col("dropped_id"), "left_anti").select("document.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All documents grouped by SimHash: three-word shingles, up to three bits apart."""
    return near_duplicates(documents(spark, folder))
