"""Which 64-bit hashes occur often, found without keeping what was hashed.

Tasks send 32 bits of every hash, packed into one binary value per bucket; the
other bits follow from the bucket.  A bucket shows which of its hashes reach the
support and marks them in its section of a bitmap.  Different values may share
their bits, so the filters let a few values too many through, never one too few:
whoever uses them counts exactly afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored

BUCKET_BYTES = 64 << 20
FEWEST_BUCKET_BITS = 8
# The largest bitmap that is sent to tasks; more marked hashes take several of them.
FILTER_BYTES = 32 << 20
BITS_PER_HASH = 16
PACKED = "bucket int, shard int, hashes binary"
LOW = np.uint64(0xFFFFFFFF)


def bucket_bits(text_bytes: int) -> int:
    """Leading bits of a hash that name its bucket, for an input of that size."""
    return max(FEWEST_BUCKET_BITS, (int(text_bytes) // BUCKET_BYTES).bit_length())


def mixed(values: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over all 64 bits, different ones for different values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def packed_hashes(hashes: np.ndarray, bits: int, support: int, shard: int = 0) -> pa.RecordBatch:
    """One row per bucket with its part of ``hashes``, each at most ``support`` times."""
    keys = np.sort(((hashes >> np.uint64(64 - bits)) << np.uint64(32)) | (hashes & LOW))
    keep = np.ones(len(keys), dtype=bool)
    keep[support:] = keys[support:] != keys[:-support]
    keys = keys[keep]
    bucket = (keys >> np.uint64(32)).astype(np.int32)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(keys)])
    offsets = (np.r_[first, len(keys)] * 4).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [
        None, pa.py_buffer(offsets), pa.py_buffer((keys & LOW).astype("<u4"))])
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[first]), pa.array(np.full(len(first), shard, dtype=np.int32)), packed],
        ["bucket", "shard", "hashes"])


def frequent_hashes(packed: DataFrame, support: int) -> DataFrame:
    """Per bucket, the hashes that at least one shard has ``support`` times: ``bucket``, ``hashes``."""
    def often(parts):
        values = np.sort(np.concatenate(parts))
        return np.unique(values[support - 1:][values[support - 1:] == values[:len(values) - support + 1]])

    def counted(batches):
        bucket = shard = None
        parts, found = [], []

        def row():
            return pa.RecordBatch.from_pydict(
                {"bucket": pa.array([bucket], pa.int32()), "hashes": [np.unique(np.concatenate(found)).tobytes()]})

        for batch in batches:
            for next_bucket, next_shard, hashes in zip(*(column.to_pylist() for column in batch.columns)):
                if parts and (next_bucket, next_shard) != (bucket, shard):
                    found.append(often(parts))
                    parts = []
                    if next_bucket != bucket:
                        yield row()
                        found = []
                bucket, shard = next_bucket, next_shard
                parts.append(np.frombuffer(hashes, dtype="<u4"))
        if parts:
            found.append(often(parts))
            yield row()

    return stored(packed.repartition("bucket").sortWithinPartitions("bucket", "shard")
                  .mapInArrow(counted, "bucket int, hashes binary"), "frequent-hashes")


class HashFilter(NamedTuple):
    """Marks of the buckets from ``first`` on, with ``2 ** section_bits`` places each."""

    bits: int
    first: int
    section_bits: int
    marks: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be frequent; False for buckets of other filters."""
        bucket = (hashes >> np.uint64(64 - self.bits)).astype(np.int64) - self.first
        within = ((hashes & LOW) >> np.uint64(32 - self.section_bits)).astype(np.int64)
        place = (bucket << self.section_bits) + within
        known = (bucket >= 0) & (place < len(self.marks) * 8)
        place[~known] = 0
        return known & ((self.marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(bool)


def hash_filters(frequent: DataFrame, bits: int) -> Iterator[HashFilter]:
    """Filters that together cover all buckets, none over ``FILTER_BYTES``.

    The driver sees one bitmap at a time, never the hashes.
    """
    total = frequent.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    wanted = max(1, total // 4) * BITS_PER_HASH >> bits
    section_bits = min(32, max(3, int(wanted).bit_length()))
    at_once = max(1, min(1 << bits, (FILTER_BYTES * 8) >> section_bits))

    @F.udf("binary")
    def section(hashes):
        marks = np.zeros(1 << section_bits, dtype=np.uint8)
        marks[np.frombuffer(hashes, dtype="<u4") >> np.uint32(32 - section_bits)] = 1
        return np.packbits(marks, bitorder="little").tobytes()

    size = (1 << section_bits) // 8
    for first in range(0, 1 << bits, at_once):
        marks = np.zeros(size * at_once, dtype=np.uint8)
        part = frequent.where(F.col("bucket").between(first, first + at_once - 1))
        for bucket, found in part.select("bucket", section("hashes")).collect():
            marks[(bucket - first) * size:(bucket - first + 1) * size] = np.frombuffer(found, dtype=np.uint8)
        yield HashFilter(bits, first, section_bits, marks)
