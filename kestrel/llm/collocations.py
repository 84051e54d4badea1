"""Phrases whose words belong together, mined in shards.

A phrase that reaches the support over all documents reaches its share of the
support in at least one shard.  So every shard is mined completely at that lower
support, the union of what the shards find are the candidates, and a second pass
over all texts counts these exactly.  Shards are mined on hashes of 32 bits;
strings are only built for candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import documents, stored
from kestrel.llm.hash_filter import PACKED, bucket_bits, frequent_hashes, hash_filters, mixed, packed_hashes
from kestrel.session import ship_package

LONGEST = 3
SUPPORT = 10
SHARDS = 3
PER_LANGUAGE = 2000
# A phrase goes if a longer one accounts for this share of its occurrences, in percent.
ABSORBED = 50

BYTES_AT_ONCE = 2 << 20
HASHES_AT_ONCE = 6 << 20
SPACE, BREAK = b" \t", b".,;:!?\n\x0b\x0c\r"
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
KIND = np.zeros(256, dtype=np.uint8)
KIND[list(SPACE)], KIND[list(BREAK)] = 1, 2
# Two unrelated hashes: odd multipliers for the place of a byte in its word and of a word in its phrase.
PLACE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
BYTE_VALUES = tuple(mixed(np.arange(1, 257, dtype=np.uint64) * place) for place in PLACE)


class Words:
    """The words of several texts, found and hashed as arrays."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(text) + 1 for text in texts])
        self.data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)]
        kind = KIND[self.data]
        inside = np.r_[False, kind == 0, False]
        self.start = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        self.end = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.start]
        self.per_text = np.diff(np.searchsorted(self.start, np.r_[0, np.cumsum(sizes)]))
        self.within = np.flatnonzero(inside[1:-1])

    def hashes(self, which: int) -> np.ndarray:
        """One hash per word; ``which`` selects one of two unrelated functions."""
        length = self.end - self.start
        if not len(length):
            return np.empty(0, dtype=np.uint64)
        begins = np.cumsum(length) - length
        powers = np.full(int(length.max()), PLACE[which])
        powers[0] = 1
        place = np.arange(len(self.within)) - np.repeat(begins, length)
        values = BYTE_VALUES[which][self.data[self.within]] * np.multiply.accumulate(powers)[place]
        return mixed(np.add.reduceat(values, begins))

    def phrases(self, which: int, seeds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(first word, hash) of all phrases of 1, 2, ... ``LONGEST`` words within a piece.

        ``seeds`` has a number per text, so equal phrases differ where these do.
        """
        word = self.hashes(which)
        total, first, found = word + np.repeat(seeds, self.per_text), np.arange(len(word)), []
        for size in range(1, LONGEST + 1):
            if size > 1:
                whole = first + size - 1 < len(word)
                first, total = first[whole], total[whole]
                whole = self.piece[first] == self.piece[first + size - 1]
                first = first[whole]
                total = total[whole] * PLACE[which] + word[first + size - 1]
            found.append((first, mixed(total)))
        return found


def _in_portions(batches, columns: int):
    """Rows in lists of about ``BYTES_AT_ONCE`` of text; the text comes last."""
    for batch in batches:
        rows, size = [], 0
        for row in zip(*(batch.column(k).to_pylist() for k in range(columns))):
            rows.append(row)
            size += len(row[-1])
            if size > BYTES_AT_ONCE:
                yield [list(column) for column in zip(*rows)]
                rows, size = [], 0
        if rows:
            yield [list(column) for column in zip(*rows)]


def language_seeds(languages: list[str]) -> np.ndarray:
    """A number per text that differs between languages."""
    seeds = {name: xxhash.xxh64_intdigest(name.encode()) for name in set(languages)}
    return np.array([seeds[name] for name in languages], dtype=np.uint64)


def mine_shards(texts: DataFrame, support: int, shards: int, bits: int) -> DataFrame:
    """Hashes of the phrases that some shard has at least ``support / shards`` times."""
    local = math.ceil(support / shards)

    def mined(batches):
        waiting, count = [[] for _ in range(shards)], [0] * shards
        for shard, language, text in _in_portions(batches, 3):
            shard, seeds = np.array(shard), language_seeds(language)
            for own in np.unique(shard):
                rows = np.flatnonzero(shard == own)
                for _, hashes in Words([text[k] for k in rows]).phrases(0, seeds[rows]):
                    waiting[own].append(hashes)
                    count[own] += len(hashes)
                if count[own] > HASHES_AT_ONCE:
                    yield packed_hashes(np.concatenate(waiting[own]), bits, local, int(own))
                    waiting[own], count[own] = [], 0
        for own in range(shards):
            if waiting[own]:
                yield packed_hashes(np.concatenate(waiting[own]), bits, local, own)

    return frequent_hashes(texts.select("shard", "lang", "text").mapInArrow(mined, PACKED), local)


def count_phrases(texts: DataFrame, support: int = SUPPORT, shards: int = SHARDS) -> DataFrame:
    """Every phrase of 1 to ``LONGEST`` words with at least ``support`` occurrences in its language.

    ``texts`` has ``shard``, ``lang`` and the text as bytes.  Returns ``lang``,
    ``phrase``, ``words``, ``a``; a row with an empty phrase has the number of all
    words of the language.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = bucket_bits(size)
    counts = None
    for place, marked in enumerate(hash_filters(mine_shards(texts, support, shards, bits), bits)):
        candidates = texts.sparkSession.sparkContext.broadcast(marked)

        def counted(batches, candidates=candidates, with_totals=place == 0):
            for language, text in _in_portions(batches, 2):
                words, seeds = Words(text), language_seeds(language)
                low, names = words.data.tobytes(), np.array(language, dtype=object)
                owner = np.repeat(np.arange(len(text)), words.per_text)
                found = [(names, np.zeros(len(text), dtype=np.int32), [b""] * len(text), words.per_text)] if with_totals else []
                for number, ((first, hashes), (_, check)) in enumerate(zip(words.phrases(0, seeds), words.phrases(1, seeds)), 1):
                    kept = np.flatnonzero(candidates.value.holds(hashes))
                    kept = kept[np.argsort(hashes[kept], kind="stable")]
                    hashes, check = hashes[kept], check[kept]
                    # Two phrases with one hash only give more rows: the sum over rows is by phrase.
                    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (check[1:] != check[:-1])][:len(kept)])
                    word = first[kept[new]]
                    spans = zip(words.start[word].tolist(), words.end[word + number - 1].tolist())
                    phrases = [low[begin:end] for begin, end in spans]
                    if number > 1:
                        phrases = [b" ".join(phrase.split()) for phrase in phrases]
                    found.append((names[owner[word]], np.full(len(new), number, dtype=np.int32), phrases,
                                  np.diff(np.r_[new, len(kept)])))
                columns = [np.concatenate([part[k] for part in found]) for k in (0, 1, 3)]
                phrases = pa.array([phrase for part in found for phrase in part[2]], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.string()), phrases, pa.array(columns[1]), pa.array(columns[2], pa.int64())],
                    ["lang", "phrase", "words", "a"])

        part = stored(
            texts.select("lang", "text").mapInArrow(counted, "lang string, phrase string, words int, a long")
            .groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a"))
            .where((F.col("a") >= support) | (F.col("words") == 0)), "phrases")
        counts = part if counts is None else counts.unionByName(part)
        candidates.destroy()
    return counts


def scored_cuts(counts: DataFrame) -> DataFrame:
    """Every way to cut a phrase in two, with the occurrences ``l`` and ``r`` of its parts and the score."""
    cuts = counts.where("words > 1").select(
        "lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "right", F.expr("substring_index(phrase, ' ', k - words)"))
    parts = counts.where(f"words between 1 and {LONGEST - 1}")
    whole = "decimal(38,0)"
    return (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr(f"cast(1000000 as {whole}) * cast(a as {whole}) * cast(a as {whole})"
                                    f" div (cast(l as {whole}) * cast(r as {whole}))"))
    )


def mine_collocations(docs: DataFrame, support: int = SUPPORT, per_language: int = PER_LANGUAGE,
                      shards: int = SHARDS) -> DataFrame:
    """The ``per_language`` phrases of two or three words that belong together most, for every language.

    Texts are lower-cased (A-Z only) and cut at ``.,;:!?`` and line breaks; phrases
    lie between cuts.  A phrase's score compares its occurrences ``a`` with those of
    its parts, ``l`` and ``r``, where it comes apart most easily; ``n`` is the number of
    all words of the language.  A phrase is left out if a longer one with at least
    ``support`` occurrences contains it half of the time.  NULL texts are empty, a NULL language
    is ``und``, repeated rows count each time; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.pmod(F.xxhash64(docs["doc_id"]), F.lit(shards)).cast("int").alias("shard"),
        F.coalesce(docs["lang"], F.lit("und")).alias("lang"),
        F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    counts = count_phrases(texts, support, shards)
    cuts = stored(scored_cuts(counts), "phrase-cuts")
    inside = cuts.where("words = 3").select("lang", F.expr(
        f"case when k = 1 and 100 * a >= {ABSORBED} * r then right when k = 2 and 100 * a >= {ABSORBED} * l then left end")
        .alias("phrase")).where("phrase is not null").distinct()
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.join(inside, ["lang", "phrase"], "left_anti")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
        .join(counts.where("words = 0").select("lang", F.col("a").alias("n")), "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return mine_collocations(documents(spark, folder))
