"""Removing passages that repeat across documents, by hashing units of text.

Lines, or the sentences of each line, are normalised and hashed, short ones
together with their neighbours.  Digests are grouped over all documents; the
first occurrence stays and every later one is removed.  Offsets refer to the
original text throughout.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import documents, stored
from kestrel.session import ship_package

LINE_BREAK = re.compile(r"\n+")
# Sentence marks count only before white space, so numbers and addresses stay whole.
SENTENCE_BREAK = re.compile(r"(?<=[.!?…。！？])[\"'”’»)\]]*\s+|\n+")
WORD_CHARACTER = re.compile(r"\w")
BREAKS = {"line": LINE_BREAK, "sentence": SENTENCE_BREAK}


def text_units(text: str | None, breaks: re.Pattern, min_words: int) -> list[tuple[int, int, bytes]]:
    """(start, end, digest) of every passage of whole units with at least ``min_words`` words.

    A unit that long is a passage by itself.  A shorter one is hashed with as many
    units after it as it takes, and with as many before it.  So a longer text that
    two documents share is covered to its ends, however short its units are, while
    a short unit alone never counts.  Letter case, spacing and punctuation at the
    end of units do not count.  Sorted by ``start``, then ``end``.
    """
    units, start, text = [], 0, text or ""
    for end, following in [*(m.span() for m in breaks.finditer(text)), (len(text), len(text))]:
        words = text[start:end].casefold().split()
        plain = " ".join(words).rstrip(".!?…,;: ")
        if plain:
            units.append((start, end, len(words), plain))
        elif words and units:  # marks without a word belong to the unit before them
            units[-1] = (units[-1][0], end, *units[-1][2:])
        start = following
    passages = set()
    for i, (_, _, n_words, _) in enumerate(units):
        last, total = i, n_words
        while total < min_words and last + 1 < len(units):
            last += 1
            total += units[last][2]
        if total >= min_words:
            passages.add((i, last))
        first, total = i, n_words
        while total < min_words and first > 0:
            first -= 1
            total += units[first][2]
        if total >= min_words:
            passages.add((first, i))
    return [(units[i][0], units[k][1], xxhash.xxh3_128_digest(
        " ".join([unit[3] for unit in units[i:k + 1]]).encode("utf-8", "replace"))) for i, k in sorted(passages)]


def hashed_units(docs: DataFrame, unit: str, min_words: int) -> DataFrame:
    """One row per passage of ``text_units``: ``doc_id``, ``start``, ``end``, ``digest``."""
    ship_package(docs.sparkSession)
    breaks = BREAKS[unit]

    def units(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [(row, *found) for row, text in enumerate(part.column(1).to_pylist())
                        for found in text_units(text, breaks, min_words)]
                row, start, end, digest = zip(*rows) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int32()),
                     pa.array(end, pa.int32()), pa.array(digest, pa.binary())], ["doc_id", "start", "end", "digest"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(
        units, f"doc_id {id_type}, start int, end int, digest binary")


def repeated_units(docs: DataFrame, unit: str = "sentence", min_words: int = 6) -> DataFrame:
    """Every occurrence of a passage but the first: ``doc_id``, ``start``, ``end``, ``first_doc_id``.

    Occurrences are ranked by ``doc_id``, then by place in the text.  One that
    overlaps the first does not count, or the first would lose its own text.
    Digests that occur once are dropped before anything is joined.
    """
    units = stored(hashed_units(docs, unit, min_words), "units")
    repeated = stored(
        units.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first"), "repeated-units")
    return (
        units.join(repeated, "digest")
        .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.end")))
        .select("doc_id", "start", "end", F.col("first.doc_id").alias("first_doc_id"))
    )


def in_long_runs(text: str, spans: list[tuple[int, int]], min_run: int) -> list[bool]:
    """For sorted, disjoint spans: whether each lies in a run of at least ``min_run`` words with nothing but marks between."""
    kept, first = [], 0
    for k, (_, end) in enumerate(spans):
        if k + 1 == len(spans) or WORD_CHARACTER.search(text, end, spans[k + 1][0]):
            long_enough = len(text[spans[first][0]:end].split()) >= min_run
            kept += [long_enough] * (k + 1 - first)
            first = k + 1
    return kept


def disjoint(spans):
    """Spans (a column, sorted by start and end) without what the span before them covers."""
    cut = F.transform(spans, lambda s, i: F.struct(
        F.greatest(s["start"], F.get(spans, i - 1)["end"]).alias("start"), s["end"].alias("end"),
        s["first_doc_id"].alias("first_doc_id")))
    return F.filter(cut, lambda s: s["start"] < s["end"])


def without_spans(text, spans):
    """The text (a column) without sorted, disjoint spans of ``start`` and ``end``."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    kept = F.transform(starts, lambda start, i: F.substring(
        text, start + 1, F.coalesce(F.get(spans, i)["start"], F.length(text)) - start))
    return F.array_join(kept, "")


def remove_repeats(docs: DataFrame, unit: str = "sentence", min_words: int = 6, min_run: int = 25) -> DataFrame:
    """Every document without the units that an earlier one holds.

    Returns ``doc_id``, ``n_removed`` (characters), ``spans`` (removed runs with
    their original offsets and the document that keeps the text) and ``text``.
    Repeats are found by units of ``min_words`` words, shorter ones with their neighbours.
    They go only where an unbroken run of them has ``min_run`` words, so a sentence
    that occurs elsewhere by chance stays.
    A NULL text stays NULL; rows that repeat a ``doc_id`` count as one document.  An
    empty table gives an empty result.
    """
    @F.pandas_udf("array<boolean>")
    def long_runs(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else in_long_runs(text, list(zip(start, end)), min_run)
                          for text, start, end in zip(texts, starts, ends)], dtype=object)

    spans = (
        stored(repeated_units(docs, unit, min_words).distinct(), "repeats").groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "first_doc_id"))).alias("sorted"))
        .select(F.col("doc_id").alias("owner"), disjoint(F.col("sorted")).alias("spans"))
    )
    text = docs["text"]
    joined = docs.select(docs["doc_id"], text.alias("text")).join(spans, F.col("doc_id") == F.col("owner"), "left")
    # Only texts with repeats go to Python; a document that keeps all of its own has no spans left.
    judged = joined.withColumn("long", long_runs(F.when(F.col("spans").isNotNull(), F.col("text")), "spans.start", "spans.end"))
    kept = F.filter("spans", lambda span, i: F.get("long", i))
    joined = judged.select("doc_id", "text", F.when(F.size(kept) > 0, kept).alias("spans"))
    removed = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    return joined.select(
        "doc_id", F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"),
        F.when(F.col("spans").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("spans"))).alias("text"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without sentences that occur in an earlier document."""
    return remove_repeats(documents(spark, folder))
