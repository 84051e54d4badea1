"""Line-first quality rules.

Each line of a document is judged on its own: lines that are not sentences,
lines of navigation and boilerplate are removed.  A document that loses too
much of its text that way, is too short or repeats itself is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import WORD, bind, documents

HAS_WORD = r"[^\x20\x09-\x0D]"
CLOSING = r"[\"'”’»)\]]"
# A sentence mark, with closing quotes or brackets behind it, ends the line.
SENTENCE_END = rf"[.!?…:;。！？]{CLOSING}*+\s*+$"
# Four words or more up to a sentence mark; fewer may be an abbreviation.  Some scripts have no blanks.
MARKED = rf"[.!?…]{CLOSING}{{0,3}}"
SENTENCE = rf"(?<!\S)(?:\S++(?<!{MARKED})\s++){{3}}\S++(?<={MARKED})\s|[^\s。！？]{{4}}[。！？]"
# Menus, breadcrumbs and table rows: at least three separators, each between blanks.
SEPARATORS = "|›»·•"
SEPARATOR = rf"(?<!\S)[{SEPARATORS}](?!\S)"
QUOTATION = "«[^«»]*+»"
ITEM_CHARS = 40  # items of a menu are no longer on average
# Phrases, in lower case, of licence notices, site footers and banners.
BOILERPLATE = (
    "licensed under", "released under the", "all rights reserved", "copyright ", "terms of use", "privacy policy",
    "use of cookies", "lorem ipsum",
)
# Marks that noise glues to words.
SYMBOLS = r"[#*$%&|<>]"
MOST_MARKS = 0.1  # of a line's characters


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds more than once.

    Windows are compared by 64-bit hash.  Few repeated hashes are looked up one
    by one; many are found by sorting the windows, so that the cost stays that
    of a sort for a long text that repeats itself throughout.
    """
    def window_hashes(w):
        starts = F.sequence(F.lit(0), F.size(w) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    def repeated(sorted_hashes):
        return F.array_distinct(F.filter(sorted_hashes, lambda h, i: h == F.get(sorted_hashes, i + 1)))

    def looked_up(hashes, again):
        starts = F.transform(hashes, lambda h, i: F.when(F.array_contains(again, h), i))
        return F.filter(starts, lambda i: i.isNotNull())

    def sorted_out(hashes):
        def with_equal_neighbour(windows):
            equal = F.filter(windows, lambda x, i: (x["hash"] == F.get(windows, i - 1)["hash"])
                             | (x["hash"] == F.get(windows, i + 1)["hash"]))
            return F.sort_array(F.transform(equal, lambda x: x["at"]))

        with_places = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return bind(F.sort_array(with_places), with_equal_neighbour)

    def covered(starts):
        new_words = F.transform(starts, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - p, F.lit(width))))
        return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)

    def count(hashes):
        return bind(bind(F.sort_array(hashes), repeated), lambda again: F.when(F.size(again) == 0, F.lit(0)).otherwise(
            bind(F.when(F.size(again) <= 32, looked_up(hashes, again)).otherwise(sorted_out(hashes)), covered)))

    return F.when(F.size(words) > width, bind(window_hashes(words), count)).otherwise(F.lit(0))


def is_boilerplate(text: Column) -> Column:
    """True if the text holds any of the boilerplate phrases, in any letter case."""
    return bind(F.lower(text), lambda lower: reduce(or_, (lower.contains(phrase) for phrase in BOILERPLATE)))


def is_navigation(line: Column) -> Column:
    """True if the line is a row of short items; marks that close a quotation separate nothing."""
    separators = F.regexp_count(F.regexp_replace(line, QUOTATION, ""), F.lit(SEPARATOR))
    return bind(separators, lambda n: (n >= 3) & (F.length(line) <= ITEM_CHARS * (n + 1)))


def has_sentence(line: Column) -> Column:
    """True if the last visible characters close a sentence, or a complete one stands before them."""
    return line.rlike(SENTENCE_END) | line.rlike(SENTENCE)


def clean_lines(lines: Column, text: Column) -> Column:
    """The lines that pass all rules; lines without words pass.

    ``text`` is the whole text: rules that nothing in it can break are skipped.
    """
    def marks(line):
        return F.length(line) - F.length(F.regexp_replace(line, SYMBOLS, ""))

    def keep(suspect):
        return F.filter(lines, lambda line: ~line.rlike(HAS_WORD) | (
            has_sentence(line)
            & ~(suspect["marked"] & (marks(line) > MOST_MARKS * F.length(line)))
            & ~(suspect["navigation"] & is_navigation(line))
            & ~(suspect["boilerplate"] & is_boilerplate(line))))

    return bind(F.struct((marks(text) > 0).alias("marked"),
                         reduce(or_, map(text.contains, SEPARATORS)).alias("navigation"),
                         is_boilerplate(text).alias("boilerplate")), keep)


def text_measures(text: Column) -> Column:
    """All counts on one text and the text without its failed lines, as a struct."""
    body = F.coalesce(text, F.lit(""))

    def of_lines(lines):
        with_words = F.filter(lines, lambda line: line.rlike(HAS_WORD))
        return F.struct(
            bind(with_words, lambda own: F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines"),
            F.array_join(clean_lines(lines, body), "\n").alias("clean_text"),
        )

    def of_words(words):
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        repeated_window_words(words).alias("n_repeat_words"))

    return F.struct(
        bind(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), of_words).alias("words"),
        (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).alias("n_symbols"),
        bind(F.split(body, "\n", -1), of_lines).alias("lines"),
    )


def judge_documents(docs: DataFrame, most_lost: float = 0.5, min_words: int = 50,
                    most_repeated: float = 0.5) -> DataFrame:
    """Add the measures, the verdict and the cleaned text to every document.

    Returns the struct ``document`` with all columns of ``docs`` as they came,
    then ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``lost_share`` (the
    share of the text's characters that the removed lines held), ``kept`` and ``clean_text``.  A NULL or
    empty text has no words and is rejected.
    """
    measured = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                           text_measures(docs["text"]).alias("m"))
    # The generator keeps Spark from computing the measures once per column that uses them.
    flat = measured.select("document", F.inline_outer(F.array("m"))).select(
        "document", F.col("words.n_words").cast("long").alias("n_words"),
        F.col("words.word_chars").cast("long").alias("word_chars"), F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("lines.n_dup_lines").cast("long").alias("n_dup_lines"),
        F.col("words.n_repeat_words").cast("long").alias("n_repeat_words"), F.col("lines.clean_text").alias("clean_text"))
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    n_chars = F.length("document.text")
    return (
        flat.withColumn("base_failed", base_failed)
        .withColumn("lost_share", F.when(n_chars > 0, 1 - F.length("clean_text") / n_chars).otherwise(0.0))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= most_lost))
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines, in the columns of ``docs``.

    ``n_chars``, where present, is counted anew for a text that lost lines.
    """
    judged = judge_documents(docs).where("kept")
    whole = F.col("lost_share") == 0
    columns = []
    for name in docs.columns:
        column = F.col("document").getField(name)
        if name == "text":
            column = F.when(whole, column).otherwise(F.col("clean_text"))
        elif name == "n_chars":
            column = F.when(whole, column).otherwise(F.length("clean_text").cast(docs.schema[name].dataType))
        columns.append(column.alias(name))
    return judged.select(*columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and the verdict on every document."""
    return judge_documents(documents(spark, folder)).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "lost_share")
