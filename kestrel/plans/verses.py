"""Text statistics over a verse file.

Each line is ``<book> <chapter>:<verse>`` TAB ``<text>``; lines without a tab
are all text.  Word counts explode tokens and aggregate with map-side
combine; extremes and top-k use ordered limits, so no task sorts the whole
file.  Stop words are a small, size-checked lookup removed with an anti join
that keeps repeated words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import (delete_punctuation, letter_runs, split_spaces, split_whitespace,
                                    word_runs)
from kestrel.operators.relational import exclude_listed, extreme_row, ranked_top_k
from kestrel.sources.tables import read_table_file
from kestrel.sources.text import stopword_set


def verses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "verses")


def stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return stopword_set(read_table_file(spark, folder, "stopwords"))


def split_verses(lines: DataFrame) -> DataFrame:
    """label before the first tab, text after it; no tab: label NULL, text = line."""
    parts = F.split(F.col("value"), "\t", 2)
    has_tab = F.size(parts) == 2
    return lines.select(F.when(has_tab, parts[0]).alias("label"),
                        F.when(has_tab, parts[1]).otherwise(F.col("value")).alias("text"))


def split_verses_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_verses(verses(spark, folder))


SPLIT_VERSES_SQL = """
SELECT CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) END AS label,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) ELSE value END AS text
FROM verses
"""


def word_count(lines: DataFrame) -> DataFrame:
    """Every single-space token of every line, case-sensitive, empty token included."""
    tokens = lines.select(F.explode(split_spaces("value")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(verses(spark, folder))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM verses)
GROUP BY word
"""


def clean_words(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """One row per cleaned word occurrence: label dropped, lower case,
    punctuation deleted, split on white space, stop words removed."""
    texts = split_verses(lines).select(delete_punctuation("text").alias("t"))
    words = texts.select(F.explode(split_whitespace("t")).alias("word"))
    return exclude_listed(words, stop, "word")


def clean_word_count(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Distinct cleaned words of the verse texts with their number of occurrences."""
    return clean_words(lines, stop).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def clean_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_word_count(verses(spark, folder), stopwords(spark, folder))


_STOPWORD_SET_SQL = """
SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS word FROM stopwords
WHERE lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) <> ''
"""

_CLEAN_WORDS_SQL = f"""
WITH stop AS ({_STOPWORD_SET_SQL}),
texts AS (SELECT CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1)
                      ELSE value END AS text FROM verses),
words AS (SELECT unnest(regexp_split_to_array(
                   regexp_replace(lower(text), '[^\\p{{L}}\\p{{N}}\\s]', '', 'g'), '\\s+')) AS word
          FROM texts)
SELECT word FROM words WHERE word <> '' AND word NOT IN (SELECT word FROM stop)
"""

CLEAN_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_CLEAN_WORDS_SQL}) GROUP BY word"


def longest_words(lines: DataFrame, stop: DataFrame, k: int = 10) -> DataFrame:
    """The k longest distinct cleaned words (ties: word by code point)."""
    vocab = clean_words(lines, stop).distinct().withColumn("length", F.length("word").cast("int"))
    top = ranked_top_k(vocab, [F.col("length").desc(), F.col("word").asc()], k)
    return top.select("rank", "word", "length")


def longest_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return longest_words(verses(spark, folder), stopwords(spark, folder))


LONGEST_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY length(word) DESC, word) AS INT) AS rank, word,
       CAST(length(word) AS INT) AS length
FROM (SELECT DISTINCT word FROM ({_CLEAN_WORDS_SQL}))
ORDER BY length(word) DESC, word LIMIT 10
"""


def _extremes(lines: DataFrame, measure, name: str) -> DataFrame:
    """Both extreme lines from one aggregation (ties: label by code point, NULL last, then text)."""
    measured = split_verses(lines).select("label", "text", measure.cast("int").alias(name)).filter(F.col(name) > 0)

    def first_by(key):
        return F.min(F.struct(key.alias("key"), F.col("label").isNull().alias("unlabelled"), "label", "text", name))

    both = measured.agg(first_by(-F.col(name)).alias("most"), first_by(F.col(name)).alias("fewest"))
    rows = [F.struct(F.lit(e).alias("extreme"), F.col(f"{e}.label").alias("label"), F.col(f"{e}.{name}").alias(name))
            for e in ("most", "fewest")]
    return both.filter(F.col("most").isNotNull()).select(F.inline(F.array(*rows)))


def verse_length_extremes(lines: DataFrame) -> DataFrame:
    """The lines with the most and the fewest white-space separated words."""
    return _extremes(lines, F.size(split_whitespace("text")), "words")


def verse_length_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return verse_length_extremes(verses(spark, folder))


def verse_vocabulary_extremes(lines: DataFrame) -> DataFrame:
    """The lines with the most and the fewest distinct words (exact comparison)."""
    return _extremes(lines, F.size(F.array_distinct(split_whitespace("text"))), "distinct_words")


def verse_vocabulary_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return verse_vocabulary_extremes(verses(spark, folder))


_MEASURED_SQL = """
WITH p AS (SELECT CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) END AS label,
                  CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) ELSE value END AS text
           FROM verses),
m AS (SELECT label, text,
             CAST(len(list_filter(regexp_split_to_array(text, '\\s+'), lambda x: x <> '')) AS INT) AS words,
             CAST(len(list_distinct(list_filter(regexp_split_to_array(text, '\\s+'), lambda x: x <> ''))) AS INT) AS distinct_words
      FROM p)
"""

VERSE_LENGTH_EXTREMES_SQL = _MEASURED_SQL + """
SELECT * FROM (SELECT 'most' AS extreme, label, words FROM m WHERE words > 0
               ORDER BY words DESC, label NULLS LAST, text LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'fewest' AS extreme, label, words FROM m WHERE words > 0
               ORDER BY words, label NULLS LAST, text LIMIT 1)
"""

VERSE_VOCABULARY_EXTREMES_SQL = _MEASURED_SQL + """
SELECT * FROM (SELECT 'most' AS extreme, label, distinct_words FROM m WHERE distinct_words > 0
               ORDER BY distinct_words DESC, label NULLS LAST, text LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'fewest' AS extreme, label, distinct_words FROM m WHERE distinct_words > 0
               ORDER BY distinct_words, label NULLS LAST, text LIMIT 1)
"""


def line_stats(lines: DataFrame, substring: str = "on") -> DataFrame:
    """All lines, and the lines containing ``substring`` (case-sensitive)."""
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(F.col("value").contains(substring)).alias("matching"))


def line_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_stats(verses(spark, folder))


LINE_STATS_SQL = """
SELECT count(*) AS lines, count(*) FILTER (WHERE contains(value, 'on')) AS matching FROM verses
"""


def lines_with_any_word(lines: DataFrame, words: Sequence[str] = ("Orren", "Velah")) -> DataFrame:
    """Lines having at least one of ``words`` as a whole letter-and-digit run."""
    wanted = F.array(*[F.lit(w) for w in words])
    hit = F.arrays_overlap(word_runs("value"), wanted)
    return lines.agg(F.count_if(F.coalesce(hit, F.lit(False))).alias("lines"))


def lines_with_any_word_job(spark: SparkSession, folder: str) -> DataFrame:
    return lines_with_any_word(verses(spark, folder))


LINES_WITH_ANY_WORD_SQL = """
SELECT count(*) AS lines FROM verses
WHERE list_has_any(regexp_extract_all(value, '[\\p{L}\\p{N}]+'), ['Orren', 'Velah'])
"""


def lines_with_word_except(lines: DataFrame, word: str = "Thaddum", first_word: str = "Orvan") -> DataFrame:
    """Lines containing ``word`` whose first word is not ``first_word``."""
    runs = word_runs("value")
    hit = F.array_contains(runs, word) & (F.try_element_at(runs, F.lit(1)) != F.lit(first_word))
    return lines.agg(F.count_if(F.coalesce(hit, F.lit(False))).alias("lines"))


def lines_with_word_except_job(spark: SparkSession, folder: str) -> DataFrame:
    return lines_with_word_except(verses(spark, folder))


LINES_WITH_WORD_EXCEPT_SQL = """
SELECT count(*) AS lines FROM verses
WHERE list_contains(regexp_extract_all(value, '[\\p{L}\\p{N}]+'), 'Thaddum')
  AND regexp_extract_all(value, '[\\p{L}\\p{N}]+')[1] <> 'Orvan'
"""


def longest_letter_run(lines: DataFrame) -> DataFrame:
    """The longest run of Unicode letters anywhere (ties: smallest by code point).
    The ordered limit keeps one candidate per task before the final merge."""
    runs = lines.select(F.explode(letter_runs("value")).alias("run"))
    measured = runs.select("run", F.length("run").cast("int").alias("length"))
    return extreme_row(measured, [F.col("length").desc(), F.col("run").asc()])


def longest_letter_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return longest_letter_run(verses(spark, folder))


LONGEST_LETTER_RUN_SQL = """
SELECT run, CAST(length(run) AS INT) AS length
FROM (SELECT unnest(regexp_extract_all(value, '\\p{L}+')) AS run FROM verses)
ORDER BY length(run) DESC, run LIMIT 1
"""


def verse_concordance(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """For every content word the labels of the verses that have it, and how often they do.

    Words are found as in ``clean_words``; lines without a label are left out.
    """
    texts = split_verses(lines).where("label is not null").select("label", delete_punctuation("text").alias("text"))
    words = exclude_listed(texts.select("label", F.explode(split_whitespace("text")).alias("word")), stop, "word")
    return words.groupBy("word", "label").agg(F.count(F.lit(1)).alias("occurrences"))


def verse_concordance_job(spark: SparkSession, folder: str) -> DataFrame:
    return verse_concordance(verses(spark, folder), stopwords(spark, folder))


VERSE_CONCORDANCE_SQL = f"""
WITH stop AS ({_STOPWORD_SET_SQL}),
texts AS (SELECT substr(value, 1, strpos(value, chr(9)) - 1) AS label, substr(value, strpos(value, chr(9)) + 1) AS text
          FROM verses WHERE strpos(value, chr(9)) > 0),
words AS (SELECT label, unnest(regexp_split_to_array(
                   regexp_replace(lower(text), '[^\\p{{L}}\\p{{N}}\\s]', '', 'g'), '\\s+')) AS word FROM texts)
SELECT word, label, count(*) AS occurrences FROM words
WHERE word <> '' AND word NOT IN (SELECT word FROM stop) GROUP BY ALL
"""
