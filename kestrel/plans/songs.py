"""Lyrics-catalogue questions.

``clean_songs`` is the shared first step: plausible years only, lyrics
normalised (lower case, every non-alphanumeric run -> one space, trimmed) and
a word count.  It is cached because the artist and word questions all start
from it.  Catalogue-wide word frequencies explode single-space pieces and
aggregate with map-side combine; per-song frequencies are counted inside each
song's row, with no shuffle; top-k lists are ordered limits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import normalize_text, normalized_word_count, split_spaces, with_token_counts
from kestrel.operators.relational import (exclude_listed, extreme_row, rank_all, ranked_top_k, top_per_group,
                                         share_true)
from kestrel.sources.tables import read_table_file
from kestrel.sources.text import stopword_set

KEYWORDS = ("love", "know", "like")


def songs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "songs")


def song_counts(s: DataFrame, artist: str = "wator-ulel") -> DataFrame:
    """All songs, and the songs of one artist (exact name)."""
    return s.agg(F.count(F.lit(1)).alias("songs"),
                 F.count_if(F.col("artist") == artist).alias("artist_songs"))


def song_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return song_counts(songs(spark, folder))


SONG_COUNTS_SQL = """
SELECT count(*) AS songs, count(*) FILTER (WHERE artist = 'wator-ulel') AS artist_songs FROM songs
"""


def year_range(s: DataFrame) -> DataFrame:
    """Lowest and highest recorded song year."""
    return s.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def year_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return year_range(songs(spark, folder))


YEAR_RANGE_SQL = "SELECT min(year) AS min_year, max(year) AS max_year FROM songs"


def genre_ranking(s: DataFrame) -> DataFrame:
    """Genres by song count, NULL its own group; rank ties by genre, NULL last."""
    counts = s.groupBy("genre").agg(F.count(F.lit(1)).alias("songs"))
    return rank_all(counts, [F.col("songs").desc(), F.col("genre").asc_nulls_last()]).select(
        "genre", "songs", "rank")


def genre_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_ranking(songs(spark, folder))


GENRE_RANKING_SQL = """
SELECT genre, count(*) AS songs,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genre NULLS LAST) AS INT) AS rank
FROM songs GROUP BY genre
"""


def clean_songs(s: DataFrame, lo: int = 1950, hi: int = 2018, cache: bool = False) -> DataFrame:
    """Songs with lo <= year <= hi, lyrics normalised, plus ``word_count``.

    ``cache`` keeps the result for several reads; ``unpersist()`` it afterwards."""
    kept = s.filter(F.col("year").between(lo, hi))
    out = kept.select("id", "title", "year", "artist", "genre", normalize_text("text").alias("text"))
    out = out.withColumn("word_count", normalized_word_count("text"))
    return out.cache() if cache else out


def clean_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_songs(songs(spark, folder), cache=True)


_CLEAN_SONGS_SQL = """
SELECT id, title, year, artist, genre, t AS text,
       CAST(CASE WHEN t = '' THEN 0 ELSE len(string_split(t, ' ')) END AS INT) AS word_count
FROM (SELECT *, trim(regexp_replace(lower(coalesce(text, '')), '[^\\p{L}\\p{N}]+', ' ', 'g')) AS t
      FROM songs WHERE year BETWEEN 1950 AND 2018)
"""

CLEAN_SONGS_SQL = _CLEAN_SONGS_SQL


def prolific_artists(clean: DataFrame, min_songs: int = 500) -> DataFrame:
    """Artists with at least ``min_songs`` cleaned songs, re-uploads counting each time."""
    counts = clean.groupBy("artist").agg(F.count(F.lit(1)).alias("songs"))
    return counts.filter(F.col("songs") >= min_songs)


def prolific_artists_job(spark: SparkSession, folder: str) -> DataFrame:
    return prolific_artists(clean_songs(songs(spark, folder)))


PROLIFIC_ARTISTS_SQL = f"""
SELECT artist, count(*) AS songs FROM ({_CLEAN_SONGS_SQL}) GROUP BY artist HAVING count(*) >= 500
"""


def wordiest_artist(clean: DataFrame, min_songs: int = 100) -> DataFrame:
    """Highest mean words per non-empty song among artists with enough of them."""
    rows = clean.filter(F.col("word_count") > 0)
    stats = rows.groupBy("artist").agg(F.count(F.lit(1)).alias("songs"),
                                       F.avg("word_count").alias("mean_words"))
    eligible = stats.filter(F.col("songs") >= min_songs)
    return extreme_row(eligible, [F.col("mean_words").desc(), F.col("artist").asc()])


def wordiest_artist_job(spark: SparkSession, folder: str) -> DataFrame:
    return wordiest_artist(clean_songs(songs(spark, folder)))


WORDIEST_ARTIST_SQL = f"""
SELECT artist, count(*) AS songs, avg(word_count) AS mean_words
FROM ({_CLEAN_SONGS_SQL}) WHERE word_count > 0
GROUP BY artist HAVING count(*) >= 100
ORDER BY mean_words DESC, artist LIMIT 1
"""


def _lyric_words(clean: DataFrame, min_len: int) -> DataFrame:
    words = clean.select(F.explode(split_spaces("text")).alias("word"))
    return words.filter(F.length("word") >= min_len)


def top_words(clean: DataFrame, k: int = 20, min_len: int = 2) -> DataFrame:
    """The k most frequent cleaned lyric words of at least ``min_len`` characters, ranked."""
    counts = _lyric_words(clean, min_len).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return ranked_top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select("rank", "word", "count")


def top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_words(clean_songs(songs(spark, folder)))


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INT) AS rank, word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM ({_CLEAN_SONGS_SQL}))
WHERE length(word) >= 2 GROUP BY word ORDER BY count(*) DESC, word LIMIT 20
"""


def top_content_words(clean: DataFrame, stop: DataFrame, k: int = 20, min_len: int = 2) -> DataFrame:
    """The k most frequent cleaned lyric words of at least ``min_len`` characters, stop words removed."""
    counts = _lyric_words(clean, min_len).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    counts = exclude_listed(counts, stop, "word")  # distinct words only: no hot word is joined
    return ranked_top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select("rank", "word", "count")


def top_content_words_job(spark: SparkSession, folder: str) -> DataFrame:
    stop = stopword_set(read_table_file(spark, folder, "stopwords"))
    return top_content_words(clean_songs(songs(spark, folder)), stop)


TOP_CONTENT_WORDS_SQL = f"""
WITH stop AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS word FROM stopwords)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INT) AS rank, word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM ({_CLEAN_SONGS_SQL}))
WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop)
GROUP BY word ORDER BY count(*) DESC, word LIMIT 20
"""


def keyword_flags(clean: DataFrame, words: Sequence[str] = KEYWORDS) -> DataFrame:
    """``is_<word>``: the word is one of the song's single-space pieces."""
    pieces = split_spaces("text")
    flags = [F.array_contains(pieces, w).alias(f"is_{w}") for w in words]
    return clean.select("id", "artist", *flags)


def keyword_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_flags(clean_songs(songs(spark, folder)))


KEYWORD_FLAGS_SQL = f"""
SELECT id, artist,
       list_contains(string_split(text, ' '), 'love') AS is_love,
       list_contains(string_split(text, ' '), 'know') AS is_know,
       list_contains(string_split(text, ' '), 'like') AS is_like
FROM ({_CLEAN_SONGS_SQL})
"""


def keyword_share(clean: DataFrame, words: Sequence[str] = KEYWORDS, min_songs: int = 500) -> DataFrame:
    """Per prolific artist, the share of their cleaned songs containing each keyword."""
    shares = keyword_flags(clean, words).groupBy("artist").agg(
        F.count(F.lit(1)).alias("songs"), *[share_true(f"is_{w}").alias(f"share_{w}") for w in words])
    return shares.filter(F.col("artist").isNotNull() & (F.col("songs") >= min_songs)).drop("songs")


def keyword_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_share(clean_songs(songs(spark, folder)))


KEYWORD_SHARE_SQL = f"""
WITH c AS ({_CLEAN_SONGS_SQL}),
p AS (SELECT artist FROM c GROUP BY artist HAVING count(*) >= 500)
SELECT artist,
       avg(CASE WHEN list_contains(string_split(text, ' '), 'love') THEN 1 ELSE 0 END) AS share_love,
       avg(CASE WHEN list_contains(string_split(text, ' '), 'know') THEN 1 ELSE 0 END) AS share_know,
       avg(CASE WHEN list_contains(string_split(text, ' '), 'like') THEN 1 ELSE 0 END) AS share_like
FROM c WHERE artist IN (SELECT artist FROM p) GROUP BY artist
"""


def term_frequencies(s: DataFrame) -> DataFrame:
    """(id, word, count) of every word of every song's normalised lyrics.

    A song's words all sit in its own row, so they are counted there
    (``with_token_counts``) and the pairs are unpacked in place: no shuffle."""
    texts = (s.select("id", normalize_text("text").alias("t")).filter(F.col("t") != "")
               .select("id", split_spaces("t").alias("words")))
    counted = with_token_counts(texts, "words", "counts")
    return counted.select("id", F.inline_outer("counts"))


def term_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return term_frequencies(songs(spark, folder))


TERM_FREQUENCIES_SQL = """
SELECT id, word, CAST(count(*) AS INT) AS count
FROM (SELECT id, unnest(string_split(t, ' ')) AS word
      FROM (SELECT id, trim(regexp_replace(lower(coalesce(text, '')), '[^\\p{L}\\p{N}]+', ' ', 'g')) AS t
            FROM songs) WHERE t <> '')
GROUP BY id, word
"""


def genre_signature_words(clean: DataFrame, k: int = 10, min_len: int = 2) -> DataFrame:
    """The ``k`` words of each genre that it uses far more often than all others do.

    Words are counted once per genre; the totals of words, genres and the catalogue come
    from these counts.  The score is the log-likelihood ratio of the word's use in
    the genre and outside.  NULL is a genre of its own.
    """
    words = clean.select("genre", F.explode(split_spaces("text")).alias("word")).where(F.length("word") >= min_len)
    counts = words.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    per_word = counts.groupBy("word").agg(F.sum("occurrences").alias("everywhere"))
    per_genre = counts.groupBy("genre").agg(F.sum("occurrences").alias("c")).select(
        F.col("genre").alias("owner"), "c", F.sum("c").over(Window.partitionBy()).alias("total"))
    a, both, c, total = (F.col(name).cast("double") for name in ("occurrences", "everywhere", "c", "total"))
    b, expected, expected_elsewhere = both - a, c * both / total, (total - c) * both / total
    score = F.round(2 * (a * F.log(a / expected) + F.when(b > 0, b * F.log(b / expected_elsewhere)).otherwise(0.0)), 6)
    scored = (counts.join(per_word, "word").join(per_genre, F.col("genre").eqNullSafe(F.col("owner")))
              .withColumn("score", score).where((a > expected) & (F.col("score") > 0)))
    best = top_per_group(scored, ["genre"], [F.desc("score"), F.asc("word")], k, "rank")
    return best.select("genre", "rank", "word", "occurrences", "score")


def genre_signature_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_signature_words(clean_songs(songs(spark, folder)))


GENRE_SIGNATURE_WORDS_SQL = f"""
WITH w AS (SELECT genre, unnest(string_split(text, ' ')) AS word FROM ({_CLEAN_SONGS_SQL})),
n AS (SELECT genre, word, count(*) AS a FROM w WHERE length(word) >= 2 GROUP BY ALL),
t AS (SELECT *, sum(a) OVER (PARTITION BY word) AS ab, sum(a) OVER (PARTITION BY genre) AS c, sum(a) OVER () AS cd FROM n),
s AS (SELECT genre, word, a, c * ab / cd AS e1,
             round(2 * (a * ln(a / (c * ab / cd)) + CASE WHEN ab > a THEN (ab - a) * ln((ab - a) / ((cd - c) * ab / cd)) ELSE 0 END), 6)
             AS score FROM t)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, word) AS INT) AS rank, word, a AS occurrences, score
FROM s WHERE a > e1 AND score > 0 QUALIFY rank <= 10
"""
