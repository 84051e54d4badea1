"""Jobs that compare whole lyrics: search, genres for songs without one, topics.

All start from ``kestrel.plans.songs.clean_songs``, whose texts are lower-case words
separated by single spaces.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import nonempty_space_tokens, normalize_text, split_spaces, with_token_counts
from kestrel.operators.relational import join_lookup, top_per_group
from kestrel.plans.songs import _CLEAN_SONGS_SQL, clean_songs, songs
from kestrel.sources.tables import inline_table, read_table_file
from kestrel.sources.text import stopword_set

SEARCHES = ("midnight highway", "Sweet whiskey, broken promise", "Corazón")
NO_GENRE = "Not Available"


# ---------------------------------------------------------------- search

def lyrics_search(clean: DataFrame, searches: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """The ``k`` songs whose lyrics match each search best, by the BM25 score.

    A first pass counts the songs that have each searched word; a second scores every song
    within its own row for all searches at once.  Only each task's best ``k`` songs per
    search are shuffled.  A search without any word finds nothing.
    """
    asked = inline_table(clean.sparkSession, [(search,) for search in dict.fromkeys(searches)], "search string")
    wanted = asked.select("search", F.array_sort(F.array_distinct(nonempty_space_tokens(normalize_text("search"))))).collect()
    words = sorted({word for _, own in wanted for word in own})
    # The generator makes Spark split each text once, not once for every word.
    split = clean.select("id", "title", "artist", F.inline_outer(F.array(F.struct(split_spaces("text").alias("pieces")))))
    counts = F.array(*[F.size("pieces") - F.size(F.array_remove("pieces", word)) for word in words]).cast("array<int>")
    texts = split.where("pieces[0] != ''").select("id", "title", "artist", F.size("pieces").alias("word_count"), counts.alias("found"))
    songs_with = [F.count_if(F.col("found")[i] > 0) for i in range(len(words))]
    total, mean_words, *having = texts.agg(F.count(F.lit(1)), F.avg("word_count"), *songs_with).first()
    weight = {word: math.log(1 + (total - n + 0.5) / (n + 0.5)) for word, n in zip(words, having)}

    def part(word: str) -> Column:
        f = F.col("found")[words.index(word)]
        return weight[word] * 2.2 * f / (f + 0.3 + 0.9 * F.col("word_count") / F.lit(mean_words))

    scores = [F.struct(F.lit(search).alias("search"), F.round(sum(map(part, own), F.lit(0.0)), 6).alias("score"))
              for search, own in wanted]
    scored = texts.where(F.exists("found", lambda f: f > 0)).select("id", "title", "artist", F.inline_outer(F.array(*scores)))
    best = top_per_group(scored.where("score > 0"), ["search"], [F.desc("score"), F.asc("id")], k, "rank")
    return best.select("search", "rank", "id", "title", "artist", "score")


def lyrics_search_job(spark: SparkSession, folder: str) -> DataFrame:
    return lyrics_search(clean_songs(songs(spark, folder)))


LYRICS_SEARCH_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN_SONGS_SQL}) WHERE text <> ''),
q(search, word) AS (VALUES ('midnight highway', 'midnight'), ('midnight highway', 'highway'), ('Sweet whiskey, broken promise', 'sweet'),
  ('Sweet whiskey, broken promise', 'whiskey'), ('Sweet whiskey, broken promise', 'broken'),
  ('Sweet whiskey, broken promise', 'promise'), ('Corazón', 'corazón')),
f AS (SELECT id, word, count(*) AS f FROM (SELECT id, unnest(string_split(text, ' ')) AS word FROM c) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
t AS (SELECT count(*) AS total, avg(word_count) AS mean_words FROM c),
s AS (SELECT search, id, title, artist,
             round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * word_count / mean_words)), 6) AS score
      FROM q JOIN f USING (word) JOIN n USING (word) JOIN c USING (id), t GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, id) AS INT) AS rank, id, title, artist, score
FROM s QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- genres

def genre_shares(labelled: DataFrame) -> DataFrame:
    """(genre, share) of the songs that have a genre."""
    counts = labelled.groupBy("genre").agg(F.count(F.lit(1)).alias("songs"))
    return counts.select("genre", (F.col("songs") / F.sum("songs").over(Window.partitionBy())).alias("share"))


def telling_words(labelled: DataFrame, shares: DataFrame, sigmas: float = 3, smoothing: float = 5) -> DataFrame:
    """(word, genre, weight, prior) for words that songs of one genre have far more often than chance explains.

    The number of a genre's songs with the word must exceed what its share of all songs suggests by
    ``sigmas`` standard deviations.  The weight is the logarithm of how much likelier the word makes the
    genre, as if ``smoothing`` more songs with the word were spread over all genres.
    """
    words = labelled.select("genre", F.explode(F.array_distinct(split_spaces("text"))).alias("word"))
    counts = words.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(counts.groupBy("word").agg(F.sum("n").alias("total")), "word")
    n, total, share = F.col("n"), F.col("total"), F.col("share")
    clear = n - total * share > sigmas * F.sqrt(total * share * (1 - share))
    weight = F.log((n + smoothing * share) / (total + smoothing) / share)
    return join_lookup(counts, shares, "genre").where(clear).select("word", "genre", weight.alias("weight"), F.log("share").alias("prior"))


def suggest_genres(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """(id, suggested): every occurrence of a telling word votes for its genre.

    The most frequent genre is suggested where no other gathers more votes than its rarity costs it.
    """
    shares = genre_shares(labelled)
    counted = with_token_counts(texts.select("id", split_spaces("text").alias("words")), "words", "counts")
    votes = counted.select("id", F.inline_outer("counts")).join(telling_words(labelled, shares), "word").groupBy("id", "genre").agg(
        F.round(F.sum(F.col("count") * F.col("weight")) + F.first("prior"), 6).alias("score"))
    best = votes.groupBy("id").agg(F.min(F.struct((-F.col("score")).alias("cost"), "genre")).alias("best"))
    usual = shares.agg(F.min(F.struct((-F.log("share")).alias("cost"), "genre"))).scalar()
    return texts.select("id").join(best, "id", "left").select("id", F.least("best", usual)["genre"].alias("suggested"))


def genre_accuracy(labelled: DataFrame, parts: int = 5) -> DataFrame:
    """(songs, right): suggestions for the labelled songs of one part in ``parts``, learnt from the others only."""
    held_back = F.pmod(F.xxhash64("id"), F.lit(parts)) == 0
    suggested = suggest_genres(labelled.where(held_back), labelled.where(~held_back))
    return labelled.where(held_back).join(suggested, "id").agg(
        F.count(F.lit(1)).alias("songs"), F.count_if(F.col("genre") == F.col("suggested")).alias("right"))


def missing_genres(clean: DataFrame) -> DataFrame:
    """A genre for every song that has none, learnt from the lyrics of the others.

    NULL where the song has no text or there is nothing to learn from.  The metadata of column
    ``suggested`` state on how many songs held back from learning the suggestion was tried
    (``tried``) and how often it was right (``right``).
    """
    lacks = F.col("genre").isNull() | (F.col("genre") == NO_GENRE)
    labelled = clean.where(~lacks & (F.col("text") != ""))
    unlabelled = clean.where(lacks)
    suggested = suggest_genres(unlabelled.where("text != ''"), labelled)
    tried = genre_accuracy(labelled).first()
    found = unlabelled.join(suggested, "id", "left").select("id", "title", "artist", "suggested")
    return found.withMetadata("suggested", {"tried": tried.songs, "right": tried.right})


def missing_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_genres(clean_songs(songs(spark, folder)))


# ---------------------------------------------------------------- topics

def lyrics_topics(clean: DataFrame, stopwords: DataFrame, topics: int = 10, shown: int = 8, vocabulary: int = 50_000,
                  min_songs: int = 3, rounds: int = 20) -> DataFrame:
    """The main topic of every song, how much of its lyrics it covers, and the topic's typical words.

    Topics are learnt by latent Dirichlet allocation from the ``vocabulary`` most frequent words
    that at least ``min_songs`` songs have, stop words and single characters left out.  Songs
    without such a word keep their row, with NULL.  ``stopwords`` is a list that fits the driver.
    """
    spark = clean.sparkSession
    listed = F.array(*[F.lit(row.word) for row in stopwords.collect()]).cast("array<string>")
    kept = F.filter(split_spaces("text"), lambda w: (F.length(w) > 1) & ~F.array_contains(listed, w))
    texts = clean.select("id", "title", "artist", kept.alias("words"))
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary, minDF=min_songs).fit(texts)
    vectors = counter.transform(texts)
    model = LDA(k=topics, maxIter=rounds, seed=7, optimizer="online").fit(vectors)
    typical = [(row.topic, [counter.vocabulary[i] for i in row.termIndices]) for row in model.describeTopics(shown).collect()]
    shares = vector_to_array("topicDistribution")
    main = F.array_max(shares)
    topic = F.when(main > 0, F.array_position(shares, main).cast("int") - 1)
    found = model.transform(vectors).select("id", "title", "artist", topic.alias("topic"), F.when(main > 0, main).alias("share"))
    return join_lookup(found, inline_table(spark, typical, "topic int, typical_words array<string>"), "topic", "left").select(
        "id", "title", "artist", "topic", "share", "typical_words")


def lyrics_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    return lyrics_topics(clean_songs(songs(spark, folder)), stopword_set(read_table_file(spark, folder, "stopwords")))
