"""Search, genre suggestions and topics on small made-up lyrics."""
import random

from kestrel.plans import lyrics
from kestrel.plans.songs import clean_songs

SCHEMA = "id bigint, title string, year int, artist string, genre string, text string"
COMMON = [f"common{n}" for n in range(60)]


def catalogue(spark, rows):
    return clean_songs(spark.createDataFrame([(i, f"t{i}", 2000, "a", genre, text) for i, (genre, text) in enumerate(rows)], SCHEMA))


def test_searches_ignore_case_order_and_punctuation(spark):
    clean = catalogue(spark, [(None, "Red moon, red sky"), (None, "moon"), (None, "blue sky"), (None, None), (None, "moons")])
    forms = ["red moon", "MOON?! (red)", "moon red moon", "...", "absent"]
    found = {}
    for r in lyrics.lyrics_search(clean, forms, k=2).orderBy("search", "rank").collect():
        found.setdefault(r.search, []).append((r.rank, r.id, r.score))
    assert sorted(found) == sorted(forms[:3]) and found[forms[0]] == found[forms[1]] == found[forms[2]]
    assert [row[:2] for row in found[forms[0]]] == [(1, 0), (2, 1)]
    assert lyrics.lyrics_search(clean.where("id < 0"), forms).count() == 0
    assert lyrics.lyrics_search(clean, ["?"]).count() == 0


def test_songs_get_the_genre_of_their_typical_words(spark):
    random.seed(4)

    def song(genre, typical):
        words = random.choices(COMMON, k=20) + [f"{genre.lower()}{n}" for n in random.choices(range(3), k=typical)]
        return " ".join(random.sample(words, len(words)))

    sizes = {"Rock": 300, "Pop": 120, "Folk": 60}
    rows = [(genre, song(genre, 10)) for genre, n in sizes.items() for _ in range(n)]
    asked = [(random.choice([None, lyrics.NO_GENRE]), genre) for genre in sizes for _ in range(20)]
    clean = catalogue(spark, rows + [(label, song(genre, 20)) for label, genre in asked] + [(None, None), (None, "unheard of")])
    result = lyrics.missing_genres(clean)
    found = {r.id: r.suggested for r in result.collect()}
    first = len(rows)
    assert [found[first + i] for i in range(len(asked))] == [genre for _, genre in asked]
    assert found[first + len(asked)] is None and found[first + len(asked) + 1] == "Rock" and len(found) == len(asked) + 2
    figures = result.schema["suggested"].metadata
    assert 60 < figures["tried"] < 130 and figures["right"] >= 0.95 * figures["tried"]
    nothing_learnt = lyrics.missing_genres(clean.where("genre IS NULL"))
    assert {r.suggested for r in nothing_learnt.collect()} == {None}


def test_topics_separate_what_songs_are_about(spark):
    random.seed(5)
    themes = {"sea": ["wave", "ship", "salt", "harbour"], "road": ["truck", "mile", "engine", "dust"]}
    rows = [(theme, " ".join(random.choices(words, k=30) + ["the"] * 20)) for theme, words in themes.items() for _ in range(30)]
    clean = catalogue(spark, rows + [(None, None), (None, "the the")])
    stopwords = spark.createDataFrame([("the",)], "word string")
    found = lyrics.lyrics_topics(clean, stopwords, topics=2, shown=4).join(clean.select("id", "genre"), "id").collect()
    assert len(found) == len(clean.collect())
    assert {(r.genre, tuple(sorted(r.typical_words or []))) for r in found} == {
        *((theme, tuple(sorted(words))) for theme, words in themes.items()), (None, ())}
