"""Text, lyrics and report jobs on small rows built here, odd rows included."""
from pyspark.sql import functions as F

from kestrel.plans import reports, songs, typed_lines, verses
from kestrel.sources.text import stopword_set


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def counts(df, key="word"):
    return {r[key]: r["count"] for r in df.collect()}


def test_word_count_keeps_case_and_empty_tokens(spark):
    got = counts(verses.word_count(lines(spark, "a  a", "A\tb", "")))
    assert got == {"a": 2, "": 2, "A\tb": 1}


def test_clean_word_count_drops_label_punctuation_and_stop_words(spark):
    stop = stopword_set(spark.createDataFrame([("The ",), ("the",)], "word string"))
    got = counts(verses.clean_word_count(lines(spark, "Book 1:1\tWell-known, the END.", "no tab The end"), stop))
    assert got == {"wellknown": 1, "end": 2, "no": 1, "tab": 1}


def test_split_verses(spark):
    rows = verses.split_verses(lines(spark, "A 1:1\tx\ty", "plain", "")).collect()
    assert [(r.label, r.text) for r in rows] == [("A 1:1", "x\ty"), (None, "plain"), (None, "")]


def test_verse_extremes_ties_and_empty_lines(spark):
    df = lines(spark, "B 1:1\ta b c", "A 1:1\tc b a", "C 1:1\tx", "", "D 1:1\t  ", "Z\ta a")
    got = {r.extreme: (r.label, r.words) for r in verses.verse_length_extremes(df).collect()}
    assert got == {"most": ("A 1:1", 3), "fewest": ("C 1:1", 1)}
    voc = {r.extreme: (r.label, r.distinct_words) for r in verses.verse_vocabulary_extremes(df).collect()}
    assert voc == {"most": ("A 1:1", 3), "fewest": ("C 1:1", 1)}
    assert verses.verse_length_extremes(df.limit(0)).count() == 0


def test_lines_with_words(spark):
    df = lines(spark, "Orvan 1:1\tThaddum went", "Esk 2:2\tThaddum's", "Esk 2:3\tThaddumx", "Orren")
    assert verses.lines_with_word_except(df).first().lines == 1
    assert verses.lines_with_any_word(df, ["Orren", "Esk"]).first().lines == 3


def test_longest_letter_run_tie_goes_to_smallest(spark):
    r = verses.longest_letter_run(lines(spark, "zzz1abc", "ab-cd", "déj")).first()
    assert (r.run, r.length) == ("abc", 3)


def test_longest_words_ranked(spark):
    stop = stopword_set(spark.createDataFrame([("the",)], "word string"))
    rows = verses.longest_words(lines(spark, "x\tbb aa ccc the dddd"), stop, k=3).collect()
    assert [(r.rank, r.word, r.length) for r in rows] == [(1, "dddd", 4), (2, "ccc", 3), (3, "aa", 2)]


def test_stopword_set_cleans(spark):
    raw = spark.createDataFrame([("The",), ("the",), ("you ",), ("  ",), ("It",)], "word string")
    assert sorted(r.word for r in stopword_set(raw).collect()) == ["it", "the", "you"]


def test_clean_songs_and_word_count(spark):
    s = spark.createDataFrame(
        [(1, "t", 1950, "a-b", "Rock", None), (2, "t", 2018, "a-b", "Rock", "?!"),
         (3, "t", 2019, "a-b", "Rock", "x"), (4, "t", None, "a-b", "Rock", "x"),
         (5, "t", 2000, "c-d", None, "Don't  STOP!")], songs_schema())
    got = {r.id: (r.text, r.word_count) for r in songs.clean_songs(s, cache=False).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 5: ("don t stop", 3)}


def songs_schema():
    return "id bigint, title string, year int, artist string, genre string, text string"


def test_keyword_flags_match_whole_words(spark):
    s = spark.createDataFrame([(1, "t", 2000, "a", "Pop", "Likely LOVE"), (2, "t", 2000, "a", "Pop", "")],
                              songs_schema())
    rows = {r.id: (r.is_love, r.is_know, r.is_like) for r in songs.keyword_flags(songs.clean_songs(s, cache=False)).collect()}
    assert rows == {1: (True, False, False), 2: (False, False, False)}


def test_keyword_share_counts_empty_songs_in_denominator(spark):
    s = spark.createDataFrame([(1, "t", 2000, "a", "Pop", "love"), (2, "t", 2000, "a", "Pop", None),
                               (3, "t", 2000, "b", "Pop", "love")], songs_schema())
    rows = {r.artist: r.share_love for r in songs.keyword_share(songs.clean_songs(s, cache=False), min_songs=2).collect()}
    assert rows == {"a": 0.5}


def test_genre_ranking_null_last_on_ties(spark):
    s = spark.createDataFrame([(1, "t", 2000, "a", None, "x"), (2, "t", 2000, "a", "Pop", "x"),
                               (3, "t", 2000, "a", "Jazz", "x"), (4, "t", 2000, "a", "Jazz", "x")], songs_schema())
    rows = sorted((r["rank"], r.genre, r.songs) for r in songs.genre_ranking(s).collect())
    assert rows == [(1, "Jazz", 2), (2, "Pop", 1), (3, None, 1)]


def test_term_frequencies_sum_to_word_count(spark):
    s = spark.createDataFrame([(1, "t", 2000, "a", "Pop", "la la LA, di"), (2, "t", 2000, "a", "Pop", "")],
                              songs_schema())
    rows = {(r.id, r.word): r["count"] for r in songs.term_frequencies(s).collect()}
    assert rows == {(1, "la"): 3, (1, "di"): 1}


def test_heaviest_person_ties(spark):
    p = spark.createDataFrame([("Bo", 180, 90.0, "M", None), ("Al", 170, 90.0, "M", None),
                               ("Al", 170, 90.0, "M", None), ("Cy", 160, None, "F", None)],
                              "name string, height int, weight double, sex string, birth_date date")
    rows = reports.heaviest_person(p).collect()
    assert len(rows) == 1 and rows[0].name == "Al"


def test_names_above_height_ignores_case_of_sex(spark):
    p = spark.createDataFrame([("A", 171, 1.0, "f", None), ("B", 170, 1.0, "F", None), ("C", 180, 1.0, None, None)],
                              "name string, height int, weight double, sex string, birth_date date")
    assert [r.name for r in reports.names_above_height(p).collect()] == ["A"]


def hockey(spark, rows):
    return spark.createDataFrame(rows, "player_id string, player string, season int, team string, games int, "
                                       "goals int, assists int, goals_sh int, faceoff_wins int")


def test_shorthanded_goals_leave_out_traded_seasons(spark):
    ps = hockey(spark, [("p1", "P", 2000, "AAA", 30, 5, 1, 2, None), ("p1", "P", 2001, "AAA", 10, 1, 1, 1, None),
                        ("p1", "P", 2001, "BBB", 10, 1, 1, 4, None), ("p1", "P", 2001, "TOT", 20, 2, 2, 5, None),
                        ("p2", "Q", 2001, "AAA", 40, 9, 1, 3, 10), ("p2", "Q", 2001, "OLD", 40, 9, 1, 8, 10)])
    teams = spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Beta")], "team string, team_full string")
    rows = {r.team: (r.team_full, r.goals_sh) for r in reports.shorthanded_goals_by_team(ps, teams).collect()}
    assert rows == {"AAA": ("Alpha", 5)}


def test_top_faceoff_players_skip_totals_and_nulls(spark):
    ps = hockey(spark, [("p1", "P", 2000, "AAA", 30, 5, 1, 2, 100), ("p1", "P", 2000, "TOT", 30, 5, 1, 2, 100),
                        ("p2", "Q", 2000, "AAA", 30, 5, 1, 2, 100), ("p3", "R", 2000, "AAA", 30, 5, 1, 2, None)])
    rows = [(r["rank"], r.player_id, r.faceoff_wins) for r in reports.top_faceoff_players(ps).collect()]
    assert rows == [(1, "p1", 100), (2, "p2", 100)]


def test_user_tokenizer_equals_builtin_split(spark):
    from kestrel.functions.text import split_whitespace

    # made-up lines with unusual separators: no-break space, file separator (not white space), em space
    df = lines(spark, "  Hello,\tworld  ", "", "a  b\u00a0 c", "x\x1cy\u2003z\u00a0w")
    user = sorted(r.word for r in typed_lines.user_tokenizer_words(df).collect())
    native = sorted(r.w for r in df.select(F.explode(split_whitespace("value")).alias("w")).collect())
    assert user == native == sorted(["Hello,", "world", "a", "b", "c", "x\x1cy", "z", "w"])


def test_export_matching_lines_writes_text(spark, scratch):
    df = lines(spark, "ab", "a", "Ab", "a\tb", " ab", "ab")
    out = scratch + "/out"
    typed_lines.export_matching_lines(df, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["a\tb", "ab", "ab"]


def test_team_prefix_script_one_row_per_row(spark):
    # made-up team names for the test
    teams = spark.createDataFrame([("AAA", "Alpha Wolves"), ("B", "Z"), ("C", "")], "team string, team_full string")
    rows = {r.team: r.team2 for r in reports.team_name_prefix_script(spark, teams).collect()}
    assert rows["AAA"] == "Al" and rows["B"] == "Z" and len(rows) == 3


def test_cold_reading_count_is_strict(spark):
    from kestrel.plans import weather
    from kestrel.sources.tables import HOURLY_TEMPS_SCHEMA

    rows = [("S1", 1, 1, h, t, "C", 47.0, -100.0, 500.0, state, "N") for h, t, state in
            [(1, 139, "ND"), (2, 140, "ND"), (3, None, "ND"), (4, 100, "nd"), (5, 0, "MN")]]
    df = spark.createDataFrame(rows, HOURLY_TEMPS_SCHEMA)
    assert weather.cold_reading_count(df).first().readings == 1
    assert weather.cold_reading_count(df, "XX").first().readings == 0


def test_station_gap_runs_counts_year_edges_and_copies(spark):
    from kestrel.plans import weather
    from kestrel.sources.tables import HOURLY_TEMPS_SCHEMA

    def row(station, month, day, hour, temp):
        return (station, month, day, hour, temp, "C", 1.0, 1.0, 1.0, "TX", "N")

    rows = [row("A", 1, 1, 1, 10), row("A", 1, 1, 1, 10), row("A", 1, 1, 12, 10), row("A", 12, 31, 24, 10),
            row("A", 6, 1, 1, None), row("B", 12, 31, 24, 5), row("B", 12, 31, 24, 6)]
    got = {r.station: (r.hours, r.longest_gap) for r in
           weather.station_gap_runs(spark.createDataFrame(rows, HOURLY_TEMPS_SCHEMA)).collect()}
    assert got == {"A": (3, 8759 - 11 - 1), "B": (1, 8759)}


def test_any_rows_preview_is_a_sub_multiset(spark, sf001):
    from collections import Counter

    from kestrel.plans import weather

    df = weather.readings(spark, sf001)
    picked = Counter(map(tuple, weather.any_rows_preview(df, 20).collect()))
    assert sum(picked.values()) == 20
    every = Counter(map(tuple, df.collect()))
    assert all(every[row] >= n for row, n in picked.items())
    tiny = df.limit(3)
    assert weather.any_rows_preview(tiny, 20).count() == 3


def test_console_stream_consumes_every_line(spark, sf001):
    from kestrel.streaming import words

    progress = words.stream_word_count_console_job(spark, sf001)
    total = spark.read.parquet(sf001 + "/typed_lines.parquet").count()
    assert progress.agg({"input_rows": "sum"}).first()[0] == total
