"""Column functions on small hand-checkable inputs."""

from pyspark.sql import functions as F

from kestrel.functions import arrays, temperature, text, timefmt


def one(spark, *cols, schema="v string", rows=(("x",),)):
    return spark.createDataFrame(list(rows), schema).select(*cols).collect()


def test_f10_to_celsius(spark):
    rows = spark.createDataFrame([(320,), (140,), (2120,), (None,)], "t int") \
        .select(temperature.f10_to_celsius("t").alias("c")).collect()
    assert [r.c for r in rows] == [0.0, -10.0, 100.0, None]


def test_celsius_round_trip(spark):
    r = spark.createDataFrame([(37.5,)], "c double").select(
        temperature.celsius_to_fahrenheit("c").alias("f")).first()
    assert r.f == 99.5


def test_sentence_functions(spark):
    df = spark.createDataFrame([("to be Or NOT to be",)], "v string")
    r = df.select(
        F.length("v").alias("n"), text.token_count("v").alias("words"),
        F.size(arrays.array_unique(F.split(F.lower("v"), " "))).alias("distinct"),
        arrays.array_first(F.split("v", " ")).alias("first"),
        arrays.array_last(F.split("v", " ")).alias("last"),
    ).first()
    assert (r.n, r.words, r.distinct, r.first, r.last) == (18, 6, 4, "to", "be")


def test_swap_case(spark):
    r = spark.createDataFrame([("sOmE SiImPLe",)], "v string").select(text.swap_case("v").alias("s")).first()
    assert r.s == "SoMe sIiMplE"


def test_swap_case_twice_is_identity(spark):
    names = [("Ada Lovelace",), ("x-Y z",), ("",)]
    df = spark.createDataFrame(names, "v string")
    rows = df.select("v", text.swap_case(text.swap_case("v")).alias("back")).collect()
    assert all(r.v == r.back for r in rows)


def test_normalize_text(spark):
    df = spark.createDataFrame([(None,), ("?!",), ("Don't  STOP!",), ("Ça  va_bien 42",)], "v string")
    rows = df.select(text.normalize_text("v").alias("t")).select(
        "t", text.normalized_word_count("t").alias("n")).collect()
    assert [(r.t, r.n) for r in rows] == [("", 0), ("", 0), ("don t stop", 3), ("ça va bien 42", 4)]


def test_delete_punctuation_keeps_letters(spark):
    r = spark.createDataFrame([("Well-known, the END.",)], "v string").select(
        text.delete_punctuation("v").alias("t")).first()
    assert r.t == "wellknown the end"


def test_split_spaces_keeps_empty_tokens(spark):
    r = spark.createDataFrame([("a  a",), ("",)], "v string").select(text.split_spaces("v").alias("t")).collect()
    assert [x.t for x in r] == [["a", "", "a"], [""]]


def test_split_whitespace_drops_empty(spark):
    r = spark.createDataFrame([("  a\tb  c ",)], "v string").select(text.split_whitespace("v").alias("t")).first()
    assert r.t == ["a", "b", "c"]


def test_letter_and_word_runs(spark):
    r = spark.createDataFrame([("Abc-déf 12x, it's",)], "v string").select(
        text.letter_runs("v").alias("l"), text.word_runs("v").alias("w")).first()
    assert r.l == ["Abc", "déf", "x", "it", "s"]
    assert r.w == ["Abc", "déf", "12x", "it", "s"]


def test_clean_word(spark):
    rows = spark.createDataFrame([(" The ",), ("It",), ("you ",)], "v string").select(
        text.clean_word("v").alias("w")).collect()
    assert [r.w for r in rows] == ["the", "it", "you"]


def test_bucket_label_null_takes_high(spark):
    rows = spark.createDataFrame([(1,), (10,), (11,), (None,)], "d int").select(
        text.bucket_label("d", 10, "1-10", "11-31").alias("b")).collect()
    assert [r.b for r in rows] == ["1-10", "1-10", "11-31", "11-31"]


def test_array_helpers(spark):
    df = spark.createDataFrame([([3, 1, 4, 1, 5, 9, 2, 6],), ([],)], "a array<int>")
    rows = df.select(
        arrays.every_second("a").alias("e0"), arrays.every_second("a", 1).alias("e1"),
        arrays.every_second_above("a", 3).alias("above"), arrays.array_squares("a").alias("sq"),
        arrays.array_unique("a").alias("u"), arrays.array_bounds_map("a").alias("m"),
        arrays.array_first("a").alias("first"),
    ).collect()
    assert rows[0].e0 == [3, 4, 5, 2] and rows[0].e1 == [1, 1, 9, 6]
    assert rows[0].above == [4, 5] and rows[0].sq == [9, 1, 16, 1, 25, 81, 4, 36]
    assert rows[0].u == [1, 2, 3, 4, 5, 6, 9] and rows[0].m == {"min": 1, "max": 9}
    assert rows[1].e0 == [] and rows[1].m is None and rows[1].first is None


def test_lookup_or_default_and_rational(spark):
    df = spark.createDataFrame([({"a": 1},)], "m map<string,int>")
    r = df.select(arrays.lookup_or_default("m", "a", 0).alias("a"), arrays.lookup_or_default("m", "b", 7).alias("b"),
                  arrays.rational_value(F.lit(1), F.lit(60)).alias("q"),
                  arrays.rational_value(F.lit(1), F.lit(0)).alias("z")).first()
    assert (r.a, r.b, r.z) == (1, 7, None) and abs(r.q - 1 / 60) < 1e-12


def test_epoch_minutes_and_elapsed(spark):
    df = spark.createDataFrame([(1503340000.0,), (1503340019.999,), (1503340000.0 + 86400 * 8 + 0.5,)], "e double")
    rows = df.select(timefmt.format_epoch_minutes("e").alias("t"), timefmt.elapsed_seconds("e").alias("s")).collect()
    assert [r.t for r in rows] == ["2017-08-21 18:26", "2017-08-21 18:26", "2017-08-29 18:26"]
    assert [r.s for r in rows] == [0, 19, 86400 * 8]


def test_epoch_minutes_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = spark.createDataFrame([(1503340000.0,)], "e double").select(
            timefmt.format_epoch_minutes("e").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.t == "2017-08-21 18:26"


def test_epoch_timestamp_round_trip(spark):
    df = spark.createDataFrame([(1772409971.975878,)], "e double")
    r = df.select(timefmt.timestamp_to_epoch(timefmt.epoch_to_timestamp("e")).alias("back")).first()
    assert abs(r.back - 1772409971.975878) <= 1e-6


def test_token_counts_in_row(spark):
    df = spark.createDataFrame([(["b", "a", "b", "c", "b"],), (["x"],), ([],)], "t array<string>")
    rows = [r.c for r in text.with_token_counts(df, "t", "c").collect()]
    assert [[(e.word, e["count"]) for e in r] for r in rows] == [[("a", 1), ("b", 3), ("c", 1)], [("x", 1)], []]


def test_term_frequency_map(spark):
    df = spark.createDataFrame([(["la", "la", "di"],)], "t array<string>")
    assert text.with_term_frequency_map(df, "t", "m").first().m == {"di": 1, "la": 2}
