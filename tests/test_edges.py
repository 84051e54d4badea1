"""Values and tables at the edges: folders of part files, odd quoting, separators inside values.

All rows here are made up, corrupted ones on purpose.
"""
from kestrel.functions.csv_record import parse_reading, split_record
from kestrel.functions.exif import read_exif
from kestrel.operators.relational import join_lookup
from kestrel.operators.user_code import map_records
from kestrel.plans import reports, songs, typed_lines, warehouse, weather
from kestrel.sources.csv import read_csv_headerless, write_csv_headerless
from kestrel.streaming import sensors, words

LINE = "USY1,7,1,1,{temp},C,30.0,-90.0,10,TX,{name}"


def test_streams_read_tables_of_part_files(spark, scratch):
    lines = spark.createDataFrame([("a b",), ("b c",), ("c d",)], "value string").repartition(3)
    lines.write.parquet(f"{scratch}/typed_lines.parquet")
    lines.write.parquet(f"{scratch}/typed_lines.parquet.old")  # not this table
    counts = {r["word"]: r["count"] for r in words.stream_word_count_job(spark, scratch).collect()}
    assert counts == {"a": 1, "b": 2, "c": 2, "d": 1}


def test_console_prints_every_word_and_reports_every_batch(spark, scratch, capfd):
    lines = spark.createDataFrame([(f"word{n}",) for n in range(60)], "value string")
    lines.write.parquet(f"{scratch}/typed_lines.parquet")
    progress = words.stream_word_count_console_job(spark, scratch).collect()
    printed = capfd.readouterr().out
    assert all(f"word{n}\t1" in printed for n in range(60))
    assert sum(r.input_rows for r in progress) == 60


def test_both_csv_parsers_agree(spark):
    names = {'A"B': False, '"A""B"': True, '"A,B"': True, '"A"B': False, "plain": True, '"' + "x" * 100_000 + '"': True, "a,b": False}
    values = [LINE.format(temp=805, name=name) for name in names] + [LINE.format(temp=99_999_999_999, name="n")]
    lines = spark.createDataFrame([("f", n, v) for n, v in enumerate(values)], "file string, line_no long, value string")
    kinds = {r.line_no: r.kind for r in warehouse.classify_csv_lines(lines).select("line_no", "kind").collect()}
    expected = [*names.values(), True]
    assert [kinds[n] == "data" for n in range(len(values))] == expected
    assert [parse_reading(v) is not None for v in values] == expected
    assert split_record('a,"b ""c""",,') == ["a", 'b "c"', "", ""]
    assert warehouse.csv_lines_user_parse(lines).count() == sum(expected)


def test_sensor_lines_must_be_one_typed_object(spark):
    good = '{"ts":1.5,"event_type":"alarm","cust_id":3}'
    bad = [good + " x", good + good, '{"ts":"NaN","event_type":"alarm","cust_id":3}', "[" + good + "]",
           '{"ts":1,"event_type":5,"cust_id":3,"n":{"event_type":"x"}}', "", good[:-1]]
    lines = spark.createDataFrame([(v,) for v in [good, *bad]], "value string")
    assert sensors.decode_sensor_events(lines).count() == 1
    assert {r.value for r in sensors.quarantine_sensor_lines(lines).collect()} == set(bad)


def test_carriage_returns_survive_files(spark, scratch):
    rows = [(1, "a\rb\r"), (2, "c\r\nd"), (3, "e\nf")]
    write_csv_headerless(spark.createDataFrame(rows, "id int, text string").coalesce(1), f"{scratch}/csv")
    assert sorted(tuple(r) for r in read_csv_headerless(spark, f"{scratch}/csv", ["id", "text"]).collect()) == rows
    spark.createDataFrame([("ab\rcd\r",), ("b",)], "value string").write.parquet(f"{scratch}/typed_lines.parquet")
    assert [r.value for r in typed_lines.export_matching_lines_job(spark, scratch).collect()] == ["ab\rcd\r"]


def test_script_keeps_separators_inside_names(spark):
    teams = spark.createDataFrame([("AAA", "Wolves\tX"), ("BBB", "\tT"), ("CCC", "a\nb"), ("DDD", None), ("EEE", "\u2409\u240a")], "team string, team_full string")
    assert dict(reports.team_name_prefix_script(spark, teams).collect()) == {"AAA": "Wo", "BBB": "\tT", "CCC": "a\n", "DDD": None,
                                                                              "EEE": "\u2409\u240a"}


def test_user_functions_get_whole_numbers_and_none(spark):
    rows = spark.createDataFrame([(9007199254740993,), (None,)], "n long")
    assert [r.t for r in map_records(rows, lambda r: {"t": repr(r["n"])}, "t string").collect()] == ["9007199254740993", "None"]


def test_image_cut_off_behind_its_tags():
    whole = b"\xff\xd8\xff\xda\x00\x02data\xff\xd9"
    assert read_exif(whole)[1] is None and read_exif(whole[:-4])[1]


def test_stations_without_readings_are_listed(spark):
    rows = spark.createDataFrame([("A", 1, 1, 1, 500), ("B", 1, 1, 1, None), ("A", 1, 1, 2, None)],
                                 "station string, month int, day int, hour int, temp_f10 int")
    assert {r.station: r.hours for r in weather.station_hour_coverage(rows).collect()} == {"A": 1, "B": 0}
    assert {r.station: (r.hours, r.longest_gap) for r in weather.station_gap_runs(rows).collect()} == {"A": (1, 8759), "B": (0, 8760)}


def test_prolific_artists_and_their_keywords(spark):
    rows = [(n, "t", 2000, "ann" if n < 3 else "bob", "Pop", text) for n, text in enumerate(["Love me", "no", "", "love"])]
    clean = songs.clean_songs(spark.createDataFrame(rows, "id long, title string, year int, artist string, genre string, text string"))
    assert [tuple(r) for r in songs.prolific_artists(clean, 3).collect()] == [("ann", 3)]
    assert [(r.artist, round(r.share_love, 3)) for r in songs.keyword_share(clean, min_songs=3).collect()] == [("ann", 0.333)]


def test_planning_a_lookup_join_starts_no_job(spark):
    spark.sparkContext.setJobGroup("planning", "no job expected")
    frame = spark.range(10)
    join_lookup(frame, spark.range(3).groupBy("id").count(), "id")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
